"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Edits go through the turns in order:

- Keep (no cost), Rerole to user or assistant (3), Delete (4), Insert an empty user
  or assistant turn (3);
- a kept or reroled turn that is cut off in mid-sentence costs 3 more;
- blank and repeated turns must be deleted.

The edits are a path through a lattice whose nodes say how many turns are done and
which role came last. Dijkstra's search runs from both ends; it stops when no other
path can be as cheap, and of all cheapest paths the one with the least string of
edits (their initials) counts.

A conversation may hold any share of all turns. So long ones are cut into blocks of
``BLOCK`` turns, searched apart from every role that can come before a block to every
role that can end it. Only the results are put together per conversation.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import operator
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.operators.ordering import with_position
from linkforge.operators.skew import attach_per_key
from linkforge.session import checkpoint_dir

BLOCK = 4096
REROLE = INSERT = CUT_OFF = 3
DELETE = 4

#: What came last: nothing, the system, a user or an assistant turn. A conversation may end after the first and the last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_SOUND_ENDS = frozenset([NOTHING, ASSISTANT])
#: The state after a user or assistant turn that fits.
_REPLY = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_LEGAL = {"su", "ua", "au"}


def _steps(initial: str, fault: str, state: int) -> Iterator[tuple[int, str, int]]:
    """Edits of one turn: cost, initial of the edit, next state."""
    yield DELETE, "D", state
    if fault in "bd":
        return
    more, fits = (CUT_OFF if fault == "t" else 0), _REPLY[state]
    yield REROLE + more, "R", fits
    if initial == ("u" if fits == USER else "a"):
        yield more, "K", fits
    if initial == "s" and state == NOTHING:
        yield more, "K", SYSTEM


@functools.lru_cache(maxsize=1 << 16)
def cheapest_edits(initials: str, faults: str, start: int = NOTHING, ends: frozenset = _SOUND_ENDS, insert_last: bool = True) -> tuple[int, str] | None:
    """Cost and edits of the cheapest path, or None if there is none.

    Every turn has the initial of its role and a fault: b(lank), d(uplicate),
    t(runcated) or '-'. ``insert_last`` allows turns to be inserted after the last one.
    """
    n = len(initials)
    forward = {v: [] for v in ((i, s) for i in range(n + 1) for s in range(4))}
    backward = {v: [] for v in forward}
    for i, s in forward:
        edges = [(cost, edit, (i + 1, t)) for cost, edit, t in _steps(initials[i], faults[i], s)] if i < n else []
        if i < n or insert_last:
            edges.append((INSERT, "I", (i, _REPLY[s])))
        for cost, edit, to in edges:
            forward[i, s].append((cost, edit, to))
            backward[to].append((cost, edit, (i, s)))

    class Side:
        """A search from one end. Edits that cost nothing pass a turn, so among equally dear
        nodes those fewer turns away are settled first, and a node's edits are final then."""

        def __init__(self, sources, edges, away, join):
            self.edges, self.away, self.join = edges, away, join
            self.best = {v: (0, "") for v in sources}
            self.heap = [(0, away(v), v) for v in sources]
            self.done: set = set()

        @property
        def next_cost(self) -> float:
            while self.heap and self.heap[0][2] in self.done:
                heapq.heappop(self.heap)
            return self.heap[0][0] if self.heap else float("inf")

        def settle(self) -> tuple[int, int]:
            cost, _, v = heapq.heappop(self.heap)
            self.done.add(v)
            for more, edit, to in self.edges[v]:
                found = (cost + more, self.join(self.best[v][1], edit))
                if to not in self.best or found < self.best[to]:
                    if to not in self.best or found[0] < self.best[to][0]:
                        heapq.heappush(self.heap, (found[0], self.away(to), to))
                    self.best[to] = found
            return v

    here = Side([(0, start)], forward, lambda v: v[0], lambda edits, edit: edits + edit)
    there = Side([(n, s) for s in sorted(ends)], backward, lambda v: n - v[0], lambda edits, edit: edit + edits)
    least = float("inf")
    while (a := here.next_cost) + (b := there.next_cost) <= least and a + b < float("inf"):
        side, other = (here, there) if a <= b else (there, here)
        v = side.settle()
        if v in other.done:
            least = min(least, here.best[v][0] + there.best[v][0])
        for more, _, to in side.edges[v]:
            if to in other.done:
                least = min(least, side.best[v][0] + more + other.best[to][0])
    crossings = [(here.best[v][0] + there.best[v][0], here.best[v][1] + there.best[v][1]) for v in here.done & there.done]
    for v in here.done:
        cost, edits = here.best[v]
        crossings += [(cost + more + there.best[to][0], edits + edit + there.best[to][1]) for more, edit, to in forward[v] if to in there.done]
    return min(crossings, default=None)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of every block, from each state before it to each one after it."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            initials, faults = row["initials"], row["faults"]
            moves = []
            for start in [NOTHING] if row["opens"] else range(4):
                for ends in [_SOUND_ENDS] if row["closes"] else [frozenset([s]) for s in range(4)]:
                    if (best := cheapest_edits(initials, faults, start, ends, row["closes"])) is not None:
                        moves.append({"start": start, "end": min(ends), "cost": best[0], "edits": best[1]})
            illegal = sum(initials[i:i + 2] not in _LEGAL for i in range(len(initials) - 1))
            found.append({"moves": moves, "illegal": illegal, "first": initials[0], "last": initials[-1]})
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, _FOUND)], ["conv_id", "block", "found"])


_MOVES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_FOUND = pa.struct([("moves", _MOVES), ("illegal", pa.int64()), ("first", pa.string()), ("last", pa.string())])
_FOUND_SQL = "struct<moves: array<struct<start: int, end: int, cost: bigint, edits: string>>, illegal: bigint, first: string, last: string>"


def join_blocks(blocks: list[list[dict]]) -> tuple[int, str]:
    """Cost and edits of a conversation from the moves of its blocks in order."""
    left = [{NOTHING: 0}]  # cost to go, from the last block to the first; the last one has a single end
    for moves in reversed(blocks):
        ahead, here = left[-1], {}
        for m in moves:
            if m["end"] in ahead:
                here[m["start"]] = min(here.get(m["start"], float("inf")), m["cost"] + ahead[m["end"]])
        left.append(here)
    left.reverse()
    state, edits = NOTHING, []
    for i, moves in enumerate(blocks):
        best = min((m["edits"], m["end"]) for m in moves
                   if m["start"] == state and m["end"] in left[i + 1] and m["cost"] + left[i + 1][m["end"]] == left[i][state])
        edits.append(best[0])
        state = best[1]
    return left[0][NOTHING], "".join(edits)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for blocks in batch.column(1).to_pylist():
            found = [b["found"] for b in blocks]
            seams = sum(a["last"] + b["first"] not in _LEGAL for a, b in zip(found, found[1:]))
            rows.append((sum(f["illegal"] for f in found) + seams, *join_blocks([f["moves"] for f in found])))
        illegal, cost, edits = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(edits, pa.string())],
                                         ["conv_id", "illegal", "cost", "audit"])


def _place_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: which turn it was, and the new role unless it is kept."""
    pack = lambda rows: pa.RecordBatch.from_pylist([dict(zip(_PLACED.names, r)) for r in rows], _PLACED)
    rows = []
    for batch in batches:
        for conv, at, audit in zip(*(batch.column(i).to_pylist() for i in range(3))):
            place, opened = 0, (len(audit) - audit.count("D")) % 2  # an odd number of turns starts with the system's
            for edit in audit:
                if edit != "D":
                    place += 1
                    role = ("assistant", "user")[(place - opened) % 2]
                    rows.append((conv, place, edit, None if edit == "I" else at, None if edit == "K" else role))
                at += edit != "I"
                if len(rows) >= 1 << 15:
                    yield pack(rows)
                    rows = []
    yield pack(rows)


_PLACED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("at", pa.int64()), ("new_role", pa.string())])


class Repair:
    """The faults and cheapest edits of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first, then by role and a hash of the text. A null
    role or text is empty. Turns without a conversation id belong to no conversation
    and are left out. Other columns are not read.
    """

    def __init__(self, turns: DataFrame):
        checkpoint_dir(turns.sparkSession)
        text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
        self._turns = turns.filter("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), text("role").alias("role"), text("text").alias("text")
        ).withColumn("digest", F.xxhash64("text"))

    @functools.cached_property
    def _placed(self) -> DataFrame:
        """Every turn without its text, but with its place among all turns ``at``."""
        own = (F.when(~F.col("text").rlike(r"[^ \t-\r]"), "b").when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "t").otherwise("-"))
        return with_position(self._turns.select("conv_id", "turn", "role", "digest", own.alias("fault")),
                             ["conv_id", "turn", "role", "digest"], "at")[0]

    @functools.cached_property
    def report(self) -> DataFrame:
        """Per conversation: ``gaps`` in the turn numbers, turns by their first fault
        (``blank``, ``duplicate``, ``truncated``), neighbours whose roles don't fit
        (``illegal``), and the ``cost`` and initials (``audit``) of the cheapest edits."""
        rows, said = self._placed, ["conv_id", "role", "digest"]
        again = rows.groupBy(*said).agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").checkpoint()
        rows = attach_per_key(rows, again.drop("_n"), said, counts=again.select(*said, "_n"))
        fault = F.when((F.col("fault") != "b") & (F.col("at") > F.col("_first")), "d").otherwise(F.col("fault"))
        initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
        rows = rows.select("conv_id", "turn", "at", initial.alias("initial"), fault.alias("fault")).checkpoint()

        count = lambda f: F.count_if(F.col("fault") == f)
        whole = rows.groupBy("conv_id").agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at"), count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")).checkpoint()
        joined = lambda c: F.array_join(F.transform("turns", lambda t: t[c]), "")
        blocks = (rows.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("at", "initial", "fault"))).alias("turns")).join(whole, "conv_id")
                  .select("conv_id", "block", joined("initial").alias("initials"), joined("fault").alias("faults"),
                          (F.floor(F.col("first_at") / BLOCK) == F.col("block")).alias("opens"), (F.floor(F.col("last_at") / BLOCK) == F.col("block")).alias("closes")))
        edits = (blocks.mapInArrow(_search, f"conv_id bigint, block bigint, found {_FOUND_SQL}").groupBy("conv_id")
                 .agg(F.sort_array(F.collect_list(F.struct("block", "found"))).alias("blocks"))
                 .mapInArrow(_join, "conv_id bigint, illegal bigint, cost bigint, audit string"))
        return whole.join(edits, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "first_at").checkpoint()

    @property
    def repaired(self) -> DataFrame:
        """The turns of the repaired conversations: conv_id, place (from 1), edit, role, text.
        All turns of a conversation are in one partition, in order."""
        edits = self.report.select("conv_id", "first_at", "audit").mapInArrow(
            _place_edits, "conv_id bigint, place bigint, edit string, at bigint, new_role string").checkpoint()
        key = ["conv_id", "turn", "role", "digest"]
        kept = (edits.filter("at IS NOT NULL").drop("conv_id").join(self._placed, "at")
                .select("place", "edit", "new_role", *[F.col(c).alias(f"_{c}") for c in key]))
        same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
        said = self._turns.join(kept, same).select("conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), "text")
        added = edits.filter("at IS NULL").select("conv_id", "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
        # Rows that repeat a kept turn wholly are joined too, as they can't be told from it.
        return (said.unionByName(added).repartition("conv_id").dropDuplicates(["conv_id", "place"])
                .sortWithinPartitions("conv_id", "place"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
    for batch in batches:
        done = []
        for row_conv, line in zip(batch.column(0).to_pylist(), batch.column(1)):
            if digest is not None and row_conv == conv:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = row_conv, hashlib.sha256()
            digest.update(line.as_py().encode())
        yield pack(done)
    if digest is not None:
        yield pack([(conv, digest.hexdigest())])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, joined by line feeds. Takes
    ``Repair.repaired``, whose turns pass one by one and are never gathered."""
    lines = repaired.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(_digests, "conv_id bigint, sha256 string")
