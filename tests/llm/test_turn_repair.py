"""Repaired conversations against a plain search over all edits."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from linkforge.llm import turn_repair
from linkforge.llm.queries import conversation_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, digest string"


def brute_edits(initials, faults):
    """Least (cost, edits) over all ways, turn by turn."""
    @functools.lru_cache(None)
    def best(i, out):  # out: roles so far as a pattern: "", "s", "u" (pair open), "a" (pair closed)
        ways = []
        if i == len(initials) and out in ("", "a"):
            ways.append((0, ""))
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[out]
        if budget[0] > 0:
            budget[0] -= 1
            if inserted.count(i) < 2:
                inserted.append(i)
                c, e = best.__wrapped__(i, after)
                inserted.pop()
                ways.append((c + 3, "I" + e))
            budget[0] += 1
        if i < len(initials):
            c, e = best.__wrapped__(i + 1, out)
            ways.append((c + 4, "D" + e))
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                c, e = best.__wrapped__(i + 1, after)
                ways.append((c + 3 + more, "R" + e))
                if initials[i] == after or (initials[i] == "s" and out == ""):
                    c, e = best.__wrapped__(i + 1, initials[i])
                    ways.append((c + more, "K" + e))
        return min(ways, default=(10**9, ""))

    budget, inserted = [4], []
    return best.__wrapped__(0, "")


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_edits(seed):
    rng = random.Random(seed)
    n = rng.randint(0, 4)
    initials, faults = "".join(rng.choices("suau-", k=n)), "".join(rng.choices("bdt---", k=n))
    assert turn_repair.cheapest_edits(initials, faults) == brute_edits(initials, faults)


def plain_repair(rows):
    """Report and digest of one conversation (turn, role, text), in order."""
    seen, faults, initials = set(), "", ""
    for _, role, text in rows:
        said = (role, text)
        body = re.sub(r"[ \t-\r]+\Z", "", text)
        faults += "b" if not re.search(r"[^ \t-\r]", text) else "d" if said in seen else "t" if body[-1] not in ".!?" else "-"
        initials += role[:1] if role[:1] in ("s", "u", "a") else "-"
        seen.add(said)
    cost, audit = turn_repair.cheapest_edits(initials, faults)
    odd, i, out = (len(audit) - audit.count("D")) % 2, 0, []
    for edit in audit:
        if edit != "D":
            role = ("user", "assistant")[(len(out) - odd) % 2]
            out.append(f"{rows[i][1] if edit == 'K' else role}:{'' if edit == 'I' else rows[i][2]}")
        i += edit != "I"
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(rows) - 1))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("block", [3, 4096])
def test_reports_and_repaired_turns(spark, monkeypatch, block):
    """Conversations made up for the test, with nulls, repeats and one far longer than a block."""
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(5)
    texts = ["Hello.", "Hello.", "Yes!", "cut off", "", " \t", "é?\n", "x" * 3000 + "."]
    rows = [(c, t if rng.random() > 0.1 else None, rng.choice(["system", "user", "assistant", "assistant", "tool", ""]), rng.choice(texts) + str(rng.choice(["", "", " ok."])))
            for c in range(40) for t in range(60 if c == 7 else rng.randint(1, 6))]
    rows += [(50, 1, "user", "Same."), (50, 1, "user", "Same."), (51, 3, "user", "Alone.")]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    order = frame.selectExpr("conv_id", "turn", "role", "text", "xxhash64(text) h").orderBy("conv_id", "turn", "role", "h").collect()
    want = {c: plain_repair([(r.turn, r.role, r.text) for r in order if r.conv_id == c]) for c in {r[0] for r in rows}}
    got = {r[0]: tuple(r[1:]) for r in conversation_repairs(frame).collect()}
    assert got == want
    if block == 3:
        assert len(got[7][6]) > 50


def test_nulls_and_empty_tables(spark):
    """A null text is blank, turns without a conversation are left out."""
    frame = spark.createDataFrame([(1, None, None, None, None, None), (None, 1, "user", "Hi.", None, None)], SCHEMA)
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in conversation_repairs(frame).collect()] == [(1, 0, 1, 0, 0, 0, 4, "D", empty)]
    assert conversation_repairs(frame.limit(0)).collect() == []
