"""Order-dependent three-tier entity resolution as set operations.

Records are visited in the global order ``o`` (source rank, file, line).
The sequential rules have an exact set-based form:

- the earliest record holding an email (phone) owns it, so a record matches
  tier 1A (1B) iff an earlier record has the same email (phone); its parent
  is that first holder -> one grouped ``min`` per key, no window;
- a record that may create a person (not matched by 1A/1B) looks for the
  earliest such record with the same (name, city): that record is always a
  person creator, because it saw no candidate itself -> one grouped ``min``;
- the rule chain then gives each record a parent (itself for creators);
- following parents to a fixed point (pointer jumping, rounds grow with
  log2 of the chain depth) gives the creating record of the person;
- person ids are the dense positions of the creators in ``o``.

This is not connected components: two persons bridged by a later record
stay apart, exactly as the sequential rules keep them.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.operators.ordering import with_position
from linkforge.operators.skew import attach_per_key
from linkforge.session import free_files

RULE_EMAIL = "RULE_1A_EXACT_EMAIL"
RULE_PHONE = "RULE_1B_EXACT_PHONE"
RULE_NAME_CITY = "RULE_2_NAME_CITY"
RULE_CONFLICT = "RULE_3A_CONFLICT_SEPARATE_PROFILE"
RULE_INITIAL = "INITIAL_RECORD"
RULES = [RULE_EMAIL, RULE_PHONE, RULE_NAME_CITY, RULE_CONFLICT, RULE_INITIAL]
CREATING_RULES = [RULE_INITIAL, RULE_CONFLICT]
CONFIDENCES = ["HIGH_CONFIDENCE", "MEDIUM_CONFIDENCE", "MANUAL_REVIEW"]

NATURAL_KEY = ["source_system", "source_file", "line_number"]
MATCH_KEYS = ["e", "p", "kn", "kc"]


def confidence(rule: Column) -> Column:
    """Confidence label of a matching rule."""
    return (F.when(rule == RULE_NAME_CITY, "MEDIUM_CONFIDENCE")
            .when(rule == RULE_CONFLICT, "MANUAL_REVIEW")
            .otherwise("HIGH_CONFIDENCE"))


def match_edges(records: DataFrame, max_hot: int = 1024,
                keep: Callable[[DataFrame], DataFrame] = methodcaller("checkpoint")) -> DataFrame:
    """Parent and rule of every record.

    ``records`` needs: o, rank, e (email, '' if none or source 3), p (phone, '' if
    none or source 2), kn/kc (lower-case name and city). Returns o, parent (``o`` of
    the record it attaches to, its own for creating records), match_rule_applied and
    cand_email / cand_phone (values of the name+city candidate). ``keep`` stores rows that
    the result reads.
    """
    # Only a record's place and the key at hand travel through the shuffles, and only keys
    # with several holders can match anything.
    o, rank = F.col("o"), F.col("rank")
    held = records.select("o", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("e", "p")])).alias("_id")).select("o", "_id.*").filter("value != ''")
    firsts = keep(held.groupBy("kind", "value").agg(F.min("o").alias("first"), F.count(F.lit(1)).alias("_n"))
                  .filter("_n > 1"))
    later = attach_per_key(held, firsts.drop("_n"), ["kind", "value"],
                           counts=firsts.drop("first"), max_hot=max_hot).filter("first < o")
    by_id = keep(later.groupBy("o").agg(*[F.min(F.when(F.col("kind") == kind, F.col("first"))).alias(kind)
                                          for kind in ("e", "p")]))
    del held, firsts, later
    free_files(records.sparkSession)

    may_create = keep(records.filter("kn != '' AND kc != ''").select("o", "rank", *MATCH_KEYS)
                      .join(by_id, "o", "left_anti"))
    by_key = keep(may_create.groupBy("kn", "kc").agg(F.min(F.struct("o", "e", "p")).alias("cand"), F.count(F.lit(1)).alias("_n"))
                  .filter("_n > 1"))
    named = attach_per_key(may_create.filter(rank.isin(2, 3)), by_key.drop("_n"), ["kn", "kc"],
                           counts=by_key.drop("cand"), max_hot=max_hot).filter("cand.o < o")
    differs = (((rank == 2) & (F.col("e") != "") & (F.col("cand.e") != ""))
               | ((rank == 3) & (F.col("p") != "") & (F.col("cand.p") != "")))

    none = F.lit(None).cast("string")
    found = by_id.select("o", F.coalesce("e", "p").alias("parent"),
                         F.when(F.col("e").isNotNull(), RULE_EMAIL).otherwise(RULE_PHONE).alias("match_rule_applied"),
                         none.alias("cand_email"), none.alias("cand_phone")).unionByName(
        named.select("o", F.when(differs, o).otherwise(F.col("cand.o")).alias("parent"),
                     F.when(differs, RULE_CONFLICT).otherwise(RULE_NAME_CITY).alias("match_rule_applied"),
                     F.col("cand.e").alias("cand_email"), F.col("cand.p").alias("cand_phone")))
    return records.select("o").join(found, "o", "left").select(
        "o", F.coalesce("parent", "o").alias("parent"),
        F.coalesce("match_rule_applied", F.lit(RULE_INITIAL)).alias("match_rule_applied"), "cand_email", "cand_phone")


def follow_to_root(edges: DataFrame, max_rounds: int = 64, max_hot: int = 1024,
                   keep: Callable[[DataFrame], DataFrame] = methodcaller("checkpoint")) -> DataFrame:
    """(o, parent_o) -> (o, root): pointer jumping until every pointer is a root.
    A parent without a row of its own is a root.

    Each round doubles the distance a pointer covers (ptr = ptr(ptr)), so the
    number of rounds grows with log2 of the longest chain. A row is settled
    once its pointer is a root (``done``); settled rows never join again, so
    the many records of a hot person drop out after their first step. The
    step itself is a skew-safe attach: a pointer target shared by a large
    share of the active rows is joined by broadcast. ``keep`` stores every
    round, which cuts the lineage and survives executor loss; one small
    action per round tests for the fixed point. The result reads what is stored.
    """
    cur = keep(edges.select("o", F.col("parent_o").alias("ptr"))
               .withColumn("done", F.col("ptr") == F.col("o")))
    settled = cur.filter("done")  # rows stay in the round that settled them
    active = cur.filter("NOT done")
    for _ in range(max_rounds):
        n_active = active.count()
        if n_active == 0:
            return settled.select("o", F.col("ptr").alias("root"))
        cur = settled.unionByName(active)
        nodes = cur.select(F.col("o").alias("ptr"), F.col("ptr").alias("_next"),
                           F.col("done").alias("_next_done"))
        stepped = attach_per_key(active, nodes, ["ptr"], max_hot=max_hot,
                                 total=n_active).select(
            "o", F.coalesce("_next", "ptr").alias("ptr"),
            F.coalesce("_next_done", F.lit(True)).alias("done"))
        stepped = keep(stepped)
        settled, active = settled.unionByName(stepped.filter("done")), stepped.filter("NOT done")
    raise RuntimeError("parent chains did not converge; the parent graph has a cycle")


def assign_persons(edges: DataFrame, max_hot: int = 1024,
                   keep: Callable[[DataFrame], DataFrame] = methodcaller("checkpoint")) -> tuple[DataFrame, int]:
    """Edges with person_id. Returns (frame, number of persons); ``keep`` stores rows that the frame reads.

    person_id = 1 + number of person-creating records before the creator.
    """
    created, n_persons = with_position(edges.filter("parent = o"), ["o"], "person_id", keep=keep)
    persons = created.select("o", "person_id")
    found = edges.filter("parent != o")
    # Chains run through records that others attach to; all the rest hang on one of these.
    between = found.join(found.select(F.col("parent").alias("o")).distinct(), "o", "left_semi")
    roots = follow_to_root(between.select("o", F.col("parent").alias("parent_o")), max_hot=max_hot, keep=keep)
    between = attach_per_key(roots, persons.withColumnRenamed("o", "root"), ["root"], max_hot=max_hot)
    parents = persons.unionByName(between.select("o", "person_id")).withColumnRenamed("o", "parent")
    return created.unionByName(attach_per_key(found, parents, ["parent"], max_hot=max_hot)), n_persons
