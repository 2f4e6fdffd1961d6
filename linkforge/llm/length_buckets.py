"""Packing documents into batches of similar length.

A batch is padded to the longest length of its bucket. Dynamic programming over
the histogram of all lengths chooses the bucket bounds that waste the fewest
padding tokens. Inside a bucket, batches are filled up to a token budget.

The histogram is exact up to 256 tokens; above, lengths share a cell with others
that are less than 1 % longer, so it has some thousand cells at any input size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm.cube_mix import word_count
from linkforge.operators.ordering import with_position
from linkforge.session import checkpoint_dir

BUCKETS = 16
BUDGET = 16_384


def best_bounds(tops: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Bounds of up to ``buckets`` buckets with the least padding. ``tops`` are the
    longest lengths of the cells, ascending; ``totals`` the sums of their lengths."""
    n = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    s = np.concatenate([[0], np.cumsum(totals)]).astype(float)
    best = np.concatenate([[0.0], np.full(len(tops), np.inf)])
    cuts = []
    for _ in range(min(buckets, len(tops))):
        now, cut = best.copy(), np.full(len(best), -1)
        for j in range(1, len(best)):
            cost = best[:j] + tops[j - 1] * (n[j] - n[:j]) - (s[j] - s[:j])
            i = int(cost.argmin())
            if cost[i] < now[j]:
                now[j], cut[j] = cost[i], i
        best = now
        cuts.append(cut)
    out, j = [], len(tops)
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            out.append(int(tops[j - 1]))
            j = cut[j]
    return out[::-1]


def pack(docs: DataFrame, buckets: int = BUCKETS, budget: int = BUDGET, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``length`` (words), ``padded_length``
    (its bucket's bound) and ``batch_id``.

    The padded lengths of a batch sum up to ``budget`` at most, but a longer
    document is a batch of its own. All batches of a bucket but the last are full.
    Texts without words have length 0 and are padded to 1 at least. Ids may be null
    or repeat. Batches mix documents by a hash of their ids.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(id_col), word_count(F.col(text_col)).alias("length")).checkpoint()
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest("length", F.lit(1)))) - 7))
    cells = sorted(tuple(r) for r in rows.groupBy(F.ceil(F.col("length") / step) * step)
                   .agg(F.max("length"), F.count(F.lit(1)), F.sum("length")).collect())
    if not cells:
        return rows.select(id_col, "length", F.lit(0).cast("bigint").alias("padded_length"), F.lit(0).cast("bigint").alias("batch_id"))
    _, tops, counts, totals = (np.array(x) for x in zip(*cells))
    bounds = best_bounds(tops, counts, totals, buckets)
    inside = np.searchsorted(bounds, tops)
    plan, first_row, first_batch = [], 0, 0
    for i, bound in enumerate(bounds):
        n, fit = int(counts[inside == i].sum()), max(1, budget // max(bound, 1))
        plan.append((bound, max(bound, 1), first_row, first_batch, fit))
        first_row, first_batch = first_row + n, first_batch - (-n // fit)
    known = spark.createDataFrame(plan, "_bound bigint, padded_length bigint, _row bigint, _batch bigint, _fit bigint")
    bound = F.element_at(F.filter(F.lit(bounds), lambda b: b >= F.col("length")), 1).cast("bigint")
    placed, _ = with_position(rows.withColumn("_bound", bound).withColumn("_mixed", F.xxhash64(id_col, "length")),
                              ["_bound", "_mixed", id_col], "_place")
    return placed.join(F.broadcast(known), "_bound").select(
        id_col, "length", "padded_length", (F.col("_batch") + F.floor((F.col("_place") - 1 - F.col("_row")) / F.col("_fit"))).alias("batch_id"))
