"""Skew-safe attach of per-key values to rows.

People data has hot keys: one desk phone typed on a tenth of all lines, a
placeholder email, a common name in a big city, one person that absorbs
all of them. A plain shuffle join sends every row of such a key to one
task. ``attach_per_key`` splits the rows instead:

- rows that cannot match (empty key) bypass the join and never shuffle;
- rows of hot keys (more than 1/``max_hot`` of all rows, so at most
  ``max_hot`` keys) are joined against those few right-side rows by broadcast;
- all other rows take an ordinary shuffle join, where no key can hold more
  than 1/``max_hot`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 1024


def hot_keys(counts: DataFrame, keys: list[str], count_col: str,
             max_hot: int = DEFAULT_MAX_HOT, total: int | None = None) -> DataFrame | None:
    """Keys holding more than 1/max_hot of all counted rows (at most max_hot
    keys, because the counts sum to the total), or None if there are none.
    ``total`` is the sum of the counts when the caller already knows it."""
    if total is None:
        total = counts.agg(F.sum(count_col)).first()[0] or 0
    if total == 0:
        return None
    rows = counts.filter(F.col(count_col) * max_hot > total).select(*keys).collect()
    if not rows:
        return None
    schema = counts.select(*keys).schema
    return counts.sparkSession.createDataFrame(rows, schema)


def _null_columns(right: DataFrame, keys: list[str]) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name)
            for f in right.schema.fields if f.name not in keys]


def attach_per_key(left: DataFrame, right: DataFrame, keys: list[str],
                   usable: Column | None = None, counts: DataFrame | None = None,
                   count_col: str = "_n", max_hot: int = DEFAULT_MAX_HOT,
                   total: int | None = None) -> DataFrame:
    """Left join of ``right`` (one row per key) onto ``left`` with hot keys split.

    ``usable`` marks left rows that may match (others get nulls without a
    shuffle). ``counts`` (keys + ``count_col``) gives the number of usable left
    rows per key; it is computed from ``left`` when not given. ``total``, the
    number of usable left rows, saves a pass when the caller knows it.
    """
    if usable is not None:
        usable = F.coalesce(usable, F.lit(False))
    cand = left if usable is None else left.filter(usable)
    if counts is None:
        counts = cand.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    hot = hot_keys(counts, keys, count_col, max_hot, total)
    parts = []
    if usable is not None:
        parts.append(left.filter(~usable).select("*", *_null_columns(right, keys)))
    if hot is None:
        parts.append(cand.join(right, keys, "left"))
    else:
        hot_right = right.join(F.broadcast(hot), keys, "left_semi")
        parts.append(cand.join(F.broadcast(hot), keys, "left_semi")
                     .join(F.broadcast(hot_right), keys, "left"))
        parts.append(cand.join(F.broadcast(hot), keys, "left_anti")
                     .join(right, keys, "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
