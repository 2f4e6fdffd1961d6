"""Keyed write semantics on plain Parquet tables.

Without a table format that supports MERGE, upserts are expressed as
set operations that produce the next version of a table:

- ``upsert_latest``: per key, the row with the greatest version column
  wins (a later delivery overwrites, an older one arriving late does not);
- ``replace_touched``: every key a newer delta delivers takes the delta's
  version, or disappears when the delta drops it;
- ``insert_if_absent``: first writer wins (existing rows are kept);
- ``classify_delta``: what a new batch does to a table, per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_latest(old: DataFrame, new: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Rows of old and new; per key the one with the greatest ``version``
    (on a tie the new row). Aggregated per key, map-side first."""
    cols = [c for c in old.columns]
    both = (old.select(*cols, F.lit(0).alias("_side"))
            .unionByName(new.select(*cols, F.lit(1).alias("_side"))))
    payload = [c for c in cols if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(version, "_side")).alias("_row")
    return both.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c)
                                                         for c in payload]).select(*cols)


def replace_touched(old: DataFrame, new: DataFrame, touched: DataFrame,
                    keys: list[str]) -> DataFrame:
    """Old rows whose key the delta does not touch, plus the delta's rows.

    ``touched`` lists every key the delta delivers (one row per key), also
    keys whose newest version has no row in ``new`` (for example a line that
    became blank): those keys disappear, as in a full rebuild.
    """
    kept = old.join(touched.select(*keys), keys, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def insert_if_absent(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Old rows, plus new rows whose key is not present yet."""
    return old.unionByName(new.join(old.select(*keys), keys, "left_anti").select(*old.columns))


def classify_delta(old: DataFrame, new: DataFrame, keys: list[str], content: str) -> DataFrame:
    """Per key of ``new``: 'insert' (absent from old), 'update' (other content)
    or 'unchanged', with old and new content."""
    o = old.select(*keys, F.col(content).alias("old_content"))
    j = new.select(*keys, F.col(content).alias("new_content")).join(o, keys, "left")
    present = F.col("old_content").isNotNull()
    action = (F.when(~present, "insert")
              .when(F.col("old_content") != F.col("new_content"), "update")
              .otherwise("unchanged"))
    return j.select(*keys, action.alias("action"), "old_content", "new_content")
