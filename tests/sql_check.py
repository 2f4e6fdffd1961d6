"""Row comparison of a Spark query with its SQL statement run in DuckDB.

Both results are brought to plain Python values (lists as tuples, floats
rounded to 9 significant digits) and compared as multisets.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

LANDED = ["applicant_lines", "gig_lines", "contact_lines", "audio_uploads",
          "classifier_replies"]


def _plain(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tolist"):
        return _plain(v.tolist())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_plain(r[i]) for i in idx) for r in got)


def spark_rows(df) -> Counter:
    return Counter(tuple(_plain(v) for v in r) for r in df.collect())


def diff(spark_df, tables_dir: str, sql: str, show: int = 5) -> str:
    """'' when equal, else a short description of the first differences."""
    cols = spark_df.columns
    a, b = spark_rows(spark_df), duckdb_rows(tables_dir, sql, cols)
    if a == b:
        return ""
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    return (f"{len(only_a)} rows only in Spark, {len(only_b)} only in SQL; columns {cols}\n"
            f"spark: {sorted(only_a, key=repr)[:show]}\nsql:   {sorted(only_b, key=repr)[:show]}")
