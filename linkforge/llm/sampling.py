"""Bounded samples that do not depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, by: Column, most: int) -> DataFrame:
    """About ``most`` rows picked by a hash of ``by``, twice as many at most; all
    if there are no more than ``most``. Each task passes on only what it picks."""
    total = rows.count()
    if total > most:
        rows = rows.filter(F.pmod(F.xxhash64(by, F.lit(9)), F.lit(1 << 40)) < F.lit(int(most / total * (1 << 40))))
    return rows.limit(2 * most)
