"""Dense positions in a global order without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead rows are range-partitioned on the order key, numbered inside each
partition, and shifted by the row counts of the preceding partitions. Only
the per-partition counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_position(df: DataFrame, order_cols: list[str], name: str,
                  partitions: int | None = None,
                  keep: Callable[[DataFrame], DataFrame] = methodcaller("checkpoint")) -> tuple[DataFrame, int]:
    """Attach ``name`` = 1-based position of each row in the order of
    ``order_cols`` (which must be unique). Returns the frame and its row count.

    ``keep`` stores the numbered rows once, so that ids are fixed and the
    result survives the loss of an executor. The result reads them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = keep(df.repartitionByRange(n, *order_cols)
                    .sortWithinPartitions(*order_cols)
                    .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    # Bounded: one row per partition of the range exchange.
    counts = sorted(tuple(r) for r in numbered.groupBy(part.alias("_part"))
                    .agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for p, cnt in counts:
        offsets.append((p, total))
        total += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_part bigint, _off bigint")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = (numbered.join(F.broadcast(off_df), part == F.col("_part"))
           .withColumn(name, F.col("_off") + local + 1)
           .drop("_mid", "_part", "_off"))
    return out, total
