"""Idempotent micro-batch sinks for ``foreachBatch``.

Every micro-batch writes its rows under ``<table>/batch_id=<n>`` with mode
overwrite. A batch that is processed again after a restart rewrites the
same folder, so replays never duplicate rows; readers resolve the final
state with keyed aggregations over all batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkforge.sources.landed import read_written


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batches written so far (empty frame of ``schema`` if none)."""
    written = read_written(spark, table_dir)
    return spark.createDataFrame([], schema + ", batch_id int") if written is None else written


def run_available(query: StreamingQuery) -> None:
    """Wait until an availableNow query has processed all its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
