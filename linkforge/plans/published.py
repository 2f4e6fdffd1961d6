"""Results of finished runs, kept in a shared folder.

A run writes its tables under ``<folder>/runs/<run_id>/`` and is published last,
by one row in ``<folder>/published``. Readers see a run with all its tables or
not at all; what a failed run leaves behind is never read.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkforge.sources.landed import read_written


def new_run_id() -> str:
    """Ids of later runs sort after those of earlier ones."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_path(folder: str, run_id: str, table: str) -> str:
    return os.path.join(folder, "runs", run_id, table)


def publish(spark: SparkSession, folder: str, run_id: str, **facts) -> None:
    """Make a finished run visible, with facts that the next run needs."""
    columns = {"run_id": run_id, **facts}
    (spark.range(1).coalesce(1).select(*[F.lit(v).alias(k) for k, v in columns.items()], F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(os.path.join(folder, "published")))


def last_published(spark: SparkSession, folder: str) -> Row | None:
    """The row that published the newest run, or None."""
    manifest = read_written(spark, os.path.join(folder, "published"))
    return None if manifest is None else manifest.orderBy(F.desc("run_id")).first()


def read_all_runs(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """The rows that all published runs added to a table, or None before the first."""
    manifest = read_written(spark, os.path.join(folder, "published"))
    if manifest is None:
        return None
    return spark.read.parquet(*[run_path(folder, r.run_id, table) for r in manifest.select("run_id").collect()])


class PublishedLoad:
    """The tables of a finished load, read as they were written."""

    def __init__(self, spark: SparkSession, warehouse: str, run_id: str | None = None):
        self.spark = spark
        self.warehouse = warehouse
        self.run_id = run_id or last_published(spark, warehouse).run_id

    def path(self, name: str) -> str:
        return run_path(self.warehouse, self.run_id, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, rows: DataFrame) -> None:
        """Every load keeps whole tables, so they are compressed well."""
        rows.write.option("compression", "zstd").parquet(self.path(name))
