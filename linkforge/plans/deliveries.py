"""The whole load from CSV files as they are delivered."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.staging import LINEAGE, classify_lines, delivery_effects
from linkforge.plans.jobs import STAGING_TABLE, run_load
from linkforge.plans.load import SOURCE_NAMES
from linkforge.plans.published import PublishedLoad, last_published
from linkforge.session import scratch_path
from linkforge.sources.delivered import land_lines, write_landed
from linkforge.sources.landed import read_table, read_written

_DELIVERY = ["source_system", "file_name", "landed_at"]
_COUNTS = ["records", "dropped", "inserted", "updated", "unchanged"]


def load_deliveries(spark: SparkSession, files: DataFrame, warehouse: str) -> None:
    """Take in the files that the newest published load lacks and bring all its
    tables up to date.

    ``files`` (file_id, source_system, file_name, landed_at, content) may repeat
    deliveries of earlier calls. What each one changed is added to the delivery
    report first. A call that failed is simply repeated: it finds the same files
    and counts the same changes.
    """
    files = files.filter(F.col("source_system").isin(SOURCE_NAMES))
    before = PublishedLoad(spark, warehouse) if last_published(spark, warehouse) else None
    if before:
        files = files.join(before.table("deliveries"), _DELIVERY, "left_anti")
    lines = land_lines(files).checkpoint()

    parsed = [classify_lines(lines.filter(F.col("source_system") == s), s, "file_id") for s in SOURCE_NAMES]
    delivered = functools.reduce(DataFrame.unionByName, parsed)
    if before:
        staged = [before.table(STAGING_TABLE[s]).select(*LINEAGE, "landed_at", "raw_line_content") for s in SOURCE_NAMES]
        named = files.select("source_system", F.col("file_name").alias("source_file")).distinct()
        held = functools.reduce(DataFrame.unionByName, staged).join(named, ["source_system", "source_file"], "left_semi")
    else:
        held = delivered.limit(0)
    (files.select("file_id", *_DELIVERY).join(delivery_effects(delivered, held), "file_id", "left").fillna(0, _COUNTS)
     .write.mode("append").parquet(os.path.join(warehouse, "delivery_report")))

    # Of two deliveries of a file at the same moment, the one with the larger id counts.
    last = lines.groupBy("source_system", "file_name", "line_no", "landed_at").agg(F.max_by("line", "file_id").alias("line"))
    landed = os.path.join(warehouse, "landed")
    write_landed(last, landed)
    run_load(spark, landed, warehouse)


def delivery_report(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """One row per file taken in: how many of its records were dropped, inserted,
    updated or left unchanged. None before the first load."""
    report = read_written(spark, os.path.join(warehouse, "delivery_report"))
    return None if report is None else report.dropDuplicates(["file_id"]).select("file_id", *_DELIVERY, *_COUNTS)


def load_csv_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered files into a fresh warehouse; what each one changed."""
    warehouse = scratch_path(spark, "warehouse")
    load_deliveries(spark, read_table(spark, tables_dir, "delivered_files"), warehouse)
    return delivery_report(spark, warehouse)
