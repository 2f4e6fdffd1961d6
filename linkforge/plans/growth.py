"""Monthly report on the identifiers that sources have delivered so far."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.growth import DELIVERY, monthly_growth, summarize
from linkforge.operators.records import normalized_records
from linkforge.operators.staging import classify_lines, staged_rows
from linkforge.plans.load import SOURCE_NAMES, Load
from linkforge.plans.yearly import all_lines
from linkforge.session import scratch_path
from linkforge.sources.landed import read_written


def summarize_deliveries(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Add the summaries of deliveries that ``store`` lacks; all summaries.

    Only lines of new deliveries are parsed. Every delivered line counts, also
    one that a later delivery replaces. A call that failed may be repeated.
    """
    path = os.path.join(store, "delivery_summaries")
    load, held = Load(spark, tables_dir), read_written(spark, path)
    if held is not None:
        known = held.select("source_system", F.col("source_file").alias("file_name"), "landed_at").distinct()
        load = Load(spark, tables_dir, only=load.deliveries.join(known, ["source_system", "file_name", "landed_at"], "left_anti"))
    staged = {s: staged_rows(classify_lines(load.lines(s), s), s, keep_landed_at=True) for s in SOURCE_NAMES}
    summarize(normalized_records(staged, "landed_at")).select(*DELIVERY, "id_kind", "sketch").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def identifier_growth_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct emails, phones and name-city pairs per source, in each month and up to its end."""
    return monthly_growth(summarize_deliveries(spark, all_lines(spark, tables_dir), scratch_path(spark, "summaries")))
