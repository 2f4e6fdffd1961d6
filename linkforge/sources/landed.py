"""Readers for landed file lines and the other input tables.

A landed line table holds one row per physical line of each delivered file:
(file_name, line_no, line, landed_at). A file may be delivered again with
corrected or appended lines; the latest delivery of a line is current.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Source systems in processing order, with the table their lines land in.
SOURCES = [
    ("naukri", "applicant_lines"),
    ("gig_workers", "gig_lines"),
    ("cbnexus", "contact_lines"),
]
SOURCE_RANK = {name: i + 1 for i, (name, _) in enumerate(SOURCES)}
LINE_TABLE = dict(SOURCES)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that earlier runs may have written, or None if there is nothing
    yet: no folder, or one without a finished file. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_lines(spark: SparkSession, tables_dir: str, source_system: str,
               landed_filter: Column | None = None) -> DataFrame:
    """Landed lines of one source, optionally limited to some deliveries."""
    df = read_table(spark, tables_dir, LINE_TABLE[source_system]).select(
        "file_name", "line_no", "line", "landed_at")
    if landed_filter is not None:
        df = df.filter(landed_filter)
    return df


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the input folder as a file stream (new files are new rows).

    The table may be one Parquet file or a folder of files; a glob on its
    name covers both, with the input folder as the base path.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema).option("basePath", tables_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(tables_dir, f"{name}.[p]arquet"))


def current_lines(lines: DataFrame) -> DataFrame:
    """The current version of every (file_name, line_no): the row of the
    latest delivery. Exact repeats of a delivery collapse to one row.

    A grouped max_by aggregates map-side, so a line delivered many times
    costs one partial row per partition, not a shuffle of every copy.
    """
    return (lines.groupBy("file_name", "line_no")
            .agg(F.max_by("line", "landed_at").alias("line"),
                 F.max("landed_at").alias("landed_at")))


def add_lines(lines: DataFrame, more: DataFrame) -> DataFrame:
    """Landed lines with further deliveries. Where both have a line of the same file
    and landing time, that of ``more`` counts."""
    columns = ["file_name", "line_no", "line", "landed_at"]
    kept = lines.join(more.select("file_name", "line_no", "landed_at"), ["file_name", "line_no", "landed_at"], "left_anti")
    return kept.select(columns).unionByName(more.select(columns))
