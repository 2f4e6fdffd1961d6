"""CSV files as delivered, split into landed lines.

A file is one row with its whole content, since quoted fields may span lines
and a record's number depends on all before it. Decoding and splitting are
native column expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.delimited import QUOTED_TEXT
from linkforge.sources.landed import LINE_TABLE

_FIELD = rf'(?:"{QUOTED_TEXT}"?[^,\n]*+|[^,\n]*+)'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"


def read_files(spark: SparkSession, folder: str, source_system: str, pattern: str = "*.csv") -> DataFrame:
    """The CSV files of a folder as deliveries: source_system, file_name, landed_at, content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.lit(source_system).alias("source_system"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("modificationTime").alias("landed_at"), "content")


def land_lines(files: DataFrame) -> DataFrame:
    """One row per CSV record of every file, with ``line_no`` (1 is the header) and
    ``line``, its text with quotes and inner line feeds.

    Content is read as UTF-8 without its byte-order mark; ill-formed bytes become
    U+FFFD, and all line breaks line feeds. Other columns are kept.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^﻿", "")
    records = F.regexp_extract_all(F.regexp_replace(text, "\r\n?", "\n"), F.lit(_RECORD), F.lit(1))
    whole = F.slice(records, F.lit(1), F.size(records) - 1)  # the last match is the empty end of the text
    return (files.withColumn("_records", whole).drop("content")
            .select("*", F.posexplode("_records").alias("_at", "line"))
            .withColumn("line_no", F.col("_at") + 1).drop("_records", "_at"))


def write_landed(lines: DataFrame, tables_dir: str) -> None:
    """Add landed lines to the line tables that staging reads."""
    for source, table in LINE_TABLE.items():
        (lines.filter(F.col("source_system") == source).select("file_name", "line_no", "line", "landed_at")
         .write.mode("append").parquet(os.path.join(tables_dir, f"{table}.parquet")))
