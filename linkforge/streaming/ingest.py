"""Incremental ingest: landed file lines as streams into staging and quarantine.

Each source's line table is read as a file stream. A micro-batch keeps
the newest delivery of each (file, line) within the batch, parses and
classifies it exactly like the batch staging, and appends the classified
lines to a change log (idempotent per batch id). A staging table keeps,
per key, the line of the latest ``landed_at`` over all batches — so an
older delivery that arrives late never overwrites a newer one — and shows
it, with the columns of batch staging, when it is not a dropped line. Quarantine rows are insert-if-absent:
the first batch that logged a key and issue wins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.staging import classify_lines, quarantine_rows, staged_rows
from linkforge.session import scratch_path
from linkforge.sources.landed import LINE_TABLE, current_lines, stream_table
from linkforge.streaming.sinks import read_batches, run_available, write_batch

SOURCE_NAMES = list(LINE_TABLE)
_KEY = ["source_system", "source_file", "line_number"]
_CHANGE_SCHEMA = ("source_system string, source_file string, line_number int, "
                  "fields array<string>, raw_line_content string, issue_type string, landed_at timestamp")
_QUARANTINE_SCHEMA = ("source_system string, file_name string, line_number int, "
                      "issue_type string, raw_line_content string, resolution_action string")


def start_ingest(spark: SparkSession, tables_dir: str, state_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start one stream per source; returns the started queries."""
    queries = []
    for source in SOURCE_NAMES:
        lines = stream_table(spark, tables_dir, LINE_TABLE[source], max_files_per_trigger)

        def handle(batch: DataFrame, batch_id: int, source=source) -> None:
            classified = classify_lines(current_lines(batch), source)
            write_batch(classified, os.path.join(state_dir, "changes", source), batch_id)
            write_batch(quarantine_rows(classified),
                        os.path.join(state_dir, "quarantine", source), batch_id)

        writer = (lines.select("file_name", "line_no", "line", "landed_at").writeStream
                  .foreachBatch(handle)
                  .option("checkpointLocation", os.path.join(state_dir, "checkpoints", source)))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def staging_table(spark: SparkSession, state_dir: str, source: str) -> DataFrame:
    """The current staging table of one source, as batch staging gives it, with
    the landing time of each row."""
    changes = read_batches(spark, os.path.join(state_dir, "changes", source), _CHANGE_SCHEMA)
    latest = changes.groupBy(*_KEY).agg(
        F.max_by(F.struct("fields", "raw_line_content", "issue_type"), "landed_at").alias("_l"),
        F.max("landed_at").alias("landed_at"))
    return staged_rows(latest.select(*_KEY, "_l.*", "landed_at"), source, keep_landed_at=True)


def staging_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current staged lines of all sources: source_system, source_file,
    line_number, raw_line_content, landed_at."""
    parts = [staging_table(spark, state_dir, s).select(*_KEY, "raw_line_content", "landed_at") for s in SOURCE_NAMES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_view(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = [read_batches(spark, os.path.join(state_dir, "quarantine", s), _QUARANTINE_SCHEMA)
             for s in SOURCE_NAMES]
    q = parts[0].unionByName(parts[1]).unionByName(parts[2])
    keys = ["source_system", "file_name", "line_number", "issue_type"]
    first = F.min_by(F.struct("raw_line_content", "resolution_action"), "batch_id")
    return q.groupBy(*keys).agg(first.alias("_f")).select(
        *keys, "_f.raw_line_content", "_f.resolution_action")


def incremental_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed line into a fresh staging state; return the staging view."""
    state = scratch_path(spark, "ingest-stream")
    for q in start_ingest(spark, tables_dir, state):
        run_available(q)
    return staging_view(spark, state)
