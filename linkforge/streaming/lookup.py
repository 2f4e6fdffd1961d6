"""Identity lookup of uploads as they arrive (stream-static join).

The person tables of a finished load are summarized once into a per-phone
index and written; every micro-batch of new uploads is looked up against
it and written idempotently per batch id. The result view keeps one row
per upload, so an upload processed twice after a restart yields one row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import audio, canonical
from linkforge.plans.load import Load
from linkforge.session import scratch_path
from linkforge.sources.landed import stream_table
from linkforge.streaming.sinks import read_batches, run_available, write_batch

_RESULT_SCHEMA = "upload_id bigint, phone string, status string, candidates int, person_id bigint"


def write_phone_index(load: Load, path: str) -> None:
    r = load.members
    audio.phone_index(canonical.person_phones(r), canonical.persons(r)).write.parquet(path)


def start_lookup(spark: SparkSession, tables_dir: str, state_dir: str, index_path: str,
                 available_now: bool = True):
    index = spark.read.parquet(index_path)
    uploads = stream_table(spark, tables_dir, "audio_uploads").select(
        "upload_id", "entered_name", "entered_phone")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(audio.identity_lookup(batch, index),
                    os.path.join(state_dir, "lookups"), batch_id)

    writer = (uploads.writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def lookup_view(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(state_dir, "lookups"), _RESULT_SCHEMA)
    last = F.max_by(F.struct("phone", "status", "candidates", "person_id"), "batch_id")
    return rows.groupBy("upload_id").agg(last.alias("_r")).select(
        "upload_id", "_r.phone", "_r.status", "_r.candidates", "_r.person_id")


def lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every upload through the stream against a finished load."""
    state = scratch_path(spark, "lookup-stream")
    index_path = os.path.join(state, "phone_index")
    write_phone_index(Load(spark, tables_dir), index_path)
    run_available(start_lookup(spark, tables_dir, state, index_path))
    return lookup_view(spark, state)
