"""Classifier replies applied as they arrive.

Every micro-batch parses and validates its replies, maps them to persons
through the finished mapping table, writes rejects, and upserts the
classification table: the new version of the table is the previous one
merged with the batch's latest valid reply per person, where the newer
reply by (replied_at, reply_id) wins. An older reply arriving later
therefore never replaces a newer one, and a batch replayed after a restart
rewrites the same version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import canonical, classify, upsert
from linkforge.plans.load import Load
from linkforge.session import scratch_path
from linkforge.sources.landed import stream_table
from linkforge.streaming.sinks import read_batches, run_available, write_batch

_TABLE_SCHEMA = ("person_id bigint, category string, confidence double, reason string, "
                 "model string, replied_at timestamp, reply_id bigint, updated_batch bigint")
_VERSIONS_SCHEMA = "version bigint"


def _latest_version(spark: SparkSession, state_dir: str, before: int) -> int | None:
    log = read_batches(spark, os.path.join(state_dir, "versions"), _VERSIONS_SCHEMA)
    row = log.filter(F.col("version") < before).agg(F.max("version")).first()
    return None if row is None else row[0]


def _version_path(state_dir: str, v: int) -> str:
    return os.path.join(state_dir, "classifications", f"v={v}")


def start_replies(spark: SparkSession, tables_dir: str, state_dir: str, mappings_path: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    mappings = spark.read.parquet(mappings_path)
    replies = stream_table(spark, tables_dir, "classifier_replies", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        mapped = classify.map_replies(classify.parse_replies(batch), mappings)
        write_batch(classify.rejected(mapped), os.path.join(state_dir, "rejects"), batch_id)
        valid = mapped.filter(F.col("problem").isNull() & F.col("person_id").isNotNull())
        best = F.max_by(F.struct("category", "confidence", "reason", "model", "replied_at",
                                 "reply_id"), F.struct("replied_at", "reply_id"))
        latest = valid.groupBy("person_id").agg(best.alias("_b")).select(
            "person_id", "_b.*", F.lit(batch_id).cast("bigint").alias("updated_batch"))
        prev_v = _latest_version(spark, state_dir, batch_id)
        prev = (spark.read.parquet(_version_path(state_dir, prev_v)) if prev_v is not None
                else spark.createDataFrame([], _TABLE_SCHEMA))
        merged = upsert.upsert_latest(
            prev.withColumn("_ord", F.struct("replied_at", "reply_id")),
            latest.select(*prev.columns).withColumn("_ord", F.struct("replied_at", "reply_id")),
            ["person_id"], "_ord").drop("_ord")
        merged.write.mode("overwrite").parquet(_version_path(state_dir, batch_id))
        write_batch(spark.createDataFrame([(batch_id,)], _VERSIONS_SCHEMA),
                    os.path.join(state_dir, "versions"), batch_id)

    writer = (replies.writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def classification_view(spark: SparkSession, state_dir: str) -> DataFrame:
    v = _latest_version(spark, state_dir, 1 << 62)
    if v is None:
        return spark.createDataFrame([], _TABLE_SCHEMA).select(
            "person_id", "category", "confidence", "reason", "model")
    return spark.read.parquet(_version_path(state_dir, v)).select(
        "person_id", "category", "confidence", "reason", "model")


def classification_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every landed reply through the stream; return the classification table."""
    state = scratch_path(spark, "reply-stream")
    mappings_path = os.path.join(state, "mappings")
    canonical.person_source_mappings(Load(spark, tables_dir).members).write.parquet(
        mappings_path)
    run_available(start_replies(spark, tables_dir, state, mappings_path))
    return classification_view(spark, state)
