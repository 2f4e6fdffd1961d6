"""Audio uploads: validation, metadata, identity lookup, submissions, gallery.

Cheap checks (size, extension) are column predicates on ``byte_size`` and
``original_filename``; only uploads that pass them reach the decoder, a
``mapInPandas`` over Arrow batches that reads ``content``. Identity lookup
is a join of the uploads with a per-phone summary of the person tables.
"""

from __future__ import annotations

import os

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.functions import wav
from linkforge.functions.normalize import file_extension, norm_phone
from linkforge.functions.text import ustrip
from linkforge.functions.wav import measure
from linkforge.operators.skew import attach_per_key
from linkforge.sources import objects
from linkforge.sources.objects import open_folder, shared_folder

# The Python tasks of this module (decode, object writes) are shipped by
# value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(wav)
cloudpickle.register_pickle_by_value(objects)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BYTES = 25 * 1024 * 1024  # per-file size limit (25 MiB)

# Extensions accepted on upload (an upload without extension is accepted too).
ALLOWED_EXTENSIONS = [".wav", ".mp3", ".m4a", ".ogg", ".webm", ".flac", ".aac"]

_DECODED = ("upload_id bigint, status string, duration_seconds double, "
            "sample_rate_khz double, channels int, bitrate_kbps double, loudness_db double")


def _decode_batches(batches):
    for pdf in batches:
        rows = []
        for uid, content, size in zip(pdf["upload_id"], pdf["content"], pdf["byte_size"]):
            m = measure(bytes(content) if content is not None else None, int(size))
            rows.append({"upload_id": int(uid), **m})
        yield pd.DataFrame(rows, columns=["upload_id", "status", "duration_seconds",
                                          "sample_rate_khz", "channels", "bitrate_kbps",
                                          "loudness_db"])


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Validation status and measured values of every upload.

    Columns: upload_id, ext, byte_size, status, duration_seconds,
    sample_rate_khz, channels, bitrate_kbps, loudness_db.
    """
    ext = file_extension("original_filename")
    size = F.col("byte_size")
    cheap = (F.when(size == 0, "empty")
             .when(size > MAX_BYTES, "too_large")
             .when((ext != "") & ~ext.isin(ALLOWED_EXTENSIONS), "unsupported_extension"))
    head = uploads.select("upload_id", ext.alias("ext"), "byte_size", cheap.alias("_cheap"))
    # Only uploads that pass the cheap checks are decoded; the filter sits
    # below the Python stage so no other bytes are shipped to it.
    passing = uploads.filter(
        (size > 0) & (size <= MAX_BYTES)
        & ((ext == "") | ext.isin(ALLOWED_EXTENSIONS))).select("upload_id", "content", "byte_size")
    decoded = passing.mapInPandas(_decode_batches, _DECODED)
    out = head.join(decoded, "upload_id", "left")
    return out.select(
        "upload_id", "ext", "byte_size",
        F.coalesce(F.col("_cheap"), F.col("status")).alias("status"),
        *[F.when(F.col("_cheap").isNull(), F.col(c)).alias(c)
          for c in ["duration_seconds", "sample_rate_khz", "channels", "bitrate_kbps",
                    "loudness_db"]])


def phone_index(person_phones: DataFrame, persons: DataFrame) -> DataFrame:
    """Per phone: how many persons list it and the smallest such person id,
    from person_phones, and separately from persons.primary_phone."""
    listed = person_phones.groupBy(F.col("phone_number").alias("phone")).agg(
        F.countDistinct("person_id").alias("listed_n"), F.min("person_id").alias("listed_id"))
    primary = (persons.filter(F.col("primary_phone") != "")
               .groupBy(F.col("primary_phone").alias("phone"))
               .agg(F.countDistinct("person_id").alias("primary_n"),
                    F.min("person_id").alias("primary_id")))
    return listed.join(primary, "phone", "full")


def identity_lookup(uploads: DataFrame, index: DataFrame) -> DataFrame:
    """One person per upload by the typed phone, or the reason there is none."""
    phone = norm_phone("entered_phone")
    base = uploads.select(
        "upload_id", phone.alias("phone"),
        (F.col("entered_name").isNull() | (ustrip(F.col("entered_name")) == "")).alias("_no_name"))
    ok = ~F.col("_no_name") & (F.col("phone") != "")
    j = attach_per_key(base, index, ["phone"], usable=ok)
    n = F.when(F.coalesce(F.col("listed_n"), F.lit(0)) > 0, F.col("listed_n")) \
        .otherwise(F.coalesce(F.col("primary_n"), F.lit(0)))
    pid = F.when(F.coalesce(F.col("listed_n"), F.lit(0)) > 0, F.col("listed_id")) \
        .otherwise(F.col("primary_id"))
    status = (F.when(F.col("_no_name"), "empty_name")
              .when(F.col("phone") == "", "invalid_phone")
              .when(n == 0, "not_found")
              .when(n == 1, "found")
              .otherwise("ambiguous"))
    return j.select(
        "upload_id", "phone", status.alias("status"),
        F.when(ok, n).otherwise(0).cast("int").alias("candidates"),
        F.when(ok & (n == 1), pid).cast("bigint").alias("person_id"))


SUBMISSION_COLUMNS = ["submission_id", "person_id", "original_filename", "file_size_bytes",
                      "duration_seconds", "sample_rate_khz", "bitrate_kbps", "loudness_db",
                      "created_at"]


def submissions(uploads: DataFrame, validation: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid uploads of uniquely identified persons, as submission rows."""
    ok = (validation.filter(F.col("status") == "ok")
          .select("upload_id", "duration_seconds", "sample_rate_khz", "bitrate_kbps",
                  "loudness_db"))
    found = lookup.filter(F.col("status") == "found").select("upload_id", "person_id")
    u = uploads.select("upload_id", "original_filename", "byte_size", "uploaded_at")
    return (u.join(found, "upload_id").join(ok, "upload_id")
            .select(F.col("upload_id").alias("submission_id"), "person_id", "original_filename",
                    F.col("byte_size").alias("file_size_bytes"), "duration_seconds",
                    "sample_rate_khz", "bitrate_kbps", "loudness_db",
                    F.col("uploaded_at").alias("created_at")))


def rejects(validation: DataFrame, lookup: DataFrame) -> DataFrame:
    """Uploads not stored: identity reason first, else the validation status."""
    j = validation.select("upload_id", F.col("status").alias("_v")).join(
        lookup.select("upload_id", F.col("status").alias("_i")), "upload_id")
    reason = F.when(F.col("_i") != "found", F.col("_i")).otherwise(F.col("_v"))
    return j.filter((F.col("_i") != "found") | (F.col("_v") != "ok")).select(
        "upload_id", reason.alias("reason"))


def gallery(subs: DataFrame, persons: DataFrame, person_phones: DataFrame) -> DataFrame:
    """Submissions newest first with the person's name and primary phone(s).

    One row per submission and primary phone. Persons with very many submissions
    are split over tasks.
    """
    subs = subs.checkpoint()  # so that uploads are decoded once
    sent = subs.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n"))
    total = subs.count()
    primary = person_phones.filter(F.col("is_primary")).select(
        "person_id", F.col("phone_number").alias("_pp"))
    named = persons.select("person_id", "canonical_name", "primary_phone", F.lit(True).alias("_known"))
    people = named.join(primary, "person_id", "left").join(sent, "person_id", "left_semi")
    j = attach_per_key(subs, people, ["person_id"], counts=sent, total=total).filter("_known")
    return j.select(
        "submission_id", "person_id", "canonical_name",
        F.coalesce(F.col("_pp"), F.col("primary_phone"), F.lit("")).alias("phone_number"),
        "original_filename", "duration_seconds", "loudness_db", "created_at",
        F.lit(total).cast("bigint").alias("total_submissions"),
    ).orderBy(F.col("created_at").desc(), F.col("submission_id").desc())


def resubmissions(subs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Submissions repeating an earlier one of the same person with identical bytes.

    Groups are keyed by (person, SHA-256 of the bytes, size); the earliest
    member is found by a grouped min (partial aggregation) and attached by a
    hot-key-split join, so a group of many copies never lands in one task.
    """
    digest = uploads.select(F.col("upload_id").alias("submission_id"),
                            F.sha2(F.col("content"), 256).alias("_h"),
                            F.col("byte_size").alias("_len"))
    s = subs.select("submission_id", "person_id", "created_at").join(digest, "submission_id")
    keys = ["person_id", "_h", "_len"]
    first = s.groupBy(*keys).agg(
        F.min(F.struct("created_at", "submission_id")).alias("_first"),
        F.count(F.lit(1)).alias("_n"))
    j = attach_per_key(s, first.drop("_n"), keys, counts=first.select(*keys, "_n"))
    return j.filter(F.col("_first.submission_id") != F.col("submission_id")).select(
        "submission_id", "person_id", F.col("_first.submission_id").alias("first_submission_id"))


def intake_receipts(intake: int, uploads: DataFrame, validation: DataFrame, lookup: DataFrame,
                    stored: DataFrame | None) -> DataFrame:
    """What becomes of each upload of an intake: 'rejected' with its reason,
    'stored', or 'repeated' if the person's same recording is stored already.

    ``stored`` (person_id, digest, stored_intake, stored_upload_id) lists the
    recordings of earlier intakes. Of equal new ones the earliest is stored. One
    recording may be sent any number of times; its copies are never gathered.
    """
    keys = ["person_id", "digest"]
    refused = rejects(validation, lookup).join(lookup.select("upload_id", "person_id"), "upload_id")
    fit = submissions(uploads, validation, lookup).select(F.col("submission_id").alias("upload_id"), "person_id", "created_at")
    sent = fit.join(uploads.select("upload_id", F.sha2("content", 256).alias("digest")), "upload_id").checkpoint()
    first = sent.groupBy(*keys).agg(F.min_by("upload_id", F.struct("created_at", "upload_id")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    origin = first.drop("_n").withColumn("stored_intake", F.lit(intake)).withColumnRenamed("_first", "stored_upload_id")
    if stored is not None:
        held = stored.select(*keys, F.struct("stored_intake", "stored_upload_id").alias("_held"))
        new = F.struct("stored_intake", "stored_upload_id")
        origin = origin.join(held, keys, "left").select(*keys, F.coalesce("_held", new).alias("_o")).select(*keys, "_o.*")
    accepted = attach_per_key(sent, origin, keys, counts=first.select(*keys, "_n"))
    own = (F.col("stored_intake") == intake) & (F.col("stored_upload_id") == F.col("upload_id"))
    columns = [F.lit(intake).alias("intake"), "upload_id", "outcome", "reason", "person_id", "stored_intake", "stored_upload_id", "digest"]
    return (accepted.withColumn("outcome", F.when(own, "stored").otherwise("repeated")).withColumn("reason", F.lit(None).cast("string"))
            .select(*columns)
            .unionByName(refused.withColumn("outcome", F.lit("rejected")).withColumn("stored_intake", F.lit(None).cast("int"))
                         .withColumn("stored_upload_id", F.lit(None).cast("bigint")).withColumn("digest", F.lit(None).cast("string"))
                         .select(*columns)))


def object_name() -> Column:
    """Name of a submission's recording: person, time in UTC, start of the bytes'
    hash, submission and extension. No two submissions share one."""
    moment = F.date_format(F.to_utc_timestamp("created_at", F.current_timezone()), "yyyyMMdd'T'HHmmss")
    ext = file_extension("original_filename")
    return F.concat(F.lit("audio_"), F.col("person_id").cast("string"), F.lit("_"), moment, F.lit("_"),
                    F.substring(F.sha2("content", 256), 1, 8), F.lit("-"), F.col("submission_id").cast("string"),
                    F.when(ext == "", ".wav").otherwise(ext))


def store_objects(accepted: DataFrame, store_dir: str) -> DataFrame:
    """Write the bytes of accepted submissions as objects under ``store_dir``.

    Runs in the executors, one file per submission; a retried task rewrites the
    same object. Returns (submission_id, object_name, stored_bytes).
    """
    folder = shared_folder(accepted.sparkSession, store_dir)

    def write(batches):
        fs, root = open_folder(folder)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf["object_name"], pdf["content"]):
                with fs.open_output_stream(os.path.join(root, name)) as f:
                    f.write(bytes(content))
                sizes.append(len(content))
            yield pdf[["submission_id", "object_name"]].assign(stored_bytes=sizes)

    return accepted.select("submission_id", "object_name", "content").mapInPandas(
        write, "submission_id bigint, object_name string, stored_bytes bigint")


def reconcile_store(stored_files: DataFrame, submission_rows: DataFrame) -> DataFrame:
    """Objects without a submission row and rows whose object is missing.

    ``stored_files``: a binaryFile listing (path, length) of the store;
    ``submission_rows``: (submission_id, object_name). Content is never read.
    """
    files = stored_files.select(
        F.element_at(F.split("path", "/"), -1).alias("object_name"),
        F.col("length").alias("object_bytes"))
    orphans = files.join(submission_rows, "object_name", "left_anti").select(
        "object_name", F.lit(None).cast("bigint").alias("submission_id"), "object_bytes",
        F.lit("object_without_row").alias("issue"))
    missing = submission_rows.join(files, "object_name", "left_anti").select(
        "object_name", "submission_id", F.lit(None).cast("bigint").alias("object_bytes"),
        F.lit("row_without_object").alias("issue"))
    return orphans.unionByName(missing)
