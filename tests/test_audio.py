"""Upload validation and WAV metadata on uploads built in the test."""

from __future__ import annotations

import hashlib
import io
import os
import wave
from datetime import datetime

import numpy as np
import pytest

from pyspark.sql import functions as F

from linkforge.operators import audio

UPLOAD_SCHEMA = ("upload_id bigint, uploaded_at timestamp, entered_name string, "
                 "entered_phone string, original_filename string, byte_size bigint, "
                 "content binary")


def wav_bytes(samples: np.ndarray, rate: int, channels: int = 1, width: int = 2) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(samples.tobytes())
    return buf.getvalue()


def saw_wave() -> bytes:
    """1.5 s of a 16-bit mono saw tooth at 44.1 kHz: 10000 * (i mod 44) / 44."""
    i = np.arange(int(1.5 * 44100))
    return wav_bytes((10000 * (i % 44) // 44).astype("<i2"), 44100)


@pytest.fixture(scope="module")
def upload_dir(spark, tmp_path_factory):
    saw = saw_wave()
    silent8 = wav_bytes(np.full(8000, 128, dtype=np.uint8), 8000, width=1)
    stereo = wav_bytes(np.zeros(2 * 4000, dtype="<i2"), 8000, channels=2)
    header_only = wav_bytes(np.zeros(0, dtype="<i2"), 16000)
    rows = [
        (1, "saw.wav", len(saw), saw),
        (2, "silent.WAV", len(silent8), silent8),
        (3, "stereo", len(stereo), stereo),
        (4, "empty.wav", 0, b""),
        (5, "notes.txt", 12, b"not an audio"),
        (6, "noise.mp3", 64, bytes(range(64))),
        (7, "header.wav", len(header_only), header_only),
        (8, "cut.wav", 30, saw[:30]),
        # byte_size as reported by the form; the bytes must not be read for it
        (9, "big.wav", 26214401, b"RIFF"),
    ]
    data = [(uid, datetime(2026, 5, 1, 12, uid), "Made Up Name", "9000000001", name, size,
             bytearray(content)) for uid, name, size, content in rows]
    folder = str(tmp_path_factory.mktemp("uploads"))
    spark.createDataFrame(data, UPLOAD_SCHEMA).write.parquet(
        os.path.join(folder, "audio_uploads.parquet"))
    return folder


def test_gallery_phones(spark):
    """Persons and phones made up for the test: two primary phones, only one on the person, none, and an unknown person."""
    from linkforge.operators.audio import gallery

    subs = spark.range(40).selectExpr("id AS submission_id", "if(id < 36, 1, id - 34) AS person_id", "'a.wav' AS original_filename",
                                      "1.5D AS duration_seconds", "-9D AS loudness_db", "timestamp_seconds(id div 2) AS created_at")
    persons = spark.createDataFrame([(1, "Asha", "91"), (2, "Bina", "92"), (3, "Chetan", None), (4, "Dev", "94")],
                                    "person_id bigint, canonical_name string, primary_phone string")
    phones = spark.createDataFrame([(1, "81", True), (1, "82", True), (1, "83", False), (2, "84", False), (4, "85", True)],
                                   "person_id bigint, phone_number string, is_primary boolean")
    got = gallery(subs, persons, phones).collect()
    want = {(i, "Asha", p) for i in range(36) for p in ("81", "82")} | {(36, "Bina", "92"), (37, "Chetan", ""), (38, "Dev", "85")}
    assert len(got) == len(want) and {(r.submission_id, r.canonical_name, r.phone_number) for r in got} == want
    assert [r.submission_id for r in got] == sorted((r.submission_id for r in got), reverse=True)
    assert {r.total_submissions for r in got} == {40}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_object_names(spark):
    """The name tells person, UTC time, bytes, submission and extension."""
    rows = [(77, 18, "2026-07-04 09:15:02.9+00:00", "a.WAV", b"x"), (78, 18, "2026-07-04 09:15:02.9+00:00", "noext", b"x")]
    subs = spark.createDataFrame(rows, "submission_id bigint, person_id bigint, t string, original_filename string, content binary") \
        .withColumn("created_at", F.col("t").cast("timestamp"))
    digest = hashlib.sha256(b"x").hexdigest()[:8]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r[0] for r in subs.orderBy("submission_id").select(audio.object_name()).collect()] == [
                f"audio_18_20260704T091502_{digest}-77.wav", f"audio_18_20260704T091502_{digest}-78.wav"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_resubmissions_and_store_mismatches(spark, tmp_path):
    """The later of two equal recordings of a person is listed; a lost object and a stray one are found."""
    subs = spark.createDataFrame([(1, 5, 10), (2, 5, 20), (3, 6, 30), (4, 5, 5)], "submission_id bigint, person_id bigint, t int") \
        .selectExpr("submission_id", "person_id", "timestamp_seconds(t) created_at")
    sent = spark.createDataFrame([(1, b"same", 4), (2, b"same", 4), (3, b"same", 4), (4, b"else", 4)], "upload_id bigint, content binary, byte_size bigint")
    assert [tuple(r) for r in audio.resubmissions(subs, sent).collect()] == [(2, 5, 1)]
    files = spark.createDataFrame([("s3a://store/kept.wav", 3), ("s3a://store/stray.wav", 4)], "path string, length bigint")
    rows = spark.createDataFrame([(1, "kept.wav"), (2, "lost.wav")], "submission_id bigint, object_name string")
    assert sorted(tuple(r) for r in audio.reconcile_store(files, rows).collect()) == [
        ("lost.wav", 2, None, "row_without_object"), ("stray.wav", None, 4, "object_without_row")]


def test_store_paths_resolve_as_spark_resolves_them(spark, tmp_path):
    """A path without a scheme lies on the default file system, here one that maps /shared to a folder."""
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.viewfs.mounttable.people.link./shared", tmp_path.as_uri())
        conf.set("fs.defaultFS", "viewfs://people/")
        accepted = spark.createDataFrame([(1, "a.wav", bytearray(b"made up"))], "submission_id bigint, object_name string, content binary")
        stored = audio.store_objects(accepted, "/shared/audio")
    finally:
        conf.set("fs.defaultFS", before)
    assert [tuple(r) for r in stored.collect()] == [(1, "a.wav", 7)]
    assert (tmp_path / "audio" / "a.wav").read_bytes() == b"made up"
