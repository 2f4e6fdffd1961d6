from __future__ import annotations

import base64
import glob
import hashlib

import corpus_rows as rows
from linkforge.llm.warc_store import read_archives, write_archives
from linkforge.session import scratch_path


def pages(spark, payloads: list[str | None]):
    return spark.createDataFrame([(i, None if i % 7 == 3 else f"https://example.org/a b\n{i}", p, "x") for i, p in enumerate(payloads)],
                                 "page_id bigint, url string, html string, payload string")


def round_trip(spark, table, **options):
    path = scratch_path(spark, "archives")
    write_archives(table, path, **options)
    return path, read_archives(spark, path).collect()


def test_payloads_come_back(spark):
    payloads = rows.ODD_TEXTS + [f"<html><body class='x'>{t}</body></html>\r\n\r\n" for t in rows.texts(200)] + ["copy"] * 30 + [rows.long_text()]
    path, found = round_trip(spark, pages(spark, payloads))
    plain = [(p or "").encode() for p in payloads]
    stored = {r.record_id: bytes(r.payload) for r in found if r.record_type == "response"}
    assert len(found) == len(payloads)
    for r in found:
        own, first = plain[r.record_id], plain.index(plain[r.record_id])
        assert r.payload_bytes == len(own) and r.payload_digest == base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if r.record_id == first else ("revisit", first))
        assert stored[first] == own
    archives = [open(f, "rb").read() for f in glob.glob(path.removeprefix("file:") + "/*.warc.zst")]
    assert archives and all(a[:4] == bytes.fromhex("5d2a4d18") for a in archives)


def test_short_payloads_may_be_stored_again(spark):
    _, found = round_trip(spark, pages(spark, ["ab", "ab", "abcd", "abcd"]), least_revisit=3)
    assert sorted((r.record_id, r.record_type) for r in found) == [(0, "response"), (1, "response"), (2, "response"), (3, "revisit")]


def test_empty_table(spark):
    assert round_trip(spark, pages(spark, ["a"]).limit(0))[1] == []
