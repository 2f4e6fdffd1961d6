"""Streaming ingest: resume after a stop, late older deliveries, replays."""

from __future__ import annotations

import os
from datetime import datetime

from conftest import LINE_SCHEMA, TABLES

from linkforge.plans.load import Load
from linkforge.streaming.ingest import quarantine_view, staging_table, staging_view, start_ingest
from linkforge.streaming.sinks import run_available

# Made-up people for the test.
HEADER = {"naukri": "Full Name,Email,Phone,City,Experience,CTC,Applied,Skills",
          "gig_workers": "email_id,worker_name,rate,location,status,skill_tags",
          "cbnexus": "Name,Phone Number,City,Verified,Projects"}


def _append(spark, folder, source, fname, lines, landed):
    rows = [(fname, i, text, landed) for i, text in enumerate(lines, start=1)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(
        os.path.join(folder, f"{TABLES[source]}.parquet"))


def _staged_rows(df):
    return sorted(tuple(r) for r in df.select(
        "source_system", "source_file", "line_number", "raw_line_content").collect())


def test_resume_and_late_deliveries(spark, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    may, june, july = datetime(2026, 5, 1), datetime(2026, 6, 1), datetime(2026, 7, 1)
    _append(spark, folder, "naukri", "a1.csv",
            [HEADER["naukri"], "Asha Rao,asha@ex.com,9000000001,pune,2,4.2,,sql", ""], june)
    _append(spark, folder, "gig_workers", "g1.csv",
            [HEADER["gig_workers"], '"react, sql",dev@ex.com,Dev Roy,15k/month,Pune,paused'],
            june)
    _append(spark, folder, "cbnexus", "c1.csv",
            [HEADER["cbnexus"], "Name,Phone Number,City,Verified,Projects",
             "Bina Das,9000000013,Noida,N,0"], june)
    for q in start_ingest(spark, folder, state, max_files_per_trigger=1):
        run_available(q)
    first = _staged_rows(staging_view(spark, state))

    # After the stop: a corrected redelivery (newer), then an older delivery
    # of the same file that lands late, and a new file.
    _append(spark, folder, "naukri", "a1.csv",
            [HEADER["naukri"], "Asha Rao,asha@ex.com,9000000001,Pune,3,4.5,,sql",
             "Ravi K,ravi@ex.com,9000000002,delhi,1,3,,java"], july)
    _append(spark, folder, "naukri", "a1.csv",
            [HEADER["naukri"], "OLD,old@ex.com,1,x,0,0,,", "OLD2,,,,,,,"], may)
    _append(spark, folder, "cbnexus", "c2.csv",
            [HEADER["cbnexus"], "Dev Roy,9000000011,pune,yes,5"], july)
    for q in start_ingest(spark, folder, state, max_files_per_trigger=1):
        run_available(q)
    resumed = _staged_rows(staging_view(spark, state))

    load = Load(spark, folder)
    expected = sorted(_staged_rows(load.staged[s]) for s in load.staged)
    expected = sorted(r for part in expected for r in part)
    assert resumed == expected
    assert resumed != first
    for source, staged in load.staged.items():
        table = staging_table(spark, state, source).drop("landed_at")
        assert table.columns == staged.columns
        assert sorted(map(str, table.collect())) == sorted(map(str, staged.collect()))
    assert ("naukri", "a1.csv", 2, "Asha Rao,asha@ex.com,9000000001,Pune,3,4.5,,sql") in resumed

    q_rows = sorted(tuple(r) for r in quarantine_view(spark, state).select(
        "source_system", "file_name", "line_number", "issue_type").collect())
    assert ("cbnexus", "c1.csv", 2, "DUPLICATE_HEADER") in q_rows
    assert ("gig_workers", "g1.csv", 2, "COLUMN_SHIFT") in q_rows

    # A restart with nothing new changes nothing.
    for q in start_ingest(spark, folder, state, max_files_per_trigger=1):
        run_available(q)
    assert _staged_rows(staging_view(spark, state)) == resumed


REPLY_SCHEMA = ("reply_id bigint, replied_at timestamp, source_system string, file_name string, "
                "line_no int, model string, body string")


def test_reply_stream_keeps_newest_whatever_the_arrival_order(spark, tmp_path):
    from linkforge.streaming.replies import classification_view, start_replies

    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    mappings = str(tmp_path / "mappings")
    spark.createDataFrame(
        [(1, "naukri", "a.csv", 2, "HIGH_CONFIDENCE", "INITIAL_RECORD"),
         (2, "naukri", "a.csv", 3, "HIGH_CONFIDENCE", "INITIAL_RECORD")],
        "person_id bigint, source_system string, source_file string, "
        "source_line_number int, match_confidence string, match_rule_applied string",
    ).write.parquet(mappings)
    path = os.path.join(folder, "classifier_replies.parquet")

    def land(rows):
        # Made-up model replies for the test.
        spark.createDataFrame(rows, REPLY_SCHEMA).write.mode("append").parquet(path)

    def reply(rid, day, line, category, conf):
        body = f'{{"category": "{category}", "confidence": {conf}, "reason": "r{rid}"}}'
        return (rid, datetime(2026, 8, day), "naukri", "a.csv", line, "m", body)

    land([reply(10, 20, 2, "data", 0.9), reply(11, 20, 3, "backend", 0.6)])
    run_available(start_replies(spark, folder, state, mappings, max_files_per_trigger=1))
    # Older replies arrive after the newer ones, plus one unusable reply.
    land([reply(5, 10, 2, "web-dev", 0.4), reply(6, 10, 3, "other", 0.3),
          (7, datetime(2026, 8, 25), "naukri", "a.csv", 2, "m", "not json")])
    run_available(start_replies(spark, folder, state, mappings, max_files_per_trigger=1))
    got = {r.person_id: (r.category, r.confidence)
           for r in classification_view(spark, state).collect()}
    assert got == {1: ("data", 0.9), 2: ("backend", 0.6)}

    # A newer reply after a restart replaces the current one.
    land([reply(20, 28, 3, "ai-ml", 0.8)])
    run_available(start_replies(spark, folder, state, mappings, max_files_per_trigger=1))
    got = {r.person_id: (r.category, r.confidence)
           for r in classification_view(spark, state).collect()}
    assert got == {1: ("data", 0.9), 2: ("ai-ml", 0.8)}
