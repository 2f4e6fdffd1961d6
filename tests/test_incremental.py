"""Incremental load: later deliveries merged into a published run give the
same mappings as a full run, also when a later delivery blanks a line."""

from __future__ import annotations

import glob
import os
import time
from datetime import datetime

import pytest
from conftest import LINE_SCHEMA, TABLES, contents

from linkforge.plans import batch, jobs
from linkforge.plans.published import PublishedLoad
from linkforge.session import Scratch, checkpoint_dir, free_files

# Made-up people for the test.
HEADER = {"naukri": "Full Name,Email,Phone,City,Experience,CTC,Applied,Skills",
          "gig_workers": "email_id,worker_name,rate,location,status,skill_tags",
          "cbnexus": "Name,Phone Number,City,Verified,Projects"}


def _land(spark, folder, rows_by_source):
    for source, table in TABLES.items():
        rows = rows_by_source.get(source, [])
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(
            os.path.join(folder, f"{table}.parquet"))


def _delivery(fname, source, lines, landed):
    return [(fname, i, text, landed) for i, text in enumerate([HEADER[source], *lines], 1)]


def test_incremental_equals_full_run(spark, tmp_path):
    folder = str(tmp_path / "tables")
    may, aug = datetime(2026, 5, 1), datetime(2026, 8, 1)
    _land(spark, folder, {
        "naukri": _delivery("b.csv", "naukri", [
            "Asha Rao,asha@ex.com,9000000001,pune,2,4.2,,sql",
            "Bina Das,bina@ex.com,9000000002,noida,1,3,,java",
            "Chetan,chetan@ex.com,9000000003,pune,1,3,,go"], may),
        "gig_workers": _delivery("g.csv", "gig_workers", [
            "bina@ex.com,Bina Das,500/hr,Noida,active,java"], may),
        "cbnexus": _delivery("c.csv", "cbnexus", ["Chetan,9000000003,Pune,Y,2"], may),
    })
    _land(spark, folder, {
        # The later delivery blanks line 2 and corrects line 3; a late file
        # sorts before the earlier one.
        "naukri": _delivery("b.csv", "naukri", [
            ",,,,,,,",
            "Bina Das,bina.new@ex.com,9000000002,noida,1,3,,java",
            "Chetan,chetan@ex.com,9000000003,pune,1,3,,go"], aug)
                  + _delivery("a.csv", "naukri", [
                      "Asha Rao,asha@ex.com,9000000009,pune,5,6,,sql"], aug),
    })
    full = sorted(tuple(r) for r in batch.person_source_mappings(spark, folder).collect())
    inc = sorted(tuple(r) for r in jobs.incremental_resolve(spark, folder).collect())
    assert inc == full
    assert not any(r[1] == "naukri" and r[2] == "b.csv" and r[3] == 2 for r in inc)


def test_landing_filter_reaches_the_scan(spark, data_dir):
    """An earlier-load state reads only the deliveries it needs: the landing
    filter is pushed into the Parquet scan of every line table."""
    from linkforge.plans.load import Load

    load = Load(spark, os.path.join(data_dir, "sf0.001"), landed_before="2026-07-01 00:00:00")
    for source in load.staged:
        plan = load.staged[source]._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert scans and all("LessThan(landed_at" in line for line in scans), source


def test_late_old_deliveries_and_corrections_equal_a_full_run(spark, tmp_path):
    folder, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    march, may, aug = datetime(2026, 3, 1), datetime(2026, 5, 1), datetime(2026, 8, 1)
    _land(spark, folder, {
        "naukri": _delivery("b.csv", "naukri", ["Asha Rao,asha@ex.com,9000000001,pune,2,4.2,,sql", ",,,", "Same,same@ex.com,,,,,,"], may),
        "cbnexus": _delivery("c.csv", "cbnexus", ["Chetan,9000000003,Pune,Y,2"], aug)})
    first = jobs.run_load(spark, folder, warehouse)
    _land(spark, folder, {
        # An older version of b.csv that arrives late, a correction of its blank
        # line, and a file that landed before everything loaded so far.
        "naukri": _delivery("b.csv", "naukri", ["Old,old@ex.com,,,,,,", "Old,old2@ex.com,,,,,,"], march)
                  + [("b.csv", 3, "Bina Das,bina@ex.com,9000000002,noida,1,3,,java", aug)]
                  + _delivery("a.csv", "naukri", ["Late,asha@ex.com,9000000009,pune,5,6,,sql"], march)})
    second = jobs.run_load(spark, folder, warehouse)
    full = jobs.run_load(spark, folder, str(tmp_path / "other"), reset=True)
    assert contents(PublishedLoad(spark, warehouse, second)) == contents(PublishedLoad(spark, str(tmp_path / "other"), full))
    origin = {r.raw_email: r.load_id for r in jobs.read_run(spark, warehouse, second, "raw_source1_naukri").collect()}
    assert origin["same@ex.com"] == first and origin["bina@ex.com"] == second


def test_unreadable_manifest_is_an_error(spark, tmp_path):
    assert jobs.latest_run(spark, str(tmp_path)) is None
    (tmp_path / "published").mkdir()
    (tmp_path / "published" / "part-0.parquet").write_bytes(b"made up for the test, not Parquet")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        jobs.latest_run(spark, str(tmp_path))


def test_planted_faults_are_reported(spark, tmp_path):
    """A sound load has no violation; a null key, a repeated row and a lost person are found."""
    folder, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    _land(spark, folder, {"naukri": _delivery("b.csv", "naukri", ["Asha Rao,asha@ex.com,9000000001,pune,2,4.2,,sql"], datetime(2026, 5, 1))})
    run = jobs.run_load(spark, folder, warehouse)
    assert jobs._violations(spark, warehouse, run).count() == 0
    emails = jobs.read_run(spark, warehouse, run, "person_emails")
    planted = emails.selectExpr("person_id", "email_address", "is_primary", "source_system", "load_id").union(
        emails.selectExpr("99L", "cast(null as string)", "is_primary", "source_system", "load_id"))
    planted.write.mode("append").parquet(os.path.join(warehouse, "runs", run, "person_emails"))
    assert {tuple(r) for r in jobs._violations(spark, warehouse, run).collect()} == {
        ("person_emails", "not_null", "person_id, email_address", 1), ("person_emails", "unique", "person_id, email_address", 2),
        ("person_emails", "foreign_key", "person_id", 1)}


def test_files_of_finished_steps_can_be_freed(spark):
    folder = checkpoint_dir(spark)
    held = lambda: {p for p in glob.glob(os.path.join(folder.removeprefix("file:"), "**", "rdd-*"), recursive=True)}
    before = held()
    rows = spark.range(10).checkpoint()
    new = held() - before
    assert new
    del rows
    until = time.time() + 30
    while new & held() and time.time() < until:
        free_files(spark)
        time.sleep(0.5)
    assert not new & held()


def test_tables_differ_if_a_row_is_there_more_often(spark):
    once, twice = spark.sql("SELECT 1 AS a, null AS b"), spark.sql("SELECT explode(array(1, 1)) AS a, null AS b")
    assert jobs._same_rows(twice, twice) and not jobs._same_rows(once, twice)


def test_steps_of_a_job_take_little_disk_and_are_deleted(spark):
    """Wide rows take less than a quarter of a checkpoint's disk, and none after the job."""
    size = lambda folder: sum(os.path.getsize(p) for p in glob.glob(os.path.join(folder.removeprefix("file:"), "**", "*"), recursive=True) if os.path.isfile(p))
    rows = spark.range(20_000).selectExpr("id", "struct(id % 3 AS a, repeat('file', 9) AS b) AS place", "array('x', null) AS c")
    before = size(checkpoint_dir(spark))
    checkpoint = rows.checkpoint()
    full = size(checkpoint_dir(spark)) - before
    with Scratch(spark) as steps:
        kept = steps.keep(rows)
        assert kept.dtypes == rows.dtypes and _same(kept, checkpoint)
        assert 0 < size(steps.folder) < full / 4
    assert size(steps.folder) == 0


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
