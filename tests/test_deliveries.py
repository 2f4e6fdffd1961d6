"""CSV deliveries taken in one after another, against a plain dictionary of what is staged."""

from __future__ import annotations

from datetime import datetime, timedelta

from conftest import TABLES, contents

from linkforge.plans import deliveries, jobs
from linkforge.plans.published import PublishedLoad
from linkforge.sources.delivered import land_lines, write_landed

SCHEMA = "file_id bigint, source_system string, file_name string, landed_at timestamp, content binary"
# Files made up for the test: a corrected, a blanked and a restored record, a shorter
# delivery, an empty file, a note over two lines, and a source that is not known.
FILES = [("naukri", "a.csv", "h\nAsha,a@ex.com,9000000001,pune,1,2,,sql\nBina,b@ex.com,,,,,,\n"),
         ("naukri", "a.csv", "h\nAsha,a@ex.com,9000000001,pune,1,2,,sql\n,,,\nChetan,c@ex.com,,,,,,\"two\nlines\"\n"),
         ("gig_workers", "a.csv", "h\nsql,b@ex.com,Bina,5/hr,Noida,on\n"),
         ("naukri", "a.csv", "h\nAsha,a@ex.com,9000000009,pune,1,2,,sql\nBina,b@ex.com,,,,,,\n"),
         ("cbnexus", "c.csv", ""), ("cbnexus", "c.csv", "h\nName,Phone Number,City\nAsha,9000000009,Pune,Y,2"),
         ("fax", "f.csv", "h\nx\n"), ("naukri", "a.csv", "h\n")]
WANT = {1: (2, 0, 2, 0, 0), 2: (3, 1, 1, 0, 1), 3: (1, 0, 1, 0, 0), 4: (2, 0, 1, 1, 0), 5: (0,) * 5, 6: (2, 1, 1, 0, 0), 8: (0,) * 5}


def delivered(spark):
    rows = [(i, s, f, datetime(2026, 3, 1) + timedelta(days=i), bytearray(text.encode())) for i, (s, f, text) in enumerate(FILES, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_deliveries_in_one_or_several_runs(spark, tmp_path):
    files = delivered(spark)
    for name, steps in {"once": [8], "twice": [3, 8]}.items():
        for last in steps:
            deliveries.load_deliveries(spark, files.filter(f"file_id <= {last}"), str(tmp_path / name))
        report = deliveries.delivery_report(spark, str(tmp_path / name))
        assert {r.file_id: tuple(r)[4:] for r in report.collect()} == WANT
    once, twice = (contents(PublishedLoad(spark, str(tmp_path / n))) for n in ("once", "twice"))
    assert once == twice

    write_landed(land_lines(files), str(tmp_path / "tables"))
    run = jobs.run_load(spark, str(tmp_path / "tables"), str(tmp_path / "plain"))
    assert contents(PublishedLoad(spark, str(tmp_path / "plain"), run)) == once

    deliveries.load_deliveries(spark, files, str(tmp_path / "once"))
    assert contents(PublishedLoad(spark, str(tmp_path / "once"))) == once
    assert deliveries.delivery_report(spark, str(tmp_path / "once")).count() == len(WANT)
    assert set(TABLES) == {s for s, _, _ in FILES} - {"fax"}
