from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from linkforge.session import build_session

LINE_SCHEMA = "file_name string, line_no int, line string, landed_at timestamp"
TABLES = {"naukri": "applicant_lines", "gig_workers": "gig_lines", "cbnexus": "contact_lines"}


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def write_lines(spark, folder: str, files: dict[str, dict[str, list[str]]],
                landed: datetime = datetime(2026, 3, 1)) -> str:
    """Write landed line tables from {source: {file_name: [line, ...]}}; line 1
    of each list is the header. Sources without files get empty tables."""
    for source, table in TABLES.items():
        rows = []
        for i, (fname, lines) in enumerate(sorted(files.get(source, {}).items())):
            for n, text in enumerate(lines, start=1):
                rows.append((fname, n, text, landed + timedelta(minutes=i)))
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder


def read_rows(spark, folder: str, table: str):
    """(file_name, line_no, line, landed_at) tuples of a landed line table."""
    return [tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
            .select("file_name", "line_no", "line", "landed_at").collect()]


def contents(load) -> dict[str, list[str]]:
    """Rows of every table of a finished load without columns about the run. Persons are
    numbered by their creating records, so that loads which gave other ids compare equal."""
    from linkforge.plans.load import LOAD_TABLES

    creating = load.table("members").filter("parent = place").orderBy("place").select("person_id").collect()
    number = {r.person_id: i for i, r in enumerate(creating, 1)}
    rows = {t: [r.asDict() for r in load.table(t).drop("load_id", "landed_at").collect()] for t in LOAD_TABLES}
    return {t: sorted(str(r | {"person_id": number[r["person_id"]]} if "person_id" in r else r) for r in found) for t, found in rows.items()}
