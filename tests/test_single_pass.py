"""Tables about persons that need more than names and match keys are made in one pass over the lines."""

from __future__ import annotations

import pytest
from conftest import write_lines

from linkforge.plans import batch

# People made up for the test. The empty line is quarantined.
FILES = {"naukri": {"a.csv": ["h", 'Asha,a@ex.com,9000000001,pune,1,2,,"sql, Git,sql"', "", "Bina,b@ex.com,,,3,,,"]},
         "gig_workers": {"g.csv": ["h", "a@ex.com,Asha,900/hr,pune,active,go"]}}


@pytest.mark.parametrize("query,expected", [
    (batch.candidate_skills, [(1, "git", "naukri"), (1, "go", "gig_workers"), (1, "sql", "naukri")]),
    (batch.candidate_profiles, [(1, 1.0, 2.0, 900.0, None, "active", None, None), (2, 3.0, None, None, None, None, None, None)]),
    (batch.load_summary, [("cbnexus", 0, 0, 0, 0, 0, 0), ("gig_workers", 2, 1, 0, 0, 1, 0), ("naukri", 4, 2, 1, 2, 2, 0)]),
])
def test_lines_are_not_parsed_again_for_the_result(spark, tmp_path, query, expected):
    rows = query(spark, write_lines(spark, str(tmp_path), FILES))
    assert "_lines.parquet" not in rows._jdf.queryExecution().optimizedPlan().toString() + str(rows.inputFiles())
    assert sorted(map(tuple, rows.collect())) == expected
