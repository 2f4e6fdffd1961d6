"""Where records come from follows from their place in the global order."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkforge.operators import records
from linkforge.operators.staging import classify_lines, staged_rows


def test_places_and_lineage_without_a_shuffle_of_lines(spark):
    # Made-up files for the test.
    files = spark.createDataFrame([(3, "a.csv"), (1, "b.csv"), (1, "a.csv")], "rank int, source_file string")
    rows = files.withColumn("line_number", F.explode(F.array(*[F.lit(n) for n in (2, -2**31, 2**31 - 1)])))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        placed = records.with_order(rows, (numbered := records.number_files(files)))
        back = records.with_lineage(placed.select("o", "rank"), numbered)
        plan = back._jdf.queryExecution().executedPlan().toString()
        found = [tuple(r) for r in back.orderBy("o").select("rank", "source_system", "source_file", "line_number").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found == [(rank, system, file, n) for rank, system, file in ((1, "naukri", "a.csv"), (1, "naukri", "b.csv"), (3, "cbnexus", "a.csv"))
                     for n in (-2**31, 2, 2**31 - 1)]


def test_the_email_check_of_shifted_rows_runs_once(spark):
    lines = spark.createDataFrame([("g.csv", 2, "a,b")], "file_name string, line_no int, line string").withColumn("landed_at", F.current_timestamp())
    rows = staged_rows(classify_lines(lines, "gig_workers"), "gig_workers")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(lower") == 2  # one for each of two fields
