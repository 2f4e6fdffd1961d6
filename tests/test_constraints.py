"""Rule checks of a load's tables, on rows damaged on purpose."""

from __future__ import annotations

from conftest import write_lines
from pyspark.sql import functions as F

from linkforge.plans import jobs
from linkforge.plans.published import run_path


def test_rows_of_unknown_persons_are_counted(spark, tmp_path):
    """People made up for the test; three mapping rows are given to persons that don't exist."""
    tables, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    write_lines(spark, tables, {"naukri": {"a.csv": ["h", "Asha,a@ex.com,9000000001,pune,1,2,,sql", "Bina,b@ex.com,,,,,,"]}})
    run = jobs.run_load(spark, tables, warehouse)
    assert jobs._violations(spark, warehouse, run).count() == 0
    path = run_path(warehouse, run, "person_source_mappings")
    row = spark.read.parquet(path).limit(1)
    lost = row.crossJoin(spark.range(3)).withColumn("person_id", F.when(F.col("id") < 2, 98).otherwise(99).cast("bigint"))
    lost.withColumn("line_number" if "line_number" in row.columns else "source_line_number", (F.col("id") + 50).cast("int")).drop("id").write.mode("append").parquet(path)
    found = {(r.table_name, r.constraint): r.violations for r in jobs._violations(spark, warehouse, run).collect()}
    assert found == {("person_source_mappings", "foreign_key"): 3}
