"""How many different identifiers sources deliver, from one summary per delivery.

A summary holds a HyperLogLog sketch for every kind of identifier. Sketches merge
without loss, so totals over any deliveries need the summaries alone, which stay
small however many lines a file has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY = ["source_system", "source_file", "landed_at"]
#: Sketches have 2**14 cells: a standard error of 0.8 %.
PRECISION = 14


def summarize(records: DataFrame) -> DataFrame:
    """One row per delivery and kind of identifier it holds, with its sketch.

    ``records`` are normalized records with their ``landed_at``. An identifier
    counts if it isn't empty; a name and city count together.
    """
    both = F.when((F.col("kn") != "") & (F.col("kc") != ""), F.concat_ws("\0", "kn", "kc"))
    values = {"email": F.when(F.col("e") != "", F.col("e")), "phone": F.when(F.col("p") != "", F.col("p")), "name_city": both}
    wide = records.groupBy(*DELIVERY).agg(*[F.hll_sketch_agg(v, F.lit(PRECISION)).alias(kind) for kind, v in values.items()])
    kinds = F.array(*[F.struct(F.lit(kind).alias("id_kind"), F.col(kind).alias("sketch")) for kind in values])
    return wide.select(*DELIVERY, F.inline(kinds)).filter(F.hll_sketch_estimate("sketch") > 0)


def monthly_growth(summaries: DataFrame) -> DataFrame:
    """Estimated distinct identifiers of each month (UTC) with a delivery, and of all months up to it."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    months = summaries.groupBy("source_system", "id_kind", F.trunc(day, "month").alias("month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("source_system", "id_kind").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("_all", F.hll_union_agg("sketch").over(so_far)).select(
        "source_system", "id_kind", "month", F.hll_sketch_estimate("sketch").cast("double").alias("in_month"),
        F.hll_sketch_estimate("_all").cast("double").alias("to_date"))
