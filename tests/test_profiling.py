"""Profiling queries checked against exact counts computed in the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkforge.plans import batch
from linkforge.plans.load import Load


def test_cardinality_estimates_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r.source_system, r.id_kind): r.approx_distinct
           for r in batch.identifier_cardinality_approx(spark, folder).collect()}
    rec = Load(spark, folder).records
    exact = {}
    for kind, col, ok in [("email", F.col("e"), F.col("e") != ""),
                          ("phone", F.col("p"), F.col("p") != ""),
                          ("name_city", F.struct("kn", "kc"),
                           (F.col("kn") != "") & (F.col("kc") != ""))]:
        for r in rec.filter(ok).groupBy("source_system").agg(
                F.countDistinct(col).alias("n")).collect():
            exact[(r.source_system, kind)] = r.n
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
