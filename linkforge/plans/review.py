"""Reports for people who review matches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkforge.operators import confidence, near_names
from linkforge.plans.load import Load
from linkforge.plans.yearly import all_lines
from linkforge.session import scratch_path


def store_match_probabilities(load: Load, store: str) -> DataFrame:
    """Probabilities of all matches of a load, written to ``store`` beside the weights they come from."""
    matches, weights = confidence.match_probabilities(load.members)
    fields = [("true matches", weights.share, None), *zip(confidence.FIELDS, weights.true, weights.false)]
    load.spark.createDataFrame(fields, "name string, in_true double, in_false double").coalesce(1).write.parquet(os.path.join(store, "match_weights"))
    matches.write.parquet(os.path.join(store, "match_probabilities"))
    return load.spark.read.parquet(os.path.join(store, "match_probabilities"))


def match_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each matched record belongs to the same person as the one it was matched with."""
    return store_match_probabilities(Load(spark, tables_dir), scratch_path(spark, "matches"))


def misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons that may be stored twice, as their name is one letter away from another one in the city."""
    return near_names.misspelt_names(Load(spark, all_lines(spark, tables_dir)).table("persons"))
