"""Connected components of a graph of links, by alternating stars.

Each round first links every node's larger neighbours to its smallest one, then
every node's smaller neighbours. The graph stays connected as before and ends
as stars around the smallest node of each component, after some log2 of its
diameter rounds. A round is a grouped minimum and a join on narrow rows, and its
result is checkpointed. The minima are checkpointed before they are joined, so
that adaptive execution can split the rows of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``links`` holds pairs of bigint nodes ``a`` and ``b``. Returns ``node`` and
    ``component``, its smallest node, for every node but the smallest ones."""
    checkpoint_dir(links.sparkSession)
    stars = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).checkpoint()
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        low = larger.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        stars = (larger.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct().checkpoint())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
