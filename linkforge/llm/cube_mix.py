"""Mixing sources to target weights by balanced sampling (the cube method).

A source's target says how often each of its documents is wanted on average:
the whole part is taken for sure, the fraction is an inclusion probability. The
cube method moves these probabilities along directions that change neither the
expected number of words nor that of documents, until each is 0 or 1. What is
left at the end, ``LEFT`` documents at most, is landed on the best combination.

Large sources are dealt into parts of about ``PART`` documents that fly side by
side; their remains fly together in the next round. Only ids and sizes move.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.session import checkpoint_dir

PART = 4_000
LEFT = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float = 2.0) -> np.ndarray:
    """Deal ``total`` out by weight. Nobody gets more than ``most`` times its size;
    what is above goes to the others by weight."""
    limit, weights = most * np.asarray(sizes, float), np.asarray(weights, float)
    full, target = limit <= 0, np.zeros(len(limit))
    while not full.all():
        target = np.where(full, limit, max(0.0, total - limit[full].sum()) * weights / weights[~full].sum())
        above = ~full & (target > limit)
        if not above.any():
            return target
        full |= above
    return limit


def fly(sizes: np.ndarray, chance: np.ndarray, rng: np.random.Generator, left: int = LEFT) -> np.ndarray:
    """Round the probabilities to 0 or 1, all but ``left`` of them, and keep both
    their sum and the expected size. Large documents are settled first; a few of
    all sizes wait until the end, so that what is left can be combined well."""
    out, eps = chance.astype(float).tolist(), 1e-9
    size = sizes.astype(float).tolist()
    waiting = [i for i in np.argsort(sizes, kind="stable").tolist() if eps < out[i] < 1 - eps]
    last = {waiting[int(k)] for k in np.linspace(0.1, 0.9, left - 3) * (len(waiting) - 1)} if waiting else set()
    waiting = [i for i in waiting if i in last] + [i for i in waiting if i not in last]
    draws = iter(rng.random(2 * len(waiting) + 8).tolist())
    active = [waiting.pop() for _ in range(min(3, len(waiting)))]
    while len(active) == 3 and len(waiting) + 3 > left:
        a, b, c = active
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - out[i]) / m if m > 0 else out[i] / -m for i, m in zip(active, move) if m)
        down = min(out[i] / m if m > 0 else (1 - out[i]) / -m for i, m in zip(active, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for i, m in zip(active, move):
            out[i] += step * m
        still = [i for i in active if eps < out[i] < 1 - eps]
        if len(still) == 3:  # rounding hid the bound that was met
            i = min(active, key=lambda i: min(out[i], 1 - out[i]))
            still.remove(i)
        for i in set(active) - set(still):
            out[i] = float(round(out[i]))
        active = still + [waiting.pop() for _ in range(min(3 - len(still), len(waiting)))]
    return np.array(out)


def land(sizes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Settle the last few: the combination nearest to the expected size, then number."""
    out, open_ = chance.copy(), np.flatnonzero((chance > 1e-9) & (chance < 1 - 1e-9))
    if len(open_):
        choices = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
        off = choices - chance[open_]
        out[open_] = choices[np.lexsort([np.abs(off.sum(1)), np.round(np.abs(off @ sizes[open_]), 6)])[0]]
    return np.round(out)


def _settle(key: tuple, rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Fly one part; the only part of a source also lands."""
    source, part, parts = key
    rows = rows.sort_values(["size", "unit"], kind="stable")
    rng = np.random.default_rng([seed, zlib.crc32(str(source).encode()), int(part), int(parts)])
    sizes = rows["size"].to_numpy(float)
    chance = fly(sizes, rows["chance"].to_numpy(float), rng)
    return rows.assign(chance=land(sizes, chance) if parts == 1 else np.where(chance < 1e-9, 0.0, np.where(chance > 1 - 1e-9, 1.0, chance)))


def balanced_mix(docs: DataFrame, weigh: Callable[[list], Sequence[float]], volume: float = 1.5, most: float = 2.0,
                 id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    ``weigh`` gives a weight for each source, from the list of all sources in
    code point order, null last. The mix holds ``volume`` times all words, and at
    most ``most`` times those of a source. Returns one row per id and source: both,
    ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``copies`` and ``taken`` (``size * copies``). Rows that share an id and source
    are one document with the sum of their sizes. Texts without words have size
    0. Reruns give the same mix. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    units = (docs.select(F.col(id_col).alias("unit"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"))
             .groupBy("unit", "source").agg(F.sum("size").alias("size")).checkpoint())
    sources = sorted(units.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    targets = share_out([r["size"] for r in sources], weigh([r.source for r in sources]), volume * sum(r["size"] for r in sources), most)
    known = spark.createDataFrame([(r.source, r["size"], float(t), -(-r.n // PART)) for r, t in zip(sources, targets)],
                                  "_source string, source_size bigint, target double, parts bigint")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_ = (units.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_source")))
             .select("unit", "source", "size", "source_size", "target", "parts", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("chance")))
    done = []
    most_parts = max([-(-r.n // PART) for r in sources], default=1)
    while True:
        part = F.pmod(F.xxhash64("unit", F.lit(most_parts)), F.col("parts"))
        flown = (open_.withColumn("part", part).groupBy("source", "part", "parts")
                 .applyInPandas(lambda key, rows: _settle(key, rows, seed), open_.withColumn("part", part).schema).drop("part").checkpoint())
        if most_parts == 1:
            done.append(flown)
            break
        settled = (F.col("parts") == 1) | F.col("chance").isin(0.0, 1.0)
        done.append(flown.filter(settled))
        open_ = flown.filter(~settled).withColumn("parts", F.ceil(F.col("parts") * LEFT / PART))
        most_parts = -(-most_parts * LEFT // PART)
    copies = (F.col("whole") + F.col("chance")).cast("bigint")
    return functools.reduce(DataFrame.union, done).select(
        F.col("unit").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Each row of ``docs`` as often as ``mix`` takes it."""
    copies = mix.filter("copies > 0").select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), "copies")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_of"), F.col(source_col).alias("_from"))
    return (rows.join(copies, F.col("_of").eqNullSafe(F.col("_id")) & F.col("_from").eqNullSafe(F.col("_source")))
            .select("doc", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("doc.*"))
