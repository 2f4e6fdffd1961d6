"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context of up to ``depth`` words. Longer contexts are
kept only where they tell something: a divergence test compares the words that
follow a context with what its shorter suffix predicts. A word's probability
comes from the longest kept state that the text ends in. States give part of
their mass to words not seen after them, spread as the shorter state predicts,
down to the smoothed frequencies of all words.

Every gram (a context and its next word) seen ``LEAST_COUNT`` times is kept,
however large the corpus is. So the tree is a table that grows with it. A gram
adds the same to the score of a text wherever it stands: what it gains over the
shorter gram, and as a state what it leaves to others. The commonest grams go to
every task, and the rest is looked up by a join. Grams are known by 64-bit hashes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import flat_text as ft
from linkforge.llm.key_filter import key_filter, passes
from linkforge.session import checkpoint_dir, free_files, scratch_path

DEPTH = 2
LEAST_COUNT = 5
#: Least gain in nats per occurrence for which a context becomes a state.
DIVERGENCE = 0.02
DISCOUNT = 0.5
#: Words and longer grams that are sent to every task, at most.
MOST_COMMON = 250_000
#: Counts are added up by groups of grams. A group holds about so many tokens' grams,
#: or a sixteenth of a shuffle partition if that is more.
GROUP_TOKENS = 1 << 20
#: Grams that a task counts before it passes them on.
FILLED = 1 << 21
#: Contexts with more than this share of all tokens (1,024 at most) are split over all groups.
HOT_SHARE = 1 / 1024
#: Texts are scored in so many portions, one after another, as the grams to look up take more disk than the texts.
PORTIONS = 8
#: Hash of the token that ends every text.
END = np.uint64(0x0E4D0E4D0E4D0E4D)


@dataclass
class Common:
    """The commonest grams by sorted hash: log10 of a word's count plus one (0 for
    longer grams) and what the gram adds to a score. ``kept`` is the filter of longer grams."""

    keys: np.ndarray
    log: np.ndarray
    gain: np.ndarray
    kept: np.ndarray


def _index(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _tokens(block: ft.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words with an end after each text, and the range of each text."""
    found = ft.words(block)
    hashes = ft.word_hashes(ft.LOWER[block.data], found)
    return np.insert(hashes, found.of_doc[1:], END), found.of_doc + np.arange(len(found.of_doc))


def _key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of the gram that is ``context`` without its last word and ``suffix`` without its first."""
    return ft.mix(context * ft.BASE + suffix)


def _grams(tokens: np.ndarray, first: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """By length, the hash of the gram that ends at each token, and whether it lies within one text."""
    keys, whole = np.zeros((longest, len(tokens)), np.uint64), np.ones((longest, len(tokens)), bool)
    keys[0] = tokens
    for n in range(1, longest):
        keys[n, 1:] = _key(keys[n - 1, :-1], keys[n - 1, 1:])
        whole[n, 1:] = whole[n - 1, :-1]
        whole[n, first] = False
    return keys, whole


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = np.concatenate([np.zeros(0, np.uint64), *(_tokens(block)[0] for block in ft.blocks(batch.column(0)))])
        keys, counts = np.unique(words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["key", "n"])


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Places where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = functools.reduce(np.logical_or, [c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _count(batches: Iterator[pa.RecordBatch], length: int, kept: Broadcast, hot: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Counts of the grams of a length whose context and suffix pass the filter. A row
    holds a group of contexts, how many words follow each, and these grams' suffixes and
    counts: a context is passed on once, which more than halves what is shuffled."""
    parts, held = [], 0
    for batch in batches:
        for block in ft.blocks(batch.column(0)):
            tokens, of_doc = _tokens(block)
            keys, whole = _grams(tokens, of_doc[:-1], length - 1)
            use = whole[-1] & passes(kept.value, keys[-1])
            both = use.copy()
            both[1:] &= use[:-1]
            both[of_doc[:-1]] = False
            at = np.flatnonzero(both)
            parts.append((keys[-1][at - 1], keys[-1][at]))
            held += len(at)
            if held > FILLED:
                yield _group(parts, hot, groups)
                parts, held = [], 0
    if held:
        yield _group(parts, hot, groups)


def _group(parts: list[tuple[np.ndarray, np.ndarray]], hot: np.ndarray, groups: int) -> pa.RecordBatch:
    context, suffix = (np.concatenate(p) for p in zip(*parts))
    _, at, n = np.unique(_key(context, suffix), return_index=True, return_counts=True)
    context, suffix = context[at], suffix[at]
    spread = ft.mix(np.where(np.isin(context, hot), context ^ ft.mix(suffix), context))
    group = ((spread >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
    order = np.lexsort((context, group))
    context, suffix, group, n = context[order], suffix[order], group[order], n[order].astype(np.int32)
    own = _starts(group, context)
    rows = _starts(group[own])
    listed = lambda starts, values: pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))
    return pa.RecordBatch.from_arrays(
        [pa.array(group[own][rows]), listed(rows, context[own].view(np.int64)), listed(rows, np.diff(own, append=len(n)).astype(np.int32)),
         listed(own[rows], suffix.view(np.int64)), listed(own[rows], n)], ["part", "context", "size", "suffix", "n"])


def _add_up(group: pa.Table, least_count: int) -> pa.Table:
    """The grams of a group seen often enough, with their hash as ``key``."""
    flat = lambda name: group.column(name).combine_chunks().flatten().to_numpy()
    context, suffix = np.repeat(flat("context").view(np.uint64), flat("size")), flat("suffix").view(np.uint64)
    key = _key(context, suffix)
    order = np.argsort(key, kind="stable")
    at = _starts(key[order])
    n = np.add.reduceat(flat("n").astype(np.int64)[order], at)
    kept = order[at][n >= least_count]
    signed = lambda v: pa.array(v[kept].view(np.int64))
    return pa.Table.from_arrays([signed(key), signed(context), signed(suffix), pa.array(n[n >= least_count])], ["key", "context", "suffix", "n"])


def _score(batches: Iterator[pa.RecordBatch], common: Broadcast, longest: int) -> Iterator[pa.RecordBatch]:
    """Per text: tokens, common words, the sum of their log10 counts, what common
    grams add to that, and the grams to look up."""
    model: Common = common.value
    for batch in batches:
        parts, rare, sizes = [], [], []
        for block in ft.blocks(batch.column(2)):
            tokens, of_doc = _tokens(block)
            keys, use = _grams(tokens, of_doc[:-1], longest)
            use[1:] &= passes(model.kept, keys[1:])
            at = np.full(keys.shape, -1)
            at[use] = _index(model.keys, keys[use])
            known = at >= 0
            log, gain = np.zeros(len(tokens)), np.zeros(keys.shape)
            log[known[0]] = model.log[at[0][known[0]]]
            gain[known] = model.gain[at[known]]
            total = lambda v: np.add.reduceat(v, of_doc[:-1])
            parts.append((np.diff(of_doc), total(known[0].astype(np.int64)), total(log), total(gain.sum(0))))
            open_ = use & ~known
            rare.append(keys.T[open_.T].view(np.int64))
            sizes.append(total(open_.sum(0)))
        if parts:
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(np.concatenate(c)) for c in zip(*parts)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))],
                [*batch.schema.names[:2], "n_tokens", "n_common", "log", "gain", "rare"])


def _written(table: DataFrame) -> DataFrame:
    """``table`` as a compressed table in the shared folder, less than half as large as a checkpoint."""
    path = scratch_path(table.sparkSession, "suffix-tree")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@dataclass(frozen=True)
class SuffixTreeModel:
    """The tree as one table of grams per length, words first, and the totals of all words.

    ``key``, ``context`` and ``suffix`` are hashes, ``n`` the count, ``chance`` is
    log10 P(last word | the rest), ``gain`` what that adds to the shorter gram's
    and ``rest`` what is left for other words after the gram, null if it is no state.
    """

    grams: list[DataFrame]
    tokens: int
    distinct: int


def fit(docs: DataFrame, text_col: str = "text", depth: int = DEPTH, least_count: int = LEAST_COUNT,
        divergence: float = DIVERGENCE) -> SuffixTreeModel:
    """Learn from all texts of ``docs``, one pass per gram length. A null text
    is an empty one, which has its end only."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(text_col).cast("string").alias("_text"))
    words = texts.mapInArrow(_count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).transform(_written)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    last = words.select("key", F.lit(0).cast("bigint").alias("context"), F.col("key").alias("suffix"), "n",
                        F.log10((F.col("n") + 1) / F.lit(float(tokens + distinct + 1))).alias("chance"), F.lit(0.0).alias("gain"))
    groups = min(tokens // GROUP_TOKENS + 1, 16 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def add_up(group: pa.Table) -> pa.Table:
        return _add_up(group, least_count)

    grams = []
    for length in range(2, depth + 2):
        known = last.filter(F.col("n") >= least_count)
        kept = spark.sparkContext.broadcast(key_filter(known, known.count()))
        hot = np.array([r["key"] for r in known.filter(F.col("n") > tokens * HOT_SHARE).select("key").collect()], np.int64).view(np.uint64)
        count = functools.partial(_count, length=length, kept=kept, hot=hot, groups=groups)
        longer = (texts.mapInArrow(count, "part int, context array<bigint>, size array<int>, suffix array<bigint>, n array<int>")
                  .groupBy("part").applyInArrow(add_up, "key bigint, context bigint, suffix bigint, n bigint")
                  .join(known.select(F.col("key").alias("suffix"), F.col("chance").alias("lower")), "suffix").checkpoint())
        kept.unpersist()
        free_files(spark)
        states = _states(longer, known, divergence).checkpoint()
        grams.append(last.join(states.select(F.col("context").alias("key"), "rest"), "key", "left"))
        own = F.log10((F.col("n") - DISCOUNT) / F.col("follows"))
        last = longer.join(states, "context", "left").select(
            "key", "context", "suffix", "n", F.coalesce(own, "lower").alias("chance"),
            F.coalesce(own - F.col("rest") - F.col("lower"), F.lit(0.0)).alias("gain")).transform(_written)
        del longer, states, known
        free_files(spark)
    return SuffixTreeModel([*grams, last.withColumn("rest", F.lit(None).cast("double"))], tokens, distinct)


def _states(longer: DataFrame, known: DataFrame, divergence: float) -> DataFrame:
    """Contexts of the longer grams that pass the divergence test, how often a
    word follows them, and log10 of the mass left to each word not seen there."""
    n, lower = F.col("n"), F.col("lower")
    sums = longer.groupBy("context").agg(
        F.sum("n").alias("seen"), F.sum(n - DISCOUNT).alias("own"), F.sum(F.pow(F.lit(10.0), lower)).alias("parent"),
        F.sum(n * (F.log(n - DISCOUNT) - lower * math.log(10))).alias("told"))
    follows, seen = F.col("follows"), F.col("seen")
    left = F.greatest(1 - F.col("own") / follows, F.lit(1e-12)) / F.greatest(1 - F.col("parent"), F.lit(1e-9))
    return (sums.join(known.select(F.col("key").alias("context"), n.alias("follows")), "context").withColumn("left", left)
            .filter(F.col("told") - seen * F.log(follows) + (follows - seen) * F.log("left") > divergence * follows)
            .select("context", "follows", F.log10("left").alias("rest")))


def score(docs: DataFrame, model: SuffixTreeModel, id_col: str = "doc_id", text_col: str = "text",
          most_common: int = MOST_COMMON, portions: int = PORTIONS) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens`` (with the end), ``n_known``
    (seen in training), ``base_score`` (log10 probability of the tokens by their
    frequencies alone) and ``score`` (log10 probability by the tree).

    A null text is empty. Ids may be null or repeat; other columns are not read.
    ``most_common`` grams at most are sent to every task, and the disk holds the other grams of
    one of ``portions`` portions of the texts at a time; neither changes results.
    """
    spark = docs.sparkSession
    gain = (F.col("gain") + F.coalesce("rest", F.lit(0.0))).alias("gain")
    words = model.grams[0].select("key", "n", F.log10(F.col("n") + 1).alias("log"), gain)
    longer = [g.select("key", "n", F.lit(None).cast("double").alias("log"), gain).filter("gain != 0") for g in model.grams[1:]]
    weights = functools.reduce(DataFrame.union, longer, words).transform(_written)
    sizes = weights.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fit_in = sizes["n"][sizes["count"].cumsum() <= most_common]
    least = int(fit_in.min()) if len(fit_in) else 1 << 62
    rows = weights.filter(F.col("n") >= least).toPandas()  # most_common rows at most
    longer = weights.filter("log IS NULL")
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    common = Common(keys[order], np.nan_to_num(rows["log"].to_numpy(float))[order], rows["gain"].to_numpy(float)[order],
                    key_filter(longer, longer.count()))
    del rows, sizes
    free_files(spark)

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    find = functools.partial(_score, common=spark.sparkContext.broadcast(common), longest=len(model.grams))
    others = weights.filter(F.col("n") < least)
    total = float(np.log10(model.tokens + model.distinct + 1))
    # Copies of a text differ by id, so that they spread over the portions.
    portion = F.pmod(F.xxhash64(id_col, "_text"), F.lit(portions))
    path = scratch_path(spark, "suffix-tree-scores")
    for i in range(portions):
        part = _score_portion(texts.filter(portion == i), find, others, total)
        part.write.mode("append").parquet(path)
        schema = part.schema
        del part
        free_files(spark)
    return spark.read.schema(schema).parquet(path)


def _score_portion(texts: DataFrame, find: Callable, others: DataFrame, total: float) -> DataFrame:
    """Scores of some texts (id, text); ``others`` are the grams that tasks don't hold."""
    id_col, kind = texts.columns[0], texts.schema[0].dataType.simpleString()
    scored = texts.select(id_col, F.monotonically_increasing_id().alias("_row"), "_text").mapInArrow(
        find, f"`{id_col}` {kind}, _row bigint, n_tokens bigint, n_common bigint, log double, gain double, rare array<bigint>").checkpoint()
    rare = (scored.select("_row", F.explode("rare").alias("key")).join(others, "key")
            .groupBy("_row").agg(F.count("log").alias("_seen"), F.sum("log").alias("_log"), F.sum("gain").alias("_gain")))
    none = F.lit(0.0)
    base = F.col("log") + F.coalesce("_log", none) - F.col("n_tokens") * total
    return scored.drop("rare").join(rare, "_row", "left").select(
        id_col, "n_tokens", (F.col("n_common") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (base + F.col("gain") + F.coalesce("_gain", none)).alias("score"))
