"""Phrases of two and three words that occur together far more often than chance.

Counting follows the stripes pattern. Every two-word prefix has a stripe: a counter of
the words that come next, with an entry for "none". Tasks fill stripes from their
texts, and stripes of a prefix are merged entry by entry. A merged stripe gives the
counts of all three-word phrases with its prefix, that of the prefix itself (its total),
and its largest entry tells whether a longer phrase makes the prefix redundant. The
stripe of the empty prefix counts single words.

A word seen less than ``least_count`` times can't be part of a phrase, so stripes take
it for "none". That keeps most of the long tail of words out of the shuffle. Words are
known by 64-bit hashes and spelled at the end.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm import flat_text as ft
from linkforge.llm.key_filter import key_filter, passes
from linkforge.operators.skew import attach_per_key
from linkforge.session import checkpoint_dir

#: Language of texts that name none.
UNKNOWN = "und"
#: Words with more than this share of all words: 1,024 at most. Stripes of two such words are split.
HOT_SHARE = 1 / 1024
#: Stripes are merged by groups. A group holds about so many words' stripes, or a
#: sixteenth of a shuffle partition if that is more.
GROUP_WORDS = 1 << 20
#: Words whose stripes a task fills before it passes them on.
FILLED = 1 << 20
#: A score is this often the chance-corrected share.
SCALE = 1_000_000

# Bytes that end a piece of text become line feeds, and capital letters small ones.
_PIECES = ft.LOWER.copy()
_PIECES[list(b".,;:!?")] = 10
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[10, 11, 12, 13]] = True
_NONE = np.uint64(0)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, ft.Words, np.ndarray]]:
    """Per block and language of a batch: its words' hashes, the piece each lies in, and where their bytes are."""
    langs = batch.column(0).dictionary_encode()
    names, of_doc = langs.dictionary.to_pylist(), langs.indices.to_numpy()
    for block in ft.blocks(batch.column(1)):
        data = _PIECES[block.data]
        found = ft.words(block._replace(data=data))
        hashes = np.maximum(ft.word_hashes(data, found), 1)
        piece = np.cumsum(_ENDS_PIECE[data])[found.start] + found.doc if len(found.start) else np.zeros(0, np.int64)
        lang = of_doc[block.first + found.doc]
        for i in np.unique(lang):
            yield names[i], np.flatnonzero(lang == i), hashes, found, data, piece


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of every block by language, with a row without word for their sum."""
    for batch in batches:
        for lang, at, hashes, found, data, _ in _words(batch):
            keys, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
            text = data.tobytes()
            spelled = [text[a:b].decode() for a, b in zip(found.start[at[first]].tolist(), found.end[at[first]].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang), len(n) + 1), pa.array(np.append(keys, _NONE).view(np.int64)), pa.array([*spelled, None], pa.string()),
                 pa.array(np.append(n, len(at)))], ["lang", "key", "word", "n"])


def _prefix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ft.mix(first * ft.BASE + second)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Places where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _merged(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries sorted by group and prefix, with equal ones added up."""
    order = np.lexsort((third, _prefix(first, second), group))
    columns = [c[order] for c in (first, second, third, group)]
    at = _runs(*columns)
    return *(c[at] for c in columns), np.add.reduceat(n[order], at) if len(at) else n


def _fill_stripes(batches: Iterator[pa.RecordBatch], frequent: Broadcast, hot: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Stripes of about ``FILLED`` words at a time, one row per language and group of stripes."""
    parts: dict[str, list] = {}
    held = 0
    for batch in batches:
        for lang, at, hashes, _, _, piece in _words(batch):
            word, where = hashes[at], piece[at]
            word = np.where(passes(frequent.value, word), word, _NONE)
            follows = where[1:] == where[:-1]
            second, third = np.zeros(len(word), np.uint64), np.zeros(len(word), np.uint64)
            second[:-1] = np.where(follows, word[1:], _NONE)
            third[:-1] = np.where(second[:-1] != 0, second[1:], _NONE)
            use = (word != 0) & (second != 0)
            parts.setdefault(lang, []).append((word[use], second[use], third[use]))
            held += len(word)
            if held > FILLED:
                yield from (_stripes(lang, found, hot, groups) for lang, found in parts.items())
                parts, held = {}, 0
    yield from (_stripes(lang, found, hot, groups) for lang, found in parts.items())


def _stripes(lang: str, found: list[tuple], hot: np.ndarray, groups: int) -> pa.RecordBatch:
    first, second, third = (np.concatenate(c) for c in zip(*found))
    split = np.isin(first, hot) & np.isin(second, hot)
    spread = _prefix(first, second) ^ np.where(split, ft.mix(third), _NONE)
    group = ((spread >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
    first, second, third, group, n = _merged(first, second, third, np.ones(len(first), np.int64), group)
    stripe = _runs(group, first, second)
    rows = _runs(group[stripe])
    listed = lambda starts, values: pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))
    signed = lambda v: v.view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang), len(rows)), pa.array(group[stripe][rows].astype(np.int32)),
         listed(rows, signed(first[stripe])), listed(rows, signed(second[stripe])),
         listed(rows, np.diff(stripe, append=len(n)).astype(np.int32)), listed(stripe[rows], signed(third)), listed(stripe[rows], n.astype(np.int32))],
        ["lang", "stripes", "first", "second", "size", "next", "n"])


_STRIPES = "lang string, stripes int, first array<bigint>, second array<bigint>, size array<int>, next array<bigint>, n array<int>"
_GRAMS = "lang string, first bigint, second bigint, third bigint, n bigint, split boolean"


def _merge_stripes(group: pa.Table, hot: np.ndarray, least_count: int) -> pa.Table:
    """Frequent three-word phrases of a group of stripes, and frequent prefixes with
    ``third`` null. Those of two hot words are parts of a total."""
    flat = lambda name: group.column(name).combine_chunks().flatten().to_numpy()
    langs = group.column("lang").combine_chunks().dictionary_encode()
    of_stripe = np.repeat(langs.indices.to_numpy(), group.column("first").combine_chunks().value_lengths().to_numpy())
    entry = lambda values: np.repeat(values, flat("size"))
    first, second, third, lang, n = _merged(
        entry(flat("first").view(np.uint64)), entry(flat("second").view(np.uint64)), flat("next").view(np.uint64),
        flat("n").astype(np.int64), entry(of_stripe))
    stripe = _runs(lang, first, second)
    total = np.add.reduceat(n, stripe) if len(stripe) else n
    split = np.isin(first[stripe], hot) & np.isin(second[stripe], hot)
    long, short = np.flatnonzero((third != 0) & (n >= least_count)), np.flatnonzero(split | (total >= least_count))
    at = np.concatenate([long, stripe[short]])
    signed = lambda v: pa.array(v[at].view(np.int64))
    return pa.Table.from_arrays(
        [langs.dictionary.take(pa.array(lang[at])), signed(first), signed(second),
         pa.array(third[at].view(np.int64), mask=np.arange(len(at)) >= len(long)), pa.array(np.concatenate([n[long], total[short]])),
         pa.array(np.concatenate([np.zeros(len(long), bool), split[short]]))],
        ["lang", "first", "second", "third", "n", "split"])


def _cut(k: int, left: str, right: str) -> Column:
    """Score of a phrase cut after k words, in exact arithmetic, with its parts' counts."""
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.expr(f"cast({SCALE} * (cast(n as decimal(15,0)) * cast(n as decimal(15,0))) as decimal(38,0)) "
                   f"div cast(cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)) as decimal(38,0))")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), wide(left).cast("bigint").alias("l"), wide(right).cast("bigint").alias("r"))


def find_phrases(docs: DataFrame, least_count: int = 10, redundant_percent: int = 50, most: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of every language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, at least ``least_count`` times; ``n`` counts
    all words of the language. Cut in two parts with counts ``l`` and ``r``, a phrase
    scores a * a / (l * r) in millionths; its worst cut counts. A phrase is left out if
    a longer one that contains it occurs ``redundant_percent`` as often or more.

    Words are parted by spaces and tabs; phrases don't go beyond ``.,;:!?`` and line
    breaks. Capital letters A to Z count as small ones. A null text is empty, a null
    language is 'und'. Ids and other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = (texts.mapInArrow(_count_words, "lang string, key bigint, word string, n bigint").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))
             .filter((F.col("n") >= least_count) | F.col("word").isNull()).checkpoint())
    totals, words = words.filter("word IS NULL").select("lang", F.col("n").alias("all_words")), words.filter("word IS NOT NULL")
    count, total = words.count(), totals.agg(F.coalesce(F.sum("all_words"), F.lit(0))).first()[0]
    often = words.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") > F.lit(total * HOT_SHARE)).collect()
    hot = np.array([r["key"] for r in often], np.int64).view(np.uint64)

    groups = min(total // GROUP_WORDS + 1, 16 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    frequent = spark.sparkContext.broadcast(key_filter(words, count))

    def merge(group: pa.Table) -> pa.Table:
        return _merge_stripes(group, hot, least_count)

    grams = (texts.mapInArrow(functools.partial(_fill_stripes, frequent=frequent, hot=hot, groups=groups), _STRIPES)
             .groupBy("stripes").applyInArrow(merge, _GRAMS).checkpoint())
    pairs = grams.filter("third IS NULL AND NOT split").select("lang", "first", "second", "n").unionByName(
        grams.filter("split").groupBy("lang", "first", "second").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))
    triples = grams.filter("third IS NOT NULL").drop("split")

    longer = (triples.select("lang", "first", "second", "n").unionByName(triples.selectExpr("lang", "second AS first", "third AS second", "n"))
              .groupBy("lang", "first", "second").agg(F.max("n").alias("longest")))
    pairs = pairs.join(longer, ["lang", "first", "second"], "left").checkpoint()

    def with_word(rows: DataFrame, place: str) -> DataFrame:
        spelled = words.select("lang", F.col("key").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"))
        return attach_per_key(rows, spelled, ["lang", place]).checkpoint()

    two = with_word(with_word(pairs.filter((100 * F.col("longest") < redundant_percent * F.col("n")) | F.col("longest").isNull()), "first"), "second")
    two = two.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "n", _cut(1, "first_n", "second_n").alias("cut"))
    three = with_word(with_word(with_word(triples, "first"), "second"), "third")
    head = pairs.select("lang", "first", "second", F.col("n").alias("head_n"))
    tail = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("tail_n"))
    three = attach_per_key(attach_per_key(three, head, ["lang", "first", "second"]).checkpoint(), tail, ["lang", "second", "third"]).select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "n",
        F.least(_cut(1, "first_n", "tail_n"), _cut(2, "head_n", "third_n")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (two.unionByName(three).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
            .join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                                         F.col("all_words").alias("n"), "cut.score"))
