"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint holds the majority of each bit over the hashes of
its word shingles. Fingerprints within ``max_bits`` of each other agree on some
segment up to ``max_bits // segments`` bits. So each fingerprint is filed under
its segments, looks up the small Hamming ball around each of them, and complete
distances decide between what it finds. Equal fingerprints are one entry.

Thousands of near copies can agree on a whole segment. Where more than
``CROWD`` fingerprints are filed under one value, no pairs are formed: all that
look it up list the ball of half the distance around their whole fingerprint,
and those that share an entry of it are within ``max_bits``. One link to the
smallest of them keeps them connected, so the work grows with their number.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm import flat_text as ft
from linkforge.llm.components import components
from linkforge.session import checkpoint_dir

BITS = 64
SHINGLE_WORDS = 5
MAX_BITS = 2
SEGMENTS = 2
#: Fingerprints filed under one segment value that are still compared in pairs.
CROWD = 48
#: Crowded values (8 bytes each) that are sent to all tasks, at most; more are joined by a shuffle.
BROADCAST_ENTRIES = 100_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the shingles' XXH64 (seed 42); bits set in over half of them are 1."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        ones += part.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(b.data[x:y].tobytes(), shingle_words)
                 for b in ft.blocks(batch.column(1)) for x, y in zip(b.bounds[:-1], b.bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                         [batch.schema.names[0], "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and ``fingerprint`` (bigint) of every row. Words are runs of bytes
    other than spaces, A-Z in lower case. A text with fewer words than a shingle
    is one shingle; one without words has fingerprint 0."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(functools.partial(_fingerprints, shingle_words=shingle_words),
                           f"`{id_col}` {kind}, fingerprint bigint")


def _masks(width: int, radius: int, sizes=lambda n: True) -> list[int]:
    return [sum(1 << b for b in bits) for n in range(radius + 1) if sizes(n) for bits in combinations(range(width), n)]


def _longs(values: list[int]) -> Column:
    return F.lit(np.array(values, np.uint64).view(np.int64).tolist() or [0])


def _segment(fp: Column, i: int, width: int) -> Column:
    return F.shiftrightunsigned(fp, i * width).bitwiseAND(F.lit((1 << width) - 1))


def _ball(centre: Column, masks: Column) -> Column:
    return F.transform(masks, lambda mask: centre.bitwiseXOR(mask))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints ``fp``. ``max_bits`` is even, and
    ``segments`` divides 64 and is 2 or more.
    """
    width, radius = BITS // segments, max_bits // segments
    fp = F.col("fp")
    entry = lambda i: _segment(fp, i, width).bitwiseOR(F.lit(i << 32))  # a value and the segment it stands in
    filed = prints.select("fp", F.explode(F.array(*map(entry, range(segments)))).alias("entry"))
    # Of two values an odd number of bits apart, one has an odd number of ones; only that one looks up such neighbours.
    even, every = _longs(_masks(width, radius, lambda n: n % 2 == 0)), _longs(_masks(width, radius))
    looked_up = prints.select("fp", F.explode(F.flatten(F.array(*(
        _ball(entry(i), F.when(F.bit_count(_segment(fp, i, width)) % 2 == 1, every).otherwise(even))
        for i in range(segments))))).alias("entry"))

    crowded = filed.groupBy("entry").count().filter(F.col("count") > crowd).select("entry").checkpoint()
    many = crowded.count()
    crowded = F.broadcast(crowded) if many <= BROADCAST_ENTRIES else crowded
    sparse = (filed.join(crowded, "entry", "left_anti") if many else filed).select("entry", fp.alias("b"))
    links = (looked_up.join(sparse.hint("merge"), "entry")
             .filter((F.bit_count(fp.bitwiseXOR(F.col("b"))) <= max_bits) & (fp != F.col("b"))).select(fp.alias("a"), "b"))
    if not many:
        return links
    balls = (looked_up.join(crowded, "entry", "left_semi").select("fp")
             .union(filed.join(crowded, "entry", "left_semi").select("fp")).distinct()
             .select("fp", F.explode(_ball(fp, _longs(_masks(BITS, max_bits // 2)))).alias("entry")))
    lowest = balls.groupBy("entry").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    return links.union(balls.join(lowest, "entry").filter("fp > b").select(fp.alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``,
    the smallest id reachable over links of up to ``max_bits`` differing bits.

    Ids are of any type that has an order, and may repeat. Rows with a null id are
    linked like others; a component without any id has a null ``component_id``.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    # Groups are found over fingerprints, as ids may be null or repeat, and named by their smallest id afterwards.
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("_least")).checkpoint()
    found = components(link_fingerprints(distinct.select("fp"), max_bits, segments, crowd)).withColumnRenamed("node", "fp")
    labelled = distinct.join(found, "fp", "left").select("fp", "_least", F.coalesce("component", "fp").alias("component")).checkpoint()
    smallest = labelled.groupBy("component").agg(F.min("_least").alias("component_id")).checkpoint()
    of_print = labelled.join(smallest, "component").select(F.col("fp").alias("fingerprint"), "component_id").checkpoint()
    return prints.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")
