"""Repetition coverage of documents.

Rolling hashes of several word n-gram lengths find the n-grams and lines that a
document says again. A document is rejected if the characters inside repeats
are too large a share of it. Everything is counted over the whole text, and
each document is judged alone, so the job is one pass without a shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import flat_text as ft

#: Largest share of the characters that may stand in n-grams said before, by n-gram length.
MAX_SHARE = {5: 0.15, 7: 0.13, 10: 0.10}
MAX_LINE_SHARE = 0.20
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")


def _said_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key: whether an earlier one equals it, and whether any other does."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return again, shared


def _covered(windows: np.ndarray, n: int, size: int) -> np.ndarray:
    """Words inside any of the marked windows of n words."""
    step = np.zeros(size + 1, np.int32)
    at = np.flatnonzero(windows)
    step[at] += 1
    np.add.at(step, at + n, -1)
    return np.cumsum(step[:-1]) > 0


def _measure(block: ft.Block, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    data, bounds = block.data, block.bounds
    found = ft.words(block)
    doc, hashes = found.doc, ft.word_hashes(data, found)
    points = (data & 0xC0) != 0x80
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(points & ~ft.SPACE[data], out=before[1:])
    chars = before[found.end] - before[found.start]
    symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))[data]
    salt = ft.mix(doc.astype(np.uint64) + np.uint64(1))
    out = {"n_words": np.diff(found.of_doc), "word_chars": ft.per_doc(chars, found.of_doc),
           "n_symbols": ft.per_doc(symbol, bounds)}

    power, rolled, length = ft.powers(max(lengths + (3,))), hashes.copy(), 1
    for n in sorted({3, *lengths}):
        while length < n:  # the hash of n words from that of n - 1
            rolled = rolled[:-1] + hashes[length:] * power[length]
            length += 1
        inside = doc[n - 1:] == doc[:max(len(doc) - n + 1, 0)]
        at = np.flatnonzero(inside)
        again, shared = _said_before(rolled[at] ^ salt[at])
        marks = np.zeros(len(doc), bool)
        if n == 3:
            marks[at] = shared
            out["n_repeat_words"] = ft.per_doc(_covered(marks, 3, len(doc)), found.of_doc)
        if n in lengths:
            marks[:] = False
            marks[at] = again
            out[f"dup_{n}gram_chars"] = ft.per_doc(chars * _covered(marks, n, len(doc)), found.of_doc)

    first = np.zeros(len(data), bool)
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    first[1:] |= data[:-1] == 10
    start = np.flatnonzero(first)
    in_line = before[np.append(start[1:], len(data))] - before[start] if len(start) else start
    line_doc = np.searchsorted(bounds, start, "right") - 1
    keys = ft.line_hashes(data, start) ^ ft.mix(line_doc.astype(np.uint64) + np.uint64(1))
    again = np.zeros(len(start), bool)
    full = np.flatnonzero(in_line)
    again[full] = _said_before(keys[full])[0]
    of_doc = np.searchsorted(start, bounds)
    return out | {"n_dup_lines": ft.per_doc(again, of_doc), "dup_line_chars": ft.per_doc(in_line * again, of_doc)}


def _batches(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_measure(b, lengths) for b in ft.blocks(batch.column(1))]
        if parts:
            columns = [pa.array(np.concatenate([p[n] for p in parts]), pa.int64()) for n in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [batch.schema.names[0], *names])


def repetition_coverage(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        max_share: Mapping[int, float] = MAX_SHARE,
                        max_line_share: float = MAX_LINE_SHARE) -> DataFrame:
    """One row per row of ``docs``: its id, the counts, the characters in repeats
    and ``repetitive``, the verdict.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in 3-word windows that occur twice or more. A
    repeat's first occurrence is not part of ``dup_*_chars``. Null and empty
    texts count zero everywhere and are not repetitive. Ids may be null or
    repeat; columns other than the two named are not read.
    """
    lengths = tuple(sorted(max_share))
    names = [*COUNTS, *(f"dup_{n}gram_chars" for n in lengths)]
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    counted = rows.mapInArrow(functools.partial(_batches, lengths=lengths, names=names),
                              f"`{id_col}` {kind}, " + ", ".join(f"{n} bigint" for n in names))
    limits = {f"dup_{n}gram_chars": share for n, share in max_share.items()} | {"dup_line_chars": max_line_share}
    over = functools.reduce(lambda a, b: a | b, (F.col(c) > F.lit(s) * F.col("word_chars") for c, s in limits.items()))
    return counted.withColumn("repetitive", over)
