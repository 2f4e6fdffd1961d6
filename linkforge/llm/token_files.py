"""Token ids of whole documents as flat binary files that training jobs map into memory.

A folder holds shards and an index. A shard is three files without headers, in
little-endian order:

- ``*.ids``: the token ids of its documents one after another, 16-bit unsigned
  integers if the whole vocabulary fits, else 32-bit ones;
- ``*.offsets``: 64-bit places in ``*.ids`` where documents start, and the end;
- ``*.docs``: the 64-bit id of every document.

Documents follow each other in the order of their ids, across shards too. The
index, a Parquet table with one row per shard, says how many documents and tokens
come before it. These bases are prefix sums, so no task waits for another one.
"""

from __future__ import annotations

import functools
import itertools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm import flat_text as ft
from linkforge.sources.objects import open_folder, shared_folder

#: Written for a document without an id; such documents come first.
NO_ID = -(2**63)
#: Token ids that a reader hands on at once; a longer document comes whole.
READ_TOKENS = 1 << 21
#: Different words whose ids a Python worker remembers.
KEPT_WORDS = 1 << 21

_SHARD = "shard int, name string, documents bigint, tokens bigint, bits int"


def _encode_whole(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of each text."""
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


class WordEncoder:
    """Encodes texts word by word and remembers the ids of ``KEPT_WORDS`` different
    words or a few more, by sorted hash. It then starts anew."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.keys, self.rank = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def learn(self, keys: np.ndarray, spelled: list[str]) -> None:
        ids, sizes = _encode_whole(self.tokenizer, spelled)
        at = np.searchsorted(self.keys, keys)
        self.rank = np.insert(self.rank, at, len(self.sizes) + np.arange(len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_whole``."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for block in ft.blocks(texts):
            if len(self.keys) > KEPT_WORDS:
                self.forget()
            found = ft.words(block)
            keys, first, word = np.unique(ft.word_hashes(block.data, found), return_index=True, return_inverse=True)
            new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
            data, start, end = block.data.tobytes(), found.start[first[new]].tolist(), found.end[first[new]].tolist()
            self.learn(keys[new], [data[a:b].decode() for a, b in zip(start, end)])
            rank = self.rank[np.searchsorted(self.keys, keys)]
            take = self.sizes[rank][word]
            begin = (np.cumsum(self.sizes) - self.sizes)[rank][word]
            ends = np.cumsum(take)
            ids.append(self.ids[np.arange(int(take.sum())) + np.repeat(begin - ends + take, take)])
            sizes.append(ft.per_doc(take, found.of_doc))
        return np.concatenate(ids), np.concatenate(sizes)


@functools.lru_cache(maxsize=1)
def _word_encoder(definition: str) -> WordEncoder:
    """One for all tasks that a Python worker runs."""
    from tokenizers import Tokenizer

    return WordEncoder(Tokenizer.from_str(definition))


def _with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: Broadcast, end_id: int, words_apart: bool) -> Iterator[pa.RecordBatch]:
    """One shard of all batches of a task. Its name is new in every attempt, and
    only the index makes it part of the folder."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    words = _word_encoder(tokenizer.value)
    encode = words.encode if words_apart else lambda texts: _encode_whole(words.tokenizer, texts.to_pylist())
    kind = np.dtype("<u2" if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    fs, root = open_folder(folder)
    shard = TaskContext.get().partitionId()
    name = f"{shard:06d}-{uuid.uuid4().hex}"
    starts, total = [np.zeros(1, np.int64)], 0
    path = os.path.join(root, name)
    with fs.open_output_stream(path + ".ids") as out, fs.open_output_stream(path + ".docs") as docs:
        for batch in batches:
            ids, sizes = _with_end(*encode(batch.column(1)), end_id)
            out.write(ids.astype(kind).tobytes())
            docs.write(batch.column(0).to_numpy().astype("<i8").tobytes())
            starts.append(total + np.cumsum(sizes))
            total += len(ids)
    offsets = np.concatenate(starts)
    with fs.open_output_stream(path + ".offsets") as out:
        out.write(offsets.astype("<i8").tobytes())
    yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "name": [name], "documents": [len(offsets) - 1],
                                      "tokens": [total], "bits": pa.array([8 * kind.itemsize], pa.int32())})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      words_apart: bool = False) -> None:
    """Encode every text with a tokenizer's definition (JSON), end each with
    ``end_id``, and write the ids to ``folder``, a new one.

    A null text is an empty one and has its end only. Documents that share an id
    follow each other in no given order. ``words_apart`` is for tokenizers that drop
    white space, so that a text's ids are those of its words: a Python worker then
    encodes a word once and remembers its ids, which is several times faster.
    """
    spark = docs.sparkSession
    encode = functools.partial(_write, folder=shared_folder(spark, folder), tokenizer=spark.sparkContext.broadcast(tokenizer),
                               end_id=end_id, words_apart=words_apart)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"), text.alias("text"))
    order = ["doc", F.xxhash64("text")]
    shards = sorted(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, _SHARD).collect())  # one row per task
    index, before = [], (0, 0)
    for s in shards:
        index.append((*s, *before))
        before = (before[0] + s.documents, before[1] + s.tokens)
    (spark.createDataFrame(index, _SHARD + ", documents_before bigint, tokens_before bigint").coalesce(1)
     .write.parquet(os.path.join(folder, "index")))


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(folder)

    def mapped(name: str, kind: str) -> np.ndarray:
        with fs.open_input_file(os.path.join(root, name)) as f:
            return np.frombuffer(f.read_buffer(), kind)

    for batch in batches:
        for s in batch.to_pylist():
            ids = mapped(s["name"] + ".ids", f"<u{s['bits'] // 8}")
            offsets, docs = mapped(s["name"] + ".offsets", "<i8"), mapped(s["name"] + ".docs", "<i8")
            lo = 0
            while lo < len(docs):
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + READ_TOKENS, "right")) - 1)
                part = pa.py_buffer(ids[offsets[lo]:offsets[hi]].astype("<u4"))
                bounds = pa.py_buffer((4 * (offsets[lo:hi + 1] - offsets[lo])).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[lo:hi], mask=docs[lo:hi] == NO_ID), pa.array(s["tokens_before"] + offsets[lo:hi]),
                     pa.array(np.diff(offsets[lo:hi + 1])), pa.Array.from_buffers(pa.binary(), hi - lo, [None, bounds, part])],
                    ["doc_id", "start", "n_tokens", "ids"])
                lo = hi


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, its 32-bit little-endian ids."""
    index = spark.read.parquet(os.path.join(folder, "index"))
    return (index.repartition(max(index.count(), 1))
            .mapInArrow(functools.partial(_read, folder=shared_folder(spark, folder)), "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
