"""Token files hold exactly what the tokenizer gives for every whole text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, documents, long_text, texts
from tokenizers import Tokenizer

from linkforge.llm import token_files
from linkforge.llm.queries import encoded_documents


def definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("name, words_apart", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_round_trip(spark, tmp_path, monkeypatch, name, words_apart):
    monkeypatch.setattr(token_files, "READ_TOKENS", 1000)
    said = [*ODD_TEXTS, *texts(50), "<|endoftext|> x<|endoftext|>y İSTANBUL é   it's 2026", long_text(3000)]
    tokenizer, folder = definition(name), str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, said), folder, tokenizer, end_id=1, words_apart=words_apart)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for i, (row, text) in enumerate(zip(got, said, strict=True)):
        ids = [*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_null_and_repeated_ids_and_empty_tables(spark, tmp_path):
    """Documents without an id come first; those that share one follow each other."""
    rows = spark.createDataFrame([(5, "b b"), (None, "a"), (5, "b b"), (2, None)], "doc_id bigint, text string")
    token_files.write_token_files(rows, str(tmp_path / "some"), definition("word_bpe_49k.json"), end_id=70_000)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens) for r in got] == [(None, 2), (2, 1), (5, 3), (5, 3)]
    assert np.frombuffer(got[1].ids, "<u4").tolist() == [70_000]
    token_files.write_token_files(rows.limit(0), str(tmp_path / "none"), definition("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_remembered_words_are_forgotten(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "KEPT_WORDS", 5)
    encoder = token_files.WordEncoder(Tokenizer.from_str(definition("word_bpe_49k.json")))
    for seed in range(3):
        said = texts(20, seed)
        ids, sizes = encoder.encode(pa.array(said))
        want = [e.ids for e in encoder.tokenizer.encode_batch(said, add_special_tokens=False)]
        assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_query_checksums(spark, tmp_path):
    said = [*texts(5), None]
    documents(spark, said).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_str(definition("word_bpe_49k.json"))
    crc = lambda text: zlib.crc32(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
    assert {r.doc_id: r.ids_crc32 for r in encoded_documents(spark, str(tmp_path)).collect()} == {i: crc(t) for i, t in enumerate(said)}
