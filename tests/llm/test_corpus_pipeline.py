from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import corpus_rows as rows

#: Columns that a table may bring along, named like those the stages add on their way.
CLASHING = ("_id", "_digest", "_source", "_copy", "_text", "copies", "component_id", "fingerprint", "doc", "digest", "kept", "count")


def table(spark, texts: list[tuple]):
    """(doc_id, text, lang, source) with further columns of clashing names."""
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string")
    return docs.select("*", *(F.lit(n).alias(n) for n in CLASHING))


@pytest.fixture()
def odd(spark):
    varied = [(i, t, "en" if i % 2 else "fr", ("s1", None)[i % 2]) for i, t in enumerate(rows.texts(40, words=80))]
    return table(spark, varied + [
        (100, None, None, None), (101, "", "en", "s1"), (102, "12 34", "en", "s1"), (103, varied[3][1], None, "s1"),
        (None, "a text without an id", "en", None), (None, "a text without an id", "en", None), varied[5], varied[5],
        (104, rows.long_text(20_000), "fr", "s1")])


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_every_stage_takes_odd_rows_and_empty_tables(spark, odd, stage):
    for docs in (odd, odd.limit(0)):
        out = stage(spark, docs, "")
        assert (out.count() > 0) == (docs is odd)
        if stage is not corpus_pipeline.training_batches:
            assert out.schema.simpleString() == docs.schema.simpleString()


def test_language_stage_drops_only_texts_without_letters(spark, odd):
    left = Counter(r.doc_id for r in corpus_pipeline.known_language(spark, odd, "").collect())
    assert left == Counter(r.doc_id for r in odd.collect()) - Counter([100, 101, 102])


def test_language_stage_keeps_unlabelled_texts(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    left = Counter(r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, "").collect())
    assert left == Counter(r.doc_id for r in odd.collect()) - Counter([100, 101, 102])


def test_one_document_of_each_text_stays(spark, odd):
    left = Counter(r.text or "" for r in corpus_pipeline.distinct_texts(spark, odd, "").collect())
    assert left == Counter({r.text or "" for r in odd.collect()})


def test_one_document_of_each_near_duplicate_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(3000))
    docs = table(spark, [(7, base, None, None), (3, base + " end", None, None), (None, base, None, None), (3, base, None, None),
                         (None, "unlike the others", None, None), (9, "of its own kind entirely", None, None)])
    left = corpus_pipeline.distinct_fingerprints(spark, docs, "").collect()
    assert sorted(r.text[:6] for r in left) == ["of its", "unlike", "word0 "]
    assert {r.doc_id for r in left} == {3, None, 9}


def test_one_of_repeated_rows_stays(spark):
    docs = table(spark, [(3, "the same text", None, None)] * 3 + [(None, "without an id", None, None)] * 2 + [(5, "of its own kind entirely", None, None)])
    left = corpus_pipeline.distinct_fingerprints(spark, docs, "")
    assert Counter(r.doc_id for r in left.collect()) == Counter([3, None, 5])


def test_all_stages_from_documents_to_batches(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path))
    assert batches.columns == ["doc_id", "length", "padded_length", "batch_id"] and batches.count() > 20
