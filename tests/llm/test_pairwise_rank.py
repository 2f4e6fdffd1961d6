from __future__ import annotations

import random

import corpus_rows as rows
from linkforge.llm.pairwise_rank import rank_quality


def corpus(n: int) -> tuple[list[str], list[int]]:
    """Plain texts, and texts spoilt by symbols, capitals or one word said on and on."""
    rng, out, good = random.Random(4), [], []
    for i, text in enumerate(rows.texts(n, seed=5)):
        spoilt = rng.random() < 0.25
        out.append(text if not spoilt else [" ".join(w + "###" for w in text.split()), text.upper() + "!!", "buy " * 30][i % 3])
        good.append(int(not spoilt))
    return out, good


def test_held_out_documents_are_told_apart(spark):
    texts, good = corpus(600)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(good) if i % 2], "doc_id bigint, quality int")
    found = {r.doc_id: r.score for r in rank_quality(rows.documents(spark, texts), labels).collect()}
    right = [(found[i] >= 0.3) == bool(good[i]) for i in range(0, 600, 2)]
    assert sum(right) / len(right) > 0.95 and all(0 <= s <= 1 for s in found.values())


def test_odd_rows_and_labels(spark):
    texts = rows.ODD_TEXTS + rows.ODD_TEXTS
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, 0), (4, None), (None, 1), (999, 0)], "doc_id bigint, quality int")
    found = rank_quality(rows.documents(spark, texts), labels).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)


def test_without_labels_all_scores_are_equal(spark):
    docs = rows.documents(spark, rows.ODD_TEXTS)
    found = rank_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int")).collect()
    assert len({r.score for r in found}) == 1 and len(found) == len(rows.ODD_TEXTS)
    assert rank_quality(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")).count() == 0
