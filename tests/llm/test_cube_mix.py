from __future__ import annotations

import numpy as np

import corpus_rows as rows
from linkforge.llm import cube_mix
from linkforge.llm.cube_mix import balanced_mix, fly, repeat_documents, share_out


def test_shares_stop_at_the_limit():
    assert share_out([10, 10, 10], [3, 1, 2], 30, 2).tolist() == [15, 5, 10]
    assert share_out([10, 10, 100], [3, 1, 2], 180, 2).tolist() == [20, 20, 140]
    assert share_out([0, 10], [3, 1], 15, 2).tolist() == [0, 15]
    assert share_out([], [], 0, 2).tolist() == []


def test_flight_keeps_documents_and_words():
    rng = np.random.default_rng(0)
    sizes, chance = rng.integers(1, 3000, 5000), rng.random(5000)
    out = fly(sizes, chance, rng)
    assert ((out > 1e-9) & (out < 1 - 1e-9)).sum() <= cube_mix.LEFT
    assert abs(out.sum() - chance.sum()) < 1e-3 and abs(out @ sizes - chance @ sizes) < 1


def test_chances_are_kept_on_average():
    sizes, chance = np.arange(1, 41), np.full(40, 0.3)
    mean = np.mean([fly(sizes, chance, np.random.default_rng(s)) for s in range(3000)], axis=0)
    assert abs(mean - 0.3).max() < 0.05


def test_sources_meet_their_targets(spark, monkeypatch):
    texts = rows.texts(3000, seed=1) + rows.ODD_TEXTS
    docs = rows.documents(spark, texts, sources=("a", "a", "a", "b", "c", None))
    monkeypatch.setattr(cube_mix, "PART", 200)  # several rounds of parts
    mix = balanced_mix(docs, lambda s: [3, 1, 2, 3][:len(s)]).collect()
    assert len(mix) == len(texts)
    for source in ("a", "b", "c", None):
        own = [r for r in mix if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.001 * own[0].target + 2
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    again = balanced_mix(docs.repartition(7), lambda s: [3, 1, 2, 3][:len(s)]).collect()
    assert sorted(mix, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)


def test_documents_are_repeated_as_often_as_taken(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "c", None), (2, None, None), (3, "d e f", None)], "doc_id bigint, text string, source string")
    mix = balanced_mix(docs, lambda s: [1] * len(s))
    copies = {r.doc_id: r.copies for r in mix.collect()}
    out = [r.doc_id for r in repeat_documents(docs, mix).collect()]
    assert {i: out.count(i) for i in copies} == {i: n * (2 if i == 1 else 1) for i, n in copies.items()}
    assert balanced_mix(docs.limit(0), lambda s: [1] * len(s)).count() == 0
