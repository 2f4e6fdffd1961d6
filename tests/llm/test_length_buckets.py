from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

import corpus_rows as rows
from linkforge.llm.length_buckets import best_bounds, pack


def padding(lengths: list[int], bounds: list[int]) -> int:
    return sum(min(b for b in bounds if b >= n) - n for n in lengths)


def test_bounds_waste_as_little_as_the_best_of_all_choices():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = rng.integers(0, 40, 25).tolist()
        tops, counts = np.unique(lengths, return_counts=True)
        for k in (1, 2, 3):
            found = best_bounds(tops, counts, tops * counts, k)
            best = min(padding(lengths, [*c, tops[-1]]) for c in combinations(tops[:-1].tolist(), k - 1))
            assert len(found) <= k and padding(lengths, found) == best


def test_batches_hold_the_budget(spark):
    texts = rows.texts(500, words=90) + rows.ODD_TEXTS + [rows.long_text(3000)] * 2
    found = pack(rows.documents(spark, texts), buckets=4, budget=400).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    batches, sizes = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len((texts[r.doc_id] or "").encode().split()) <= r.padded_length
        batches[r.batch_id].append(r)
    for batch in batches.values():
        assert len({r.padded_length for r in batch}) == 1
        assert len(batch) == 1 or sum(r.padded_length for r in batch) <= 400
        sizes[batch[0].padded_length].append(len(batch))
    for bound, n in sizes.items():  # only one batch of a bucket may have room left
        assert sum(x < max(1, 400 // bound) for x in n) <= 1
    assert sorted(batches) == list(range(len(batches)))


def test_empty_table_and_repeated_rows(spark):
    docs = rows.documents(spark, ["a b"])
    assert pack(docs.limit(0)).count() == 0
    assert pack(docs.union(docs).union(docs)).count() == 3
