"""Phrases against plain counting of all phrases of three words at most."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from linkforge.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string, first string"


def plain(rows, least, most):
    """(lang, rank, phrase, a, l, r, n, score) from full counts."""
    counts, words = {}, Counter()
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", low):
            said = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(said)
            count.update(tuple(said[i:i + k]) for k in (1, 2, 3) for i in range(len(said) - k + 1))
    out = []
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            longer = max((n for p, n in count.items() if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:]) and n >= least), default=0)
            if len(phrase) > 1 and a >= least and 100 * longer < 50 * a:
                cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("hot_share", [1 / 1024, 0.0, 2.0])
def test_same_as_plain_counts(spark, monkeypatch, hot_share):
    """Whether all stripes are split, or none, changes nothing."""
    monkeypatch.setattr(phrases, "HOT_SHARE", hot_share)
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "new", "york", "times", "é", "ß", "straße", "\U0001F600", "a-b", "x y"]
    fixed = ["new york times", "United  States\tof america", "."]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "\n", "?"]) if rng.random() < 0.8 else rng.choice(fixed)
                                                       for _ in range(rng.randint(0, 60)))) for _ in range(60)]
    rows += [("fr", None), ("fr", ""), (None, "  \t ")]
    frame = spark.createDataFrame([(i, t, lang, 1, "x", "y") for i, (lang, t) in enumerate(rows)], SCHEMA)
    for least, most in ((10, 2000), (2, 15)):
        got = sorted(tuple(r) for r in phrases.find_phrases(frame, least_count=least, most=most).collect())
        assert got == plain(rows, least, most)
    assert len(got) == 45


def test_scores_are_exact_beyond_64_bits(spark):
    """floor(10**6 * a * a / (l * r)) where the products pass 64 bits."""
    a, left, right = 9_007_199_254_741, 9_007_199_254_993, 90_071_992_547_409
    row = spark.createDataFrame([(a, left, right)], "n bigint, l bigint, r bigint").select(phrases._cut(1, "l", "r").alias("c")).first().c
    assert (row.score, row.l, row.r) == (10**6 * a * a // (left * right), left, right)


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
