from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_rows as rows
from linkforge.llm.suffix_tree import fit, score


def tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "<end>"]


def test_frequencies_match_a_plain_count(spark):
    texts = rows.texts(200) + rows.ODD_TEXTS + [rows.long_text(20_000)]
    model = fit(rows.documents(spark, texts[:150] + [None]))
    counts = Counter(t for text in texts[:150] + [None] for t in tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    for r in score(rows.documents(spark, texts), model).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)


def phrases(n: int, seed: int) -> list[str]:
    """Texts in which the next word depends on the last two."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        words = rng.choices("abcdef", k=2)
        while len(words) < 60:
            words.append("abcdef"[(ord(words[-1]) * 3 + ord(words[-2])) % 6] if rng.random() < 0.8 else rng.choice("abcdef"))
        out.append(" ".join(words))
    return out


def test_contexts_predict_new_texts(spark):
    model = fit(rows.documents(spark, phrases(300, 1)), least_count=3)
    flat = fit(rows.documents(spark, phrases(300, 1)), least_count=3, depth=1)
    new = rows.documents(spark, phrases(50, 2))
    deep, shallow = ([sum(v) for v in zip(*((r.score, r.base_score) for r in score(new, m).collect()))] for m in (model, flat))
    assert deep[1] == shallow[1] and deep[0] > 0.65 * deep[1] and deep[0] > shallow[0]


def test_probabilities_after_a_state_sum_to_one(spark):
    rng, texts = random.Random(3), []
    for _ in range(200):
        words = ["a"]
        while len(words) < 60:
            words.append("abcdef"[(ord(words[-1]) + 1) % 6] if rng.random() < 0.6 else rng.choice("abcdef"))
        texts.append(" ".join(words))
    words, pairs = (g.filter("n >= 5").toPandas() for g in fit(rows.documents(spark, texts)).grams[:2])
    states = words[words["rest"].notna()]
    assert len(states) >= 6
    known = 10 ** words.set_index("key")["chance"]
    for state in states.itertuples():
        own = pairs[pairs["context"] == state.key]
        seen = 10 ** own["chance"]
        others = known.drop(own["suffix"])
        unseen_words = 1 - known.sum()
        assert math.isclose(seen.sum() + 10 ** state.rest * (others.sum() + unseen_words), 1, rel_tol=1e-6)


def test_independent_words_need_no_context(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdef", k=100)) for _ in range(300)]
    assert fit(rows.documents(spark, texts)).grams[0].filter("rest IS NOT NULL").count() <= 1


def test_rare_contexts_count_in_a_large_corpus(spark):
    many = spark.range(1200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("filler "), 6000).alias("text"))
    few = rows.documents(spark, ["alpha beta gamma"] * 6).select("doc_id", "text")
    found = score(few.limit(1), fit(many.union(few))).first()
    assert found.score > found.base_score + 10


def test_grams_that_are_looked_up_score_like_those_sent_to_tasks(spark):
    model, new = fit(rows.documents(spark, phrases(300, 1))), rows.documents(spark, phrases(20, 2) + ["a b unseen", None])
    sent, some, none = ({r.doc_id: r for r in score(new, model, most_common=m).collect()} for m in (1_000_000, 20, 0))
    for i, r in sent.items():
        for other in (some[i], none[i]):
            assert other[:3] == r[:3] and np.allclose(other[3:], r[3:])


def test_empty_tables(spark):
    docs = rows.documents(spark, ["a b", None])
    assert [r.n_known for r in score(docs, fit(docs.limit(0))).collect()] == [0, 0]
    assert score(docs.limit(0), fit(docs)).count() == 0


def test_portions_hold_every_text_once(spark):
    """Repeated rows, null ids and null texts are scored alike in one portion or many."""
    docs = rows.documents(spark, phrases(30, 4) + ["a b", None])
    docs = docs.union(docs.limit(3)).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("bigint")))
    model = fit(docs)
    one, many = (sorted((str(r.doc_id), r.n_tokens, round(r.score, 6)) for r in score(docs, model, most_common=10, portions=p).collect()) for p in (1, 5))
    assert len(one) == 37 and one == many
