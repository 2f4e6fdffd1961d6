from __future__ import annotations

import random

import corpus_rows as rows
from linkforge.llm.byte_cnn import fit_languages, identify_languages

SYLLABLES = {"aa": ["the", "ing", "er", "on", "th", "wh"], "bb": ["que", "oi", "é", "eau", "tion", "le"], "cc": ["ung", "sch", "ei", "ß", "ver", "ch"]}


def speech(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(8, 150)))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(6)
    langs = [rng.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(500)]
    docs = spark.createDataFrame([(i, speech(lang, rng), lang) for i, lang in enumerate(langs)], "doc_id bigint, text string, lang string")
    model = fit_languages(docs.filter("doc_id % 2 = 0"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs.drop("lang"), model).collect()}
    right = [found[i] == langs[i] for i in range(1, 500, 2)]
    assert sum(right) / len(right) > 0.97


def test_every_language_is_learned(spark):
    docs = spark.createDataFrame([(f"text in language {i}", f"l{i}") for i in range(510)], "text string, lang string")
    assert len(fit_languages(docs).languages) == 510


def test_odd_texts(spark):
    docs = rows.documents(spark, rows.ODD_TEXTS + [rows.long_text()])
    known = spark.createDataFrame([("the thing", "aa"), ("ein schuh", "cc"), (None, "aa"), ("x", None)] * 3, "text string, lang string")
    found = identify_languages(docs, fit_languages(known)).collect()
    assert len(found) == len(rows.ODD_TEXTS) + 1
    for r in found:
        text = (rows.ODD_TEXTS + ["long"])[r.doc_id]
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= r.score <= 1


def test_without_labels_nothing_is_known(spark):
    docs = rows.documents(spark, ["some text", None])
    found = identify_languages(docs, fit_languages(docs)).collect()
    assert {r.lang_pred for r in found} == {"und"}
    assert identify_languages(docs.limit(0), fit_languages(docs)).count() == 0
