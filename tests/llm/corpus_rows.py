"""Documents made up for the tests, with nulls, empty and very long texts, and repeats."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _row string"
ODD_TEXTS = [None, "", " \t\n\x0b\x0c\r ", "a", "the the the the the the", "é ß x y \U0001F600 z", "LOUD Words\nLOUD Words\n\n", "12 34 !?",
             "line one\nline two\nline one\nline one ", "|".join("abc") + " #*$%&|<> \x1c b", "x" * 5000]


def texts(n: int, seed: int = 0, words: int = 60) -> list[str]:
    """Texts over a small vocabulary, so that words and phrases repeat."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(80)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, words))) for _ in range(n)]


def documents(spark, rows: list[str | None], sources=("s1", "s2", None)):
    """A table like ``documents`` with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], None, "x", None) for i, t in enumerate(rows)], SCHEMA)


def long_text(words: int = 200_000, seed: int = 3) -> str:
    return " ".join(texts(1, seed)[0].split() + [f"w{i % 9973}" for i in range(words)])
