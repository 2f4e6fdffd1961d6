from __future__ import annotations

import re
from collections import Counter

import corpus_rows as rows
from linkforge.llm.repetition import repetition_coverage


def counted(text: str | None) -> tuple:
    """The counts of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    said, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in said
            said.add(line)
    grams, again = set(), set()
    for i in range(len(words) - 4):
        if (gram := tuple(words[i:i + 5])) in grams:
            again |= set(range(i, i + 5))
        grams.add(gram)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside), sum(len(words[i]) for i in again))


def test_counts_match_a_word_by_word_count(spark):
    texts = rows.ODD_TEXTS + rows.texts(60) + [t + "\n" + t for t in rows.texts(5, seed=2)] + [rows.long_text()]
    found = repetition_coverage(rows.documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.dup_5gram_chars) for r in found}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_only_repetitive_texts_are_rejected(spark):
    plain = " ".join(f"word{i}" for i in range(200))
    texts = [plain, plain + " " + plain, "same old line here\n" * 30, "", None]
    found = {r.doc_id: r.repetitive for r in repetition_coverage(rows.documents(spark, texts)).collect()}
    assert found == {0: False, 1: True, 2: True, 3: False, 4: False}


def test_empty_table(spark):
    assert repetition_coverage(rows.documents(spark, ["a"]).limit(0)).count() == 0
