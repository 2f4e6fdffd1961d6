from __future__ import annotations

import random

import corpus_rows as rows
import xxhash
from linkforge.llm.components import components
from linkforge.llm.simhash_index import fingerprint, link_fingerprints, near_duplicates


def plain_fingerprint(text: str | None, n: int) -> int:
    """Bit by bit, over the shingles as text."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], most: int) -> dict[int, int]:
    """Smallest place reachable from each value, comparing all pairs."""
    root = list(range(len(values)))
    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= most:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: top(i) for i in range(len(values))}


def test_fingerprints_match_a_bit_by_bit_count():
    for text in rows.ODD_TEXTS + rows.texts(30):
        for n in (1, 3, 5):
            assert fingerprint((text or "").encode(), n) == plain_fingerprint(text, n)


def test_links_reach_all_that_comparing_all_pairs_does(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(40)]
    for base in values[:12]:  # chains and dense groups of neighbours, over both halves of the fingerprint
        near = base
        for _ in range(rng.choice([3, 25])):
            near = (near if rng.random() < 0.3 else base) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])))
            values.append(near)
    values = list(dict.fromkeys([0, 1, 6, *values]))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = sorted(values, key=signed)
    want = groups(values, 2)
    prints = spark.createDataFrame([(signed(v),) for v in values], "fp bigint")
    for crowd in (1, 3, 1000):  # crowded values are linked in another way, with the same groups
        found = {r.node: r.component for r in components(link_fingerprints(prints, 2, crowd=crowd)).collect()}
        assert {i: values.index(found.get(signed(v), signed(v)) % (1 << 64)) for i, v in enumerate(values)} == want


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {i: 500 for i in range(501, 560)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_documents_get_the_smallest_id_of_their_group(spark):
    texts = rows.texts(40, seed=9) + ["hot copy of a text"] * 50 + rows.ODD_TEXTS + rows.texts(40, seed=9)
    want = groups([plain_fingerprint(t, 3) for t in texts], 2)
    found = near_duplicates(rows.documents(spark, texts), shingle_words=3).collect()
    assert {r.doc_id: r.component_id for r in found} == want and len(found) == len(texts)
    assert near_duplicates(rows.documents(spark, ["a"]).limit(0)).count() == 0


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "same text"), (5, "same text"), (5, "another one here"), (None, "alone")], "doc_id bigint, text string")
    found = sorted((r.doc_id is None, r.component_id is None) for r in near_duplicates(docs).collect())
    assert found == [(False, False), (False, False), (True, False), (True, True)]
