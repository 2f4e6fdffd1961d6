from __future__ import annotations

import hashlib

import corpus_rows as rows
from linkforge.llm.digest_index import DigestIndex, drop_copies
from linkforge.session import scratch_path


def new_index(spark) -> DigestIndex:
    return DigestIndex.open(spark, scratch_path(spark, "digests"), buckets=3)


def test_largest_id_of_equal_texts_stays(spark):
    texts = ["hot copy"] * 40 + rows.ODD_TEXTS + rows.texts(20) + rows.texts(20)
    found = {r.doc_id: r for r in new_index(spark).add(rows.documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        last = max(k for k, u in enumerate(plain) if u == t)
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept, r.digest) == (last, plain.count(t), i == last, hashlib.sha256(t.encode()).hexdigest())


def test_later_loads_keep_what_the_index_holds(spark):
    path = scratch_path(spark, "digests")
    first = DigestIndex.open(spark, path, 3).add(rows.documents(spark, ["a", "b"])).count()
    later = spark.createDataFrame([(7, "a"), (8, "c"), (9, "c"), (None, "d")], "doc_id bigint, text string")
    found = {r.doc_id: (r.keep_id, r.kept) for r in DigestIndex.open(spark, path, 3).add(later).collect()}
    assert first == 2 and found == {7: (0, False), 8: (9, False), 9: (9, True), None: (None, True)}


def test_index_side_of_the_join_is_not_shuffled(spark):
    index = new_index(spark)
    index.add(rows.documents(spark, rows.texts(50))).count()
    new = spark.createDataFrame([("x",)], "digest string").groupBy("digest").count()
    plan = new.join(spark.table(index.table).hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    stored = plan[plan.rindex("SortMergeJoin"):]
    assert "Bucketed: true" in stored and stored.count("Exchange hashpartitioning") == 1


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, None), (3, "")], "doc_id bigint, text string")
    left = sorted((tuple(r) for r in drop_copies(docs, new_index(spark)).collect()), key=str)
    assert left == sorted([(1, "a"), (1, "b"), (None, "c"), (3, "")], key=str)


def test_empty_table(spark):
    assert new_index(spark).add(rows.documents(spark, ["a"]).limit(0)).count() == 0
