"""Exact duplicate removal with a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. New
documents are reduced to one row per digest, a sort-merge anti-join with the
index finds the texts it does not hold yet, and these are appended. The index
side of the join is read as stored, without a shuffle or a sort.

Only digests and ids are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.skew import attach_per_key
from linkforge.session import checkpoint_dir


@dataclass(frozen=True)
class DigestIndex:
    """A digest index stored under ``path``, which every executor can reach."""

    spark: SparkSession
    path: str
    table: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int | None = None) -> DigestIndex:
        """Use the index under ``path``, or begin one. An index keeps the number
        of buckets that it began with; give the same number when opening it again."""
        table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT, load STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}'""")
        return cls(spark, path, table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add the texts of ``docs`` and say which rows stay.

        Returns one row per row of ``docs``: its id, ``digest``, ``keep_id`` (id
        of the row that holds this text), ``group_size`` (rows of ``docs`` with
        the text) and ``kept``. Of equal texts the row with the largest id stays,
        unless an earlier load holds the text, which then keeps it. One of several
        rows with the same text and id stays. A null text equals an empty one; a
        null id comes before all others. Other columns are not read.
        """
        checkpoint_dir(self.spark)
        load = uuid.uuid4().hex
        rows = docs.select(F.col(id_col), F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256).alias("digest"),
                           F.monotonically_increasing_id().alias("_row")).checkpoint()
        number = F.col(id_col).cast("bigint")
        # Checkpointed, as the anti-join would otherwise be moved below the sums and shuffle every copy.
        groups = rows.groupBy("digest").agg(F.max(number).alias("_last"), F.count(F.lit(1)).alias("group_size"),
                                            F.max_by("_row", F.coalesce(number, F.lit(-1 << 63))).alias("_last_row")).checkpoint()
        fresh = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        (fresh.select("digest", F.col("_last").alias("keep_id"), F.lit(load).alias("load"))
         .write.insertInto(self.table))
        holders = (groups.join(self.spark.table(self.table).hint("merge"), "digest")
                   .select("digest", "keep_id", "group_size", F.when(F.col("load") == load, F.col("_last_row")).alias("_keeps"))
                   .checkpoint())
        sizes = holders.select("digest", F.col("group_size").alias("_n"))
        return (attach_per_key(rows, holders, ["digest"], counts=sizes)
                .select(id_col, "digest", "keep_id", "group_size", F.col("_row").eqNullSafe(F.col("_keeps")).alias("kept")))


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row or an earlier load holds.

    Rows with a null id and repeated rows are told apart by their text too.
    """
    found = index.add(docs, id_col, text_col).select(F.col(id_col).alias("_of"), F.col("digest").alias("_held"), "kept")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_id"),
                       F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256).alias("_digest"))
    same = F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_digest") == F.col("_held"))
    stays = rows.join(found.filter("kept"), same, "left_semi")
    twice = found.groupBy("_of", "_held").count().filter("count > 1")
    if not twice.isEmpty():
        stays = stays.join(twice, same, "left_anti").union(
            stays.join(twice, same, "left_semi").dropDuplicates(["_id", "_digest"]))
    return stays.select("doc.*")
