"""From raw documents to training batches.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``, and of any others that ``docs`` has, whatever
their names. Any column may hold nulls, ids may repeat, and an empty table gives
an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm import byte_cnn, cube_mix, digest_index, length_buckets, simhash_index
from linkforge.llm.queries import rotating_weights
from linkforge.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told. Null texts and those without any letter go.

    If no document has both a text and a language, there is nothing to learn
    from, and all texts with a letter stay.
    """
    model = byte_cnn.fit_languages(docs)
    if not model.languages:
        return docs.filter(byte_cnn.has_letters(F.col("text")))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    found = byte_cnn.identify_languages(whole, model, id_col="doc")
    return found.filter(F.col("lang_pred") != byte_cnn.UNKNOWN).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, that with the largest id. A null text equals an empty one."""
    return digest_index.drop_copies(docs, digest_index.DigestIndex.open(spark, scratch_path(spark, "digests")))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    One without an id stays only if its whole group has none. A hash of the text
    decides between documents with the same id; of rows that repeat both, one stays.
    """
    place = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    found = simhash_index.near_duplicates(docs.select(place.alias("place"), "text"), "place", shingle_words=3, max_bits=2)
    marked = (found.groupBy(F.col("place").alias("_marked")).agg(F.bool_or(F.col("place") != F.col("component_id")).alias("_gone"), F.count(F.lit(1)).alias("_n"))
              .filter("_gone OR _n > 1").checkpoint())
    rows = docs.select(F.struct("*").alias("doc"), place.alias("_place"))
    single = rows.join(marked, F.col("_place") == F.col("_marked"), "left_anti").select("doc.*")
    repeated = marked.filter("NOT _gone")
    if repeated.isEmpty():
        return single
    one = rows.join(repeated, F.col("_place") == F.col("_marked"), "left_semi").groupBy("_place").agg(F.first("doc").alias("doc"))
    return single.union(one.select("doc.*"))


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares.

    Documents without a source are a source of their own.
    """
    return cube_mix.repeat_documents(docs, cube_mix.balanced_mix(docs, rotating_weights))


def training_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The padded batch of every document of the mix; a null text has length 0."""
    return length_buckets.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("mix", target_mix),
    ("packing", training_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
