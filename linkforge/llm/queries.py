"""The corpus operators applied to whole tables.

Every function takes (spark, tables_dir) and reads ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, quality) or ``pages`` (page_id, url, html)
from Parquet in that folder. Models learn from part of the documents, chosen by a
checksum of the id; ``held_out`` marks the others, on which they can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm import (byte_cnn, cube_mix, digest_index, length_buckets, linked_secrets, pairwise_rank, phrases, repetition,
                           simhash_index, suffix_tree, token_files, turn_repair, warc_store)
from linkforge.session import scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
LEAST_WORDS = 50


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a suffix tree learned from six of seven."""
    docs = _read(spark, tables_dir, "documents")
    model = suffix_tree.fit(docs.filter(_fold(7) != 2))
    return suffix_tree.score(docs, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def rotating_weights(sources: list) -> list[int]:
    """Weights 3, 1, 2, and again from the start, for sources in order."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150 % of all words takes from each document."""
    return cube_mix.balanced_mix(_read(spark, tables_dir, "documents"), rotating_weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five labelled ones."""
    labels = _read(spark, tables_dir, "labels").filter(_fold(5) != 0)
    ranked = pairwise_rank.rank_quality(_read(spark, tables_dir, "documents"), labels, threshold=0.3)
    return ranked.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles are linked by two bits or fewer."""
    found = simhash_index.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document, with a digest of the strong ones."""
    return linked_secrets.find_secrets(_read(spark, tables_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("strong_spans", 256).alias("base_sha256"), "spans")


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept."""
    found = repetition.repetition_coverage(_read(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & ~F.col("repetitive")).alias("kept"), "dup_line_chars",
                        *(f"dup_{n}gram_chars" for n in repetition.MAX_SHARE))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every text, from a new digest index."""
    index = digest_index.DigestIndex.open(spark, scratch_path(spark, "digests"))
    return index.add(_read(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the WARC archives that it was written to."""
    path = scratch_path(spark, "archives")
    warc_store.write_archives(_read(spark, tables_dir, "pages"), path)
    return warc_store.read_archives(spark, path, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two of three labelled ones."""
    docs = _read(spark, tables_dir, "documents")
    model = byte_cnn.fit_languages(docs.filter(_fold(3) != 1))
    return byte_cnn.identify_languages(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The padded batch of every document."""
    return length_buckets.pack(_read(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to.

    ``tokenizer`` is the definition file of a tokenizer that drops white space, by
    default one in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_read(spark, tables_dir, "documents"), path, definition, end_id=1, words_apart=True)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns``, with a digest of the repaired one."""
    repair = turn_repair.Repair(turns)
    digests = turn_repair.conversation_digests(repair.repaired)
    return repair.report.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return phrases.find_phrases(_read(spark, tables_dir, "documents"))
