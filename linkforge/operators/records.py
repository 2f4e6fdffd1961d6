"""One normalized record table over the staged rows of all three sources.

Every staged row becomes a record with its lineage key, a global order
``o`` and the normalized match keys and profile inputs. ``o`` follows
(source rank, source file, line number): files get a dense index by a
distributed ranking of the distinct files, and o = file index * 2^32 +
line number (shifted to be non-negative), which orders exactly like the
triple for any int line number.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.functions.normalize import (norm_city, norm_email, norm_name, norm_phone,
                                           norm_skills)
from linkforge.operators.ordering import with_position
from linkforge.sources.landed import SOURCE_RANK

PROFILE_INPUTS = ["exp_raw", "ctc_raw", "rate_raw", "status_raw", "verified_raw",
                  "projects_raw"]
# Values that take no part in matching.
PAYLOAD = ["raw_line_content", "skills", *PROFILE_INPUTS]
# Up to so many files, their names go to every task.
FEW_FILES = 100_000


def _unify(staged: dict[str, DataFrame], *more: str) -> DataFrame:
    nul = F.lit(None).cast("string")
    lineage = ["source_system", "source_file", "line_number", "raw_line_content", *more]
    a = staged["naukri"].select(
        F.lit(1).alias("rank"), *lineage,
        F.col("raw_candidate_name").alias("name_raw"), F.col("raw_email").alias("email_raw"),
        F.col("raw_phone").alias("phone_raw"), F.col("raw_current_city").alias("city_raw"),
        F.col("raw_skills").alias("skills_raw"),
        F.col("raw_total_experience").alias("exp_raw"), F.col("raw_expected_ctc").alias("ctc_raw"),
        nul.alias("rate_raw"), nul.alias("status_raw"), nul.alias("verified_raw"),
        nul.alias("projects_raw"))
    b = staged["gig_workers"].select(
        F.lit(2).alias("rank"), *lineage,
        F.col("raw_worker_name").alias("name_raw"), F.col("raw_email_id").alias("email_raw"),
        nul.alias("phone_raw"), F.col("raw_location").alias("city_raw"),
        F.col("raw_skill_tags").alias("skills_raw"),
        nul.alias("exp_raw"), nul.alias("ctc_raw"),
        F.col("raw_rate").alias("rate_raw"), F.col("raw_status").alias("status_raw"),
        nul.alias("verified_raw"), nul.alias("projects_raw"))
    c = staged["cbnexus"].select(
        F.lit(3).alias("rank"), *lineage,
        F.col("raw_name").alias("name_raw"), nul.alias("email_raw"),
        F.col("raw_phone_number").alias("phone_raw"), F.col("raw_city").alias("city_raw"),
        nul.alias("skills_raw"),
        nul.alias("exp_raw"), nul.alias("ctc_raw"), nul.alias("rate_raw"), nul.alias("status_raw"),
        F.col("raw_verified").alias("verified_raw"),
        F.col("raw_projects_completed").alias("projects_raw"))
    return a.unionByName(b).unionByName(c)


def normalized_records(staged: dict[str, DataFrame], *more: str) -> DataFrame:
    """Staged rows of all sources with their normalized values and match keys
    (rank, lineage, name, e, p, city, skills, kn, kc, profile inputs), without
    the global order. Queries that only count or compare identifiers use
    this directly and skip the ordering and its checkpoint. Columns named in
    ``more`` are kept.
    """
    u = _unify(staged, *more)
    name, city = norm_name("name_raw"), norm_city("city_raw")
    u = u.select(
        "rank", "source_system", "source_file", "line_number", "raw_line_content", *more,
        name.alias("name"),
        F.when(F.col("rank") != 3, norm_email("email_raw")).otherwise(F.lit("")).alias("e"),
        F.when(F.col("rank") != 2, norm_phone("phone_raw")).otherwise(F.lit("")).alias("p"),
        city.alias("city"),
        F.when(F.col("rank") != 3, norm_skills("skills_raw"))
         .otherwise(F.array().cast("array<string>")).alias("skills"),
        *PROFILE_INPUTS)
    u = u.withColumn("kn", F.lower("name")).withColumn("kc", F.lower("city"))
    return u


def _system() -> Column:
    """The source system of a rank."""
    return F.element_at(F.array(*[F.lit(s) for s in SOURCE_RANK]), F.col("rank"))


def number_files(files: DataFrame) -> DataFrame:
    """Files (rank, source_file) with their dense position ``file_idx``. As long as they are
    few, joins send them to all tasks, so that lines needn't be shuffled by file."""
    numbered, n = with_position(files.distinct(), ["rank", "source_file"], "file_idx")
    return F.broadcast(numbered) if n <= FEW_FILES else numbered


def with_order(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows (rank, source_file, line_number) with their global order ``o``."""
    line = F.col("line_number").cast("bigint") + F.lit(1 << 31)
    return (rows.join(files, ["rank", "source_file"])
            .withColumn("o", F.shiftleft(F.col("file_idx"), 32) + line).drop("file_idx"))


def with_lineage(rows: DataFrame, files: DataFrame, o: str = "o", prefix: str = "") -> DataFrame:
    """Rows with source, file and line of the record that has the place ``o``."""
    names = files.select(F.col("file_idx").alias("_file"), _system().alias(prefix + "source_system"), F.col("source_file").alias(prefix + "source_file"))
    line = (F.col(o).bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int")
    return (rows.withColumn("_file", F.shiftright(F.col(o), 32)).join(names, "_file").drop("_file")
            .withColumn(prefix + "line_number", line))


def build_records(staged: dict[str, DataFrame], files: DataFrame, *more: str,
                  keep: Callable[[DataFrame], DataFrame] = methodcaller("checkpoint")) -> DataFrame:
    """Names, city, match keys and the columns ``more`` of ``PAYLOAD`` of all records with their
    global order ``o``, stored once by ``keep``.

    ``files`` (``number_files``) may hold more files than have staged rows; only their order
    matters. The lineage follows from ``o``, so it isn't stored with every record.
    """
    return (keep(with_order(normalized_records(staged), files).select("o", "rank", "name", "city", "e", "p", *more))
            .select("*", F.lower("name").alias("kn"), F.lower("city").alias("kc"), _system().alias("source_system")))
