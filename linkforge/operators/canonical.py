"""Canonical tables folded from resolved records.

Every table here is a grouped aggregation keyed by person (partial
aggregation map-side, so a person that absorbs a large share of all
records does not funnel raw rows into one task), or a projection of the
person-creating records. Insert-if-absent semantics ("first writer wins")
become ``min_by(..., o)``; "last non-empty wins" folds become
``max_by(value, o)`` with the ordering nulled for rows that do not qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.normalize import norm_ctc, norm_status, norm_verified, parse_decimal, \
    parse_integer, rate_parts
from linkforge.operators.resolve import CREATING_RULES, NATURAL_KEY, RULE_CONFLICT, confidence
from linkforge.operators.skew import attach_per_key

SOURCE_NAMES = {1: "naukri", 2: "gig_workers", 3: "cbnexus"}


def person_source_mappings(resolved: DataFrame) -> DataFrame:
    return resolved.select(
        "person_id", "source_system", "source_file",
        F.col("line_number").alias("source_line_number"),
        confidence(F.col("match_rule_applied")).alias("match_confidence"),
        "match_rule_applied")


def match_edges_table(parents: DataFrame) -> DataFrame:
    return parents.select(
        "source_system", "source_file", "line_number", "parent_source_system",
        F.col("parent_source_file").alias("parent_file"), "parent_line_number", "match_rule_applied")


def creators(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("match_rule_applied").isin(CREATING_RULES))


def persons(resolved: DataFrame) -> DataFrame:
    """One row per person from its creating record; '' is kept, never null."""
    return creators(resolved).select(
        "person_id", F.col("name").alias("canonical_name"),
        F.col("e").alias("primary_email"), F.col("p").alias("primary_phone"),
        F.col("city").alias("canonical_city"))


def _first_source_per(resolved: DataFrame, value: str, rank_primary: int,
                      out_name: str, ranks: list[int]) -> DataFrame:
    rows = resolved.filter(F.col("rank").isin(ranks) & (F.col(value) != ""))
    first = F.min_by(F.struct("rank", "source_system"), "o")
    return (rows.groupBy("person_id", F.col(value).alias(out_name))
            .agg(first.alias("_f"))
            .select("person_id", out_name,
                    (F.col("_f.rank") == rank_primary).alias("is_primary"),
                    F.col("_f.source_system").alias("source_system")))


def person_emails(resolved: DataFrame) -> DataFrame:
    """Distinct valid emails per person; source and primary flag of the first record."""
    return _first_source_per(resolved, "e", 1, "email_address", [1, 2])


def person_phones(resolved: DataFrame) -> DataFrame:
    """Distinct valid phones per person; source and primary flag of the first record."""
    return _first_source_per(resolved, "p", 1, "phone_number", [1, 3])


def candidate_skills(resolved: DataFrame) -> DataFrame:
    """Distinct (person, skill, source)."""
    return (resolved.filter(F.col("rank").isin(1, 2))
            .select("person_id", F.explode("skills").alias("skill_name"), "source_system")
            .distinct())


def candidate_profiles(resolved: DataFrame) -> DataFrame:
    """Fold of every person's records into one profile (latest qualifying record wins)."""
    rank, o = F.col("rank"), F.col("o")
    rate = rate_parts("rate_raw")
    hourly, monthly = rate["hourly"], rate["monthly"]
    projects = parse_integer("projects_raw")

    def latest(value, cond):
        return F.max_by(value, F.when(cond, o))

    return resolved.groupBy("person_id").agg(
        latest(parse_decimal("exp_raw"), (rank == 1) & (F.col("exp_raw") != "")).alias(
            "experience_years"),
        latest(norm_ctc("ctc_raw"), (rank == 1) & (F.col("ctc_raw") != "")).alias(
            "expected_ctc_lpa"),
        latest(hourly, (rank == 2) & hourly.isNotNull() & (hourly != 0)).alias("hourly_rate_inr"),
        latest(monthly, (rank == 2) & monthly.isNotNull() & (monthly != 0)).alias(
            "monthly_rate_inr"),
        latest(norm_status("status_raw"), (rank == 2) & (F.col("status_raw") != "")).alias(
            "status"),
        latest(norm_verified("verified_raw"), rank == 3).alias("is_verified"),
        latest(projects, (rank == 3) & projects.isNotNull()).alias("projects_completed"),
    )


def entity_conflicts(resolved: DataFrame) -> DataFrame:
    """Records kept apart because their email/phone contradicted a name+city match."""
    gig = F.col("rank") == 2
    return resolved.filter(F.col("match_rule_applied") == RULE_CONFLICT).select(
        "person_id",
        F.when(gig, "email").otherwise("phone").alias("attribute_name"),
        F.lit("naukri").alias("source_system_1"),
        F.when(gig, F.col("cand_email")).otherwise(F.col("cand_phone")).alias("source_1_value"),
        F.col("source_system").alias("source_system_2"),
        F.when(gig, F.col("e")).otherwise(F.col("p")).alias("source_2_value"),
        F.lit("SEPARATE_ENTITIES_RETAINED").alias("resolution_strategy"))


def match_rule_counts(resolved: DataFrame) -> DataFrame:
    return (resolved.groupBy("source_system", "match_rule_applied")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("person_id").alias("persons")))


def person_stats(resolved: DataFrame) -> DataFrame:
    """Per person: records and number of distinct source systems."""
    return resolved.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("source_system").cast("int").alias("sources_of_person"))


def source_coverage(resolved: DataFrame) -> DataFrame:
    return (person_stats(resolved).groupBy(F.col("sources_of_person").alias("sources"))
            .agg(F.count(F.lit(1)).alias("persons")))


def person_root_keys(resolved: DataFrame) -> DataFrame:
    """Creating record of each person: a key unchanged by unrelated additions."""
    stats = person_stats(resolved).select("person_id", "records")
    return (creators(resolved).select(
        "person_id", F.col("source_system").alias("root_source_system"),
        F.col("source_file").alias("root_file"), F.col("line_number").alias("root_line_number"))
        .join(stats, "person_id"))


def lineage_trace(members: DataFrame, payload: DataFrame, max_hot: int = 1024) -> DataFrame:
    """Every record with its person's name, raw content and source count.

    Persons are attached first, as that may read its rows several times; the
    wide raw content is joined once.
    """
    per_person = (person_stats(members)
                  .join(persons(members).select("person_id", "canonical_name"), "person_id")).checkpoint()
    counts = per_person.select("person_id", F.col("records").alias("_n"))
    out = attach_per_key(members.select("person_id", *NATURAL_KEY, "match_rule_applied"),
                         per_person.drop("records"), ["person_id"], counts=counts, max_hot=max_hot)
    return out.join(payload.select(*NATURAL_KEY, "raw_line_content"), NATURAL_KEY).select(
        "person_id", "canonical_name", *NATURAL_KEY, "match_rule_applied", "raw_line_content", "sources_of_person")


def primary_backfill(resolved: DataFrame) -> DataFrame:
    """Empty primary email/phone filled from the person's earliest record holding one."""
    o = F.col("o")
    firsts = resolved.groupBy("person_id").agg(
        F.min_by("e", F.when(F.col("e") != "", o)).alias("_fe"),
        F.min_by("p", F.when(F.col("p") != "", o)).alias("_fp"))
    base = persons(resolved).select("person_id", "primary_email", "primary_phone")
    j = base.join(firsts, "person_id")
    email_fill = (F.col("primary_email") == "") & F.col("_fe").isNotNull()
    phone_fill = (F.col("primary_phone") == "") & F.col("_fp").isNotNull()
    return j.select(
        "person_id",
        F.when(email_fill, F.col("_fe")).otherwise(F.col("primary_email")).alias("primary_email"),
        F.when(phone_fill, F.col("_fp")).otherwise(F.col("primary_phone")).alias("primary_phone"),
        email_fill.alias("email_filled"), phone_fill.alias("phone_filled"))


def bridged_persons(resolved: DataFrame) -> DataFrame:
    """Records whose email or phone first belonged to another person that the
    ordered rules keep separate, with both persons' names."""
    found = None
    for kind, value in (("email", "e"), ("phone", "p")):
        rows = resolved.filter(F.col(value) != "").select(*NATURAL_KEY, "person_id", "match_rule_applied", "o", F.col(value).alias("id_value"))
        first = rows.groupBy("id_value").agg(F.min_by("person_id", "o").alias("other_person_id"), F.count(F.lit(1)).alias("_n"))
        part = (attach_per_key(rows, first.drop("_n"), ["id_value"], counts=first.select("id_value", "_n"))
                .filter("person_id != other_person_id").withColumn("id_kind", F.lit(kind)))
        found = part if found is None else found.unionByName(part)
    names = persons(resolved).select("person_id", "canonical_name")
    found = attach_per_key(found.checkpoint(), names, ["person_id"])
    found = attach_per_key(found, names.toDF("other_person_id", "other_canonical_name"), ["other_person_id"])
    return found.select(*NATURAL_KEY, "id_kind", "id_value", "person_id", "canonical_name", "match_rule_applied",
                        "other_person_id", "other_canonical_name")


def overmerged_persons(resolved: DataFrame) -> DataFrame:
    """Persons whose records bear two or more names, with the email or phone that
    most of these names share (ties: email first, then the smaller value)."""
    filled = lambda c: F.when(F.col(c) != "", F.col(c))
    people = resolved.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(filled("kn")).alias("names"),
        F.count_distinct(filled("e")).alias("emails"), F.count_distinct(filled("p")).alias("phones")).filter("names > 1")
    ties = resolved.select("person_id", filled("kn").alias("name"), F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("e").alias("value")), F.struct(F.lit("phone").alias("kind"), F.col("p").alias("value")))).alias("id"))
    widest = (ties.filter("id.value != ''").groupBy("person_id", "id").agg(F.count_distinct("name").alias("n"))
              .groupBy("person_id").agg(F.min(F.struct((-F.col("n")).alias("less"), "id")).alias("w")))
    return (people.join(widest, "person_id", "left").join(persons(resolved).select("person_id", "canonical_name"), "person_id")
            .select("person_id", "canonical_name", "records", "names", "emails", "phones", F.col("w.id.kind").alias("widest_kind"),
                    F.col("w.id.value").alias("widest_value"), F.coalesce(-F.col("w.less"), F.lit(0)).alias("widest_names")))


# Tables about persons that a load writes, each made from the resolved records.
TABLES = {
    "persons": persons,
    "person_source_mappings": person_source_mappings,
    "person_emails": person_emails,
    "person_phones": person_phones,
    "candidate_skills": candidate_skills,
    "candidate_profiles": candidate_profiles,
    "entity_conflicts": entity_conflicts,
}
