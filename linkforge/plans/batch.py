"""Batch queries over an input folder of landed tables.

Every function takes (spark, tables_dir) and returns a DataFrame; the
folder holds applicant_lines, gig_lines and contact_lines (and, for the
audio and classification queries, audio_uploads and classifier_replies)
as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.sources.landed import read_table
from linkforge.sources.delivered import land_lines
from linkforge.functions import normalize as N
from linkforge.operators import canonical, profiling
from linkforge.operators.records import PROFILE_INPUTS
from linkforge.plans.load import Load, keep_parsed
from linkforge.session import Scratch

_KEY = ["source_system", "source_file", "line_number"]


# -- staging ---------------------------------------------------------------
def stage_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applicant lines as positional raw staging rows."""
    return Load(spark, tables_dir).staged["naukri"]


def stage_gig_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current gig worker lines as staging rows, shifted rows repaired."""
    return Load(spark, tables_dir).staged["gig_workers"]


def stage_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contact lines as staging rows, embedded headers dropped."""
    return Load(spark, tables_dir).staged["cbnexus"]


def quarantine_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current line dropped or repaired during staging."""
    return Load(spark, tables_dir).quarantine


# -- normalizers over staged rows -------------------------------------------
def _raw(load: Load, source: str, column: str) -> DataFrame:
    return load.staged[source].select(*_KEY, F.col(column).alias("raw"))


def _all_sources(load: Load, columns: dict[str, str]) -> DataFrame:
    parts = [_raw(load, s, c) for s, c in columns.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NAME_COLUMNS = {"naukri": "raw_candidate_name", "gig_workers": "raw_worker_name",
                "cbnexus": "raw_name"}
CITY_COLUMNS = {"naukri": "raw_current_city", "gig_workers": "raw_location",
                "cbnexus": "raw_city"}


def norm_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized person name of every staged record."""
    df = _all_sources(Load(spark, tables_dir), NAME_COLUMNS)
    return df.withColumn("name", N.norm_name("raw"))


def norm_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized, validated email of applicant and gig worker records."""
    df = _all_sources(Load(spark, tables_dir),
                      {"naukri": "raw_email", "gig_workers": "raw_email_id"})
    return df.withColumn("email", N.norm_email("raw"))


def norm_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-digit phone (or '') of applicant and contact records."""
    df = _all_sources(Load(spark, tables_dir),
                      {"naukri": "raw_phone", "cbnexus": "raw_phone_number"})
    return df.withColumn("phone", N.norm_phone("raw"))


def norm_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical city of every staged record."""
    df = _all_sources(Load(spark, tables_dir), CITY_COLUMNS)
    return df.withColumn("city", N.norm_city("raw"))


def norm_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applied date of applicant records as ISO text (unparsable text kept)."""
    df = _raw(Load(spark, tables_dir), "naukri", "raw_application_date")
    return df.withColumn("iso_date", N.norm_date("raw"))


def typed_application_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The applied date of every applicant record as a date, next to its ISO text."""
    return norm_date(spark, tables_dir).withColumn("application_date", F.to_date(N.iso_date("raw"), "yyyy-MM-dd")).drop("raw")


def norm_ctc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current CTC of applicant records in lakh per annum."""
    df = _raw(Load(spark, tables_dir), "naukri", "raw_expected_ctc")
    return df.withColumn("ctc_lpa", N.norm_ctc("raw"))


def norm_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and monthly amounts of gig worker rate text."""
    df = _raw(Load(spark, tables_dir), "gig_workers", "raw_rate")
    r = N.rate_parts("raw")
    return df.select("*", r["hourly"].alias("hourly"), r["monthly"].alias("monthly"),
                     r["valid"].alias("valid"))


def norm_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified flag of contact records as a boolean."""
    df = _raw(Load(spark, tables_dir), "cbnexus", "raw_verified")
    return df.withColumn("is_verified", N.norm_verified("raw"))


def norm_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill lists of applicant and gig worker records."""
    df = _all_sources(Load(spark, tables_dir),
                      {"naukri": "raw_skills", "gig_workers": "raw_skill_tags"})
    return df.withColumn("skills", N.norm_skills("raw"))


def norm_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability status of gig worker records."""
    df = _raw(Load(spark, tables_dir), "gig_workers", "raw_status")
    return df.withColumn("status", N.norm_status("raw"))


def parse_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years of experience of applicant records, with a flag for bad text."""
    df = _raw(Load(spark, tables_dir), "naukri", "raw_total_experience")
    exp = N.parse_decimal("raw")
    present = F.col("raw") != ""
    return df.select("*", present.alias("present"), exp.alias("experience_years"),
                     (present & exp.isNull()).alias("bad_value"))


def parse_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects completed of contact records as an integer."""
    df = _raw(Load(spark, tables_dir), "cbnexus", "raw_projects_completed")
    return df.withColumn("projects", N.parse_integer("raw"))


# -- resolution and canonical tables ---------------------------------------
def person_source_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record resolved to a person, with rule and confidence."""
    return canonical.person_source_mappings(Load(spark, tables_dir).members)


def match_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier record each record attaches to, before following chains."""
    return canonical.match_edges_table(Load(spark, tables_dir).parents)


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical persons from their creating records."""
    return canonical.persons(Load(spark, tables_dir).members)


def person_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical.person_emails(Load(spark, tables_dir).members)


def person_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical.person_phones(Load(spark, tables_dir).members)


def candidate_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Load(spark, tables_dir, carried=["skills"]).table("candidate_skills")


def candidate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Load(spark, tables_dir, carried=PROFILE_INPUTS).table("candidate_profiles")


def entity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical.entity_conflicts(Load(spark, tables_dir).members)


def bridged_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose email or phone first belonged to another person, for review."""
    return canonical.bridged_persons(Load(spark, tables_dir).members)


def overmerged_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with records under different names, and what ties most of them."""
    return canonical.overmerged_persons(Load(spark, tables_dir).members)


def land_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines of all delivered CSV files."""
    return land_lines(read_table(spark, tables_dir, "delivered_files")).select(
        "file_id", "source_system", "file_name", "landed_at", "line_no", "line")


def match_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical.match_rule_counts(Load(spark, tables_dir).members)


def lineage_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = Load(spark, tables_dir)
    return canonical.lineage_trace(load.members, load.payload)


def person_root_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical.person_root_keys(Load(spark, tables_dir).members)


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical.source_coverage(Load(spark, tables_dir).members)


def primary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical.primary_backfill(Load(spark, tables_dir).members)


# -- data quality and profiling --------------------------------------------
def _staged_all(load: Load) -> DataFrame:
    parts = [load.staged[s].select(*_KEY, "raw_line_content") for s in load.staged]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per source and issue type."""
    return profiling.issue_counts(Load(spark, tables_dir).quarantine)


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and blank values of every raw staging column per source."""
    return profiling.column_completeness(Load(spark, tables_dir).staged)


def duplicate_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails and phones held by several staged records of one source."""
    return profiling.duplicate_identifiers(Load(spark, tables_dir).match_keys)


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw staged contents repeated exactly within a source."""
    return profiling.exact_duplicate_records(_staged_all(Load(spark, tables_dir)))


def format_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling patterns of phones, dates, CTC and rates."""
    return profiling.format_histogram(Load(spark, tables_dir).staged)


def key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers shared between the sources."""
    return profiling.key_overlap(Load(spark, tables_dir).match_keys)


def shared_phone_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones listed for more than one person."""
    return profiling.shared_phone_persons(
        canonical.person_phones(Load(spark, tables_dir).members))


def identifier_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct identifiers per source."""
    return profiling.identifier_cardinality_approx(Load(spark, tables_dir).match_keys)


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: physical lines against headers, dropped lines and staged records."""
    load = Load(spark, tables_dir)
    return profiling.source_reconciliation(load.current, load.classified)


def delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines delivered more than once and whether they changed."""
    load = Load(spark, tables_dir)
    return profiling.delivery_history({s: load.lines(s) for s in load.staged})


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one load per source system."""
    with Scratch(spark) as steps:
        load = Load(spark, tables_dir, keep=steps.keep)
        load.classified = {s: keep_parsed(lines, steps.keep) for s, lines in load.classified.items()}
        r = load.members
        return profiling.load_summary(load.current, load.staged, load.quarantine, r,
                                      canonical.entity_conflicts(r)).checkpoint()
