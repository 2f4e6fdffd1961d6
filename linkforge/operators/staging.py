"""Staging: current file lines -> positional raw staging rows + quarantine.

One classification pass per source gives every current line an ``issue``
(null, BLANK_ROW, DUPLICATE_HEADER or COLUMN_SHIFT); the staging table and
the quarantine log are two filters of that pass. Values are kept exactly as
parsed; normalization happens later, on the staged rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.delimited import clean_line, field, split_fields
from linkforge.functions.normalize import norm_email
from linkforge.functions.text import WS_CHARS, ustrip

# Raw payload columns of each source's staging table, in field order.
PAYLOAD = {
    "naukri": ["raw_candidate_name", "raw_email", "raw_phone", "raw_current_city",
               "raw_total_experience", "raw_expected_ctc", "raw_application_date",
               "raw_skills"],
    "gig_workers": ["raw_email_id", "raw_worker_name", "raw_rate", "raw_location",
                    "raw_status", "raw_skill_tags"],
    "cbnexus": ["raw_name", "raw_phone_number", "raw_city", "raw_verified",
                "raw_projects_completed"],
}

# Gig rows exported with the skill tags first: field order of such a row.
SHIFTED_GIG_ORDER = ["raw_skill_tags", "raw_email_id", "raw_worker_name", "raw_rate",
                     "raw_location", "raw_status"]
SHIFT_REASON = ("Structural Column Shift: Field 0 fails email format, "
                "Field 1 contains valid email")

LINEAGE = ["source_system", "source_file", "line_number"]


def _is_blank_row(fields: Column) -> Column:
    # Trimming one end stops at the first character that is no white space.
    return F.ltrim(F.array_join(fields, ""), F.lit(WS_CHARS)) == F.lit("")


def classify_lines(current: DataFrame, source_system: str, *more: str) -> DataFrame:
    """Parse current lines (header line 1 excluded) and tag their issue. Columns
    named in ``more`` are kept."""
    fields = split_fields(clean_line(F.coalesce("line", F.lit(""))))
    # As items of lists, the fields and the issue are worked out once. Otherwise Spark would copy
    # the parser and the checks into every later filter and column that reads them.
    parsed = current.filter(F.col("line_no") > 1).select("*", F.explode(F.array(fields)).alias("fields"))
    blank = _is_blank_row(F.col("fields"))
    f0, f1 = field(F.col("fields"), 0), field(F.col("fields"), 1)
    if source_system == "cbnexus":
        header = ((F.lower(ustrip(f0)) == "name") & (F.lower(ustrip(f1)) == "phone number"))
        issue = F.when(blank, "BLANK_ROW").when(header, "DUPLICATE_HEADER")
    elif source_system == "gig_workers":
        shifted = (norm_email(f0) == "") & (norm_email(f1) != "")
        issue = F.when(blank, "BLANK_ROW").when(shifted, "COLUMN_SHIFT")
    else:
        issue = F.when(blank, "BLANK_ROW")
    return parsed.select("*", F.explode(F.array(issue)).alias("issue_type")).select(
        F.lit(source_system).alias("source_system"),
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("line_number"),
        "fields",
        F.array_join("fields", ",").alias("raw_line_content"),
        "issue_type",
        "landed_at",
        *more,
    )


def staged_rows(classified: DataFrame, source_system: str,
                keep_landed_at: bool = False) -> DataFrame:
    """The staging table of one source from its classified lines."""
    names = PAYLOAD[source_system]
    rows = classified.filter(F.col("issue_type").isNull()
                             | (F.col("issue_type") == "COLUMN_SHIFT"))
    fields = F.col("fields")
    if source_system == "gig_workers":
        shifted = F.coalesce(F.col("issue_type") == "COLUMN_SHIFT", F.lit(False))
        payload = [
            F.when(shifted, field(fields, SHIFTED_GIG_ORDER.index(n)))
             .otherwise(field(fields, i)).alias(n)
            for i, n in enumerate(names)
        ]
        payload += [shifted.alias("was_malformed"),
                    F.when(shifted, F.lit(SHIFT_REASON)).alias("recovery_reason")]
    else:
        payload = [field(fields, i).alias(n) for i, n in enumerate(names)]
    extra = ["landed_at"] if keep_landed_at else []
    return rows.select(*LINEAGE, *payload, "raw_line_content", *extra)


def quarantine_rows(classified: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Quarantine log rows of one source: dropped or repaired lines."""
    action = F.when(F.col("issue_type") == "COLUMN_SHIFT", "RE_MAPPED_AND_INGESTED") \
        .otherwise("DROPPED")
    return classified.filter(F.col("issue_type").isNotNull()).select(
        "source_system",
        F.col("source_file").alias("file_name"),
        "line_number",
        "issue_type",
        "raw_line_content",
        action.alias("resolution_action"),
        *(["landed_at"] if keep_landed_at else []),
    )


def delivery_effects(delivered: DataFrame, held: DataFrame) -> DataFrame:
    """Per delivery (``file_id``), what its records do to the staging tables.

    ``delivered``: classified lines of new deliveries with their file_id, which take
    effect by landed_at, then file_id. ``held`` (lineage, raw_line_content,
    landed_at): rows staged so far. A dropped record removes what its key held.
    Contents are compared by digest, so long lines aren't shuffled.
    """
    digest = F.sha2("raw_line_content", 256)
    dropped = F.col("issue_type").isNotNull() & (F.col("issue_type") != "COLUMN_SHIFT")
    versions = delivered.select(*LINEAGE, "landed_at", "file_id", F.when(~dropped, digest).alias("_now")).unionByName(
        held.select(*LINEAGE, "landed_at", F.lit(None).cast("bigint").alias("file_id"), digest.alias("_now")))
    order = Window.partitionBy(*LINEAGE).orderBy("landed_at", F.col("file_id").asc_nulls_first())
    now, before = F.col("_now"), F.col("_before")
    effect = (F.when(now.isNull(), "dropped").when(before.isNull(), "inserted")
              .when(before != now, "updated").otherwise("unchanged"))
    seen = versions.withColumn("_before", F.lag("_now").over(order)).filter("file_id is not null").withColumn("_effect", effect)
    return seen.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("_effect") == e).alias(e) for e in ("dropped", "inserted", "updated", "unchanged")])
