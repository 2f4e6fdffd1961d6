"""Data-quality and profiling reports over staged and resolved rows.

All reports are grouped aggregations with map-side partial aggregation;
set overlaps are computed as per-value flags in one grouping instead of
joins between the sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.text import digit_letter_mask, ustrip
from linkforge.operators.resolve import CREATING_RULES
from linkforge.operators.staging import PAYLOAD

SOURCE_ORDER = ["naukri", "gig_workers", "cbnexus"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issue_counts(quarantine: DataFrame) -> DataFrame:
    return (quarantine.groupBy("source_system", "issue_type")
            .agg(F.count(F.lit(1)).alias("lines")))


def column_completeness(staged: dict[str, DataFrame]) -> DataFrame:
    """Empty / blank / filled counts of every raw payload column per source."""
    parts = []
    for source, cols in PAYLOAD.items():
        df = staged[source]
        aggs = [F.count(F.lit(1)).alias("cells")]
        for c in cols:
            empty = F.col(c) == ""
            blank = ~empty & (ustrip(F.col(c)) == "")
            aggs += [F.sum(empty.cast("long")).alias(f"{c}__empty"),
                     F.sum(blank.cast("long")).alias(f"{c}__blank")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__empty`, `{c}__blank`" for c in cols)
        long = wide.selectExpr(
            "cells", f"stack({len(cols)}, {stack}) as (column_name, empty, blank)")
        parts.append(long.select(
            F.lit(source).alias("source_system"), "column_name", "cells",
            F.coalesce("empty", F.lit(0)).alias("empty"),
            F.coalesce("blank", F.lit(0)).alias("blank")))
    out = _union(parts)
    filled = F.col("cells") - F.col("empty") - F.col("blank")
    return out.select(
        "source_system", "column_name", "cells", "empty", "blank", filled.alias("filled"),
        F.when(F.col("cells") > 0, filled / F.col("cells")).alias("filled_ratio"))


def _identifiers(records: DataFrame) -> DataFrame:
    """(source_system, source_file, line_number, id_kind, id_value) for every
    non-empty email (sources 1, 2) and phone (sources 1, 3)."""
    key = ["source_system", "source_file", "line_number"]
    emails = records.filter(F.col("e") != "").select(
        *key, F.lit("email").alias("id_kind"), F.col("e").alias("id_value"))
    phones = records.filter(F.col("p") != "").select(
        *key, F.lit("phone").alias("id_kind"), F.col("p").alias("id_value"))
    return emails.unionByName(phones)


def duplicate_identifiers(records: DataFrame) -> DataFrame:
    """Identifiers held by two or more staged records of one source."""
    ids = _identifiers(records)
    grouped = ids.groupBy("source_system", "id_kind", "id_value").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("source_file").alias("files"),
        F.collect_list(F.struct("source_file", "line_number")).alias("_at"))
    return grouped.filter(F.col("records") >= 2).select(
        "source_system", "id_kind", "id_value", "records", "files",
        F.transform(F.array_sort("_at"), lambda x: x["line_number"]).alias("lines"))


def exact_duplicate_records(staged_all: DataFrame) -> DataFrame:
    """Raw contents repeated byte for byte within a source."""
    g = staged_all.groupBy("source_system", "raw_line_content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("source_file", "line_number")).alias("_first"))
    return g.filter(F.col("copies") >= 2).select(
        "source_system", "raw_line_content", "copies",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.line_number").alias("first_line"))


def format_histogram(staged: dict[str, DataFrame]) -> DataFrame:
    """Spelling patterns of phones, dates, CTC and rates."""
    fields = [("naukri", "raw_phone", "phone"), ("cbnexus", "raw_phone_number", "phone"),
              ("naukri", "raw_application_date", "date"), ("naukri", "raw_expected_ctc", "ctc"),
              ("gig_workers", "raw_rate", "rate")]
    parts = [staged[s].select(F.lit(s).alias("source_system"), F.lit(f).alias("field"),
                              F.col(c).alias("raw"))
             for s, c, f in fields]
    values = _union(parts).withColumn("pattern", digit_letter_mask(F.col("raw")))
    return values.groupBy("source_system", "field", "pattern").agg(
        F.count(F.lit(1)).alias("values"), F.min("raw").alias("example"))


def key_overlap(records: DataFrame) -> DataFrame:
    """Sizes of the identifier sets of each source and of their intersections."""
    def flags(col, kinds):
        g = records.filter(F.col(col) != "").groupBy(col).agg(
            *[F.max((F.col("rank") == r).cast("int")).alias(f"in{r}") for r in kinds])
        return g

    emails = flags("e", [1, 2]).agg(
        F.sum("in1").alias("emails_naukri"), F.sum("in2").alias("emails_gig_workers"),
        F.sum(F.col("in1") * F.col("in2")).alias("emails_shared"))
    phones = flags("p", [1, 3]).agg(
        F.sum("in1").alias("phones_naukri"), F.sum("in3").alias("phones_cbnexus"),
        F.sum(F.col("in1") * F.col("in3")).alias("phones_shared"))
    names = flags("kn", [1, 2, 3]).agg(
        F.sum("in1").alias("names_naukri"), F.sum("in2").alias("names_gig_workers"),
        F.sum("in3").alias("names_cbnexus"),
        F.sum(F.col("in1") * F.col("in2") * F.col("in3")).alias("names_in_all_three"))
    measures = ["emails_naukri", "emails_gig_workers", "emails_shared", "phones_naukri",
                "phones_cbnexus", "phones_shared", "names_naukri", "names_gig_workers",
                "names_cbnexus", "names_in_all_three"]
    parts = []
    for df in (emails, phones, names):
        cols = [c for c in measures if c in df.columns]
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(df.selectExpr(f"stack({len(cols)}, {stack}) as (measure, count)"))
    out = _union(parts)
    return out.select("measure", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def shared_phone_persons(phones: DataFrame) -> DataFrame:
    """Phones listed for two or more persons."""
    g = phones.groupBy("phone_number").agg(
        F.countDistinct("person_id").alias("persons"),
        F.array_sort(F.collect_set("person_id")).alias("person_ids"),
        F.sum(F.col("is_primary").cast("long")).alias("primary_for"))
    return g.filter(F.col("persons") >= 2)


def identifier_cardinality_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct emails, phones and name+city per source."""
    k_ok = (F.col("kn") != "") & (F.col("kc") != "")
    ids = _union([
        records.filter(F.col("e") != "").select("source_system", F.lit("email").alias("id_kind"),
                                                 F.col("e").alias("v")),
        records.filter(F.col("p") != "").select("source_system", F.lit("phone").alias("id_kind"),
                                                 F.col("p").alias("v")),
        records.filter(k_ok).select("source_system", F.lit("name_city").alias("id_kind"),
                                    F.concat_ws("\u0000", "kn", "kc").alias("v")),
    ])
    return ids.groupBy("source_system", "id_kind").agg(
        F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"))


def source_reconciliation(current: dict[str, DataFrame],
                          classified: dict[str, DataFrame]) -> DataFrame:
    """Per delivered file: physical lines = headers + dropped + staged."""
    parts = []
    for s in SOURCE_ORDER:
        phys = current[s].groupBy("file_name").agg(
            F.count(F.lit(1)).alias("physical_lines"),
            F.max((F.col("line_no") == 1).cast("long")).alias("header_lines"))
        issue = F.col("issue_type")
        cls = classified[s].groupBy(F.col("source_file").alias("file_name")).agg(
            F.sum(issue.isin("BLANK_ROW", "DUPLICATE_HEADER").cast("long")).alias("dropped_lines"),
            F.sum((issue == "COLUMN_SHIFT").cast("long")).alias("repaired_lines"),
            F.sum((issue.isNull() | (issue == "COLUMN_SHIFT")).cast("long")).alias(
                "staged_records"))
        j = phys.join(cls, "file_name", "left")
        parts.append(j.select(
            F.lit(s).alias("source_system"), "file_name", "physical_lines", "header_lines",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c)
              for c in ["dropped_lines", "repaired_lines", "staged_records"]]))
    out = _union(parts)
    return out.withColumn(
        "balanced",
        F.col("physical_lines") - F.col("header_lines") - F.col("dropped_lines")
        == F.col("staged_records"))


def delivery_history(lines: dict[str, DataFrame]) -> DataFrame:
    """File lines delivered more than once and whether their text changed."""
    parts = []
    for s in SOURCE_ORDER:
        g = lines[s].groupBy("file_name", "line_no").agg(
            F.countDistinct("landed_at").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.countDistinct("line").alias("versions"),
            F.max_by("line", "landed_at").alias("current_line"))
        parts.append(g.filter(F.col("deliveries") >= 2).select(
            F.lit(s).alias("source_system"), "file_name", "line_no", "deliveries",
            "first_landed_at", "last_landed_at", "versions",
            (F.col("versions") > 1).alias("changed"), "current_line"))
    return _union(parts)


def load_summary(current: dict[str, DataFrame], staged: dict[str, DataFrame],
                 quarantine: DataFrame, resolved: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Counts of one load per source system."""
    parts = []
    for s in SOURCE_ORDER:
        parts.append(current[s].agg(F.count(F.lit(1)).alias("current_lines"))
                     .select(F.lit(s).alias("source_system"), "current_lines"))
    lines = _union(parts)
    staged_n = _union([staged[s].select("source_system") for s in SOURCE_ORDER]) \
        .groupBy("source_system").agg(F.count(F.lit(1)).alias("staged_records"))
    q = quarantine.groupBy("source_system").agg(F.count(F.lit(1)).alias("quarantined"))
    r = resolved.groupBy("source_system").agg(
        F.sum(F.col("match_rule_applied").isin(CREATING_RULES).cast("long")).alias(
            "persons_created"),
        F.count(F.lit(1)).alias("mappings"))
    c = conflicts.groupBy(F.col("source_system_2").alias("source_system")).agg(
        F.count(F.lit(1)).alias("conflicts"))
    out = lines
    for t in (staged_n, q, r, c):
        out = out.join(t, "source_system", "left")
    return out.select("source_system", "current_lines",
                      *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x)
                        for x in ["staged_records", "quarantined", "persons_created",
                                  "mappings", "conflicts"]])
