"""Whole-load jobs: publish a load, re-run checks, verification and deltas.

A load writes every table of a run into ``<warehouse>/runs/<run_id>/``
and publishes the run last, by writing a one-row manifest under
``<warehouse>/published/``. Readers take the newest published run, so a
run becomes visible with all its tables or not at all. A later load merges
its staging rows into the published ones (the newest delivery of a line
wins) and resolves the persons that these touch.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import canonical, lasting, rework, upsert
from linkforge.operators.ordering import with_position
from linkforge.operators.records import PAYLOAD, PROFILE_INPUTS, normalized_records
from linkforge.operators.resolve import CONFIDENCES, RULES
from linkforge.operators.skew import attach_per_key
from linkforge.operators.staging import quarantine_rows, staged_rows
from linkforge.plans.load import LOAD_TABLES, SOURCE_NAMES, TABLE_KEYS, Load, keep_parsed
from linkforge.plans.published import PublishedLoad, last_published, new_run_id, publish, run_path
from linkforge.session import Scratch, free_files, scratch_path

STAGING_TABLE = {"naukri": "raw_source1_naukri", "gig_workers": "raw_source2_gig_workers",
                 "cbnexus": "raw_source3_cbnexus"}
# Cut-off between the earlier and the later load in the delta reports.
DEFAULT_CUTOFF = "2026-07-01 00:00:00+00:00"
_LINEAGE = ["source_system", "source_file", "line_number"]


# -- warehouse ---------------------------------------------------------------
def latest_run(spark: SparkSession, warehouse: str) -> str | None:
    """Run id of the newest published run, or None."""
    row = last_published(spark, warehouse)
    return row.run_id if row else None


def read_run(spark: SparkSession, warehouse: str, run_id: str, table: str) -> DataFrame:
    return spark.read.parquet(run_path(warehouse, run_id, table))


def _with_origin(table: DataFrame, before: DataFrame, keys: list[str], run_id: str) -> DataFrame:
    """``table`` with ``load_id``: the run that gave a row its present values."""
    values = [c for c in table.columns if c not in keys]
    old = before.select(*keys, F.struct(*values).alias("_old"), F.col("load_id").alias("_from"))
    same = F.struct(*values).eqNullSafe(F.col("_old"))
    return table.join(old, keys, "left").select(
        *table.columns, F.when(same, F.col("_from")).otherwise(run_id).alias("load_id"))


def run_load(spark: SparkSession, tables_dir: str, warehouse: str, reset: bool = False,
             landed_before: str | None = None, load_no: int | None = None) -> str:
    """Stage, resolve and write every table of one load; publish it; return its run id.

    A run records which deliveries (source, file and landing time) it holds.
    Without ``reset`` only deliveries that the newest published run lacks are
    staged, however old they are. A line that they bring in a newer version
    replaces its staging and quarantine rows; an older version changes nothing.
    Only persons that these lines touch are resolved again, and persons keep their
    ids (see ``operators.rework``). With ``reset`` the run starts from empty
    tables and numbers persons anew. ``load_id`` tells which run gave a row its values.

    Loads are numbered from 1; ``load_no`` sets the number. Running a load again
    without anything new gives the run that is there.
    """
    free_files(spark)
    prev = None if reset else last_published(spark, warehouse)
    before = PublishedLoad(spark, warehouse, prev.run_id) if prev else None
    run = PublishedLoad(spark, warehouse, new_run_id())

    # The list is fixed first: a file that lands meanwhile is left to the next run.
    listed = Load(spark, tables_dir, landed_before=landed_before).deliveries.distinct()
    if before:
        listed = listed.unionByName(before.table("deliveries").select(listed.columns)).distinct()
    run.write("deliveries", listed)
    new = run.table("deliveries")
    if before:
        new = new.join(before.table("deliveries"), new.columns, "left_anti")
        if load_no in (None, prev.load_no) and new.isEmpty():
            return prev.run_id
    load_no = load_no or (prev.load_no + 1 if prev else 1)

    with Scratch(spark) as steps:
        touched = _write_staging(before, run, Load(spark, tables_dir, only=new), steps)
        free_files(spark)
        if before:
            last_id = _write_changed_persons(before, run, touched, prev.last_id, load_no, steps)
        else:
            last_id = _write_all_persons(run, load_no, steps)
    publish(spark, warehouse, run.run_id, load_no=load_no, last_id=last_id)
    return run.run_id


def _write_staging(before: PublishedLoad | None, run: PublishedLoad, fresh: Load, steps: Scratch) -> DataFrame:
    """Staging tables and quarantine log of a load with the lines of ``fresh``; the keys of
    those lines that are new or newer than the ones held ``before``."""
    quarantine, touched = [], []
    with Scratch(run.spark) as parsed:
        for s in SOURCE_NAMES:
            lines = fresh.classified[s]
            if before:
                old = before.table(STAGING_TABLE[s])
                held = before.table("ingestion_quarantine_log").filter(F.col("source_system") == s).withColumnRenamed("file_name", "source_file")
                versions = (old.select(*_LINEAGE, "landed_at").union(held.select(*_LINEAGE, "landed_at"))
                            .groupBy(*_LINEAGE).agg(F.max("landed_at").alias("_held")))
                lines = lines.join(versions, _LINEAGE, "left").filter(F.col("_held").isNull() | (F.col("_held") < F.col("landed_at"))).drop("_held")
            lines = keep_parsed(lines, parsed.keep)
            touched.append(lines.select(*_LINEAGE))
            rows = staged_rows(lines, s, keep_landed_at=True).withColumn("load_id", F.lit(run.run_id))
            dropped = (quarantine_rows(lines, keep_landed_at=True).withColumn("load_id", F.lit(run.run_id))
                       .withColumnRenamed("file_name", "source_file"))
            if before:
                rows = upsert.replace_touched(old, rows, lines, _LINEAGE)
                dropped = upsert.replace_touched(held, dropped, lines, _LINEAGE)
            run.write(STAGING_TABLE[s], rows)
            quarantine.append(dropped.withColumnRenamed("source_file", "file_name"))
        run.write("ingestion_quarantine_log", functools.reduce(DataFrame.unionByName, quarantine))
        return steps.keep(functools.reduce(DataFrame.unionByName, touched))


def _write_all_persons(run: PublishedLoad, load_no: int, steps: Scratch) -> int:
    """Canonical tables of a first load; its highest person id."""
    load = Load(run.spark, None, staged={s: run.table(STAGING_TABLE[s]) for s in SOURCE_NAMES},
                carried=["skills", *PROFILE_INPUTS], keep=steps.keep)
    for name in canonical.TABLES:
        run.write(name, load.table(name).withColumn("load_id", F.lit(run.run_id)))
        free_files(run.spark)
    run.write("members", rework.as_members(load.members, load.files))
    run.write("person_ids", lasting.first_ids(run.table("persons"), load_no))
    return load.person_count


def _write_changed_persons(before: PublishedLoad, run: PublishedLoad, touched: DataFrame, last_id: int, load_no: int,
                           steps: Scratch) -> int:
    """Canonical tables after a later load: rows of persons it did not touch are taken over."""
    old = before.table("members")
    new = {s: run.table(STAGING_TABLE[s]).filter(F.col("load_id") == run.run_id) for s in SOURCE_NAMES}
    records = normalized_records(new).select(rework.RECORD)
    found = rework.resolve_changes(old, touched, records, last_id, keep=steps.keep)
    run.write("members", found.members)
    members = run.table("members")
    split = found.split.withColumn("load_no", F.lit(load_no))
    run.write("split_persons", split)
    found = dataclasses.replace(found, members=members, split=run.table("split_persons"))
    del split
    free_files(run.spark)
    run.write("person_ids", lasting.next_ids(before.table("person_ids"), old, members, found, load_no))

    redo = steps.keep(functools.reduce(DataFrame.unionByName, [m.join(touched, _LINEAGE, "left_semi").select("person_id") for m in (old, members)],
                                       found.reworked).distinct())
    members = members.join(redo, "person_id", "left_semi").withColumn("o", F.col("place"))
    lines = {s: run.table(STAGING_TABLE[s]).join(members.select(*_LINEAGE), _LINEAGE, "left_semi") for s in SOURCE_NAMES}
    payload = normalized_records(lines).select(*_LINEAGE, *PAYLOAD).drop("raw_line_content")
    resolved = steps.keep(members.join(payload, _LINEAGE))
    for name, build in canonical.TABLES.items():
        table = before.table(name)
        again = _with_origin(build(resolved), table.join(redo, "person_id", "left_semi"), TABLE_KEYS[name], run.run_id)
        run.write(name, table.join(redo, "person_id", "left_anti").unionByName(again))
        free_files(run.spark)
    return max(last_id, run.table("persons").agg(F.coalesce(F.max("person_id"), F.lit(0))).first()[0])


def load_summary_of_run(spark: SparkSession, warehouse: str, run_id: str) -> DataFrame:
    """One row of table counts of a written run (one pass over a union of
    row tags, no join between the counts)."""
    metrics = [(STAGING_TABLE[s], "total_raw_records") for s in SOURCE_NAMES] + [
        ("ingestion_quarantine_log", "quarantined_records"),
        ("persons", "total_canonical_persons"),
        ("person_source_mappings", "total_source_mappings"),
        ("entity_conflicts", "total_conflicts")]
    tags = None
    for table, name in metrics:
        part = read_run(spark, warehouse, run_id, table).select(F.lit(name).alias("m"))
        tags = part if tags is None else tags.unionByName(part)
    names = ["total_raw_records", "quarantined_records", "total_canonical_persons",
             "total_source_mappings", "total_conflicts"]
    return tags.agg(*[F.count(F.when(F.col("m") == n, 1)).cast("bigint").alias(n)
                      for n in names])


def load_and_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch job into a fresh warehouse; returns the load summary."""
    warehouse = scratch_path(spark, "warehouse")
    run_id = run_load(spark, tables_dir, warehouse, reset=True)
    return load_summary_of_run(spark, warehouse, run_id)


# -- checks over written runs ------------------------------------------------
def _contract_columns(df: DataFrame) -> DataFrame:
    return df.drop("load_id", "landed_at")


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both tables hold the same rows, each equally often."""
    both = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).filter("_n != 0").isEmpty()


def rerun_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load twice on the same input; compare every written table."""
    warehouse = scratch_path(spark, "warehouse")
    first = run_load(spark, tables_dir, warehouse, reset=True)
    second = run_load(spark, tables_dir, warehouse, reset=True)
    rows = []
    for t in LOAD_TABLES:
        a = _contract_columns(read_run(spark, warehouse, first, t))
        b = _contract_columns(read_run(spark, warehouse, second, t))
        rows.append((t, a.count(), b.count(), _same_rows(a, b)))
        free_files(spark)
    return spark.createDataFrame(
        rows, "table_name string, rows_first bigint, rows_second bigint, identical boolean")


def _verification(spark: SparkSession, warehouse: str, run_id: str) -> DataFrame:
    parts = []
    for t in LOAD_TABLES:
        df = read_run(spark, warehouse, run_id, t)
        keys = TABLE_KEYS[t]
        aggs = [F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(*keys)).alias("distinct_keys")]
        if t == "persons":
            aggs += [F.sum((F.col("primary_email") == "").cast("long")).alias("empty_email"),
                     F.sum((F.col("primary_phone") == "").cast("long")).alias("empty_phone"),
                     F.sum((F.col("canonical_name") == "").cast("long")).alias("empty_name"),
                     F.min("person_id").alias("min_person_id"),
                     F.max("person_id").alias("max_person_id")]
        if t == "person_source_mappings":
            aggs += [F.sum((~F.col("match_rule_applied").isin(RULES)).cast("long"))
                     .alias("unknown_rule"),
                     F.sum((~F.col("match_confidence").isin(CONFIDENCES)).cast("long"))
                     .alias("unknown_confidence")]
        if t == "candidate_profiles":
            aggs += [F.sum(F.col("status").isNull().cast("long")).alias("null_status"),
                     F.sum(F.col("is_verified").isNull().cast("long")).alias("null_verified")]
        wide = df.agg(*aggs)
        names = [c for c in wide.columns]
        stack = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in names)
        parts.append(wide.selectExpr(f"'{t}' as table_name",
                                     f"stack({len(names)}, {stack}) as (check_name, value)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.coalesce("value", F.lit(0)).alias("value"))


def post_load_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distinct keys, empty fields, id range and allowed values of a load."""
    warehouse = scratch_path(spark, "warehouse")
    run_id = run_load(spark, tables_dir, warehouse, reset=True)
    return _verification(spark, warehouse, run_id)


def _violations(spark: SparkSession, warehouse: str, run_id: str) -> DataFrame:
    persons = read_run(spark, warehouse, run_id, "persons").select("person_id")
    parts = []
    for t in LOAD_TABLES:
        df = read_run(spark, warehouse, run_id, t)
        keys = TABLE_KEYS[t]
        cols = ", ".join(keys)
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        nulls = df.filter(any_null).agg(
            F.count(F.lit(1)).alias("violations"))
        parts.append(nulls.select(F.lit(t).alias("table_name"), F.lit("not_null").alias(
            "constraint"), F.lit(cols).alias("column_list"), "violations"))
        dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
               .agg(F.sum("n").alias("violations")))
        parts.append(dup.select(F.lit(t).alias("table_name"), F.lit("unique").alias("constraint"),
                                F.lit(cols).alias("column_list"),
                                F.coalesce("violations", F.lit(0)).alias("violations")))
        if "person_id" in df.columns and t != "persons":
            # Counted per person first, so that a person with very many rows is one row of the join.
            orphans = (df.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
                       .join(persons, "person_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
            parts.append(orphans.select(F.lit(t).alias("table_name"),
                                        F.lit("foreign_key").alias("constraint"),
                                        F.lit("person_id").alias("column_list"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of a load's tables that break not-null, unique or parent-key rules."""
    warehouse = scratch_path(spark, "warehouse")
    run_id = run_load(spark, tables_dir, warehouse, reset=True)
    return _violations(spark, warehouse, run_id)


# -- deltas between an earlier and a later load ------------------------------
def _common_staged(load: Load) -> DataFrame:
    parts = [load.staged_with_landing[s].select(*_LINEAGE, "raw_line_content", "landed_at")
             for s in SOURCE_NAMES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def staging_upsert_delta(spark: SparkSession, tables_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """What a later load does to staging: insert, update or unchanged per key."""
    ts = F.lit(cutoff).cast("timestamp")
    old = _common_staged(Load(spark, tables_dir, landed_filter=F.col("landed_at") < ts))
    new = _common_staged(Load(spark, tables_dir, landed_filter=F.col("landed_at") >= ts))
    return upsert.classify_delta(old, new, _LINEAGE, "raw_line_content")


def _root_keyed(load: Load) -> DataFrame:
    """Per record: rule and root key 'source|file|line' of its person."""
    r = load.members
    roots = canonical.person_root_keys(r).select(
        "person_id",
        F.concat_ws("|", "root_source_system", "root_file",
                    F.col("root_line_number").cast("string")).alias("root_key"),
        F.col("records").alias("_n"))
    return attach_per_key(r.select(*_LINEAGE, "person_id", "match_rule_applied"),
                          roots.drop("_n"), ["person_id"],
                          counts=roots.select("person_id", "_n"))


def reassigned_records(spark: SparkSession, tables_dir: str,
                       cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Records whose person (by root key) or rule changes with later deliveries."""
    a = _root_keyed(Load(spark, tables_dir, landed_before=cutoff)).select(
        *_LINEAGE, F.col("root_key").alias("old_root"), F.col("match_rule_applied").alias("old_rule"))
    b = _root_keyed(Load(spark, tables_dir)).select(
        *_LINEAGE, F.col("root_key").alias("new_root"), F.col("match_rule_applied").alias("new_rule"))
    j = a.join(b, _LINEAGE)
    changed = (F.col("old_root") != F.col("new_root")) | (F.col("old_rule") != F.col("new_rule"))
    return j.filter(changed).select(
        "source_system", "source_file", F.col("line_number").alias("source_line_number"),
        "old_root", "new_root", "old_rule", "new_rule")


_PROFILE_COLUMNS = ["experience_years", "expected_ctc_lpa", "hourly_rate_inr",
                    "monthly_rate_inr", "status", "is_verified", "projects_completed"]


def _profiles_by_root(load: Load) -> DataFrame:
    roots = canonical.person_root_keys(load.members).select(
        "person_id", F.concat_ws("|", "root_source_system", "root_file",
                                 F.col("root_line_number").cast("string")).alias("root_key"))
    return load.table("candidate_profiles").join(roots, "person_id").drop("person_id")


def profile_upsert_delta(spark: SparkSession, tables_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Profiles a later load inserts or changes, keyed by root record."""
    a = _profiles_by_root(Load(spark, tables_dir, landed_before=cutoff, carried=PROFILE_INPUTS))
    b = _profiles_by_root(Load(spark, tables_dir, carried=PROFILE_INPUTS))
    aa = a.select("root_key", *[F.col(c).alias(f"_old_{c}") for c in _PROFILE_COLUMNS],
                  F.lit(True).alias("_present"))
    j = b.join(aa, "root_key", "left")
    differs = F.lit(False)
    for c in _PROFILE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    action = F.when(F.col("_present").isNull(), "insert").when(differs, "update")
    return j.select("root_key", action.alias("action"), *_PROFILE_COLUMNS) \
        .filter(F.col("action").isNotNull())


def incremental_resolve(spark: SparkSession, tables_dir: str,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """State = load of the deliveries before ``cutoff``; then all later ones are merged
    into it. Returns the mapping rows of the new run, with persons numbered by
    their creating records as in a full run."""
    warehouse = scratch_path(spark, "warehouse")
    run_load(spark, tables_dir, warehouse, landed_before=cutoff)
    run = PublishedLoad(spark, warehouse, run_load(spark, tables_dir, warehouse))
    numbered, _ = with_position(run.table("members").filter("parent = place").select("person_id", "place"), ["place"], "_number")
    mappings = _contract_columns(run.table("person_source_mappings"))
    return attach_per_key(mappings, numbered.drop("place"), ["person_id"]).select(F.col("_number").alias("person_id"), *mappings.columns[1:])
