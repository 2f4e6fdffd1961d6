"""The load: landed lines -> staging -> records -> resolution -> canonical tables.

``Load`` builds each stage once, lazily, and shares it between the tables
that need it. Expensive intermediates (records, match edges, resolved
records) are stored in the shared checkpoint folder, which cuts the
lineage of the iterative resolution and survives executor loss. Steps that
only the resolution reads are compressed tables, deleted when it is done.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import canonical
from linkforge.operators.records import PAYLOAD, PROFILE_INPUTS, build_records, normalized_records, number_files, with_lineage, with_order
from linkforge.operators.resolve import MATCH_KEYS, NATURAL_KEY, assign_persons, match_edges
from linkforge.operators.staging import classify_lines, quarantine_rows, staged_rows
from linkforge.session import Scratch, checkpoint_dir, free_files
from linkforge.sources.landed import SOURCES, current_lines, read_lines

SOURCE_NAMES = [name for name, _ in SOURCES]


def keep_parsed(classified: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Classified lines, parsed once for all tables made from them."""
    return keep(classified.drop("raw_line_content")).withColumn("raw_line_content", F.array_join("fields", ","))


class Load:
    """All tables of one load over the landed lines of ``tables_dir``.

    ``landed_before`` (or any ``landed_filter`` on ``landed_at``) limits the
    load to some deliveries, which gives the state of an earlier load.
    ``only`` (source_system, file_name, landed_at) limits it to these deliveries.
    ``staged`` replaces the staging step with given staging tables, e.g.
    the result of merging a new delivery into a previous load.
    ``carried`` names columns of ``PAYLOAD`` that the tables to come need. They are taken
    along with the records; any others cost a second pass over the lines.
    ``keep`` stores the resolved records.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None,
                 landed_before: datetime | str | None = None, max_hot: int = 1024,
                 landed_filter: Column | None = None,
                 staged: dict[str, DataFrame] | None = None,
                 only: DataFrame | None = None,
                 carried: list[str] | None = None,
                 keep: Callable[[DataFrame], DataFrame] = methodcaller("checkpoint")):
        self.spark = spark
        self.tables_dir = tables_dir
        self.max_hot = max_hot
        self._landed_filter = landed_filter
        self._only = only
        self.carried = carried or []
        self.keep = keep
        if landed_before is not None:
            self._landed_filter = F.col("landed_at") < F.lit(landed_before).cast("timestamp")
        if staged is not None:
            self.__dict__["staged"] = staged
        checkpoint_dir(spark)

    # -- staging -----------------------------------------------------------
    def lines(self, source: str) -> DataFrame:
        lines = read_lines(self.spark, self.tables_dir, source, self._landed_filter)
        if self._only is None:
            return lines
        wanted = self._only.filter(F.col("source_system") == source).drop("source_system")
        return lines.join(wanted, ["file_name", "landed_at"], "left_semi").select(lines.columns)

    @property
    def deliveries(self) -> DataFrame:
        """(source_system, file_name, landed_at) of every delivery."""
        parts = [self.lines(s).select(F.lit(s).alias("source_system"), "file_name", "landed_at").distinct()
                 for s in SOURCE_NAMES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    @cached_property
    def current(self) -> dict[str, DataFrame]:
        return {s: current_lines(self.lines(s)) for s in SOURCE_NAMES}

    @cached_property
    def classified(self) -> dict[str, DataFrame]:
        return {s: classify_lines(self.current[s], s) for s in SOURCE_NAMES}

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        return {s: staged_rows(self.classified[s], s) for s in SOURCE_NAMES}

    @cached_property
    def staged_with_landing(self) -> dict[str, DataFrame]:
        return {s: staged_rows(self.classified[s], s, keep_landed_at=True) for s in SOURCE_NAMES}

    @cached_property
    def quarantine(self) -> DataFrame:
        parts = [quarantine_rows(self.classified[s]) for s in SOURCE_NAMES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    # -- resolution --------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """(rank, source_file, file_idx) of every file, in global order. Landed file names
        cost a scan of one column instead of a second pass over the parsed lines."""
        lines = {s: self.lines(s).withColumnRenamed("file_name", "source_file") if self.tables_dir else self.staged[s] for s in SOURCE_NAMES}
        parts = [lines[s].select(F.lit(i + 1).alias("rank"), "source_file").distinct() for i, s in enumerate(SOURCE_NAMES)]
        return number_files(parts[0].unionByName(parts[1]).unionByName(parts[2]))

    @cached_property
    def match_keys(self) -> DataFrame:
        """Lineage, rank and match keys (e, p, kn, kc) of every staged record,
        without the global order."""
        return normalized_records(self.staged).select("rank", *NATURAL_KEY, *MATCH_KEYS)

    @cached_property
    def records(self) -> DataFrame:
        return build_records(self.staged, self.files)

    @cached_property
    def edges(self) -> DataFrame:
        with Scratch(self.spark) as steps:
            records = build_records(self.staged, self.files, keep=steps.keep)
            return match_edges(records, self.max_hot, steps.keep).checkpoint(eager=True)

    @property
    def parents(self) -> DataFrame:
        """Lineage and rule of every record, with the lineage of the record it attaches to."""
        return with_lineage(with_lineage(self.edges, self.files), self.files, "parent", "parent_")

    @cached_property
    def _members(self) -> tuple[DataFrame, int]:
        with Scratch(self.spark) as steps:
            records = build_records(self.staged, self.files, *self.carried, keep=steps.keep)
            edges = steps.keep(match_edges(records, self.max_hot, steps.keep))
            free_files(self.spark)
            members, n = assign_persons(edges, self.max_hot, steps.keep)
            members = self.keep(with_lineage(members.join(records.drop("source_system"), "o"), self.files))
        free_files(self.spark)
        return members, n

    @property
    def members(self) -> DataFrame:
        """Every record with its names, match keys, rule and person."""
        return self._members[0]

    @cached_property
    def payload(self) -> DataFrame:
        """Raw content, skills and profile inputs of every record."""
        return normalized_records(self.staged).select("rank", *NATURAL_KEY, *PAYLOAD)

    def members_with(self, *columns: str) -> DataFrame:
        """``members`` with these columns of ``PAYLOAD``, taken from staging unless they are carried."""
        missing = [c for c in columns if c not in self.carried]
        if not missing:
            return self.members
        return self.members.join(with_order(self.payload, self.files).select("o", *missing), "o")

    @cached_property
    def resolved(self) -> DataFrame:
        """``members`` with their payload."""
        return self.members_with(*PAYLOAD)

    @property
    def person_count(self) -> int:
        return self._members[1]

    # -- canonical tables --------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A written table of the load by its name."""
        r = self.members
        builders = {
            "raw_source1_naukri": lambda: self.staged["naukri"],
            "raw_source2_gig_workers": lambda: self.staged["gig_workers"],
            "raw_source3_cbnexus": lambda: self.staged["cbnexus"],
            "ingestion_quarantine_log": lambda: self.quarantine,
            "persons": lambda: canonical.persons(r),
            "person_source_mappings": lambda: canonical.person_source_mappings(r),
            "person_emails": lambda: canonical.person_emails(r),
            "person_phones": lambda: canonical.person_phones(r),
            "candidate_skills": lambda: canonical.candidate_skills(self.members_with("skills")),
            "candidate_profiles": lambda: canonical.candidate_profiles(self.members_with(*PROFILE_INPUTS)),
            "entity_conflicts": lambda: canonical.entity_conflicts(r),
        }
        return builders[name]()


# Tables written by one load, in publishing order.
LOAD_TABLES = [
    "raw_source1_naukri", "raw_source2_gig_workers", "raw_source3_cbnexus",
    "ingestion_quarantine_log", "persons", "person_source_mappings", "person_emails",
    "person_phones", "candidate_skills", "candidate_profiles", "entity_conflicts",
]

# Key columns of every written table.
TABLE_KEYS = {
    "raw_source1_naukri": ["source_file", "line_number"],
    "raw_source2_gig_workers": ["source_file", "line_number"],
    "raw_source3_cbnexus": ["source_file", "line_number"],
    "ingestion_quarantine_log": ["source_system", "file_name", "line_number", "issue_type"],
    "persons": ["person_id"],
    "person_source_mappings": ["source_system", "source_file", "source_line_number"],
    "person_emails": ["person_id", "email_address"],
    "person_phones": ["person_id", "phone_number"],
    "candidate_skills": ["person_id", "skill_name", "source_system"],
    "candidate_profiles": ["person_id"],
    "entity_conflicts": ["person_id", "attribute_name", "source_system_1", "source_system_2"],
}
