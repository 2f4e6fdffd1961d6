"""Persons whose names differ by one letter from another name in the same city.

Two names are one edit apart only if they have a form in common once at most one
letter is left out of each. So every name is filed under all its forms with one
letter less, and names are compared only with those in the same place. Long names
would need very many forms. They are filed under their halves instead, one of which
a single edit leaves as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters up to which names are filed by forms with one letter less.
SHORT = 64


def _places() -> list:
    """Where a name is filed, as hashes."""
    name, n = F.col("name"), F.length("name")
    less = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.lit("d"), F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, n))))
    short = F.when(n <= SHORT + 1, F.concat(F.array(F.xxhash64(F.lit("d"), name)), less))

    def halves(least):  # of the shorter of two names, which has ``least`` characters
        half = F.floor(least / 2).cast("int")
        return [F.xxhash64(F.lit("a"), least, name.substr(F.lit(1), half)), F.xxhash64(F.lit("z"), least, name.substr(n - (least - half) + 1, n))]

    long = F.when(n >= SHORT, F.array(*halves(n), *halves(n - 1)))
    return F.array_distinct(F.concat(F.coalesce(short, F.array().cast("array<bigint>")), F.coalesce(long, F.array().cast("array<bigint>"))))


def misspelt_names(persons: DataFrame) -> DataFrame:
    """One row per person and other name in the city that is one inserted, deleted or
    replaced character away: person_id, canonical_name, canonical_city, near_name (in
    lower case), near_persons (how many have it) and near_person_id (the first).

    Persons without name or city are left out, and so are names with a full stop,
    which stand for initials.
    """
    people = (persons.filter("canonical_name != '' AND canonical_city != '' AND NOT contains(canonical_name, '.')")
              .select("person_id", "canonical_name", "canonical_city", F.lower("canonical_name").alias("name")))
    names = people.groupBy(F.col("canonical_city").alias("city"), "name").agg(
        F.count(F.lit(1)).alias("near_persons"), F.min("person_id").alias("near_person_id")).checkpoint()
    filed = names.select("city", "name", F.explode(_places()).alias("place"))
    other = filed.withColumnRenamed("name", "near_name")
    pairs = (filed.join(other, ["city", "place"]).filter((F.col("name") != F.col("near_name")) & (F.levenshtein("name", "near_name", 1) == 1))
             .select("city", "name", "near_name").distinct())
    near = pairs.join(names.withColumnRenamed("name", "near_name"), ["city", "near_name"]).withColumnRenamed("city", "canonical_city")
    return people.join(near, ["canonical_city", "name"]).select(
        "person_id", "canonical_name", "canonical_city", "near_name", "near_persons", "near_person_id")
