"""How far a match can be trusted, learned from the matches themselves.

Fellegi and Sunter's model: a share of all matches is true. Each compared field agrees
with one chance in true matches and with another in false ones, independently. Matches
that agree in the same fields are alike, so expectation-maximisation needs only the
number of matches per pattern of agreement, of which there are 81 at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.operators.resolve import NATURAL_KEY
from linkforge.operators.skew import attach_per_key

#: Compared fields by the column that holds them in lower case or as a normal form.
FIELDS = {"same_email": "e", "same_phone": "p", "same_name": "kn", "same_city": "kc"}
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Weights:
    """``share`` of true matches; chance that each field agrees in ``true`` and in ``false`` ones."""

    share: float
    true: list[float]
    false: list[float]

    def probability(self, agrees: np.ndarray) -> np.ndarray:
        """Chance that matches are true, given which fields agree (1), differ (0) or are missing (nan)."""
        def likelihood(chance: list[float]) -> np.ndarray:
            return np.where(np.isnan(agrees), 1.0, np.where(agrees == 1, chance, 1 - np.array(chance))).prod(axis=1)

        true, false = self.share * likelihood(self.true), (1 - self.share) * likelihood(self.false)
        return true / (true + false)


def compare_with_parents(members: DataFrame) -> DataFrame:
    """Every record that another one attracted, with the fields in which the two agree."""
    parents = members.select(F.col("o").alias("_parent"), *[F.col(c).alias(f"_{c}") for c in FIELDS.values()])
    rows = members.filter(F.col("parent") != F.col("o")).select(*NATURAL_KEY, "match_rule_applied", F.col("parent").alias("_parent"), *FIELDS.values())
    same = [F.when((F.col(c) != "") & (F.col(f"_{c}") != ""), F.lower(c) == F.lower(f"_{c}")).alias(name) for name, c in FIELDS.items()]
    return attach_per_key(rows, parents, ["_parent"]).select(*NATURAL_KEY, "match_rule_applied", *same)


def fit_weights(agrees: np.ndarray, n: np.ndarray) -> Weights:
    """Weights for patterns of agreement that occur ``n`` times each."""
    known, fields = ~np.isnan(agrees), agrees.shape[1]
    weights = Weights(0.5, [0.9] * fields, [0.1] * fields)
    while True:
        true = n * weights.probability(agrees)
        chances = [((part[:, None] * (agrees == 1)).sum(0) + 1) / ((part[:, None] * known).sum(0) + 2) for part in (true, n - true)]
        new = Weights(float((true.sum() + 1) / (n.sum() + 2)), *(c.tolist() for c in chances))
        change = np.abs(np.array([new.share, *new.true, *new.false]) - [weights.share, *weights.true, *weights.false]).max()
        weights = new
        if change <= _TOLERANCE:
            return weights


def match_probabilities(members: DataFrame) -> tuple[DataFrame, Weights]:
    """``compare_with_parents`` with the ``probability`` of each match, and the fitted weights."""
    spark, names = members.sparkSession, list(FIELDS)
    matches = compare_with_parents(members).checkpoint()
    patterns = matches.groupBy(*names).count().orderBy(*names).collect()  # 3 ** 4 rows at most
    agrees = np.array([[np.nan if r[c] is None else float(r[c]) for c in names] for r in patterns]).reshape(-1, len(names))
    weights = fit_weights(agrees, np.array([r["count"] for r in patterns], float))
    rows = [(*(r[c] for c in names), float(p)) for r, p in zip(patterns, weights.probability(agrees))]
    table = spark.createDataFrame(rows, ", ".join(f"_{c} boolean" for c in names) + ", probability double")
    same = F.lit(True)
    for c in names:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return matches.join(F.broadcast(table), same).select(*matches.columns, "probability"), weights
