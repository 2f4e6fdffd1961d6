"""Match probabilities and near names against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import write_lines

from linkforge.operators import confidence, near_names
from linkforge.plans.load import Load
from linkforge.plans.review import store_match_probabilities


def test_known_weights_are_recovered():
    """Matches drawn with known chances, a tenth of the fields missing."""
    rng = np.random.default_rng(1)
    true = rng.random(200_000) < 0.7
    chances = np.where(true[:, None], [0.95, 0.9, 0.8, 0.85], [0.1, 0.2, 0.05, 0.3])
    agrees = (rng.random(chances.shape) < chances).astype(float)
    agrees[rng.random(chances.shape) < 0.1] = np.nan
    patterns, n = np.unique(np.nan_to_num(agrees, nan=2), axis=0, return_counts=True)
    patterns = np.where(patterns == 2, np.nan, patterns)
    found = confidence.fit_weights(patterns, n.astype(float))
    assert found.share == pytest.approx(0.7, abs=0.01)
    assert found.true == pytest.approx([0.95, 0.9, 0.8, 0.85], abs=0.01) and found.false == pytest.approx([0.1, 0.2, 0.05, 0.3], abs=0.015)


def test_probabilities_of_matches(spark, tmp_path):
    """People made up for the test: every match gets what Bayes' rule gives for the stored weights."""
    lines = ["h", "Asha,a@ex.com,9000000001,pune,,,,", "ASHA,a@ex.com,9000000001,Pune,,,,", "Other,a@ex.com,,noida,,,,", "Zed,z@ex.com,9000000001,,,,,"]
    load = Load(spark, write_lines(spark, str(tmp_path / "t"), {"naukri": {"a.csv": lines}}))
    rows = {r.line_number: r for r in store_match_probabilities(load, str(tmp_path / "s")).collect()}
    assert {n: tuple(r)[4:8] for n, r in rows.items()} == {3: (True, True, True, True), 4: (True, None, False, False), 5: (False, True, False, None)}
    share, *fields = [tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "s" / "match_weights")).collect()]
    for r in rows.values():
        true, false = share[0], 1 - share[0]
        for same, (t, f) in zip(tuple(r)[4:8], fields):
            if same is not None:
                true, false = true * (t if same else 1 - t), false * (f if same else 1 - f)
        assert r.probability == pytest.approx(true / (true + false), rel=1e-9)
    assert rows[3].probability > rows[4].probability
    empty = Load(spark, write_lines(spark, str(tmp_path / "e"), {}))
    assert store_match_probabilities(empty, str(tmp_path / "n")).collect() == []


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("short", [3, 64])
def test_near_names(spark, monkeypatch, short):
    """The same pairs as when all names of a city are compared, whichever way they are filed."""
    monkeypatch.setattr(near_names, "SHORT", short)
    rng = random.Random(4)
    names = ["".join(rng.choices("abÉ\U0001F600 ", k=rng.randint(0, 6))) for _ in range(120)] + ["R. Rao", "x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 149, "Ab", "ab"]
    people = [(i, name, rng.choice(["Pune", "Noida", ""])) for i, name in enumerate(names, 1)]
    rows = near_names.misspelt_names(spark.createDataFrame(people, "person_id bigint, canonical_name string, canonical_city string")).collect()
    fit = [(i, n, c, n.lower()) for i, n, c in people if n and c and "." not in n]
    want = set()
    for i, name, city, low in fit:
        for near in {other for _, _, c, other in fit if c == city and one_edit(low, other)}:
            ids = [j for j, _, c, other in fit if c == city and other == near]
            want.add((i, name, city, near, len(ids), min(ids)))
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
