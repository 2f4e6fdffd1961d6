"""Quality scores from preferences (Bradley-Terry model).

The model gives each document a worth, a weighted sum of features of its whole
text. The chance that one document is preferred to another is the logistic
function of the difference of their worths, so the weights are fitted by
logistic loss on feature differences of pairs. The cut between kept and
rejected documents is a quantile of the worths.

Features are computed once for all documents and checkpointed (about 100 bytes
a document); fitting reads a bounded sample of the labelled ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import flat_text as ft
from linkforge.llm import sampling
from linkforge.session import checkpoint_dir

#: Labelled rows (about) and preference pairs that a model is fitted on.
SAMPLE_ROWS = 40_000
PAIRS = 60_000

#: Shares of a text: bytes of a class among all bytes, or words among all words.
CLASSES = {
    "symbols": b"#*$%&<>@^~\\=+_", "pipes": b"|", "shouts": b"!?", "stops": b".,;:",
    "upper": bytes(range(65, 91)), "digits": b"0123456789", "brackets": b"()[]{}", "lines": b"\n",
}
FEATURES = (*CLASSES, "repeated_next", "repeated_near", "word_length", "n_words")


def _features(block: ft.Block) -> np.ndarray:
    data, found = block.data, ft.words(block)
    size, n = np.maximum(np.diff(block.bounds), 1), np.diff(found.of_doc)
    # A small share tells as much as a large one, so shares saturate.
    level = lambda x: x / (x + 0.02)
    columns = [level(ft.per_doc(np.isin(np.arange(256), list(c))[data], block.bounds) / size) for c in CLASSES.values()]
    hashes, doc = ft.word_hashes(ft.LOWER[data], found), found.doc
    for gap in ((1,), (2, 3, 4)):
        again = np.zeros(len(doc), bool)
        for k in gap:
            again[k:] |= (hashes[k:] == hashes[:-k]) & (doc[k:] == doc[:-k])
        columns.append(ft.per_doc(again, found.of_doc) / np.maximum(n, 1))
    columns += [np.log1p(ft.per_doc(found.end - found.start, found.of_doc) / np.maximum(n, 1)), np.log1p(n) / 10]
    return np.stack(columns, 1)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_features(b) for b in ft.blocks(batch.column(1))]
        if parts:
            x = np.concatenate(parts)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x[:, i]) for i in range(x.shape[1]))],
                                             [batch.schema.names[0], *FEATURES])


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the features of every row of ``docs``; a null text is empty."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_batches, f"`{id_col}` {kind}, " + ", ".join(f"{n} double" for n in FEATURES))


@dataclass(frozen=True)
class PairwiseModel:
    """``weights`` by feature, and the worth at the rejection quantile."""

    weights: dict[str, float]
    cut: float


def fit_pairs(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = 1.0,
              seed: int = 11) -> PairwiseModel:
    """Fit worths on pairs of one preferred and one rejected row each.

    The cut is the quantile of the worths that leaves out as large a share as
    the rejected rows are. Without both kinds of rows all worths are zero.
    """
    if good.all() or not good.any():
        return PairwiseModel(dict.fromkeys(FEATURES, 0.0), 0.0)
    rng = np.random.default_rng(seed)
    scale = np.maximum(x.std(0), 1e-3)
    better, worse = (rng.choice(np.flatnonzero(k), pairs) for k in (good, ~good))
    diff = (x[better] - x[worse]) / scale
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps on the logistic loss
        p = 1 / (1 + np.exp(np.clip(diff @ w, -30, 30)))  # chance of the wrong order
        step = np.linalg.solve(diff.T @ (diff * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), diff.T @ p - ridge * w)
        w += step * min(1.0, 5 / np.abs(step).max()) if np.abs(step).max() > 0 else 0
        if np.abs(step).max() < 1e-6:
            break
    worth = x @ (w / scale)
    return PairwiseModel(dict(zip(FEATURES, (w / scale).tolist())), float(np.quantile(worth, 1 - good.mean())))


def rank_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality", threshold: float = 0.3, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    ``labels`` holds ids with 1 for preferred and 0 for rejected documents; rows
    with nulls are left out, and an id labelled both ways counts as its majority
    (1 in a tie). A score of ``threshold`` stands at the rejection quantile. The
    model is fitted on about ``sample_rows`` labelled documents, picked by a hash
    of the id. Without labels of both kinds all scores are equal.
    """
    checkpoint_dir(docs.sparkSession)
    table = text_features(docs, id_col, text_col).checkpoint()
    judged = sampling.sample_rows(
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
        .groupBy("_id").agg((F.avg("_label") >= 0.5).alias("_good")), F.col("_id"), sample_rows)
    rows = table.join(F.broadcast(judged), F.col(id_col) == F.col("_id")).select("_good", *FEATURES).limit(4 * sample_rows).toPandas()
    x, good = rows[list(FEATURES)].to_numpy(float), rows["_good"].to_numpy(bool)
    order = np.lexsort([*x.T, good])  # the fit does not depend on the order of arrival
    model = fit_pairs(x[order], good[order])
    worth = sum((F.col(n) * F.lit(w) for n, w in model.weights.items()), F.lit(0.0))
    margin = worth - F.lit(model.cut) + F.lit(math.log(threshold / (1 - threshold)))
    return table.select(id_col, (1 / (1 + F.exp(-margin))).alias("score"))
