"""Language identification by a small convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text's UTF-8
bytes, each keeps its highest response in the window, and a softmax layer turns
these into language probabilities. A document's probabilities are those of all
its windows, weighted by their bytes. The network is trained in numpy on a
bounded sample of labelled windows and sent to the executors (some 20 KB).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm import flat_text as ft

WINDOW = 256
WIDTHS = (2, 3, 5)
FILTERS = 12
CHANNELS = 8
#: Labelled documents per language that training draws a window from, at most.
SAMPLE_PER_LANGUAGE = 1500
#: Labelled documents in the sample. With so many languages that it would be
#: larger, each gives fewer documents, but ``LEAST_PER_LANGUAGE`` if it has them.
MOST_SAMPLED = 750_000
LEAST_PER_LANGUAGE = 50
UNKNOWN = "und"


@dataclass
class ByteCnn:
    """Byte vectors, one filter bank per width, and the softmax layer."""

    languages: list[str]
    parts: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], seed: int) -> ByteCnn:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, by: (rng.standard_normal(shape) / np.sqrt(by)).astype(np.float32)
        parts = {"bytes": draw(256, CHANNELS, by=1), "out": draw(len(WIDTHS) * FILTERS, len(languages), by=len(WIDTHS) * FILTERS),
                 "bias": np.zeros(len(languages), np.float32), "shift": np.zeros(len(WIDTHS) * FILTERS, np.float32)}
        return cls(languages, parts | {f"w{w}": draw(w * CHANNELS, FILTERS, by=w * CHANNELS) for w in WIDTHS})

    def _pooled(self, windows: np.ndarray, places: bool = False):
        """Highest response of every filter in every window, and where it was."""
        vectors = self.parts["bytes"][windows]
        n, size, _ = vectors.shape
        highest, where = [], []
        for w in WIDTHS:
            spans = np.lib.stride_tricks.as_strided(vectors, (n, size - w + 1, w * CHANNELS), vectors.strides)
            reply = (spans.reshape(-1, w * CHANNELS) @ self.parts[f"w{w}"]).reshape(n, size - w + 1, FILTERS)
            highest.append(reply.max(1))
            where.append(reply.argmax(1) if places else None)
        return np.concatenate(highest, 1), where, vectors

    def _soft(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(pooled + self.parts["shift"], 0)
        logits = active @ self.parts["out"] + self.parts["bias"]
        chance = np.exp(logits - logits.max(1, keepdims=True))
        return active, chance / chance.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._soft(self._pooled(windows[i:i + 64])[0])[1] for i in range(0, len(windows), 64)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; only the pooled places pass it on."""
        pooled, where, vectors = self._pooled(windows, places=True)
        active, chance = self._soft(pooled)
        chance[np.arange(len(labels)), labels] -= 1
        chance /= len(labels)
        back = chance @ self.parts["out"].T * (active > 0)
        out = {"out": active.T @ chance, "bias": chance.sum(0), "shift": back.sum(0), "bytes": np.zeros_like(self.parts["bytes"])}
        rows = np.arange(len(labels))[:, None]
        for i, w in enumerate(WIDTHS):
            part, bank = back[:, i * FILTERS:(i + 1) * FILTERS], self.parts[f"w{w}"]
            grad = np.zeros_like(bank)
            for j in range(w):
                own = slice(j * CHANNELS, (j + 1) * CHANNELS)
                grad[own] = np.einsum("nf,nfc->cf", part, vectors[rows, where[i] + j])
                np.add.at(out["bytes"], windows[rows, where[i] + j], part[:, :, None] * bank[own].T)
            out[f"w{w}"] = grad
        return out


def cut(text: bytes, window: int = WINDOW) -> np.ndarray:
    """Lower-cased windows over the whole text, the last one filled with zeros."""
    out = np.zeros(max(1, -(-len(text) // window)) * window, np.uint8)
    out[:len(text)] = ft.LOWER[np.frombuffer(text, np.uint8)]
    return out.reshape(-1, window)


def train(texts: list[str], languages: list[str], steps: int = 900, batch: int = 48, seed: int = 5) -> ByteCnn:
    """Train on labelled texts by Adam; each step sees random pieces of them, some short."""
    names = sorted(set(languages))
    model, rng = ByteCnn.new(names, seed), np.random.default_rng(seed)
    if len(names) < 2:
        return model
    raw, labels = [t.encode() for t in texts], np.searchsorted(names, languages)
    groups = [np.flatnonzero(labels == k) for k in range(len(names))]
    mean = {k: np.zeros_like(v) for k, v in model.parts.items()}
    square = {k: np.zeros_like(v) for k, v in model.parts.items()}
    for step in range(1, steps + 1):
        picked = np.array([rng.choice(groups[k]) for k in rng.integers(len(names), size=batch)])
        windows = np.zeros((batch, WINDOW), np.uint8)
        for row, i in enumerate(picked):
            size = WINDOW if rng.random() < 0.5 else int(rng.integers(12, WINDOW))
            at = int(rng.integers(max(1, len(raw[i]) - size + 1)))
            piece = raw[i][at:at + size]
            windows[row, :len(piece)] = ft.LOWER[np.frombuffer(piece, np.uint8)]
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in model.gradients(windows, labels[picked]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            model.parts[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> ByteCnn:
    """Train on a sample of the labelled rows, about equally many for every language.

    Rows without a text or label are left out. A row is picked by a hash of its
    text, and gives one piece of 1,024 characters from a place that the hash
    chooses too. The sample is ``2 * per_language`` rows per language at most.
    """
    known = docs.select(F.col(text_col).cast("string").alias("_text"), F.col(lang_col).cast("string").alias("_lang")).dropna()
    counts = docs.sparkSession.createDataFrame(
        known.groupBy("_lang").agg(F.count(F.lit(1)).alias("_n")).collect(), "_lang string, _n bigint")
    languages = max(1, counts.count())
    per_language = min(per_language, max(LEAST_PER_LANGUAGE, MOST_SAMPLED // languages))
    pick = F.pmod(F.xxhash64("_text", F.lit(3)), F.lit(1 << 40))
    place = F.pmod(F.shiftright(F.xxhash64("_text", F.lit(4)), 8), F.greatest(F.length("_text") - 1024, F.lit(0)) + 1)
    sample = (known.join(F.broadcast(counts), "_lang")
              .filter(pick < F.lit(float(per_language) * (1 << 40)) / F.col("_n"))
              .select("_lang", F.substring("_text", (place + 1).cast("int"), F.lit(1024)).alias("_piece"))
              .limit(2 * per_language * languages)
              .toPandas().sort_values(["_lang", "_piece"]))
    return train(sample["_piece"].tolist(), sample["_lang"].tolist(), steps=max(900, 2 * languages))


def _identify(batches: Iterator[pa.RecordBatch], model: ByteCnn) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores = [], []
        for block in ft.blocks(batch.column(1)):
            texts = [block.data[a:b].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            windows = [cut(t) for t in texts]
            first = np.cumsum([0, *map(len, windows)])
            chance = model.probabilities(np.concatenate(windows))
            chance *= np.count_nonzero(np.concatenate(windows), axis=1)[:, None] + 1e-6
            chance = np.add.reduceat(chance.astype(float), first[:-1])
            chance /= chance.sum(1, keepdims=True)
            names += [model.languages[i] for i in chance.argmax(1)]
            scores.append(chance.max(1))
        score = np.concatenate(scores) if scores else np.zeros(0)
        lettered = batch.column(2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pc.if_else(lettered, pa.array(names, pa.string()), UNKNOWN), pc.if_else(lettered, pa.array(score), 0.0)],
            [batch.schema.names[0], "lang_pred", "score"])


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; a null text has none."""
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: ByteCnn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (its probability) of every row of ``docs``.

    Null texts and texts without a letter get ``und`` and 0. Ids may be null or
    repeat; columns other than the two named are not read.
    """
    text = F.col(text_col).cast("string")
    if not model.languages:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.col(id_col), text.alias("_text"), has_letters(text).alias("_lettered"))
    schema = rows.select(rows.columns[0]).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(functools.partial(_identify, model=model), schema)
