"""Toxic texts, found by a sparse logistic regression over hashed word n-grams and skip-grams.

The weights are fitted with FTRL-proximal steps: every coordinate has its own rate, and weights
without enough evidence are exactly zero. What is left is small enough to send to all tasks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.llm.labelled import fitted, id_remainder
from pollframe.llm.tokens import ALPHANUMERIC, mix, portions, text_bytes, words
from pollframe.sources.tables import read_table

# Hashed features; the weights take at most four bytes for each.
FEATURES = 1 << 20
# Labelled documents that the weights are fitted on, and how often each is seen.
TRAINING_DOCUMENTS, EPOCHS = 12_000, 3
RATE, SMOOTHING, L1, L2 = 2.0, 1.0, 4.0, 0.0
TOXIC_FROM = 0.5
# Bytes of text whose features are found at once; the arrays for that are many times larger.
AT_ONCE = 1 << 20


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, sorted by text: text numbers and feature numbers."""
    found = words(*text_bytes(texts), ALPHANUMERIC)
    row, key = found.row, found.key
    parts = [(row, mix(key, 1))]
    for kind, gap in ((2, 1), (3, 2)):
        together = row[gap:] == row[:-gap]
        parts.append((row[gap:][together], mix(mix(key[:-gap], kind) + key[gap:], kind)[together]))
    both = np.unique(np.concatenate([r * FEATURES + (h % np.uint64(FEATURES)).astype(np.int64) for r, h in parts]))
    return both // FEATURES, both % FEATURES


def fit_weights(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> bytes:
    """FTRL-proximal steps, one for each text, in a fixed shuffled order."""
    sizes, parts = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    for part in portions(pa.record_batch({"text": pa.array(texts, pa.large_string())}), "text", AT_ONCE):
        row, found = text_features(part.column("text"))
        sizes.append(np.bincount(row, minlength=part.num_rows))
        parts.append(found.astype(np.int32))
    bounds, feature, dice = np.cumsum(np.concatenate(sizes)), np.concatenate(parts), np.random.RandomState(3)
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weight(i):
        return np.where(np.abs(z[i]) > L1, -(z[i] - np.sign(z[i]) * L1) / ((SMOOTHING + np.sqrt(n[i])) / RATE + L2), 0.0)

    for _ in range(epochs):
        for k in dice.permutation(len(texts)):
            i = np.append(feature[bounds[k] : bounds[k + 1]], FEATURES)  # the last one is the intercept
            w = weight(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / RATE * w
            n[i] += g * g
    w = weight(np.arange(FEATURES + 1)).astype(np.float32)
    used = np.flatnonzero(w)
    np.savez(file := io.BytesIO(), used=used.astype(np.int32), weight=w[used])
    return file.getvalue()


def load_weights(data: bytes | None) -> np.ndarray:
    weights = np.zeros(FEATURES + 1, np.float32)
    if data:
        stored = np.load(io.BytesIO(data))
        weights[stored["used"]] = stored["weight"]
    return weights


def toxicity_scores(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every whole text from 0 to 1, higher for texts more like those labelled toxic.

    The weights are fitted on at most ``most`` labelled documents, none of them in the held-out
    fold, and see only words of text. Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.5).

    Null counts as empty, and a text without words gets the score of the intercept. Without any
    usable label every score is 0, as nothing is known to be toxic. Repeated rows are scored
    alike, and other columns are ignored.
    """
    data = fitted(documents, labels, "toxic", most, fit_weights)
    model = documents.sparkSession.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = load_weights(model.value)
        for batch in batches:
            for part in portions(batch, "text", AT_ONCE):
                row, feature = text_features(part.column("text"))
                total = np.bincount(row, weights[feature], part.num_rows) + weights[FEATURES]
                score = 1 / (1 + np.exp(-total)) if model.value else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score, pa.float64())], names=["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")
    return scored.select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document of the corpus to hold insults."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
