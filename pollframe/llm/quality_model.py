"""Text quality from a small convolutional network over bytes.

Filters see six bytes at every second byte. A filter is a sum of one learned number for each byte
value and place, so two neighbouring bytes are looked up together in a table. The strongest answer
of each filter in overlapping chunks goes through a hidden layer, whose mean over all chunks of
the text gives one probability.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.llm.labelled import fitted, id_remainder
from pollframe.llm.tokens import portions, ragged, text_bytes
from pollframe.sources.tables import read_table

FILTERS, WIDTH, HIDDEN = 16, 6, 16
# A chunk is two neighbouring hops, so each hop lies in two chunks.
HOP = 256
# Labelled documents that the network is fitted on, and how often each is seen.
TRAINING_DOCUMENTS, EPOCHS, BATCH = 4000, 8, 32
KEEP_FROM = 0.3


class ByteNetwork:
    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        dice = np.random.RandomState(7)
        self.w = weights or {
            "filters": dice.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "hidden": dice.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": np.zeros(HIDDEN, np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def dump(self) -> bytes:
        np.savez(file := io.BytesIO(), **self.w)
        return file.getvalue()

    @classmethod
    def load(cls, data: bytes | None) -> ByteNetwork:
        return cls(dict(np.load(io.BytesIO(data))) if data else None)

    def tables(self) -> list[np.ndarray]:
        """What each pair of bytes adds to each filter, for the three pairs under it."""
        f = self.w["filters"]
        return [(f[k + 1][:, None] + f[k][None]).reshape(65536, FILTERS) for k in range(0, WIDTH, 2)]

    def chunks(self, raw: np.ndarray, bounds: np.ndarray, tables: list[np.ndarray], places: bool = False):
        """The pooled filters of every chunk, its text, and if asked for the byte where each filter was strongest."""
        # Blank bytes before each text keep filters from seeing the end of one text and the start of the next.
        blank = WIDTH - 2
        hops = (np.diff(bounds) + blank + HOP - 1) // HOP
        first = np.cumsum(hops) - hops
        padded = np.zeros(int(hops.sum()) * HOP + WIDTH, np.uint8)
        padded[ragged(first * HOP + blank, np.diff(bounds))] = raw
        pairs = padded.view("<u2")
        pooled, strongest = [], []
        for a in range(0, len(pairs) - WIDTH // 2, 128 * HOP):
            b = min(a + 128 * HOP, len(pairs) - WIDTH // 2)
            x = tables[0][pairs[a:b]]
            x += tables[1][pairs[a + 1 : b + 1]]
            x += tables[2][pairs[a + 2 : b + 2]]
            x = x.reshape(-1, HOP // 2, FILTERS)
            pooled.append(x.max(1))
            if places:
                strongest.append(x.argmax(1) * 2 + (a * 2 + np.arange(len(x)) * HOP)[:, None])
        hop = np.concatenate(pooled) if pooled else np.zeros((0, FILTERS), np.float32)
        text = np.repeat(np.arange(len(hops)), hops)
        # The last hop of a text has no neighbour and is a chunk of its own only if it is also the first.
        left = np.flatnonzero((np.append(text[1:], -1) == text) | (np.append(-1, text[:-1]) != text))
        right = np.where(np.append(text[1:], -1)[left] == text[left], left + 1, left)
        high = np.maximum(hop[left], hop[right])
        if not places:
            return high, text[left]
        at = np.concatenate(strongest)
        return high, text[left], np.where(hop[left] >= hop[right], at[left], at[right]), padded

    def scores(self, raw: np.ndarray, bounds: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        high, text = self.chunks(raw, bounds, tables)
        hidden = np.tanh(np.tanh(high) @ self.w["hidden"] + self.w["hidden_bias"])
        each = (hidden @ self.w["out"]).astype(np.float64)
        n = len(bounds) - 1
        return 1 / (1 + np.exp(-(np.bincount(text, each, n) / np.bincount(text, minlength=n) + self.w["out_bias"][0])))

    def gradients(self, raw: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        high, text, at, padded = self.chunks(raw, bounds, self.tables(), places=True)
        answer = np.tanh(high)
        hidden = np.tanh(answer @ self.w["hidden"] + self.w["hidden_bias"])
        share = 1 / np.bincount(text, minlength=len(labels))
        logit = np.bincount(text, hidden @ self.w["out"], len(labels)) * share + self.w["out_bias"][0]
        error = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
        each = (error * share)[text][:, None].astype(np.float32)
        inner = each * self.w["out"] * (1 - hidden**2)
        outer = (inner @ self.w["hidden"].T) * (1 - answer**2)
        filters = np.zeros_like(self.w["filters"])
        for k in range(WIDTH):
            np.add.at(filters[k], (padded[at + k], np.arange(FILTERS)[None]), outer)
        return {"filters": filters, "hidden": answer.T @ inner, "hidden_bias": inner.sum(0), "out": (each * hidden).sum(0), "out_bias": np.array([error.sum()], np.float32)}


def fit_network(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> bytes:
    """Train with Adam steps over small batches of whole texts."""
    net, dice = ByteNetwork(), np.random.RandomState(11)
    target, step = np.array(labels, np.float64), 0
    mean, square = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2))
    for epoch in range(epochs):
        order = dice.permutation(len(texts))
        for i in range(0, len(texts), BATCH):
            pick, step = order[i : i + BATCH], step + 1
            raw, bounds = text_bytes(pa.array([texts[k] for k in pick], pa.large_string()))
            rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in net.gradients(raw, bounds, target[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                net.w[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return net.dump()


def quality_scores(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every whole text from 0 to 1, higher for texts more like those labelled 1.

    The network is fitted on at most ``most`` labelled documents, none of them in the held-out
    fold, and sees only bytes of text. Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.3).

    Null counts as empty, and an empty text gets the score of a blank chunk. Without any usable
    label every score is 0.5. Repeated rows are scored alike, and other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(fitted(documents, labels, "quality", most, fit_network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = ByteNetwork.load(model.value)
        tables = net.tables()
        for batch in batches:
            for part in portions(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(net.scores(*text_bytes(part.column("text")), tables), pa.float64())], names=["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")
    return scored.select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document of the corpus as training text."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
