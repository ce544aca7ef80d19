"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Anchors are clustered by direction. No vector can score higher with a member of a cluster than its
length times that of the member and the cosine of its angle to the centre, less the widest angle of
the cluster. Each task sorts its candidates by this bound once for each cluster, and every member walks
the shared list until the bound shows that nothing further on can enter its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pollframe.plans.storage import output_path, write_table

# So many anchors are sent to the tasks at once: 8 MB of vectors with 64 components.
ANCHORS = 1 << 14
STEP, RING = 2048, 256
# Bounds come from angles in floating point; this share of both lengths covers their error.
SLACK = 1e-6


class Searches(NamedTuple):
    """What to look for: the best ``count`` scores from ``low`` to ``high`` with the vector in ``row``."""

    row: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int


class Vectors(NamedTuple):
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    ends = np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))))
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), np.diff(ends))
    out[row, np.arange(ends[-1]) - ends[row]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(length, 1e-300)[:, None], length


def clusters(vectors: np.ndarray, rounds: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spherical k-means: the members of each cluster and its centre. Large clusters come in rings around it."""
    unit, _ = _directions(vectors)
    centres = unit[:: max(1, int(len(unit) ** 0.5))].copy()
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, unit)
        centres = _directions(total)[0]
    for k in np.unique(nearest):
        members = np.flatnonzero(nearest == k)
        members = members[np.argsort(-(unit[members] @ centres[k]))]
        for first in range(0, len(members), RING):
            yield members[first : first + RING], centres[k]


class Finds(NamedTuple):
    """The best scores of each search so far."""

    search: np.ndarray
    id: np.ndarray
    score: np.ndarray

    def best(self, count: int) -> Finds:
        """Keep ``count`` for each search; an id counts once, and the smaller one wins a tie."""
        found = Finds(*(x[np.lexsort((-self.score, self.id, self.search))] for x in self))
        new = np.ones(len(found.id), bool)
        new[1:] = (found.search[1:] != found.search[:-1]) | (found.id[1:] != found.id[:-1])
        found = Finds(*(x[new] for x in found))
        found = Finds(*(x[np.lexsort((found.id, -found.score, found.search))] for x in found))
        place = np.arange(len(found.id)) - np.searchsorted(found.search, found.search)
        return Finds(*(x[place < count] for x in found))


def walk(anchors: Vectors, members: np.ndarray, centre: np.ndarray, searches: Searches, block: Vectors, finds: Finds) -> Finds:
    """Add what the searches of one cluster's members find in a block of candidates."""
    unit, length = _directions(block.vector)
    own, _ = _directions(anchors.vector[members])
    angle = lambda x: np.arccos(np.clip(x @ centre, -1, 1))
    bound = length * (np.cos(np.maximum(angle(unit) - angle(own).max(), 0)) + SLACK)
    order = np.argsort(-bound)
    reach = np.linalg.norm(anchors.vector, axis=1)[searches.row]
    walking = np.flatnonzero(np.isin(searches.row, members))
    for first in range(0, len(order), STEP):
        worst = searches.low.copy()
        full = np.flatnonzero(np.bincount(finds.search, minlength=len(worst)) == searches.count)
        worst[full] = finds.score[np.searchsorted(finds.search, full, "right") - 1]
        walking = walking[bound[order[first]] * reach[walking] >= worst[walking]]
        if not len(walking):
            break
        near, row = order[first : first + STEP], searches.row[walking]
        rows, at = np.unique(row, return_inverse=True)
        score = (anchors.vector[rows] @ block.vector[near].T)[at]
        wanted = (anchors.label[row, None] == block.label[near]) == searches.same_label
        wanted &= (score >= worst[walking, None]) & (score <= searches.high[walking, None]) & (anchors.id[row, None] != block.id[near])
        i, j = np.nonzero(wanted)
        new = (walking[i], block.id[near[j]], score[i, j])
        finds = Finds(*(np.concatenate(x) for x in zip(finds, new))).best(searches.count)
    return finds


def _walks(anchors: Vectors, searches: Searches, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    groups = list(clusters(anchors.vector))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finds = [Finds(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))] * len(groups)
        for batch in batches:
            block = Vectors(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"), width))
            finds = [walk(anchors, *group, searches, block, before) for group, before in zip(groups, finds)]
        for found in finds:
            yield pa.RecordBatch.from_arrays([pa.array(found.search), pa.array(found.id), pa.array(found.score.astype(np.int64))], names=["search", "id", "score"])

    return run


def _top(found: DataFrame, by: list[str], count: int) -> DataFrame:
    """The best finds of all blocks, numbered from 1."""
    best = found.groupBy(*by, "id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(W.partitionBy(*by).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, at_once: int = ANCHORS
) -> DataFrame:
    """Find each anchor's best rows of its own label, and for each of these the best negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on them. Scores
    are inner products of components ``floor(scale * x)``. A negative has another label and a score of ``low`` to ``high``
    percent of the positive's. Higher scores come first, and ties by smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Shorter vectors
    count as if zeros followed. Rows that repeat an id count as one with the best of their scores; if
    an anchor's id is repeated, the row with the smallest label and vector is the anchor. Scores are
    exact below 2**53. Other columns are ignored.
    """
    spark = vectors.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "hard_negatives", name))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    number = lambda name: F.col(name).cast("long")
    rows = keep(rows.select(number("vec_id").alias("id"), number("label").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "vectors")
    n, width = rows.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    passes = -(-n // at_once)
    lot = F.pmod(F.xxhash64("id"), F.lit(max(passes, 1)))
    candidates = rows.select("id", "label", "vector")
    results = None
    for k in range(passes):
        chosen = rows.where(F.col("anchor") & (lot == k)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        column = lambda name: chosen.column(name).combine_chunks()
        anchors = Vectors(column("id").to_numpy(), column("label").to_numpy(), matrix(column("vector"), width))
        every = np.arange(len(anchors.id))
        unbounded = np.full(len(every), np.inf)
        search = Searches(every, -unbounded, unbounded, True, positives)
        schema = "search bigint, id bigint, score bigint"
        best = keep(_top(candidates.mapInArrow(_walks(anchors, search, width), schema), ["search"], positives), "positives")
        pairs = best.orderBy("search", "rank").toArrow()
        row, score = pairs.column("search").to_numpy(), pairs.column("score").to_numpy().astype(float)
        search = Searches(row, np.ceil(low * score / 100), np.floor(high * score / 100), False, negatives)
        named = pa.table({"search": np.arange(len(row)), "anchor_id": anchors.id[row], "positive_id": pairs.column("id"), "positive_score": pairs.column("score")})
        found = _top(candidates.mapInArrow(_walks(anchors, search, width), schema), ["search"], negatives)
        part = keep(found.join(F.broadcast(spark.createDataFrame(named)), "search"), "negatives")
        results = part if results is None else results.unionByName(part)
    if results is None:
        results = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, id long, positive_score long, score long")
    return results.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
