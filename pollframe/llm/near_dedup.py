"""Near-duplicate documents by DartMinHash signatures.

Each element of a weighted set owns an endless strip of darts, drawn from its hash: a Poisson
process over weight and rank, in which every dart also names one coordinate of the signature. A
set holds the darts below its elements' weights, and each coordinate keeps the earliest of them.
Two sets agree in a coordinate with a chance equal to their weighted Jaccard similarity, and the
work is about one dart for each coordinate and word rather than their product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.llm.clusters import similar_groups
from pollframe.llm.tokens import mix, portions, text_bytes, words
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

SHINGLE, SIMILAR = 5, 0.8
# 36 bands of 7 coordinates find a pair of similarity 0.8 with a chance of 0.9998.
BANDS, ROWS = 36, 7
# Ranks are cut into cells that double in width from this one on.
FIRST_CELL = 0.25


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


@cache
def _counts(mean: float) -> np.ndarray:
    """Cumulative chances of a Poisson number of darts."""
    k = np.arange(1, int(mean + 12 * np.sqrt(mean) + 30))
    return np.cumsum(np.exp(np.concatenate(([0.0], np.cumsum(np.log(mean / k)))) - mean))


def _throw(best: np.ndarray, row: np.ndarray, key: np.ndarray, weight: np.ndarray, cell: int, coordinates: int) -> None:
    """Throw the darts of one cell of ranks for all given elements."""
    low, width = (0.0, FIRST_CELL) if cell == 0 else (FIRST_CELL * 2.0 ** (cell - 1),) * 2
    band, floor, height = 0, 0.0, 1.0
    while len(row):
        seed = mix(key, 1000 * band + cell)
        n = np.searchsorted(_counts(width * height), _unit(seed), "right")
        at = np.repeat(np.arange(len(row)), n)
        dart = mix(seed[at] + (np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)).astype(np.uint64), 5)
        if (weight < floor + height).any():
            inside = floor + height * _unit(mix(dart, 6)) < weight[at]
            at, dart = at[inside], dart[inside]
        # The bits of positive floats sort as the numbers do, and a rank is exact enough to name its dart.
        value = (low + width * _unit(dart)).view(np.uint64)
        np.minimum.at(best, row[at] * coordinates + (mix(dart, 8) % np.uint64(coordinates)).astype(np.int64), value)
        floor, height, band = floor + height, floor + height, band + 1
        more = weight > floor
        row, key, weight = row[more], key[more], weight[more]


def dart_signatures(row: np.ndarray, key: np.ndarray, weight: np.ndarray, sets: int, coordinates: int) -> np.ndarray:
    """Signatures of weighted sets, one row for each; elements come ordered by set.

    An element that is listed twice counts once, with its larger weight. A set without weight keeps
    the largest value in every coordinate.
    """
    none = np.uint64(2**64 - 1)
    best = np.full(sets * coordinates, none)
    total = np.bincount(row, weight, sets)
    enough = coordinates * (np.log(coordinates) + 2)
    last = np.ceil(np.log2(enough / np.maximum(total, 1e-9) / FIRST_CELL)).clip(0)
    cell = 0
    open_sets = total > 0
    while open_sets.any():
        pick = open_sets[row]
        _throw(best, row[pick], key[pick], weight[pick], cell, coordinates)
        empty = (best.reshape(sets, coordinates) == none).any(1) if cell >= last.min(initial=0, where=open_sets) else open_sets
        open_sets &= (cell < last) | empty
        cell += 1
    return best.reshape(sets, coordinates)


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed runs of ``size`` words of each text, with text numbers, and a 64-bit pair that names its word sequence.

    Words lie between ASCII white space and ignore the case of A-Z. A text of fewer words, but
    not none, is one shingle.
    """
    found = words(*text_bytes(texts))
    n = np.bincount(found.row, minlength=len(texts))
    first = np.cumsum(n) - n
    place = (np.arange(len(found.row)) - first[found.row]).astype(np.uint64)
    total = np.zeros((2, len(found.row) + 1), np.uint64)
    for k in (0, 1):
        np.cumsum(mix(found.key + place * np.uint64(0xD1342543DE82EF95), 20 + k), out=total[k, 1:])
    names = total[:, first + n] - total[:, first]
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - first, count)
    key = np.zeros(len(row), np.uint64)
    for k in range(size):
        at = start + k
        inside = at < (first + n)[row]
        key = np.where(inside, mix(key + found.key[np.minimum(at, len(found.key) - 1)], k), key)
    return row, key, names


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch, "text", 2 << 20):
            row, key, names = shingles(part.column("text"))
            size = np.bincount(row, minlength=part.num_rows)
            signature = dart_signatures(row, key, np.ones(len(row)), part.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            band = np.arange(BANDS, dtype=np.uint64)[None].repeat(part.num_rows, 0)
            for k in range(ROWS):
                band = mix(band + signature[:, :, k], k)
            full = size > 0
            ends = np.concatenate(([0], np.cumsum(full * BANDS)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(names[0].view(np.int64)), pa.array(names[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(band[full].ravel().view(np.int64))),
                ],
                names=["doc_id", "name", "name2", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch, "text"):
            row, key, _ = shingles(part.column("text"))
            ends = np.searchsorted(row, np.arange(part.num_rows + 1))
            sets = [np.unique(key[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["id", "set"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that share at least 0.8 of their distinct five-word shingles.

    Groups are the connected components of all similar pairs. Returns a row for each document:
    ``doc_id``, ``class_id`` (the smallest id of its group), ``class_size`` and ``kept`` (true for
    that one document).

    Texts with the same words in the same order are copies. Texts without words, null ones too,
    are copies of each other. A text of one to four words is one shingle. Ids are longs; rows that
    repeat an id share its verdict, and rows without an id are left out of groups, with a null
    class, and are kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "near_dedup", name))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null")
    signed = keep(known.mapInArrow(_signatures, "doc_id bigint, name bigint, name2 bigint, bands array<bigint>"), "signatures")
    # One document stands for all that have its words; only these are compared.
    first = keep(signed.groupBy("name", "name2").agg(F.min("doc_id").alias("first")), "first")
    bands = signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = bands.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))

    def sets_of(ids: DataFrame) -> DataFrame:
        return known.join(ids.withColumnRenamed("id", "doc_id"), "doc_id").dropDuplicates(["doc_id"]).mapInArrow(_shingle_sets, "id bigint, set binary")

    groups = similar_groups(buckets, sets_of, SIMILAR)
    classes = keep(
        first.join(groups.withColumnRenamed("id", "first"), "first", "left").select("name", "name2", F.coalesce("root", "first").alias("class_id")), "classes"
    )
    member = keep(signed.drop("bands").join(classes, ["name", "name2"]).select("doc_id", "class_id"), "members")
    sizes = keep(member.groupBy("class_id").agg(F.count("*").alias("class_size")), "sizes")
    return member.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept")).unionByName(
        texts.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus are nearly the same, and which one of each group to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))
