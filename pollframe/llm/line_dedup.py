"""Near-duplicate lines across a corpus, by MinHash over character shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.llm.clusters import similar_groups
from pollframe.llm.exact_dedup import FILTER_BLOCKS, filter_slot
from pollframe.llm.tokens import NOT_SPACE, Words, mix, portions, ragged, text_bytes, words
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

# Eight characters, as shorter shingles are shared by unrelated lines of one language.
SHINGLE, SIMILAR = 8, 0.8
# 10 bands of 4 values find a pair of similarity 0.8 with a chance of 0.995, and one of 0.9 with 0.99997.
BANDS, ROWS = 10, 4
IN_LINE = np.ones(256, bool)
IN_LINE[0x0A] = False


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Lines that hold more than white space; keys ignore the case of A-Z."""
    raw, bounds = text_bytes(texts)
    found = words(raw, bounds, IN_LINE)
    filled = np.concatenate(([0], np.cumsum(NOT_SPACE[raw])))
    full = filled[found.end] > filled[found.start]
    return raw, bounds, Words(*(x[full] for x in found))


def char_shingles(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character shingles of byte ranges, with range numbers; a shorter range is one shingle."""
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    points = np.where((points >= 0x41) & (points <= 0x5A), points + 0x20, points).astype(np.uint64)
    at = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    start, size = at[start], at[end] - at[start]
    run, width = mix(np.append(points, np.zeros(SHINGLE, np.uint64))), 1
    while width < SHINGLE:
        run = mix(run[:-width] * np.uint64(3) + run[width:], width)
        width *= 2
    count = np.maximum(size - SHINGLE + 1, 1)
    row, place = np.repeat(np.arange(len(start)), count), ragged(start, count)
    keys = run[place]
    for k in np.flatnonzero(size < SHINGLE):
        short = np.append(points[start[k] : start[k] + size[k]], np.uint64(size[k]))
        keys[np.searchsorted(row, k)] = mix((mix(short) * np.arange(1, 2 * len(short), 2, dtype=np.uint64)).sum(keepdims=True))[0]
    return row, keys


def minhash(row: np.ndarray, keys: np.ndarray, sets: int, values: int) -> np.ndarray:
    """One hash deals the keys to ``values`` places, which keep their least; empty places borrow from the next full one."""
    none = np.uint64(2**64 - 1)
    least = np.full(sets * values, none)
    place = keys - keys // np.uint64(values) * np.uint64(values)  # faster than numpy's remainder
    np.minimum.at(least, row * values + place.astype(np.int64), mix(keys, 3))
    least = least.reshape(sets, values)
    place = np.where(np.tile(least, 2) != none, np.arange(2 * values), 2 * values)
    full = np.minimum.accumulate(place[:, ::-1], 1)[:, ::-1][:, :values]
    away = (full - np.arange(values)).astype(np.uint64)
    return np.take_along_axis(least, full % values, 1) + away * np.uint64(0x9E3779B97F4A7C15)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line; the first of equal lines in a batch carries the bands."""
    for batch in batches:
        for part in portions(batch, "text", 1 << 19):
            raw, bounds, found = _lines(part.column("text"))
            breaks = np.concatenate(([0], np.cumsum(~IN_LINE[raw])))
            _, first = np.unique(found.key, return_index=True)
            row, keys = char_shingles(raw, found.start[first], found.end[first])
            signature = minhash(row, keys, len(first), BANDS * ROWS).reshape(-1, BANDS, ROWS)
            band = np.arange(BANDS, dtype=np.uint64)[None].repeat(len(first), 0)
            for k in range(ROWS):
                band = mix(band + signature[:, :, k], k)
            order = np.argsort(first)
            size = np.bincount(first, minlength=len(found.key)) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(found.row)), pa.array(breaks[found.start] - breaks[bounds[found.row]]), pa.array(found.key.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32()), pa.array(band[order].ravel().view(np.int64))),
                ],
                names=["doc_id", "line", "id", "bands"],
            )


def _line_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, bounds = text_bytes(lines)
    return char_shingles(raw, bounds[:-1], bounds[1:])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Find lines that nearly repeat an earlier line of the corpus.

    Lines are similar if they share at least 0.8 of their distinct eight-character shingles, without
    the case of A-Z; of each connected group the first line stays, by document id and place.
    Returns a row for each document: ``doc_id``, ``n_lines`` (lines that aren't blank) and
    ``removed``, the sorted numbers of the lines to take out, counted from 0.

    Blank lines are never taken out. A null text has no lines. Rows that repeat an id count as one
    document, and rows without an id as another. Other columns are ignored.
    """
    spark = documents.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "line_dedup", name))
    texts = documents.select("doc_id", "text")
    lines = keep(texts.mapInArrow(_signed, f"doc_id {dict(texts.dtypes)['doc_id']}, line bigint, id bigint, bands array<bigint>"), "lines")

    def sets_of(ids: DataFrame) -> DataFrame:
        """The texts of the given lines; a Bloom filter in the tasks leaves out most others."""
        slots = filter_slot(ids, F.col("id")).groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
        table = np.zeros(FILTER_BLOCKS, np.int64)
        table[slots["block"].to_numpy(np.int64)] = slots["bits"].to_numpy(np.int64)
        wanted = spark.sparkContext.broadcast(table.view(np.uint64))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in portions(batch, "text"):
                    raw, _, found = _lines(part.column("text"))
                    bits = np.zeros(len(found.key), np.uint64)
                    for s in (40, 46, 52):
                        bits |= np.uint64(1) << (found.key >> np.uint64(s) & np.uint64(63))
                    _, first = np.unique(found.key, return_index=True)
                    pick = first[wanted.value[found.key[first] % np.uint64(FILTER_BLOCKS)] & bits[first] == bits[first]]
                    content = [raw[a:b].tobytes() for a, b in zip(found.start[pick].tolist(), found.end[pick].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(found.key[pick].view(np.int64)), pa.array(content, pa.binary())], names=["id", "set"])

        return texts.mapInArrow(run, "id bigint, set binary").join(ids, "id", "left_semi").groupBy("id").agg(F.min("set").alias("set"))

    buckets = lines.where(F.size("bands") > 0).select(F.explode("bands").alias("bucket"), "id")
    groups = similar_groups(buckets, sets_of, SIMILAR, _line_sets)
    placed = keep(lines.drop("bands").join(groups, "id", "left").select("doc_id", "line", F.coalesce("root", "id").alias("root")), "placed")
    first = placed.groupBy("root").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = placed.join(keep(first, "first"), "root").where(~F.struct("doc_id", "line").eqNullSafe(F.col("first"))).select("doc_id", "line", F.lit(True).alias("gone"))
    every = placed.select("doc_id", "line", F.lit(False).alias("gone")).unionByName(again).unionByName(texts.select("doc_id", F.lit(None).cast("long").alias("line"), F.lit(False).alias("gone")))
    return every.groupBy("doc_id").agg(
        F.count(F.when(~F.col("gone"), F.col("line"))).alias("n_lines"), F.array_sort(F.collect_set(F.when(F.col("gone"), F.col("line")))).alias("removed")
    )


def without_lines(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents without the lines that :func:`repeated_lines` names."""
    left = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("gone_lines", i.cast("long")))
    gone = removed.where(F.size("removed") > 0).select("doc_id", F.col("removed").alias("gone_lines"))
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return documents.join(gone, "doc_id", "left").withColumn("text", text).select(*documents.columns)


def repeated_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of the corpus nearly repeat others, by document."""
    return repeated_lines(read_table(spark, folder, "documents"))
