"""Find benchmark passages in training documents with one FM-index for each shard of the corpus.

A task turns its documents into shards. Words that no benchmark item uses can't be part of a
match, so a shard's text is the runs of benchmark words that are long enough to hold a window.
The shard's Burrows-Wheeler transform is kept in a wavelet matrix, whose ranks drive a backward
search for all windows at once; sampled suffix positions locate the occurrences, and overlapping
ones merge into removal spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.llm.tokens import ALPHANUMERIC, chars_before, portions, ragged, text_bytes, words
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

WINDOW = 13
# Text of benchmark items that is searched for at once; a larger benchmark takes several passes.
PHRASE_BYTES = 2 << 20
SHARD_BYTES = 8 << 20
SAMPLE_EVERY = 8

# Code-point range of a span in its text, and the range of word numbers that it covers; ends are exclusive.
SPANS = "array<struct<start:bigint,end:bigint,first:bigint,last:bigint>>"


class FMIndex:
    """Search a sequence of symbols 1..``top``; 0 separates stretches and never matches."""

    def __init__(self, text: np.ndarray, top: int):
        text = np.append(text, 0)
        n = len(text)
        suffixes = self._suffix_array(text)
        bwt = text[suffixes - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))))
        self.levels = []
        for bit in reversed(range(max(1, int(top).bit_length()))):
            on = (bwt >> bit) & 1 == 1
            ones = np.concatenate(([0], np.cumsum(on)))
            self.levels.append((bit, ones, n - int(ones[-1])))
            bwt = np.concatenate((bwt[~on], bwt[on]))
        # A position right after a separator is always sampled, so that no walk crosses one.
        sampled = (suffixes % SAMPLE_EVERY == 0) | (text[suffixes - 1] == 0)
        self.position = np.where(sampled, suffixes, -1)

    @staticmethod
    def _suffix_array(text: np.ndarray) -> np.ndarray:
        """Sort the suffixes by doubling the compared length; separators differ by position."""
        n, gaps = len(text), np.flatnonzero(text == 0)
        rank = text + len(gaps)
        rank[gaps] = np.arange(len(gaps))
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            both = rank * (max(n, int(rank.max())) + 2) + after
            order = np.argsort(both, kind="stable")
            fresh = np.concatenate(([0], np.cumsum(np.diff(both[order]) != 0)))
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            step *= 2
            if fresh[-1] == n - 1 or step >= n:
                return order

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position of the transform."""
        first = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            at = np.where(up, zeros + ones[at], at - ones[at])
            first = np.where(up, zeros + ones[first], first - ones[first])
        return at - first

    def _previous(self, at: np.ndarray) -> np.ndarray:
        """The suffix that starts one symbol earlier."""
        symbol, here = np.zeros_like(at), at
        for _, ones, zeros in self.levels:
            up = ones[here + 1] > ones[here]
            symbol = symbol * 2 + up
            here = np.where(up, zeros + ones[here], here - ones[here])
        return self.before[symbol] + self.rank(symbol, at)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases (rows of equal length) that occur, and where, once for each occurrence."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.position))
        for symbol in phrases.T[::-1]:
            symbol = symbol[alive]
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        phrase, at = np.repeat(alive, high - low), ragged(low, high - low)
        place, steps = self.position[at], np.zeros(len(at), np.int64)
        while (walking := np.flatnonzero(place < 0)).size:
            at[walking] = self._previous(at[walking])
            steps[walking] += 1
            place[walking] = self.position[at[walking]]
        return phrase, place + steps


class Phrases:
    """The distinct windows of a block of benchmark items, as rows of word numbers by length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = sorted({i for i, _ in items})
        number = {x: k for k, x in enumerate(self.ids)}
        raw, bounds = text_bytes(pa.array([t for _, t in items], pa.string()))
        found = words(raw, bounds, ALPHANUMERIC)
        self.vocabulary = np.unique(found.key)
        symbols = np.searchsorted(self.vocabulary, found.key) + 1
        rows: dict[tuple[int, ...], set[int]] = {}
        for k, (a, b) in enumerate(zip(*(np.searchsorted(found.row, np.arange(len(items)), side) for side in ("left", "right")))):
            for i in range(a, max(a + 1, b - window + 1) if b > a else a):
                rows.setdefault(tuple(symbols[i : min(i + window, b)].tolist()), set()).add(number[items[k][0]])
        self.by_length = {}
        for n in sorted({len(r) for r in rows}):
            own = [r for r in rows if len(r) == n]
            self.by_length[n] = np.array(own, np.int64), [sorted(rows[r]) for r in own]


def _shard(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    raw, bounds = text_bytes(batch.column("text"))
    found = words(raw, bounds, ALPHANUMERIC)
    n_docs = batch.num_rows
    spans: list[list] = [[] for _ in range(n_docs)]
    items: list[set] = [set() for _ in range(n_docs)]
    hits, opening = np.zeros(len(found.row), bool), np.searchsorted(found.row, np.arange(n_docs))
    if phrases.by_length and len(found.row):
        at = np.minimum(np.searchsorted(phrases.vocabulary, found.key), len(phrases.vocabulary) - 1)
        known = phrases.vocabulary[at] == found.key
        cut = np.flatnonzero(np.diff(found.row, prepend=-1) | np.diff(known, prepend=~known[0]))
        size = np.diff(np.append(cut, len(known)))
        keep = known[cut] & (size >= min(phrases.by_length))
        cut, size = cut[keep], size[keep]
    else:
        cut = np.zeros(0, np.int64)
    if len(cut):
        # Each run is followed by one separator; word -1 stands for it.
        word = ragged(cut, size + 1)
        word[np.cumsum(size + 1) - 1] = -1
        text = np.where(word >= 0, at[word] + 1, 0)
        index = FMIndex(text, len(phrases.vocabulary))
        for n, (rows, owners) in phrases.by_length.items():
            phrase, place = index.search(rows)
            first = word[place]
            hits[ragged(first, np.full(len(first), n))] = True
            for doc, p in np.unique(np.stack((found.row[first], phrase), 1), axis=0).tolist():
                items[doc].update(owners[p])
        edge = np.flatnonzero(hits)
        if len(edge):
            new = (np.diff(edge, prepend=-2) > 1) | (np.diff(found.row[edge], prepend=-1) != 0)
            for a, b in zip(edge[new], edge[np.append(np.flatnonzero(new)[1:] - 1, len(edge) - 1)]):
                doc = int(found.row[a])
                start = chars_before(raw, bounds[doc], found.start[a])
                end = start + chars_before(raw, found.start[a], found.end[b])
                spans[doc].append({"start": start, "end": end, "first": a - opening[doc], "last": b + 1 - opening[doc]})
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            batch.column("row"),
            pa.array(np.bincount(found.row, minlength=n_docs), pa.int64()),
            pa.array([[phrases.ids[i] for i in sorted(x)] for x in items], pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "end", "first", "last")]))),
        ],
        names=["doc_id", "row", "n_words", "items", "spans"],
    )


def _search(phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in portions(batch, "text", SHARD_BYTES):
                yield _shard(shard, phrases.value)

    return run


def benchmark_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = PHRASE_BYTES) -> DataFrame:
    """Where benchmark text occurs in documents.

    Words are runs of ASCII letters, digits and characters beyond ASCII, compared without the case
    of A-Z. Every ``window`` consecutive words of an item are searched for; a shorter item is
    searched for whole. Returns a row for each document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence), ``items`` (ids of the items found, sorted as strings) and ``spans``
    (merged code-point ranges to remove).

    A null text has no words, and rows that repeat an id are each searched. Items without an id are searched for under the empty id, repeated
    items count once, and an empty benchmark hits nothing. Other columns are ignored.

    The benchmark is the stated query set. It is searched for in blocks of bounded text, each
    broadcast and run against all documents.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.lit(0).cast("long").alias("row"))
    queries = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").where("text is not null")
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    if blocks > 1:
        # Several passes over the documents need written row numbers to bring their findings together.
        texts = write_table(texts.withColumn("row", F.monotonically_increasing_id()), output_path(spark, "decontaminate", "rows"))
    found = []
    for k in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct()
        phrases = spark.sparkContext.broadcast(Phrases([tuple(r) for r in block.collect()], window))
        found.append(texts.mapInArrow(_search(phrases), f"doc_id {dict(texts.dtypes)['doc_id']}, row bigint, n_words bigint, items array<string>, spans {SPANS}"))
    rows = found[0] if blocks == 1 else _merged(reduce(DataFrame.unionByName, found))
    return rows.drop("row").withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"]))


def _merged(found: DataFrame) -> DataFrame:
    """One row for each document out of one for each pass; spans that touch or overlap become one."""

    def add(spans, x):
        last = F.try_element_at(spans, F.lit(-1))
        joined = F.struct(
            last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"),
            last["first"].alias("first"), F.greatest(last["last"], x["last"]).alias("last"),
        )
        return F.when((F.size(spans) > 0) & (x["first"] <= last["last"]), F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(F.concat(spans, F.array(x)))

    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.aggregate(F.array_sort(F.flatten(F.collect_list("spans"))), F.array().cast(SPANS), add).alias("spans"),
    )


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus hold benchmark text, and how much of it."""
    found = benchmark_spans(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )
