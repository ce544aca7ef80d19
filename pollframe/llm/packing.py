"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only how many pieces there are of each length matters for the packing, and that is a small table
however large the corpus is. Minimum bin slack finds, for the longest piece left, the fullest
sequence that available lengths can make, by subset sums kept as bits of one integer. The same
combination is taken as often as its lengths last, and then all pieces are dealt out to the
planned places in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pollframe.llm.tokens import portions, ragged, text_bytes, words
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

SEQUENCE = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
ENCODED_AT_ONCE, REMEMBERED = 5000, 1_000_000
# Bytes of text whose words a task holds at a time.
PORTION = 1 << 20
CLOSING = np.zeros(256, bool)
CLOSING[list(b".,;:!?)")] = True
# Pieces of one length are numbered in lots of about this many, so that no task holds them all.
LOT = 1_000_000


class WordIds:
    """Token ids of single words, remembered within a task until there are too many."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.keys, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, distinct: list[str]) -> list[list[int]]:
        """Plain words need none of the tokenizer's normalising and splitting."""
        ids: list = [None] * len(distinct)
        other = []
        for k, word in enumerate(distinct):
            if word.isascii() and word.isalpha():
                ids[k] = [t.id for t in self.tokenizer.model.tokenize(word.lower())]
            else:
                other.append(k)
        for i in range(0, len(other), ENCODED_AT_ONCE):
            some = other[i : i + ENCODED_AT_ONCE]
            for k, coded in zip(some, self.tokenizer.encode_batch_fast([distinct[k] for k in some], add_special_tokens=False)):
                ids[k] = coded.ids
        return ids

    def places(self, keys: np.ndarray, spell: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each word begins and how many it has; ``spell`` gives the texts of new words."""
        if len(self.keys) + len(keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        coded = self._encode(spell(new))
        size = np.array([len(x) for x in coded], np.int64)
        self.start = np.insert(self.start, at[new], len(self.ids) + np.cumsum(size) - size)
        self.size, self.keys = np.insert(self.size, at[new], size), np.insert(self.keys, at[new], keys[new])
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(coded), np.uint32, int(size.sum()))))
        at = np.searchsorted(self.keys, keys)
        return self.start[at], self.size[at]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    """One for all tasks of a worker process, whose threads would hold on to the caches of each further one."""
    return Tokenizer.from_file(path)


def token_ids(texts: pa.Array, known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, each text followed by the end id, and where each text begins.

    The tokenizer drops white space and never joins what it separates, nor a letter or digit with a
    closing mark after it, so only distinct words between these need encoding. Marks in a row stay
    together, as they can be one token.
    """
    raw, bounds = text_bytes(texts)
    found = words(raw, bounds, closing=CLOSING)
    distinct, first, word = np.unique(found.key, return_index=True, return_inverse=True)
    start, size = known.places(distinct, lambda new: [raw[a:b].tobytes().decode() for a, b in zip(found.start[first[new]].tolist(), found.end[first[new]].tolist())])
    # One more word, the end of a document, goes after the last word of each text.
    end = len(size)
    ids, start, size = np.append(known.ids, np.uint32(END_OF_DOCUMENT)), np.append(start, len(known.ids)), np.append(size, 1)
    word = np.insert(word, np.searchsorted(found.row, np.arange(len(texts)), "right"), end)
    total = np.cumsum(size[word])
    return ids[ragged(start[word], size[word])], np.concatenate(([0], total[word == end]))


def _pieces(name: str, length: int):
    """Cut documents into pieces, with the tokenizer file of this name that Spark has sent to the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(_tokenizer(SparkFiles.get(name)))
        for batch in batches:
            for part in portions(batch, "text", PORTION):
                ids, bounds = token_ids(part.column("text"), known)
                count = -(-np.diff(bounds) // length)
                doc = np.repeat(np.arange(part.num_rows), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * length
                size = np.minimum(np.diff(bounds)[doc] - start, length)
                data, begin = memoryview(ids.astype("<u4")).cast("B"), (bounds[doc] + start) * 4
                sums = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + size * 4).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pc.take(part.column("doc_id"), pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def plan_sequences(counts: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, list[int]]]:
    """Minimum bin slack over piece lengths: combinations of lengths and how many sequences use each."""
    left = {k: n for k, n in sorted(counts.items(), reverse=True) if n}
    plan = []
    while left:
        longest = next(iter(left))
        room, sums, steps = length - longest, [1], []
        inside = (1 << room + 1) - 1
        for size, n in left.items():
            n, take = min(n - (size == longest), room // size), 1
            while n > 0 and not sums[-1] >> room & 1:
                take = min(take, n)
                steps.append((size, take))
                sums.append((sums[-1] | sums[-1] << size * take) & inside)
                n, take = n - take, take * 2
        filled, chosen = sums[-1].bit_length() - 1, {longest: 1}
        for (size, take), before in zip(reversed(steps), reversed(sums[:-1])):
            if not before >> filled & 1:
                chosen[size] = chosen.get(size, 0) + take
                filled -= size * take
        times = min(left[size] // n for size, n in chosen.items())
        plan.append((times, [size for size, n in chosen.items() for _ in range(n)]))
        for size, n in chosen.items():
            left[size] -= times * n
            if not left[size]:
                del left[size]
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first number, sequence, offset), sorted: pieces of a length take places in the order of their numbers."""
    rows, numbered, sequence = [], {}, 0
    for times, sizes in plan:
        offset = 0
        for size in sizes:
            rows.append((size, numbered.get(size, 0), sequence, offset))
            numbered[size] = numbered.get(size, 0) + times
            offset += size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE) -> DataFrame:
    """Tokenise whole documents and place them in sequences of at most ``length`` tokens.

    Every document ends with one end id. Only longer documents are cut, into pieces of ``length``
    tokens with a shorter last one. Returns a row for each piece: ``doc_id``, ``piece``, ``start``
    (tokens of its document before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``, its place there. Sequences have no gaps.

    A null or empty text is a document of the end id alone. Repeated rows are packed as often as
    they occur. Other columns are ignored. The tokenizer file is read by the session's driver and
    sent to the tasks.
    """
    spark = documents.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "packing", name))
    spark.sparkContext.addFile(tokenizer_path)
    kind = dict(documents.dtypes)["doc_id"]
    pieces = keep(
        documents.select("doc_id", "text").mapInArrow(_pieces(os.path.basename(tokenizer_path), length), f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"), "pieces"
    )
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, length)))
    lots = 1 + max(counts.values(), default=0) // LOT
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    ahead = dealt.groupBy("length", "lot").agg(F.count("*").alias("n")).select("length", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("length", "lot").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("within", within).join(ahead, ["length", "lot"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("within") + F.col("ahead")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        key = np.rec.fromarrays(table[:, :2].T, names="length,number")
        for batch in batches:
            own = np.rec.fromarrays([np.asarray(batch.column(c)) for c in ("length", "number")], names="length,number")
            at = np.searchsorted(key, own, "right") - 1
            sequence = table[at, 2] + own.number - table[at, 1]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(table[at, 3])], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of the corpus lies in the training sequences."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
