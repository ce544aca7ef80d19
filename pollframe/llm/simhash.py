"""Near-duplicate documents by SimHash fingerprints, matched through a Golay code.

The Golay code spreads 4096 codewords over all words of 23 bits so evenly that a word has either one
codeword within 2 bits, or else six within 4. Two words that differ in at most 2 bits always share one
of these, so the codewords' numbers are keys that tolerate 2 errors.

Fingerprints of 64 bits link at 4 or fewer differing bits. They are cut into seven blocks of 9 bits
and a last bit. Four errors leave at least three blocks alone, and of any three, two lie together
in the first four blocks or in the last three. For each of these nine pairs of blocks, the pair is
taken as it is and the other 46 bits are two words of the code, one of which has at most 2 errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.llm.clusters import connected
from pollframe.llm.exact_dedup import filter_slot
from pollframe.operators.skew import join_groups
from pollframe.llm.tokens import portions, ragged
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

SHINGLE, RADIUS, SEED = 4, 4, 42
GENERATOR = 0b110001110101
BLOCK = 9
PAIRS = [*combinations(range(4), 2), *combinations(range(4, 7), 2)]
# Two pairs that have no block in common join most of every group, and leave little to the others.
ROUNDS = [[(0, 1)], [(2, 3)], [p for p in PAIRS if p not in ((0, 1), (2, 3))]]
# So many fingerprints get their keys, about a hundred each, in one task.
A_TASK = 20_000
# All ways to change up to half of RADIUS bits of a fingerprint.
HALFWAY = [0, *(1 << a for a in range(64)), *(1 << a | 1 << b for a, b in combinations(range(64), 2))]
_HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of a text: each bit is that of most of its four-word shingles, repeats included."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(SHINGLE, len(tokens))
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    votes = np.zeros(64, np.int64)
    for k in range(0, len(starts), _HASHED_AT_ONCE):
        part = slice(k, k + _HASHED_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts), bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch, "text"):
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "print"])


@cache
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome: how many codewords are near, and by which 23-bit errors; also the syndromes of the upper 12 bits."""
    single = [1]
    for _ in range(22):
        up = single[-1] << 1
        single.append(up ^ GENERATOR if up >> 11 else up)
    upper = np.zeros(4096, np.int64)
    for k in range(12):
        upper[1 << k : 2 << k] = upper[: 1 << k] ^ single[11 + k]
    count, errors = np.zeros(2048, np.int64), np.zeros((2048, 6), np.int64)
    for weight in range(5):
        for places in combinations(range(23), weight):
            s = 0
            for p in places:
                s ^= single[p]
            if not count[s] or errors[s, 0].item().bit_count() > 2:
                errors[s, count[s]] = sum(1 << p for p in places)
                count[s] += 1
    return count, errors, upper


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the codewords near each 23-bit word, and how many each word has."""
    count, errors, upper = _code()
    syndrome = upper[words >> 11] ^ words & 0x7FF
    n = count[syndrome]
    row = np.repeat(np.arange(len(words)), n)
    return (words[row] ^ errors[syndrome[row], ragged(np.zeros(len(n), np.int64), n)]) >> 11, n


def bucket_keys(prints: np.ndarray, pairs: list[tuple[int, int]] = PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, with their positions; any two within 4 bits share a key of some pair."""
    blocks = [(prints >> np.uint64(BLOCK * k)).astype(np.int64) & 0x1FF for k in range(7)]
    rows, keys = [], []
    for i, j in pairs:
        others = (prints >> np.uint64(63)).astype(np.int64)
        for k in range(7):
            if k not in (i, j):
                others = others << BLOCK | blocks[k]
        for half, word in enumerate((others & 0x7FFFFF, others >> 23)):
            near, n = near_codewords(word)
            row = np.repeat(np.arange(len(prints)), n)
            rows.append(row)
            keys.append((((PAIRS.index((i, j)) * 2 + half) << BLOCK | blocks[i][row]) << BLOCK | blocks[j][row]) << 12 | near)
    return np.concatenate(rows), np.concatenate(keys)


def _buckets(pairs: list[tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, key = bucket_keys(batch.column("print").to_numpy().view(np.uint64), pairs)
            yield pa.RecordBatch.from_arrays([pa.array(key), *(c.take(pa.array(row)) for c in batch.columns)], names=["bucket", *batch.schema.names])

    return run


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= RADIUS


def _halfway(prints: DataFrame) -> DataFrame:
    """Link fingerprints through those that lie halfway between them, without comparing any two."""
    changes = F.array(*[F.lit(m if m < 1 << 63 else m - (1 << 64)) for m in HALFWAY])
    middles = prints.select("print", F.explode(changes).alias("change")).select("print", F.col("print").bitwiseXOR(F.col("change")).alias("middle"))
    star = middles.groupBy("middle").agg(F.min("print").alias("a"), F.max("print").alias("last")).where("a < last").drop("last")
    return middles.join(star, "middle").where("a <> print").select("a", F.col("print").alias("b"))


def _stars(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("root").alias("a"), F.col("id").alias("b"))


def linked_fingerprints(prints: DataFrame, crowd: int = len(HALFWAY)) -> DataFrame:
    """Connect distinct long fingerprints ``print`` that differ in at most 4 bits: returns ``id`` and ``root`` for those with links.

    In each bucket, one member of the group that is largest so far leads. Members of other groups are
    first compared with it. Those that this leaves apart are strays, which are compared with the
    bucket's members of other groups. With more than ``crowd`` strays, that would grow with the square
    of the bucket; its members are then linked through the fingerprints halfway between them.
    """
    keep = lambda df, name: write_table(df, output_path(prints.sparkSession, "simhash", name))
    tasks = max(1, prints.count() // A_TASK)
    roots = None
    for pairs in ROUNDS:
        if roots is None:
            known = prints.select("print", F.col("print").alias("root"), F.lit(1).cast("long").alias("size"))
        else:
            sizes = keep(roots.groupBy("root").agg(F.count("*").alias("size")), "sizes")
            placed = keep(prints.join(roots.withColumnRenamed("id", "print"), "print", "left").withColumn("root", F.coalesce("root", "print")), "placed")
            known = join_groups(placed, sizes, "root").select("print", "root", F.coalesce("size", F.lit(1)).alias("size"))
        buckets = keep(known.repartition(tasks, "print"), "known").mapInArrow(_buckets(pairs), "bucket bigint, print bigint, root bigint, size bigint")
        lead = F.max(F.struct("size", "root", "print")).alias("lead")
        mixed = buckets.groupBy("bucket").agg(lead, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        mixed = keep(mixed.select("bucket", F.col("lead.print").alias("lead"), F.col("lead.root").alias("home")), "mixed")
        # Few buckets hold several groups. A Bloom filter of these spares the others another shuffle.
        slots = filter_slot(mixed, F.xxhash64("bucket")).groupBy("block").agg(F.bit_or("bits").alias("full"))
        likely = filter_slot(buckets, F.xxhash64("bucket")).join(F.broadcast(slots), "block").where(F.col("full").bitwiseAND(F.col("bits")) == F.col("bits"))
        likely = likely.select("bucket", "print", "root")
        others = keep(likely.alias("l").join(mixed.alias("m"), (F.col("l.bucket") == F.col("m.bucket")) & (F.col("root") != F.col("home"))).select("l.*", "lead", "home"), "others")
        # Groups are linked by their roots, so that many similar members make one link.
        links = others.where(_near("lead", "print")).select(F.col("home").alias("a"), F.col("root").alias("b")).distinct()
        roots = connected(links if roots is None else links.unionByName(_stars(roots)))
        root_of = lambda name: roots.select(F.col("id").alias(name), F.col("root").alias(f"{name}_root"))
        apart = others.join(root_of("print"), "print", "left").join(root_of("lead"), "lead", "left")
        apart = keep(apart.where(F.coalesce("print_root", "print") != F.coalesce("lead_root", "lead")).select("bucket", F.col("print").alias("a"), F.coalesce("print_root", "print").alias("a_root")), "apart")
        if apart.isEmpty():
            continue
        crowded = keep(apart.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("bucket"), "crowded")
        strays = apart.join(crowded, "bucket", "left_anti")
        members = likely.join(root_of("print"), "print", "left").select("bucket", F.col("print").alias("b"), F.coalesce("print_root", "print").alias("b_root"))
        across = strays.alias("s").join(members.alias("m"), (F.col("s.bucket") == F.col("m.bucket")) & (F.col("a_root") != F.col("b_root")) & _near("a", "b"))
        across = across.select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        across = keep(across.unionByName(_halfway(likely.join(crowded, "bucket", "left_semi").select("print").distinct())).distinct(), "across")
        if not across.isEmpty():
            roots = connected(across.unionByName(_stars(roots)))
    return roots


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Connect the documents whose SimHash fingerprints differ in at most 4 of 64 bits.

    Returns a row for each document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links lead to.

    Words lie between ASCII white space and ignore the case of A-Z. A text of one to three words is
    one shingle; texts without words, null ones too, have the fingerprint zero and link like others.
    Rows that repeat an id are fingerprinted each. A row without an id links, but names a component only
    by the ids of others, so it may have none. Other columns are ignored.
    """
    spark = documents.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "simhash", name))
    rows = keep(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_fingerprints, "doc_id bigint, print bigint"), "prints")
    prints = keep(rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")), "distinct")
    roots = linked_fingerprints(prints.select("print"))
    placed = keep(prints.join(roots.withColumnRenamed("id", "print"), "print", "left").withColumn("root", F.coalesce("root", "print")), "roots")
    components = placed.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    named = join_groups(placed.withColumnRenamed("size", "copies"), keep(components, "components"), "root")
    named = named.select("print", F.coalesce("component_id", "first").alias("component_id"), F.col("copies").alias("size"))
    return join_groups(rows, keep(named, "named"), "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document of the corpus, and the component it links to."""
    return fingerprint_groups(read_table(spark, folder, "documents"))
