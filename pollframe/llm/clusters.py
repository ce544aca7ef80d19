"""Groups of similar items from candidate buckets, without comparing all pairs of a bucket.

Items that share a bucket may be similar. Each item is first compared with the lead of its bucket,
the item that shares most buckets with others, which joins most real groups at once. If this leaves
a bucket of a few items apart, these are compared with each other. Items of larger ones then meet
only where they share one of their rarest members: two similar sets must, as neither has room for
that many members of its own. There, too, each item is first compared with one of the largest group.
No similar pair of a bucket is missed, many copies of one text cost about one comparison each, and
a passage in many texts doesn't make them meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollframe.llm.exact_dedup import filter_slot
from pollframe.llm.tokens import mix, portions, ragged, text_bytes
from pollframe.plans.storage import output_path, write_table

# How common a member is, is counted in this many slots, so that the counts fit a broadcast of 2 MB.
SLOTS = 1 << 18
# Longs that hold for each of 64 slots whether an odd number of members lies there.
PARITY = [f"odd{k}" for k in range(4)]
# Buckets of up to so many items besides their lead are compared pair by pair.
FEW = 16
# Bits of a member that are kept, which leaves room for the number of its set.
MEMBER_BITS = np.uint64(50)
PORTION = 1 << 18
# Buckets keep their lower 48 bits, to be stored with 16 bits of an item.
ITEM_BITS = np.uint64(16)
# The values of buckets are dealt to this many ranges to find those that occur again.
RANGES = 1024
RAREST = "id bigint, root bigint, key bigint, place int, size int, " + ", ".join(f"{p} bigint" for p in PARITY)


def _keep(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, output_path(df.sparkSession, "clusters", name))


def connected(links: DataFrame) -> DataFrame:
    """Union-find over links ``a``, ``b`` of long ids: returns ``id`` and ``root``, the smallest id of its component.

    Every round, an id takes the smallest root among its neighbours' and then its root's own root,
    so a chain halves in length each time. Rounds end when the sum of all roots stays the same.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("near")).unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("near")))
    both = _keep(both.where("id <> near").distinct(), "links")
    roots = _keep(both.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("root")), "roots")
    total = None
    while (now := roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        heard = both.join(roots.withColumnRenamed("id", "near"), "near").select("id", "root").unionByName(roots)
        hooked = _keep(heard.groupBy("id").agg(F.min("root").alias("root")), "hooked")
        above = hooked.select(F.col("id").alias("root"), F.col("root").alias("top"))
        roots = _keep(hooked.join(above, "root").select("id", F.least("root", "top").alias("root")), "roots")
    return roots


# From stored sets: the number of the set and the value of every member, in any order.
Read = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def stored_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, bounds = text_bytes(sets)
    return np.repeat(np.arange(len(sets)), np.diff(bounds) // 8), raw.view(np.uint64)


def _members(sets: pa.Array, read: Read) -> tuple[np.ndarray, np.ndarray]:
    """The distinct members of all sets, sorted within each, and the sizes. Members keep their upper 50 bits."""
    keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first in range(0, len(sets), 1 << 13):
        part = sets[first : first + (1 << 13)]
        row, key = read(part)
        tagged = np.sort(row.astype(np.uint64) << MEMBER_BITS | key >> np.uint64(64 - int(MEMBER_BITS)))
        tagged = tagged[np.diff(tagged, prepend=~tagged[:1]) != 0]
        keys.append(tagged & ((np.uint64(1) << MEMBER_BITS) - np.uint64(1)))
        sizes.append(np.bincount((tagged >> MEMBER_BITS).astype(np.int64), minlength=len(part)))
    return np.concatenate(keys), np.concatenate(sizes)


def _alike(keys: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """Which pairs of sets, given by their numbers, have at least ``share`` of their union in common."""
    start = np.cumsum(size) - size
    good = np.minimum(size[a], size[b]) >= share * np.maximum(size[a], size[b])
    left = np.flatnonzero(good)
    for first in range(0, len(left), 1 << 10):
        pairs = left[first : first + (1 << 10)]
        tag = np.arange(len(pairs), dtype=np.uint64) << MEMBER_BITS
        both = np.concatenate([keys[ragged(start[x], size[x])] | np.repeat(tag, size[x]) for x in (a[pairs], b[pairs])])
        both.sort(kind="stable")
        common = np.bincount((both[1:][both[1:] == both[:-1]] >> MEMBER_BITS).astype(np.int64), minlength=len(pairs))
        good[pairs] = common >= share * (size[a[pairs]] + size[b[pairs]] - common) - 1e-9
    return good


def _similar(share: float, read: Read) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose sets have at least ``share`` of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "set_a", PORTION):
                keys, size = _members(pa.concat_arrays([part.column("set_a"), part.column("set_b")]), read)
                row = np.arange(part.num_rows)
                yield part.select(["a", "b"]).filter(pa.array(_alike(keys, size, row, row + part.num_rows, share)))

    return run


def _similar_neighbours(share: float, read: Read) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The similar pairs of different groups among rows of the same bucket; rows come sorted by bucket."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        bucket, ids, root = (np.asarray(rows.column(c)) for c in ("bucket", "id", "root"))
        before = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        a, b = np.repeat(np.arange(len(bucket)), before), ragged(np.searchsorted(bucket, bucket), before)
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        good = _alike(*_members(rows.column("set").combine_chunks(), read), a, b, share)
        return pa.RecordBatch.from_arrays([pa.array(ids[a[good]]), pa.array(ids[b[good]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in portions(batch, "set", PORTION):
                rows = pa.Table.from_batches([part]) if held is None else pa.concat_tables([held, pa.Table.from_batches([part])])
                bucket = np.asarray(rows.column("bucket"))
                # The last bucket may go on in the next rows.
                full = int(np.searchsorted(bucket, bucket[-1]))
                yield pairs(rows[:full])
                held = rows[full:]
        if held is not None:
            yield pairs(held)

    return run


def _slot_counts(read: Read) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in portions(batch, "set", PORTION):
                np.add.at(counts, (_members(part.column("set"), read)[0] % np.uint64(SLOTS)).astype(np.int64), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    return run


def _rarest(counts, share: float, read: Read) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rarest members of each set, as many as it takes for any two similar sets to have one of them in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "set", PORTION):
                keys, size = _members(part.column("set"), read)
                row = np.repeat(np.arange(len(size)), size)
                slots = 64 * len(PARITY)
                odd = np.bincount(row * slots + (mix(keys, 9) % np.uint64(slots)).astype(np.int64), minlength=len(size) * slots) & 1
                odd = np.packbits(odd.reshape(-1, slots).astype(bool), axis=1).view(np.int64)
                order = np.lexsort((keys, counts.value[keys % np.uint64(SLOTS)], row))
                place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                rare = place < (size - np.ceil(share * size - 1e-9) + 1)[row]
                row, place, keys = row[rare], place[rare], mix(keys[order[rare]])
                columns = [
                    part.column("id").take(pa.array(row)), part.column("root").take(pa.array(row)), pa.array(keys.view(np.int64)),
                    pa.array(place.astype(np.int32)), pa.array(size[row].astype(np.int32)), *(pa.array(x[row]) for x in odd.T),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "root", "key", "place", "size", *PARITY])

    return run


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets packed into a row for each range of their values, with 16 bits that tell their items apart."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.unique(np.concatenate(held))
        bucket = found >> ITEM_BITS
        # Two items of a bucket are enough.
        found = found[np.concatenate(([True] * min(2, len(found)), bucket[2:] != bucket[:-2]))]
        ends = np.searchsorted(found, np.arange(1, RANGES, dtype=np.uint64) * np.uint64(2**64 // RANGES))
        content = [x.tobytes() for x in np.split(found, ends)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(RANGES, dtype=np.int32)), pa.array(content, pa.binary())], names=["range", "buckets"])

    held, n = [], 0
    for batch in batches:
        bucket, item = (np.asarray(batch.column(c)).view(np.uint64) for c in ("bucket", "id"))
        # The bits of an item differ by bucket, so two that look alike in one don't in the others they share.
        held.append(bucket << ITEM_BITS | mix(mix(item) + bucket) >> np.uint64(48))
        n += batch.num_rows
        if n >= 1 << 22:
            yield packed(held)
            held, n = [], 0
    if n:
        yield packed(held)


def _met_again(rows: pa.Table) -> pa.Table:
    """The buckets that hold different items."""
    found = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("buckets")])) >> ITEM_BITS
    return pa.table({"bucket": np.unique(found[1:][found[1:] == found[:-1]]).view(np.int64)})


def _apart(a: str, b: str) -> Column:
    """At least how many members two sets don't share."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY])


def _may_match(a: str, b: str, share: float) -> Column:
    """Whether two sets can be similar that have no member in common before the places given."""
    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    most = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return (most >= total * (share / (1 + share)) - 1e-6) & (_apart(a, b) <= total * ((1 - share) / (1 + share)) + 1e-6)


def _several(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The rows whose key is shared by several groups; a Bloom filter spares most others a shuffle."""
    shared = _keep(rows.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select(key), f"{name}_keys")
    return _keep(likely_in(rows, shared, key).join(shared, key, "left_semi"), name)


def likely_in(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The rows whose well-mixed long ``key`` is in ``chosen``, and a few others."""
    slots = filter_slot(chosen, F.col(key)).groupBy("block").agg(F.bit_or("bits").alias("full"))
    met = filter_slot(rows, F.col(key)).join(F.broadcast(slots), "block").where(F.col("full").bitwiseAND(F.col("bits")) == F.col("bits"))
    return met.select(*rows.columns)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("set").alias(f"set_{side}")), side)
    return pairs.select("a", "b", "set_a", "set_b")


def similar_groups(buckets: DataFrame, sets_of: Callable[[DataFrame], DataFrame], share: float, read: Read = stored_sets) -> DataFrame:
    """Join items whose sets have a Jaccard similarity of at least ``share``, among those that share a bucket.

    ``buckets`` has rows ``bucket``, ``id`` (longs); ``sets_of`` gets the ids to compare and returns
    ``id`` and ``set``, a binary from which ``read`` makes well-mixed 64-bit members. Returns ``id`` and ``root`` for
    the items that are similar to another; the root is the smallest id of the group.
    """
    # Most buckets hold one item. Whether one occurs again is found from packed values, without whole items.
    buckets = buckets.select(F.col("bucket").bitwiseAND(F.lit((1 << 48) - 1)).alias("bucket"), "id")
    again = buckets.mapInArrow(_dealt, "range int, buckets binary").groupBy("range").applyInArrow(_met_again, "bucket bigint")
    again = _keep(again, "again")
    met = _keep(likely_in(buckets, again, "bucket").join(again, "bucket", "left_semi").distinct(), "met")
    sizes = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = _keep(met.join(sizes, "bucket"), "shared")
    met = shared.join(shared.groupBy("id").agg(F.sum("n").alias("met")), "id")
    leads = _keep(met.groupBy("bucket").agg((-F.max(F.struct("met", (-F.col("id")).alias("low")))["low"]).alias("lead")), "leads")
    members = _keep(shared.drop("n").join(leads, "bucket"), "members")
    sets = _keep(sets_of(members.select("id").distinct()), "sets")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        return _keep(_with_sets(pairs, sets).mapInArrow(_similar(share, read), "a bigint, b bigint"), name)

    links = verified(members.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct(), "near_lead")
    roots = connected(links)
    rest = members.where("id <> lead").join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    apart = _keep(rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high"), "apart")
    few = rest.join(apart.where(F.col("n") <= FEW).select("bucket"), "bucket").join(sets, "id").select("bucket", "id", "root", "set")
    more = _keep(few.repartition("bucket").sortWithinPartitions(F.col("bucket")).mapInArrow(_similar_neighbours(share, read), "a bigint, b bigint"), "near_few")
    if not more.isEmpty():
        roots = connected(_stars(roots).unionByName(more))
    left = members.where("id <> lead").join(apart.where(F.col("n") > FEW).select("bucket"), "bucket").select("id").distinct()
    left = _keep(left.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).join(sets, "id"), "open")
    counts = np.zeros(SLOTS, np.int64)
    found = left.mapInArrow(_slot_counts(read), "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    rarest = _keep(left.mapInArrow(_rarest(left.sparkSession.sparkContext.broadcast(counts), share, read), RAREST), "rarest")

    meet = _several(rarest, "key", "meet")
    # A member of one group stands for it at each key, another one at each, and the likeliest of them is compared.
    stand = meet.groupBy("key").agg(F.min(F.struct("root", F.xxhash64("id", "key").alias("draw"), "id", "place", "size", *PARITY)).alias("a"))
    likeliest = (
        meet.alias("b").join(stand, "key").where((F.col("b.root") != F.col("a.root")) & _may_match("a", "b", share))
        .groupBy(F.col("b.id").alias("b"), F.col("a.root").alias("group")).agg(F.min(F.struct(_apart("a", "b").alias("apart"), F.col("a.id").alias("a"))).alias("best"))
    )
    more = verified(likeliest.select("best.a", "b"), "near_group")
    if not more.isEmpty():
        roots = connected(_stars(roots).unionByName(more))
        placed = meet.drop("root").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        meet = _several(_keep(placed, "placed"), "key", "still_met")
    pairs = meet.alias("a").join(meet.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.root") < F.col("b.root")) & _may_match("a", "b", share))
    more = verified(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), "across")
    return roots if more.isEmpty() else connected(_stars(roots).unionByName(more))


def _stars(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("root").alias("a"), F.col("id").alias("b"))
