"""Exact duplicates of texts, with a Bloom filter in front of the shuffle.

Every text is read once, for its digest. The first pass over the digests builds a filter of the
hashes that may occur more than once, for which it shuffles a short hash of each distinct text;
in the second pass only the digests that it lets through are shuffled to be grouped, and all
others are known to be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

# The filter has at most so many blocks of 64 bits, which bounds what is broadcast to a row of two
# longs for each. More digests than it has room for let more unique rows through, never fewer copies.
FILTER_BLOCKS = 1 << 20


def text_digest(text) -> Column:
    """SHA-256 of a text whose runs of ASCII white space count as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def filter_slot(df: DataFrame, value: Column, blocks: int = FILTER_BLOCKS, prefix: str = "") -> DataFrame:
    """Add the place of a well-mixed long in a Bloom filter: a ``block``, and three of its ``bits``; ``prefix`` begins their names."""
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(value, shift).bitwiseAND(F.lit(63)).cast("int"))
    return df.withColumns({f"{prefix}block": F.pmod(value, F.lit(blocks)), f"{prefix}bits": bit(40).bitwiseOR(bit(46)).bitwiseOR(bit(52))})


def _repeat_filter(hashed: DataFrame) -> DataFrame:
    """Blocks of a Bloom filter that holds the hashes met more than once."""
    met = hashed.groupBy("block", "bits").agg(F.count("*").alias("n")).where("n > 1")
    return met.groupBy("block").agg(F.bit_or("bits").alias("repeated"))


def exact_duplicates(documents: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Group the documents whose texts are equal but for white space.

    Returns a row for each document: ``doc_id``, ``keep_id`` (the smallest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null and empty texts are equal. Rows that repeat an id share its verdict and count in the
    size. A row without an id stays only if all rows of its group lack one. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    digests = write_table(documents.select("doc_id", text_digest(F.col("text")).alias("digest")), output_path(spark, "exact_dedup", "digests"))
    hashed = filter_slot(digests, F.xxhash64("digest"), blocks)
    tested = hashed.join(F.broadcast(_repeat_filter(hashed)), "block", "left").withColumn(
        "maybe", F.coalesce(F.col("repeated").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    )
    maybe, unique = tested.where("maybe").select("doc_id", "digest"), tested.where("not maybe")
    # Written, so that both sides of the join are plain shuffles and a huge group can be split over tasks.
    groups = write_table(
        maybe.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        output_path(spark, "exact_dedup", "groups"),
    )
    rows = maybe.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest").unionByName(
        unique.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    )
    return rows.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus repeat the text of another, and which copy to keep."""
    return exact_duplicates(read_table(spark, folder, "documents"))
