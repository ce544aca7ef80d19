"""From raw documents to packed training sequences, in stages that each write their result.

Every stage gets what the one before kept. All but the last return documents, with all their
columns; the last returns the place of every piece of a document in the training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.llm.decontaminate import benchmark_spans, is_contaminated
from pollframe.llm.exact_dedup import exact_duplicates, filter_slot
from pollframe.llm.near_dedup import near_duplicates
from pollframe.llm.packing import TOKENIZER_FILE, pack
from pollframe.llm.quality_model import quality_scores
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table


# Keys of rows that repeat an id lie above all ids, and those of rows without one above these.
REPEATED, WITHOUT_ID = 1 << 62, 3 << 61


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose verdict isn't to go; only rows that probably go are shuffled with their texts.

    ``judge`` gets a ``doc_id`` that is unique: a row that has no id, or repeats one, is judged by a
    number of its own.
    """
    keep = lambda df, name: write_table(df, output_path(docs.sparkSession, "corpus", name))
    repeated = keep(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("id")), "repeated")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("key"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id"))
    above = F.when(F.col("key").isNull(), WITHOUT_ID).otherwise(REPEATED)
    numbered = keep(rows.join(repeated, same, "left_semi").select("doc", (F.monotonically_increasing_id() + above).alias("key")), "numbered")
    keyed = rows.join(repeated, same, "left_anti").unionByName(numbered)
    gone = keep(judge(keyed.select(F.col("key").alias("doc_id"), "doc.text")).where("goes").select(F.col("doc_id").alias("key")).distinct(), "gone")
    # By a Bloom filter, most rows that stay do so where they lie.
    slots = filter_slot(gone, F.xxhash64("key")).groupBy("block").agg(F.bit_or("bits").alias("full"))
    met = filter_slot(keyed, F.xxhash64("key")).join(F.broadcast(slots), "block", "left")
    likely = F.coalesce(F.col("full").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    return met.where(~likely).select("doc.*").unionByName(met.where(likely).join(gone, "key", "left_anti").select("doc.*"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels")
    return _without(docs, lambda texts: quality_scores(texts, labels).select("doc_id", (F.col("predicted") == 0).alias("goes")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return _without(docs, lambda texts: exact_duplicates(texts).select("doc_id", (~F.col("kept")).alias("goes")))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, lambda texts: near_duplicates(texts).select("doc_id", (~F.col("kept")).alias("goes")))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to a twentieth or more."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda texts: benchmark_spans(texts, benchmark).select("doc_id", is_contaminated().alias("goes")))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", different_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing the result of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path(spark, "corpus", name.replace(" ", "_")))
    return docs
