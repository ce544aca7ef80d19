"""How text filters interact: what each one removes, alone and after others, in every order.

Filters that have been applied form a set, and sets ordered by inclusion a lattice: an order of
filters is a path from the empty set to the full one. What a step removes depends only on the set
before it and on the filter, so the edges of the lattice hold all results. The orders that reach an
edge and those that leave it, counted forwards and backwards, say how many orders take it.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.operators.skew import join_groups
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

FEW_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT, MARKS = 200, 50, 2, r"[#$%&*|]"
# Short texts, repeated words, capitals, marks, and copies of an earlier text.
FILTERS = "ABCDE"


def path_counts(filters: int) -> list[list[int]]:
    """For each set of filters (as bits) and each next filter, how many orders pass that edge of the lattice."""
    full = (1 << filters) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return [[0 if state >> f & 1 else reach[state] * leave[state | 1 << f] for f in range(filters)] for state in range(full + 1)]


def _steps(spark: SparkSession, filters: str) -> DataFrame:
    """The edge of every step of every order; there are as many orders as the factorial of the filters."""
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, start=1):
            rows.append((before, f, "".join(filters[k] for k in order), step))
            before |= 1 << f
    names = ["before", "filter", "filter_order", "step"]
    return spark.createDataFrame(pa.table([pa.array(c, pa.string() if n == "filter_order" else pa.int32()) for n, c in zip(names, zip(*rows))], names=names))


def filter_interactions(failures: DataFrame, filters: str) -> DataFrame:
    """Follow counted documents through all orders of up to eight filters, each named by one letter.

    ``failures`` has rows ``part``, ``fails`` (an int whose bit k is set if filter k rejects), and the
    counts ``n``, ``good`` and ``toxic``. Returns a row for each part, order and step, with the counts
    after and at the step. No rows give no rows.
    """
    n = len(filters)
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    before, fails = F.col("before"), F.col("fails")
    hit, gone = fails.bitwiseAND(bit) != 0, fails.bitwiseAND(before) != 0
    count = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0))
    paths = F.array(*[F.lit(p) for state in path_counts(n) for p in state])
    edges = (
        failures.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))))
        .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        .where(before.bitwiseAND(bit) == 0)
        .groupBy("part", "before", "filter")
        .agg(
            count(~hit & ~gone).alias("kept"), count(hit & ~gone).alias("removed"), count(hit & gone).alias("redundant"),
            count(fails == bit).alias("unique_fails"), count(hit & ~gone, "good").alias("good_lost"), count(hit & ~gone, "toxic").alias("toxic_lost"),
        )
    )
    edges = write_table(edges, output_path(failures.sparkSession, "filter_audit", "edges"), 1)
    taken = F.col("removed") * F.element_at(paths, before * n + F.col("filter") + 1)
    shares = edges.groupBy("part", "filter").agg(F.sum(taken).alias("shapley"))
    return edges.join(F.broadcast(_steps(failures.sparkSession, filters)), ["before", "filter"]).join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def _own_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    tests = [
        F.size(words) < FEW_WORDS,
        100 * F.size(F.array_distinct(words)) < DISTINCT_PERCENT * F.size(words),
        100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > CAPITAL_PERCENT * F.length(text),
        text.rlike(MARKS),
    ]
    return sum((F.when(test, 1 << k).otherwise(0) for k, test in enumerate(tests)), F.lit(0))


def text_filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five text filters over whole texts, by source.

    The filters: A fewer than 200 words; B distinct words under half of all; C over 2 % capitals
    A-Z; D any of the marks ``#$%&*|``; E the same text as a document with a smaller id. Returns
    what :func:`filter_interactions` does, with ``part`` as the source.

    A null text is empty, and a null source an empty string. Rows that repeat an id and text aren't
    copies of each other. A row without an id is a copy if any row with an id has its text. A
    document is good or toxic if any of its label rows says so. Other columns are ignored.
    """
    spark = documents.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "filter_audit", name))
    text = F.coalesce("text", F.lit(""))
    verdicts = keep(
        documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _own_failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")),
        "verdicts",
    )
    groups = verdicts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.col("doc_id").isNull() & F.col("first").isNotNull())
    copies = F.when(copy, 1 << FILTERS.index("E")).otherwise(0)
    judged = join_groups(verdicts, keep(groups, "copies"), "digest").select("doc_id", "part", (F.col("fails") + copies).alias("fails"))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    counts = judged.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    return filter_interactions(keep(counts, "failures"), FILTERS)


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter takes from each source of the corpus, in every order of the filters."""
    return text_filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
