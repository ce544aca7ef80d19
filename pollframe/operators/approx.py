"""Sketch-based estimates for profiling very large response tables.

Distinct answers use HyperLogLog++ (``approx_count_distinct``), quartiles the Greenwald-Khanna
summary of ``percentile_approx``; both merge partial sketches, so no task holds a question's
values. Top words use a Misra-Gries summary per partition, merged by summing: each partition keeps
at most ``capacity`` counters, so memory is bounded whatever the vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.functions import clean_text, parse_number
from pollframe.operators.answers import answer_cells, substantive_answers
from pollframe.operators.correlation import PAIR_KEYS, _full_matrix, joint_histogram, spearman_from_histogram
from pollframe.operators.opentext import first_text_question


def approx_distinct_answers(current: DataFrame, questions: list[str], rsd: float = 0.01) -> DataFrame:
    """Per question: exact count of clean values and an HLL++ estimate of distinct ones."""
    cells = answer_cells(current, questions).select("question_id", clean_text(F.col("raw")).alias("clean"))
    est = cells.groupBy("question_id").agg(
        F.count("clean").alias("n"), F.approx_count_distinct("clean", rsd).cast("double").alias("distinct_est")
    )
    ids = current.sparkSession.createDataFrame([(q,) for q in questions], "question_id string")
    return ids.join(est, "question_id", "left").select(
        "question_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("distinct_est", F.lit(0.0)).alias("distinct_est"),
    )


def approx_rating_quantiles(current: DataFrame, catalog, accuracy: int = 10000) -> DataFrame:
    """Per rating and numeric question: exact n and approximate quartiles (rank error 1/accuracy)."""
    questions = catalog.variables()
    cells = answer_cells(current, questions).select("question_id", parse_number(F.col("raw")).alias("num"))
    qs = cells.where(F.col("num").isNotNull()).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("num", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    ids = current.sparkSession.createDataFrame([(q,) for q in questions], "question_id string")
    return ids.join(qs, "question_id", "left").select(
        "question_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_spearman_matrix(current: DataFrame, catalog, bins: int = 2000, exact_below: int = 1000) -> DataFrame:
    """Spearman estimates from values coarsened to at most ``bins`` quantile bins per question.

    Questions with at most ``bins`` distinct numbers keep their values, so short scales are
    exact; a continuous question is replaced by its bin index (``Bucketizer``, a binary search
    per value), which only merges neighbouring ranks (rank error about n / bins). The joint
    histogram of a pair then has at most bins x bins cells whatever the number of respondents.
    Pairs with a binned question and fewer than ``exact_below`` complete rows are recomputed on
    the unbinned values; their pair counts come from the binned pass, so only those few rows are
    shuffled again.
    """
    from pyspark.ml.feature import Bucketizer

    spark = current.sparkSession
    variables = catalog.variables()
    if len(variables) < 2:
        return spark.createDataFrame([], "question_a string, question_b string, n bigint, rho_est double")
    probs = [i / bins for i in range(1, bins)]
    cells = answer_cells(current, variables).select("question_id", parse_number(F.col("raw")).alias("num"))
    profile = cells.where(F.col("num").isNotNull()).groupBy("question_id").agg(
        F.approx_count_distinct("num").alias("_d"), F.percentile_approx("num", probs, 10 * bins).alias("_b")
    ).collect()
    coarse = {r["question_id"]: sorted(set(r["_b"])) for r in profile if r["_d"] > bins}
    numbers = current.select(*[parse_number(F.col(q)).alias(q) for q in variables])
    if coarse:
        names = sorted(coarse)
        filled = numbers.select(
            *[F.coalesce(F.col(q), F.lit(float("nan"))).alias(q) if q in coarse else F.col(q) for q in variables]
        )
        splits = [[float("-inf")] + coarse[q] + [float("inf")] for q in names]
        binned = Bucketizer(
            splitsArray=splits, inputCols=names, outputCols=[f"_bin_{q}" for q in names], handleInvalid="keep"
        ).transform(filled)
        numbers = binned.select(
            *[
                F.when(~F.isnan(F.col(q)), F.col(f"_bin_{q}")).alias(q) if q in coarse else F.col(q)
                for q in variables
            ]
        )
    text = numbers.select(*[F.col(q).cast("string").alias(q) for q in variables])
    half = spearman_from_histogram(joint_histogram(text, variables)).withColumnRenamed("rho", "rho_est")
    if coarse:
        touched = F.col("question_a").isin(sorted(coarse)) | F.col("question_b").isin(sorted(coarse))
        small = [
            (r["question_a"], r["question_b"])
            for r in half.where(touched & (F.col("n") < exact_below)).select(*PAIR_KEYS).collect()
        ]
        if small:
            wanted = spark.createDataFrame(small, "question_a string, question_b string")
            exact_hist = joint_histogram(current, variables).join(F.broadcast(wanted), PAIR_KEYS, "left_semi")
            exact = spearman_from_histogram(exact_hist).withColumnRenamed("rho", "rho_est")
            half = half.join(F.broadcast(wanted), PAIR_KEYS, "left_anti").unionByName(exact)
    return _full_matrix(spark, variables, half, "rho_est")


def _misra_gries(capacity: int):
    def summarise(batches):
        counters: Counter = Counter()
        for pdf in batches:
            for word, n in Counter(pdf["word"]).items():
                counters[word] += n
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = Counter({w: c - cut for w, c in counters.items() if c > cut})
        yield pd.DataFrame({"word": list(counters.keys()), "n": list(counters.values())}, columns=["word", "n"])

    return summarise


def approx_top_words(
    current: DataFrame, catalog, config: SurveyConfig = DEFAULT_CONFIG, question=None, epsilon: float = 0.001
) -> DataFrame:
    """Estimated top words of an open question; every estimate is within epsilon * T of its count."""
    from pollframe.functions import word_tokens

    question = question or first_text_question(catalog)
    texts = substantive_answers(current, catalog, config, [question] if question else [])
    stop = sorted(set(config.stop_words))
    words = texts.select(F.explode(word_tokens(F.col("text"))).alias("word")).where(
        (F.length("word") >= config.word_min_length) & ~F.col("word").isin(stop)
    )
    capacity = int(math.ceil(1 / epsilon))
    summaries = words.mapInPandas(_misra_gries(capacity), "word string, n long")
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), "word").limit(config.top_words).select(
        "word", F.col("n_est").cast("long").alias("n_est")
    )
