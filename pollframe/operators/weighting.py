"""Weights that give the respondents who pass the quality checks the profile of the whole sample.

The profile is the shares of each value of each single-choice segment question. A respondent's weight
is a product of one factor for each of their values, and the factors are the minimum of a convex
function: the sum of all weights less what the targets take. Newton's method finds it from sums over
respondents counted by profile, of which each step takes one Spark job; only a number for each value,
and for each pair of values, comes to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollframe.config import CHOICE_TYPES, DEFAULT_CONFIG, NUMERIC_TYPES, SurveyConfig
from pollframe.functions import clean_text, parse_number, split_options
from pollframe.functions.rounding import percent
from pollframe.operators.quality import quality_flags
from pollframe.plans.storage import output_path, write_table

STEPS, CLOSE = 60, 1e-10


class NoSuchWeights(ValueError):
    """The kept respondents can't be weighted to the profile of all."""


def _sums(profiles: DataFrame, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each value, and of each pair of values, for log factors of the values."""
    factor = F.array(*[F.lit(float(x)) for x in logs])
    log = F.aggregate("values", F.lit(0.0), lambda total, v: total + F.element_at(factor, v + 1))
    pairs = F.flatten(F.transform("values", lambda a: F.transform("values", lambda b: F.struct(a.alias("a"), b.alias("b")))))
    rows = profiles.select((F.col("n") * F.exp(log)).alias("w"), F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.sum("w").alias("w"))
    both = np.zeros((len(logs), len(logs)))
    for a, b, w in rows.collect():
        both[a, b] = w
    return both.diagonal(), both


def value_factors(profiles: DataFrame, targets: np.ndarray, questions: int) -> np.ndarray:
    """Log factors of the values that bring each value's weight to its target.

    ``profiles`` has ``values``, the numbers of a respondent's values, and ``n``, how many respondents
    have them. Raises :class:`NoSuchWeights` if no positive weights meet the targets.
    """
    logs = np.zeros(len(targets))
    weight, both = _sums(profiles, logs)
    for _ in range(STEPS):
        # All factors of a question can be scaled against another's, so the equations have many solutions.
        step = np.linalg.lstsq(both, targets - weight, rcond=1e-13)[0]
        if (np.abs(weight - targets) <= CLOSE * targets).all():
            if np.abs(step).max() < 1e-3:
                return logs
            break  # Only zero weights would meet the targets, and the factors still run towards them.
        # Every respondent has one value of each question, so this is the function to minimise.
        height = weight.sum() / questions - logs @ targets
        slope, size = (weight - targets) @ step, 1.0
        while size > 1e-6:
            new = logs + size * step
            if np.abs(new).max() < 300:
                weight, both = _sums(profiles, new)
                if weight.sum() / questions - new @ targets <= height + 1e-4 * size * slope + 1e-12 * abs(height):
                    break
            size /= 4
        else:
            break
        logs = new
    raise NoSuchWeights("no positive weights give the kept respondents the profile of all")


def _value(question: str) -> Column:
    """A profile value; an empty text, which no cleaned answer is, stands for NULL."""
    return F.coalesce(clean_text(F.col(question)), F.lit(""))


def weighted_respondents(current: DataFrame, catalog, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """(response_id, weight) of the respondents that are neither duplicates, nor sparse, nor straightliners.

    Weights average 1 and bring the weighted share of every value of every included single-choice segment
    question to its share among all respondents. Values that no kept respondent has are left out, and the
    other targets of their question scaled up. Without such questions all weights are 1.
    """
    spark = current.sparkSession
    questions = [q for q in catalog.segments() if catalog.type_of(q) == "single_choice"]
    flags = quality_flags(current, catalog, config, keep=tuple(questions))
    good = ~F.col("is_duplicate") & ~F.col("is_sparse") & ~F.col("is_straightliner")
    rows = write_table(flags.select("response_id", good.alias("kept"), *[_value(q).alias(q) for q in questions]), output_path(spark, "weights", "profiles"))
    kept = rows.where("kept")
    if not questions:
        return kept.select("response_id", F.lit(1.0).alias("weight"))
    shares = rows.select("kept", *questions).unpivot("kept", questions, "question", "value").groupBy("question", "value").agg(
        F.count("*").alias("n"), F.count_if("kept").alias("n_kept")
    )
    values = [r for r in shares.orderBy("question", "value").collect() if r.n_kept]
    if not values:
        return kept.select("response_id", F.lit(1.0).alias("weight"))
    number = {(r.question, r.value): k for k, r in enumerate(values)}
    known = {q: sum(r.n for r in values if r.question == q) for q in questions}
    total = sum(r.n_kept for r in values if r.question == questions[0])
    targets = np.array([r.n / known[r.question] * total for r in values])

    def lookup(question: str, of) -> Column:
        mine = [(v, k) for (q, v), k in number.items() if q == question]
        return F.element_at(F.create_map(*[F.lit(x) for v, k in mine for x in (v, of(k))]), F.col(question))

    profiles = kept.groupBy(*questions).agg(F.count("*").alias("n"))
    profiles = write_table(profiles.select(F.array(*[lookup(q, int) for q in questions]).alias("values"), "n"), output_path(spark, "weights", "counts"))
    logs = value_factors(profiles, targets, len(questions))
    log = sum((lookup(q, lambda k: float(logs[k])) for q in questions), F.lit(0.0))
    return kept.select("response_id", F.exp(log).alias("weight"))


def weighted_topline(current: DataFrame, weights: DataFrame, catalog) -> DataFrame:
    """Means of numeric questions and shares of choice options, plain and weighted, unrounded.

    Only respondents with a weight count. A numeric question has one row, without an option.
    """
    numeric, choice = catalog.variables(), catalog.included(list(CHOICE_TYPES))
    ids = numeric + choice
    if not ids:
        return current.sparkSession.createDataFrame([], "question_id string, option string, n bigint, plain double, weighted double")
    kinds = F.create_map(*[F.lit(x) for q in ids for x in (q, catalog.type_of(q))])
    cells = current.select("response_id", *ids).join(weights, "response_id").unpivot("weight", ids, "question_id", "raw").where("raw is not null")
    counts = cells.groupBy("question_id", "raw").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    counts = write_table(counts.withColumn("type", F.element_at(kinds, F.col("question_id"))), output_path(current.sparkSession, "weights", "answer_counts"))
    n, w, num, clean = F.col("n"), F.col("w"), F.col("num"), F.col("clean")
    numbers = counts.where(F.col("type").isin(list(NUMERIC_TYPES))).withColumn("num", parse_number(F.col("raw"))).where("num is not null")
    means = numbers.groupBy("question_id").agg(
        F.lit(None).cast("string").alias("option"), F.sum("n").alias("n"),
        (F.sum(num * n) / F.sum("n")).alias("plain"), (F.sum(num * w) / F.sum("w")).alias("weighted"),
    )
    texts = counts.where(F.col("type").isin(list(CHOICE_TYPES))).withColumn("clean", clean_text(F.col("raw")))
    multi = F.col("type") == "multiple_choice"
    counted = texts.where(multi | clean.isNotNull())
    base = counted.groupBy("question_id").agg(F.sum("n").alias("base"), F.sum("w").alias("weighted_base"))
    given = counted.select("question_id", F.explode(F.when(multi, split_options(clean)).otherwise(F.array(clean))).alias("option"), "n", "w")
    options = given.groupBy("question_id", "option").agg(F.sum("n").alias("n"), F.sum("w").alias("w")).join(base, "question_id")
    return means.unionByName(options.select("question_id", "option", "n", percent(n, F.col("base")).alias("plain"), percent(w, F.col("weighted_base")).alias("weighted")))
