"""Pairwise Pearson and Spearman correlations, and driver rankings against an outcome.

Each respondent's non-NULL numbers are paired within the row (only pairs a <= b, or only pairs
with an outcome). Pearson's moments are taken of these pairs as they are. For Spearman's, pairs are
counted per distinct (x, y), the joint histogram, which for short scales has a few cells; ranks are
midranks within each pair's complete rows, followed by a weighted Pearson of the ranks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollframe.functions import parse_number, round_half_even
from pollframe.operators.ranking import running_weights
from pollframe.operators.summaries import rating_summary
from pollframe.plans.storage import output_path, write_table

PAIR_KEYS = ["question_a", "question_b"]


def _numbers(current: DataFrame, variables: list[str]) -> F.Column:
    """Array of (q, v) structs of the row's non-NULL numbers, q being the variable's index."""
    items = F.array(*[F.struct(F.lit(i).alias("q"), parse_number(F.col(q)).alias("v")) for i, q in enumerate(variables)])
    return F.filter(items, lambda e: e["v"].isNotNull())


def answer_pairs(current: DataFrame, variables: list[str], anchors: list[str] | None = None) -> DataFrame:
    """(_qa, _qb, x, y): each respondent's numbers paired within the row, for question indexes _qa <= _qb.

    With ``anchors``, only pairs of two questions of which one is an anchor.
    """
    later = lambda a, i: F.slice("_v", i + 1, F.size("_v") - i)
    if anchors is not None:
        index = [variables.index(q) for q in anchors]
        later = lambda a, i: F.filter(F.slice("_v", i + 2, F.size("_v")), lambda b: a["q"].isin(index) | b["q"].isin(index))
    pairs = F.transform("_v", lambda a, i: F.transform(later(a, i), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    return current.select(_numbers(current, variables).alias("_v")).select(F.explode(F.flatten(pairs)).alias("_p")).select(
        F.col("_p.a.q").alias("_qa"), F.col("_p.b.q").alias("_qb"), F.col("_p.a.v").alias("x"), F.col("_p.b.v").alias("y")
    )


def _named(pairs: DataFrame, variables: list[str]) -> DataFrame:
    """Questions travel as small integers through the aggregation and get their ids back after it."""
    name = lambda index: F.element_at(F.array(*[F.lit(q) for q in variables]), F.col(index) + 1)
    return pairs.select(name("_qa").alias("question_a"), name("_qb").alias("question_b"), *pairs.columns[2:])


def joint_histogram(current: DataFrame, variables: list[str], anchors: list[str] | None = None) -> DataFrame:
    """(question_a, question_b, x, y, w): respondents per distinct pair of numbers."""
    counted = answer_pairs(current, variables, anchors).groupBy("_qa", "_qb", "x", "y").agg(F.count(F.lit(1)).alias("w"))
    return _named(counted, variables)


def pearson_pairs(current: DataFrame, variables: list[str]) -> DataFrame:
    """(question_a, question_b, n, r) unrounded, from moments that each task takes of its rows and that then merge."""
    moments = answer_pairs(current, variables).groupBy("_qa", "_qb").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("_r"),
        ((F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))).alias("_constant"),
    )
    r = F.when((F.col("n") >= 2) & ~F.col("_constant"), F.col("_r"))
    return _named(moments, variables).select(*PAIR_KEYS, "n", r.alias("r"))


def spearman_from_histogram(hist: DataFrame) -> DataFrame:
    """(question_a, question_b, n, rho) unrounded: Pearson of midranks within each pair.

    A value's midrank is the weight of the pair's smaller values plus (its own weight + 1) / 2. It comes
    from running weights over ranges of each side's values, so no task holds a whole pair. Every cell
    then gets both ranks, whose moments around (n + 1) / 2 are summed.
    """
    hist = write_table(hist, output_path(hist.sparkSession, "pairs"))
    side = lambda number, value: F.struct(F.lit(number).alias("side"), F.col(value).alias("v"))
    values = hist.select(*PAIR_KEYS, "w", F.explode(F.array(side(0, "x"), side(1, "y"))).alias("_s"))
    values = values.groupBy(*PAIR_KEYS, F.col("_s.side").alias("side"), F.col("_s.v").alias("v")).agg(F.sum("w").alias("w"))
    ranked = running_weights(values, [*PAIR_KEYS, "side"], "v", "w")
    # Ranks are taken from the middle one.
    ranks = ranked.select(*PAIR_KEYS, "side", "v", "_total", (F.col("_through") - (F.col("w") + F.col("_total")) / 2).alias("_rank"))
    ranks = write_table(ranks, output_path(hist.sparkSession, "ranks"))
    x = ranks.where("side = 0").select(*PAIR_KEYS, F.col("v").alias("x"), F.col("_rank").alias("_rx"), "_total")
    y = ranks.where("side = 1").select(*PAIR_KEYS, F.col("v").alias("y"), F.col("_rank").alias("_ry"))
    rx, ry, w = F.col("_rx"), F.col("_ry"), F.col("w")
    out = hist.join(x, [*PAIR_KEYS, "x"]).join(y, [*PAIR_KEYS, "y"]).groupBy(*PAIR_KEYS).agg(
        F.max("_total").alias("n"), F.sum(w * rx * ry).alias("_sxy"), F.sum(w * rx * rx).alias("_sxx"), F.sum(w * ry * ry).alias("_syy")
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    rho = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    return out.select(*PAIR_KEYS, F.col("n").cast("long").alias("n"), F.when(ok, rho).alias("rho"))


def _with_outcomes(half: DataFrame, outcomes: list[str]) -> DataFrame:
    """(outcome, driver, n, rho) from pairs of different questions in either order."""
    a, b = F.col("question_a"), F.col("question_b")
    both = F.array(F.struct(a.alias("outcome"), b.alias("driver")), F.struct(b.alias("outcome"), a.alias("driver")))
    return half.select(F.explode(both).alias("_p"), "n", "rho").select("_p.*", "n", "rho").where(F.col("outcome").isin(outcomes))


def _full_matrix(spark, variables: list[str], half: DataFrame, value: str) -> DataFrame:
    """Mirror the a <= b half to all ordered pairs and add pairs nobody answered (n = 0)."""
    grid = spark.createDataFrame(
        [(a, b) for a in variables for b in variables], "question_a string, question_b string"
    )
    same = F.struct(F.col("question_a").alias("a"), F.col("question_b").alias("b"))
    swapped = F.struct(F.col("question_b").alias("a"), F.col("question_a").alias("b"))
    both = F.when(F.col("question_a") == F.col("question_b"), F.array(same)).otherwise(F.array(same, swapped))
    mirrored = half.select(F.explode(both).alias("_p"), "n", value).select(
        F.col("_p.a").alias("question_a"), F.col("_p.b").alias("question_b"), "n", value
    )
    return grid.join(mirrored, PAIR_KEYS, "left").select(
        *PAIR_KEYS, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col(value)
    )


def correlation_matrix(current: DataFrame, catalog, method: str = "spearman") -> DataFrame:
    variables = catalog.variables()
    value = "rho" if method == "spearman" else "r"
    spark = current.sparkSession
    if len(variables) < 2:
        return spark.createDataFrame([], f"question_a string, question_b string, n bigint, {value} double")
    half = spearman_from_histogram(joint_histogram(current, variables)) if method == "spearman" else pearson_pairs(current, variables)
    half = half.withColumn(value, round_half_even(F.col(value), 2))
    return _full_matrix(spark, variables, half, value)


def pearson_matrix(current: DataFrame, catalog) -> DataFrame:
    """Pairwise-complete Pearson correlations of all rating and numeric questions, 2 dp."""
    return correlation_matrix(current, catalog, "pearson")


def spearman_matrix(current: DataFrame, catalog) -> DataFrame:
    """Pairwise-complete Spearman correlations of all rating and numeric questions, 2 dp."""
    return correlation_matrix(current, catalog, "spearman")


DRIVER_SCHEMA = "driver string, correlation double, n bigint, mean double, top2_pct double, bottom2_pct double"


def driver_analysis(current: DataFrame, catalog, outcome: str | None = None, min_pairs: int = 10) -> DataFrame:
    """Other variables ranked by Spearman correlation with ``outcome`` (3 dp), with their scores.

    Pair counts come from the respondents answering both; mean and box shares describe the
    driver's whole column. Drivers with fewer than ``min_pairs`` complete pairs are left out.
    """
    spark = current.sparkSession
    variables = catalog.variables()
    if len(variables) < 2:
        return spark.createDataFrame([], DRIVER_SCHEMA)
    outcome = outcome or variables[0]
    rho = _with_outcomes(spearman_from_histogram(joint_histogram(current, variables, [outcome])), [outcome])
    rho = rho.where(F.col("n") >= min_pairs)
    scores = rating_summary(current, catalog, [v for v in variables if v != outcome])
    positions = spark.createDataFrame(
        [(e["question_id"], e["position"]) for e in catalog.entries], "driver string, _pos int"
    )
    out = (
        rho.select("driver", round_half_even(F.col("rho"), 3).alias("correlation"), "n")
        .join(scores.select(F.col("question_id").alias("driver"), "mean", "top2_pct", "bottom2_pct"), "driver", "left")
        .join(F.broadcast(positions), "driver", "left")
    )
    return out.orderBy(F.col("correlation").desc_nulls_last(), "_pos").drop("_pos")


def joint_driver_analysis(current: DataFrame, catalog, outcome: str | None = None, min_pairs: int = 10) -> DataFrame:
    """The contribution of each driver of ``outcome`` when all are considered together, largest first.

    The coefficients are those of a linear regression on ranks, from the Spearman correlations of
    every two questions. They and the explained share are NULL if the drivers don't determine them,
    as when two drivers always move together. Only correlations come to the driver program.
    """
    spark = current.sparkSession
    schema = "driver string, correlation double, coefficient double, explained double"
    variables = catalog.variables()
    if len(variables) < 2:
        return spark.createDataFrame([], schema)
    outcome = outcome or variables[0]
    rho = {}
    for r in spearman_from_histogram(joint_histogram(current, variables)).collect():
        rho[r.question_a, r.question_b] = rho[r.question_b, r.question_a] = r
    drivers = [v for v in variables if v != outcome and (p := rho.get((v, outcome))) and p.n >= min_pairs and p.rho is not None]
    target = np.array([rho[d, outcome].rho for d in drivers])
    between = np.array([[1.0 if a == b else (p.rho or 0.0) if (p := rho.get((a, b))) else 0.0 for b in drivers] for a in drivers])
    if not drivers:
        return spark.createDataFrame([], schema)
    if np.linalg.matrix_rank(between, tol=1e-9) < len(drivers):
        rows = [(d, float(r), None, None) for d, r in zip(drivers, target)]
    else:
        share = np.linalg.solve(between, target)
        rows = [(drivers[k], float(target[k]), float(share[k]), float(share @ target)) for k in np.argsort(-share, kind="stable")]
    return spark.createDataFrame(rows, schema)


def priority_matrix(drivers: DataFrame) -> DataFrame:
    """Drivers with both a mean and a correlation, as points (mean, correlation, size n)."""
    return drivers.where(F.col("correlation").isNotNull() & F.col("mean").isNotNull()).select(
        "driver", "mean", "correlation", "n"
    )


def drivers_all_outcomes(current: DataFrame, catalog, min_pairs: int = 10) -> DataFrame:
    """Driver analysis for every outcome question of the catalog that is also a variable."""
    spark = current.sparkSession
    variables = catalog.variables()
    outcomes = [q for q in catalog.outcomes() if q in variables]
    schema = "outcome string, " + DRIVER_SCHEMA
    if len(variables) < 2 or not outcomes:
        return spark.createDataFrame([], schema)
    both = _with_outcomes(spearman_from_histogram(joint_histogram(current, variables, outcomes)), outcomes).where(F.col("n") >= min_pairs)
    scores = rating_summary(current, catalog, variables)
    return both.select(
        "outcome",
        "driver",
        round_half_even(F.col("rho"), 3).alias("correlation"),
        "n",
    ).join(
        scores.select(F.col("question_id").alias("driver"), "mean", "top2_pct", "bottom2_pct"), "driver", "left"
    ).select("outcome", "driver", "correlation", "n", "mean", "top2_pct", "bottom2_pct")


def _correlation_sql():
    from pollframe.functions.sqltext import sql_num, sql_round
    from pollframe.operators.catalog import CATALOG_CTES

    base = "WITH " + CATALOG_CTES + f""",
vars AS (SELECT question_id, position FROM catalog WHERE include AND type IN ('rating', 'numeric')),
vals AS (
  SELECT response_id, question_id, {sql_num('raw')} AS v FROM cells JOIN vars USING (question_id)
  WHERE {sql_num('raw')} IS NOT NULL),
pairs AS (
  SELECT a.question_id AS question_a, b.question_id AS question_b, a.v AS x, b.v AS y
  FROM vals a JOIN vals b USING (response_id)),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY question_a, question_b ORDER BY x)
      + (count(*) OVER (PARTITION BY question_a, question_b, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY question_a, question_b ORDER BY y)
      + (count(*) OVER (PARTITION BY question_a, question_b, y) - 1) / 2.0 AS ry
  FROM pairs),
stats AS (
  SELECT question_a, question_b, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r,
         CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho
  FROM ranked GROUP BY ALL),
grid AS (
  SELECT a.question_id AS question_a, b.question_id AS question_b FROM vars a CROSS JOIN vars b
  WHERE (SELECT count(*) FROM vars) >= 2)"""
    outcome = "(SELECT question_id FROM vars ORDER BY position LIMIT 1)"
    from pollframe.operators.summaries import RATING_SUMMARY_SQL

    summary = RATING_SUMMARY_SQL.split("\nSELECT question_id, n, ", 1)
    drivers = summary[0] + f""",
vars AS (SELECT question_id, position FROM catalog WHERE include AND type IN ('rating', 'numeric')),
pvals AS (SELECT response_id, question_id, {sql_num('raw')} AS v FROM cells JOIN vars USING (question_id)
          WHERE {sql_num('raw')} IS NOT NULL),
pairs AS (
  SELECT b.question_id AS driver, a.v AS x, b.v AS y
  FROM pvals a JOIN pvals b USING (response_id) WHERE a.question_id = {outcome} AND b.question_id <> a.question_id),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY driver ORDER BY x) + (count(*) OVER (PARTITION BY driver, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY driver ORDER BY y) + (count(*) OVER (PARTITION BY driver, y) - 1) / 2.0 AS ry
  FROM pairs),
rho AS (
  SELECT driver, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho
  FROM ranked GROUP BY ALL HAVING count(*) >= 10)
SELECT driver, {sql_round('rho', 3)} AS correlation, rho.n, {sql_round('s.mean', 2)} AS mean,
       {sql_round('s.top_raw', 1)} AS top2_pct, {sql_round('s.bottom_raw', 1)} AS bottom2_pct
FROM rho JOIN summary s ON s.question_id = rho.driver"""
    return {
        "pearson": base + f"""
SELECT question_a, question_b, CAST(coalesce(n, 0) AS BIGINT) AS n, {sql_round('r', 2)} AS r
FROM grid LEFT JOIN stats USING (question_a, question_b)""",
        "spearman": base + f"""
SELECT question_a, question_b, CAST(coalesce(n, 0) AS BIGINT) AS n, {sql_round('rho', 2)} AS rho
FROM grid LEFT JOIN stats USING (question_a, question_b)""",
        "drivers": drivers,
    }


# Reference SQL (DuckDB): row-level pairs and ranks with rank() plus half the ties.
_SQL = _correlation_sql()
PEARSON_MATRIX_SQL = _SQL["pearson"]
SPEARMAN_MATRIX_SQL = _SQL["spearman"]
DRIVER_ANALYSIS_SQL = _SQL["drivers"]


def _all_outcomes_sql():
    from pollframe.functions.sqltext import sql_num, sql_round
    from pollframe.operators.summaries import RATING_SUMMARY_SQL

    summary = RATING_SUMMARY_SQL.split("\nSELECT question_id, n, ", 1)[0]
    return summary + f""",
vars AS (SELECT question_id, position, is_outcome FROM catalog WHERE include AND type IN ('rating', 'numeric')),
pvals AS (SELECT response_id, question_id, {sql_num('raw')} AS v FROM cells JOIN vars USING (question_id)
          WHERE {sql_num('raw')} IS NOT NULL),
pairs AS (
  SELECT a.question_id AS outcome, b.question_id AS driver, a.v AS x, b.v AS y
  FROM pvals a JOIN pvals b USING (response_id)
  WHERE a.question_id IN (SELECT question_id FROM vars WHERE is_outcome) AND b.question_id <> a.question_id),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY outcome, driver ORDER BY x) + (count(*) OVER (PARTITION BY outcome, driver, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY outcome, driver ORDER BY y) + (count(*) OVER (PARTITION BY outcome, driver, y) - 1) / 2.0 AS ry
  FROM pairs),
rho AS (
  SELECT outcome, driver, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho
  FROM ranked GROUP BY ALL HAVING count(*) >= 10)
SELECT outcome, driver, {sql_round('rho', 3)} AS correlation, rho.n, {sql_round('s.mean', 2)} AS mean,
       {sql_round('s.top_raw', 1)} AS top2_pct, {sql_round('s.bottom_raw', 1)} AS bottom2_pct
FROM rho JOIN summary s ON s.question_id = rho.driver"""


# Reference SQL (DuckDB) of drivers for every outcome, and of the priority map.
DRIVERS_ALL_OUTCOMES_SQL = _all_outcomes_sql()
PRIORITY_MATRIX_SQL = (
    "SELECT driver, mean, correlation, n FROM (" + DRIVER_ANALYSIS_SQL + ") WHERE correlation IS NOT NULL AND mean IS NOT NULL"
)
