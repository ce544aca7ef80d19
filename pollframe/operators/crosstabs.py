"""Two-question jobs: crosstabs, ratings by segment, the segment matrix and co-occurrence.

Both questions live on the same wide row, so a pair of answers needs no join: each respondent's
two cells are counted per distinct (raw, raw) combination first, and only those combinations are
cleaned, split and exploded into label pairs. A repeated option contributes twice, as counting
mentions requires. Zero cells are filled from the labels that survive, which bounds the output by
the label sets, never by respondents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollframe.functions import clean_text, parse_number, round_half_even, split_options
from pollframe.functions.rounding import percent, weighted_mean
from pollframe.operators.ranking import running_weights
from pollframe.operators.summaries import raw_histogram
from pollframe.plans.storage import output_path, write_table


def _values(raw: F.Column, multi: bool) -> F.Column:
    clean = clean_text(raw)
    if multi:
        return split_options(clean)
    return F.when(clean.isNotNull(), F.array(clean)).otherwise(F.array().cast("array<string>"))


def zero_filled(pairs: DataFrame, keys: list[str], row: str, col: str) -> DataFrame:
    """Every (row label, column label) of each key group, with n = 0 where no pair occurred.

    Label sets are collected per key group; they are bounded by the distinct answers of the two
    questions, and the grid they span is exactly the output.
    """
    labels = pairs.groupBy(*keys).agg(
        F.array_sort(F.collect_set(row)).alias("_rows"), F.array_sort(F.collect_set(col)).alias("_cols")
    )
    grid = labels.select(*keys, F.explode("_rows").alias(row), "_cols").select(
        *keys, row, F.explode("_cols").alias(col)
    )
    return grid.join(pairs, [*keys, row, col], "left").select(
        *keys, row, col, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def crosstab_counts(current: DataFrame, catalog, row_question="q04", col_question="q01") -> DataFrame:
    """Zero-filled pair counts of two choice questions, either of them multi-select."""
    row_multi = catalog.type_of(row_question) == "multiple_choice"
    col_multi = catalog.type_of(col_question) == "multiple_choice"
    combos = (
        current.select(F.col(row_question).alias("_r"), F.col(col_question).alias("_c"))
        .where(F.col("_r").isNotNull() & F.col("_c").isNotNull())
        .groupBy("_r", "_c")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    pairs = (
        combos.select(F.explode(_values(F.col("_r"), row_multi)).alias("row_value"), "_c", "_w")
        .select("row_value", F.explode(_values(F.col("_c"), col_multi)).alias("col_value"), "_w")
        .groupBy("row_value", "col_value")
        .agg(F.sum("_w").alias("n"))
    )
    return zero_filled(pairs, [], "row_value", "col_value")


def with_percentages(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Column, row and total percentages of pair counts, as three rows per cell."""
    by_col = Window.partitionBy(*keys, "col_value")
    by_row = Window.partitionBy(*keys, "row_value")
    total = Window.partitionBy(*keys) if keys else None
    total_sum = F.sum("n").over(total) if total is not None else None
    if total_sum is None:
        s_total = cells.agg(F.sum("n")).scalar()
    else:
        s_total = total_sum
    sums = cells.select(
        *keys,
        "row_value",
        "col_value",
        "n",
        F.sum("n").over(by_col).alias("_col"),
        F.sum("n").over(by_row).alias("_row"),
        s_total.alias("_total"),
    )
    metric = F.explode(
        F.array(
            F.struct(F.lit("column").alias("metric"), F.col("_col").alias("s")),
            F.struct(F.lit("row").alias("metric"), F.col("_row").alias("s")),
            F.struct(F.lit("total").alias("metric"), F.col("_total").alias("s")),
        )
    )
    return sums.select(*keys, "row_value", "col_value", "n", metric.alias("m")).select(
        *keys,
        "row_value",
        "col_value",
        F.col("m.metric").alias("metric"),
        "n",
        round_half_even(percent(F.col("n"), F.col("m.s")), 1).alias("pct"),
    )


def crosstab_percent(current: DataFrame, catalog, row_question="q04", col_question="q01") -> DataFrame:
    """Crosstab cells as column, row and total percentages of their pair counts."""
    return with_percentages(crosstab_counts(current, catalog, row_question, col_question), [])


def segment_contributions(current: DataFrame, catalog, ratings: list[str], segments: list[str]):
    """(segment_question, question_id, segment, num, w): contributions of ratings by segments.

    One pass over the wide rows serves every (segment question, rating) pair: each row's ratings
    are unpivoted and paired with each of its segment cells, counted per distinct (segment cell,
    rating cell), and only those combinations are parsed, cleaned and split into segment values.
    """
    multi = sorted(set(s for s in segments if catalog.type_of(s) == "multiple_choice"))
    seg_struct = F.array(*[F.struct(F.lit(s).alias("q"), F.col(s).alias("v")) for s in segments])
    cells = (
        current.select(seg_struct.alias("_segs"), *ratings)
        .unpivot(["_segs"], ratings, "question_id", "_rating")
        .where(F.col("_rating").isNotNull())
        .select(F.explode("_segs").alias("_s"), "question_id", "_rating")
        .where(F.col("_s.v").isNotNull())
        .groupBy(F.col("_s.q").alias("segment_question"), F.col("_s.v").alias("_raw"), "question_id", "_rating")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    # A text that depends on its count keeps Spark from moving the filter on numbers before the counting, to every cell.
    counted = F.when(F.col("_w") > 0, F.col("_rating"))
    cells = cells.withColumn("num", parse_number(counted)).where(F.col("num").isNotNull())
    clean = clean_text(F.col("_raw"))
    single = F.when(clean.isNotNull(), F.array(clean)).otherwise(F.array().cast("array<string>"))
    values = F.when(F.col("segment_question").isin(multi), split_options(clean)).otherwise(single) if multi else single
    return (
        cells.select("segment_question", "question_id", F.explode(values).alias("segment"), "num", "_w")
        .groupBy("segment_question", "question_id", "segment", "num")
        .agg(F.sum("_w").alias("w"))
    )


def segment_stats(contrib: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, segment): n, mean, median and both box shares of the contributions.

    The box regime follows the maximum over all segments of the key group: up to 5 it counts
    4 and 5 as top and 1 and 2 as bottom, otherwise >= 9 and <= 6. Medians come from running
    weights over ranges of values, so no task holds all numbers of a segment.
    """
    group = [*keys, "segment"]
    num, w, middle = F.col("num"), F.col("w"), (F.col("_total") - 1) * F.lit(0.5)
    count = lambda condition: F.sum(F.when(condition, w).otherwise(0))
    stats = running_weights(contrib, group, "num", "w").groupBy(*group).agg(
        F.max("_total").alias("n"),
        weighted_mean(num, w).alias("_mean"),
        F.min(F.when(F.col("_through") > F.floor(middle), num)).alias("_lo"),
        F.min(F.when(F.col("_through") > F.ceil(middle), num)).alias("_hi"),
        F.max("num").alias("_max"),
        count(num.isin(4.0, 5.0)).alias("_top5"), count(num.isin(1.0, 2.0)).alias("_bottom5"),
        count(num >= 9).alias("_top10"), count(num <= 6).alias("_bottom10"),
    )
    short = F.max("_max").over(Window.partitionBy(*keys)) <= 5
    stats = stats.select(
        *group, "n", "_mean", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) / 2).alias("_median"),
        F.when(short, F.col("_top5")).otherwise(F.col("_top10")).alias("_top"),
        F.when(short, F.col("_bottom5")).otherwise(F.col("_bottom10")).alias("_bottom"),
    )
    return stats.select(
        *group,
        F.col("n").cast("long").alias("n"),
        round_half_even(F.col("_mean"), 2).alias("mean"),
        round_half_even(F.col("_median"), 2).alias("median"),
        round_half_even(percent(F.col("_top"), F.col("n")), 1).alias("top2_pct"),
        round_half_even(percent(F.col("_bottom"), F.col("n")), 1).alias("bottom2_pct"),
    )


def rating_by_segment(current: DataFrame, catalog, rating_question="q06", segment_question="q01"):
    """Mean, median and contributions of a rating per segment value, by mean descending."""
    contrib = segment_contributions(current, catalog, [rating_question], [segment_question])
    stats = segment_stats(contrib, ["segment_question", "question_id"])
    return stats.select("segment", "n", "mean", "median").orderBy(F.col("mean").desc(), "segment")


def box_by_segment(current: DataFrame, catalog, rating_question="q06", segment_question="q01"):
    """Top-2-box and bottom-2-box shares of a rating per segment value."""
    contrib = segment_contributions(current, catalog, [rating_question], [segment_question])
    stats = segment_stats(contrib, ["segment_question", "question_id"])
    return stats.select("segment", "n", "top2_pct", "bottom2_pct")


def segment_rating_matrix(current: DataFrame, catalog, segment_question="q01", ratings=None, limit=12):
    """Means and box shares of many ratings by one segment, long form: one row per metric."""
    if ratings is None:
        ratings = catalog.variables()[:limit]
    if not ratings:
        return current.sparkSession.createDataFrame(
            [], "question_id string, segment string, metric string, value double"
        )
    contrib = segment_contributions(current, catalog, ratings, [segment_question])
    stats = segment_stats(contrib, ["segment_question", "question_id"])
    metric = F.explode(
        F.array(
            F.struct(F.lit("mean").alias("metric"), F.col("mean").alias("value")),
            F.struct(F.lit("top2").alias("metric"), F.col("top2_pct").alias("value")),
            F.struct(F.lit("bottom2").alias("metric"), F.col("bottom2_pct").alias("value")),
        )
    )
    return stats.select("question_id", "segment", metric.alias("m")).select(
        "question_id", "segment", "m.metric", "m.value"
    )


def net_promoter_score(current: DataFrame, catalog) -> DataFrame:
    """Promoters (9 and 10) less detractors (up to 6) as a percentage, for every 0-10 question.

    A 0-10 question has numbers from 0 to 10 only, and 10 among them. Its overall row has no
    segment; the others count contributions to each value of each segment question.
    """
    segments, ratings = catalog.segments(), catalog.variables()
    if not ratings:
        return current.sparkSession.createDataFrame(
            [], "question_id string, segment_question string, segment string, n bigint, promoters bigint, detractors bigint, nps double"
        )
    num, w = F.col("num"), F.col("w")
    numbers = raw_histogram(current, ratings).select("question_id", parse_number(F.col("raw")).alias("num"), "w")
    overall = numbers.where(num.isNotNull()).groupBy("question_id", "num").agg(F.sum("w").alias("w"))
    scales = overall.groupBy("question_id").agg(F.min("num").alias("low"), F.max("num").alias("high")).where("low >= 0 and high = 10")
    none = F.lit(None).cast("string")
    cells = overall.select(none.alias("segment_question"), "question_id", none.alias("segment"), "num", "w")
    if segments:
        cells = cells.unionByName(segment_contributions(current, catalog, ratings, segments))
    counts = cells.join(scales, "question_id", "left_semi").groupBy("question_id", "segment_question", "segment").agg(
        F.sum("w").alias("n"), F.sum(F.when(num >= 9, w).otherwise(0)).alias("promoters"), F.sum(F.when(num <= 6, w).otherwise(0)).alias("detractors")
    )
    return counts.withColumn("nps", (F.col("promoters") - F.col("detractors")) / F.col("n") * 100)


def rating_banner(current: DataFrame, catalog) -> DataFrame:
    """Every rating and numeric question by every segment question, in one plan."""
    segments, ratings = catalog.segments(), catalog.variables()
    if not segments or not ratings:
        return current.sparkSession.createDataFrame(
            [],
            "segment_question string, rating_question string, segment string, n bigint, "
            "mean double, median double, top2_pct double, bottom2_pct double",
        )
    contrib = segment_contributions(current, catalog, ratings, segments)
    stats = segment_stats(contrib, ["segment_question", "question_id"])
    return stats.select(
        "segment_question",
        F.col("question_id").alias("rating_question"),
        "segment", "n", "mean", "median", "top2_pct", "bottom2_pct",
    )


def _choice_combinations(current: DataFrame, rows: list[str], segments: list[str]) -> DataFrame:
    """(row_question, col_question, _r, _c, _w): respondents per distinct pair of raw answers to two questions."""
    seg_struct = F.array(*[F.struct(F.lit(s).alias("q"), F.col(s).alias("v")) for s in segments])
    return (
        current.select(*sorted(set(rows) | set(segments)), seg_struct.alias("_segs"))
        .unpivot(["_segs"], rows, "row_question", "_r")
        .where(F.col("_r").isNotNull())
        .select("row_question", "_r", F.explode("_segs").alias("_s"))
        .where((F.col("_s.q") != F.col("row_question")) & F.col("_s.v").isNotNull())
        .groupBy("row_question", F.col("_s.q").alias("col_question"), "_r", F.col("_s.v").alias("_c"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def _option_values(catalog):
    """An expression for the options of a raw answer, given its question."""
    multi = sorted(set(catalog.included(["multiple_choice"])))

    def values(q, raw):
        clean = clean_text(raw)
        single = F.when(clean.isNotNull(), F.array(clean)).otherwise(F.array().cast("array<string>"))
        return F.when(q.isin(multi), split_options(clean)).otherwise(single) if multi else single

    return values


def segment_differences(current: DataFrame, catalog) -> DataFrame:
    """How far each option's share within a segment value is from its share among everyone else.

    Of two questions, the respondents who answered both count, once for each value. ``diff`` is in percentage
    points, and ``z`` its distance from zero in standard errors. Figures for everyone else are what
    totals over these respondents leave.
    """
    rows, segments = catalog.choice_questions(), catalog.segments()
    if not rows or not segments:
        return current.sparkSession.createDataFrame(
            [], "question_id string, option string, segment_question string, segment string, n_in bigint, chosen_in bigint, n_out bigint, chosen_out bigint, diff double, z double"
        )
    values = _option_values(catalog)
    distinct = lambda question, raw: F.array_distinct(values(F.col(question), F.col(raw)))
    both = _choice_combinations(current, rows, segments).select(
        F.col("row_question").alias("question_id"), F.col("col_question").alias("segment_question"),
        distinct("row_question", "_r").alias("options"), distinct("col_question", "_c").alias("segments"), "_w",
    )
    both = write_table(both.where("size(options) > 0 and size(segments) > 0"), output_path(current.sparkSession, "segment_differences"))
    pair = ["question_id", "segment_question"]
    chosen, within = F.explode("options").alias("option"), F.explode("segments").alias("segment")
    count = lambda df, keys, name: df.groupBy(*pair, *keys).agg(F.sum("_w").alias(name))
    everyone = count(both, [], "n")
    choosing = count(both.select(*pair, chosen, "_w"), ["option"], "chosen")
    inside = count(both.select(*pair, within, "_w"), ["segment"], "n_in")
    together = count(both.select(*pair, chosen, "segments", "_w").select(*pair, "option", within, "_w"), ["option", "segment"], "_together")
    cells = choosing.join(inside, pair).join(everyone, pair).join(together, [*pair, "option", "segment"], "left")
    cells = cells.withColumn("chosen_in", F.coalesce("_together", F.lit(0)))
    cells = cells.withColumns({"n_out": F.col("n") - F.col("n_in"), "chosen_out": F.col("chosen") - F.col("chosen_in")})
    p = F.col("chosen") / F.col("n")
    apart = F.col("chosen_in") / F.col("n_in") - F.try_divide("chosen_out", "n_out")
    error = F.sqrt(p * (1 - p) * (1 / F.col("n_in") + F.try_divide(F.lit(1), "n_out")))
    return cells.select(
        "question_id", "option", "segment_question", "segment", "n_in", "chosen_in", "n_out", "chosen_out",
        (100 * apart).alias("diff"), F.try_divide(apart, error).alias("z"),
    )


def wide_table(cells: DataFrame, rows: list[str], columns: list[str], value: str, empty=None) -> DataFrame:
    """One row per value of ``rows`` and one column per combination of ``columns`` in the cells, in their order.

    Names that differ only in case get a number, as tables can't hold both.
    """
    labels = [tuple(r) for r in cells.select(*columns).distinct().orderBy(*columns).collect()]
    taken, wide = {r.casefold() for r in rows}, []
    for label in labels:
        base = name = ": ".join(label)
        number = 1
        while name.casefold() in taken:
            number += 1
            name = f"{base} [{number}]"
        taken.add(name.casefold())
        here = F.struct(*columns) == F.struct(*[F.lit(x) for x in label])
        cell = F.max(F.when(here, F.col(value)))
        wide.append((cell if empty is None else F.coalesce(cell, F.lit(empty))).alias(name))
    return cells.groupBy(*rows).agg(*wide) if wide else cells.select(*rows).distinct()


def segment_rating_pivot(current: DataFrame, catalog, segment_question="q01", ratings=None, limit=12) -> DataFrame:
    """The segment heat map as a table: a row per question and metric, and a column per segment value."""
    matrix = segment_rating_matrix(current, catalog, segment_question, ratings, limit)
    matrix = write_table(matrix, output_path(current.sparkSession, "segment_ratings"))
    return wide_table(matrix, ["question_id", "metric"], ["segment"], "value").orderBy("question_id", "metric")


def banner_crosstabs(current: DataFrame, catalog) -> DataFrame:
    """Every included choice question crossed with every segment question, with column shares.

    All question pairs are computed in one plan: each wide row is unpivoted once into its choice
    cells, paired with each of its segment cells, counted per distinct raw combination and only
    then cleaned and split.
    """
    spark = current.sparkSession
    rows, segments = catalog.choice_questions(), catalog.segments()
    schema = (
        "row_question string, col_question string, row_value string, col_value string, n bigint, "
        "pct_col double"
    )
    if not rows or not segments:
        return spark.createDataFrame([], schema)
    combos, values = _choice_combinations(current, rows, segments), _option_values(catalog)
    pairs = (
        combos.select("row_question", "col_question", F.explode(values(F.col("row_question"), F.col("_r"))).alias("row_value"), "_c", "_w")
        .select("row_question", "col_question", "row_value", F.explode(values(F.col("col_question"), F.col("_c"))).alias("col_value"), "_w")
        .groupBy("row_question", "col_question", "row_value", "col_value")
        .agg(F.sum("_w").alias("n"))
    )
    keys = ["row_question", "col_question"]
    cells = zero_filled(pairs, keys, "row_value", "col_value")
    col_sum = F.sum("n").over(Window.partitionBy(*keys, "col_value"))
    return cells.select(
        *keys, "row_value", "col_value", "n",
        round_half_even(percent(F.col("n"), col_sum), 1).alias("pct_col"),
    )


def option_sets(current: DataFrame, questions: list[str]) -> DataFrame:
    """(question_id, _set, w): respondents per distinct set of options chosen, repeats removed.

    Cells are counted per distinct raw text first, so cleaning and splitting run once per text.
    """
    return (
        current.select(*questions)
        .unpivot([], questions, "question_id", "_raw")
        .where(F.col("_raw").isNotNull())
        .groupBy("question_id", "_raw")
        .agg(F.count(F.lit(1)).alias("w"))
        .select("question_id", F.array_sort(F.array_distinct(split_options(clean_text(F.col("_raw"))))).alias("_set"), "w")
        .groupBy("question_id", "_set")
        .agg(F.sum("w").alias("w"))
    )


def _cooccurrence(sets: DataFrame, options: DataFrame) -> DataFrame:
    """Zero-filled, symmetric pair counts of the option lists in ``options`` (question_id, _opts).

    Respondents are first reduced to distinct option sets with a weight, so pairs are emitted
    once per distinct set rather than once per respondent; option lists are bounded by the
    questions' label sets and broadcast.
    """
    keys = ["question_id"]
    restricted = sets.join(F.broadcast(options), keys).select(
        *keys, F.array_intersect("_set", "_opts").alias("_set"), "w"
    )
    pairs = (
        restricted.select(*keys, F.explode("_set").alias("option_a"), "_set", "w")
        .select(*keys, "option_a", F.explode("_set").alias("option_b"), "w")
        .groupBy(*keys, "option_a", "option_b")
        .agg(F.sum("w").alias("n"))
    )
    grid = options.select(*keys, F.explode("_opts").alias("option_a"), "_opts").select(
        *keys, "option_a", F.explode("_opts").alias("option_b")
    )
    return grid.join(pairs, [*keys, "option_a", "option_b"], "left").select(
        *keys, "option_a", "option_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def _option_lists(sets: DataFrame, limit: int | None = None, options=None) -> DataFrame:
    """(question_id, _opts) for questions with at least two distinct options."""
    everything = sets.select("question_id", F.explode("_set").alias("o")).groupBy("question_id").agg(
        F.array_sort(F.collect_set("o")).alias("_all")
    )
    if options is not None:
        chosen = F.array(*[F.lit(o) for o in sorted(set(options))]).cast("array<string>")
    elif limit is not None:
        chosen = F.slice("_all", 1, limit)
    else:
        chosen = F.col("_all")
    return everything.where(F.size("_all") >= 2).select("question_id", chosen.alias("_opts"))


def option_cooccurrence(current: DataFrame, catalog, question="q04", options=None, limit=20):
    """Respondents choosing each ordered pair of options of one multi-select question.

    ``options`` defaults to the first ``limit`` distinct options in code-point order. The result
    is empty when the question has fewer than two distinct options.
    """
    sets = option_sets(current, [question])
    return _cooccurrence(sets, _option_lists(sets, limit, options)).drop("question_id")


def cooccurrence_all_multi(current: DataFrame, catalog) -> DataFrame:
    """Co-occurrence of every included multi-select question over all of its options."""
    questions = catalog.included(["multiple_choice"])
    if not questions:
        return current.sparkSession.createDataFrame([], "question_id string, option_a string, option_b string, n bigint")
    sets = option_sets(current, questions)
    return _cooccurrence(sets, _option_lists(sets))


def _crosstab_sql():
    from pollframe.functions.sqltext import WS, sql_clean, sql_mean, sql_num, sql_round
    from pollframe.operators.catalog import CATALOG_CTES

    def values(col: str, q: str) -> str:
        split = (
            f"list_filter(list_transform(regexp_split_to_array(coalesce({sql_clean(col)}, ''), '{WS}*;{WS}*'), "
            "lambda x: trim(x)), lambda x: x <> '')"
        )
        single = f"CASE WHEN {sql_clean(col)} IS NULL THEN []::VARCHAR[] ELSE [{sql_clean(col)}] END"
        return f"CASE WHEN (SELECT type FROM catalog WHERE question_id = '{q}') = 'multiple_choice' THEN {split} ELSE {single} END"

    w = "WITH " + CATALOG_CTES + ",\n"
    pairs = f"""rv AS (SELECT response_id, unnest({values('q04', 'q04')}) AS row_value FROM cur),
cv AS (SELECT response_id, unnest({values('q01', 'q01')}) AS col_value FROM cur),
pairs AS (SELECT row_value, col_value, count(*) AS n FROM rv JOIN cv USING (response_id) GROUP BY ALL),
grid AS (
  SELECT r.row_value, c.col_value, CAST(coalesce(p.n, 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT row_value FROM pairs) r CROSS JOIN (SELECT DISTINCT col_value FROM pairs) c
  LEFT JOIN pairs p ON p.row_value = r.row_value AND p.col_value = c.col_value)"""
    pct = f""",
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY col_value) AS s_col, sum(n) OVER (PARTITION BY row_value) AS s_row,
         sum(n) OVER () AS s_all
  FROM grid)
SELECT row_value, col_value, m.metric, n,
       {sql_round("n / (CASE m.metric WHEN 'column' THEN s_col WHEN 'row' THEN s_row ELSE s_all END) * 100", 1)} AS pct
FROM sums CROSS JOIN (VALUES ('column'), ('row'), ('total')) m(metric)"""
    contrib = f"""seg AS (SELECT response_id, unnest({values('q01', 'q01')}) AS segment FROM cur),
rat AS (SELECT response_id, {sql_num('q06')} AS v FROM cur WHERE {sql_num('q06')} IS NOT NULL),
con AS (SELECT segment, v FROM seg JOIN rat USING (response_id)),
mx AS (SELECT max(v) AS m FROM con)"""
    by_seg = f"""
SELECT segment, CAST(count(*) AS BIGINT) AS n, {sql_round(sql_mean('v'), 2)} AS mean, {sql_round('median(v)', 2)} AS median,
       {sql_round('sum(CASE WHEN m <= 5 THEN v IN (4, 5) ELSE v >= 9 END::INT) / count(*) * 100', 1)} AS top2_pct,
       {sql_round('sum(CASE WHEN m <= 5 THEN v IN (1, 2) ELSE v <= 6 END::INT) / count(*) * 100', 1)} AS bottom2_pct
FROM con CROSS JOIN mx GROUP BY segment, m"""
    cooc = f"""sets AS (
  SELECT response_id, list_distinct({values('q04', 'q04')}) AS s FROM cur WHERE q04 IS NOT NULL),
opts AS (SELECT DISTINCT unnest(s) AS o FROM sets),
chosen AS (SELECT o FROM opts ORDER BY o LIMIT 20),
member AS (SELECT response_id, unnest(s) AS o FROM sets),
hits AS (
  SELECT a.o AS option_a, b.o AS option_b, count(*) AS n
  FROM member a JOIN member b USING (response_id)
  WHERE a.o IN (SELECT o FROM chosen) AND b.o IN (SELECT o FROM chosen) GROUP BY ALL)
SELECT a.o AS option_a, b.o AS option_b, CAST(coalesce(h.n, 0) AS BIGINT) AS n
FROM chosen a CROSS JOIN chosen b LEFT JOIN hits h ON h.option_a = a.o AND h.option_b = b.o
WHERE (SELECT count(*) FROM opts) >= 2"""
    return {
        "counts": w + pairs + "\nSELECT * FROM grid",
        "percent": w + pairs + pct,
        "rating_by_segment": w + contrib + "\nSELECT segment, n, mean, median FROM (" + by_seg + ")",
        "box_by_segment": w + contrib + "\nSELECT segment, n, top2_pct, bottom2_pct FROM (" + by_seg + ")",
        "cooccurrence": w + cooc,
    }


# Reference SQL (DuckDB) of the default crosstab (q04 by q01), segment comparison (q06 by q01)
# and co-occurrence (q04); pairs are formed by joining exploded answers on response_id.
_SQL = _crosstab_sql()
CROSSTAB_COUNTS_SQL = _SQL["counts"]
CROSSTAB_PERCENT_SQL = _SQL["percent"]
RATING_BY_SEGMENT_SQL = _SQL["rating_by_segment"]
BOX_BY_SEGMENT_SQL = _SQL["box_by_segment"]
OPTION_COOCCURRENCE_SQL = _SQL["cooccurrence"]


def _banner_sql():
    from pollframe.functions.sqltext import sql_mean, sql_num, sql_round
    from pollframe.operators.answers import EXPLODE_ANSWERS_SQL

    body = EXPLODE_ANSWERS_SQL[len("WITH "):].split("\nSELECT response_id, question_id, ordinal, option AS value FROM split", 1)
    vals = "WITH " + body[0] + ",\nvals AS (\nSELECT response_id, question_id, ordinal, option AS value FROM split" + body[1] + ")"
    segs = "segq AS (SELECT question_id FROM catalog WHERE include AND is_segment)"
    nums = f"""numq AS (SELECT question_id, position FROM catalog WHERE include AND type IN ('rating', 'numeric')),
nums AS (SELECT response_id, question_id, {sql_num('raw')} AS v FROM cells JOIN numq USING (question_id)
         WHERE {sql_num('raw')} IS NOT NULL)"""

    def contrib(seg_filter: str, rating_filter: str) -> str:
        return f"""con AS (
  SELECT s.question_id AS segment_question, n.question_id AS rating_question, s.value AS segment, n.v
  FROM vals s JOIN nums n USING (response_id)
  WHERE s.question_id IN ({seg_filter}) AND n.question_id IN ({rating_filter})),
mx AS (SELECT segment_question, rating_question, max(v) AS m FROM con GROUP BY ALL),
st AS (
  SELECT segment_question, rating_question, segment, CAST(count(*) AS BIGINT) AS n,
         {sql_round(sql_mean('v'), 2)} AS mean, {sql_round('median(v)', 2)} AS median,
         {sql_round('sum(CASE WHEN m <= 5 THEN v IN (4, 5) ELSE v >= 9 END::INT) / count(*) * 100', 1)} AS top2_pct,
         {sql_round('sum(CASE WHEN m <= 5 THEN v IN (1, 2) ELSE v <= 6 END::INT) / count(*) * 100', 1)} AS bottom2_pct
  FROM con JOIN mx USING (segment_question, rating_question) GROUP BY segment_question, rating_question, segment)"""

    rating_banner = vals + ",\n" + segs + ",\n" + nums + ",\n" + contrib("SELECT question_id FROM segq", "SELECT question_id FROM numq") + "\nSELECT * FROM st"
    first12 = "SELECT question_id FROM numq ORDER BY position LIMIT 12"
    matrix = vals + ",\n" + segs + ",\n" + nums + ",\n" + contrib("'q01'", first12) + """
SELECT rating_question AS question_id, segment, m.metric,
       CASE m.metric WHEN 'mean' THEN mean WHEN 'top2' THEN top2_pct ELSE bottom2_pct END AS value
FROM st CROSS JOIN (VALUES ('mean'), ('top2'), ('bottom2')) m(metric)"""
    banner = vals + ",\n" + segs + f""",
choiceq AS (SELECT question_id FROM catalog WHERE include AND type IN ('single_choice', 'multiple_choice')),
pairs AS (
  SELECT r.question_id AS row_question, c.question_id AS col_question, r.value AS row_value, c.value AS col_value,
         count(*) AS n
  FROM vals r JOIN vals c USING (response_id)
  WHERE r.question_id IN (SELECT question_id FROM choiceq) AND c.question_id IN (SELECT question_id FROM segq)
    AND r.question_id <> c.question_id
  GROUP BY ALL),
rl AS (SELECT DISTINCT row_question, col_question, row_value FROM pairs),
cl AS (SELECT DISTINCT row_question, col_question, col_value FROM pairs),
grid AS (
  SELECT rl.row_question, rl.col_question, row_value, col_value, CAST(coalesce(p.n, 0) AS BIGINT) AS n
  FROM rl JOIN cl USING (row_question, col_question)
  LEFT JOIN pairs p USING (row_question, col_question, row_value, col_value))
SELECT *, {sql_round('n / sum(n) OVER (PARTITION BY row_question, col_question, col_value) * 100', 1)} AS pct_col FROM grid"""
    cooc = vals + """,
sets AS (
  SELECT response_id, question_id, list_distinct(list(value)) AS s FROM vals
  WHERE question_id IN (SELECT question_id FROM catalog WHERE include AND type = 'multiple_choice')
  GROUP BY ALL),
member AS (SELECT response_id, question_id, unnest(s) AS o FROM sets),
opts AS (SELECT DISTINCT question_id, o FROM member),
multi_q AS (SELECT question_id FROM opts GROUP BY ALL HAVING count(*) >= 2),
hits AS (
  SELECT question_id, a.o AS option_a, b.o AS option_b, count(*) AS n
  FROM member a JOIN member b USING (response_id, question_id) GROUP BY ALL)
SELECT question_id, a.o AS option_a, b.o AS option_b, CAST(coalesce(h.n, 0) AS BIGINT) AS n
FROM opts a JOIN opts b USING (question_id)
LEFT JOIN hits h ON h.question_id = a.question_id AND h.option_a = a.o AND h.option_b = b.o
WHERE question_id IN (SELECT question_id FROM multi_q)"""
    return {"rating_banner": rating_banner, "matrix": matrix, "banner": banner, "cooc": cooc}


# Reference SQL (DuckDB) of the multi-question banners, matrix and co-occurrence.
_SQL = _banner_sql()
RATING_BANNER_SQL = _SQL["rating_banner"]
SEGMENT_RATING_MATRIX_SQL = _SQL["matrix"]
BANNER_CROSSTABS_SQL = _SQL["banner"]
COOCCURRENCE_ALL_MULTI_SQL = _SQL["cooc"]
