"""Single-question summaries: option counts, box scores, rating summaries and the topline.

Every summary starts from a histogram: cells counted per question and distinct raw text (for
choices) or distinct parsed number (for ratings). Only that first aggregation sees respondent-sized
data; cleaning, splitting, quantiles, moments and box shares all run on the histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollframe.config import CHOICE_TYPES, DEFAULT_CONFIG, NUMERIC_TYPES, TEXT_TYPES, SurveyConfig
from pollframe.functions import clean_text, is_junk, parse_number, round_half_even, split_options
from pollframe.functions.rounding import percent, weighted_mean
from pollframe.operators.answers import answer_cells
from pollframe.operators.ranking import running_weights
from pollframe.plans.storage import output_path, write_table

RATING_SUMMARY_COLUMNS = ["n", "mean", "median", "sd", "top2_pct", "bottom2_pct", "missing"]


def raw_histogram(current: DataFrame, questions: list[str]) -> DataFrame:
    """(question_id, raw, w): non-NULL cells counted per distinct raw text."""
    cells = answer_cells(current, questions, keep=())
    counts = cells.groupBy("question_id", "raw").agg(F.count(F.lit(1)).alias("w"))
    # A text that depends on its count keeps Spark from moving filters on cleaned texts before the counting, to every cell.
    return counts.select("question_id", F.when(F.col("w") > 0, F.col("raw")).alias("raw"), "w")


def numeric_histogram(current: DataFrame, questions: list[str], by: tuple = ()) -> DataFrame:
    """(by..., question_id, num, cells, answered): cells per distinct parsed number.

    NULL cells are kept (``num`` NULL, ``answered`` 0) so respondents and missing answers of every
    group come from the same pass; unparseable cells fall in the ``num`` NULL row too.
    """
    if not questions:
        by_schema = [f"{f.name} {f.dataType.simpleString()}" for f in current.schema if f.name in by]
        schema = ", ".join(by_schema + ["question_id string", "num double", "cells long", "answered long"])
        return current.sparkSession.createDataFrame([], schema)
    cells = current.select(*by, *questions).unpivot(list(by), questions, "question_id", "raw")
    return cells.groupBy(*by, "question_id", parse_number(F.col("raw")).alias("num")).agg(
        F.count(F.lit(1)).alias("cells"), F.count("raw").alias("answered")
    )


def numeric_stats(hist: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: n, mean, median, sd, max, quartiles and box shares, unrounded.

    Box regime by the observed maximum m: m <= 5 counts 4 and 5 as top and 1 and 2 as bottom;
    m <= 10 counts >= 9 and <= 6; beyond that the top is >= Q3 and the bottom <= Q1, with
    quartiles interpolated linearly between sorted values. Positions come from running weights over
    ranges of values, so no task holds a whole question. Squared deviations are taken from a rough
    mean and corrected by the exact one.
    """
    num = F.col("num")
    weight = F.when(num.isNotNull(), F.col("answered")).otherwise(F.lit(0))
    base = hist.select(*groups, "num", "cells", "answered", weight.alias("w"))
    w, through, total, known = F.col("w"), F.col("_through"), F.col("_total"), num.isNotNull()
    value_at = lambda position: F.min(F.when(known & (through > position), F.struct("num", through.alias("through"), "w")))
    count = lambda condition: F.sum(F.when(condition, w).otherwise(0))
    quart = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    out = running_weights(base, groups, "num", "w").groupBy(*groups).agg(
        F.max("_total").alias("n"),
        weighted_mean(num, w).alias("mean"),
        F.max("num").alias("max_value"),
        F.max("_centre").alias("_centre"),
        F.sum(F.when(known, w * (num - F.col("_centre")) * (num - F.col("_centre")))).alias("_m2"),
        count(num.isin(4.0, 5.0)).alias("_top5"), count(num.isin(1.0, 2.0)).alias("_bottom5"),
        count(num >= 9).alias("_top10"), count(num <= 6).alias("_bottom10"),
        *[value_at(F.floor((total - 1) * p)).alias(f"_{name}_lo") for name, p in quart.items()],
        *[value_at(F.ceil((total - 1) * p)).alias(f"_{name}_hi") for name, p in quart.items()],
        F.sum("cells").alias("respondents"),
        F.sum("answered").alias("valid"),
    )
    for name, p in quart.items():
        pos, lo, hi = (F.col("n") - 1) * F.lit(p), F.col(f"_{name}_lo.num"), F.col(f"_{name}_hi.num")
        out = out.withColumn(name, lo + (hi - lo) * (pos - F.floor(pos)))
    # No value lies between the two that a quartile is interpolated from.
    first_top = F.when(F.col("_q3_lo.num") >= F.col("q3"), F.col("_q3_lo")).otherwise(F.col("_q3_hi"))
    last_bottom = F.when(F.col("_q1_hi.num") <= F.col("q1"), F.col("_q1_hi")).otherwise(F.col("_q1_lo"))
    m, shift = F.col("max_value"), F.col("mean") - F.col("_centre")
    out = out.withColumns({
        "n_top": F.when(m <= 5, F.col("_top5")).when(m <= 10, F.col("_top10")).otherwise(F.col("n") - first_top["through"] + first_top["w"]),
        "n_bottom": F.when(m <= 5, F.col("_bottom5")).when(m <= 10, F.col("_bottom10")).otherwise(last_bottom["through"]),
        "m2": F.greatest(F.col("_m2") - F.col("n") * shift * shift, F.lit(0.0)),
    })
    n = F.col("n").cast("long")
    sd = F.when(n >= 2, F.sqrt(F.col("m2") / (n - 1)))
    has = n > 0
    return out.select(
        *groups,
        n.alias("n"),
        F.when(has, F.col("mean")).alias("mean"),
        F.when(has, F.col("median")).alias("median"),
        sd.alias("sd"),
        F.when(has, F.col("max_value")).alias("max_value"),
        F.when(has, F.col("q1")).alias("q1"),
        F.when(has, F.col("q3")).alias("q3"),
        F.when(has, percent(F.col("n_top"), n)).alias("top2_pct"),
        F.when(has, percent(F.col("n_bottom"), n)).alias("bottom2_pct"),
        (F.col("respondents") - F.col("valid")).alias("missing"),
    )


def _rounded_summary(stats: DataFrame, groups: list[str]) -> DataFrame:
    return stats.select(
        *groups,
        "n",
        round_half_even(F.col("mean"), 2).alias("mean"),
        round_half_even(F.col("median"), 2).alias("median"),
        round_half_even(F.col("sd"), 2).alias("sd"),
        round_half_even(F.col("top2_pct"), 1).alias("top2_pct"),
        round_half_even(F.col("bottom2_pct"), 1).alias("bottom2_pct"),
        F.col("missing").cast("long").alias("missing"),
    )


def box_scores(current: DataFrame, catalog) -> DataFrame:
    """Top-2-box and bottom-2-box shares of every included rating and numeric question."""
    stats = numeric_stats(numeric_histogram(current, catalog.variables()), ["question_id"])
    return stats.select("question_id", "n", "max_value", "top2_pct", "bottom2_pct")


def rating_summary(current: DataFrame, catalog, questions=None) -> DataFrame:
    """Count, mean, median, sample deviation, box scores and missing answers per question."""
    questions = catalog.variables() if questions is None else questions
    stats = numeric_stats(numeric_histogram(current, questions), ["question_id"])
    return _rounded_summary(stats, ["question_id"])


def rating_summary_by_collector(current: DataFrame, catalog) -> DataFrame:
    """The rating summary per collection channel; NULL collectors form one group."""
    hist = numeric_histogram(current, catalog.variables(), by=("collector",))
    stats = numeric_stats(hist, ["question_id", "collector"])
    return _rounded_summary(stats, ["question_id", "collector"])


def rating_distribution(current: DataFrame, catalog) -> DataFrame:
    """Respondents per distinct number of every included rating and numeric question."""
    hist = numeric_histogram(current, catalog.variables())
    return hist.where(F.col("num").isNotNull()).select(
        "question_id", F.col("num").alias("value"), F.col("answered").alias("n")
    )


def _ranked(counts: DataFrame, n_col: str) -> DataFrame:
    order = Window.partitionBy("question_id").orderBy(F.col(n_col).desc(), F.col("option").asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def single_choice_counts(current: DataFrame, catalog, questions=None) -> DataFrame:
    """Respondents per cleaned option of every single-choice question, with share and rank."""
    questions = catalog.included(["single_choice"]) if questions is None else questions
    hist = raw_histogram(current, questions)
    options = (
        hist.select("question_id", clean_text(F.col("raw")).alias("option"), "w")
        .where(F.col("option").isNotNull())
        .groupBy("question_id", "option")
        .agg(F.sum("w").alias("n"))
    )
    base = options.groupBy("question_id").agg(F.sum("n").alias("base"))
    out = options.join(F.broadcast(base), "question_id").withColumn(
        "pct", round_half_even(percent(F.col("n"), F.col("base")), 1)
    )
    return _ranked(out, "n").select("question_id", "option", "n", "base", "pct", "rank")


def multi_choice_counts(current: DataFrame, catalog, questions=None) -> DataFrame:
    """Mentions per option of every multi-select question, as a share of those who answered."""
    questions = catalog.included(["multiple_choice"]) if questions is None else questions
    hist = raw_histogram(current, questions)
    base = hist.groupBy("question_id").agg(F.sum("w").alias("base"))
    options = (
        hist.select("question_id", F.explode(split_options(clean_text(F.col("raw")))).alias("option"), "w")
        .groupBy("question_id", "option")
        .agg(F.sum("w").alias("mentions"))
    )
    out = options.join(F.broadcast(base), "question_id").withColumn(
        "pct", round_half_even(percent(F.col("mentions"), F.col("base")), 1)
    )
    return _ranked(out, "mentions").select("question_id", "option", "mentions", "base", "pct", "rank")


TOPLINE_COLUMNS = [
    ("question_id", "string"), ("number", "string"), ("block", "string"), ("question", "string"),
    ("type", "string"), ("valid", "bigint"), ("missing", "bigint"), ("n", "bigint"),
    ("mean", "double"), ("median", "double"), ("sd", "double"), ("top2_pct", "double"),
    ("bottom2_pct", "double"), ("n_options", "bigint"), ("top_option", "string"),
    ("top_pct", "double"), ("n_text_answers", "bigint"),
]


def topline(current: DataFrame, catalog, config: SurveyConfig = DEFAULT_CONFIG, blocks=None) -> DataFrame:
    """One summary row per included question, with statistics chosen by its type.

    ``blocks`` limits the questions to some blocks; the limit applies to the catalog before any
    answer is read, so unrequested questions are never scanned.
    """
    spark = current.sparkSession
    entries = [
        e for e in catalog.entries if e["include"] and (blocks is None or e["block"] in set(blocks))
    ]
    questions = spark.createDataFrame(
        [(e["question_id"], e["number"], e["block"], e["name"], e["type"]) for e in entries],
        "question_id string, number string, block string, question string, type string",
    )
    ids = [e["question_id"] for e in entries]
    if ids:
        cells = current.select(*ids).unpivot([], ids, "question_id", "raw")
        counts = cells.groupBy("question_id", "raw").agg(F.count(F.lit(1)).alias("w"))
    else:
        counts = spark.createDataFrame([], "question_id string, raw string, w long")
    # Without the hint, all answers to a question would move to one task to learn its type.
    return topline_of_counts(F.broadcast(questions), write_table(counts, output_path(spark, "answer_counts")), config)


def topline_of_counts(questions: DataFrame, counts: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The topline of typed questions whose cells are counted per distinct raw text, NULL ones too.

    Questions are only joined, never listed, so there may be as many as there are surveys to summarise.
    """
    raw, clean, w, kind = F.col("raw"), F.col("clean"), F.col("w"), F.col("type")
    typed = counts.join(questions.select("question_id", "type"), "question_id")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, w)), F.lit(0))
    answered = counts.groupBy("question_id").agg(total(raw.isNotNull()).alias("valid"), total(raw.isNull()).alias("missing"))
    numbers = typed.where(kind.isin(list(NUMERIC_TYPES))).groupBy("question_id", parse_number(raw).alias("num")).agg(
        F.sum("w").alias("cells"), total(raw.isNotNull()).alias("answered")
    )
    numeric = _rounded_summary(numeric_stats(numbers, ["question_id"]), ["question_id"]).drop("missing")
    texts = typed.where(raw.isNotNull() & kind.isin([*CHOICE_TYPES, *TEXT_TYPES])).select("question_id", "type", "w", clean_text(raw).alias("clean"))
    meaningful = ~is_junk(clean, config.junk_answers, config.junk_max_symbol_length)
    bases = texts.groupBy("question_id").agg(
        total((kind == "multiple_choice") | clean.isNotNull()).alias("base"), total(meaningful).alias("n_text_answers")
    )
    one = F.when(clean.isNotNull(), F.array(clean))
    given = F.when(kind == "multiple_choice", split_options(clean)).otherwise(one)
    options = texts.where(kind.isin(list(CHOICE_TYPES))).select("question_id", F.explode(given).alias("option"), "w")
    options = options.groupBy("question_id", "option").agg(F.sum("w").alias("n"))
    top = options.groupBy("question_id").agg(F.count("*").alias("n_options"), F.min(F.struct((-F.col("n")).alias("less"), "option")).alias("top"))
    out = questions
    for part in (answered, numeric, bases, top):
        out = out.join(part, "question_id", "left")
    number = lambda name: F.coalesce(name, F.lit(0))
    values = {
        "valid": number("valid"), "missing": number("missing"),
        "n_options": F.when(kind.isin(list(CHOICE_TYPES)), number("n_options")),
        "top_option": F.col("top.option"),
        "top_pct": round_half_even(percent(-F.col("top.less"), F.col("base")), 1),
        "n_text_answers": F.when(kind.isin(list(TEXT_TYPES)), number("n_text_answers")),
    }
    return out.select("question_id", *[values.get(c, F.col(c)).cast(t).alias(c) for c, t in TOPLINE_COLUMNS[1:]])


def _summaries_sql():
    from pollframe.functions.sqltext import sql_clean, sql_mean, sql_num, sql_round
    from pollframe.operators.answers import SPLIT_CTE, SUBSTANTIVE_ANSWERS_SQL
    from pollframe.operators.catalog import CATALOG_CTES

    w = "WITH " + CATALOG_CTES + ",\n"
    single = f"""sc AS (
  SELECT question_id, option, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT question_id, {sql_clean('raw')} AS option FROM cells JOIN catalog USING (question_id)
        WHERE include AND type = 'single_choice')
  WHERE option IS NOT NULL GROUP BY ALL),
single AS (
  SELECT question_id, option, n, CAST(sum(n) OVER (PARTITION BY question_id) AS BIGINT) AS base,
         {sql_round('n / sum(n) OVER (PARTITION BY question_id) * 100', 1)} AS pct,
         CAST(row_number() OVER (PARTITION BY question_id ORDER BY n DESC, option) AS INTEGER) AS rank
  FROM sc)"""
    multi = SPLIT_CTE + f""",
mbase AS (
  SELECT question_id, CAST(count(*) AS BIGINT) AS base FROM cells JOIN catalog USING (question_id)
  WHERE include AND type = 'multiple_choice' GROUP BY ALL),
mc AS (SELECT question_id, option, CAST(count(*) AS BIGINT) AS mentions FROM split GROUP BY ALL),
multi AS (
  SELECT question_id, option, mentions, base, {sql_round('mentions / base * 100', 1)} AS pct,
         CAST(row_number() OVER (PARTITION BY question_id ORDER BY mentions DESC, option) AS INTEGER) AS rank
  FROM mc JOIN mbase USING (question_id))"""

    def stats(group: str, cur_group: str) -> str:
        g = f"question_id{group}"
        return f"""vals AS (
  SELECT c.question_id{group.replace(', ', ', k.')}, {sql_num('c.raw')} AS v
  FROM cells c JOIN catalog USING (question_id) JOIN cur k USING (response_id)
  WHERE include AND type IN ('rating', 'numeric')),
resp AS (SELECT {cur_group} CAST(count(*) AS BIGINT) AS respondents FROM cur {'GROUP BY ALL' if cur_group else ''}),
valid AS (SELECT {g}, count(*) AS valid FROM vals GROUP BY ALL),
st AS (
  SELECT {g}, count(v) AS n, {sql_mean('v')} AS mean, median(v) AS med, stddev_samp(v) AS sd, max(v) AS mx,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM vals WHERE v IS NOT NULL GROUP BY ALL),
bx AS (
  SELECT {g},
    sum(CASE WHEN mx <= 5 THEN v IN (4, 5) WHEN mx <= 10 THEN v >= 9 ELSE v >= q3 END::INT) AS n_top,
    sum(CASE WHEN mx <= 5 THEN v IN (1, 2) WHEN mx <= 10 THEN v <= 6 ELSE v <= q1 END::INT) AS n_bottom
  FROM vals JOIN st USING ({g}) WHERE v IS NOT NULL GROUP BY ALL),
summary AS (
  SELECT {g}, CAST(coalesce(st.n, 0) AS BIGINT) AS n, st.mean, st.med, st.sd, st.mx,
         n_top / st.n * 100 AS top_raw, n_bottom / st.n * 100 AS bottom_raw,
         CAST(respondents - valid AS BIGINT) AS missing
  FROM valid LEFT JOIN st USING ({g}) LEFT JOIN bx USING ({g}) {'JOIN resp USING (' + cur_group.rstrip(', ') + ')' if cur_group else 'CROSS JOIN resp'})"""

    def rounded(group: str) -> str:
        return f"""SELECT question_id{group}, n, {sql_round('mean', 2)} AS mean, {sql_round('med', 2)} AS median,
       {sql_round('sd', 2)} AS sd, {sql_round('top_raw', 1)} AS top2_pct, {sql_round('bottom_raw', 1)} AS bottom2_pct, missing
FROM summary"""

    text_n = SUBSTANTIVE_ANSWERS_SQL.split("\nSELECT response_id, question_id, ", 1)[1]
    topline = w + single + ",\n" + multi + ",\n" + stats("", "") + f""",
sub AS (SELECT response_id, question_id, {text_n}),
choice AS (
  SELECT question_id, count(*) AS n_options, max(CASE WHEN rank = 1 THEN option END) AS top_option,
         max(CASE WHEN rank = 1 THEN pct END) AS top_pct
  FROM (SELECT question_id, option, pct, rank FROM single UNION ALL SELECT question_id, option, pct, rank FROM multi)
  GROUP BY ALL),
answered AS (
  SELECT question_id, CAST(count(raw) AS BIGINT) AS valid FROM cells GROUP BY ALL),
texts AS (SELECT question_id, count(*) AS n_text FROM sub GROUP BY ALL)
SELECT question_id, number, block, name AS question, type,
       CAST(coalesce(a.valid, 0) AS BIGINT) AS valid,
       CAST((SELECT count(*) FROM cur) - coalesce(a.valid, 0) AS BIGINT) AS missing,
       s.n, {sql_round('s.mean', 2)} AS mean, {sql_round('s.med', 2)} AS median, {sql_round('s.sd', 2)} AS sd,
       {sql_round('s.top_raw', 1)} AS top2_pct, {sql_round('s.bottom_raw', 1)} AS bottom2_pct,
       CASE WHEN type IN ('single_choice', 'multiple_choice') THEN CAST(coalesce(ch.n_options, 0) AS BIGINT) END AS n_options,
       ch.top_option, ch.top_pct,
       CASE WHEN type IN ('open_text', 'other_text') THEN CAST(coalesce(t.n_text, 0) AS BIGINT) END AS n_text_answers
FROM catalog LEFT JOIN answered a USING (question_id) LEFT JOIN summary s USING (question_id)
LEFT JOIN choice ch USING (question_id) LEFT JOIN texts t USING (question_id)
WHERE include"""
    return {
        "single": w + single + "\nSELECT * FROM single",
        "multi": w + multi + "\nSELECT * FROM multi",
        "box": w + stats("", "") + "\nSELECT question_id, n, mx AS max_value, top_raw AS top2_pct, bottom_raw AS bottom2_pct FROM summary",
        "summary": w + stats("", "") + "\n" + rounded(""),
        "by_collector": w + stats(", collector", "collector, ") + "\n" + rounded(", collector"),
        "distribution": w + stats("", "") + "\nSELECT question_id, v AS value, CAST(count(*) AS BIGINT) AS n FROM vals WHERE v IS NOT NULL GROUP BY ALL",
        "topline": topline,
    }


# Reference SQL (DuckDB) of the single-question summaries.
_SQL = _summaries_sql()
SINGLE_CHOICE_COUNTS_SQL = _SQL["single"]
MULTI_CHOICE_COUNTS_SQL = _SQL["multi"]
BOX_SCORES_SQL = _SQL["box"]
RATING_SUMMARY_SQL = _SQL["summary"]
RATING_SUMMARY_BY_COLLECTOR_SQL = _SQL["by_collector"]
RATING_DISTRIBUTION_SQL = _SQL["distribution"]
TOPLINE_SQL = _SQL["topline"]

# Reference SQL of option counts of every choice question in one table (single and multi).
OPTION_COUNTS_SQL = (
    "SELECT question_id, option, n, base FROM (" + SINGLE_CHOICE_COUNTS_SQL + ")\nUNION ALL\n"
    "SELECT question_id, option, mentions AS n, base FROM (" + MULTI_CHOICE_COUNTS_SQL + ")"
)
