import re

from pollframe.operators import summaries as S
from tests.conftest import make_catalog, respondents


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_single_choice_counts(spark, six):
    current, catalog = six
    rows = by(S.single_choice_counts(current, catalog).collect(), "option")
    assert (rows["A"]["n"], rows["A"]["pct"], rows["A"]["rank"]) == (3, 60.0, 1)
    assert (rows["B"]["n"], rows["B"]["pct"], rows["B"]["base"]) == (2, 40.0, 5)


def test_multi_choice_counts_base_includes_empty_cells(spark, six):
    current, catalog = six
    rows = by(S.multi_choice_counts(current, catalog).collect(), "option")
    assert (rows["x"]["mentions"], rows["x"]["base"], rows["x"]["pct"]) == (4, 5, 80.0)
    assert (rows["y"]["mentions"], rows["y"]["pct"]) == (3, 60.0)


def test_rating_summary(spark, six):
    current, catalog = six
    r = S.rating_summary(current, catalog).first()
    assert (r["n"], r["mean"], r["median"], r["sd"], r["top2_pct"], r["bottom2_pct"], r["missing"]) == (
        5, 3.4, 4.0, 1.82, 60.0, 40.0, 0,
    )


def box(spark, values):
    current = respondents(spark, ["r"], [(v,) for v in values])
    r = S.box_scores(current, make_catalog({"r": "numeric"})).first()
    return round(r["top2_pct"], 1), round(r["bottom2_pct"], 1)


def test_box_regimes(spark):
    assert box(spark, ["1", "2", "3", "4", "5"]) == (40.0, 40.0)
    assert box(spark, ["0", "6", "7", "9", "10"]) == (40.0, 40.0)
    assert box(spark, ["1", "4", "7"]) == (0.0, 66.7)
    assert box(spark, ["10", "20", "30", "40", "50"]) == (40.0, 40.0)
    assert box(spark, ["0", "4,5", "5"]) == (33.3, 0.0)


def test_empty_and_single_value_summaries(spark):
    current = respondents(spark, ["a", "b"], [("x", "3"), (None, None)])
    rows = by(S.rating_summary(current, make_catalog({"a": "numeric", "b": "rating"})).collect(), "question_id")
    assert rows["a"]["n"] == 0 and rows["a"]["mean"] is None and rows["a"]["missing"] == 1
    assert rows["b"]["n"] == 1 and rows["b"]["sd"] is None and rows["b"]["mean"] == 3.0


def test_topline_valid_exceeds_n(spark, six):
    current, catalog = six
    rows = by(S.topline(current, catalog).collect(), "question_id")
    assert (rows["score"]["valid"], rows["score"]["n"], rows["score"]["missing"]) == (6, 5, 0)
    assert (rows["seg"]["n_options"], rows["seg"]["top_option"], rows["seg"]["top_pct"]) == (2, "A", 60.0)
    assert rows["comment"]["n_text_answers"] == 4
    assert rows["seg"]["mean"] is None and rows["comment"]["n_options"] is None


def test_rating_distribution_merges_number_spellings(spark):
    current = respondents(spark, ["r"], [("5",), ("5,0",), (" 5",), ("5.0",), ("x",)])
    rows = S.rating_distribution(current, make_catalog({"r": "rating"})).collect()
    assert [(r["value"], r["n"]) for r in rows] == [(5.0, 4)]


def test_topline_block_filter(spark, six):
    current, catalog = six
    rows = S.topline(current, catalog, blocks=["Профиль"]).collect()
    assert [r["question_id"] for r in rows] == ["seg"]
    assert S.topline(current, catalog, blocks=[]).count() == 0


def test_topline_leaves_answers_of_a_question_apart(spark, six):
    current, catalog = six
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for a large table of answers
    try:
        plan = S.topline(current, catalog)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert not re.search(r"SortMergeJoin \[question_id#\d+\], \[question_id#\d+\], Inner", plan)
