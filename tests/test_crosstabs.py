from pollframe.operators import crosstabs as X
from tests.conftest import make_catalog, respondents


def cells(df, *keys, value="n"):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_crosstab_counts_and_percent(spark, six):
    current, catalog = six
    counts = cells(X.crosstab_counts(current, catalog, "tools", "seg"), "row_value", "col_value")
    assert counts == {("x", "A"): 4, ("x", "B"): 0, ("y", "A"): 2, ("y", "B"): 1}
    pct = cells(X.crosstab_percent(current, catalog, "tools", "seg"), "row_value", "col_value", "metric", value="pct")
    assert [pct[("x", "A", m)] for m in ("column", "row", "total")] == [66.7, 100.0, 57.1]
    assert [pct[("y", "B", m)] for m in ("column", "row", "total")] == [100.0, 33.3, 14.3]
    assert pct[("x", "B", "column")] == 0.0


def test_rating_by_segment(spark, six):
    current, catalog = six
    rows = {r["segment"]: r for r in X.rating_by_segment(current, catalog, "score", "seg").collect()}
    assert (rows["A"]["mean"], rows["A"]["median"], rows["A"]["n"]) == (4.67, 5.0, 3)
    assert (rows["B"]["mean"], rows["B"]["median"], rows["B"]["n"]) == (1.5, 1.5, 2)
    by_tools = {r["segment"]: r for r in X.rating_by_segment(current, catalog, "score", "tools").collect()}
    assert (by_tools["x"]["mean"], by_tools["x"]["n"]) == (4.5, 4)
    assert (by_tools["y"]["mean"], by_tools["y"]["n"]) == (4.0, 3)


def test_box_by_segment_has_no_quantile_regime(spark, six):
    current, catalog = six
    rows = {r["segment"]: r for r in X.box_by_segment(current, catalog, "score", "seg").collect()}
    assert (rows["A"]["top2_pct"], rows["A"]["bottom2_pct"]) == (100.0, 0.0)
    assert (rows["B"]["top2_pct"], rows["B"]["bottom2_pct"]) == (0.0, 100.0)
    big = respondents(spark, ["s", "r"], [("A", v) for v in ["10", "20", "30", "40", "50"]])
    cat = make_catalog({"s": "single_choice", "r": "numeric"}, segments=("s",))
    r = X.box_by_segment(big, cat, "r", "s").first()
    assert (r["top2_pct"], r["bottom2_pct"]) == (100.0, 0.0)


def test_cooccurrence_counts_respondents(spark, six):
    current, catalog = six
    got = cells(X.option_cooccurrence(current, catalog, "tools"), "option_a", "option_b")
    assert got == {("x", "x"): 3, ("x", "y"): 2, ("y", "x"): 2, ("y", "y"): 3}


def test_cooccurrence_needs_two_options(spark):
    current = respondents(spark, ["t"], [("x;x",), ("x",)])
    assert X.option_cooccurrence(current, make_catalog({"t": "multiple_choice"}), "t").count() == 0


def test_segment_matrix_and_banners(spark, six):
    current, catalog = six
    matrix = cells(X.segment_rating_matrix(current, catalog, "seg"), "question_id", "segment", "metric", value="value")
    assert matrix[("score", "A", "mean")] == 4.67 and matrix[("score", "B", "bottom2")] == 100.0
    banner = cells(X.banner_crosstabs(current, catalog), "row_question", "col_question", "row_value", "col_value")
    assert banner[("tools", "seg", "x", "A")] == 4 and banner[("tools", "seg", "x", "B")] == 0
    ratings = cells(X.rating_banner(current, catalog), "segment_question", "rating_question", "segment", value="mean")
    assert ratings == {("seg", "score", "A"): 4.67, ("seg", "score", "B"): 1.5}


def test_net_promoter_score_overall_and_by_segment(spark):
    rows = [("A; B", "10", "7"), ("A;A", "9", "1"), ("B", "6", "2"), (None, "0", "3"), ("B", "8", None), ("A", "no", "4")]
    catalog = make_catalog({"seg": "multiple_choice", "nps": "rating", "seven": "rating"}, segments=("seg",))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in X.net_promoter_score(respondents(spark, ["seg", "nps", "seven"], rows), catalog).collect()}
    assert got == {
        ("nps", None, None): (5, 2, 2, 0.0),
        ("nps", "seg", "A"): (3, 3, 0, 100.0),
        ("nps", "seg", "B"): (3, 1, 1, 0.0),
    }


def test_ratings_are_parsed_after_counting(spark):
    current = respondents(spark, ["seg", "nps"], [("A", "10"), ("B", "3,5"), ("A", "skip")])
    catalog = make_catalog({"seg": "single_choice", "nps": "rating"}, segments=("seg",))
    contributions = X.segment_contributions(current, catalog, ["nps"], ["seg"])
    overall = X.net_promoter_score(current, make_catalog({"nps": "rating"}))
    for result in (contributions, overall):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "regexp_extract" in plan and "regexp_extract" not in plan.rsplit("Aggregate", 1)[1]
    assert {tuple(r) for r in contributions.collect()} == {("seg", "nps", "A", 10.0, 1), ("seg", "nps", "B", 3.5, 1)}
