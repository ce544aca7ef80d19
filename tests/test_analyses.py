"""Comparisons of segments, joint drivers, drop-out, examples of themes and the banner book."""

import os

import numpy as np
import pandas as pd
import pytest

from pollframe.operators.correlation import joint_driver_analysis, spearman_matrix
from pollframe.operators.crosstabs import segment_differences, segment_rating_matrix, segment_rating_pivot, wide_table
from pollframe.operators.opentext import coded_answer_examples
from pollframe.operators.responses import questionnaire_dropout
from pollframe.plans.report import write_banner_book
from tests.conftest import make_catalog, respondents


def test_segment_differences(six):
    found = {(r.question_id, r.option, r.segment): r for r in segment_differences(*six).collect()}
    # Four respondents gave tools and a segment: three of A (x and y, x twice, x and y) and one of B (y).
    assert set(found) == {("tools", o, s) for o in "xy" for s in "AB"}
    x = found["tools", "x", "A"]
    assert (x.n_in, x.chosen_in, x.n_out, x.chosen_out, x.diff) == (3, 3, 1, 0, 100.0)
    assert x.z == pytest.approx(1 / (0.75 * 0.25 * (1 / 3 + 1)) ** 0.5)
    y = found["tools", "y", "B"]
    assert (y.n_in, y.chosen_in, y.n_out, y.chosen_out) == (1, 1, 3, 2) and y.diff == pytest.approx(100 / 3)


def test_differences_without_others_or_variation(spark):
    current = respondents(spark, ["seg", "a"], [("S", "yes"), ("S", "yes"), ("S", None)])
    row = segment_differences(current, make_catalog({"seg": "single_choice", "a": "single_choice"}, segments=("seg",))).first()
    assert tuple(row) == ("a", "yes", "seg", "S", 2, 2, 0, 0, None, None)


def drivers_table(spark, columns):
    names = list(columns)
    rows = [tuple(None if v is None else str(v) for v in r) for r in zip(*columns.values())]
    return respondents(spark, names, rows), make_catalog({n: "numeric" for n in names})


def test_joint_drivers(spark):
    r = np.random.default_rng(1)
    a, b = r.permutation(60), r.permutation(60)
    current, catalog = drivers_table(spark, {"out": (2 * a + b).tolist(), "a": a.tolist(), "b": b.tolist(), "flat": [1] * 60})
    found = joint_driver_analysis(current, catalog).collect()
    rank = np.corrcoef([pd.Series(x).rank() for x in (2 * a + b, a, b)])
    share = np.linalg.solve(rank[1:, 1:], rank[0, 1:])
    assert [x.driver for x in found] == ["a", "b"], "a constant question is no driver"
    assert [x.coefficient for x in found] == pytest.approx(share.tolist()) and found[0].explained == pytest.approx(share @ rank[0, 1:])


def test_single_and_identical_drivers(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8]
    current, catalog = drivers_table(spark, {"out": list(range(12)), "a": values})
    only = joint_driver_analysis(current, catalog).first()
    assert only.coefficient == pytest.approx(only.correlation) and only.explained == pytest.approx(only.correlation**2)
    assert round(only.correlation, 2) == spearman_matrix(current, catalog).where("question_a = 'out' and question_b = 'a'").first().rho
    current, catalog = drivers_table(spark, {"out": list(range(12)), "a": values, "b": values})
    assert [(r.driver, r.coefficient, r.explained) for r in joint_driver_analysis(current, catalog).collect()] == [("a", None, None), ("b", None, None)]


def test_dropout(spark):
    current = respondents(spark, ["q1", "q2", "q3"], [("a", None, ""), ("a", "b", None), (None, "b", None), (None, None, None), ("a", None, None)])
    headers = spark.createDataFrame([(1, "q1", "?"), (2, "q2", "?"), (3, "q3", "?")], "position int, column_name string, header string")
    assert [tuple(r) for r in questionnaire_dropout(current, headers).collect()] == [
        (0, None, 5, 1, 0.2), (1, "q1", 4, 1, 0.25), (2, "q2", 3, 2, 2 / 3), (3, "q3", 1, 1, 1.0)
    ]
    assert [r.stopped_share for r in questionnaire_dropout(current.limit(0), headers).collect()] == [None] * 4


def test_examples_are_numbered_within_a_huge_theme(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    coded = spark.range(500).selectExpr("id as response_id", "if(id % 50 = 0, 'rare', 'none') as theme", "'same' as text")
    ordinals = spark.range(500).selectExpr("id as response_id", "500 - id as ordinal")
    rows = coded_answer_examples(coded, ordinals).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.theme, r.answer_no) for r in rows] == [("none", k) for k in range(1, 491)] + [("rare", k) for k in range(1, 11)]
    assert [r.response_id for r in rows if r.theme == "rare"] == list(range(450, -1, -50))


def test_pivot_holds_the_matrix(six):
    current, catalog = six
    wide = segment_rating_pivot(current, catalog, "seg")
    assert wide.columns == ["question_id", "metric", "A", "B"]
    cells = {(r.question_id, r.metric, s): r[s] for r in wide.collect() for s in "AB"}
    assert cells == {(r.question_id, r.metric, r.segment): r.value for r in segment_rating_matrix(current, catalog, "seg").collect()}


def test_labels_that_differ_in_case_keep_their_columns(spark):
    cells = spark.createDataFrame([("r", "Да", 1), ("r", "да", 2), ("r", "r.ow", 3), ("s", "да", 4)], "row string, label string, n int")
    wide = wide_table(cells, ["row"], ["label"], "n", 0).orderBy("row")
    assert wide.columns == ["row", "r.ow", "Да", "да [2]"]
    assert [tuple(r) for r in wide.collect()] == [("r", 3, 1, 2), ("s", 0, 0, 4)]


def test_a_smaller_book_replaces_a_larger_one(six, scratch_dir):
    current, catalog = six
    path = os.path.join(scratch_dir, "book")
    first = {r.name: tuple(r)[1:] for r in write_banner_book(current, catalog, path).collect()}
    # tools: x with A three times (once per mention), y with A twice, y with B once.
    assert first == {"tools": (2, 3, 7.0), "ratings": (1, 3, pytest.approx(4.67 + 1.5))}
    assert sorted(os.listdir(path)) == ["ratings", "tools"]
    less = make_catalog({"seg": "single_choice", "tools": "ignore", "score": "rating"}, segments=("seg",))
    assert [r.name for r in write_banner_book(current, less, path).collect()] == ["ratings"]
    assert os.listdir(path) == ["ratings"]
    assert write_banner_book(current, make_catalog({"score": "rating"}), path).count() == 0
