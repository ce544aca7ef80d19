import random

import pytest

from pollframe.operators.summaries import multi_choice_counts, single_choice_counts
from pollframe.operators.weighting import NoSuchWeights, weighted_respondents, weighted_topline
from tests.conftest import make_catalog, respondents

COLUMNS = ["role", "area", "tools", "r1", "r2", "r3", "r4", "r5", "note"]
TYPES = {"role": "single_choice", "area": "single_choice", "tools": "multiple_choice", **{f"r{k}": "rating" for k in range(1, 6)}, "note": "open_text"}


def answers(role, area, k, flat):
    """A respondent whose ratings are all equal if ``flat``."""
    return (role, area, ["x; y", "x", " ; "][k % 3], *(["3"] * 5 if flat else [str((k + j) % 5 + 1) for j in range(5)]), f"note {k}")


@pytest.fixture()
def sample(spark):
    """More of the doctors and of the north fail the quality checks."""
    dice, rows = random.Random(8), []
    for k in range(300):
        role, area = dice.choice(["doctor", " <b>nurse</b>", "nurse", None]), dice.choice(["north", "south", "east"])
        rows.append(answers(role, area, k, dice.random() < (0.5 if role == "doctor" else 0.1) + (0.3 if area == "north" else 0)))
    return rows, respondents(spark, COLUMNS, rows), make_catalog(TYPES, segments=("role", "area"))


def test_weights_keep_the_profile(sample):
    rows, current, catalog = sample
    weights = {r.response_id - 1000: r.weight for r in weighted_respondents(current, catalog).collect()}
    assert set(weights) == {k for k, r in enumerate(rows) if len(set(r[3:8])) > 1}
    assert sum(weights.values()) == pytest.approx(len(weights)) and min(weights.values()) > 0
    clean = lambda v: v and v.replace("<b>", "").replace("</b>", "").strip()
    by_profile = {}
    for column in (0, 1):
        for value in {clean(r[column]) for r in rows}:
            share = sum(clean(r[column]) == value for r in rows) / len(rows)
            assert sum(w for k, w in weights.items() if clean(rows[k][column]) == value) / len(weights) == pytest.approx(share, rel=1e-7)
    for k, w in weights.items():
        by_profile.setdefault((clean(rows[k][0]), rows[k][1]), set()).add(w)
    assert all(len(w) == 1 for w in by_profile.values())
    w = {p: next(iter(v)) for p, v in by_profile.items()}
    assert w["doctor", "north"] * w["nurse", "south"] == pytest.approx(w["doctor", "south"] * w["nurse", "north"]), "weights are products of factors"


def test_values_without_kept_respondents_are_left_out(spark):
    rows = [answers("a", "n", k, False) for k in range(4)] + [answers("b", "n", k, False) for k in range(4, 6)] + [answers("gone", "n", 9, True), answers("b", "n", 8, True)]
    weights = weighted_respondents(respondents(spark, COLUMNS, rows), make_catalog(TYPES, segments=("role", "area"))).collect()
    assert {r.response_id: round(r.weight, 9) for r in weights} == {1000 + k: round(6 * (4 / 7 / 4 if k < 4 else 3 / 7 / 2), 9) for k in range(6)}


def test_no_weights_exist(spark):
    # Kept respondents are a-n and b-s only, so both questions would have to have the same shares.
    rows = [answers("a", "n", 1, False), answers("a", "n", 2, False), answers("b", "s", 3, False), answers("a", "s", 4, True)]
    catalog = make_catalog(TYPES, segments=("role", "area"))
    with pytest.raises(NoSuchWeights):
        weighted_respondents(respondents(spark, COLUMNS, rows), catalog).count()
    # With b-n too, only a zero weight of the last one would do.
    rows = [answers("a", "n", 1, False), answers("b", "s", 3, False), answers("b", "n", 5, False), answers("a", "s", 4, True)]
    with pytest.raises(NoSuchWeights):
        weighted_respondents(respondents(spark, COLUMNS, rows), catalog).count()


def test_without_weighting_questions(sample):
    _, current, _ = sample
    assert {r.weight for r in weighted_respondents(current, make_catalog(TYPES)).collect()} == {1.0}


def test_weighted_topline(spark, sample):
    rows, current, catalog = sample
    weights = weighted_respondents(current, catalog)
    found = {(r.question_id, r.option): r for r in weighted_topline(current, weights, catalog).collect()}
    w = {r.response_id - 1000: r.weight for r in weights.collect()}
    r1 = found["r1", None]
    assert r1.n == len(w) and r1.plain == pytest.approx(sum(int(rows[k][3]) for k in w) / len(w))
    assert r1.weighted == pytest.approx(sum(int(rows[k][3]) * x for k, x in w.items()) / sum(w.values()))
    y = found["tools", "y"]
    assert y.n == sum("y" in rows[k][2] for k in w)
    assert y.weighted == pytest.approx(100 * sum(x for k, x in w.items() if "y" in rows[k][2]) / sum(w.values()))
    assert found["role", "nurse"].weighted == pytest.approx(100 * sum(x for k, x in w.items() if "nurse" in (rows[k][0] or "")) / sum(x for k, x in w.items() if rows[k][0]))
    one = weights.selectExpr("response_id", "1D as weight")
    kept = current.join(one, "response_id", "left_semi")
    shares = {(r.question_id, r.option): r.pct for f in (single_choice_counts, multi_choice_counts) for r in f(kept, catalog).collect()}
    for r in weighted_topline(current, one, catalog).collect():
        assert r.weighted == pytest.approx(r.plain)
        assert r.option is None or round(r.plain, 1) == pytest.approx(shares[r.question_id, r.option], abs=0.11)
