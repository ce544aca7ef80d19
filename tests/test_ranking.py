import random

import numpy as np
import pandas as pd
import pytest

from pollframe.operators.correlation import spearman_matrix
from pollframe.operators.crosstabs import rating_by_segment
from pollframe.operators.ranking import running_weights
from pollframe.operators.summaries import box_scores, rating_summary
from tests.conftest import make_catalog, respondents

dice = random.Random(3)


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges of values apart, as they are for large questions."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield spark
    spark.conf.unset(setting)


def test_running_weights_carry_over_ranges(many_ranges):
    rows = [(g, v, dice.randrange(5)) for g in ("a", None) for v in [None, *map(float, dice.sample(range(-500, 500), 300))]]
    found = running_weights(many_ranges.createDataFrame(rows, "g string, v double, w long"), ["g"], "v", "w").collect()
    assert len(found) == len(rows)
    for r in found:
        mine = [(v, w) for g, v, w in rows if g == r.g]
        assert r._through == sum(w for v, w in mine if v is None or (r.v is not None and v <= r.v))
        assert r._total == sum(w for _, w in mine)


@pytest.fixture()
def continuous(many_ranges):
    table = pd.DataFrame({"seg": [dice.choice("AB") for _ in range(900)]})
    table["spend"] = [round(dice.expovariate(0.001), 2) + 1e6 for _ in range(900)]
    table["age"] = [float(dice.randrange(18, 90)) if dice.random() < 0.9 else None for _ in range(900)]
    table["score"] = [float(dice.randrange(1, 6)) for _ in range(900)]
    text = table.astype(object).where(table.notna(), None)
    rows = [tuple(None if v is None else str(v) for v in r) for r in text.itertuples(index=False)]
    catalog = make_catalog({"seg": "single_choice", "spend": "numeric", "age": "numeric", "score": "rating"}, segments=("seg",))
    return respondents(many_ranges, list(table.columns), rows), catalog, table


def test_summaries_of_continuous_questions(continuous):
    current, catalog, table = continuous
    boxes = {r.question_id: r for r in box_scores(current, catalog).collect()}
    for r in rating_summary(current, catalog).collect():
        x = table[r.question_id].dropna()
        assert (r.n, r.missing) == (len(x), 900 - len(x))
        assert (r.mean, r.median, r.sd) == pytest.approx((x.mean(), x.median(), x.std()), abs=0.0051)
        top, bottom = (x >= x.quantile(0.75), x <= x.quantile(0.25)) if r.question_id != "score" else (x.isin([4, 5]), x.isin([1, 2]))
        assert (boxes[r.question_id].top2_pct, boxes[r.question_id].bottom2_pct) == pytest.approx((100 * top.mean(), 100 * bottom.mean()))


def test_segments_and_ranks_of_continuous_questions(continuous):
    current, catalog, table = continuous
    medians = {r.segment: r.median for r in rating_by_segment(current, catalog, "spend", "seg").collect()}
    assert medians == pytest.approx(table.groupby("seg").spend.median().to_dict(), abs=0.0051)
    for r in spearman_matrix(current, catalog).collect():
        pair = table[[r.question_a, r.question_b]].dropna()
        want = np.corrcoef(pair.iloc[:, 0].rank(), pair.iloc[:, 1].rank())[0, 1]
        assert r.n == len(pair) and r.rho == pytest.approx(want, abs=0.0051)
