import os

from pyspark.sql import functions as F

from pollframe.operators import approx, opentext
from pollframe.operators.answers import answer_cells
from pollframe.functions import clean_text, parse_number
from pollframe.plans.survey import Survey


def survey(spark, data_dir):
    return Survey.from_folder(spark, os.path.join(data_dir, "sf0.01"))


def test_top_words_error_bound(spark, data_dir):
    s = survey(spark, data_dir)
    exact = opentext.word_count_rows(
        opentext.substantive_answers(s.current, s.catalog, s.config, [opentext.first_text_question(s.catalog)]), [], s.config
    )
    counts = {r["word"]: r["n"] for r in exact.collect()}
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    est = {r["word"]: r["n_est"] for r in approx.approx_top_words(s.current, s.catalog, s.config).collect()}
    assert len(est) <= 100
    assert all(abs(n - counts[w]) <= 0.001 * total for w, n in est.items())
    assert all(w in est for w, c in counts.items() if c > c100 + 0.002 * total)


def test_quartiles_rank_bound(spark, data_dir):
    s = survey(spark, data_dir)
    nums = answer_cells(s.current, s.catalog.variables()).select("question_id", parse_number(F.col("raw")).alias("v"))
    values = {}
    for r in nums.where(F.col("v").isNotNull()).collect():
        values.setdefault(r["question_id"], []).append(r["v"])
    for r in approx.approx_rating_quantiles(s.current, s.catalog).collect():
        data = sorted(values.get(r["question_id"], []))
        assert r["n"] == len(data)
        if not data:
            assert r["median"] is None
            continue
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, est in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert est in data
            lo = sum(1 for v in data if v < est) + 1
            hi = sum(1 for v in data if v <= est)
            target = p * len(data)
            assert lo - 0.01 * len(data) <= target <= hi + 0.01 * len(data)


def test_distinct_answers_within_five_percent(spark, data_dir):
    s = survey(spark, data_dir)
    qs = s.catalog.ids()
    exact = {
        r["question_id"]: r["d"]
        for r in answer_cells(s.current, qs).select("question_id", clean_text(F.col("raw")).alias("c"))
        .groupBy("question_id").agg(F.count_distinct("c").alias("d")).collect()
    }
    for r in approx.approx_distinct_answers(s.current, qs).collect():
        d = exact.get(r["question_id"], 0)
        assert abs(r["distinct_est"] - d) <= 0.05 * d
