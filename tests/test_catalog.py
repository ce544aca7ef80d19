from pyspark.sql import functions as F

from pollframe.operators import catalog as cat
from pollframe.operators.summaries import raw_histogram
from tests.conftest import respondents


def headers(spark, texts):
    rows = [(i + 1, f"q{i + 1:02d}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "position int, column_name string, header string")


def test_header_names_blocks(spark):
    h = headers(
        spark,
        [
            "2.1 Удобство (1 – плохо, 5 – хорошо)", "3.1 X (1-5)", "3.1 X", "3.1 X (ГДЕ 1 - мало)", "<br>",
            "1.2.3 x", "100.1 x", "01.2 x", "11.1 y", "&lt;b&gt;1.1 Роль", "2.2 Y (1 — em dash)",
        ],
    )
    names = cat.normalize_headers(h)
    got = {r["question_id"]: r["name"] for r in names.collect()}
    assert got["q01"] == "2.1 Удобство"
    assert got["q02"] == "3.1 X"
    assert got["q03"] == "3.1 X [2]"
    assert got["q04"] == "3.1 X [3]"
    assert got["q05"] == "Без названия"
    assert got["q10"] == "1.1 Роль"
    assert got["q11"] == "2.2 Y (1 — em dash)"
    blocks = {r["question_id"]: (r["number"], r["block"]) for r in cat.question_blocks(names).collect()}
    assert blocks["q06"] == ("1.2", "Профиль")
    assert blocks["q07"] == ("", "Без блока")
    assert blocks["q08"] == ("01.2", "Блок 01")
    assert blocks["q09"] == ("11.1", "Блок 11")
    assert blocks["q01"] == ("2.1", "Макросы и заготовки")


def infer(spark, values):
    current = respondents(spark, ["q01"], [(v,) for v in values])
    names = spark.createDataFrame([("q01", 1, "", "1.1 Вопрос")], "question_id string, position int, original string, name string")
    return cat.infer_question_types(current, names).first()["type"]


def test_semicolon_threshold(spark):
    assert infer(spark, ["a;b"] * 12 + ["a"] * 88) == "multiple_choice"
    assert infer(spark, ["a;b"] * 11 + ["a"] * 89) == "single_choice"


def test_numeric_threshold_and_rating_range(spark):
    assert infer(spark, [str(1 + i % 5) for i in range(75)] + ["x"] * 25) == "rating"
    assert infer(spark, [str(1 + i % 5) for i in range(74)] + ["x"] * 26) != "rating"
    assert infer(spark, [str(1 + i % 7) for i in range(100)]) == "rating"
    assert infer(spark, [str(1 + i % 8) for i in range(100)]) == "numeric"
    assert infer(spark, [str(i % 11) for i in range(100)]) == "numeric"


def test_short_labels_threshold(spark):
    assert infer(spark, [f"L{i % 18}" for i in range(100)]) == "single_choice"
    assert infer(spark, [f"w{i}" for i in range(44)] + ["w0"] * 56) == "single_choice"
    assert infer(spark, [f"w{i}" for i in range(45)] + ["w0"] * 55) == "open_text"


def test_empty_question_is_ignore_and_other_marker(spark):
    current = respondents(spark, ["q01", "q02"], [(None, "x"), ("  ", "y")])
    names = spark.createDataFrame(
        [("q01", 1, "", "1.1 A"), ("q02", 2, "", "4.3 Другое (укажите)")],
        "question_id string, position int, original string, name string",
    )
    got = {r["question_id"]: r["type"] for r in cat.infer_question_types(current, names).collect()}
    assert got == {"q01": "ignore", "q02": "other_text"}


def test_override_rules(spark):
    current = respondents(spark, ["q01", "q02"], [("A", "1"), ("B", "2")] * 5)
    h = headers(spark, ["1.1 Сегмент", "2.1 Оценка"])
    inferred = cat.question_catalog(current, h)
    edits = spark.createDataFrame(
        [
            (1, "q01", "2026-01-01 10:00:00", " Новый текст ", None, None, None, None, None),
            (2, "q01", "2026-01-01 10:00:00", None, "Rating", None, None, None, False),
            (3, "q99", "2026-01-01 09:00:00", "x", None, None, None, None, None),
            (4, "q02", "2026-01-01 08:00:00", None, "numeric", None, None, None, None),
            (5, "q02", "2026-01-01 07:00:00", None, "open_text", "Блок Б", None, None, None),
        ],
        "edit_id long, question_id string, edited_at string, text string, type string, block string, "
        "is_segment boolean, is_outcome boolean, include boolean",
    ).withColumn("edited_at", F.to_timestamp("edited_at"))
    edited, rejected = cat.override_catalog(inferred, edits)
    rows = {r["question_id"]: r for r in edited.collect()}
    assert rows["q01"]["text"] == " Новый текст "
    assert rows["q01"]["type"] == "single_choice"
    assert rows["q01"]["include"] is False
    assert rows["q01"]["is_segment"] is True
    assert rows["q02"]["type"] == "numeric"
    assert rows["q02"]["block"] == "Блок Б"
    assert len(rows) == 2
    reasons = sorted((r["edit_id"], r["reason"]) for r in rejected.collect())
    assert reasons == [(2, "unknown type"), (3, "unknown question")]


def test_texts_are_cleaned_after_counting(spark):
    current = respondents(spark, ["q01"], [("a &amp; b",), ("a &amp; b",), ("2",)])
    profile = cat.answer_profile(raw_histogram(current, ["q01"]))
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    # What runs first stands last.
    assert 0 < plan.rindex("ArrowEvalPython") < plan.rindex("Aggregate")
    assert [(r.n, r.distinct_values, r.n_numeric) for r in profile.collect()] == [(3, 2, 1)]
