import pytest
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_JUNK_ANSWERS
from pollframe.functions import clean_text, is_junk, parse_number, round_half_even, split_options, word_tokens


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("&lt;b&gt;x", "x"),
        ("a < b > c", "a c"),
        ("&nbsp;", None),
        (" Да ", "Да"),
        ("<b>4</b>", "4"),
        ("a \tb\r\nc\x1dd", "a b c d"),
        ("Пищевая&nbsp;промышленность", "Пищевая промышленность"),
        ("&amp;nbsp;", "&nbsp;"),
        ("AT&amp;T", "AT&T"),
        ("&amp", "&"),
        ("", None),
    ],
)
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("3,5", 3.5), ("1,234", 1.234), (" 4 ", 4.0), ("5,0", 5.0), ("1e3", 1000.0), ("-2", -2.0), (".5", 0.5),
        ("1,234.5", None), ("<b>5</b>", None), ("5+", None), ("1 200", None), ("inf", None), ("1e999", None),
        ("около 500", None), ("1d", None), ("0x1p3", None), ("nan", None), ("", None),
    ],
)
def test_parse_number(spark, raw, expected):
    assert one(spark, parse_number, raw) == expected


@pytest.mark.parametrize(
    "text, junk",
    [
        ("НЕТ", True), ("12345678", True), ("???", True), ("я", True), ("", True), (None, True), (" -- ", True),
        ("123456789", False), ("да", False), ("ok", False), ("Нужна справка", False),
    ],
)
def test_is_junk(spark, text, junk):
    assert one(spark, lambda c: is_junk(c, DEFAULT_JUNK_ANSWERS), text) is junk


def test_split_keeps_order_and_repeats(spark):
    assert one(spark, split_options, "x ;  y;x;;") == ["x", "y", "x"]
    assert one(spark, split_options, " ; ") == []


def test_rounding_is_half_even_on_scaled_value(spark):
    rows = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (1.015,)], "v double")
    got = [r[0] for r in rows.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.12, 0.14, 2.5, 1.01]


def test_word_tokens_split_on_accents_and_keep_hyphens(spark):
    assert one(spark, word_tokens, "Café онлайн-справка ёмкость") == ["caf", "онлайн-справка", "ёмкость"]
