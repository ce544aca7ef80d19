"""Column expressions agree with plain-Python statements of the same rules on generated text."""

import html
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_JUNK_ANSWERS
from pollframe.functions import clean_text, is_junk, parse_number, split_options, word_tokens

ALPHABET = st.sampled_from(list("ab Яё5,.;-_<>&#x;\t\n\xa0 \x1c") + ["&amp;", "&nbsp;", "&lt;", "<b>", "</b>", "&#1071;", "é", "Ё"])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)
NUMBERS = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: f"{x:g}".replace(".", ",")),
    st.integers(-10**6, 10**6).map(str),
    TEXT,
)


def python_clean(raw):
    text = html.unescape(raw)
    text = re.sub(r"<[^>]+>", " ", text)
    text = " ".join(text.split())
    return text or None


def python_number(raw):
    text = raw.replace(",", ".")
    if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def python_junk(text):
    """A known empty phrase, a single character, or up to eight characters without a letter."""
    answer = (text or "").strip().lower()
    letters = [c for c in answer if c.isalnum() and not c.isdecimal()]
    return len(answer) < 2 or answer in DEFAULT_JUNK_ANSWERS or (len(answer) < 9 and not letters)


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_clean_matches_python(spark, values):
    got = spark_values(spark, values, clean_text)
    assert got == [python_clean(v) for v in values]
    for text in got:
        assert text is None or (text == text.strip(" ") and "  " not in text)


@SETTINGS
@given(st.lists(NUMBERS, min_size=1, max_size=30))
def test_numbers_match_python(spark, values):
    assert spark_values(spark, values, parse_number) == [python_number(v) for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_junk_matches_python(spark, values):
    got = spark_values(spark, values, lambda c: is_junk(c, DEFAULT_JUNK_ANSWERS))
    assert got == [python_junk(v) for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_options_and_tokens_match_python(spark, values):
    options = spark_values(spark, values, lambda c: split_options(clean_text(c)))
    trimmed = [map(str.strip, (python_clean(v) or "").split(";")) for v in values]
    expected = [list(filter(None, parts)) for parts in trimmed]
    assert options == expected
    tokens = spark_values(spark, values, word_tokens)
    assert tokens == [re.findall(r"[A-Za-zА-Яа-яЁё0-9_\-]+", v.lower()) for v in values]
