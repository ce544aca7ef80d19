"""Text cleaning of raw answer cells and headers.

Cleaning runs in this order: decode HTML entities once, replace every tag with a space, collapse
every run of Unicode whitespace to one space, trim; an empty result is NULL. Everything but the
entity decoding is a JVM expression. Spark has no HTML entity decoder, so decoding is an Arrow UDF
around the standard library's ``html.unescape`` that only ever sees cells containing ``&``; every
other cell reaches it as NULL and costs nothing but a bit in the validity buffer.
"""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode whitespace as Python's str.isspace sees it: Java's Unicode \s plus U+001C-U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
TAG = r"<[^>]+>"
# Word characters of the tokenizer: Latin and Cyrillic letters, digits, underscore and hyphen.
WORD = r"[A-Za-zА-Яа-яЁё0-9_\-]+"
# Text made only of characters that are neither letters nor numerals of category Nl or No.
NO_LETTERS = r"^[^\p{L}\p{Nl}\p{No}]+$"
# Separator of multi-select options, with the whitespace around it.
OPTION_SEPARATOR = r"(?U)\s*;\s*"


@F.arrow_udf(StringType())
def _unescape(values: pa.Array) -> pa.Array:
    return pa.array(
        [None if v is None else html.unescape(v) for v in values.to_pylist()], type=pa.string()
    )


def decode_entities(col: Column) -> Column:
    """Decode HTML5 named and numeric character references once, as ``html.unescape`` does."""
    return F.coalesce(_unescape(F.when(col.contains("&"), col)), col)


def clean_text(col: Column) -> Column:
    """The cleaned form of a raw cell: decoded, untagged, whitespace collapsed; NULL if empty."""
    text = decode_entities(col)
    text = F.regexp_replace(text, TAG, " ")
    text = F.regexp_replace(text, WHITESPACE_RUN, " ")
    return F.nullif(F.trim(text), F.lit(""))


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(col, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def is_junk(col: Column, junk_answers, max_symbol_length: int = 8) -> Column:
    """True when an answer carries no content.

    The text (NULL read as empty) is trimmed and lower-cased. It is junk when it is empty or one
    of ``junk_answers``, when it has at most ``max_symbol_length`` characters none of which is a
    letter or a non-decimal numeral, or when it has at most one character.
    """
    text = F.lower(unicode_trim(F.coalesce(col, F.lit(""))))
    return (
        text.isin(list(junk_answers))
        | ((F.length(text) <= max_symbol_length) & text.rlike(NO_LETTERS))
        | (F.length(text) <= 1)
    )


def split_options(clean: Column) -> Column:
    """Options of a cleaned multi-select cell, in order and with repeats; never NULL elements."""
    parts = F.split(F.coalesce(clean, F.lit("")), OPTION_SEPARATOR)
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def word_tokens(text: Column) -> Column:
    """Maximal runs of word characters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
