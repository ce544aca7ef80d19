"""Column expressions shared by all jobs: text cleaning, number parsing, rounding."""

from pollframe.functions.numbers import is_finite, parse_number
from pollframe.functions.rounding import round_half_even
from pollframe.functions.text import (
    clean_text,
    decode_entities,
    is_junk,
    split_options,
    word_tokens,
)

__all__ = [
    "clean_text",
    "decode_entities",
    "is_finite",
    "is_junk",
    "parse_number",
    "round_half_even",
    "split_options",
    "word_tokens",
]
