"""Words of whole batches of texts, found and hashed with a few numpy passes over their bytes.

Texts stay in the UTF-8 buffer that Arrow hands to a task. Word boundaries are ASCII bytes, so
they can be found without decoding, and every word gets a 64-bit key: a polynomial over random
byte values, the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that belong to a word: anything but ASCII white space, or only ASCII letters and digits
# and everything beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_PLAIN = ALPHANUMERIC & (np.arange(256) < 0x80)

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SEGMENT = 1 << 19
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words in text order: text number, first byte, byte after the last one, and key."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit keys; different seeds give independent values."""
    x = keys + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins (one more entry ends the last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def portions(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``size`` bytes of text, or one longer text."""
    _, bounds = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def _power(name: str, factor: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, _SEGMENT), factor, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps)
    return have


def words(raw: np.ndarray, bounds: np.ndarray, member: np.ndarray = NOT_SPACE, closing: np.ndarray | None = None) -> Words:
    """All maximal runs of ``member`` bytes within each text; keys ignore the case of A-Z.

    With ``closing``, a run is also cut before each byte of that kind that follows an ASCII letter or digit.
    """
    inside = member[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    if closing is not None:
        cut = inside[1:] & inside[:-1] & closing[raw[1:]] & _PLAIN[raw[:-1]]
        begins[1:] |= cut
        ends[:-1] |= cut
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    begins[filled] = inside[filled]
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    key = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _SEGMENT, "right")))
        a, n = start[i], int(end[j - 1] - start[i])
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw[a : a + n]] * _power("up", _BASE, n)[:n], out=total[1:])
        s = start[i:j] - a
        key[i:j] = (total[end[i:j] - a] - total[s]) * _power("down", _INVERSE, n)[s]
        i = j
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    return Words(row, start, end, mix(key))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``starts[i] .. starts[i] + lengths[i] - 1``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def chars_before(raw: np.ndarray, first: int, at: int) -> int:
    """How many code points the bytes from ``first`` up to ``at`` hold."""
    return int(np.count_nonzero((raw[first:at] & 0xC0) != 0x80))
