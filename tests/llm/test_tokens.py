import re

import numpy as np
import pyarrow as pa

from pollframe.llm import tokens


def test_words_of_each_text_and_their_keys():
    texts = ["Ab  ab\taB", None, "", "ab", "x" * 700_000 + " é\n" + "y " * 400_000 + "AB", "  a b", " "]
    column = pa.array(["skipped", *texts])[1:]
    raw, bounds = tokens.text_bytes(column)
    found = tokens.words(raw, bounds)
    want = [(k, w) for k, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert [(int(r), bytes(raw[a:b]).decode()) for r, a, b in zip(found.row, found.start, found.end)] == want
    fold = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    keys = {}
    for (_, w), key in zip(want, found.key.tolist()):
        assert keys.setdefault(fold(w), key) == key
    assert len(set(keys.values())) == len(keys)


def test_ragged_ranges():
    assert tokens.ragged(np.array([5, 0, 2]), np.array([2, 0, 3])).tolist() == [5, 6, 2, 3, 4]
