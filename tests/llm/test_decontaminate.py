import random
import re

import pytest

from pollframe.llm.decontaminate import benchmark_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, window):
    """The same result from comparing every window with every place."""
    out = {}
    for doc_id, text in docs:
        own, hit, ids = WORD.findall(lower(text)), set(), set()
        for item_id, item in items:
            words = WORD.findall(lower(item))
            for i in range(max(1, len(words) - window + 1) if words else 0):
                phrase = words[i : i + window]
                for at in range(len(own) - len(phrase) + 1):
                    if own[at : at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        ids.add(str(item_id if item_id is not None else ""))
        out[doc_id] = (len(own), len(hit), sorted(ids))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_equals_comparing_every_window(spark, block_bytes):
    dice = random.Random(5)
    speak = lambda n: " ".join(dice.choice(["the", "Of", "über", "x1", "ea", "an,"]) for _ in range(n))
    items = [(k, speak(dice.randint(1, 12))) for k in range(8)] + [(3, speak(9)), (None, speak(6)), (20, None), (21, " ,. ")]
    items.append(items[0])
    docs = [(k, speak(dice.randint(0, 40)) + " " + (items[k % 8][1] or "") + "!" + speak(5)) for k in range(40)]
    docs += [(100, None), (101, ""), (102, speak(3000)), (103, docs[0][1]), (104, "ÜBER the"), (105, "\x00\t")]
    rows = benchmark_spans(
        spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"), window=5, block_bytes=block_bytes,
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected(docs, items, 5)
    texts = dict(docs)
    for r in rows:
        cut = [texts[r.doc_id][s.start : s.end] for s in r.spans]
        assert sum(len(WORD.findall(lower(x))) for x in cut) == r.n_hit


@pytest.mark.parametrize("block_bytes", [1 << 20, 4])
def test_rows_that_repeat_an_id_are_each_searched(spark, block_bytes):
    docs = spark.createDataFrame([(1, "a b c"), (1, "x y"), (None, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "y")], "item_id long, text string")
    rows = benchmark_spans(docs, items, block_bytes=block_bytes).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in rows) == [(0, 2, 2, ["1"]), (0, 2, 2, ["1"]), (1, 2, 1, ["3"]), (1, 3, 3, ["1", "2"])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_spans(docs, none).collect()] == [(3, 0, [])]
    assert benchmark_spans(docs.limit(0), none).count() == 0
