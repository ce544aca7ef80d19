import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pollframe.llm import packing
from pollframe.llm.packing import TOKENIZER_FILE, WordIds, pack, plan_sequences, token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
dice = random.Random(4)
TEXTS = [
    "It's 12 o'clock, Ünder $$$ the tree ΣΑΣ Σ don't",  "ΑΣ.Α ΑΣ:'s a.'s it.s,'re !?x.;y) (a).b x.́ é.́a 3.14,15 I'M. A.B.", None, "", " \t\n", "<|endoftext|> a<|startoftext|>b", "é ́x İI",
    'He said "yes". "No", 5%, [1]. f() (a)). "Why?" é. é", 7". ...?! x".y',
    "你好 世界 🎉🎉", "the " * 9000, "a" * 3000, *(" ".join(dice.choice(["the", "Of,", "straße", "x9"]) for _ in range(dice.randint(1, 900))) for _ in range(150)),
]


@pytest.mark.parametrize("remembered", [1_000_000, 30])
def test_ids_equal_encoding_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    tokenizer = Tokenizer.from_file(PATH)
    known = WordIds(tokenizer)
    for some in (TEXTS[:5], TEXTS[5:], TEXTS, [None], []):
        ids, bounds = token_ids(pa.array(some, pa.string()), known)
        for k, text in enumerate(some):
            assert ids[bounds[k] : bounds[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("length", [4096, 50])
def test_every_token_has_one_place(spark, length):
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(TEXTS)] + [(3, "twice", 7), (3, "twice", 7)], "doc_id long, text string, length int")
    rows = pack(docs, PATH, length).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = []
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(r.doc_id, i // length, i, len(ids[i : i + length]), zlib.crc32(ids[i : i + length].tobytes())) for i in range(0, len(ids), length)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length
    assert len(sequences) <= -(-sum(w[3] for w in want) // length) + 1


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_plan_uses_all_pieces_and_fills_sequences():
    counts = {k: dice.randint(0, 50) for k in range(1, 101)}
    used = defaultdict(int)
    for times, sizes in plan_sequences(counts, 100):
        assert sum(sizes) <= 100 and times > 0
        for size in sizes:
            used[size] += times
    assert used == {k: n for k, n in counts.items() if n}
    assert [(n, sorted(sizes)) for n, sizes in plan_sequences({60: 3, 30: 3, 10: 3}, 100)] == [(3, [10, 30, 60])]


def best_fit_decreasing(counts, length):
    free, used = [0] * (length + 1), 0
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            room = next((r for r in range(size, length + 1) if free[r]), None)
            if room is None:
                used, room = used + 1, length
            else:
                free[room] -= 1
            free[room - size] += 1
    return used


@pytest.mark.parametrize("longest", [100, 70, 40])
def test_plan_is_as_tight_as_best_fit(longest):
    """Neither heuristic is always ahead, so one in two hundred may differ; short pieces fill sequences whole."""
    for _ in range(5):
        counts = {k: dice.randint(0, 50) for k in range(1, longest + 1)}
        used = sum(n for n, _ in plan_sequences(counts, 100))
        assert used <= 1.005 * best_fit_decreasing(counts, 100)
        if longest == 40:
            assert used == -(-sum(k * n for k, n in counts.items()) // 100)


def test_a_task_holds_the_words_of_little_text(monkeypatch):
    sizes = []

    def seen(texts, known):
        sizes.append(sum(len(t.as_py()) for t in texts))
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)

    monkeypatch.setattr(packing, "token_ids", seen)
    monkeypatch.setattr(packing.SparkFiles, "get", lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": ["word " * 2000] * 300})
    list(packing._pieces(TOKENIZER_FILE, 4096)(iter([batch])))
    assert sum(sizes) == 3_000_000 and max(sizes) <= 1 << 20


def test_tasks_of_a_worker_share_one_tokenizer(monkeypatch):
    loaded = []

    class Counted:
        @staticmethod
        def from_file(path):
            loaded.append(path)
            return Tokenizer.from_file(path)

    monkeypatch.setattr(packing, "Tokenizer", Counted)
    monkeypatch.setattr(packing.SparkFiles, "get", lambda name: os.path.join(os.path.dirname(PATH), ".", name))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["one text"]})
    for _ in range(3):
        assert sum(b.num_rows for b in packing._pieces(TOKENIZER_FILE, 50)(iter([batch]))) == 1
    assert len(loaded) == 1
