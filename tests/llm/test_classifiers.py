import random

import numpy as np
import pyarrow as pa
import pytest

from pollframe.llm import quality_model, toxicity
from pollframe.llm.tokens import text_bytes

dice = random.Random(2)
VOCABULARY = ["".join(dice.choice("aeioustrnl") for _ in range(dice.randint(2, 8))) for _ in range(300)]


def prose(n, extra=()):
    return " ".join(dice.choice(VOCABULARY) for _ in range(n - len(extra))) + " " + " ".join(extra)


def table(spark, bad, column):
    """Made-up texts; every third one is bad and labelled ``column`` = 1 if that names the bad ones."""
    docs = [(k, bad() if k % 3 == 0 else prose(60), "en") for k in range(600)]
    docs += [(1000, None, None), (1001, "", "en"), (1002, prose(40_000), "en"), (1003, "é", "en")]
    labels = [(k, int((k % 3 == 0) == (column == "toxic"))) for k in range(600)] + [(1, None), (None, 1), (5000, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, f"doc_id long, {column} int"),
    )


@pytest.mark.parametrize("score, column, bad", [
    (quality_model.quality_scores, "quality", lambda: "".join(w + "%%% " for w in prose(50).split())),
    (toxicity.toxicity_scores, "toxic", lambda: prose(60, ["numskull"])),
])
def test_held_out_accuracy_and_odd_rows(spark, score, column, bad):
    docs, labels = table(spark, bad, column)
    rows = {r.doc_id: r for r in score(docs, labels).collect()}
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows.values())
    held = [r for k, r in rows.items() if r.held_out and k < 600]
    right = [r.predicted == int((r.doc_id % 3 == 0) == (column == "toxic")) for r in held]
    assert len(held) > 80 and np.mean(right) > 0.95
    assert rows[1000].score == rows[1001].score


@pytest.mark.parametrize("score, column", [(quality_model.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_without_labels_or_documents(spark, score, column):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], f"doc_id long, {column} int")
    assert len({r.score for r in score(docs, labels).collect()}) == 1
    assert score(docs.limit(0), labels).count() == 0


def test_each_text_is_scored_by_itself_and_to_its_end():
    net = quality_model.ByteNetwork()
    net.w["out"] = np.ones_like(net.w["out"])
    texts = ["x" * 255, "y", "", prose(900), "tail " * 400 + "%"]
    score = lambda t: net.scores(*text_bytes(pa.array(t, pa.string())), net.tables())
    assert np.allclose(score(texts), [score([t])[0] for t in texts], atol=1e-6)
    assert score(["tail " * 400 + "%"])[0] != score(["tail " * 400 + " "])[0]


def test_gradients_match_differences():
    net = quality_model.ByteNetwork()
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    net.w["out"] += 0.5
    raw, bounds = text_bytes(pa.array([prose(80), "short", ""]))
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        p = net.scores(raw, bounds, net.tables())
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes = net.gradients(raw, bounds, labels)
    for name, place in (("filters", (2, ord("a"), 3)), ("hidden", (1, 2)), ("hidden_bias", (4,)), ("out", (5,)), ("out_bias", (0,))):
        net.w[name][place] += 1e-5
        high = loss()
        net.w[name][place] -= 2e-5
        assert abs((high - loss()) / 2e-5 - slopes[name][place]) < 1e-4
        net.w[name][place] += 1e-5
