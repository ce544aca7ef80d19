import random

import numpy as np
import pyarrow as pa

from pollframe.llm.clusters import connected, similar_groups
from pollframe.llm.near_dedup import dart_signatures, near_duplicates, shingles
from pollframe.plans.storage import output_path, read_latest

dice = random.Random(9)
VOCABULARY = [f"w{k}" for k in range(5000)]


def prose(n):
    return [dice.choice(VOCABULARY) for _ in range(n)]


def shingle_set(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(docs):
    """Groups from comparing all pairs."""
    sets = [(i, shingle_set(t)) for i, t in docs]
    root = {i: i for i, _ in docs}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if (not x and not y) or len(x & y) >= 0.8 * len(x | y):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in root}


def test_groups_equal_comparing_all_pairs(spark):
    docs = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  TWO"), (905, "one"), (906, " ".join(prose(30_000)))]
    for g in range(12):
        base = prose(dice.choice([8, 40, 200, 600]))
        for k in range(12):
            new = list(base)
            for _ in range(int(len(base) * dice.choice([0, 0, 0.005, 0.01, 0.1]))):
                new[dice.randrange(len(new))] = "edit"
            docs.append((g * 20 + k, " ".join(new)))
    chain = prose(300)  # neighbours are similar, the ends are not
    for k in range(25):
        docs.append((400 + (k * 7) % 25, " ".join(chain[k * 10 : k * 10 + 150])))
    rows = near_duplicates(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, name int")).collect()
    want = components(docs)
    assert {r.doc_id: r.class_id for r in rows} == want
    assert all(r.kept == (r.doc_id == r.class_id) and r.class_size == list(want.values()).count(r.class_id) for r in rows)


def test_groups_around_items_unlike_their_lead(spark):
    """Versions of one text that changed or lost the same parts are similar to each other but not to the original."""
    base, other, docs = prose(170), prose(40), []
    for k in range(60):
        kind, new = k % 6, list(base)
        if kind == 1:
            new[20:40] = other[:20]
        if kind == 2:
            del new[60:110]
        if kind == 3:
            new[100:125] = other[:25]
            new = new[: 170 - dice.randrange(6)]
        for _ in range(dice.choice([0, 1, 2, 5])):
            new[dice.randrange(len(new))] = f"edit{dice.random()}"
        docs.append((k, " ".join(new)))
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == components(docs)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == sorted([(1, 1, 2, True), (1, 1, 2, True), (None, None, 1, True), (2, 2, 1, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_agreement_estimates_weighted_similarity():
    key = np.arange(1, 61, dtype=np.uint64)
    one, two = np.linspace(0.3, 7, 60), np.linspace(0.3, 7, 60)[::-1].copy()
    want = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    a, b = dart_signatures(np.repeat([0, 1], 60), np.tile(key, 2), np.concatenate((one, two)), 2, 4000)
    assert abs((a == b).mean() - want) < 0.03
    scattered = dart_signatures(np.zeros(60, int), key, one, 1, 4000)[0]
    assert (scattered == a).all()


def test_shingles_keep_texts_apart():
    row, key, names = shingles(pa.array(["a b c d e f", None, "f", "A b  c d e", "a b c d e f"]))
    assert row.tolist() == [0, 0, 2, 3, 4, 4]
    assert key[0] == key[3] == key[4] and key[1] == key[5] and len(set(key.tolist())) == 3
    assert (names[:, 0] == names[:, 4]).all() and (names[:, 0] != names[:, 3]).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, 1000 + k) for k in range(50)] + [(5, 5)]
    roots = {r.id: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{k: 100 for k in range(100, 161)}, 7: 7, **{1000 + k: 7 for k in range(50)}}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_few_unlike_items_of_a_bucket_are_compared_at_once(spark):
    """Only the items of large buckets are listed by their rarest members, which takes many rows for each."""
    draw = np.random.default_rng(3).integers(0, 2**64, (7, 100), np.uint64, endpoint=False)
    sets = [*draw, np.append(draw[4][:95], draw[0][:5])]
    items = spark.createDataFrame([(k, np.sort(x).tobytes()) for k, x in enumerate(sets)], "id long, set binary")
    buckets = spark.createDataFrame([(5 << 50 | 77, k) for k in range(8)] + [(99, 3), (99, 3)], "bucket long, id long")
    found = similar_groups(buckets, lambda ids: items.join(ids, "id"), 0.8)
    assert {tuple(r) for r in found.collect()} == {(4, 4), (7, 4)}
    assert read_latest(spark, output_path(spark, "clusters", "open")).count() == 0
