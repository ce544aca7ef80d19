import math
import random

from pyspark.sql import functions as F

from pollframe.llm.hard_negatives import hard_negatives

dice = random.Random(12)
SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def compare_all(rows, positives, negatives, low, high):
    """Score every anchor with every row."""
    rows = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, *_ in rows if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, c in rows:
        if i % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, d) for j, w, d in rows if j != i)
        for s, j, _ in [r for r in scored if r[2] == c][:positives]:
            near = [(n, k) for n, k, d in scored if d != c and low * -s <= 100 * -n <= high * -s][:negatives]
            out += [(i, j, rank, k, -s, -n) for rank, (n, k) in enumerate(near, start=1)]
    return sorted(out)


def vectors(n, width, spread):
    """Clustered vectors of various lengths with many ties, in float precision."""
    centres = [[dice.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        size = dice.choice([0.25, 1, 1, 3])
        rows.append((i, [round(size * (c + dice.gauss(0, spread)) * 64) / 64 for c in dice.choice(centres)], dice.randrange(4), 1, "x"))
    return rows


def test_equals_scoring_all_rows(spark):
    for width, spread, at_once in ((3, 0.05, 1000), (16, 0.5, 7), (2, 0, 1000)):
        rows = vectors(700, width, spread)
        rows += [(1000, [0.0] * width, 1, 1, "x"), (1001, None, 1, 1, "x"), (1010, [1.0] * width, None, 1, "x"), (None, [1.0] * width, 1, 1, "x")]
        rows += [(1020, [float("nan")] * width, 1, 1, "x"), (1030, [None] * width, 1, 1, "x"), (1040, [float("inf")] * width, 1, 1, "x"), (1050, [0.5], 1, 1, "x")]
        table = spark.createDataFrame(rows, SCHEMA).repartition(5)
        found = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=6, low=20, high=95, at_once=at_once)
        assert sorted(map(tuple, found.collect())) == compare_all(rows, 3, 6, 20, 95)


def test_repeated_rows_count_once(spark):
    rows = vectors(120, 4, 0.3)
    once, twice = (hard_negatives(spark.createDataFrame(r, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect() for r in (rows, rows * 3))
    assert once and sorted(once) == sorted(twice)


def test_no_anchors(spark):
    table = spark.createDataFrame(vectors(5, 3, 1), SCHEMA)
    assert hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
