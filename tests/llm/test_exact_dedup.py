import hashlib
import re
from collections import defaultdict

import pytest

from pollframe.llm.exact_dedup import exact_duplicates

ROWS = [
    (5, "a  b"), (3, "a\tb"), (9, "a b"), (7, "a b "), (1, None), (2, ""), (4, " "), (6, "\n\n"), (8, "A b"),
    (10, "a b"), (11, "long " * 50_000), (12, "long\x0b" * 50_000), (13, "once"), (13, "once"), (None, "lost"), (None, "kept"), (20, "kept"),
]


@pytest.mark.parametrize("blocks", [1 << 20, 1])
def test_groups_equal_texts(spark, blocks):
    """One block makes the filter let nearly everything through, which must not change the result."""
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS], "doc_id long, text string, group_size int, digest string")
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_duplicates(docs, blocks).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_python_runs(spark):
    plan = exact_duplicates(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
