import random

from pollframe.operators.responses import current_responses

dice = random.Random(8)


def test_only_ids_with_several_versions_are_moved(spark):
    ids = dice.sample(range(10_000), 500)
    rows = [(i, 1, f"a{i}", "x") for i in ids] + [(ids[3], 2, "new", None), (ids[9], 0, "old", "y"), (None, 1, "n1", "z"), (None, 2, "n2", "z")]
    current = current_responses(spark.createDataFrame(rows, "response_id long, received_at long, block string, bits string")).collect()
    want = {i: f"a{i}" for i in ids} | {ids[3]: "new", None: "n2"}
    assert len(current) == len(want) and {r.response_id: r.block for r in current} == want
    moved = {ids[3], ids[9], None}
    assert [r.response_id for r in current][: len(ids) - 2] == [i for i in ids if i not in moved]
