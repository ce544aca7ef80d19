"""Jobs stay correct on the small table set with NULLs, repeated rows and repeated keys."""

import os


def test_ordinals_with_tied_submission_times(spark, scratch_dir):
    import datetime as dt

    from pollframe.operators.responses import index_respondents

    same = dt.datetime(2026, 2, 2, 6, 0, 0)
    rows = [(i, same if i % 3 else same + dt.timedelta(seconds=i)) for i in range(500, 0, -1)]
    current = spark.createDataFrame(rows, "response_id long, submitted_at timestamp").repartition(7)
    expected = [r for r, _ in sorted(rows, key=lambda x: (x[1], x[0]))]
    for path in (None, os.path.join(scratch_dir, "order")):
        got = index_respondents(current, path).orderBy("ordinal").collect()
        assert [r["ordinal"] for r in got] == list(range(1, 501))
        assert [r["response_id"] for r in got] == expected
