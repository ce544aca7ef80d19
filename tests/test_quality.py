import os
from pollframe.plans import jobs


def test_the_written_quality_report_is_in_order(spark, data_dir):
    rows = [tuple(r) for r in jobs.quality_report(spark, os.path.join(data_dir, "sf0.001")).collect()]
    assert rows == sorted(rows, key=lambda r: (not r[3], not r[4], -r[1], r[0]))
