import datetime as dt
import os

from pyspark.sql import functions as F

from pollframe.operators.responses import merge_versions
from pollframe.plans import jobs
from pollframe.plans.report import report_name, survey_report_run, write_report
from pollframe.plans.storage import read_latest


def test_report_names():
    assert report_name("Raw data") == "Raw data"
    assert report_name("a/b\\c*d?e:f[g]h") == "a_b_c_d_e_f_g_h"
    assert report_name("x" * 40) == "x" * 31
    assert report_name("") == "Sheet"


def test_writing_twice_replaces(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    first = write_report(spark, {"T: one": spark.range(3)}, out).collect()
    second = write_report(spark, {"T: one": spark.range(5)}, out).collect()
    assert [(r["name"], r["n_rows"]) for r in first] == [("T_ one", 3)]
    assert [(r["name"], r["n_rows"]) for r in second] == [("T_ one", 5)]
    assert spark.read.parquet(os.path.join(out, "T_ one")).count() == 5


def test_merge_keeps_latest_and_prefers_existing_on_ties(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    cols = "response_id long, respondent_key string, collector string, submitted_at timestamp, received_at timestamp, q01 string"
    current = spark.createDataFrame([(1, "k", "web", t0, t0, "old"), (2, "k", "web", t0, t0, "kept")], cols)
    ingested = spark.createDataFrame(
        [
            ("u/a.csv", 1, 1, "k", t0, t0 + dt.timedelta(hours=1), "new"),
            ("u/a.csv", 2, 2, "k", t0, t0, "tie"),
            ("u/b.csv", 1, 3, None, t0, t0, "b"),
            ("u/c.csv", 1, 3, None, t0, t0, "c"),
        ],
        "path string, record int, response_id long, respondent_key string, submitted_at timestamp, received_at timestamp, q01 string",
    )
    merged = {r["response_id"]: r for r in merge_versions(current, ingested).collect()}
    assert merged[1]["q01"] == "new" and merged[1]["collector"] is None
    assert merged[2]["q01"] == "kept" and merged[2]["collector"] == "web"
    assert merged[3]["q01"] == "c"
    again = merge_versions(merge_versions(current, ingested), ingested)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merge_versions(current, ingested).collect()))


def test_ingest_and_report_run_are_repeatable(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = jobs.survey_export_ingest(spark, folder)
    again = jobs.survey_export_ingest(spark, folder)
    keys = first.select("path", "record")
    assert keys.count() == keys.distinct().count() == again.count()
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "report-run")
    one = sorted(tuple(r) for r in survey_report_run(spark, folder, root).collect())
    two = sorted(tuple(r) for r in survey_report_run(spark, folder, root).collect())
    assert one == two
    assert {r[0] for r in one} == {"Raw data", "Question catalog", "Topline", "Last crosstab", "Drivers", "Open text codes"}
    merged = read_latest(spark, os.path.join(root, "merged_responses"))
    assert merged.count() == merged.select("response_id").distinct().count()
    assert merged.where(F.col("collector").isNull()).count() > 0
