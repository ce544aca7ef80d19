"""Ingest of uploaded export files into a response table, with quarantines and a manifest.

A file is valid when its header equals, in order and exactly, the three lead fields followed by
the questionnaire's headers. Files that cannot be read or whose header differs are quarantined
whole; bad records of valid files are quarantined with their reason. The manifest names the files
that are done, so a rerun, or a restart after a stop, never takes a file twice (see
:mod:`pollframe.streaming.uploads`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.sources.exports import QUESTION_IDS, bad_files as unreadable_files, typed_records

INGEST_COLUMNS = ["path", "record", "response_id", "respondent_key", "submitted_at", "received_at", *QUESTION_IDS]


def expected_header(headers: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> list[str]:
    """The header an export must carry: the lead fields, then the question headers by position."""
    rows = headers.orderBy("position").select("header").collect()
    return list(config.export_lead_headers) + [r["header"] for r in rows]


def ingest_records(records: DataFrame, header: list[str]):
    """Split parsed records into (rows, bad files, bad records, manifest) DataFrames."""
    expected = F.array(*[F.lit(h) for h in header])
    heads = records.where(F.col("record") == 0).select("path", (F.col("fields") == expected).alias("_ok"))
    mismatched = heads.where(~F.col("_ok")).select("path", F.lit("header does not match").alias("reason"))
    bad_files = unreadable_files(records).unionByName(mismatched)
    valid = heads.where(F.col("_ok")).select("path")
    # One row per file goes to the records, which stay where they are, however many a file has.
    typed = typed_records(records.join(F.broadcast(valid), "path", "left_semi"))
    rows = typed.where(F.col("problem").isNull()).select(
        *[F.col("modified_at").alias("received_at") if c == "received_at" else F.col(c) for c in INGEST_COLUMNS]
    )
    bad_rows = typed.where(F.col("problem").isNotNull()).select("path", "record", F.col("problem").alias("reason"))
    per_file = typed.groupBy("path").agg(
        F.count_if(F.col("problem").isNull()).alias("n_rows"),
        F.count_if(F.col("problem").isNotNull()).alias("n_quarantined"),
    )
    manifest = (
        records.select("path").distinct()
        .join(per_file, "path", "left")
        .join(bad_files.select("path", F.col("reason").alias("file_problem")), "path", "left")
        .select(
            "path",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_quarantined", F.lit(0)).cast("long").alias("n_quarantined"),
            F.when(F.col("file_problem").isNull(), "ingested").otherwise("quarantined").alias("status"),
            "file_problem",
        )
    )
    return rows, bad_files, bad_rows, manifest
