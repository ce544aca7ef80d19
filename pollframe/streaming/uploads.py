"""Ingest of upload files as a stream: each file taken exactly once across restarts.

The manifest of finished batches decides which upload files are new, by their paths, and what the
next batch's number is. The stream only brings rows to look at: a table that is written anew with
more uploads is read again, and a micro-batch that is replayed finds its files done, or overrides
what it left unfinished. A batch's records are parsed once, written, and every output (rows,
quarantined files and records, manifest) is derived from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.plans.storage import fingerprint
from pollframe.sources.exports import parse_upload_files
from pollframe.sources.ingest import INGEST_COLUMNS, expected_header, ingest_records
from pollframe.streaming import state

OUTPUTS = ("responses", "quarantined_files", "quarantined_records", "manifest")


def ingest_upload_stream(
    spark: SparkSession, source: str, headers: DataFrame, root: str, config: SurveyConfig = DEFAULT_CONFIG
) -> dict[str, str]:
    """Run the upload stream over everything available; returns the output folders."""
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).parquet(state.stream_path(spark, source))
    header = expected_header(headers, config)
    folders = {name: f"{root}/{name}" for name in OUTPUTS}

    def process(batch: DataFrame, _: int):
        finished = state.batches(spark, folders["manifest"])
        batch_id = finished[-1] + 1 if finished else 0
        done = state.read_batches(spark, folders["manifest"], "path string").select("path")
        files = batch.join(done, "path", "left_anti")
        if files.select("path").isEmpty():
            return
        written = state.write_batch(parse_upload_files(files, config), f"{root}/records", batch_id)
        records = spark.read.parquet(written)
        rows, bad_files, bad_rows, manifest = ingest_records(records, header)
        state.write_batch(rows, folders["responses"], batch_id)
        state.write_batch(bad_files, folders["quarantined_files"], batch_id)
        state.write_batch(bad_rows, folders["quarantined_records"], batch_id)
        state.write_batch(manifest.repartition(1), folders["manifest"], batch_id)

    # A stream takes no notice of a file that is written anew under its name, so each version is a source of its own.
    version = "folder" if state.is_directory(spark, source) else fingerprint(spark, [source])
    state.run_available(stream, process, f"{root}/_checkpoints/{version}")
    return folders


def read_ingested(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The ingested response table: rows of every batch whose manifest is written."""
    committed = state.batches(spark, folders["manifest"])
    ddl = (
        "path string, record int, response_id long, respondent_key string, submitted_at timestamp, "
        "received_at timestamp, " + ", ".join(f"{q} string" for q in INGEST_COLUMNS[6:])
    )
    rows = state.read_batches(spark, folders["responses"], ddl + ", batch int")
    return rows.where(F.col("batch").isin(committed)).select(*INGEST_COLUMNS)
