"""Loading the questionnaire tables from a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("responses", "question_headers", "codebook_lines", "catalog_edits", "uploads")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; Parquet keeps column pruning and filter pushdown available."""
    return spark.read.parquet(table_path(folder, name))
