"""The analysis report: one dataset per result table, and the whole run from uploaded files.

A report is written as one Parquet dataset per table, each under a sanitised name (the names
double as sheet names when a report is turned into a workbook). Writing replaces an earlier
report of the same name. The full run ingests uploads, merges them into the current responses,
rebuilds the catalog and writes every stage, so a rerun after a stop redoes only what is missing
and ends with the same tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.operators import correlation, crosstabs, opentext, quality, summaries
from pollframe.operators.responses import current_responses, merge_versions
from pollframe.plans.storage import output_path, replace_table, replace_tables, write_table
from pollframe.plans.survey import Survey
from pollframe.sources.tables import read_table, table_path
from pollframe.streaming.uploads import ingest_upload_stream, read_ingested

REPORT_TABLES = ("Raw data", "Question catalog", "Topline", "Last crosstab", "Drivers", "Open text codes")
_FORBIDDEN = re.compile(r"[\\/*?:\[\]]")


def report_name(name: str) -> str:
    """Each of \\ / * ? : [ ] becomes '_', the result is cut to 31 characters, 'Sheet' if empty."""
    cleaned = _FORBIDDEN.sub("_", name)[:31]
    return cleaned or "Sheet"


def report_tables(survey: Survey, lines: DataFrame) -> dict[str, DataFrame]:
    """The six report tables with the default crosstab, drivers and open-text coding."""
    current, catalog, config = survey.current, survey.catalog, survey.config
    return {
        "Raw data": current,
        "Question catalog": survey.catalog_df(),
        "Topline": summaries.topline(current, catalog, config),
        "Last crosstab": crosstabs.crosstab_counts(current, catalog),
        "Drivers": correlation.driver_analysis(current, catalog, min_pairs=config.driver_min_pairs),
        "Open text codes": opentext.code_answers(current, catalog, lines, config),
    }


def write_report(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write one dataset per table under ``out_dir``; returns (name, n_rows, n_columns)."""
    manifest = []
    for name, df in tables.items():
        safe = report_name(name)
        written = replace_table(df, f"{out_dir}/{safe}")
        manifest.append((safe, written.count(), len(written.columns)))
    return spark.createDataFrame(manifest, "name string, n_rows bigint, n_columns int")


def write_banner_book(current: DataFrame, catalog, path: str) -> DataFrame:
    """Write a wide table per choice question (counts) and one for all ratings (means), by every segment value.

    Returns each table's name, size and the sum of its cells. The book replaces an earlier one as a
    whole; if there is nothing to write, the earlier one stays.
    """
    spark = current.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "banner_cells", name))
    counts, means = keep(crosstabs.banner_crosstabs(current, catalog), "counts"), keep(crosstabs.rating_banner(current, catalog), "means")
    tables = {}
    for question in catalog.choice_questions():
        cells = counts.where(F.col("row_question") == question)
        if not cells.isEmpty():
            tables[question] = crosstabs.wide_table(cells, ["row_value"], ["col_question", "col_value"], "n", 0)
    if not means.isEmpty():
        tables["ratings"] = crosstabs.wide_table(means, ["rating_question"], ["segment_question", "segment"], "mean")
    manifest = []
    for name, table in (replace_tables(tables, path) if tables else {}).items():
        cells = F.array(*[F.col(f"`{c.replace('`', '``')}`").cast("double") for c in table.columns[1:]])
        total = F.aggregate(F.array_compact(cells), F.lit(0.0), lambda a, x: a + x)
        n, control = table.agg(F.count("*"), F.sum(total)).first()
        manifest.append((name, n, len(table.columns), control))
    return spark.createDataFrame(manifest, "name string, n_rows bigint, n_columns int, control_total double")


def survey_report_export(spark: SparkSession, folder: str, out_dir: str, config: SurveyConfig = DEFAULT_CONFIG):
    """The report over the tables of ``folder``, written under ``out_dir``."""
    survey = Survey.from_folder(spark, folder, config, materialize=True)
    return write_report(spark, report_tables(survey, read_table(spark, folder, "codebook_lines")), out_dir)


def survey_report_run(spark: SparkSession, folder: str, out_dir: str, config: SurveyConfig = DEFAULT_CONFIG):
    """Uploads to report: ingest, merge, catalog, quality, topline, crosstab, drivers, open text.

    Every stage writes its table under ``out_dir``; ingest keeps a checkpoint, so files already
    ingested are never taken again and a rerun yields the same tables.
    """
    headers = read_table(spark, folder, "question_headers")
    folders = ingest_upload_stream(spark, table_path(folder, "uploads"), headers, f"{out_dir}/ingest", config)
    ingested = read_ingested(spark, folders)
    current = current_responses(read_table(spark, folder, "responses"))
    merged = write_table(merge_versions(current, ingested), f"{out_dir}/merged_responses")
    survey = Survey.build(merged, headers, read_table(spark, folder, "catalog_edits"), config)
    write_table(survey.inferred, f"{out_dir}/catalog_inferred", partitions=1)
    write_table(survey.catalog_df(), f"{out_dir}/catalog", partitions=1)
    write_table(quality.quality_report(merged, survey.catalog, config), f"{out_dir}/quality_report")
    tables = report_tables(survey, read_table(spark, folder, "codebook_lines"))
    return write_report(spark, tables, f"{out_dir}/report")
