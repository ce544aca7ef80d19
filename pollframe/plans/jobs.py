"""Runnable jobs over a folder of questionnaire tables.

Each function takes a SparkSession and the folder holding ``responses``, ``question_headers``,
``codebook_lines``, ``catalog_edits`` and ``uploads`` as Parquet, and returns a DataFrame. Jobs
whose result is a table to keep also write it under ``spark.checkpoint.dir`` and return the
written table.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, NUMERIC_TYPES
from pollframe.operators import (
    approx,
    answers,
    catalog as cat,
    correlation,
    crosstabs,
    opentext,
    quality,
    responses,
    similar,
    summaries,
    weighting,
)
from pollframe.plans.storage import fingerprint, output_path, write_table
from pollframe.plans.survey import Survey, current_state
from pollframe.sources import exports
from pollframe.sources.tables import read_table, table_path
from pollframe.streaming.state import is_directory


def _survey(spark: SparkSession, folder: str) -> Survey:
    """The survey of ``folder`` with its current state and catalog materialised per input version."""
    return Survey.from_folder(spark, folder, DEFAULT_CONFIG, materialize=True)


def _current(spark, folder) -> DataFrame:
    return current_state(spark, folder)


def _question_ids(spark, folder) -> list[str]:
    rows = read_table(spark, folder, "question_headers").orderBy("position").select("column_name").collect()
    return [r["column_name"] for r in rows]


# Responses and respondents.

def current_responses(spark, folder):
    current = responses.current_responses(read_table(spark, folder, "responses"))
    return write_table(current, output_path(spark, "current_responses"))


def index_respondents(spark, folder):
    return responses.index_respondents(_current(spark, folder), output_path(spark, "respondent_order"))


def response_preview(spark, folder):
    return responses.response_preview(_current(spark, folder))


# Long answers.

def clean_answers(spark, folder):
    return answers.clean_answers(_current(spark, folder), _question_ids(spark, folder))


def numeric_answers(spark, folder):
    return answers.numeric_answers(_current(spark, folder), _question_ids(spark, folder))


def split_multi_answers(spark, folder):
    s = _survey(spark, folder)
    return answers.split_multi_answers(s.current, s.catalog)


def explode_answers(spark, folder):
    s = _survey(spark, folder)
    return answers.explode_answers(s.current, s.catalog)


def substantive_answers(spark, folder):
    s = _survey(spark, folder)
    return answers.substantive_answers(s.current, s.catalog, s.config)


# Catalog.

def normalize_headers(spark, folder):
    return cat.normalize_headers(read_table(spark, folder, "question_headers"))


def question_blocks(spark, folder):
    return cat.question_blocks(cat.normalize_headers(read_table(spark, folder, "question_headers")))


def infer_question_types(spark, folder):
    names = cat.normalize_headers(read_table(spark, folder, "question_headers"))
    return cat.infer_question_types(_current(spark, folder), names)


def question_catalog(spark, folder):
    built = cat.question_catalog(_current(spark, folder), read_table(spark, folder, "question_headers"))
    return write_table(built, output_path(spark, "question_catalog"), partitions=1)


def override_catalog(spark, folder):
    s = Survey.from_folder(spark, folder, DEFAULT_CONFIG)
    write_table(s.rejected_edits, output_path(spark, "rejected_catalog_edits"), partitions=1)
    return write_table(s.catalog_df(), output_path(spark, "catalog"), partitions=1)


def select_questions(spark, folder):
    s = _survey(spark, folder)
    return cat.select_questions(s.catalog, spark, NUMERIC_TYPES, with_segments=False)


def catalog_type_counts(spark, folder):
    return cat.catalog_type_counts(_survey(spark, folder).catalog_df())


# Quality.

def duplicate_responses(spark, folder):
    return quality.duplicate_responses(_current(spark, folder))


def missing_share(spark, folder):
    return quality.missing_share(_current(spark, folder))


def straightlining(spark, folder):
    s = _survey(spark, folder)
    return quality.straightlining(s.current, s.catalog, s.config)


def quality_report(spark, folder):
    s = _survey(spark, folder)
    report = quality.quality_report(s.current, s.catalog, s.config)
    # Reading files back keeps no order, so the written table is sorted again.
    return quality.worst_first(write_table(report, output_path(spark, "quality_report")))


def quality_summary(spark, folder):
    s = _survey(spark, folder)
    return quality.quality_summary(s.current, s.catalog, s.config)


def respondent_key_quality(spark, folder):
    s = _survey(spark, folder)
    return quality.respondent_key_quality(s.current, s.catalog, s.config)


def topline_excluding_flagged(spark, folder):
    s = _survey(spark, folder)
    passing = write_table(quality.passing_respondents(s.current, s.catalog, s.config), output_path(spark, "passing_respondents"))
    return summaries.topline(passing, s.catalog, s.config)


# Single-question summaries.

def single_choice_counts(spark, folder):
    s = _survey(spark, folder)
    return summaries.single_choice_counts(s.current, s.catalog)


def multi_choice_counts(spark, folder):
    s = _survey(spark, folder)
    return summaries.multi_choice_counts(s.current, s.catalog)


def box_scores(spark, folder):
    s = _survey(spark, folder)
    return summaries.box_scores(s.current, s.catalog)


def rating_summary(spark, folder):
    s = _survey(spark, folder)
    return summaries.rating_summary(s.current, s.catalog)


def rating_distribution(spark, folder):
    s = _survey(spark, folder)
    return summaries.rating_distribution(s.current, s.catalog)


def topline(spark, folder):
    s = _survey(spark, folder)
    return write_table(summaries.topline(s.current, s.catalog, s.config), output_path(spark, "topline"), partitions=1)


def rating_summary_by_collector(spark, folder):
    s = _survey(spark, folder)
    return summaries.rating_summary_by_collector(s.current, s.catalog)


# Crosstabs and segments.

def crosstab_counts(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.crosstab_counts(s.current, s.catalog)


def crosstab_percent(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.crosstab_percent(s.current, s.catalog)


def rating_by_segment(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.rating_by_segment(s.current, s.catalog)


def box_by_segment(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.box_by_segment(s.current, s.catalog)


def segment_rating_matrix(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.segment_rating_matrix(s.current, s.catalog)


def net_promoter_score(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.net_promoter_score(s.current, s.catalog)


def option_cooccurrence(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.option_cooccurrence(s.current, s.catalog)


def banner_crosstabs(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.banner_crosstabs(s.current, s.catalog)


def rating_banner(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.rating_banner(s.current, s.catalog)


def cooccurrence_all_multi(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.cooccurrence_all_multi(s.current, s.catalog)


# Correlations and drivers.

def pearson_matrix(spark, folder):
    s = _survey(spark, folder)
    return correlation.pearson_matrix(s.current, s.catalog)


def spearman_matrix(spark, folder):
    s = _survey(spark, folder)
    return correlation.spearman_matrix(s.current, s.catalog)


def driver_analysis(spark, folder):
    s = _survey(spark, folder)
    return correlation.driver_analysis(s.current, s.catalog, min_pairs=s.config.driver_min_pairs)


def priority_matrix(spark, folder):
    s = _survey(spark, folder)
    return correlation.priority_matrix(correlation.driver_analysis(s.current, s.catalog))


def drivers_all_outcomes(spark, folder):
    s = _survey(spark, folder)
    return correlation.drivers_all_outcomes(s.current, s.catalog)


# Open text.

def codebook_themes(spark, folder):
    return opentext.codebook_themes(read_table(spark, folder, "codebook_lines"))


def word_counts(spark, folder):
    s = _survey(spark, folder)
    return opentext.word_counts(s.current, s.catalog, s.config)


def code_answers(spark, folder):
    s = _survey(spark, folder)
    return opentext.code_answers(s.current, s.catalog, read_table(spark, folder, "codebook_lines"), s.config)


def theme_counts(spark, folder):
    s = _survey(spark, folder)
    return opentext.theme_counts(s.current, s.catalog, read_table(spark, folder, "codebook_lines"), s.config)


def theme_by_segment(spark, folder):
    s = _survey(spark, folder)
    return opentext.theme_by_segment(s.current, s.catalog, read_table(spark, folder, "codebook_lines"), s.config)


def open_text_coding(spark, folder):
    s = _survey(spark, folder)
    lines = read_table(spark, folder, "codebook_lines")
    return opentext.open_text_coding(s.current, s.catalog, lines, output_path(spark, "open_text"), s.config)


def word_counts_by_question(spark, folder):
    s = _survey(spark, folder)
    return opentext.word_counts_by_question(s.current, s.catalog, s.config)


def theme_counts_by_question(spark, folder):
    s = _survey(spark, folder)
    return opentext.theme_counts_by_question(s.current, s.catalog, read_table(spark, folder, "codebook_lines"), s.config)


# Sketches.

def approx_distinct_answers(spark, folder):
    return approx.approx_distinct_answers(_current(spark, folder), _question_ids(spark, folder))


def approx_rating_quantiles(spark, folder):
    s = _survey(spark, folder)
    return approx.approx_rating_quantiles(s.current, s.catalog)


def approx_spearman_matrix(spark, folder):
    s = _survey(spark, folder)
    return approx.approx_spearman_matrix(s.current, s.catalog)


def approx_top_words(spark, folder):
    s = _survey(spark, folder)
    return approx.approx_top_words(s.current, s.catalog, s.config)


# Weights and similar respondents.

def respondent_weights(spark, folder):
    """How much each respondent that passes the quality checks counts, so that the sample keeps its profile."""
    s = _survey(spark, folder)
    return weighting.weighted_respondents(s.current, s.catalog, s.config)


def weighted_topline(spark, folder):
    """Means and option shares over the respondents that pass the quality checks, plain and weighted."""
    s = _survey(spark, folder)
    weights = write_table(weighting.weighted_respondents(s.current, s.catalog, s.config), output_path(spark, "respondent_weights"))
    return weighting.weighted_topline(s.current, weights, s.catalog)


def near_duplicate_groups(spark, folder):
    """Respondents whose answers differ in two questions at most, such as resubmissions."""
    return similar.near_duplicate_groups(_current(spark, folder))


def segment_differences(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.segment_differences(s.current, s.catalog)


def segment_rating_pivot(spark, folder):
    s = _survey(spark, folder)
    return crosstabs.segment_rating_pivot(s.current, s.catalog)


def joint_driver_analysis(spark, folder):
    s = _survey(spark, folder)
    return correlation.joint_driver_analysis(s.current, s.catalog, min_pairs=s.config.driver_min_pairs)


def coded_answer_examples(spark, folder):
    s = _survey(spark, folder)
    coded = opentext.code_answers(s.current, s.catalog, read_table(spark, folder, "codebook_lines"), s.config)
    return opentext.coded_answer_examples(coded, index_respondents(spark, folder))


def questionnaire_dropout(spark, folder):
    return responses.questionnaire_dropout(_current(spark, folder), read_table(spark, folder, "question_headers"))


def banner_book_export(spark, folder):
    from pollframe.plans.report import write_banner_book

    s = _survey(spark, folder)
    return write_banner_book(s.current, s.catalog, output_path(spark, "banner_book"))


# Uploaded files.

def _read_exports(spark, folder, kind: str) -> DataFrame:
    """Parse the uploads of one kind once; write what is bad, and return the good responses."""
    uploads = read_table(spark, folder, "uploads").where(F.lower("path").endswith(f".{kind}"))
    records = write_table(exports.parse_upload_files(uploads), output_path(spark, "exports", kind, "records"))
    write_table(exports.bad_files(records), output_path(spark, "exports", kind, "quarantined_files"))
    write_table(exports.bad_records(records), output_path(spark, "exports", kind, "quarantined_records"))
    return exports.good_records(records)


def read_csv_responses(spark, folder):
    return _read_exports(spark, folder, "csv")


def read_workbook_responses(spark, folder):
    return _read_exports(spark, folder, "xlsx")


# Ingest, merge and report.

def _state_root(spark, name: str, folder: str, *depends) -> str:
    """A state folder per job, input folder and whatever else the state depends on, so that runs never mix."""
    return output_path(spark, name, sha1(repr((folder, *depends)).encode()).hexdigest()[:12])


def _header_version(spark, folder) -> str:
    """Which files are valid depends on the expected header, so a corrected one begins a new state."""
    rows = read_table(spark, folder, "question_headers").select("position", "header").orderBy("position").collect()
    return sha1(repr([tuple(r) for r in rows]).encode()).hexdigest()[:12]


def survey_export_ingest(spark, folder):
    from pollframe.streaming.uploads import ingest_upload_stream, read_ingested

    headers = read_table(spark, folder, "question_headers")
    root = _state_root(spark, "survey_export_ingest", folder, _header_version(spark, folder))
    folders = ingest_upload_stream(spark, table_path(folder, "uploads"), headers, root)
    return read_ingested(spark, folders)


def merge_uploads(spark, folder):
    ingested = survey_export_ingest(spark, folder)
    merged = responses.merge_versions(_current(spark, folder), ingested)
    return write_table(merged, output_path(spark, "merged_responses"))


def survey_report_export(spark, folder):
    from pollframe.plans.report import survey_report_export as export

    return export(spark, folder, output_path(spark, "report"))


def survey_report_run(spark, folder):
    from pollframe.plans.report import survey_report_run as run

    return run(spark, folder, _state_root(spark, "survey_report_run", folder, _header_version(spark, folder)))


# Streams over the responses table.

def _stream(spark, folder: str, name: str, *depends) -> tuple[str, str]:
    """The responses of a folder as a stream's source, and the state folder of job ``name`` over them.

    Totals made with another catalog or codebook, or from a table that was since written anew, don't
    mix with new ones: each such change begins a new state.
    """
    source = table_path(folder, "responses")
    version = None if is_directory(spark, source) else fingerprint(spark, [source])
    return source, _state_root(spark, name, folder, version, *depends)


def current_responses_stream(spark, folder):
    from pollframe.streaming import jobs as streams

    return streams.current_responses_stream(spark, *_stream(spark, folder, "current_responses_stream"))


def streaming_option_counts(spark, folder):
    from pollframe.streaming import jobs as streams

    catalog = _survey(spark, folder).catalog
    return streams.streaming_option_counts(spark, *_stream(spark, folder, "streaming_option_counts", catalog), catalog)


def streaming_rating_summary(spark, folder):
    from pollframe.streaming import jobs as streams

    catalog = _survey(spark, folder).catalog
    return streams.streaming_rating_summary(spark, *_stream(spark, folder, "streaming_rating_summary", catalog), catalog)


def streaming_quality_flags(spark, folder):
    from pollframe.streaming import jobs as streams

    catalog = _survey(spark, folder).catalog
    return streams.streaming_quality_flags(spark, *_stream(spark, folder, "streaming_quality_flags", catalog), catalog)


def streaming_word_counts(spark, folder):
    from pollframe.streaming import jobs as streams

    catalog = _survey(spark, folder).catalog
    return streams.streaming_word_counts(spark, *_stream(spark, folder, "streaming_word_counts", catalog), catalog)


def streaming_theme_counts(spark, folder):
    from pollframe.streaming import jobs as streams

    catalog = _survey(spark, folder).catalog
    source, root = _stream(spark, folder, "streaming_theme_counts", catalog, fingerprint(spark, [table_path(folder, "codebook_lines")]))
    return streams.streaming_theme_counts(spark, source, root, catalog, read_table(spark, folder, "codebook_lines"))


def fieldwork_progress_stream(spark, folder):
    from pollframe.streaming import jobs as streams

    return streams.fieldwork_progress_stream(spark, *_stream(spark, folder, "fieldwork_progress_stream"))


def streaming_upload_ingest(spark, folder):
    from pollframe.streaming.uploads import ingest_upload_stream, read_ingested

    headers = read_table(spark, folder, "question_headers")
    root = _state_root(spark, "streaming_upload_ingest", folder, _header_version(spark, folder))
    return read_ingested(spark, ingest_upload_stream(spark, table_path(folder, "uploads"), headers, root))
