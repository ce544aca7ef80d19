"""The long answer table: one row per respondent and answered question.

The wide table is unpivoted after selecting only the questions a job needs, so the Parquet scan
reads just those columns. Cleaning, number parsing and option splitting are column expressions
on the long rows; only entity decoding leaves the JVM, and only for cells containing ``&``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig, TEXT_TYPES
from pollframe.functions import clean_text, is_junk, parse_number, split_options


def answer_cells(current: DataFrame, questions: list[str], keep=("response_id",)) -> DataFrame:
    """(keep..., question_id, raw) for every non-NULL cell of ``questions``."""
    if not questions:
        schema = ", ".join(
            [f"{f.name} {f.dataType.simpleString()}" for f in current.schema if f.name in keep]
            + ["question_id string", "raw string"]
        )
        return current.sparkSession.createDataFrame([], schema)
    return (
        current.select(*keep, *questions)
        .unpivot(list(keep), questions, "question_id", "raw")
        .where(F.col("raw").isNotNull())
    )


def clean_answers(current: DataFrame, questions: list[str]) -> DataFrame:
    """response_id, question_id, raw and its cleaned text, for every non-NULL cell."""
    cells = answer_cells(current, questions)
    return cells.select("response_id", "question_id", "raw", clean_text(F.col("raw")).alias("clean"))


def numeric_answers(current: DataFrame, questions: list[str]) -> DataFrame:
    """response_id, question_id, raw, num (from the raw cell) and num_clean (from the clean one)."""
    cells = clean_answers(current, questions)
    return cells.select(
        "response_id",
        "question_id",
        "raw",
        parse_number(F.col("raw")).alias("num"),
        parse_number(F.col("clean")).alias("num_clean"),
    )


def split_multi_answers(current: DataFrame, catalog) -> DataFrame:
    """One row per option of every included multi-select answer, in order and with repeats."""
    questions = catalog.included(["multiple_choice"])
    cells = answer_cells(current, questions)
    parts = cells.select(
        "response_id", "question_id", F.posexplode(split_options(clean_text(F.col("raw"))))
    )
    return parts.select(
        "response_id",
        "question_id",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("col").alias("option"),
    )


def value_rows(current: DataFrame, questions: list[str], multi: set[str], keep=("response_id",)):
    """(keep..., question_id, ordinal, value): options of multi-select cells, else the clean text."""
    cells = answer_cells(current, questions, keep)
    clean = clean_text(F.col("raw"))
    if multi:
        values = F.when(F.col("question_id").isin(sorted(multi)), split_options(clean)).otherwise(
            F.array(clean)
        )
    else:
        values = F.array(clean)
    exploded = cells.select(*keep, "question_id", F.posexplode(values))
    return exploded.where(F.col("col").isNotNull()).select(
        *keep,
        "question_id",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("col").alias("value"),
    )


def explode_answers(current: DataFrame, catalog) -> DataFrame:
    """One row per respondent and value of every included question."""
    questions = catalog.included()
    multi = set(catalog.included(["multiple_choice"]))
    return value_rows(current, questions, multi)


def substantive_answers(
    current: DataFrame, catalog, config: SurveyConfig = DEFAULT_CONFIG, questions=None
) -> DataFrame:
    """Cleaned answers to included text questions that are not junk."""
    if questions is None:
        questions = catalog.included(list(TEXT_TYPES))
    cells = answer_cells(current, questions)
    texts = cells.select("response_id", "question_id", clean_text(F.col("raw")).alias("text"))
    return texts.where(~is_junk(F.col("text"), config.junk_answers, config.junk_max_symbol_length))


def _answers_sql():
    from pollframe.functions.sqltext import WS, sql_clean, sql_junk, sql_num
    from pollframe.operators.catalog import CATALOG_CTES

    split = (
        f"list_filter(list_transform(regexp_split_to_array(coalesce({sql_clean('raw')}, ''), '{WS}*;{WS}*'), "
        "lambda x: trim(x)), lambda x: x <> '')"
    )
    multi = f"""multi_parts AS (
  SELECT response_id, question_id, {split} AS parts
  FROM cells JOIN catalog USING (question_id) WHERE include AND type = 'multiple_choice'),
split AS (
  SELECT response_id, question_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS ordinal, unnest(parts) AS option
  FROM multi_parts)"""
    clean = "WITH " + CATALOG_CTES.split(",\nnames0")[0]
    return {
        "clean": clean + f"\nSELECT response_id, question_id, raw, {sql_clean('raw')} AS clean FROM cells",
        "numeric": clean + f"\nSELECT response_id, question_id, raw, {sql_num('raw')} AS num, "
        f"{sql_num(sql_clean('raw'))} AS num_clean FROM cells",
        "split": "WITH " + CATALOG_CTES + ",\n" + multi + "\nSELECT * FROM split",
        "explode": "WITH " + CATALOG_CTES + ",\n" + multi + f"""
SELECT response_id, question_id, ordinal, option AS value FROM split
UNION ALL
SELECT response_id, question_id, 1 AS ordinal, {sql_clean('raw')} AS value
FROM cells JOIN catalog USING (question_id)
WHERE include AND type <> 'multiple_choice' AND {sql_clean('raw')} IS NOT NULL""",
        "substantive": "WITH " + CATALOG_CTES + f"""
SELECT response_id, question_id, {sql_clean('raw')} AS text
FROM cells JOIN catalog USING (question_id)
WHERE include AND type IN ('open_text', 'other_text') AND NOT {sql_junk(sql_clean('raw'))}""",
        "split_cte": multi,
    }


# Reference SQL (DuckDB) of the long answer jobs.
_SQL = _answers_sql()
CLEAN_ANSWERS_SQL = _SQL["clean"]
NUMERIC_ANSWERS_SQL = _SQL["numeric"]
SPLIT_MULTI_ANSWERS_SQL = _SQL["split"]
EXPLODE_ANSWERS_SQL = _SQL["explode"]
SUBSTANTIVE_ANSWERS_SQL = _SQL["substantive"]
SPLIT_CTE = _SQL["split_cte"]
