"""Response versions, the current state of every submission, and respondent order.

The raw table holds one row per delivered submission version: re-deliveries repeat a row, and
edited versions repeat a ``response_id`` with a later ``received_at``. Everything downstream works
on the current state (one row per ``response_id``), where respondent order is
``(submitted_at, response_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollframe.config import META_COLUMNS
from pollframe.llm.exact_dedup import filter_slot
from pollframe.operators.ranking import dense_positions

RESPONDENT_ORDER = ["submitted_at", "response_id"]

# Reference SQL for the current state: the latest received version of every response_id.
CURRENT_RESPONSES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) AS rn
  FROM responses)
WHERE rn = 1
"""

# Reference SQL for dense respondent ordinals in (submitted_at, response_id) order.
INDEX_RESPONDENTS_SQL = """
WITH cur AS (""" + CURRENT_RESPONSES_SQL + """)
SELECT response_id, row_number() OVER (ORDER BY submitted_at, response_id) AS ordinal FROM cur
"""


def question_columns(df: DataFrame) -> list[str]:
    """The question columns of a response table, in table order."""
    return [c for c in df.columns if c not in META_COLUMNS and c not in ("path", "record")]


def current_responses(responses: DataFrame) -> DataFrame:
    """The most recently received version of every response_id, all columns unchanged.

    A pass over the ids alone finds those with several versions. By a Bloom filter of these, the rows
    of nearly all other ids stay where they lie, and only the rest is shuffled with its answers.
    """
    slot = lambda df: filter_slot(df, F.xxhash64("response_id"), prefix="_")
    repeated = responses.groupBy("response_id").agg(F.count("*").alias("_n")).where("_n > 1")
    full = slot(repeated).groupBy("_block").agg(F.bit_or("_bits").alias("_full"))
    met = slot(responses).join(F.broadcast(full), "_block", "left")
    several = F.coalesce(F.col("_full").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    latest = Window.partitionBy("response_id").orderBy(F.col("received_at").desc())
    newest = met.where(several).withColumn("_version", F.row_number().over(latest)).where(F.col("_version") == 1)
    return met.where(~several).select(*responses.columns).unionByName(newest.select(*responses.columns))


def index_respondents(current: DataFrame, sorted_path: str | None = None) -> DataFrame:
    """Dense 1-based ordinals in (submitted_at, response_id) order.

    The ordinal depends only on the data, never on file layout or partitioning. Without
    ``sorted_path``, ranking is split into submission-time buckets so no single task sorts the
    whole table. With it, the keys are sorted globally (range partitioning on both columns, so
    rows sharing one submission time are still spread over tasks), tagged with their partition
    and position, and written there; partition offsets then come from the written copy, which
    every branch of the plan reads identically.
    """
    keys = current.select("response_id", "submitted_at")
    if sorted_path is None:
        ranked = dense_positions(keys, RESPONDENT_ORDER, F.unix_micros("submitted_at"), "ordinal")
        return ranked.select("response_id", "ordinal")
    from pollframe.plans.storage import write_table

    tagged = keys.orderBy(*RESPONDENT_ORDER).select(
        "response_id",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
    )
    written = write_table(tagged, sorted_path)
    sizes = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return written.join(F.broadcast(offsets), "_part").select(
        "response_id", (F.col("_offset") + F.col("_pos") + 1).cast("long").alias("ordinal")
    )


def response_preview(current: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` respondents with every column, plus the table's size on each row."""
    n = current.agg(F.count(F.lit(1))).scalar()
    first = current.orderBy(*RESPONDENT_ORDER).limit(rows)
    return first.withColumn("n_respondents", n).withColumn(
        "n_columns", F.lit(len(current.columns)).cast("int")
    )


def questionnaire_dropout(current: DataFrame, headers: DataFrame) -> DataFrame:
    """How many respondents reach each question and stop after it, in questionnaire order.

    A respondent stops after the last question with a non-NULL cell; gaps before it don't matter. The first
    row, without a question, is the start, and the last question's stopped are those who got to the end.
    """
    questions = [(r.position, r.column_name) for r in headers.select("position", "column_name").collect()]
    last = F.greatest(F.lit(0), F.lit(0), *[F.when(F.col(q).isNotNull(), position).otherwise(0) for position, q in questions])
    stops = current.groupBy(last.alias("position")).agg(F.count("*").alias("stopped"))
    rows = current.sparkSession.createDataFrame([(0, None), *questions], "position int, question_id string").join(stops, "position", "left")
    rows = rows.withColumn("stopped", F.coalesce("stopped", F.lit(0)))
    # There is a row per question, so one task sees them all.
    reached = F.sum("stopped").over(Window.orderBy(F.desc("position")))
    return rows.withColumn("reached", reached).select(
        "position", "question_id", "reached", "stopped", F.try_divide("stopped", "reached").alias("stopped_share")
    ).orderBy("position")


def merge_versions(current: DataFrame, ingested: DataFrame) -> DataFrame:
    """Upsert ingested versions into the current state by response_id.

    Of all versions of an id the greatest ``received_at`` wins; on a tie the existing current row
    wins, then among ingested rows the greater ``path``, then the greater ``record``. Ingested rows
    carry no collector. Merging the same files again changes nothing.
    """
    cols = current.columns
    existing = current.select(
        *cols, F.lit(1).alias("_existing"), F.lit(None).cast("string").alias("_path"),
        F.lit(None).cast("int").alias("_record"),
    )
    incoming = ingested.select(
        *[
            (F.lit(None).cast("string") if c == "collector" else F.col(c)).alias(c)
            for c in cols
        ],
        F.lit(0).alias("_existing"),
        F.col("path").alias("_path"),
        F.col("record").alias("_record"),
    )
    order = Window.partitionBy("response_id").orderBy(
        F.col("received_at").desc(),
        F.col("_existing").desc(),
        F.col("_path").desc_nulls_last(),
        F.col("_record").desc_nulls_last(),
    )
    return (
        existing.unionByName(incoming)
        .withColumn("_version", F.row_number().over(order))
        .where(F.col("_version") == 1)
        .select(*cols)
    )

# Reference SQL for the first ten respondents with the table's size.
RESPONSE_PREVIEW_SQL = """
WITH cur AS (""" + CURRENT_RESPONSES_SQL + """)
SELECT *, (SELECT count(*) FROM cur) AS n_respondents, CAST(41 AS INTEGER) AS n_columns
FROM cur ORDER BY submitted_at, response_id LIMIT 10
"""

# Reference SQL of fieldwork progress: current day and collector, late by earliest times.
FIELDWORK_PROGRESS_SQL = """
WITH cur AS (""" + CURRENT_RESPONSES_SQL + """),
firsts AS (SELECT response_id, min(received_at) AS r, min(submitted_at) AS s FROM responses GROUP BY ALL)
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, collector, CAST(count(*) AS BIGINT) AS n_responses,
       CAST(count_if(r > s + INTERVAL 24 HOURS) AS BIGINT) AS n_late
FROM cur JOIN firsts USING (response_id) GROUP BY ALL
"""
