"""The question catalog: names, numbers, blocks, inferred types and analysis flags.

Headers are cleaned and cut of scale legends; each question's answers are profiled in one
aggregation over the long answer table; a fixed chain of thresholds assigns one of seven types.
Analysts' logged corrections are then applied field by field. The catalog is metadata (one row per
question), so it is collected once into a :class:`Catalog` that plans the other jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from pollframe.config import (
    CHOICE_TYPES,
    DEFAULT_CONFIG,
    NUMERIC_TYPES,
    QUESTION_TYPES,
    TEXT_TYPES,
    SurveyConfig,
)
from pollframe.functions import clean_text, parse_number
from pollframe.functions.text import unicode_trim

# Scale legends cut from the end of a header: "(1 – bad, 5 – good)" and "(где 1 - ...)".
LEGEND = r"(?U)\s*\(1\s*[–-].*$"
WHERE_LEGEND = r"(?iU)\s*\(где\s+1\s*[–-].*$"
# A question number such as 2.1 anywhere in the name.
QUESTION_NUMBER = r"(?U)\b([0-9]{1,2}\.[0-9]{1,2})\b"

CATALOG_FIELDS = [
    ("question_id", StringType()),
    ("position", IntegerType()),
    ("number", StringType()),
    ("name", StringType()),
    ("original", StringType()),
    ("text", StringType()),
    ("type", StringType()),
    ("block", StringType()),
    ("is_segment", BooleanType()),
    ("is_outcome", BooleanType()),
    ("include", BooleanType()),
]
CATALOG_SCHEMA = StructType([StructField(n, t) for n, t in CATALOG_FIELDS])
EDITABLE_FIELDS = ["text", "type", "block", "is_segment", "is_outcome", "include"]


def normalize_headers(headers: DataFrame, config: SurveyConfig = DEFAULT_CONFIG, within: tuple = ()) -> DataFrame:
    """question_id, position, original (cleaned header) and name (legend cut, unique).

    Headers of several questionnaires may be mixed; names are then unique ``within`` one.
    """
    original = F.coalesce(clean_text(F.col("header")), F.lit(""))
    cut = F.regexp_replace(F.regexp_replace(F.col("original"), LEGEND, ""), WHERE_LEGEND, "")
    base = F.when(unicode_trim(cut) == "", F.lit(config.untitled_name)).otherwise(unicode_trim(cut))
    named = headers.select(
        F.col("column_name").alias("question_id"),
        F.col("position").cast("int").alias("position"),
        original.alias("original"),
    ).withColumn("_base", base)
    repeat = F.row_number().over(Window.partitionBy(*within, "_base").orderBy("position"))
    return named.withColumn("_n", repeat).select(
        "question_id",
        "position",
        "original",
        F.when(F.col("_n") >= 2, F.format_string("%s [%d]", F.col("_base"), F.col("_n")))
        .otherwise(F.col("_base"))
        .alias("name"),
    )


def question_blocks(names: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """question_id, number (first N.N in the name, else '') and the block of its prefix."""
    number = F.regexp_extract(F.col("name"), QUESTION_NUMBER, 1)
    prefix = F.substring_index(number, ".", 1)
    blocks = F.create_map(*[F.lit(x) for kv in config.block_names.items() for x in kv])
    known = F.try_element_at(blocks, prefix)
    block = F.when(number == "", F.lit(config.no_block_name)).otherwise(
        F.coalesce(known, F.format_string(config.unknown_block_format.replace("{}", "%s"), prefix))
    )
    return names.select("question_id", number.alias("number"), block.alias("block"))


def answer_profile(raw_counts: DataFrame) -> DataFrame:
    """Per question: counts that type inference needs, from cells counted per distinct raw text.

    Cleaning and parsing so run once per distinct text rather than once per respondent.
    """
    clean_counts = (
        raw_counts.select("question_id", clean_text(F.col("raw")).alias("clean"), "w")
        .where(F.col("clean").isNotNull())
        .groupBy("question_id", "clean")
        .agg(F.sum("w").alias("w"))
    )
    # One row per question and distinct number (NULL for text), so distinct numbers are rows.
    by_number = clean_counts.groupBy("question_id", parse_number(F.col("clean")).alias("num")).agg(
        F.sum("w").alias("w"),
        F.count(F.lit(1)).alias("values"),
        F.sum(F.when(F.col("clean").contains(";"), F.col("w")).otherwise(0)).alias("semicolon"),
        F.sum(F.length("clean") * F.col("w")).alias("length"),
    )
    return by_number.groupBy("question_id").agg(
        F.sum("w").alias("n"),
        F.sum("semicolon").alias("n_semicolon"),
        F.sum(F.when(F.col("num").isNotNull(), F.col("w")).otherwise(0)).alias("n_numeric"),
        F.count("num").alias("distinct_numbers"),
        F.min("num").alias("min_number"),
        F.max("num").alias("max_number"),
        F.sum("values").alias("distinct_values"),
        F.sum("length").alias("total_length"),
    )


def question_ids(names: DataFrame) -> list[str]:
    """Question columns in position order, read from the header table's plain columns."""
    plain = names.select("question_id", "position")
    return [r["question_id"] for r in plain.orderBy("position").collect()]


def infer_question_types(
    current: DataFrame, names: DataFrame, config: SurveyConfig = DEFAULT_CONFIG, questions=None
) -> DataFrame:
    """question_id, n (non-NULL clean values) and the inferred type."""
    from pollframe.operators.summaries import raw_histogram

    questions = question_ids(names) if questions is None else questions
    return assign_types(names, answer_profile(raw_histogram(current, questions)), config)


def assign_types(names: DataFrame, profile: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """question_id, n and the type that the first matching threshold gives each profiled question."""
    p = names.select("question_id", "name").join(profile, "question_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))

    def share(c):
        return F.col(c) / n

    ratio = F.col("distinct_values") / n
    lowered = F.lower(F.col("name"))
    is_other = F.lit(False)
    for marker in config.other_markers:
        is_other = is_other | lowered.contains(marker)
    type_ = (
        F.when(n == 0, "ignore")
        .when(is_other, "other_text")
        .when(share("n_semicolon") >= config.multi_share, "multiple_choice")
        .when(
            (share("n_numeric") >= config.numeric_share)
            & (F.col("distinct_numbers") <= config.rating_max_distinct)
            & (F.col("min_number") >= config.rating_min_value)
            & (F.col("max_number") <= config.rating_max_value),
            "rating",
        )
        .when(share("n_numeric") >= config.numeric_share, "numeric")
        .when(
            (F.col("distinct_values") <= config.single_max_distinct)
            & (ratio <= config.single_max_ratio),
            "single_choice",
        )
        .when(
            (F.col("total_length") / n >= config.open_min_mean_length)
            | (ratio >= config.open_min_ratio),
            "open_text",
        )
        .otherwise("single_choice")
    )
    return p.select("question_id", n.cast("long").alias("n"), type_.alias("type"))


def question_catalog(
    current: DataFrame, headers: DataFrame, config: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per header with names, number, block, inferred type and the three flags."""
    names = normalize_headers(headers, config)
    blocks = question_blocks(names, config)
    types = infer_question_types(current, names, config, question_ids(headers.select(F.col("column_name").alias("question_id"), "position")))
    joined = names.join(blocks, "question_id").join(types.select("question_id", "type"), "question_id")
    is_segment = F.col("block").isin(list(config.segment_blocks)) & F.col("type").isin(
        list(CHOICE_TYPES)
    )
    is_outcome = (F.col("type") == "rating") & F.col("block").isin(list(config.outcome_blocks))
    return joined.select(
        "question_id",
        "position",
        "number",
        "name",
        "original",
        F.col("name").alias("text"),
        "type",
        "block",
        is_segment.alias("is_segment"),
        is_outcome.alias("is_outcome"),
        (F.col("type") != "ignore").alias("include"),
    )


def override_catalog(catalog: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply logged edits; returns the edited catalog and the rejected edits with a reason.

    Edits apply in (edited_at, edit_id) order, so for every field the last non-NULL value wins.
    An edit naming an unknown question is rejected whole; an unknown type is rejected for that
    field only. Identity fields and the row set never change, and flags are not recomputed.
    """
    known = catalog.select("question_id")
    valid = edits.join(known, "question_id", "left_semi")
    order = F.struct("edited_at", "edit_id")
    latest = []
    for f in EDITABLE_FIELDS:
        value = F.col(f)
        if f == "type":
            value = F.when(value.isin(list(QUESTION_TYPES)), value)
        latest.append(
            F.max(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v")))).alias(f)
        )
    changes = valid.groupBy("question_id").agg(*latest)
    edited = catalog.alias("c").join(changes.alias("e"), "question_id", "left")
    cols = []
    for name, _ in CATALOG_FIELDS:
        if name in EDITABLE_FIELDS:
            cols.append(F.coalesce(F.col(f"e.{name}.v"), F.col(f"c.{name}")).alias(name))
        else:
            cols.append(F.col(f"c.{name}") if name != "question_id" else F.col("question_id"))
    unknown = edits.join(known, "question_id", "left_anti").select(
        "edit_id", "question_id", F.lit(None).cast("string").alias("field"),
        F.lit("unknown question").alias("reason"),
    )
    bad_type = valid.where(F.col("type").isNotNull() & ~F.col("type").isin(list(QUESTION_TYPES))).select(
        "edit_id", "question_id", F.lit("type").alias("field"), F.lit("unknown type").alias("reason")
    )
    return edited.select(*cols), unknown.unionByName(bad_type)


@dataclass(frozen=True)
class Catalog:
    """The collected catalog: one dict per question, in position order."""

    entries: tuple

    @classmethod
    def from_df(cls, catalog: DataFrame) -> "Catalog":
        rows = catalog.orderBy("position").collect()
        return cls(tuple(r.asDict() for r in rows))

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(e[n] for n, _ in CATALOG_FIELDS) for e in self.entries], CATALOG_SCHEMA)

    def entry(self, question_id: str) -> dict | None:
        for e in self.entries:
            if e["question_id"] == question_id:
                return e
        return None

    def type_of(self, question_id: str) -> str:
        e = self.entry(question_id)
        return e["type"] if e else "ignore"

    def ids(self) -> list[str]:
        return [e["question_id"] for e in self.entries]

    def included(self, types=None) -> list[str]:
        return [
            e["question_id"]
            for e in self.entries
            if e["include"] and (types is None or e["type"] in types)
        ]

    def segments(self) -> list[str]:
        return [e["question_id"] for e in self.entries if e["include"] and e["is_segment"]]

    def outcomes(self) -> list[str]:
        return [e["question_id"] for e in self.entries if e["include"] and e["is_outcome"]]

    def variables(self) -> list[str]:
        """Included rating and numeric questions: the variables of correlations and drivers."""
        return self.included(list(NUMERIC_TYPES))

    def text_questions(self) -> list[str]:
        return self.included(list(TEXT_TYPES))

    def choice_questions(self) -> list[str]:
        return self.included(list(CHOICE_TYPES))


def select_questions(catalog: Catalog, spark: SparkSession, types=NUMERIC_TYPES, with_segments=False):
    """Included questions of the given types, plus the segment questions when asked."""
    chosen = set(catalog.included(list(types)))
    if with_segments:
        chosen |= set(catalog.segments())
    rows = [
        (e["question_id"], e["position"], e["name"], e["type"])
        for e in catalog.entries
        if e["question_id"] in chosen
    ]
    return spark.createDataFrame(rows, "question_id string, position int, name string, type string")


def catalog_type_counts(catalog: DataFrame) -> DataFrame:
    """Questions per type, excluded questions included."""
    return catalog.groupBy("type").agg(F.count(F.lit(1)).alias("n_questions"))


def _catalog_ctes() -> str:
    from pollframe.functions.sqltext import CELLS_CTE, WS, sql_clean, sql_num

    blocks = "\n".join(f"      WHEN '{k}' THEN '{v}'" for k, v in DEFAULT_CONFIG.block_names.items())
    types = ", ".join(f"'{t}'" for t in QUESTION_TYPES)
    return CELLS_CTE + f""",
names0 AS (
  SELECT column_name AS question_id, CAST(position AS INTEGER) AS position,
         coalesce({sql_clean('header')}, '') AS original
  FROM question_headers),
names1 AS (
  SELECT *, trim(regexp_replace(regexp_replace(original, '{WS}*\\(1{WS}*[–-].*$', ''),
                                '(?i){WS}*\\(где{WS}+1{WS}*[–-].*$', '')) AS cut
  FROM names0),
names2 AS (
  SELECT *, CASE WHEN cut = '' THEN 'Без названия' ELSE cut END AS base FROM names1),
names AS (
  SELECT question_id, position, original,
         CASE WHEN rn >= 2 THEN base || ' [' || rn || ']' ELSE base END AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY base ORDER BY position) AS rn FROM names2)),
numbered AS (
  SELECT question_id, regexp_extract(name, '\\b([0-9]{{1,2}}\\.[0-9]{{1,2}})\\b', 1) AS number FROM names),
blocks AS (
  SELECT question_id, number,
    CASE WHEN number = '' THEN 'Без блока' ELSE
    CASE split_part(number, '.', 1)
{blocks}
      ELSE 'Блок ' || split_part(number, '.', 1) END END AS block
  FROM numbered),
profile0 AS (
  SELECT question_id, clean, count(*) AS w
  FROM (SELECT question_id, {sql_clean('raw')} AS clean FROM cells)
  WHERE clean IS NOT NULL GROUP BY ALL),
profile AS (
  SELECT question_id, sum(w) AS n,
         sum(CASE WHEN contains(clean, ';') THEN w ELSE 0 END) AS n_semi,
         sum(CASE WHEN num IS NOT NULL THEN w ELSE 0 END) AS n_num,
         count(DISTINCT num) AS dn, min(num) AS mn, max(num) AS mx,
         count(*) AS dv, sum(length(clean) * w) AS tl
  FROM (SELECT *, {sql_num('clean')} AS num FROM profile0) GROUP BY ALL),
types AS (
  SELECT question_id, CAST(coalesce(n, 0) AS BIGINT) AS n,
    CASE WHEN coalesce(n, 0) = 0 THEN 'ignore'
         WHEN contains(lower(name), 'другое') OR contains(lower(name), 'другие') THEN 'other_text'
         WHEN n_semi / n >= 0.12 THEN 'multiple_choice'
         WHEN n_num / n >= 0.75 AND dn <= 7 AND mn >= 0 AND mx <= 10 THEN 'rating'
         WHEN n_num / n >= 0.75 THEN 'numeric'
         WHEN dv <= 18 AND dv / n <= 0.35 THEN 'single_choice'
         WHEN tl / n >= 35 OR dv / n >= 0.45 THEN 'open_text'
         ELSE 'single_choice' END AS type
  FROM names LEFT JOIN profile USING (question_id)),
inferred AS (
  SELECT question_id, position, number, name, original, name AS text, type, block,
         block = 'Профиль' AND type IN ('single_choice', 'multiple_choice') AS is_segment,
         type = 'rating' AND block IN ('Макросы и заготовки', 'Техническое состояние', 'Конфигуратор систем') AS is_outcome,
         type <> 'ignore' AS include
  FROM names JOIN blocks USING (question_id) JOIN types USING (question_id)),
edits AS (
  SELECT * FROM catalog_edits WHERE question_id IN (SELECT question_id FROM inferred)),
last_edit AS (
  SELECT question_id,
    first(text ORDER BY edited_at DESC, edit_id DESC) FILTER (WHERE text IS NOT NULL) AS e_text,
    first(type ORDER BY edited_at DESC, edit_id DESC) FILTER (WHERE type IN ({types})) AS e_type,
    first(block ORDER BY edited_at DESC, edit_id DESC) FILTER (WHERE block IS NOT NULL) AS e_block,
    first(is_segment ORDER BY edited_at DESC, edit_id DESC) FILTER (WHERE is_segment IS NOT NULL) AS e_segment,
    first(is_outcome ORDER BY edited_at DESC, edit_id DESC) FILTER (WHERE is_outcome IS NOT NULL) AS e_outcome,
    first(include ORDER BY edited_at DESC, edit_id DESC) FILTER (WHERE include IS NOT NULL) AS e_include
  FROM edits GROUP BY question_id),
catalog AS (
  SELECT question_id, position, number, name, original,
         coalesce(e_text, text) AS text, coalesce(e_type, type) AS type, coalesce(e_block, block) AS block,
         coalesce(e_segment, is_segment) AS is_segment, coalesce(e_outcome, is_outcome) AS is_outcome,
         coalesce(e_include, include) AS include
  FROM inferred LEFT JOIN last_edit USING (question_id))"""


# Reference SQL (DuckDB) of the catalog stages, over the same tables.
CATALOG_CTES = _catalog_ctes()
NORMALIZE_HEADERS_SQL = "WITH " + CATALOG_CTES + "\nSELECT question_id, position, original, name FROM names"
QUESTION_BLOCKS_SQL = "WITH " + CATALOG_CTES + "\nSELECT question_id, number, block FROM blocks"
INFER_QUESTION_TYPES_SQL = "WITH " + CATALOG_CTES + "\nSELECT question_id, n, type FROM types"
QUESTION_CATALOG_SQL = "WITH " + CATALOG_CTES + "\nSELECT * FROM inferred"
OVERRIDE_CATALOG_SQL = "WITH " + CATALOG_CTES + "\nSELECT * FROM catalog"
CATALOG_TYPE_COUNTS_SQL = "WITH " + CATALOG_CTES + "\nSELECT type, count(*) AS n_questions FROM catalog GROUP BY type"
SELECT_QUESTIONS_SQL = (
    "WITH " + CATALOG_CTES
    + "\nSELECT question_id, position, name, type FROM catalog WHERE include AND type IN ('rating', 'numeric')"
)
