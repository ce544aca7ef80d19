"""Open-text analysis: word frequencies and keyword-coded themes.

Codebooks are analyst-typed ``theme: keyword, keyword`` lines. A parsed codebook is small metadata,
so it is collected and compiled into one column expression per theme: coding an answer is then a
projection (literal substring tests on the lower-cased text), with no join against the codebook.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.functions import clean_text, is_junk, split_options, word_tokens
from pollframe.functions.text import unicode_trim
from pollframe.operators.answers import substantive_answers
from pollframe.operators.crosstabs import zero_filled
from pollframe.operators.ranking import running_weights


def codebook_themes(lines: DataFrame, codebook: str = "improve") -> DataFrame:
    """theme, theme_order, keyword, keyword_order from the codebook's valid lines.

    A line is ``theme: kw, kw`` split at its first colon; keywords are trimmed and lower-cased and
    empty ones dropped; lines without a colon, theme or keyword are skipped. When a theme repeats,
    its last valid line supplies the keywords and its first valid line its place.
    """
    own = lines.where(F.col("codebook") == codebook).dropDuplicates(["codebook", "line_no"])
    line = F.col("line")
    colon = F.instr(line, ":")
    parsed = own.where(colon > 0).select(
        "line_no",
        unicode_trim(F.substring_index(line, ":", 1)).alias("theme"),
        F.filter(
            F.transform(F.split(F.expr("substr(line, instr(line, ':') + 1)"), ","), lambda k: F.lower(unicode_trim(k))),
            lambda k: k != "",
        ).alias("keywords"),
    )
    valid = parsed.where((F.col("theme") != "") & (F.size("keywords") > 0))
    themes = valid.groupBy("theme").agg(
        F.min("line_no").alias("_first"), F.max_by("keywords", "line_no").alias("keywords")
    )
    ordered = themes.withColumn("theme_order", F.row_number().over(Window.orderBy("_first")).cast("int"))
    return ordered.select("theme", "theme_order", F.posexplode("keywords").alias("_pos", "keyword")).select(
        "theme", "theme_order", "keyword", (F.col("_pos") + 1).cast("int").alias("keyword_order")
    )


@dataclass(frozen=True)
class Codebook:
    """A parsed codebook, in theme order: ((theme, (keyword, ...)), ...)."""

    themes: tuple

    @classmethod
    def from_lines(cls, lines: DataFrame, codebook: str = "improve") -> "Codebook":
        rows = codebook_themes(lines, codebook).orderBy("theme_order", "keyword_order").collect()
        themes: dict[str, list[str]] = {}
        for r in rows:
            themes.setdefault(r["theme"], []).append(r["keyword"])
        return cls(tuple((t, tuple(k)) for t, k in themes.items()))

    def themes_of(self, text: F.Column, fallback: str) -> F.Column:
        """Array of the themes whose keywords occur in ``text``, or [fallback] when none does."""
        lower = F.lower(text)
        matches = []
        for theme, keywords in self.themes:
            hit = F.lit(False)
            for k in keywords:
                hit = hit | lower.contains(k)
            matches.append(F.when(hit, F.lit(theme)))
        found = F.array_compact(F.array(*matches)) if matches else F.array().cast("array<string>")
        return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(fallback)))


def first_text_question(catalog) -> str | None:
    texts = catalog.text_questions()
    return texts[0] if texts else None


def _texts(current, catalog, config, question):
    return substantive_answers(current, catalog, config, [question] if question else [])


def word_count_rows(texts: DataFrame, keys: list[str], config: SurveyConfig, min_len=None, extra_stop=()):
    """(keys..., word, n): occurrences of every counted token."""
    min_len = config.word_min_length if min_len is None else min_len
    stop = sorted(set(config.stop_words) | set(extra_stop))
    tokens = texts.select(*keys, F.explode(word_tokens(F.col("text"))).alias("word"))
    counted = tokens.where((F.length("word") >= min_len) & ~F.col("word").isin(stop))
    return counted.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(current, catalog, config: SurveyConfig = DEFAULT_CONFIG, question=None, min_len=None, extra_stop=()):
    """The most frequent words of one open question's meaningful answers, without stop words."""
    question = question or first_text_question(catalog)
    counts = word_count_rows(_texts(current, catalog, config, question), [], config, min_len, extra_stop)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(config.top_words)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int")
    return top.select("word", F.col("n").cast("long").alias("n"), rank.alias("rank"))


def word_counts_by_question(current, catalog, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The top words of every included open question at once."""
    texts = substantive_answers(current, catalog, config)
    counts = word_count_rows(texts, ["question_id"], config)
    rank = F.row_number().over(
        Window.partitionBy("question_id").orderBy(F.col("n").desc(), F.col("word").asc())
    )
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= config.top_words)
        .select("question_id", "word", F.col("n").cast("long").alias("n"), "rank")
    )


def code_answers(current, catalog, lines: DataFrame, config: SurveyConfig = DEFAULT_CONFIG, question=None, codebook=None):
    """One row per meaningful answer and matched theme, or the fallback theme."""
    question = question or first_text_question(catalog)
    book = Codebook.from_lines(lines, codebook or config.default_codebook)
    texts = _texts(current, catalog, config, question)
    return texts.select(
        "response_id", F.explode(book.themes_of(F.col("text"), config.no_theme_name)).alias("theme"), "text"
    )


def coded_answer_examples(coded: DataFrame, ordinals: DataFrame) -> DataFrame:
    """The coded answers of each theme, numbered 1, 2, 3, … in respondent order.

    ``ordinals`` has each respondent's place. A theme's answers are numbered in ranges of places, as
    nearly all answers may have the same theme.
    """
    placed = coded.join(ordinals, "response_id").withColumn("_one", F.lit(1))
    numbered = running_weights(placed, ["theme"], "ordinal", "_one")
    return numbered.select("theme", F.col("_through").alias("answer_no"), "response_id", "text").orderBy("theme", "answer_no")


def theme_counts_of(coded: DataFrame) -> DataFrame:
    return coded.groupBy("theme").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "theme")


def theme_counts(current, catalog, lines, config: SurveyConfig = DEFAULT_CONFIG, question=None, codebook=None):
    """Coded answers per theme, most frequent first."""
    return theme_counts_of(code_answers(current, catalog, lines, config, question, codebook))


def theme_by_segment(
    current, catalog, lines, config: SurveyConfig = DEFAULT_CONFIG, question=None, codebook=None, segment_question="q01"
):
    """Zero-filled counts of themes by the values of a segment question.

    A respondent's open answer and segment cell sit on the same wide row, so themes and segment
    values are paired within the row; no join on respondents is needed.
    """
    question = question or first_text_question(catalog)
    book = Codebook.from_lines(lines, codebook or config.default_codebook)
    spark = current.sparkSession
    if question is None:
        return spark.createDataFrame([], "theme string, segment string, n bigint")
    text = clean_text(F.col(question))
    rows = current.where(F.col(question).isNotNull()).select(
        text.alias("text"), F.col(segment_question).alias("_seg")
    ).where(~is_junk(F.col("text"), config.junk_answers, config.junk_max_symbol_length))
    seg_clean = clean_text(F.col("_seg"))
    if catalog.type_of(segment_question) == "multiple_choice":
        seg_values = split_options(seg_clean)
    else:
        seg_values = F.when(seg_clean.isNotNull(), F.array(seg_clean)).otherwise(F.array().cast("array<string>"))
    pairs = (
        rows.select(F.explode(book.themes_of(F.col("text"), config.no_theme_name)).alias("row_value"), seg_values.alias("_sv"))
        .select("row_value", F.explode("_sv").alias("col_value"))
        .groupBy("row_value", "col_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = zero_filled(pairs, [], "row_value", "col_value")
    return cells.select(F.col("row_value").alias("theme"), F.col("col_value").alias("segment"), "n")


def theme_counts_by_question(current, catalog, lines, config: SurveyConfig = DEFAULT_CONFIG, codebooks=None):
    """Theme counts of every included open question, each coded with its own codebook."""
    codebooks = codebooks if codebooks is not None else {"q22": "screens"}
    questions = catalog.text_questions()
    spark = current.sparkSession
    if not questions:
        return spark.createDataFrame([], "question_id string, codebook string, theme string, n bigint")
    names = {q: codebooks.get(q, config.default_codebook) for q in questions}
    books = {name: Codebook.from_lines(lines, name) for name in set(names.values())}
    texts = substantive_answers(current, catalog, config, questions)
    themes = None
    for q in questions:
        expr = books[names[q]].themes_of(F.col("text"), config.no_theme_name)
        themes = F.when(F.col("question_id") == q, expr) if themes is None else themes.when(F.col("question_id") == q, expr)
    book_name = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    coded = texts.select("question_id", F.explode(themes).alias("theme"))
    return coded.groupBy("question_id", "theme").agg(F.count(F.lit(1)).alias("n")).select(
        "question_id", book_name[F.col("question_id")].alias("codebook"), "theme", "n"
    )


def open_text_coding(
    current, catalog, lines, out_dir: str, config: SurveyConfig = DEFAULT_CONFIG, question=None, codebook=None,
    segment_question="q01",
):
    """Analyse one open question end to end and write every intermediate table.

    Writes substantive answers, word counts, coded answers, theme counts and themes by segment
    under ``out_dir``; returns the coded answers as written.
    """
    from pollframe.plans.storage import write_table

    question = question or first_text_question(catalog)
    write_table(_texts(current, catalog, config, question), f"{out_dir}/substantive_answers")
    write_table(word_counts(current, catalog, config, question), f"{out_dir}/word_counts", partitions=1)
    coded = write_table(code_answers(current, catalog, lines, config, question, codebook), f"{out_dir}/coded_answers")
    write_table(theme_counts_of(coded), f"{out_dir}/theme_counts", partitions=1)
    write_table(
        theme_by_segment(current, catalog, lines, config, question, codebook, segment_question),
        f"{out_dir}/themes_by_segment",
        partitions=1,
    )
    return coded


def _opentext_sql():
    from pollframe.config import DEFAULT_STOP_WORDS
    from pollframe.functions.sqltext import WS, sql_clean, sql_junk
    from pollframe.operators.catalog import CATALOG_CTES

    stop = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)

    def strip(x):
        return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"

    themes = f"""own AS (SELECT DISTINCT ON (line_no) * FROM codebook_lines WHERE codebook = 'improve'),
parsed AS (
  SELECT line_no, {strip("split_part(line, ':', 1)")} AS theme,
         list_filter(list_transform(string_split(substr(line, instr(line, ':') + 1), ','),
                                    lambda k: lower({strip('k')})), lambda k: k <> '') AS kw
  FROM own WHERE contains(line, ':')),
valid AS (SELECT * FROM parsed WHERE theme <> '' AND len(kw) > 0),
themes AS (
  SELECT theme, CAST(row_number() OVER (ORDER BY min(line_no)) AS INTEGER) AS theme_order,
         arg_max(kw, line_no) AS kw
  FROM valid GROUP BY theme),
keywords AS (
  SELECT theme, theme_order, unnest(kw) AS keyword, CAST(generate_subscripts(kw, 1) AS INTEGER) AS keyword_order
  FROM themes)"""
    question = "(SELECT question_id FROM catalog WHERE include AND type IN ('open_text', 'other_text') ORDER BY position LIMIT 1)"
    texts = f"""texts AS (
  SELECT response_id, {sql_clean('raw')} AS text FROM cells
  WHERE question_id = {question} AND NOT {sql_junk(sql_clean('raw'))}),
hits AS (
  SELECT DISTINCT t.response_id, k.theme, t.text FROM texts t JOIN keywords k ON contains(lower(t.text), k.keyword)),
coded AS (
  SELECT * FROM hits
  UNION ALL
  SELECT response_id, 'Без темы' AS theme, text FROM texts WHERE response_id NOT IN (SELECT response_id FROM hits))"""
    words = f"""tokens AS (
  SELECT unnest(regexp_extract_all(lower(text), '[A-Za-zА-Яа-яЁё0-9_\\-]+')) AS word FROM texts),
counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens WHERE length(word) >= 4 AND word NOT IN ({stop}) GROUP BY ALL)"""
    w = "WITH " + CATALOG_CTES + ",\n" + themes + ",\n" + texts
    seg = f"""seg AS (SELECT response_id, {sql_clean('q01')} AS segment FROM cur WHERE {sql_clean('q01')} IS NOT NULL),
pairs AS (SELECT theme, segment, count(*) AS n FROM coded JOIN seg USING (response_id) GROUP BY ALL)
SELECT t.theme, s.segment, CAST(coalesce(p.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT theme FROM pairs) t CROSS JOIN (SELECT DISTINCT segment FROM pairs) s
LEFT JOIN pairs p ON p.theme = t.theme AND p.segment = s.segment"""
    return {
        "themes": "WITH " + themes + "\nSELECT theme, theme_order, keyword, keyword_order FROM keywords",
        "words": w + ",\n" + words + "\nSELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts ORDER BY n DESC, word LIMIT 100",
        "all_words": w + ",\n" + words + "\nSELECT word, n FROM counts",
        "coded": w + "\nSELECT response_id, theme, text FROM coded",
        "theme_counts": w + "\nSELECT theme, CAST(count(*) AS BIGINT) AS n FROM coded GROUP BY theme",
        "by_segment": w + ",\n" + seg,
    }


# Reference SQL (DuckDB) of the open-text jobs with the default question and codebook.
_SQL = _opentext_sql()
CODEBOOK_THEMES_SQL = _SQL["themes"]
WORD_COUNTS_SQL = _SQL["words"]
ALL_WORD_COUNTS_SQL = _SQL["all_words"]
CODE_ANSWERS_SQL = _SQL["coded"]
THEME_COUNTS_SQL = _SQL["theme_counts"]
THEME_BY_SEGMENT_SQL = _SQL["by_segment"]


def _by_question_sql():
    from pollframe.config import DEFAULT_STOP_WORDS
    from pollframe.functions.sqltext import WS, sql_clean, sql_junk
    from pollframe.operators.catalog import CATALOG_CTES

    stop = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)

    def strip(x):
        return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"

    texts = f"""texts AS (
  SELECT response_id, question_id, {sql_clean('raw')} AS text FROM cells JOIN catalog USING (question_id)
  WHERE include AND type IN ('open_text', 'other_text') AND NOT {sql_junk(sql_clean('raw'))})"""
    words = "WITH " + CATALOG_CTES + ",\n" + texts + f""",
tokens AS (SELECT question_id, unnest(regexp_extract_all(lower(text), '[A-Za-zА-Яа-яЁё0-9_\\-]+')) AS word FROM texts),
counts AS (
  SELECT question_id, word, CAST(count(*) AS BIGINT) AS n FROM tokens
  WHERE length(word) >= 4 AND word NOT IN ({stop}) GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts)
SELECT question_id, word, n, rank FROM ranked WHERE rank <= 100"""
    themes = "WITH " + CATALOG_CTES + ",\n" + texts + f""",
own AS (SELECT DISTINCT ON (codebook, line_no) * FROM codebook_lines),
parsed AS (
  SELECT codebook, line_no, {strip("split_part(line, ':', 1)")} AS theme,
         list_filter(list_transform(string_split(substr(line, instr(line, ':') + 1), ','),
                                    lambda k: lower({strip('k')})), lambda k: k <> '') AS kw
  FROM own WHERE contains(line, ':')),
themes AS (
  SELECT codebook, theme, arg_max(kw, line_no) AS kw FROM parsed WHERE theme <> '' AND len(kw) > 0 GROUP BY ALL),
keywords AS (SELECT codebook, theme, unnest(kw) AS keyword FROM themes),
books AS (SELECT question_id, CASE WHEN question_id = 'q22' THEN 'screens' ELSE 'improve' END AS codebook FROM catalog),
hits AS (
  SELECT DISTINCT t.response_id, t.question_id, k.theme
  FROM texts t JOIN books b USING (question_id) JOIN keywords k ON k.codebook = b.codebook AND contains(lower(t.text), k.keyword)),
coded AS (
  SELECT response_id, question_id, theme FROM hits
  UNION ALL
  SELECT response_id, question_id, 'Без темы' FROM texts t
  WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.response_id = t.response_id AND h.question_id = t.question_id))
SELECT question_id, b.codebook, theme, CAST(count(*) AS BIGINT) AS n FROM coded JOIN books b USING (question_id) GROUP BY ALL"""
    return words, themes


# Reference SQL (DuckDB) of word and theme counts of every open question.
WORD_COUNTS_BY_QUESTION_SQL, THEME_COUNTS_BY_QUESTION_SQL = _by_question_sql()
