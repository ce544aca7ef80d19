"""Toplines of export files from any questionnaires, each file a survey of its own.

A question is a file's path and a column of it. All files are typed and summarised together: their
questions are rows of tables that are joined and grouped, so neither the number of files nor that of
their questions is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.operators.catalog import answer_profile, assign_types, normalize_headers, question_blocks
from pollframe.operators.summaries import TOPLINE_COLUMNS, topline_of_counts
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.exports import bad_files, parse_upload_files


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files under a folder as uploads, with paths relative to it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    start = len(fs.makeQualified(path).toString()) + 1
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select(F.substring("path", start + 1, 1 << 30).alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content")
    # Spark's reader leaves out files without content.
    found, empty = fs.listFiles(path, True), []
    while found.hasNext():
        status = found.next()
        if status.getLen() == 0 and status.getPath().getName()[0] not in "._":
            empty.append((status.getPath().toString()[start:], status.getModificationTime() / 1000, 0, bytearray()))
    blank = spark.createDataFrame(empty, "path string, modified_at double, length long, content binary")
    return files.unionByName(blank.withColumn("modified_at", F.col("modified_at").cast("timestamp")))


def files_topline(files: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per file and question with usable answers, with statistics chosen by the question's type.

    The first record of a file names its questions, and each later one is a respondent. What can't be
    read is written to ``quarantined_files`` and ``quarantined_records`` and takes no part. A file's
    rows don't depend on the other files.
    """
    spark = files.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "files_topline", name))
    records = keep(parse_upload_files(files, config, any_header=True), "records")
    spoiled = F.col("problem").isNotNull()
    keep(bad_files(records), "quarantined_files")
    keep(records.where(spoiled & (F.col("record") > 0)).select("path", "record", F.col("problem").alias("reason")), "quarantined_records")
    cells = records.where(~spoiled | (F.col("record") == 0)).select("path", "record", F.posexplode("fields").alias("column", "raw"))
    question = F.struct("path", (F.col("column") + 1).alias("position"))
    headers = cells.where("record = 0").select(question.alias("column_name"), (F.col("column") + 1).alias("position"), F.col("raw").alias("header"))
    counts = keep(cells.where("record > 0").groupBy(question.alias("question_id"), "raw").agg(F.count("*").alias("w")), "answer_counts")
    names = keep(normalize_headers(headers, config, within=("question_id.path",)), "names")
    types = assign_types(names, answer_profile(counts.where("raw is not null")), config).where("type <> 'ignore'")
    questions = names.join(question_blocks(names, config), "question_id").join(types, "question_id")
    questions = keep(questions.select("question_id", "number", "block", F.col("name").alias("question"), "type"), "questions")
    return topline_of_counts(questions, counts, config).select("question_id.path", "question_id.position", *[c for c, _ in TOPLINE_COLUMNS[1:]])


def folder_topline(spark: SparkSession, folder: str) -> DataFrame:
    """The topline of every ``.csv`` and ``.xlsx`` export under a folder."""
    return files_topline(read_files(spark, folder))
