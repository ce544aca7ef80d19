import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pollframe.operators.catalog import Catalog


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pollframe-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pollframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pollframe-case-")


def respondents(spark, columns: list[str], rows: list[tuple], key=None):
    """A current-responses table over the given question columns; rows are in respondent order."""
    base = dt.datetime(2026, 2, 2, 6, 0, 0)
    data = []
    for i, values in enumerate(rows):
        ts = base + dt.timedelta(minutes=i)
        data.append((1000 + i, key, "web-link", ts, ts, *values))
    schema = (
        "response_id long, respondent_key string, collector string, submitted_at timestamp, "
        "received_at timestamp, " + ", ".join(f"{c} string" for c in columns)
    )
    return spark.createDataFrame(data, schema)


def make_catalog(types: dict, segments=(), outcomes=()) -> Catalog:
    entries = []
    for position, (qid, type_) in enumerate(types.items(), start=1):
        entries.append(
            {
                "question_id": qid, "position": position, "number": f"{position}.1", "name": qid,
                "original": qid, "text": qid, "type": type_, "block": "Профиль" if qid in segments else "Блок",
                "is_segment": qid in segments, "is_outcome": qid in outcomes, "include": type_ != "ignore",
            }
        )
    return Catalog(tuple(entries))


# The six-respondent fixture: segment, multi-select tools, a rating and a comment.
SIX_COLUMNS = ["seg", "tools", "score", "comment"]
SIX_ROWS = [
    ("A", "x; y", "5", "Нужна справка и пример"),
    ("A", "x;x", "4", "нет"),
    ("B", "y", "2,0", "Ошибка: импорт CSV"),
    ("<b>B</b>", ";", "1", "всё хорошо"),
    (None, None, "skip", None),
    ("A", "x; y", "5", "Нужна справка и пример"),
]
SIX_TYPES = {"seg": "single_choice", "tools": "multiple_choice", "score": "rating", "comment": "open_text"}


@pytest.fixture()
def six(spark):
    return respondents(spark, SIX_COLUMNS, SIX_ROWS), make_catalog(SIX_TYPES, segments=("seg",))
