"""Parsing uploaded export files (CSV and XLSX) into response records.

An uploads table has one row per file: ``path``, ``modified_at``, ``length`` and the raw bytes in
``content`` (the schema of Spark's ``binaryFile`` source, so a folder of files can be read the same
way). A CSV file with quoted line breaks cannot be split, so each file is parsed whole by one task
with ``mapInPandas``; files are dealt to tasks by path. The parsed records, still text, return to
Spark, where ids and times are cast and bad records are set aside.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import zipfile
from itertools import chain
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig

N_QUESTIONS = 36
N_FIELDS = 3 + N_QUESTIONS
QUESTION_IDS = [f"q{i:02d}" for i in range(1, N_QUESTIONS + 1)]
RECORD_SCHEMA = "path string, modified_at timestamp, record int, fields array<string>, problem string"
RESPONSE_COLUMNS = ["path", "record", "response_id", "respondent_key", "submitted_at", *QUESTION_IDS]

# Workbook XML namespaces.
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def decode_export(data: bytes) -> tuple[str, bool]:
    """The text of a file, and whether its last character is cut off.

    UTF-8 without a leading BOM when the bytes are valid UTF-8 up to such a character, else
    CP1251; an error if they are neither.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        text = decoder.decode(data)
    except UnicodeDecodeError:
        return data.decode("cp1251"), False
    return text.removeprefix("\ufeff"), bool(decoder.getstate()[0])


def sniff_delimiter(text: str) -> str:
    """Whichever of comma, semicolon and tab occurs most often in the first line."""
    first = text.split("\n", 1)[0]
    counts = [(first.count(d), -i, d) for i, d in enumerate([",", ";", "\t"])]
    return max(counts)[2]


def csv_records(data: bytes, na_tokens) -> list:
    """[(record, fields, problem)] of one CSV file; record 0 is the header. NA tokens become None.

    The parser closes a quote that the file leaves open. One more line after the text shows
    whether it did: either the line is a record of its own, or the last record has swallowed it.
    """
    text, cut = decode_export(data)
    na = set(na_tokens)
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))  # a cell may be as long as its file
    reader = csv.reader(chain(io.StringIO(text, newline=""), ["end"]), delimiter=sniff_delimiter(text))
    out, lines, n_lines = [], 0, sum(1 for _ in io.StringIO(text, newline=""))
    for fields in reader:
        begins, lines = lines, reader.line_num
        if begins == n_lines or not fields or fields == [""]:
            continue
        problem = "quote left open" if lines > n_lines else None
        out.append((len(out), [None if out and f in na else f for f in fields], problem))
    if cut and out and out[-1][2] is None:
        out[-1] = (*out[-1][:2], "last character cut off")
    return out


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _cell_text(cell, shared: list) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def workbook_rows(data: bytes, sheet_name: str) -> list:
    """[(row_index, {column_index: text})] of the named sheet, or of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        names = set(book.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(f"{_REL}id")) for s in workbook.iter(f"{_MAIN}sheet")]
        if not sheets:
            raise ValueError("workbook has no sheet")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        chosen = next((rid for name, rid in sheets if name == sheet_name), sheets[0][1])
        target = targets[chosen].lstrip("/")
        target = target if target.startswith("xl/") else "xl/" + target
        sheet = ElementTree.fromstring(book.read(target))
    rows = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells = {}
        for position, cell in enumerate(row.iter(f"{_MAIN}c")):
            ref = cell.get("r")
            index = _column_index(ref) if ref else position
            text = _cell_text(cell, shared)
            if text is not None and text != "":
                cells[index] = text
        rows.append(cells)
    return rows


def xlsx_records(data: bytes, sheet_name: str, columns: int | None = N_FIELDS) -> list:
    """[(record, fields, problem)]: the header as record 0, then rows with any non-empty cell.

    ``columns`` is how many columns a row may have; without it, as many as the header.
    """
    out, record = [], 0
    for cells in workbook_rows(data, sheet_name):
        if not cells:
            continue
        width = max(cells) + 1
        columns = columns or width
        problem = "value beyond the last question column" if width > columns and record > 0 else None
        fields = [cells.get(i) for i in range(max(width, columns) if record > 0 else width)]
        out.append((record, fields, problem))
        record += 1
    return out


def _as_wide_as_header(records: list) -> list:
    """Mark the records of a CSV file whose field count differs from the header's."""
    width = len(records[0][1]) if records else 0
    note = "field count differs from the header's"
    return [(n, fields, problem or (note if len(fields) != width else None)) for n, fields, problem in records]


def parse_upload_files(uploads: DataFrame, config: SurveyConfig = DEFAULT_CONFIG, any_header: bool = False) -> DataFrame:
    """(path, record, fields, problem) for every record of every .csv and .xlsx upload.

    A file that cannot be read yields one row with record NULL and the problem; a file without a
    header record yields the same. Record 0 is the header. With ``any_header``, each file's own header
    says how many fields its records have.
    """
    na_tokens = tuple(config.na_tokens)
    sheet = config.responses_sheet

    def parse(batches):
        for pdf in batches:
            for path, modified, content in zip(pdf["path"], pdf["modified_at"], pdf["content"]):
                rows, data = [], bytes(content)
                try:
                    if path.lower().endswith(".csv"):
                        recs = csv_records(data, na_tokens)
                        recs = _as_wide_as_header(recs) if any_header else recs
                    else:
                        recs = xlsx_records(data, sheet, None if any_header else N_FIELDS)
                except Exception as exc:
                    recs = [(None, None, f"unreadable file: {type(exc).__name__}")]
                for record, fields, problem in recs or [(None, None, "no header")]:
                    rows.append((path, modified, record, fields, problem))
                yield pd.DataFrame(rows, columns=["path", "modified_at", "record", "fields", "problem"])

    files = uploads.where(F.lower("path").endswith(".csv") | F.lower("path").endswith(".xlsx"))
    return files.select("path", "modified_at", "content").repartition("path").mapInPandas(parse, RECORD_SCHEMA)


def _typed(records: DataFrame, csv: bool) -> DataFrame:
    """Cast fields of data records; flag wrong field counts and unparseable ids and times."""
    fields = F.col("fields")
    field = lambda i: F.get(fields, F.lit(i))
    ts_text = field(2)
    submitted = F.try_to_timestamp(F.concat(ts_text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    exact = F.regexp_like(ts_text, F.lit(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
    rid = F.when(F.regexp_like(field(0), F.lit(r"^\s*[+-]?\d+\s*$")), F.trim(field(0)).try_cast("bigint"))
    count_problem = F.when(F.size(fields) != N_FIELDS, F.lit("field count is not 39")) if csv else F.lit(None)
    problem = F.coalesce(
        F.col("problem"),
        count_problem,
        F.when(rid.isNull(), F.lit("unparseable response id")),
        F.when(submitted.isNull() | ~F.coalesce(exact, F.lit(False)), F.lit("unparseable submission time")),
    )
    return records.select(
        "path",
        "modified_at",
        F.col("record").cast("int").alias("record"),
        rid.alias("response_id"),
        field(1).alias("respondent_key"),
        F.when(exact, submitted).alias("submitted_at"),
        *[field(3 + i).alias(q) for i, q in enumerate(QUESTION_IDS)],
        problem.alias("problem"),
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Data records of parsed files with typed columns and a ``problem`` (NULL when good)."""
    data = records.where(F.col("record") >= 1)
    is_csv = F.lower("path").endswith(".csv")
    csv_part = _typed(data.where(is_csv), True)
    xlsx_part = _typed(data.where(~is_csv), False)
    return csv_part.unionByName(xlsx_part)


def good_records(records: DataFrame) -> DataFrame:
    """One row per good data record of parsed files."""
    return typed_records(records).where(F.col("problem").isNull()).select(*RESPONSE_COLUMNS)


def read_csv_responses(uploads: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per good data record of every uploaded CSV export."""
    return good_records(parse_upload_files(uploads.where(F.lower("path").endswith(".csv")), config))


def read_workbook_responses(uploads: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per good data row of every uploaded workbook export."""
    return good_records(parse_upload_files(uploads.where(F.lower("path").endswith(".xlsx")), config))


def bad_files(records: DataFrame) -> DataFrame:
    """(path, reason) of files that could not be read or have no header."""
    return records.where(F.col("record").isNull()).select("path", F.col("problem").alias("reason"))


def bad_records(records: DataFrame) -> DataFrame:
    """(path, record, reason) of data records that were set aside."""
    return typed_records(records).where(F.col("problem").isNotNull()).select(
        "path", "record", F.col("problem").alias("reason")
    )
