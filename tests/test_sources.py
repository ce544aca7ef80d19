import io
import zipfile

import pytest
from pyspark.sql import functions as F

from pollframe.sources import exports
from pollframe.sources.ingest import ingest_records
from pollframe.streaming.uploads import ingest_upload_stream, read_ingested

HEADER = ["ID ответа", "Ключ респондента", "Дата отправки"] + [f"{i}.1 Вопрос" for i in range(1, 37)]


def record(rid, answers):
    cells = list(answers) + [""] * (36 - len(answers))
    return [str(rid), "k-1", "2026-02-03 10:11:12"] + cells


def csv_bytes(rows, sep=",", encoding="utf-8", bom=False):
    def cell(v):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in [sep, '"', "\n"]) else v

    text = "\r\n".join(sep.join(cell(v) for v in row) for row in rows) + "\r\n"
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


def uploads(spark, files):
    rows = [(path, None, len(data), bytearray(data)) for path, data in files]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")
    return df.withColumn("modified_at", F.current_timestamp())


def test_csv_delimiters_encodings_and_quoting(spark):
    rows = [HEADER, record(1, ["a; b", 'say "hi"', "line1\nline2", "NA", "null"]), [], record(2, ["x"])]
    files = [
        ("uploads/comma.csv", csv_bytes(rows)),
        ("uploads/tab.csv", csv_bytes(rows, sep="\t", bom=True)),
        ("uploads/cp.csv", csv_bytes(rows, sep=";", encoding="cp1251")),
    ]
    got = exports.read_csv_responses(uploads(spark, files)).collect()
    by = {(r["path"], r["record"]): r for r in got}
    assert len(got) == 6
    for path, _ in files:
        r = by[(path, 1)]
        assert (r["q01"], r["q02"], r["q03"], r["q04"], r["q05"], r["q06"]) == ("a; b", 'say "hi"', "line1\nline2", None, None, None)
        assert r["response_id"] == 1 and str(r["submitted_at"]) == "2026-02-03 10:11:12"
        assert by[(path, 2)]["q01"] == "x"


def test_bad_records_are_quarantined(spark):
    # Made-up export for the test: a bad id, a ragged line, and the last record cut off on purpose.
    rows = [HEADER, record(1, ["a"]), record("abc", ["b"]), record(3, ["c"]) + ["extra"], record(4, ["d"])]
    data = csv_bytes(rows)[:-30]
    parsed = exports.parse_upload_files(uploads(spark, [("uploads/bad.csv", data)]))
    good = exports.typed_records(parsed).where("problem IS NULL").select("record").collect()
    bad = {r["record"]: r["reason"] for r in exports.bad_records(parsed).collect()}
    assert [r["record"] for r in good] == [1]
    assert bad[2] == "unparseable response id" and bad[3] == "field count is not 39" and 4 in bad


def xlsx_bytes(sheets):
    """A minimal workbook with inline-string cells; ``sheets`` is [(name, rows)]."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, (_, rows) in enumerate(sheets):
            body = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, value in enumerate(row):
                    if value in (None, ""):
                        continue
                    col = ""
                    n = c + 1
                    while n:
                        n, rem = divmod(n - 1, 26)
                        col = chr(65 + rem) + col
                    cells.append(f'<c r="{col}{r}" t="inlineStr"><is><t>{value}</t></is></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_sheet_choice(spark):
    data_rows = [HEADER, record(7, ["да"]), [""] * 39, record(8, ["нет"])]
    second = xlsx_bytes([("Инструкция", [["читать"]]), ("Ответы", data_rows)])
    first = xlsx_bytes([("Лист1", data_rows)])
    # c.xlsx is made-up broken content for the test, not a workbook.
    files = [("uploads/a.xlsx", second), ("uploads/b.xlsx", first), ("uploads/c.xlsx", b"not a zip")]
    up = uploads(spark, files)
    got = {(r["path"], r["record"]): r for r in exports.read_workbook_responses(up).collect()}
    assert got[("uploads/a.xlsx", 1)]["q01"] == "да" and got[("uploads/a.xlsx", 2)]["response_id"] == 8
    assert got[("uploads/b.xlsx", 1)]["q01"] == "да" and got[("uploads/b.xlsx", 1)]["q02"] is None
    parsed = exports.parse_upload_files(up)
    rows, bad_files, _, manifest = ingest_records(parsed, HEADER)
    assert {r["path"] for r in bad_files.collect()} == {"uploads/c.xlsx"}
    assert rows.count() == 4
    statuses = {r["path"]: r["status"] for r in manifest.collect()}
    assert statuses["uploads/c.xlsx"] == "quarantined" and statuses["uploads/a.xlsx"] == "ingested"


def test_header_only_and_mismatched_header(spark):
    files = [("uploads/h.csv", csv_bytes([HEADER])), ("uploads/m.csv", csv_bytes([HEADER[:-1] + ["other"], record(1, [])]))]
    parsed = exports.parse_upload_files(uploads(spark, files))
    rows, bad_files, _, _ = ingest_records(parsed, HEADER)
    assert rows.count() == 0
    assert {r["path"]: r["reason"] for r in bad_files.collect()} == {"uploads/m.csv": "header does not match"}


def test_records_stay_in_place_while_files_are_checked(spark, scratch_dir):
    """Joining a file's verdict to its records neither shuffles nor sorts them, whatever their size."""
    exports.parse_upload_files(uploads(spark, [("uploads/a.csv", csv_bytes([HEADER, record(1, ["a"])]))])).write.parquet(f"{scratch_dir}/records")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for large tables
    try:
        rows, _, bad_rows, _ = ingest_records(spark.read.parquet(f"{scratch_dir}/records"), HEADER)
        for df in (rows, bad_rows):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
        assert rows.count() == 1
    finally:
        spark.conf.set(setting, before)


def test_a_cell_may_be_longer_than_the_parser_default():
    cell = "д" * 200_000
    assert exports.csv_records(f'a,b\n1,"{cell}"\n2,x\n'.encode(), [])[1:] == [(1, ["1", cell], None), (2, ["2", "x"], None)]


def test_a_file_in_neither_encoding_is_refused():
    """Made-up bytes that are neither UTF-8 nor CP1251."""
    with pytest.raises(UnicodeDecodeError):
        exports.decode_export(b"a,b\n\xd0\x98\xff\n")


def test_what_the_end_of_a_file_cuts_off_spoils_one_record(spark):
    """Made-up files that end within a quote or within a character."""
    whole = csv_bytes([HEADER, record(1, ["a"]), record(2, ["b"])]).rstrip()
    files = [
        ("uploads/quote.csv", whole + b'"last'),
        ("uploads/lone.csv", whole + b'\r\n"'),
        ("uploads/character.csv", whole + "д".encode()[:1]),
        ("uploads/short.csv", csv_bytes([HEADER, ["3"]])),
    ]
    parsed = exports.parse_upload_files(uploads(spark, files))
    good = {(r["path"], r["record"]) for r in exports.typed_records(parsed).where("problem IS NULL").collect()}
    bad = {(r["path"], r["record"]): r["reason"] for r in exports.bad_records(parsed).collect()}
    assert good == {("uploads/quote.csv", 1), ("uploads/lone.csv", 1), ("uploads/lone.csv", 2), ("uploads/character.csv", 1)}
    assert bad == {
        ("uploads/quote.csv", 2): "quote left open", ("uploads/lone.csv", 3): "quote left open",
        ("uploads/character.csv", 2): "last character cut off", ("uploads/short.csv", 1): "field count is not 39",
    }


def test_uploads_added_to_a_rewritten_table_are_ingested(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    source, root = f"{scratch_dir}/uploads.parquet", f"{scratch_dir}/state"
    headers = spark.createDataFrame([(i, h) for i, h in enumerate(HEADER[3:], 1)], "position int, header string")
    moment = pa.scalar(1_770_000_000_000_000, pa.timestamp("us", "UTC")).as_py()

    def ingest(*names):
        files = [{"path": n, "modified_at": moment, "length": 1, "content": csv_bytes([HEADER, record(k, ["a"])])} for k, n in enumerate(names)]
        pq.write_table(pa.Table.from_pylist(files), source)
        return sorted(r["path"] for r in read_ingested(spark, ingest_upload_stream(spark, source, headers, root)).collect())

    assert ingest("u/a.csv") == ["u/a.csv"]
    assert ingest("u/a.csv", "u/b.csv") == ["u/a.csv", "u/b.csv"]
    assert ingest("u/a.csv", "u/b.csv") == ["u/a.csv", "u/b.csv"]
