import random

from pollframe.plans.folders import files_topline, folder_topline
from pollframe.plans.jobs import survey_export_ingest
from pollframe.plans.storage import latest_version, output_path
from tests.test_sources import HEADER, csv_bytes, record, uploads, xlsx_bytes

dice = random.Random(6)
SHORT = ["Код", "1.1 Роль (1 – да, 5 – нет)", "2.1 Оценка", "2.1 Оценка", "Что улучшить?"]


def short_survey():
    """Made-up answers to five questions: a code, a role, two ratings and a comment."""
    rows = [SHORT]
    for k in range(40):
        comment = f"хочу больше примеров и справки, пункт {k}" if k % 4 else "нет"
        rows.append([f"code {k}", "врач" if k % 3 else "Врач &amp; мама", str(k % 5 + 1), "NA" if k % 2 else "4", comment])
    return rows


def long_survey():
    rows = [[f"{q % 9 + 1}.{q} Вопрос" for q in range(60)]]
    return rows + [[str(dice.randrange(q + 2) * 7) for q in range(60)] for _ in range(30)]


def lines(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def test_files_with_any_questions(spark):
    short, long = ("a/short.csv", csv_bytes(short_survey(), sep=";")), ("b/long.xlsx", xlsx_bytes([("Лист", long_survey())]))
    rows = files_topline(uploads(spark, [short, long]))
    names = rows.columns
    both = lines(rows)
    assert both == lines(files_topline(uploads(spark, [short]))) + lines(files_topline(uploads(spark, [long])))
    assert [r[1] for r in both if r[0] == long[0]] == list(range(1, 61))
    found = [dict(zip(names, r)) for r in both if r[0] == short[0]]
    assert [(r["position"], r["question"], r["type"]) for r in found] == [
        (1, "Код", "open_text"), (2, "1.1 Роль", "single_choice"), (3, "2.1 Оценка", "rating"), (4, "2.1 Оценка [2]", "rating"), (5, "Что улучшить?", "open_text")
    ]
    role, rating, half, comment = found[1:]
    assert (role["block"], role["n_options"], role["top_option"], role["top_pct"]) == ("Профиль", 2, "врач", 65.0)
    assert (rating["n"], rating["mean"], rating["median"], rating["top2_pct"]) == (40, 3.0, 3.0, 40.0)
    assert (half["valid"], half["missing"], half["sd"]) == (20, 20, 0.0)
    assert (comment["valid"], comment["n_text_answers"]) == (40, 30)


def test_folder_with_bad_files(spark, tmp_path):
    # Made-up exports, two of them deliberately broken.
    rows = short_survey()
    ragged = csv_bytes([*rows[:5], rows[5] + ["extra"], rows[6][:3], *rows[7:]])
    wide = [*rows[:3], rows[3] + ["", "", "beyond"], *rows[4:]]
    files = {"x/one.csv": ragged, "x/two.csv": b"", "three.xlsx": b"no workbook", "deep/er/four.xlsx": xlsx_bytes([("Ответы", wide)]), "readme.txt": b"a,b\n1,2"}
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    found = folder_topline(spark, str(tmp_path)).collect()
    assert {(r.path, r.valid + r.missing) for r in found} == {("x/one.csv", 38), ("deep/er/four.xlsx", 39)}
    written = lambda name: spark.read.parquet(latest_version(spark, output_path(spark, "files_topline", name))).collect()
    assert {r.path for r in written("quarantined_files")} == {"x/two.csv", "three.xlsx"}
    assert {(r.path, r.record) for r in written("quarantined_records")} == {("x/one.csv", 5), ("x/one.csv", 6), ("deep/er/four.xlsx", 3)}


def test_a_corrected_header_lets_files_in(spark, tmp_path):
    uploads(spark, [("uploads/a.csv", csv_bytes([HEADER, record(1, ["x"])]))]).write.parquet(str(tmp_path / "uploads.parquet"))
    headers = [(k, f"q{k:02d}", h) for k, h in enumerate(HEADER[3:], start=1)]
    for wrong, n_rows in ((True, 0), (False, 1)):
        rows = [(1, "q01", "Другой вопрос")] + headers[1:] if wrong else headers
        spark.createDataFrame(rows, "position int, column_name string, header string").write.mode("overwrite").parquet(str(tmp_path / "question_headers.parquet"))
        assert survey_export_ingest(spark, str(tmp_path)).count() == n_rows
