from pollframe.operators import opentext as T


def lines(spark, rows, codebook="book"):
    return spark.createDataFrame([(codebook, i + 1, l) for i, l in enumerate(rows)], "codebook string, line_no int, line string")


# A made-up codebook for the comments of the six respondents.
CODEBOOK = [
    "обучение: справк, учебник",
    "сбои: ошибк, падает",
    "обмен данными: импорт, выгрузк",
    "скорость: медленно, тормоз",
]


def test_codebook_rules(spark):
    got = T.codebook_themes(lines(spark, ["a: x", "a: y", "a:", "b", "", ": k", " C : K1 ,, k2 ", "a: z"]), "book").collect()
    assert [(r["theme"], r["theme_order"], r["keyword"], r["keyword_order"]) for r in got] == [
        ("a", 1, "z", 1), ("C", 2, "k1", 1), ("C", 2, "k2", 2),
    ]


def test_word_counts(spark, six):
    current, catalog = six
    rows = {r["word"]: r["n"] for r in T.word_counts(current, catalog, question="comment").collect()}
    assert rows == {"нужна": 2, "справка": 2, "пример": 2, "ошибка": 1, "импорт": 1, "хорошо": 1}


def test_coding_and_theme_counts(spark, six):
    current, catalog = six
    book = lines(spark, CODEBOOK, "improve")
    counts = {r["theme"]: r["n"] for r in T.theme_counts(current, catalog, book, question="comment").collect()}
    assert counts == {"обучение": 2, "сбои": 1, "обмен данными": 1, "Без темы": 1}
    by_seg = {(r["theme"], r["segment"]): r["n"] for r in T.theme_by_segment(current, catalog, book, question="comment", segment_question="seg").collect()}
    assert by_seg[("обучение", "A")] == 2 and by_seg[("обучение", "B")] == 0
    for theme in ("сбои", "обмен данными", "Без темы"):
        assert by_seg[(theme, "A")] == 0 and by_seg[(theme, "B")] == 1


def test_no_valid_theme_gives_fallback(spark, six):
    current, catalog = six
    coded = T.code_answers(current, catalog, lines(spark, ["нет двоеточия"], "improve"), question="comment").collect()
    assert {r["theme"] for r in coded} == {"Без темы"} and len(coded) == 4
