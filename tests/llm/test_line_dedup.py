import random

from pollframe.llm.line_dedup import repeated_lines, without_lines

dice = random.Random(8)
WORDS = ["".join(dice.choice("abdeiklmnorstuvé") for _ in range(dice.randint(3, 9))) for _ in range(2000)]


def shingle_set(line):
    line = line.lower()
    return {line[i : i + 8] for i in range(max(1, len(line) - 7))}


def expected(docs):
    """Removed lines from comparing all pairs of lines."""
    lines = [(i, k, shingle_set(x)) for i, t in docs for k, x in enumerate((t or "").split("\n")) if x.strip()]
    root = list(range(len(lines)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(lines)):
        for b in range(a):
            x, y = lines[a][2], lines[b][2]
            if len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    first = {}
    for k in sorted(range(len(lines)), key=lambda k: lines[k][:2]):
        first.setdefault(top(k), k)
    gone = {i: [] for i, _ in docs}
    for k, (i, n, _) in enumerate(lines):
        if first[top(k)] != k:
            gone[i].append(n)
    return {i: sorted(x) for i, x in gone.items()}


def test_equals_comparing_all_lines(spark):
    line = lambda n: " ".join(dice.choice(WORDS) for _ in range(n))
    known = [line(dice.choice([1, 3, 12, 40])) for _ in range(12)]
    docs = [(900, None), (901, ""), (902, "\n \n"), (903, "Ab\nab\nxy"), (904, "ü" * 20_000)]
    for k in range(60):
        rows = []
        for _ in range(dice.randint(1, 6)):
            text = dice.choice(known) if dice.random() < 0.5 else line(8)
            if len(text) > 120 and dice.random() < 0.5:
                at = dice.randrange(len(text))
                text = text[:at] + "#" + text[at + 1 :]
            rows.append(dice.choice([text, text.upper() if text.isascii() else text, text, ""]))
        docs.append((k, "\n".join(rows)))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, line int")
    found = repeated_lines(table)
    want = expected(docs)
    assert {r.doc_id: r.removed for r in found.collect()} == want
    left = {r.doc_id: r.text for r in without_lines(table, found).collect()}
    assert left == {i: t if not want[i] else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want[i]) for i, t in docs}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(2, "same line"), (2, "same line"), (None, "same line"), (3, "same line\nother")], "doc_id long, text string")
    assert {(r.doc_id, tuple(r.removed)) for r in repeated_lines(docs).collect()} == {(None, ()), (2, (0,)), (3, (0,))}
    assert repeated_lines(docs.limit(0)).count() == 0
