import random

from pollframe.operators.similar import components, near_duplicate_groups
from tests.conftest import respondents

dice = random.Random(5)
COLUMNS = [f"q{k:02d}" for k in range(1, 37)]


def compare_all(rows, limit):
    """Groups, sizes and differences from comparing every two respondents; rows are in respondent order."""
    clean = [[v and v.strip().replace("<b>", "").replace("</b>", "") or None for v in r] for r in rows]
    dense = [k for k, r in enumerate(rows) if sum(v is None for v in r) <= 18]
    differ = lambda a, b: sum(x != y for x, y in zip(clean[a], clean[b]))
    group = {k: k for k in dense}
    changed = True
    while changed:
        changed = False
        for a in dense:
            for b in dense:
                if group[b] < group[a] and differ(a, b) <= limit:
                    group[a], changed = group[b], True
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {(1000 + k, 1000 + g, sizes[g], differ(k, g)) for k, g in group.items() if sizes[g] > 1}


def answer():
    return dice.choice([None, "1", "2", "3", "4", "5", "yes", "Yes", "нет"])


def test_groups_equal_comparing_all(spark):
    rows = []
    for _ in range(12):
        base = [answer() or "0" for _ in COLUMNS]
        for _ in range(dice.choice([1, 2, 12])):
            new = list(base)
            for _ in range(dice.choice([0, 1, 2, 3])):
                new[dice.randrange(36)] = answer()
            rows.append(tuple(new))
            base = new if dice.random() < 0.4 else base
    rows += [tuple(["<b>7</b>"] * 36), tuple([" 7 "] * 36), tuple([None] * 36), tuple([None] * 36)]
    dice.shuffle(rows)
    table = respondents(spark, COLUMNS, rows)
    for limit in (2, 1, 0):
        assert {tuple(r) for r in near_duplicate_groups(table, limit).collect()} == compare_all(rows, limit)
    assert near_duplicate_groups(table.limit(0)).count() == 0


def test_components(spark):
    links = [(k, k + 1) for k in range(50, 90)] + [(7, k) for k in range(100, 130)] + [(3, 3)]
    roots = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{k: 50 for k in range(50, 91)}, 7: 7, **{k: 7 for k in range(100, 130)}}
