from itertools import permutations

from pollframe.llm.filter_audit import filter_interactions, path_counts, text_filter_audit


def failed_filters(docs):
    """The filters that each document fails, judged one by one."""
    failed = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = text.split()
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and other is not None and (doc_id is None or other < doc_id) for other, t, _ in docs),
        }
        failed.append({f for f, bad in fails.items() if bad})
    return failed


def audit(docs, labels):
    """Apply every order of the filters to the documents, one after another."""
    rows, failed = {}, failed_filters(docs)
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    for part in {d[2] or "" for d in docs}:
        mine = [(d[0], f) for d, f in zip(docs, failed) if (d[2] or "") == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, start=1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                redundant = sum(name in f for _, f in mine) - len(out)
                removed[name] += len(out)
                rows[part, "".join(order), step] = (
                    len(left), len(out), redundant, sum(f == {name} for _, f in mine), sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)
                )
        for (p, order, step), values in list(rows.items()):
            if p == part:
                rows[p, order, step] = (*values, removed[order[step - 1]])
    return rows


def test_audit_equals_applying_all_orders(spark):
    many = " ".join(f"word{k}" for k in range(250))
    texts = [many, many + " #", "few words", "few words", "A " * 300, "a " * 300, many.upper(), None, "", " \n", "x|y", many, "é" * 40 + "Z", "B b " * 90_000]
    docs = [(k, t, s) for k, (t, s) in enumerate(zip(texts * 3, ["web", "forum", None, "", "web"] * 9))]
    docs += [(3, "few words", "web"), (0, many, "forum"), (None, "few words", "web"), (None, "only without id", None), (None, "only without id", None)]
    labels = [(k, k // 2 % 2, int(k % 3 == 0)) for k in range(0, 40, 2)] + [(5, None, 1), (5, 1, None), (None, 1, 1), (5, 0, 0), (999, 1, 1)]
    got = text_filter_audit(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, size int, fails int"),
        spark.createDataFrame([(*x, "z") for x in labels], "doc_id long, quality int, toxic int, source string"),
    ).collect()
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in got} == audit(docs, labels)
    assert len(got) == 600 * 3


def test_every_order_takes_one_edge_of_each_step():
    paths = path_counts(5)
    for size in range(5):
        assert sum(sum(row) for state, row in enumerate(paths) if state.bit_count() == size) == 120


def test_other_filters_and_empty_tables(spark):
    rows = filter_interactions(spark.createDataFrame([("p", 3, 4, 1, 0), ("p", 0, 2, 0, 0)], "part string, fails int, n long, good long, toxic long"), "XY").collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.shapley) for r in rows} == {
        ("XY", 1): (2, 4, 0, 4), ("XY", 2): (2, 0, 4, 4), ("YX", 1): (2, 4, 0, 4), ("YX", 2): (2, 0, 4, 4)
    }
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert text_filter_audit(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
