import hashlib
import random
import re

from pollframe.llm.personal_data import KINDS, personal_data, personal_spans

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def expected(text):
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((KINDS.index(kind), m.start(), m.end()))
    return out


def test_rules_equal_plain_matching(spark):
    """All identifiers here are made up for the test."""
    dice = random.Random(6)
    parts = ["a.b@c.d", "@", "x@y", "..", "1.2.3.4", "300.1.1.1", "0255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100", "+", "é🎉", "\n", " ", "-", "_", "%", "7", "12", "a", "1.2.3.4.5.6.7.8.9", "+49 30 1234"]
    texts = [None, "", "a" * 2000, "1" * 2000, "1 " * 5000, "a@b." * 1000, *("".join(dice.choice(parts) for _ in range(dice.randint(1, 30))) for _ in range(400))]
    docs = spark.createDataFrame([*((k, t, 1) for k, t in enumerate(texts)), (7, texts[7], 1)], "doc_id long, text string, kind int")
    rows = personal_spans(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert [tuple(x) for x in r.base] == expected(texts[r.doc_id]), texts[r.doc_id][:200]


def test_counts_are_by_kind(spark, scratch_dir):
    """All identifiers here are made up for the test."""
    texts = ["a@b.example c@d.example 1.2.3.4", "+1 (555) 555-0100", None, "4111 1111 1111 1111 and 1.2.3.4 and 5.6.7.8 and 9.9.9.9"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data(spark, scratch_dir).collect()}
    for k, text in enumerate(texts):
        spans = expected(text)
        assert [rows[k][f"n_{kind}"] for kind in KINDS] == [sum(x[0] == i for x in spans) for i in range(len(KINDS))]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        assert rows[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_patterns_find_what_rules_miss(spark):
    """Made-up numbers: local ones follow words that mostly introduce phone numbers, or common words."""
    texts = [f"please call me: +1 (555) 555-01{k:02d} now, it is the +1 (555) 555-02{k:02d}" for k in range(20)]
    texts += ["you may call me: 555 01 99 today", "it is the 555 01 98 today", "again 555 01 99."] + ["it is the end"] * 60
    rows = {r.doc_id: r for r in personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    cut = {k: [(KINDS[x.kind], texts[k][x.start : x.end]) for x in r.added] for k, r in rows.items() if r.added}
    assert cut == {20: [("phone", "555 01 99")], 22: [("phone", "555 01 99")]}


def test_patterns_find_identifiers_in_words(spark):
    """Made-up addresses and account numbers."""
    texts = [f"write to me: user{k}@mail.example now. Account no: +1 555 01{k:02d}00 now and then" for k in range(20)]
    texts += ["é  please write\n to me:  (kim at host dot example) today", "account no: GB00 TEST 1234 5678 today", "Account no: X12AB34C.", "write to me: now", "to me: then"]
    rows = {r.doc_id: r for r in personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    cut = {k: [(KINDS[x.kind], texts[k][x.start : x.end]) for x in r.added] for k, r in rows.items() if r.added}
    assert cut == {20: [("email", "kim at host dot example")], 21: [("phone", "GB00 TEST 1234 5678")], 22: [("phone", "X12AB34C")]}


def test_long_contexts_and_long_identifiers(spark):
    """Made-up numbers: a context with a word of 70 letters, and an account number in 40 groups."""
    long, groups = "n" * 70, " ".join(f"{k:02d}X" for k in range(40))
    texts = [f"the {long} is: +1 555 01{k:02d}00 now, account no: +1 555 02{k:02d}00 now" for k in range(20)]
    texts += [f"{long} is: 555 01 99 today", f"account no: {groups} today"]
    rows = {r.doc_id: r for r in personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    cut = {k: [texts[k][x.start : x.end] for x in r.added] for k, r in rows.items() if r.added}
    assert cut == {20: ["555 01 99"], 21: [groups]}


def test_rare_patterns_count_beside_many_frequent_ones(spark):
    """Made-up numbers: 20,100 contexts introduce six phone numbers each, and one more introduces five and a local one."""
    texts = [" ".join(f"w{k} is: +1 555 {k:05d}{n}" for k in range(a, a + 100)) for a in range(0, 20_100, 100) for n in range(6)]
    texts += [f"zz ring: +1 777 00000{n}" for n in range(5)] + ["zz ring: 555 01 99"]
    rows = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("size(added) > 0").collect()
    assert [(r.doc_id, [tuple(x) for x in r.added]) for r in rows] == [(len(texts) - 1, [(KINDS.index("phone"), 9, 18)])]


def test_long_runs_cost_no_more_than_their_length(spark):
    texts = ["a" * 500_000, "1" * 500_000, "1." * 200_000, "1 " * 200_000, "+1" * 50_000]
    assert personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 5


def test_no_documents_and_no_python(spark):
    found = personal_spans(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == 0
    assert "Python" not in found._jdf.queryExecution().toString()
