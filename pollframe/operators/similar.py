"""Groups of respondents who sent nearly the same answers.

Two respondents differ in at most d questions exactly if there are d questions without which their
answers are equal. So each respondent is listed under what is left of the answers without every choice
of d questions, and all that share a list entry are linked to the first of them. No two respondents
are compared, and a large group of similar answers costs each of its members the same as a small one.

There are many such choices, so only respondents that could have a partner are listed: the questions
are first cut into blocks, and partners agree in all blocks but d.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollframe.config import DEFAULT_CONFIG, SurveyConfig
from pollframe.functions import clean_text
from pollframe.operators.quality import missing_count
from pollframe.operators.responses import question_columns
from pollframe.operators.skew import join_groups
from pollframe.plans.storage import output_path, write_table

# Partners agree in at least this many blocks, which is what makes agreement telling.
AGREE = 3


def components(links: DataFrame) -> DataFrame:
    """(id, root) for the ends of links ``a``, ``b``: the smallest id that links lead to.

    In every round each id takes the smallest root of its neighbours and then that root's own, so long
    chains halve. Rounds are written, and end when no root changes.
    """
    spark = links.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "components", name))
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("near")), F.struct(F.col("b").alias("id"), F.col("a").alias("near"))))
    edges = keep(links.where("a <> b").select(ends.alias("e")).select("e.*").distinct(), "edges")
    roots = edges.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("root"), F.lit(True).alias("moved"))
    roots = keep(roots, "roots")
    while not roots.where("moved").isEmpty():
        heard = edges.join(roots.select(F.col("id").alias("near"), "root"), "near").groupBy("id").agg(F.min("root").alias("heard"))
        lower = keep(roots.join(heard, "id").select("id", "root", F.least("root", "heard").alias("new")), "lower")
        tops = lower.select(F.col("id").alias("new"), F.col("new").alias("top"))
        roots = keep(lower.join(tops, "new").select("id", F.least("new", "top").alias("root"), (F.least("new", "top") < F.col("root")).alias("moved")), "roots")
    return roots.select("id", "root")


def _starred(listed: DataFrame) -> DataFrame:
    """Link all that share an entry to the smallest of them."""
    shared = listed.groupBy("entry").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").drop("last")
    return listed.join(shared, "entry").where("a <> id").select("a", F.col("id").alias("b")).distinct()


def near_duplicate_groups(current: DataFrame, max_different: int = 2, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Respondents whose cleaned answers differ in at most ``max_different`` questions, directly or through others.

    Returns ``response_id``, ``group_id`` (the group's first respondent by submission), ``group_size`` and
    ``n_different``, the questions in which the respondent differs from that one. Sparse respondents
    take no part, and those without a partner have no row. An unanswered question equals only
    another one.
    """
    spark = current.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "near_duplicates", name))
    questions = question_columns(current)
    dense = current.where(missing_count(current) / F.lit(float(len(questions))) <= config.sparse_share)
    # Answers travel as two hashes of each question's value, which tell apart what 128 bits can.
    text = lambda q: F.coalesce(clean_text(F.col(q)), F.lit(""))
    texts = F.array(*[F.struct(F.lit(k).alias("k"), text(q).alias("v")) for k, q in enumerate(questions)])
    hashes = [F.transform("texts", lambda x: F.xxhash64(x["k"], x["v"])), F.transform("texts", lambda x: F.xxhash64(x["v"], x["k"], F.lit(1)))]
    whole = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))
    rows = dense.select("response_id", "submitted_at", texts.alias("texts")).select("response_id", "submitted_at", hashes[0].alias("one"), hashes[1].alias("two"))
    rows = keep(rows.withColumn("answers", F.struct(whole("one").alias("one"), whole("two").alias("two"))), "answers")
    distinct = rows.groupBy("answers").agg(F.min("response_id").alias("id"), F.count("*").alias("size"), F.first("one").alias("one"), F.first("two").alias("two"))
    distinct = keep(distinct, "distinct")

    def left_out(sets: list[tuple[int, ...]]) -> Column:
        """An entry for each set of questions: the set's number and both hashes of all other answers."""
        def rest(part: str, gone: Column) -> Column:
            return F.aggregate(gone, F.col(f"answers.{part}"), lambda total, k: total.bitwiseXOR(F.element_at(part, k + 1)))

        numbered = F.array(*[F.array(*[F.lit(k) for k in s]).cast("array<int>") for s in sets])
        return F.explode(F.transform(numbered, lambda gone, n: F.struct(n.alias("n"), rest("one", gone).alias("one"), rest("two", gone).alias("two"))))

    blocks = [tuple(range(k, len(questions), AGREE + max_different)) for k in range(AGREE + max_different)]
    loose = [sum(chosen, ()) for chosen in combinations(blocks, max_different)]
    entries = distinct.select("id", left_out(loose).alias("entry"))
    crowded = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1").select("entry")
    likely = keep(entries.join(crowded, "entry", "left_semi").select("id").distinct(), "likely")
    exact = list(combinations(range(len(questions)), max_different))
    roots = components(_starred(distinct.join(likely, "id").select("id", left_out(exact).alias("entry"))))
    named = keep(distinct.join(roots, "id", "left").select("answers", "size", F.coalesce("root", "id").alias("root")), "named")
    member = keep(join_groups(rows, named, "answers").select("response_id", "submitted_at", "one", "root"), "members")
    order = F.struct("submitted_at", "response_id", "one")
    firsts = keep(member.groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("size")).where("size > 1"), "groups")
    differ = F.filter(F.zip_with("one", F.col("first.one"), lambda a, b: a != b), lambda x: x)
    return join_groups(member, firsts, "root").where("first is not null").select(
        "response_id", F.col("first.response_id").alias("group_id"), F.col("size").alias("group_size"), F.size(differ).alias("n_different")
    )
