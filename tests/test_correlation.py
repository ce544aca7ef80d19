import pytest

from pollframe.operators import correlation as C
from tests.conftest import make_catalog, respondents


def matrix(spark, columns, rows, method="spearman"):
    current = respondents(spark, columns, rows)
    catalog = make_catalog({c: "numeric" for c in columns})
    df = C.spearman_matrix(current, catalog) if method == "spearman" else C.pearson_matrix(current, catalog)
    value = "rho" if method == "spearman" else "r"
    return {(r["question_a"], r["question_b"]): (r["n"], r[value]) for r in df.collect()}


def test_pairwise_deletion(spark):
    rows = [("1", "1"), ("2", None), ("3", "3"), ("4", "2")]
    assert matrix(spark, ["x", "y"], rows)[("x", "y")] == (3, 0.5)
    assert matrix(spark, ["x", "y"], rows, "pearson")[("x", "y")] == (3, 0.65)
    assert matrix(spark, ["x", "y"], rows)[("y", "x")] == (3, 0.5)


def test_ties_and_constant(spark):
    rows = [("1", "1", "5"), ("1", "2", "5"), ("2", "2", "5"), ("3", "3", "5")]
    got = matrix(spark, ["x", "y", "c"], rows)
    assert got[("x", "y")] == (4, 0.83)
    assert got[("x", "c")] == (4, None)
    assert got[("c", "c")] == (4, None)
    assert got[("x", "x")] == (4, 1.0)


def test_spearman_is_invariant_to_increasing_transforms(spark):
    xs = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    ys = [2, 7, 1, 8, 2, 8, 1, 8, 2, 8]
    plain = matrix(spark, ["x", "y"], [(str(a), str(b)) for a, b in zip(xs, ys)])
    cubed = matrix(spark, ["x", "y"], [(str(a ** 3 + 7), str(b)) for a, b in zip(xs, ys)])
    assert plain[("x", "y")] == cubed[("x", "y")]


@pytest.mark.parametrize("pairs, kept", [(9, False), (10, True)])
def test_driver_needs_ten_pairs(spark, pairs, kept):
    rows = [(str(i % 5 + 1), str((i * 3) % 5 + 1)) for i in range(pairs)]
    current = respondents(spark, ["o", "d"], rows)
    drivers = C.driver_analysis(current, make_catalog({"o": "rating", "d": "rating"}), outcome="o")
    assert (drivers.count() == 1) is kept
    assert drivers.columns == ["driver", "correlation", "n", "mean", "top2_pct", "bottom2_pct"]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(str(i % 7), str((i * i) % 11), str(i % 3)) for i in range(200)]
    current = respondents(spark, ["a", "b", "c"], rows)
    catalog = make_catalog({"a": "numeric", "b": "numeric", "c": "rating"})
    one = sorted(C.spearman_matrix(current.coalesce(1), catalog).collect())
    many = sorted(C.spearman_matrix(current.repartition(13), catalog).collect())
    assert one == many


def test_approx_spearman_within_bounds_and_exact_for_small_pairs(spark):
    from pollframe.operators.approx import approx_spearman_matrix

    n = 1500
    rows = [(str((i * 7919) % 10007 + i / 1000), str((i * 104729) % 7 + 1), str(i % 5) if i < 300 else None) for i in range(n)]
    current = respondents(spark, ["c", "r", "s"], rows)
    catalog = make_catalog({"c": "numeric", "r": "rating", "s": "rating"})
    exact = {(r["question_a"], r["question_b"]): (r["n"], r["rho"]) for r in C.spearman_matrix(current, catalog).collect()}
    approx = approx_spearman_matrix(current, catalog, bins=50, exact_below=1000).collect()
    for r in approx:
        n, rho = exact[(r["question_a"], r["question_b"])]
        assert r["n"] == n
        if rho is None:
            assert r["rho_est"] is None
        elif n >= 1000:
            assert abs(r["rho_est"] - rho) <= 0.02
        else:
            assert round(r["rho_est"], 2) == rho


def test_a_constant_column_has_no_correlation(spark):
    """The mean of equal decimal fractions may differ from them by rounding, which must not count as variance."""
    current = respondents(spark, ["a", "b"], [("0.1", "1"), ("0.1", "2"), ("0.1", "4")])
    rows = C.pearson_matrix(current, make_catalog({"a": "rating", "b": "rating"})).collect()
    assert {(r.question_a, r.question_b): r.r is None for r in rows} == {("a", "a"): True, ("a", "b"): True, ("b", "a"): True, ("b", "b"): False}
