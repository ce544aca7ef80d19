"""Exact positions in a global order without a single-task sort.

A window ordered over a whole table runs in one task. This helper cuts the order into buckets
whose bounds come from ``percentile_approx``; each bucket is ranked by its own task, and bucket
offsets come from a small aggregate of bucket sizes. Results are exact; the approximate bounds
only decide how the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollframe.plans.storage import output_path, write_table

_ACCURACY = 10000


def _bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return max(8, 4 * df.sparkSession.sparkContext.defaultParallelism)


def _bucket_of(value: Column, bounds: Column) -> Column:
    """Number of bounds strictly below ``value``: equal values always share a bucket."""
    return F.size(F.filter(bounds, lambda b: b < value))


def dense_positions(
    df: DataFrame, order_cols: list[str], key: Column, name: str = "ordinal", n_buckets=None
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order_cols`` order.

    ``key`` is a numeric expression that is non-decreasing in that order (its first column). The
    order columns must identify rows, so positions are dense and unique.
    """
    k = _bucket_count(df, n_buckets)
    probs = [i / k for i in range(1, k)]
    bounds_row = df.agg(F.percentile_approx(key, probs, _ACCURACY).alias("b")).first()
    bounds = sorted(set(bounds_row["b"] or []))
    bounds_col = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    bucketed = df.withColumn("_bucket", _bucket_of(key.cast("double"), bounds_col))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    return (
        bucketed.withColumn("_within", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_offset")
    )


def running_weights(cells: DataFrame, groups: list[str], value: str, weight: str) -> DataFrame:
    """Add the weight of each cell's group up to its value (``_through``), in all (``_total``), and the group's rough mean (``_centre``).

    The cells are sorted by group and value across tasks and written, so a large group is cut into
    ranges of values, each held by one task. Only the ranges' sums meet in one place, and carry over to the
    ranges after them. Groups and values may be NULL; NULL values come first.
    """
    ranges = cells.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id())
    ranges = write_table(ranges, output_path(cells.sparkSession, "ranges"))
    sums = ranges.groupBy(*groups, "_range").agg(F.sum(weight).alias("_sum"), F.sum(F.col(value).cast("double") * F.col(weight)).alias("_moment"))
    group = Window.partitionBy(*groups)
    carried = sums.select(
        *[F.col(c).alias(f"_of_{c}") for c in (*groups, "_range")],
        (F.sum("_sum").over(group.orderBy("_range")) - F.col("_sum")).alias("_before"),
        F.sum("_sum").over(group).alias("_total"),
        F.try_divide(F.sum("_moment").over(group), F.sum("_sum").over(group)).alias("_centre"),
    )
    within = F.sum(weight).over(Window.partitionBy(*groups, "_range").orderBy(value))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*groups, "_range")]
    return ranges.withColumn("_within", within).join(carried, same).select(
        *cells.columns, (F.col("_before") + F.col("_within")).alias("_through"), "_total", "_centre"
    )
