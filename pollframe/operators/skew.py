"""Joins of rows to their groups that stay even when one group holds much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more than one row in a thousand are broadcast: there are fewer than a thousand.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join of written ``rows`` to written ``groups``, one for each ``key``, whose ``size`` counts their rows.

    Rows of large groups are matched where they lie; only the others are shuffled.
    """
    large = F.col("size") * LARGE > rows.count()
    met = rows.join(F.broadcast(groups.where(large)), key, "left")
    rest = met.where("size is null").select(*rows.columns).join(groups.where(~large), key, "left")
    return met.where("size is not null").unionByName(rest)
