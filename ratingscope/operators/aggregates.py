"""Grouped aggregates.

All of these aggregate partially before the shuffle (map-side combine), so a
key holding a large share of the rows is reduced on every map task first and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def average_by_key(df: DataFrame, key: str, value: str, total: str = "total",
                   n: str = "n", average: str = "average") -> DataFrame:
    """Per non-null key: sum, count and unrounded mean of the non-null values.

    With no non-null value the sum and the mean are null and the count is 0.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(value).alias(total), F.count(value).alias(n), F.avg(value).alias(average))
    )


def mean_by_key(df: DataFrame, key: str, value: str, average: str = "avg_stars") -> DataFrame:
    """Per non-null key, the unrounded mean of its non-null values."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(average))


def one_row_per_key(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """Collapse rows sharing a key to one whole row: the greatest by ``order``.

    ``order`` defaults to the other columns in their given order.  Strings
    compare in binary code-point order and null is below any value, so the
    choice is deterministic and the result is always one of the input rows.
    """
    others = [c for c in df.columns if c != key]
    order = list(order) if order is not None else others
    rest = [c for c in others if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    collapsed = df.groupBy(key).agg(best)
    return collapsed.select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(key).distinct()


def count_by_key(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count))
