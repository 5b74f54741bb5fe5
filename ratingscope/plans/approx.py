"""Approximate answers with stated error bounds, computed in one pass.

Sketches merge partially on every map task, so each task ships one small
sketch per group instead of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.plans.location import location_reviews
from ratingscope.plans.reports import business_averages

# HLL sketch size (log2 of its buckets).  12 gives about 1.6% relative
# standard error, 14 about 0.8%; small sets are counted exactly.
PER_GROUP_LG_K = 12
SINGLE_COUNT_LG_K = 14
DEFAULT_QUANTILES = (0.25, 0.5, 0.9, 0.99)
# Items a frequent-items sketch tracks.  Its count error is at most about
# 3.5 / (the next power of two above items / 0.75) of the rows, about 0.02%.
TRACKED_ITEMS = 10_000
# Whole-table sketches are merged in two levels: each task's sketch goes to
# one of this many groups, and only the group sketches meet in one task.
MERGE_GROUPS = 256


def _task_group() -> F.Column:
    """The merge group of the current task's rows: one partial sketch per task."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))


def approx_distinct(column: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values (an HLL sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_distinct_reviewers_by_business(review: DataFrame,
                                          lg_k: int = PER_GROUP_LG_K) -> DataFrame:
    """Estimated distinct reviewers per business (0 when there are none)."""
    return review.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.coalesce(approx_distinct("user_id", lg_k), F.lit(0)).cast("long").alias("approx_reviewers")
    )


def approx_distinct_reviewers_in_location(review: DataFrame, business: DataFrame,
                                          term: str = "Stanford",
                                          lg_k: int = SINGLE_COUNT_LG_K) -> DataFrame:
    """Estimated distinct users who reviewed a business qualifying for ``term``."""
    reviews = location_reviews(review, business, term).where(F.col("user_id").isNotNull())
    sketches = reviews.groupBy(_task_group().alias("_group")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("_sketch"))
    merged = sketches.agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select(
        F.lit(term).alias("term"),
        F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias("approx_users"),
    )


def approx_business_average_quantiles(review: DataFrame,
                                      quantiles: Sequence[float] = DEFAULT_QUANTILES,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-business mean stars, one row per quantile.

    The rank error is at most ``1 / accuracy`` of the number of businesses; the
    summaries merge partially, so no task sees all the means.
    """
    means = business_averages(review).where(F.col("avg_stars").isNotNull())
    probs = [float(p) for p in quantiles]
    values = means.agg(F.percentile_approx("avg_stars", probs, accuracy).alias("_q"))
    return values.select(
        F.posexplode("_q").alias("_i", "avg_stars")
    ).select(F.array(*[F.lit(p) for p in probs])[F.col("_i")].alias("p"), "avg_stars")


def approx_most_reviewed_businesses(review: DataFrame, k: int = 10,
                                    tracked_items: int = TRACKED_ITEMS) -> DataFrame:
    """The most-reviewed businesses with estimated review counts, best first.

    One pass with a frequent-items sketch: each task summarises its rows in a
    sketch of at most ``tracked_items`` items, sketches merge in two levels,
    and the top ``k`` are read from the merged sketch.  Every business with at
    least ``1 / k`` of the rows is found, and each count is off by at most
    about 0.02% of the rows.  Nothing but sketches crosses the network.
    """
    ids = review.where(F.col("business_id").isNotNull()).select("business_id")
    sketches = ids.groupBy(_task_group().alias("_group")).agg(
        F.expr(f"approx_top_k_accumulate(business_id, {int(tracked_items)})").alias("_sketch"))
    merged = sketches.agg(
        F.expr(f"approx_top_k_combine(_sketch, {int(tracked_items)})").alias("_sketch"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(_sketch, {int(k)})")).alias("_t"))
    return top.select(F.col("_t.item").alias("business_id"),
                      F.col("_t.count").cast("long").alias("est_count")).orderBy(
        F.col("est_count").desc(), F.col("business_id"))
