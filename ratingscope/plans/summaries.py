"""Per-business, per-user and whole-table rating summaries and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.operators.aggregates import average_by_key, count_by_key
from ratingscope.operators.joins import maybe_broadcast
from ratingscope.operators.ranking import rank_all, top_k
from ratingscope.plans.reports import business_averages


def stars_average_by_business(review: DataFrame) -> DataFrame:
    """``business_id, total, n, average`` of non-null stars per business."""
    return average_by_key(review, "business_id", "stars")


def highest_star_top_k(review: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest single rating, ties by id."""
    scores = (
        review.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.max("stars").alias("score"))
    )
    return top_k(scores, "score", "business_id", k)


def business_rating_summary(review: DataFrame) -> DataFrame:
    """Per business: review and rated counts, mean, lowest and highest stars, distinct reviewers.

    The distinct count is planned as a two-level aggregation on
    ``(business_id, user_id)``, so a business with a huge share of the rows is
    spread over many tasks before its counts are combined.
    """
    return (
        review.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count("stars").alias("rated_count"),
            F.avg("stars").alias("avg_stars"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
            F.countDistinct("user_id").alias("distinct_reviewers"),
        )
    )


def user_review_activity(review: DataFrame) -> DataFrame:
    """Per user: reviews written, distinct businesses rated, mean stars given."""
    return (
        review.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.countDistinct("business_id").alias("distinct_businesses"),
            F.avg("stars").alias("avg_stars_given"),
        )
    )


def star_histogram_by_business(review: DataFrame) -> DataFrame:
    """Review rows per (business_id, stars) pair, both non-null."""
    return (
        review.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
        .groupBy("business_id", "stars")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def global_star_distribution(review: DataFrame) -> DataFrame:
    """Rows per stars value (null its own value) and each value's share of all rows.

    The histogram has one row per distinct star value, so the window that
    totals it works on a handful of rows.
    """
    counts = review.groupBy("stars").agg(F.count(F.lit(1)).alias("review_count"))
    total = F.sum("review_count").over(Window.partitionBy())
    return counts.select("stars", "review_count", (F.col("review_count") / total).alias("share"))


def most_reviewed_businesses(review: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most review rows, ties by id."""
    return top_k(count_by_key(review, "business_id", "review_count"), "review_count",
                 "business_id", k)


def top_reviewers(review: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most review rows, ties by id."""
    return top_k(count_by_key(review, "user_id", "review_count"), "review_count", "user_id", k)


def business_rating_stats(review: DataFrame) -> DataFrame:
    """``business_id, avg_stars, rated_count`` per non-null business_id."""
    return (
        review.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.avg("stars").alias("avg_stars"), F.count("stars").alias("rated_count"))
    )


def top_rated_with_min_reviews(review: DataFrame, k: int = 10, m: int = 20) -> DataFrame:
    """Top ``k`` by mean stars among businesses with at least ``m`` rated reviews."""
    stats = business_rating_stats(review).where(F.col("rated_count") >= m)
    return top_k(stats, "avg_stars", "business_id", k).select(
        "business_id", "avg_stars", "rated_count"
    )


def ranked_businesses(review: DataFrame) -> DataFrame:
    """Every reviewed business with its unique, gapless rank in mean stars.

    Ordered by mean stars descending (nulls last), then id ascending; the
    ranks come from a distributed sort, never from a single-task window.
    """
    ranked = rank_all(business_rating_stats(review), "avg_stars", "business_id")
    return ranked.select("business_id", "avg_stars", "rated_count", "rank")


def member_profiles(member: DataFrame) -> DataFrame:
    """One profile row per user_id (repeated member rows are copies)."""
    return member.dropDuplicates(["user_id"])


def member_review_summary(member: DataFrame, review: DataFrame) -> DataFrame:
    """Per member profile: name, url, reviews written (0 when none) and mean stars given.

    Reviews are aggregated per user before the join, so a prolific user
    arrives at the join as one row.
    """
    per_user = review.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_stars")
    )
    joined = member_profiles(member).join(per_user, "user_id", "left")
    return joined.select(
        "user_id", "name", "url", F.coalesce("review_count", F.lit(0)).alias("review_count"),
        "avg_stars",
    )


def top_rated_business_reviewers(review: DataFrame, member: DataFrame, k: int = 10) -> DataFrame:
    """Review rows of the ``k`` best-rated businesses with the reviewer's profile name.

    The ``k`` ranked ids are broadcast (k bounds them); profiles are broadcast
    when their counted rows fit, otherwise the join shuffles on user_id and
    adaptive execution splits the prolific users.
    """
    ranked = top_k(business_averages(review), "avg_stars", "business_id", k).select("business_id")
    reviews = review.join(F.broadcast(ranked), "business_id", "left_semi")
    profiles = member_profiles(member).select("user_id", "name")
    # The member rows as given bound the profiles and are measured without
    # the deduplicating shuffle.
    bound = member.select("user_id", "name")
    joined = reviews.join(maybe_broadcast(profiles, bound=bound), "user_id", "left")
    return joined.select("business_id", "user_id", "name", "stars")


def top_rated_after_merge(merged_review: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` businesses by mean stars over an already merged review table."""
    return top_k(business_averages(merged_review), "avg_stars", "business_id", k)
