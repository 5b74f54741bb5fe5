"""Data-quality reports: repeated keys, conflicting versions and dangling references.

Versions are compared as whole structs, so null equals null and text is
compared exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.joins import join_anti


def _repeated_key_report(df: DataFrame, key: str, version: list[str]) -> DataFrame:
    versions = df.groupBy(key, *version).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") >= 2)
        .select(key, F.col("row_count").cast("long"), "version_count")
    )


def duplicate_business_report(business: DataFrame) -> DataFrame:
    """Business ids on two or more rows: their row count and distinct versions.

    Rows are first counted per distinct version, then versions per id, so an
    id repeated very often is reduced by map-side aggregation.
    """
    return _repeated_key_report(business, "business_id", ["full_address", "categories"])


def duplicate_reviews(review: DataFrame) -> DataFrame:
    """Review ids on two or more rows: their row count and distinct versions."""
    return _repeated_key_report(review, "review_id", ["user_id", "business_id", "stars"])


def conflicting_business_versions(business: DataFrame) -> DataFrame:
    """Every distinct version of businesses whose rows disagree, with its copies."""
    versions = business.groupBy("business_id", "full_address", "categories").agg(
        F.count(F.lit(1)).alias("copies")
    )
    conflicting = versions.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= 2
    )
    return versions.join(conflicting.select("business_id"), "business_id", "left_semi")


def distinct_reviews(review: DataFrame) -> DataFrame:
    """Exactly repeated review rows collapsed to one; rows differing anywhere stay."""
    return review.select("review_id", "user_id", "business_id", "stars").distinct()


def orphan_reviews(review: DataFrame, business: DataFrame) -> DataFrame:
    """Review rows whose non-null business_id has no business row."""
    return join_anti(review, business, "business_id")


def unreviewed_businesses(business: DataFrame, review: DataFrame) -> DataFrame:
    """Distinct business ids that no review refers to."""
    ids = business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    reviewed = review.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return ids.join(reviewed, "business_id", "left_anti")


def reviews_without_member(review: DataFrame, member: DataFrame) -> DataFrame:
    """Review rows whose non-null user_id has no member profile."""
    return join_anti(review, member, "user_id")
