"""How ratings and listings stood in the past, from the tables and the lines landed since.

Nothing is recomputed for each month.  A landed line that changes a review is an
event that takes the old rating from one business and gives the new one to
another; the totals at a month's end are running sums of such events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.text import utc_day
from ratingscope.operators.joins import maybe_broadcast
from ratingscope.plans.landing import load_business_files, load_review_files, newest_per_key
from ratingscope.plans.reports import best_business_rows


def _rating_events(review: DataFrame, lines: DataFrame) -> DataFrame:
    """month, business_id, stars and change (1 or -1) of every rating that comes or goes.

    Ratings that were there before any line landed have no month.
    """
    valid = load_review_files(lines).withColumn("month", F.trunc(utc_day("landed_at"), "month"))
    # Within a month only the newest line of a review counts at its end.
    newest = newest_per_key(
        valid.withColumn("key", F.struct("review_id", "month")), "key", ["business_id", "stars"]
    ).select("key.review_id", "key.month", "business_id", "stars")
    until = F.lead("month").over(Window.partitionBy("review_id").orderBy("month"))
    landed = newest.select("review_id", "business_id", "stars", "month", until.alias("until"))

    first = valid.groupBy("review_id").agg(F.min("month").alias("until"))
    before = review.join(maybe_broadcast(first, bound=valid.select("review_id", "month")), "review_id", "left")
    before = before.select("review_id", "business_id", "stars", F.lit(None).cast("date").alias("month"), "until")

    kept = before.unionByName(landed).where(F.col("business_id").isNotNull())
    # Null months are real for ratings that come, but mean "never" for those that go.
    changes = F.array(
        F.struct(F.col("month").alias("month"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")),
    )
    return kept.select("business_id", "stars", F.inline(changes)).where("change = 1 or month is not null")


def business_rating_history(review: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month and business, the reviews and mean stars as known at the month's end.

    Months are the UTC calendar months in which any line landed.  What is known
    at a month's end is the review table after merging the lines landed by then
    (see :func:`ratingscope.plans.landing.review_upsert`).  Returns month (its
    first day), business_id, review_count and avg_stars, also for businesses
    without news in that month.
    """
    months = lines.select(F.trunc(utc_day("landed_at"), "month").alias("month")).distinct()
    events = _rating_events(review, lines)
    totals = events.groupBy("business_id", "month").agg(
        F.sum("change").alias("reviews"),
        F.sum(F.when(F.col("stars").isNotNull(), F.col("change"))).alias("rated"),
        F.sum(F.col("change") * F.col("stars")).alias("stars"),
    )
    by_month = Window.partitionBy("business_id").orderBy(F.asc_nulls_first("month"))
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = totals.select(
        "business_id",
        F.col("month").alias("since"),
        F.lead("month").over(by_month).alias("until"),
        F.sum("reviews").over(so_far).alias("review_count"),
        F.coalesce(F.sum("rated").over(so_far), F.lit(0)).alias("rated_count"),
        F.sum("stars").over(so_far).alias("star_sum"),
    ).where("review_count > 0")
    # One row for each calendar month, however many lines landed.
    month = F.col("month")
    held = (F.col("since").isNull() | (month >= F.col("since"))) & (F.col("until").isNull() | (month < F.col("until")))
    return known.join(F.broadcast(months), held).select(
        "month",
        "business_id",
        "review_count",
        F.when(F.col("rated_count") > 0, F.col("star_sum") / F.col("rated_count")).alias("avg_stars"),
    )


def business_version_history(business: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each business's address and categories, and when it held.

    A business starts from its greatest row in the table, which held from an
    unknown time on (null).  Its valid landed lines follow in the order of
    landing; one that changes nothing adds no version, and one that goes back to
    an earlier address adds a new one.  Returns business_id, version (from 1),
    full_address, categories, valid_from and valid_to (null for the last).
    """
    start = best_business_rows(business).select(
        "business_id", "full_address", "categories",
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
    )
    landed = load_business_files(lines).select(*start.columns)
    order = Window.partitionBy("business_id").orderBy(
        *[F.asc_nulls_first(c) for c in ("landed_at", "source_file", "line_no")]
    )
    content = F.struct("full_address", "categories")
    rows = start.unionByName(landed).withColumn("_before", F.lag(content).over(order))
    # A struct is never null for a row that exists, so the first row always differs.
    versions = rows.where(~content.eqNullSafe(F.col("_before")))
    return versions.select(
        "business_id",
        F.row_number().over(order).alias("version"),
        "full_address",
        "categories",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"),
    )
