"""Star prediction from the other ratings in the review table.

A baseline model: the global mean plus a damped user offset plus a damped
business offset.  For each review row the statistics leave that row out, so
each prediction uses only the *other* ratings, and comparing predictions with
the actual stars measures held-out accuracy without a separate split.

All statistics are grouped aggregates joined back to the rows; the review
table is read twice, once for the per-user and per-business totals (which
also give the global mean) and once for the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.joins import fits_broadcast
from ratingscope.session import ensure_checkpoint_dir

# grouping_id() of the two grouping sets over (user_id, business_id): the bit
# of each column left out of the set is 1, the first column highest.
BY_USER = 1
BY_BUSINESS = 2

# Damping: an offset counts as if it had this many extra ratings at the mean.
USER_DAMPING = 5.0
BUSINESS_DAMPING = 5.0


def review_star_prediction(review: DataFrame, user_damping: float = USER_DAMPING,
                           business_damping: float = BUSINESS_DAMPING) -> DataFrame:
    """Each review row with ``predicted_stars`` from the other ratings, within 1 to 5.

    Rows without stars are predicted from all ratings.  Output columns:
    review_id, user_id, business_id, stars, predicted_stars.
    """
    rated = review.where(F.col("stars").isNotNull())
    # Per-user and per-business totals from one scan (two grouping sets),
    # checkpointed: they are read three times below and are far smaller than
    # the review table.  The user set includes the group of rows without a
    # user, so summing it gives the totals over every rated row.
    stats = (
        rated.groupingSets([["user_id"], ["business_id"]], "user_id", "business_id")
        .agg(F.sum("stars").alias("_sum"), F.count("stars").alias("_n"),
             F.grouping_id().alias("_set"))
    )
    ensure_checkpoint_dir(review.sparkSession)
    stats = stats.checkpoint()
    by_user = stats.where(F.col("_set") == BY_USER)
    totals = by_user.agg(F.sum("_sum").alias("s"), F.sum("_n").alias("n")).first()
    total_sum = float(totals["s"] or 0.0)
    total_n = int(totals["n"] or 0)

    users = by_user.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("_sum").alias("_u_sum"), F.col("_n").alias("_u_n"))
    businesses = stats.where(
        (F.col("_set") == BY_BUSINESS) & F.col("business_id").isNotNull()
    ).select("business_id", F.col("_sum").alias("_b_sum"), F.col("_n").alias("_b_n"))
    # The checkpointed totals are cheap to measure, and both sides come from
    # them: when they fit, both are broadcast; otherwise the joins shuffle
    # and adaptive execution splits the hot users and businesses.
    if fits_broadcast(stats):
        users, businesses = F.broadcast(users), F.broadcast(businesses)
    rows = review.join(users, "user_id", "left").join(businesses, "business_id", "left")

    own = F.coalesce(F.col("stars"), F.lit(0.0))
    own_n = F.when(F.col("stars").isNotNull(), 1).otherwise(0)
    others_n = F.lit(total_n) - own_n
    mean = F.when(others_n > 0, (F.lit(total_sum) - own) / others_n).otherwise(F.lit(3.0))

    def offset(sum_col: str, n_col: str, damping: float) -> F.Column:
        n = F.coalesce(F.col(n_col), F.lit(0)) - own_n
        s = F.coalesce(F.col(sum_col), F.lit(0.0)) - own
        return F.when(n > 0, (s - n * mean) / (n + F.lit(damping))).otherwise(F.lit(0.0))

    raw = mean + offset("_u_sum", "_u_n", user_damping) + offset("_b_sum", "_b_n",
                                                                   business_damping)
    predicted = F.least(F.greatest(raw, F.lit(1.0)), F.lit(5.0))
    return rows.select("review_id", "user_id", "business_id", "stars",
                       predicted.alias("predicted_stars"))


def prediction_rmse(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of ``predicted_stars`` over rows with stars."""
    err = F.col("predicted_stars") - F.col("stars")
    return predictions.where(F.col("stars").isNotNull()).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("rows")
    )
