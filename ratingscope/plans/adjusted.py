"""Ratings freed from how harsh or lenient the reviewers are.

Every business and every user has an offset from the overall mean.  All offsets
together make the squared error of the ratings smallest, with a penalty on
their squares that keeps those with few ratings near zero.

The users' offsets follow from the businesses', so only the latter are solved
for, by the conjugate gradient method.  One step sends a number per business to
its reviewers and back: two grouped sums over the pairs of user and business,
whose rows are added up beforehand.  The pairs are numbered and kept twice during
the steps, dealt out by user and by business, so that they stay where they are and
only sums move, between the executors and never by way of the driver.  The system's rows outweigh their own off-diagonal entries,
which bounds every business's error by its residual; the steps stop when the
largest bound is within the tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.session import run_folder, task_slots
from ratingscope.sources.sinks import materialize

#: How much the square of an offset counts against one squared error.
PENALTY = 2.0

#: The largest error of an offset, in stars, at which the solver stops.
TOLERANCE = 0.001

MOST_STEPS = 200


@dataclass
class Offsets:
    """The overall mean, and what each business and each user adds to it."""

    mean: float
    #: business_id, its number (business), rated_count, star_sum and offset.
    businesses: DataFrame
    #: user_id, its number (user) and offset.
    users: DataFrame
    #: The ratings added up by user and business, in numbers: user, business, n and star_sum.
    pairs: DataFrame


def _stored(df: DataFrame, name: str) -> DataFrame:
    return materialize(df, run_folder(df.sparkSession, name))


class _Pairs:
    """How often (``n``) each user rated each business, next to the users' and the businesses' values."""

    def __init__(self, pairs: DataFrame) -> None:
        by_user = pairs.where(F.col("user").isNotNull()).select("user", "business", "n")
        slots = task_slots(pairs.sparkSession)
        self.dealt = {key: by_user.repartition(slots, key).persist() for key in ("user", "business")}

    def _join(self, values: DataFrame, key: str) -> DataFrame:
        # Each task holds its share of the values, so the pairs need no sorting.
        return self.dealt[key].join(values.hint("shuffle_hash"), key)

    def user_means(self, values: DataFrame) -> DataFrame:
        """Each user's penalised mean of ``value`` over the businesses they rated."""
        return self._join(values, "business").groupBy("user").agg(_penalised_mean())

    def business_sums(self, users: DataFrame, *names: str) -> DataFrame:
        """For each business, the sum of its reviewers' values, once for each rating."""
        sums = [F.sum(F.col("n") * F.col(name)).alias(name) for name in names]
        return self._join(users, "user").groupBy("business").agg(*sums)

    def release(self) -> None:
        for pairs in self.dealt.values():
            pairs.unpersist()


def _penalised_mean() -> Column:
    return (F.sum(F.col("n") * F.col("value")) / (F.sum("n") + PENALTY)).alias("value")


def _numbered(pairs: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key`` with a number each, stored so that the numbers stay."""
    ids = pairs.select(key).where(F.col(key).isNotNull()).distinct()
    return _stored(ids.withColumn(number, F.monotonically_increasing_id()), f"rating-{number}")


def rating_offsets(review: DataFrame, tolerance: float = TOLERANCE) -> Offsets:
    """The offsets of all businesses and users, each within ``tolerance`` stars.

    Rows without a business or stars are left out.  Rows without a user count
    for their business with a user offset of 0.  Repeated rows count every time.
    """
    rated = review.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    pairs = rated.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("star_sum")
    )
    pairs = _stored(pairs, "rating-pairs")
    user_ids, business_ids = _numbered(pairs, "user_id", "user"), _numbered(pairs, "business_id", "business")
    pairs = pairs.join(user_ids, "user_id", "left").join(business_ids, "business_id")
    pairs = _stored(pairs.select("user", "business", "n", "star_sum"), "rating-pairs")
    totals = pairs.agg(F.sum("star_sum") / F.sum("n")).first()
    mean = float(totals[0] or 0.0)
    links = _Pairs(pairs)
    try:
        excess = F.col("star_sum") - F.col("n") * F.lit(mean)
        users, state = _solved(links, pairs.withColumn("excess", excess), tolerance)
    finally:
        links.release()

    values = state.select("business", F.col("offset").alias("value"))
    found = pairs.where(F.col("user").isNotNull()).join(values, "business").groupBy("user").agg(_penalised_mean())
    users = users.join(found, "user").join(user_ids, "user")
    businesses = state.join(business_ids, "business").select(
        "business_id", "business", "rated_count", "star_sum", "offset"
    )
    users = users.select("user_id", "user", (F.col("own") - F.col("value")).alias("offset"))
    return Offsets(mean, businesses, users, pairs)


def _solved(links: _Pairs, pairs: DataFrame, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """What users add without their businesses' offsets, and the businesses with theirs."""
    # What is left for the businesses once the users' offsets are written in terms of theirs.
    users = pairs.where(F.col("user").isNotNull()).groupBy("user").agg(
        (F.sum("excess") / (F.sum("n") + PENALTY)).alias("own"),
        (F.sum("n") / (F.sum("n") + PENALTY)).alias("share"),
    )
    state = (
        pairs.groupBy("business")
        .agg(F.sum("n").alias("rated_count"), F.sum("star_sum").alias("star_sum"), F.sum("excess").alias("excess"))
        .join(links.business_sums(users, "own", "share"), "business", "left")
        .select(
            "business",
            "rated_count",
            "star_sum",
            (F.col("rated_count") + PENALTY).alias("weight"),
            (F.col("rated_count") + PENALTY - F.coalesce("share", F.lit(0.0))).alias("margin"),
            F.lit(0.0).alias("offset"),
            (F.col("excess") - F.coalesce("own", F.lit(0.0))).alias("residual"),
        )
        .withColumn("direction", F.col("residual") / F.col("weight"))
    )
    state = _stored(state, "offsets")
    for _ in range(MOST_STEPS):
        error = state.agg(F.max(F.abs("residual") / F.col("margin"))).first()[0]
        if error is None or error <= tolerance:
            return users, state
        state = _step(links, state)
    raise RuntimeError(f"offsets are still up to {error} stars off after {MOST_STEPS} steps")


def _step(links: _Pairs, state: DataFrame) -> DataFrame:
    """One step of the conjugate gradient method, weighted by the number of ratings."""
    users = links.user_means(state.select("business", F.col("direction").alias("value")))
    back = links.business_sums(users, "value")
    image = F.col("weight") * F.col("direction") - F.coalesce("value", F.lit(0.0))
    state = _stored(state.join(back, "business", "left").withColumn("image", image).drop("value"), "offsets")
    sums = state.agg(
        F.sum(F.col("residual") * F.col("residual") / F.col("weight")).alias("rr"),
        F.sum(F.col("residual") * F.col("image") / F.col("weight")).alias("ri"),
        F.sum(F.col("image") * F.col("image") / F.col("weight")).alias("ii"),
        F.sum(F.col("direction") * F.col("image")).alias("di"),
    ).first()
    length = sums["rr"] / sums["di"]
    after = max(sums["rr"] - 2 * length * sums["ri"] + length * length * sums["ii"], 0.0)
    residual = F.col("residual") - F.lit(length) * F.col("image")
    return state.select(
        "business",
        "rated_count",
        "star_sum",
        "weight",
        "margin",
        (F.col("offset") + F.lit(length) * F.col("direction")).alias("offset"),
        residual.alias("residual"),
        (residual / F.col("weight") + F.lit(after / sums["rr"]) * F.col("direction")).alias("direction"),
    )


def adjusted_business_ratings(review: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per business, its plain mean stars and its stars freed from its reviewers' leniency.

    Returns business_id, rated_count, avg_stars and adjusted_stars (not clipped
    to 1 to 5), one row for each business with stars.
    """
    offsets = rating_offsets(review, tolerance)
    return offsets.businesses.select(
        "business_id",
        "rated_count",
        (F.col("star_sum") / F.col("rated_count")).alias("avg_stars"),
        (F.lit(offsets.mean) + F.col("offset")).alias("adjusted_stars"),
    )
