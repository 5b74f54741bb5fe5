"""Ratings by state, postal code and city parsed from business addresses.

Each business takes one row (its greatest ``(full_address, categories)``) and
so one place.  Reviews are aggregated per business before they meet the
places, so a business with a huge share of the reviews arrives as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions import address
from ratingscope.operators.joins import maybe_broadcast
from ratingscope.operators.ranking import top_k_per_group
from ratingscope.plans.reports import business_averages, best_business_rows


def _per_business_reviews(review: DataFrame) -> DataFrame:
    return review.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("stars").alias("_sum"),
        F.count("stars").alias("_rated"),
    )


def _rating_by_place(review: DataFrame, business: DataFrame, place: Column,
                     name: str) -> DataFrame:
    places = best_business_rows(business).select("business_id", place.alias(name)).where(
        F.col(name).isNotNull()
    )
    joined = places.join(_per_business_reviews(review), "business_id", "left")
    return joined.groupBy(name).agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("review_count"),
        (F.sum("_sum") / F.sum("_rated")).alias("avg_stars"),
    )


def rating_by_state(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per state: businesses, their review rows and mean stars."""
    return _rating_by_place(review, business, address.state("full_address"), "state")


def rating_by_postal_code(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per postal code: businesses, their review rows and mean stars."""
    return _rating_by_place(review, business, address.postal_code("full_address"), "postal_code")


def top_rated_by_state(review: DataFrame, business: DataFrame, k: int = 3) -> DataFrame:
    """Ranks 1 to ``k`` by mean stars within each state."""
    states = best_business_rows(business).select(
        "business_id", address.state("full_address").alias("state")
    ).where(F.col("state").isNotNull())
    rated = business_averages(review).where(F.col("avg_stars").isNotNull())
    ranked = top_k_per_group(states.join(rated, "business_id", "inner"), "state", "avg_stars",
                             "business_id", k)
    return ranked.select("state", F.col("rank").cast("int"), "business_id", "avg_stars")


def _city_key(text: Column) -> Column:
    """Lower-case city text with no-break and repeated spaces folded to one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\u00a0]+", " "))


def _longest_ending(heads: DataFrame, names: DataFrame) -> DataFrame:
    """``heads`` with the longest of its state's ``names`` that ends ``_head``.

    ``heads`` holds ``_head`` and ``state``, ``names`` one row per ``city_key`` and
    ``state``.  Only endings as long as some name of the state are looked up, so an
    address makes at most one row per name length, however long it is.  The lengths
    are broadcast: they are one short list per two-letter state.
    """
    lengths = names.groupBy("state").agg(F.collect_set(F.length("city_key")).alias("_lengths"))
    endings = heads.join(F.broadcast(lengths), "state").select(
        *heads.columns, F.explode("_lengths").alias("_n")
    ).where(F.col("_n") <= F.length("_head"))
    endings = endings.withColumn("city_key", F.right("_head", F.col("_n")))
    found = endings.join(maybe_broadcast(names), ["city_key", "state"])
    return found.groupBy(*heads.columns).agg(
        F.max_by(F.struct("city_key", "city"), F.length("city_key")).alias("_found")
    ).select(*heads.columns, "_found.city_key", "_found.city")


def _listed_cities(cities: DataFrame) -> DataFrame:
    """``city_key, state, city`` of a list of places, one row per name and state."""
    keyed = cities.select(_city_key(F.col("name")).alias("city_key"),
                          F.upper("state").alias("state"), F.col("name").alias("city"))
    return keyed.where((F.col("city_key") != "") & F.col("state").isNotNull()).groupBy(
        "city_key", "state").agg(F.min("city").alias("city"))


def known_cities(business: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """``city_key, state, city``: the listed cities and those read from addresses.

    A city is read from an address that shows the case change before it and
    writes its state in capitals; in ``Old Townaustin, tx`` the case change stands
    before the neighbourhood.  A read that runs some other text into a listed city
    (``BPalo Alto``) is left out, one that has a listed city as its last word
    (``Great View`` beside ``View``) is a city of its own.
    """
    read = best_business_rows(business).where(address.state_in_capitals("full_address")).select(
        _city_key(address.city("full_address")).alias("city_key"),
        address.state("full_address").alias("state"),
    ).where(F.col("city_key").isNotNull() & ~F.col("city_key").rlike(r"\d")).distinct()
    learned = read.withColumn("city", F.initcap("city_key"))
    if cities is None:
        return learned
    listed = _listed_cities(cities)
    ended = _longest_ending(read.withColumnRenamed("city_key", "_head"), listed)
    covered = ended.where(~F.endswith("_head", F.concat(F.lit(" "), "city_key"))).select(
        F.col("_head").alias("city_key"), "state")
    return listed.unionByName(learned.join(covered, ["city_key", "state"], "left_anti"))


def business_cities(business: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """``business_id, city, state``: the longest known city ending the address head.

    The head is the address before ``, ST code``.  ``cities`` is a list of places
    (``name``, ``state``); see :func:`known_cities` for those added to it.  A
    business with a state whose city is not recognised has a null city.
    """
    rows = best_business_rows(business).select(
        "business_id",
        address.state("full_address").alias("state"),
        _city_key(F.regexp_replace(F.rtrim("full_address"), address.POSTAL_TAIL, "")).alias("_head"),
    ).where(F.col("state").isNotNull())
    # The names are read three times (lengths, size check, join), and each time
    # would parse every address again.
    known = known_cities(business, cities).checkpoint()
    named = _longest_ending(rows, known).select("business_id", "city")
    return rows.select("business_id", "state").join(named, "business_id", "left")


def businesses_by_city(review: DataFrame, business: DataFrame,
                       cities: DataFrame | None = None) -> DataFrame:
    """Per (city, state): businesses, their review rows, rated rows and mean stars.

    Cities are those of the list ``cities``, shown as written there, and others
    read from the addresses, in title case (see :func:`business_cities`).
    Businesses whose city cannot be recognised are in a row with a null city, one
    for each state, so the counts add up to those by state.
    """
    joined = business_cities(business, cities).join(_per_business_reviews(review), "business_id", "left")
    return joined.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("review_count"),
        F.coalesce(F.sum("_rated"), F.lit(0)).cast("long").alias("rated_count"),
        (F.sum("_sum") / F.sum("_rated")).alias("avg_stars"),
    )
