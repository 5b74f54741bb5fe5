"""Reports about the businesses at one or more locations.

A business qualifies for a location term when at least one of its rows has an
address containing the term (exact, case-sensitive substring).  Qualifying ids
are distinct, so repeated business rows never multiply reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.filters import filter_contains_any_case, project_fields
from ratingscope.operators.joins import join_broadcast_semi, maybe_broadcast
from ratingscope.operators.ranking import top_k, top_k_per_group
from ratingscope.plans.reports import business_averages, location_business_rows
from ratingscope.plans.summaries import member_profiles

DEFAULT_TERMS = ("Palo Alto", "Stanford", "Seattle", "Las Vegas")


def businesses_in_location_any_case(business: DataFrame, term: str = "Palo Alto") -> DataFrame:
    """Business rows whose address contains ``term`` in any letter case, repeats kept."""
    matched = filter_contains_any_case(business, "full_address", term)
    return project_fields(matched, ["business_id"], {"location": term})


def location_reviews(review: DataFrame, business: DataFrame, term: str) -> DataFrame:
    """Review rows of businesses qualifying for ``term``, repeats kept."""
    return join_broadcast_semi(review, location_business_rows(business, term), "business_id")


def distinct_reviewers_in_location(review: DataFrame, business: DataFrame,
                                   term: str = "Stanford") -> DataFrame:
    """Distinct non-null users with a review of a business qualifying for ``term``."""
    reviews = location_reviews(review, business, term)
    return reviews.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def reviewer_average_in_location(review: DataFrame, business: DataFrame,
                                 term: str = "Stanford") -> DataFrame:
    """Per user: reviews of businesses qualifying for ``term`` and their mean stars."""
    reviews = location_reviews(review, business, term).where(F.col("user_id").isNotNull())
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_stars")
    )


def location_reviewers_with_profiles(review: DataFrame, business: DataFrame, member: DataFrame,
                                     term: str = "Stanford") -> DataFrame:
    """Reviews of businesses qualifying for ``term`` with the reviewer's name and url.

    Member rows are deduplicated first, so a review never matches two
    profiles; reviews without a profile keep null name and url.
    """
    reviews = location_reviews(review, business, term)
    profiles = member_profiles(member).select("user_id", "name", "url")
    # The member rows as given bound the profiles and are measured without
    # the deduplicating shuffle.
    bound = member.select("user_id", "name", "url")
    joined = reviews.join(maybe_broadcast(profiles, bound=bound), "user_id", "left")
    return joined.select("review_id", "user_id", "name", "url", "stars")


def term_business_ids(business: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Distinct ``(term, business_id)`` pairs for every term an address contains.

    One scan of the business table tests all terms at once.
    """
    address = F.col("full_address")
    matched = F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: address.contains(t))
    return (
        business.where(address.isNotNull())
        .select(F.explode(matched).alias("term"), "business_id")
        .distinct()
    )


def _reviews_of(review: DataFrame, business: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Review rows of businesses whose address contains any of ``terms``.

    A plain semi-join, with no measured size check.  The key side is a filter
    over the business scan (pushed into parquet), so Catalyst broadcasts it
    when the business side is estimated small, and otherwise the shuffled
    join gets a runtime Bloom filter built from it, so only the matching
    reviews are shuffled; adaptive execution can still switch to a broadcast
    once the ids' real size is known.
    """
    address = F.col("full_address")
    matches_any = F.lit(False)
    for t in terms:
        matches_any = matches_any | address.contains(t)
    ids = business.where(matches_any).select("business_id")
    return review.join(ids, "business_id", "left_semi")


def location_rating_summary(review: DataFrame, business: DataFrame,
                            terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Per term: qualifying businesses, their review rows and mean stars.

    Reviews are first cut to businesses matching any term, then reduced to
    one row per business before they meet the terms, so only the locations'
    reviews are aggregated and the hot businesses never skew the join.  Every
    term gets a row, also when nothing matches.
    """
    pairs = term_business_ids(business, terms)
    matching = _reviews_of(review, business, terms)
    per_business = matching.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("stars").alias("_sum"),
        F.count("stars").alias("_rated"),
    )
    joined = pairs.join(per_business, "business_id", "left")
    per_term = joined.groupBy("term").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("review_count"),
        (F.sum("_sum") / F.sum("_rated")).alias("avg_stars"),
    )
    all_terms = business.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    result = all_terms.join(per_term, "term", "left")
    return result.select(
        "term",
        F.coalesce("business_count", F.lit(0)).cast("long").alias("business_count"),
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        "avg_stars",
    )


def top_rated_in_location(review: DataFrame, business: DataFrame, term: str = "Palo Alto",
                          k: int = 10) -> DataFrame:
    """Top ``k`` by mean stars among businesses qualifying for ``term``.

    Reviews are cut to the qualifying businesses before they are averaged, so
    only the location's reviews are aggregated; without a broadcast, the
    semi-join's shuffle on business_id is the one the average needs anyway.
    """
    rated = business_averages(location_reviews(review, business, term))
    return top_k(rated.where(F.col("avg_stars").isNotNull()), "avg_stars", "business_id", k)


def multi_location_top_rated(review: DataFrame, business: DataFrame,
                             terms: Sequence[str] = DEFAULT_TERMS, k: int = 3) -> DataFrame:
    """For each term, ranks 1 to ``k`` of qualifying businesses by mean stars.

    Reviews are cut to businesses matching any term before they are averaged.
    """
    terms_of = term_business_ids(business, terms)
    rated = business_averages(_reviews_of(review, business, terms)).where(
        F.col("avg_stars").isNotNull())
    pairs = terms_of.join(rated, "business_id", "inner")
    ranked = top_k_per_group(pairs, "term", "avg_stars", "business_id", k)
    return ranked.select("term", F.col("rank").cast("int"), "business_id", "avg_stars")
