"""Reviews brought up to date and joined with what is known of businesses and reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratingscope.operators.aggregates import one_row_per_key
from ratingscope.operators.joins import maybe_broadcast
from ratingscope.plans.landing import (
    business_line_quarantine,
    business_upsert,
    review_line_quarantine,
    review_upsert,
)
from ratingscope.plans.reports import best_business_rows
from ratingscope.sources.published import PublishedTable


def current_reviews(review: DataFrame, business: DataFrame, member: DataFrame,
                    review_lines: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Every review after merging both landing feeds, with business and reviewer details.

    Businesses with several rows lend their greatest one, so details never multiply
    reviews.  Details of a business or reviewer without a row are null.
    """
    current = business_upsert(business, business_lines)
    listings = maybe_broadcast(best_business_rows(current), bound=current)
    profiles = maybe_broadcast(one_row_per_key(member.select("user_id", "name", "url"), "user_id", ["name", "url"]),
                               bound=member.select("user_id", "name", "url"))
    reviews = review_upsert(review, review_lines)
    return reviews.join(listings, "business_id", "left").join(profiles, "user_id", "left").select(
        "review_id", "user_id", "business_id", "stars", "full_address", "categories", "name", "url"
    )


def publish_current_reviews(review: DataFrame, business: DataFrame, member: DataFrame, review_lines: DataFrame,
                            business_lines: DataFrame, folder: str) -> dict[str, bool]:
    """Publish the current reviews under ``folder``, and the invalid lines of both feeds.

    The tables are ``reviews``, ``rejected_review_lines`` and
    ``rejected_business_lines``, each to be read with
    :class:`ratingscope.sources.published.PublishedTable`.  A rerun with the same
    lines leaves them as they are.  Returns which of them changed.
    """
    found = {
        "rejected_review_lines": review_line_quarantine(review_lines),
        "rejected_business_lines": business_line_quarantine(business_lines),
        "reviews": current_reviews(review, business, member, review_lines, business_lines),
    }
    return {name: PublishedTable(review.sparkSession, f"{folder}/{name}").replace(table)
            for name, table in found.items()}
