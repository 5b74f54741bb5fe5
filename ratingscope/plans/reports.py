"""The four core reports: location lookup, top rated, top rated with details,
and reviews at a location.

Each exists as a lazy DataFrame query here and as a stand-alone job in
:mod:`ratingscope.jobs` that reads input paths and writes text output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.text import double_text
from ratingscope.operators.aggregates import distinct_keys, mean_by_key, one_row_per_key
from ratingscope.operators.filters import filter_contains, project_fields
from ratingscope.operators.joins import join_broadcast_semi, join_one_per_key
from ratingscope.operators.ranking import sort_by_key, top_k
from ratingscope.sources.sinks import materialize

DEFAULT_LOCATION = "Palo Alto"
DEFAULT_REVIEW_LOCATION = "Stanford"


def businesses_in_location(business: DataFrame, term: str = DEFAULT_LOCATION) -> DataFrame:
    """Every business row whose address contains ``term``, as ``business_id, location``.

    The match is an exact, case-sensitive substring, so ``East Palo Alto``
    matches ``Palo Alto``.  A business row present n times gives n rows.
    Ordered by business_id.
    """
    matched = filter_contains(business, "full_address", term)
    return sort_by_key(project_fields(matched, ["business_id"], {"location": term}), "business_id")


def location_business_rows(business: DataFrame, term: str) -> DataFrame:
    """Business rows whose address contains ``term``, as the key side of a semi-join.

    Left as rows, not distinct ids: the semi-join takes the distinct ids only
    when it broadcasts them, and otherwise shuffles these rows as they are.
    """
    return filter_contains(business, "full_address", term).select("business_id")


def location_business_ids(business: DataFrame, term: str) -> DataFrame:
    """Distinct ids of businesses with at least one row whose address contains ``term``."""
    return distinct_keys(filter_contains(business, "full_address", term), "business_id")


def business_averages(review: DataFrame) -> DataFrame:
    """``business_id, avg_stars``: mean of non-null stars per non-null business_id."""
    return mean_by_key(review, "business_id", "stars", "avg_stars")


def top_rated_businesses(review: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best businesses by mean stars, ties by business_id ascending.

    No minimum number of reviews; a business whose stars are all null ranks
    after every other.  Output is in rank order.
    """
    return top_k(business_averages(review), "avg_stars", "business_id", k)


def best_business_rows(business: DataFrame) -> DataFrame:
    """One business row per id: the greatest ``(full_address, categories)``."""
    return one_row_per_key(
        business.select("business_id", "full_address", "categories"),
        "business_id",
        ["full_address", "categories"],
    )


def top_rated_business_details(review: DataFrame, business: DataFrame, k: int = 10,
                               on_missing: str = "error",
                               stage_path: str | None = None) -> DataFrame:
    """Address and categories of the ``k`` best-rated businesses, ordered by id.

    The ranking comes first and is final: a ranked id without a business row
    fails the job naming it (``on_missing="error"``) or is left out
    (``"drop"``), never replaced.  With ``stage_path`` the ranking is stored
    there and the join phase reads the stored copy.  The ``k`` ranked ids are
    broadcast to cut the business table down before it is collapsed to one
    row per id, so only matching business rows move.
    """
    ranked = top_rated_businesses(review, k)
    if stage_path:
        ranked = materialize(ranked, stage_path)
    candidates = business.join(F.broadcast(ranked.select("business_id")), "business_id", "left_semi")
    details = join_one_per_key(
        ranked, F.broadcast(best_business_rows(candidates)), "business_id", on_missing,
        collapse=False,
    )
    return details.select("business_id", "full_address", "categories", "avg_stars").orderBy(
        "business_id"
    )


def reviews_in_location(review: DataFrame, business: DataFrame,
                        term: str = DEFAULT_REVIEW_LOCATION) -> DataFrame:
    """``user_id, stars`` of every review of a business whose address contains ``term``.

    Repeated business rows never multiply reviews; repeated reviews each
    appear.  Ordered by user_id then stars, nulls first.
    """
    matched = join_broadcast_semi(review, location_business_rows(business, term), "business_id")
    return sort_by_key(matched.select("user_id", "stars", "review_id"), "user_id", spread_by="review_id")


def format_report(details: DataFrame, sep: str = "\t") -> DataFrame:
    """One report line per detailed row.

    The line is a space and a tab, then business_id, full_address and
    categories joined by ``sep``, a space and the average printed as the
    shortest exact decimal.  Null text prints as empty text.
    """
    body = F.concat_ws(
        sep,
        F.coalesce(F.col("business_id"), F.lit("")),
        F.coalesce(F.col("full_address"), F.lit("")),
        F.coalesce(F.col("categories"), F.lit("")),
    )
    return details.select(
        F.concat(F.lit(" \t"), body, F.lit(" "), double_text("avg_stars")).alias("line")
    )
