"""Every query as a function of ``(spark, tables_dir)``.

``tables_dir`` is a warehouse folder holding one parquet table per name
(``business``, ``review``, ``member``, ``city``, ``category``, ``review_lines``,
``business_lines``).
Each function reads the tables it needs and returns a lazy DataFrame, except
where the query's meaning includes writing files (sinks, stages, streams):
those write under a fresh folder of the shared root (``spark.checkpoint.dir``)
and return the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators.aggregates import distinct_keys, one_row_per_key
from ratingscope.operators.filters import filter_contains, filter_min_fields, project_fields
from ratingscope.operators.joins import join_broadcast_semi, join_one_per_key
from ratingscope.operators.ranking import sort_by_key, top_k
from ratingscope.operators.sets import union_tagged
from ratingscope.plans import (
    adjusted,
    approx,
    categories,
    current,
    geography,
    history,
    landing,
    location,
    pairs,
    prediction,
    quality,
    recommendations,
    reports,
    summaries,
)
from ratingscope.session import run_folder
from ratingscope.sources import tables
from ratingscope.sources.delimited import parse_business, parse_review, read_lines
from ratingscope.sources.published import PublishedTable
from ratingscope.sources.sinks import materialize, write_key_value
from ratingscope.streaming import landing as streams


def _review(spark: SparkSession, d: str) -> DataFrame:
    return tables.review(spark, d)


def _business(spark: SparkSession, d: str) -> DataFrame:
    return tables.business(spark, d)


# --- the four core reports -------------------------------------------------

def businesses_in_location(spark: SparkSession, tables_dir: str,
                           term: str = reports.DEFAULT_LOCATION) -> DataFrame:
    """Business rows whose address contains ``term``, repeats kept, ordered by id."""
    return reports.businesses_in_location(_business(spark, tables_dir), term)


def top_rated_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the best mean stars, ties by id."""
    return reports.top_rated_businesses(_review(spark, tables_dir), k)


def top_rated_business_details(spark: SparkSession, tables_dir: str, k: int = 10,
                               on_missing: str = "error") -> DataFrame:
    """The ``k`` best-rated businesses with address and categories, ordered by id."""
    return reports.top_rated_business_details(
        _review(spark, tables_dir), _business(spark, tables_dir), k, on_missing
    )


def reviews_in_location(spark: SparkSession, tables_dir: str,
                        term: str = reports.DEFAULT_REVIEW_LOCATION) -> DataFrame:
    """User and stars of every review of a business at ``term``, by user then stars."""
    return reports.reviews_in_location(_review(spark, tables_dir), _business(spark, tables_dir),
                                       term)


def format_report(spark: SparkSession, tables_dir: str, sep: str = "\t") -> DataFrame:
    """The detailed top-rated rows rendered as report lines."""
    details = reports.top_rated_business_details(
        _review(spark, tables_dir), _business(spark, tables_dir), 10, "drop"
    )
    return reports.format_report(details, sep)


# --- scans and sinks --------------------------------------------------------

def scan_business(spark: SparkSession, tables_dir: str, on_short: str = "error") -> DataFrame:
    """Landed business lines read as business rows."""
    return parse_business(tables.business_lines(spark, tables_dir), on_short=on_short)


def scan_review(spark: SparkSession, tables_dir: str, on_short: str = "drop") -> DataFrame:
    """Landed review lines read as review rows with numeric stars; short lines skipped."""
    return parse_review(tables.review_lines(spark, tables_dir), typed=True, on_short=on_short)


def scan_review_untyped(spark: SparkSession, tables_dir: str, on_short: str = "drop") -> DataFrame:
    """Landed review lines read as review rows with stars as written; short lines skipped."""
    return parse_review(tables.review_lines(spark, tables_dir), typed=False, on_short=on_short)


def sink_key_value(spark: SparkSession, tables_dir: str, mode: str = "errorifexists") -> DataFrame:
    """The top-rated ranking written as key-value text, then read back line by line."""
    path = run_folder(spark, "top-rated-text")
    write_key_value(reports.top_rated_businesses(_review(spark, tables_dir)), path,
                    "business_id", "avg_stars", mode=mode)
    return read_lines(spark, path)


def materialize_stage(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per-business averages stored as a stage table, read back and ranked."""
    stored = materialize(reports.business_averages(_review(spark, tables_dir)),
                         run_folder(spark, "business-averages"))
    return top_k(stored, "avg_stars", "business_id", k)


# --- operators on the review tables -------------------------------------------

def filter_contains_address(spark: SparkSession, tables_dir: str,
                            term: str = "Stanford") -> DataFrame:
    """Business rows whose address contains ``term``."""
    return filter_contains(_business(spark, tables_dir), "full_address", term)


def filter_min_fields_lines(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Landed review lines with at least ``n`` fields, unchanged."""
    lines = tables.review_lines(spark, tables_dir)
    return filter_min_fields(lines, n).select("line_id", "line")


def project_review_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and stars of every review with a constant ``kind`` column."""
    return project_fields(_review(spark, tables_dir), ["user_id", "stars"], {"kind": "review"})


def join_one_per_key_ratings(spark: SparkSession, tables_dir: str,
                             on_missing: str = "drop") -> DataFrame:
    """Per-business mean stars joined to one business row per id."""
    ratings = reports.business_averages(_review(spark, tables_dir))
    business = _business(spark, tables_dir).select("business_id", "full_address", "categories")
    joined = join_one_per_key(ratings, business, "business_id", on_missing)
    return joined.select("business_id", "avg_stars", "full_address", "categories")


def join_broadcast_semi_reviews(spark: SparkSession, tables_dir: str,
                                term: str = "Palo Alto") -> DataFrame:
    """Reviews of businesses whose address contains ``term``."""
    keys = filter_contains(_business(spark, tables_dir), "full_address", term)
    return join_broadcast_semi(_review(spark, tables_dir), keys, "business_id")


def average_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count and mean of non-null stars per business."""
    return summaries.stars_average_by_business(_review(spark, tables_dir))


def one_row_per_key_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One business row per id: the greatest ``(full_address, categories)``."""
    return one_row_per_key(_business(spark, tables_dir), "business_id",
                           ["full_address", "categories"])


def distinct_keys_in_location(spark: SparkSession, tables_dir: str,
                              term: str = "Stanford") -> DataFrame:
    """Distinct ids of businesses whose address contains ``term``."""
    return distinct_keys(filter_contains(_business(spark, tables_dir), "full_address", term),
                         "business_id")


def top_k_highest_star(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest single rating, ties by id."""
    return summaries.highest_star_top_k(_review(spark, tables_dir), k)


def sort_reviews_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and stars of every review, ordered by user then stars."""
    review = _review(spark, tables_dir).select("user_id", "stars", "review_id")
    return sort_by_key(review, "user_id", spread_by="review_id")


def union_tagged_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-rated rows and all business rows in one table, tagged by origin."""
    ranked = reports.top_rated_businesses(_review(spark, tables_dir))
    business = _business(spark, tables_dir).select("business_id", "full_address", "categories")
    tagged = union_tagged([ranked, business], "source")
    return tagged.select("business_id", "avg_stars", "full_address", "categories", "source")


# --- landed files ------------------------------------------------------------

def businesses_in_location_from_files(spark: SparkSession, tables_dir: str,
                                      term: str = reports.DEFAULT_LOCATION) -> DataFrame:
    """The location lookup straight from landed business lines."""
    return landing.businesses_in_location_from_files(tables.business_lines(spark, tables_dir), term)


def top_rated_from_review_files(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-rated ranking straight from landed review lines."""
    return landing.top_rated_from_review_files(tables.review_lines(spark, tables_dir), k)


def top_rated_details_from_files(spark: SparkSession, tables_dir: str, k: int = 10,
                                 on_short: str = "error", on_missing: str = "error") -> DataFrame:
    """The detailed top-rated report straight from landed lines."""
    return landing.top_rated_details_from_files(
        tables.review_lines(spark, tables_dir), tables.business_lines(spark, tables_dir),
        k, on_short, on_missing,
    )


def reviews_in_location_from_files(spark: SparkSession, tables_dir: str,
                                   term: str = reports.DEFAULT_REVIEW_LOCATION,
                                   on_short: str = "error") -> DataFrame:
    """Reviews at a location straight from landed lines, stars as written."""
    return landing.reviews_in_location_from_files(
        tables.business_lines(spark, tables_dir), tables.review_lines(spark, tables_dir),
        term, on_short,
    )


def load_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed review lines as typed review rows."""
    return landing.load_review_files(tables.review_lines(spark, tables_dir))


def review_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid landed review lines with the first check they fail."""
    return landing.review_line_quarantine(tables.review_lines(spark, tables_dir))


def load_business_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed business lines as business rows."""
    return landing.load_business_files(tables.business_lines(spark, tables_dir))


def late_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review files that arrived after the date in their name."""
    return landing.late_review_files(tables.review_lines(spark, tables_dir))


def late_business_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed business files that arrived after the date in their name."""
    return landing.late_business_files(tables.business_lines(spark, tables_dir))


def business_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed business lines without two fields or an id."""
    return landing.business_line_quarantine(tables.business_lines(spark, tables_dir))


def redelivered_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review lines that repeat an earlier line verbatim."""
    return landing.redelivered_review_lines(tables.review_lines(spark, tables_dir))


def review_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table after merging the newest valid landed line per review id."""
    return landing.review_upsert(_review(spark, tables_dir), tables.review_lines(spark, tables_dir))


def business_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business table after merging the newest valid landed line per business id."""
    return landing.business_upsert(_business(spark, tables_dir),
                                   tables.business_lines(spark, tables_dir))


def business_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose newest landed address differs from the held one."""
    return landing.business_address_changes(_business(spark, tables_dir),
                                            tables.business_lines(spark, tables_dir))


def top_rated_after_merge(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-rated ranking over the review table merged with landed lines."""
    merged = landing.review_upsert(_review(spark, tables_dir),
                                   tables.review_lines(spark, tables_dir))
    return summaries.top_rated_after_merge(merged, k)


def business_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean stars of each business as known at each month's end."""
    return history.business_rating_history(_review(spark, tables_dir), tables.review_lines(spark, tables_dir))


def business_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each business's address and categories, and when it held."""
    return history.business_version_history(_business(spark, tables_dir), tables.business_lines(spark, tables_dir))


def publish_current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge both landing feeds, publish the reviews with all details, and read them back."""
    folder = run_folder(spark, "current-reviews")
    current.publish_current_reviews(
        _review(spark, tables_dir), _business(spark, tables_dir), tables.member(spark, tables_dir),
        tables.review_lines(spark, tables_dir), tables.business_lines(spark, tables_dir), folder,
    )
    return PublishedTable(spark, f"{folder}/reviews").read()


# --- streaming ------------------------------------------------------------------

def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.landed_line_stream(spark, tables.table_path(tables_dir, "review_lines"))


def restartable_review_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed review lines into a typed table; return that table."""
    root = run_folder(spark, "review-load")
    queries = streams.start_review_load(_lines_stream(spark, tables_dir), f"{root}/typed",
                                        f"{root}/quarantine", f"{root}/_checkpoints")
    streams.run_to_completion(queries)
    return spark.read.parquet(f"{root}/typed")


def streaming_review_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed review lines into a quarantine of invalid lines; return it."""
    root = run_folder(spark, "review-quarantine")
    query = streams.start_review_quarantine(_lines_stream(spark, tables_dir), f"{root}/out",
                                            f"{root}/_checkpoint")
    streams.run_to_completion(query)
    return spark.read.parquet(f"{root}/out")


def streaming_reviews_in_location(spark: SparkSession, tables_dir: str,
                                  term: str = "Stanford") -> DataFrame:
    """Drain the landed review lines, keeping valid reviews of businesses at ``term``."""
    root = run_folder(spark, "reviews-in-location")
    query = streams.start_reviews_in_location(_lines_stream(spark, tables_dir),
                                              _business(spark, tables_dir), term,
                                              f"{root}/out", f"{root}/_checkpoint")
    streams.run_to_completion(query)
    return spark.read.parquet(f"{root}/out")


def streaming_business_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed review lines into a rolling per-business summary; return it."""
    root = run_folder(spark, "rating-summary")
    query = streams.start_business_rating_summary(_lines_stream(spark, tables_dir),
                                                  f"{root}/summary", f"{root}/_checkpoint")
    streams.run_to_completion(query)
    return PublishedTable(spark, f"{root}/summary").read()


def streaming_top_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Drain the landed review lines into a rolling top ``k``; return the last one published."""
    root = run_folder(spark, "top-rated")
    query = streams.start_top_rated(_lines_stream(spark, tables_dir), f"{root}/top",
                                    f"{root}/_checkpoint", k)
    streams.run_to_completion(query)
    return top_k(PublishedTable(spark, f"{root}/top").read(), "avg_stars", "business_id", k)


def reviews_landed_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed review lines into per-UTC-day counts; return them."""
    root = run_folder(spark, "landed-per-day")
    query = streams.start_reviews_landed_per_day(_lines_stream(spark, tables_dir),
                                                 f"{root}/days", f"{root}/_checkpoint")
    streams.run_to_completion(query)
    return PublishedTable(spark, f"{root}/days").read()


# --- summaries and rankings -------------------------------------------------------

def business_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: review and rated counts, mean, lowest, highest stars, reviewers."""
    return summaries.business_rating_summary(_review(spark, tables_dir))


def user_review_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: reviews written, businesses rated and mean stars given."""
    return summaries.user_review_activity(_review(spark, tables_dir))


def star_histogram_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows per (business, stars) pair."""
    return summaries.star_histogram_by_business(_review(spark, tables_dir))


def global_star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows per stars value and each value's share."""
    return summaries.global_star_distribution(_review(spark, tables_dir))


def most_reviewed_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most review rows, ties by id."""
    return summaries.most_reviewed_businesses(_review(spark, tables_dir), k)


def top_reviewers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most review rows, ties by id."""
    return summaries.top_reviewers(_review(spark, tables_dir), k)


def top_rated_with_min_reviews(spark: SparkSession, tables_dir: str, k: int = 10,
                               m: int = 20) -> DataFrame:
    """The ``k`` best by mean stars among businesses with at least ``m`` ratings."""
    return summaries.top_rated_with_min_reviews(_review(spark, tables_dir), k, m)


def ranked_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reviewed business with its unique rank in mean stars."""
    return summaries.ranked_businesses(_review(spark, tables_dir))


def member_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member profile: name, url, reviews written and mean stars given."""
    return summaries.member_review_summary(tables.member(spark, tables_dir),
                                           _review(spark, tables_dir))


def top_rated_business_reviewers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Review rows of the ``k`` best-rated businesses with profile names."""
    return summaries.top_rated_business_reviewers(_review(spark, tables_dir),
                                                  tables.member(spark, tables_dir), k)


# --- data quality -------------------------------------------------------------------

def duplicate_business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids on several rows, with row and version counts."""
    return quality.duplicate_business_report(_business(spark, tables_dir))


def conflicting_business_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of businesses whose rows disagree, with its copies."""
    return quality.conflicting_business_versions(_business(spark, tables_dir))


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids on several rows, with row and version counts."""
    return quality.duplicate_reviews(_review(spark, tables_dir))


def distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows with exact repeats collapsed."""
    return quality.distinct_reviews(_review(spark, tables_dir))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows whose business has no business row."""
    return quality.orphan_reviews(_review(spark, tables_dir), _business(spark, tables_dir))


def unreviewed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids no review refers to."""
    return quality.unreviewed_businesses(_business(spark, tables_dir), _review(spark, tables_dir))


def reviews_without_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows whose user has no member profile."""
    return quality.reviews_without_member(_review(spark, tables_dir),
                                          tables.member(spark, tables_dir))


# --- locations ------------------------------------------------------------------------

def businesses_in_location_any_case(spark: SparkSession, tables_dir: str,
                                    term: str = "Palo Alto") -> DataFrame:
    """Business rows whose address contains ``term`` in any letter case."""
    return location.businesses_in_location_any_case(_business(spark, tables_dir), term)


def distinct_reviewers_in_location(spark: SparkSession, tables_dir: str,
                                   term: str = "Stanford") -> DataFrame:
    """Distinct users who reviewed a business at ``term``."""
    return location.distinct_reviewers_in_location(_review(spark, tables_dir),
                                                   _business(spark, tables_dir), term)


def reviewer_average_in_location(spark: SparkSession, tables_dir: str,
                                 term: str = "Stanford") -> DataFrame:
    """Per user: reviews of businesses at ``term`` and their mean stars."""
    return location.reviewer_average_in_location(_review(spark, tables_dir),
                                                 _business(spark, tables_dir), term)


def location_reviewers_with_profiles(spark: SparkSession, tables_dir: str,
                                     term: str = "Stanford") -> DataFrame:
    """Reviews of businesses at ``term`` with reviewer name and url."""
    return location.location_reviewers_with_profiles(
        _review(spark, tables_dir), _business(spark, tables_dir),
        tables.member(spark, tables_dir), term,
    )


def location_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location term: businesses, reviews and mean stars."""
    return location.location_rating_summary(_review(spark, tables_dir),
                                            _business(spark, tables_dir))


def top_rated_in_location(spark: SparkSession, tables_dir: str, term: str = "Palo Alto",
                          k: int = 10) -> DataFrame:
    """The ``k`` best by mean stars among businesses at ``term``."""
    return location.top_rated_in_location(_review(spark, tables_dir),
                                          _business(spark, tables_dir), term, k)


def multi_location_top_rated(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Ranks 1 to ``k`` by mean stars within each location term."""
    return location.multi_location_top_rated(_review(spark, tables_dir),
                                             _business(spark, tables_dir), k=k)


# --- places and categories ------------------------------------------------------------

def rating_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: businesses, reviews and mean stars."""
    return geography.rating_by_state(_review(spark, tables_dir), _business(spark, tables_dir))


def rating_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal code: businesses, reviews and mean stars."""
    return geography.rating_by_postal_code(_review(spark, tables_dir),
                                           _business(spark, tables_dir))


def top_rated_by_state(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Ranks 1 to ``k`` by mean stars within each state."""
    return geography.top_rated_by_state(_review(spark, tables_dir), _business(spark, tables_dir),
                                        k)


def businesses_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and state: businesses, reviews and mean stars."""
    return geography.businesses_by_city(_review(spark, tables_dir), _business(spark, tables_dir),
                                        tables.city(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses per category name."""
    return categories.category_counts(_business(spark, tables_dir),
                                      tables.category(spark, tables_dir))


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category name: businesses, reviews and mean stars."""
    return categories.category_rating_summary(_review(spark, tables_dir),
                                              _business(spark, tables_dir),
                                              tables.category(spark, tables_dir))


def top_rated_by_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Ranks 1 to ``k`` by mean stars within each category."""
    return categories.top_rated_by_category(_review(spark, tables_dir),
                                            _business(spark, tables_dir), k,
                                            tables.category(spark, tables_dir))


# --- approximate answers, pairs and prediction ---------------------------------------------

def approx_distinct_reviewers_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return approx.approx_distinct_reviewers_by_business(_review(spark, tables_dir))


def approx_distinct_reviewers_in_location(spark: SparkSession, tables_dir: str,
                                          term: str = "Stanford") -> DataFrame:
    """Estimated distinct users who reviewed a business at ``term``."""
    return approx.approx_distinct_reviewers_in_location(_review(spark, tables_dir),
                                                        _business(spark, tables_dir), term)


def approx_business_average_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-business mean stars."""
    return approx.approx_business_average_quantiles(_review(spark, tables_dir))


def approx_most_reviewed_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most-reviewed businesses with estimated counts, from one pass."""
    return approx.approx_most_reviewed_businesses(_review(spark, tables_dir), k)


def co_reviewed_business_pairs(spark: SparkSession, tables_dir: str,
                               min_users: int = 3) -> DataFrame:
    """Business pairs with at least ``min_users`` shared reviewers."""
    return pairs.co_reviewed_business_pairs(_review(spark, tables_dir), min_users)


def review_star_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row with stars predicted from the other ratings."""
    return prediction.review_star_prediction(_review(spark, tables_dir))


def adjusted_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars of each business, plain and freed from its reviewers' leniency."""
    return adjusted.adjusted_business_ratings(_review(spark, tables_dir))


def business_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` unreviewed businesses that each reviewer would probably rate highest."""
    return recommendations.business_recommendations(_review(spark, tables_dir), _business(spark, tables_dir), k)
