"""Invariants that relate queries to each other and to their inputs, at sf0.01."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ratingscope import warehouse
from ratingscope.plans import landing, location, reports
from ratingscope.sources import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rating_summary_counts_every_review_with_a_business(spark, sf001):
    total = warehouse.business_rating_summary(spark, sf001).agg(F.sum("review_count")).first()[0]
    assert total == tables.review(spark, sf001).where("business_id is not null").count()


def test_star_shares_sum_to_one(spark, sf001):
    share = warehouse.global_star_distribution(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(share - 1.0) < 1e-12


def test_union_row_count(spark, sf001):
    ranked = warehouse.top_rated_businesses(spark, sf001).count()
    assert warehouse.union_tagged_ratings(spark, sf001).count() == (
        ranked + tables.business(spark, sf001).count())


def test_ranks_up_to_ten_are_the_top_rated(spark, sf001):
    ranked = warehouse.ranked_businesses(spark, sf001).where("rank <= 10").orderBy("rank")
    top = warehouse.top_rated_businesses(spark, sf001)
    assert [(r.business_id, r.avg_stars) for r in ranked.collect()] == [
        (r.business_id, r.avg_stars) for r in top.collect()]
    ranks = [r.rank for r in warehouse.ranked_businesses(spark, sf001).select("rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_details_rank_the_same_ids(spark, sf001):
    details = {r.business_id for r in warehouse.top_rated_business_details(spark, sf001).collect()}
    top = {r.business_id for r in warehouse.top_rated_businesses(spark, sf001).collect()}
    assert details == top


def test_any_case_lookup_contains_the_exact_one(spark, sf001):
    exact = bag(warehouse.businesses_in_location(spark, sf001))
    any_case = bag(warehouse.businesses_in_location_any_case(spark, sf001))
    assert not exact - any_case


def test_doubling_business_changes_no_review_query(spark, sf001):
    review, business = tables.review(spark, sf001), tables.business(spark, sf001)
    doubled = business.unionByName(business)
    assert bag(location.location_reviews(review, doubled, "Palo Alto")) == bag(
        location.location_reviews(review, business, "Palo Alto"))
    assert bag(reports.top_rated_business_details(review, doubled)) == bag(
        reports.top_rated_business_details(review, business))


def test_merging_the_same_lines_again_changes_nothing(spark, sf001):
    review, business = tables.review(spark, sf001), tables.business(spark, sf001)
    lines, business_lines = tables.review_lines(spark, sf001), tables.business_lines(spark, sf001)
    once = landing.review_upsert(review, lines)
    assert bag(landing.review_upsert(once, lines)) == bag(once)
    once_b = landing.business_upsert(business, business_lines)
    assert bag(landing.business_upsert(once_b, business_lines)) == bag(once_b)


def test_every_landed_line_is_loaded_or_quarantined_once(spark, sf001):
    lines = tables.review_lines(spark, sf001)
    loaded = [r.line_id for r in landing.load_review_files(lines).select("line_id").collect()]
    rejected = [r.line_id for r in landing.review_line_quarantine(lines).select("line_id").collect()]
    assert len(set(loaded) | set(rejected)) == len(loaded) + len(rejected) == lines.count()


def test_reordering_reviews_changes_no_ranking(spark, sf001):
    review = tables.review(spark, sf001)
    shuffled = review.repartition(11, F.rand(5))
    assert reports.top_rated_businesses(shuffled).collect() == reports.top_rated_businesses(
        review).collect()
