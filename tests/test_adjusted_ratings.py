"""Adjusted ratings against an exact solution of the same least squares problem."""

from __future__ import annotations

import numpy as np
import pytest

from ratingscope.plans import adjusted
from ratingscope.sources import tables


def exact_ratings(rows: list[tuple]) -> dict[str, tuple[int, float, float]]:
    """business_id -> rated count, plain mean and adjusted stars, from the normal equations."""
    rows = [(user, business, stars) for user, business, stars in rows if business is not None and stars is not None]
    businesses = sorted({business for _, business, _ in rows})
    users = sorted({user for user, _, _ in rows if user is not None})
    place = {("b", b): k for k, b in enumerate(businesses)}
    place |= {("u", u): len(businesses) + k for k, u in enumerate(users)}
    mean = np.mean([stars for *_, stars in rows])
    left, right = np.eye(len(place)) * adjusted.PENALTY, np.zeros(len(place))
    for user, business, stars in rows:
        own = [place["b", business]] + ([] if user is None else [place["u", user]])
        for i in own:
            right[i] += stars - mean
            left[i, own] += 1
    offsets = np.linalg.solve(left, right)
    by_business = {b: [stars for _, other, stars in rows if other == b] for b in businesses}
    return {b: (len(by_business[b]), np.mean(by_business[b]), mean + offsets[place["b", b]]) for b in businesses}


def found_ratings(review):
    rows = adjusted.adjusted_business_ratings(review).collect()
    return {r.business_id: (r.rated_count, r.avg_stars, r.adjusted_stars) for r in rows}


def assert_close(found, exact):
    assert found.keys() == exact.keys()
    for business, (count, mean, stars) in exact.items():
        assert found[business][0] == count
        assert found[business][1] == pytest.approx(mean)
        assert found[business][2] == pytest.approx(stars, abs=adjusted.TOLERANCE)


def test_odd_reviews_equal_the_exact_solution(spark, odd_dir):
    review = tables.review(spark, odd_dir).where("crc32(cast(business_id as binary)) % 3 = 0 or business_id is null")
    exact = exact_ratings([tuple(r) for r in review.select("user_id", "business_id", "stars").collect()])
    assert len(exact) > 50
    assert_close(found_ratings(review), exact)
    assert_close(found_ratings(review.repartition(5, "stars")), exact)


def test_a_harsh_reviewers_businesses_gain(spark):
    schema = "user_id string, business_id string, stars double"
    rows = [("harsh", f"shared{k}", 1.0) for k in range(20)] + [("kind", f"shared{k}", 4.0) for k in range(20)]
    rows += [("harsh", "only harsh", 2.0), ("kind", "only kind", 3.0), (None, "no user", 3.0), (None, "no user", 3.0)]
    rows += [("kind", None, 1.0), ("kind", "no stars", None)]
    found = found_ratings(spark.createDataFrame(rows, schema))
    assert_close(found, exact_ratings(rows))
    assert found["only harsh"][2] > found["only kind"][2]


def test_no_reviews_give_no_ratings(spark):
    assert found_ratings(spark.createDataFrame([], "user_id string, business_id string, stars double")) == {}


def test_offsets_reach_the_pairs_without_the_driver(spark):
    pairs = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 2, 3)], "user long, business long, n long")
    links = adjusted._Pairs(pairs)
    try:
        values = spark.createDataFrame([(1, 0.5), (2, 1.0)], "business long, value double")
        means = links.user_means(values)
        back = links.business_sums(means, "value")
        assert "Broadcast" not in back._jdf.queryExecution().toString()
        assert {r.user: r.value for r in means.collect()} == pytest.approx({1: 1.5 / 4, 2: 3 / 5})
        assert {r.business: r.value for r in back.collect()} == pytest.approx({1: 1.5 / 4, 2: 1.5 / 4 + 9 / 5})
    finally:
        links.release()
