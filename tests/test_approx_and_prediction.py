"""Approximate answers checked against exact counts; predictions against held-out accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratingscope import warehouse
from ratingscope.plans import prediction
from ratingscope.plans.reports import business_averages, location_business_ids
from ratingscope.sources import tables


def test_distinct_reviewers_by_business_within_bounds(spark, sf001):
    review = tables.review(spark, sf001)
    exact = review.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.countDistinct("user_id").alias("exact"))
    approx = warehouse.approx_distinct_reviewers_by_business(spark, sf001)
    pairs = [(r.exact, r.approx_reviewers) for r in exact.join(approx, "business_id").collect()]
    assert len(pairs) == exact.count() == approx.count()
    within_5 = sum(1 for e, a in pairs if abs(a - e) <= math.ceil(0.05 * e))
    assert within_5 >= 0.99 * len(pairs)
    for e, a in pairs:
        assert abs(a - e) <= (2 if e < 20 else 0.15 * e)


def test_distinct_reviewers_in_location_within_bounds(spark, sf001):
    review, business = tables.review(spark, sf001), tables.business(spark, sf001)
    exact = (review.join(location_business_ids(business, "Stanford"), "business_id", "left_semi")
             .where(F.col("user_id").isNotNull()).select("user_id").distinct().count())
    (row,) = warehouse.approx_distinct_reviewers_in_location(spark, sf001).collect()
    assert row.term == "Stanford"
    assert abs(row.approx_users - exact) <= max(2 if exact < 50 else 0, 0.03 * exact)


def test_average_quantiles_within_rank_error(spark, sf001):
    means = sorted(r.avg_stars for r in business_averages(tables.review(spark, sf001)).collect()
                   if r.avg_stars is not None)
    n = len(means)
    for row in warehouse.approx_business_average_quantiles(spark, sf001).collect():
        target = math.ceil(row.p * n)
        positions = [i + 1 for i, m in enumerate(means) if m == row.avg_stars]
        assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_most_reviewed_includes_every_heavy_business(spark, sf001):
    review = tables.review(spark, sf001).where(F.col("business_id").isNotNull())
    n = review.count()
    exact = {r.business_id: r["count"] for r in review.groupBy("business_id").count().collect()}
    got = {r.business_id: r.est_count for r in
           warehouse.approx_most_reviewed_businesses(spark, sf001).collect()}
    for business_id, count in exact.items():
        if count >= n / 10:
            assert business_id in got
    for business_id, est in got.items():
        assert abs(est - exact[business_id]) <= 0.001 * n


def test_prediction_beats_global_mean_on_held_out_rows(spark, sf001):
    review = tables.review(spark, sf001)
    predicted = prediction.review_star_prediction(review)
    assert predicted.count() == review.count()
    bounds = predicted.agg(F.min("predicted_stars"), F.max("predicted_stars")).first()
    assert 1.0 <= bounds[0] and bounds[1] <= 5.0
    model = prediction.prediction_rmse(predicted).first().rmse
    # The same leave-one-out evaluation with no user or business offsets.
    baseline = prediction.prediction_rmse(
        prediction.review_star_prediction(review, user_damping=1e12, business_damping=1e12)
    ).first().rmse
    assert model < baseline


def test_predictions_match_a_brute_force_leave_one_out(spark):
    # Made-up review rows: repeats, a row without stars, without a user and
    # without a business.
    rows = [
        ("r1", "u1", "b1", 5.0), ("r2", "u1", "b2", 3.0), ("r3", "u2", "b1", 4.0),
        ("r4", "u2", "b2", 1.0), ("r5", "u3", "b1", 2.0), ("r5", "u3", "b1", 2.0),
        ("r6", "u3", "b3", None), ("r7", None, "b2", 5.0), ("r8", "u1", None, 4.0),
        ("r9", "u4", "b4", 3.0),
    ]
    review = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, "
                                         "stars double")
    damping = 5.0
    rated = [r for r in rows if r[3] is not None]
    total_sum, total_n = sum(r[3] for r in rated), len(rated)

    def offset(key_index, key, own, own_n, mean):
        same = [r[3] for r in rated if key is not None and r[key_index] == key]
        n, s = len(same) - own_n, sum(same) - own
        return (s - n * mean) / (n + damping) if n > 0 else 0.0

    expected = []
    for review_id, user, business, stars in rows:
        own, own_n = (stars, 1) if stars is not None else (0.0, 0)
        others = total_n - own_n
        mean = (total_sum - own) / others if others > 0 else 3.0
        raw = mean + offset(1, user, own, own_n, mean) + offset(2, business, own, own_n, mean)
        expected.append((review_id, user, business, stars, min(max(raw, 1.0), 5.0)))
    got = [tuple(r) for r in prediction.review_star_prediction(review, damping, damping).collect()]

    def by_columns(row):
        return tuple(str(v) for v in row[:4])

    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=by_columns), sorted(expected, key=by_columns)):
        assert g[:4] == e[:4]
        assert math.isclose(g[4], e[4], rel_tol=1e-12, abs_tol=1e-12)
