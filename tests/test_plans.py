"""Physical plans: the strategies the reports are written to get."""

from __future__ import annotations

from ratingscope import warehouse
from ratingscope.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_rated_is_a_bounded_top_k(spark, sf001):
    text = plan_text(warehouse.top_rated_businesses(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "partial_avg" in text


def test_reviews_in_location_is_a_broadcast_semi_join_with_pushdown(spark, sf001):
    text = plan_text(warehouse.reviews_in_location(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "StringContains(full_address,Stanford)" in text


def test_details_broadcast_only_the_ranked_ids(spark, sf001):
    text = plan_text(warehouse.top_rated_business_details(spark, sf001, on_missing="drop"))
    assert "LeftSemi" in text and "BroadcastExchange" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(warehouse.top_rated_businesses(spark, sf001))
    assert "ReadSchema: struct<business_id:string,stars:double>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan_text(warehouse.top_rated_by_state(spark, sf001))
    assert "WindowGroupLimit" in text


def test_no_python_udfs_in_report_plans(spark, sf001):
    for fn in (warehouse.top_rated_business_details, warehouse.reviews_in_location,
               warehouse.co_reviewed_business_pairs, warehouse.businesses_by_city,
               warehouse.category_counts, warehouse.review_upsert):
        text = plan_text(fn(spark, sf001))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text
        assert "ArrowEvalPython" not in text


def test_doubling_business_doubles_location_rows_only(spark, sf001):
    business = tables.business(spark, sf001)
    review = tables.review(spark, sf001)
    from ratingscope.plans import reports

    doubled = business.unionByName(business)
    assert (reports.businesses_in_location(doubled).count()
            == 2 * reports.businesses_in_location(business).count())
    assert (reports.reviews_in_location(review, doubled).count()
            == reports.reviews_in_location(review, business).count())


def test_unbroadcast_semi_join_prefilters_with_a_bloom_filter(spark, sf001):
    settings = {
        "ratingscope.broadcast.maxRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # The sample tables are small; lower the scan size that makes a filter worthwhile.
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1k",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = warehouse.reviews_in_location(spark, sf001)
        text = plan_text(df)
        rows = df.count()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in text and "might_contain" in text
    assert rows == warehouse.reviews_in_location(spark, sf001).count()


def test_co_reviewed_pairs_join_candidates_once(spark, sf001):
    text = plan_text(warehouse.co_reviewed_business_pairs(spark, sf001))
    # The prefix self-join (on user and salt) runs once, and the final sum
    # reuses the candidates' partitioning instead of shuffling again.
    assert text.count("partial_count(1)") == 1
    assert text.count("Exchange hashpartitioning(business_a") == 1


def test_co_reviewed_candidates_never_move_for_lookups(spark, sf001):
    settings = {"ratingscope.broadcast.maxRows": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        text = plan_text(warehouse.co_reviewed_business_pairs(spark, sf001))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Without broadcasts too, no pair is sent to its businesses' reviewers to be counted.
    assert "Exchange hashpartitioning(business_id" not in text


def test_location_top_rated_filters_reviews_before_averaging(spark, sf001):
    text = plan_text(warehouse.top_rated_in_location(spark, sf001))
    semi = text.index("LeftSemi")
    assert text.index("partial_avg") < semi  # the partial average sits above the semi-join


def test_multi_term_reports_prefilter_reviews_with_a_bloom_filter(spark, sf001):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # The sample tables are small; lower the scan size that makes a filter worthwhile.
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1k",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        summary = plan_text(warehouse.location_rating_summary(spark, sf001))
        top = plan_text(warehouse.multi_location_top_rated(spark, sf001))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    for text in (summary, top):
        assert "LeftSemi" in text and "might_contain" in text
