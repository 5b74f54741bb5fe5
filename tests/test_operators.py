"""Generic operators against brute-force Python versions.

The rows are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ratingscope.operators.aggregates import average_by_key, distinct_keys, one_row_per_key
from ratingscope.operators.filters import (
    filter_contains,
    filter_contains_any_case,
    filter_min_fields,
    project_fields,
)
from ratingscope.operators.joins import join_anti, join_broadcast_semi, join_one_per_key
from ratingscope.operators.ranking import rank_all, sort_by_key, top_k, top_k_per_group
from ratingscope.operators.sets import union_tagged

BUSINESS = [
    ("b1", "1 Main StPalo Alto, CA 94301", "List(A)"),
    ("b1", "1 Main StPalo Alto, CA 94301", "List(A)"),
    ("b2", "2 Bay RdEast Palo Alto, CA 94303", "List(B)"),
    ("b3", "3 Low Stpalo alto, ca 94301", "List(C)"),
    ("b4", "4 Odd StPalo Alto, CA 94301", "List(D)"),
    ("b5", None, "List(E)"),
    ("b6", "6 Two StPalo  Alto, CA 94301", None),
    ("b7", "7 Up StPALO ALTO, CA 94301", "List(F)"),
]


@pytest.fixture()
def business(spark):
    return spark.createDataFrame(BUSINESS, "business_id string, full_address string, categories string")


def test_filter_contains_is_exact_and_keeps_repeats(business):
    ids = [r.business_id for r in filter_contains(business, "full_address", "Palo Alto").collect()]
    assert sorted(ids) == ["b1", "b1", "b2"]


def test_filter_contains_any_case(business):
    ids = sorted(r.business_id for r in
                 filter_contains_any_case(business, "full_address", "palo ALTO").collect())
    assert ids == ["b1", "b1", "b2", "b3", "b7"]


def test_filter_min_fields(spark):
    df = spark.createDataFrame([("a^b^c^d",), ("a^b^c^",), ("",), ("a^b^c^d^e\r",)], "line string")
    assert [r.line for r in filter_min_fields(df, 4).collect()] == ["a^b^c^d", "a^b^c^d^e\r"]


def test_project_fields(business):
    out = project_fields(business, ["categories", "business_id"], {"kind": "x", "n": 1})
    assert out.columns == ["categories", "business_id", "kind", "n"]
    assert out.count() == len(BUSINESS)


def test_one_row_per_key_keeps_greatest_with_null_lowest(spark):
    rows = [("k", None, "z"), ("k", "a", None), ("k", "a", "b"), ("j", None, None), ("j", None, "x")]
    df = spark.createDataFrame(rows, "id string, a string, c string")
    got = {r.id: (r.a, r.c) for r in one_row_per_key(df, "id").collect()}
    assert got == {"k": ("a", "b"), "j": (None, "x")}


def test_average_by_key_counts_non_null_values(spark):
    rows = [("a", 5.0), ("a", None), ("a", 4.0), ("b", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.total, r.n, r.average) for r in average_by_key(df, "k", "v").collect()}
    assert got == {"a": (9.0, 2, 4.5), "b": (None, 0, None)}


def test_semi_join_never_multiplies_and_forced_shuffle_agrees(spark, business):
    facts = spark.createDataFrame([("r1", "b1"), ("r2", "b1"), ("r3", "b2"), ("r4", "b9"),
                                   ("r5", None)], "review_id string, business_id string")
    for broadcast in (None, True, False):
        out = join_broadcast_semi(facts, business, "business_id", broadcast=broadcast)
        assert out.columns == facts.columns
        assert sorted(r.review_id for r in out.collect()) == ["r1", "r2", "r3"]


def test_anti_join_leaves_out_null_keys(spark, business):
    facts = spark.createDataFrame([("r1", "b1"), ("r4", "b9"), ("r5", None)],
                                  "review_id string, business_id string")
    assert [r.review_id for r in join_anti(facts, business, "business_id").collect()] == ["r4"]


def test_join_one_per_key_fails_naming_missing_key(spark):
    left = spark.createDataFrame([("a", 1.0), ("zz", 2.0)], "k string, v double")
    right = spark.createDataFrame([("a", "x"), ("q", "y")], "k string, w string")
    with pytest.raises(Exception, match="zz"):
        join_one_per_key(left, right, "k").collect()
    assert [tuple(r) for r in join_one_per_key(left, right, "k", "drop").collect()] == [("a", 1.0, "x")]
    repeated = right.unionByName(right).unionByName(
        spark.createDataFrame([("a", "w")], "k string, w string"))
    assert [tuple(r) for r in join_one_per_key(left, repeated, "k", "drop").collect()] == [
        ("a", 1.0, "x")]


def test_top_k_cuts_inside_ties_by_key(spark):
    rows = [(f"id{i:02d}", 5.0 if i % 3 else 4.0) for i in range(30)] + [("zz", None)]
    df = spark.createDataFrame(rows, "k string, s double")
    got = [r.k for r in top_k(df, "s", "k", 5).collect()]
    expected = [k for k, _ in sorted([r for r in rows if r[1] is not None],
                                     key=lambda r: (-r[1], r[0]))][:5]
    assert got == expected


def test_rank_all_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"b{i:04d}", rng.choice([None, 1.0, 2.5, 3.0, 4.0, 5.0])) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, s double").repartition(5)
    got = {r.k: r.rank for r in rank_all(df, "s", "k", partitions=6).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(ordered)}


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ABC"), f"b{i:03d}", float(rng.randint(1, 5))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k string, s double")
    got = sorted((r.g, r.rank, r.k) for r in top_k_per_group(df, "g", "s", "k", 4).collect())
    expected = []
    for g in "ABC":
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        expected += [(g, i + 1, m[1]) for i, m in enumerate(members)]
    assert got == sorted(expected)


def test_sort_by_key_puts_nulls_first(spark):
    rows = [("b", 2.0), (None, 1.0), ("a", None), ("a", 1.0), ("b", None)]
    df = spark.createDataFrame(rows, "u string, s double")
    assert [tuple(r) for r in sort_by_key(df, "u").collect()] == [
        (None, 1.0), ("a", None), ("a", 1.0), ("b", None), ("b", 2.0)
    ]


def test_union_tagged_marks_origin(spark, business):
    top = spark.createDataFrame([("b1", 5.0)], "business_id string, avg_stars double")
    out = union_tagged([top, business])
    assert out.columns == ["business_id", "avg_stars", "full_address", "categories", "source"]
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {0: 1, 1: len(BUSINESS)}


def test_distinct_keys(business):
    assert distinct_keys(business, "business_id").count() == 7


def test_results_survive_repartitioning(spark, business):
    base = sorted(tuple(r) for r in one_row_per_key(business, "business_id").collect())
    again = sorted(tuple(r) for r in
                   one_row_per_key(business.repartition(13, F.rand(1)), "business_id").collect())
    assert base == again


# Settings that keep every join side from being broadcast, so joins shuffle.
NO_BROADCAST = {"ratingscope.broadcast.maxRows": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_sort_spreads_identical_rows_over_partitions(spark):
    hot = spark.createDataFrame([("hot", 5.0)], "u string, s double").crossJoin(
        spark.range(4000))
    rest = spark.createDataFrame([(f"u{i:03d}", 1.0, i) for i in range(100)],
                                 "u string, s double, id long")
    sorted_rows = sort_by_key(hot.unionByName(rest), "u", spread_by="id")
    assert "rand(" not in sorted_rows._jdf.queryExecution().toString()
    # Keep the range partitions as they are; on this little data they would be coalesced.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = sorted_rows.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in sizes) < 4000
    rows = [tuple(r) for r in sorted_rows.collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]))


def test_category_names_keep_commas_that_belong_to_one_name(spark):
    from ratingscope.plans.categories import business_categories, category_rating_summary

    lists = ["List(Wine, Beer & Cider, Tacos)", "List(Tacos, Wine, Beer & Cider)",
             "List(Wine, Beer & Cider)", "List(Yoga, Tacos)", "List()", None]
    rows = [(f"b{i}", "addr", lists[i % len(lists)]) for i in range(18)]
    business = spark.createDataFrame(rows, "business_id string, full_address string, "
                                           "categories string")
    got = {(r.business_id, r.category) for r in business_categories(business).collect()}
    names = {c for _, c in got}
    assert names == {"Wine, Beer & Cider", "Tacos", "Yoga"}
    assert ("b0", "Wine, Beer & Cider") in got and ("b0", "Tacos") in got
    review = spark.createDataFrame([("r1", "u1", "b0", 4.0), ("r2", "u2", "b0", None)],
                                   "review_id string, user_id string, business_id string, "
                                   "stars double")
    summary = {r.category: (r.business_count, r.review_count, r.rated_count, r.avg_stars)
               for r in category_rating_summary(review, business).collect()}
    assert summary["Yoga"] == (3, 0, 0, None)
    assert summary["Wine, Beer & Cider"][1:] == (2, 1, 4.0)


def test_broadcast_check_measures_rows_and_bytes(spark):
    from ratingscope.operators.joins import fits_broadcast, measured_size

    df = spark.createDataFrame([("abc", 1), ("de", None)], "s string, n int")
    rows, size = measured_size(df)
    assert rows == 2 and size == (3 + 1) + (2 + 0) + 2 * 32
    assert fits_broadcast(df, max_rows=2, max_bytes=size)
    assert not fits_broadcast(df, max_rows=1, max_bytes=size)
    assert not fits_broadcast(df, max_rows=2, max_bytes=size - 1)


def test_distinct_keys_fit_falls_back_to_the_distinct_set(spark):
    from ratingscope.operators.joins import distinct_keys_fit

    # Five copies of two keys: the keys as given exceed three rows, their
    # distinct set does not.
    keys = spark.createDataFrame([(k,) for k in ["a", "b"] * 5], "k string")
    assert distinct_keys_fit(keys, max_rows=10)
    assert distinct_keys_fit(keys, max_rows=3)
    assert not distinct_keys_fit(keys, max_rows=1)
