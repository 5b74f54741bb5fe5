"""Every query with reference SQL returns what the SQL returns, in DuckDB, at sf0.01."""

from __future__ import annotations

import pytest

from ratingscope import sql, warehouse
from tests.compare import assert_same_rows, duckdb_rows

# Query name -> its function of (spark, tables_dir), where the names differ.
FUNCTIONS = {
    "filter_contains": warehouse.filter_contains_address,
    "filter_min_fields": warehouse.filter_min_fields_lines,
    "project_fields": warehouse.project_review_fields,
    "join_one_per_key": warehouse.join_one_per_key_ratings,
    "join_broadcast_semi": warehouse.join_broadcast_semi_reviews,
    "one_row_per_key": warehouse.one_row_per_key_business,
    "distinct_keys": warehouse.distinct_keys_in_location,
    "top_k": warehouse.top_k_highest_star,
    "sort_by_key": warehouse.sort_reviews_by_user,
    "union_tagged": warehouse.union_tagged_ratings,
}

# Queries whose row order is part of the result.
ORDERED = {
    "businesses_in_location", "top_rated_businesses", "top_rated_business_details",
    "reviews_in_location", "top_k", "most_reviewed_businesses", "top_reviewers",
    "top_rated_with_min_reviews", "top_rated_in_location", "businesses_in_location_from_files",
    "top_rated_from_review_files", "materialize_stage", "top_rated_after_merge",
    "streaming_top_rated",
}

# Queries built on files made only to exercise a reader; checked elsewhere.
FILE_BASED = {"scan_directory", "scan_key_value"}


# Reference SQL for queries run with other than their default parameters.
VARIANTS = {
    "reviews_in_location_from_files_skipping_short_lines":
        lambda spark, d: warehouse.reviews_in_location_from_files(spark, d, on_short="drop"),
    "top_rated_details_from_files_skipping_short_lines":
        lambda spark, d: warehouse.top_rated_details_from_files(spark, d, on_short="drop",
                                                                on_missing="drop"),
}
ORDERED |= set(VARIANTS)


def _names():
    return [n for n in sql.names() if n not in FILE_BASED]


@pytest.mark.parametrize("name", _names())
def test_matches_reference_sql(spark, sf001, name):
    function = FUNCTIONS.get(name) or VARIANTS.get(name) or getattr(warehouse, name)
    result = function(spark, sf001)
    columns, expected = duckdb_rows(sf001, sql.reference_sql(name))
    assert result.columns == columns
    rows = [tuple(r) for r in result.collect()]
    ordered = name in ORDERED
    if name in ("reviews_in_location", "sort_by_key"):
        # Rows equal in every column may come in any order; the sort itself is checked.
        ordered = True
    assert_same_rows(rows, expected, ordered=ordered)
