"""The queries with reference SQL also agree on the small odd tables (nulls, repeats)."""

from __future__ import annotations

import pytest

from ratingscope import sql, warehouse
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_reference_sql import FILE_BASED, FUNCTIONS, VARIANTS

# Stream sources need the table as a folder or a file; both work on odd too,
# but these are covered at sf0.01 and in the streaming test.
SKIP = FILE_BASED | {"restartable_review_load", "streaming_review_quarantine",
                     "streaming_reviews_in_location", "streaming_business_rating_summary",
                     "streaming_top_rated", "reviews_landed_per_day"}


@pytest.mark.parametrize("name", [n for n in sql.names() if n not in SKIP])
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    function = FUNCTIONS.get(name) or VARIANTS.get(name) or getattr(warehouse, name)
    result = function(spark, odd_dir)
    rows = [tuple(r) for r in result.collect()]
    columns, expected = duckdb_rows(odd_dir, sql.reference_sql(name))
    assert result.columns == columns
    assert_same_rows(rows, expected, ordered=False)
