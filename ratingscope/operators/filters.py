"""Row filters and projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.text import split_fields


def filter_contains(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose text column contains ``term``: exact, case-sensitive code points.

    Null never matches.  On a parquet scan the predicate is pushed into the
    reader as ``StringContains``.
    """
    return df.where(F.col(column).contains(term))


def filter_contains_any_case(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose text column contains ``term``, ignoring letter case.

    Both sides are lower-cased letter by letter; spaces and accents are left
    as they are, so a no-break space still does not match a space.
    """
    return df.where(_simple_lower(F.col(column)).contains(_simple_lower(F.lit(term))))


def _simple_lower(text: Column) -> Column:
    """Each letter in lower case by itself; Spark alone maps these two by context."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def filter_min_fields(lines: DataFrame, n: int, line_col: str = "line", sep: str = "^") -> DataFrame:
    """Lines with at least ``n`` delimited fields, unchanged; the rest are dropped."""
    return lines.where(F.size(split_fields(F.col(line_col), sep)) >= F.lit(n))


def project_fields(df: DataFrame, columns: Sequence[str],
                   constants: Mapping[str, Any] | None = None) -> DataFrame:
    """Select and reorder columns, then add constant ones in the given order."""
    extra = [F.lit(v).alias(name) for name, v in (constants or {}).items()]
    return df.select(*[F.col(c) for c in columns], *extra)
