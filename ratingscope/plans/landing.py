"""Landed caret-delimited files: validation, quarantine, loading and the
core reports run straight from the landed lines.

Landed lines come as a DataFrame with ``line_id, source_file, line_no,
landed_at, line`` (or just ``line`` when read from text files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.text import (
    drop_line_break,
    field,
    field_or_empty,
    utc_day,
    whole_star,
    with_fields,
)
from ratingscope.operators.filters import filter_contains
from ratingscope.operators.joins import join_broadcast_semi, maybe_broadcast
from ratingscope.operators.ranking import sort_by_key
from ratingscope.plans import reports
from ratingscope.schemas import LANDED_COLUMNS
from ratingscope.sources.delimited import parse_business, parse_review

# Reasons a review line is rejected, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
MISSING_ID = "missing_id"
BAD_STARS = "bad_stars"


def review_line_checks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed review fields and ``reason``, the first check a line fails.

    A valid line has at least four fields, non-empty review, user and business
    ids, and a fourth field that trimmed of spaces is a whole number 1 to 5;
    its ``reason`` is null.
    """
    parsed = with_fields(lines, F.col(line_col)).select(
        "*",
        field(F.col("_fields"), 0).alias("_review_id"),
        field(F.col("_fields"), 1).alias("_user_id"),
        field(F.col("_fields"), 2).alias("_business_id"),
        whole_star(field(F.col("_fields"), 3)).alias("_stars"),
    )
    empty_id = (
        (F.col("_review_id") == "") | (F.col("_user_id") == "") | (F.col("_business_id") == "")
    )
    reason = (
        F.when(F.size("_fields") < 4, F.lit(TOO_FEW_FIELDS))
        .when(empty_id, F.lit(MISSING_ID))
        .when(F.col("_stars").isNull(), F.lit(BAD_STARS))
    )
    return parsed.withColumn("reason", reason)


def _landed(columns: list[str], available: list[str]) -> list[str]:
    return [c for c in columns if c in available]


def load_review_files(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid landed review lines as typed review rows, repeated lines included."""
    checked = review_line_checks(lines, line_col)
    keep = _landed(list(LANDED_COLUMNS), lines.columns)
    return checked.where(F.col("reason").isNull()).select(
        *keep,
        F.col("_review_id").alias("review_id"),
        F.col("_user_id").alias("user_id"),
        F.col("_business_id").alias("business_id"),
        F.col("_stars").alias("stars"),
    )


def review_line_quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Landed review lines that fail validation, each with the first reason."""
    checked = review_line_checks(lines, line_col)
    keep = _landed(["line_id", "source_file", "line_no"], lines.columns)
    return checked.where(F.col("reason").isNotNull()).select(*keep, F.col(line_col).alias("line"),
                                                               "reason")


def business_line_valid(fields: Column) -> Column:
    """A business line needs at least two fields and a non-empty id."""
    return (F.size(fields) >= 2) & (field(fields, 0) != "")


def load_business_files(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid landed business lines as typed business rows, repeats kept.

    Categories are empty text when the line has only two fields; further
    fields are ignored and nothing is trimmed.
    """
    keep = _landed(list(LANDED_COLUMNS), lines.columns)
    valid = with_fields(lines, F.col(line_col)).where(business_line_valid(F.col("_fields")))
    return valid.select(
        *keep,
        field(F.col("_fields"), 0).alias("business_id"),
        field(F.col("_fields"), 1).alias("full_address"),
        field_or_empty(F.col("_fields"), 2).alias("categories"),
    )


def business_line_quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Landed business lines with fewer than two fields or an empty id."""
    keep = _landed(["line_id", "source_file", "line_no"], lines.columns)
    parsed = with_fields(lines, F.col(line_col))
    reason = F.when(F.size("_fields") < 2, F.lit(TOO_FEW_FIELDS)).otherwise(F.lit(MISSING_ID))
    return parsed.where(~business_line_valid(F.col("_fields"))).select(
        *keep, F.col(line_col).alias("line"), reason.alias("reason")
    )


def businesses_in_location_from_files(business_lines: DataFrame,
                                      term: str = reports.DEFAULT_LOCATION,
                                      on_short: str = "error") -> DataFrame:
    """The location lookup straight from landed business lines, ordered by id."""
    return reports.businesses_in_location(parse_business(business_lines, on_short=on_short), term)


def top_rated_from_review_files(review_lines: DataFrame, k: int = 10) -> DataFrame:
    """The top-rated ranking straight from landed review lines.

    Lines with fewer than four fields are skipped; stars are read as numbers
    after trimming spaces and count as they are, even outside 1 to 5.
    """
    return reports.top_rated_businesses(parse_review(review_lines, on_short="drop"), k)


def reviews_in_location_from_files(business_lines: DataFrame, review_lines: DataFrame,
                                   term: str = reports.DEFAULT_REVIEW_LOCATION,
                                   on_short: str = "error") -> DataFrame:
    """``user_id, stars`` text of reviews of businesses at ``term``, from landed lines.

    Stars are passed through exactly as written.  A review line with fewer
    than four fields fails the job unless ``on_short="drop"``.
    """
    business = parse_business(business_lines, on_short="error")
    matched_business = filter_contains(business, "full_address", term)
    review = parse_review(review_lines, typed=False, on_short=on_short)
    matched = join_broadcast_semi(review, matched_business, "business_id")
    return sort_by_key(matched.select("user_id", "stars", "review_id"), "user_id", spread_by="review_id")


def top_rated_details_from_files(review_lines: DataFrame, business_lines: DataFrame,
                                 k: int = 10, on_short: str = "error",
                                 on_missing: str = "error",
                                 stage_path: str | None = None) -> DataFrame:
    """Top-rated businesses with address and categories, from landed lines.

    Ranks first (optionally storing the ranking at ``stage_path``), then
    attaches the greatest business line per ranked id.
    """
    review = parse_review(review_lines, on_short=on_short)
    business = parse_business(business_lines, on_short="error")
    return reports.top_rated_business_details(review, business, k, on_missing, stage_path)


def newest_per_key(rows: DataFrame, key: str, value_columns: list[str]) -> DataFrame:
    """Per key, the row with the latest ``landed_at``, then greatest source_file, line_no.

    Partial aggregation keeps only one candidate per key per map task, so a
    key landing many times is reduced before the shuffle.
    """
    order = ["landed_at", "source_file", "line_no"]
    carried = order + [c for c in value_columns if c not in order]
    newest = F.max(F.struct(*[F.col(c) for c in carried])).alias("_newest")
    return rows.groupBy(key).agg(newest).select(key, *[F.col(f"_newest.{c}").alias(c)
                                                       for c in value_columns])


def _merged(table: DataFrame, valid: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``table`` with all rows of each landed key replaced by its newest valid line.

    The newest lines are stored before use, so the landed lines are parsed once
    and not again for the size check, the join and the union.  Their keys are usually
    far fewer than the table's rows: broadcast where they fit, they filter the
    table in place, without a shuffle.
    """
    newest = newest_per_key(valid, key, columns).checkpoint()
    kept = table.join(maybe_broadcast(newest.select(key)), key, "left_anti")
    return kept.select(key, *columns).unionByName(newest)


def review_upsert(review: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Review table after merging validated landed lines by review_id.

    The newest valid line of a review_id replaces all its old rows; rows of
    other review_ids stay as they are.  Merging the same lines again changes
    nothing.
    """
    return _merged(review, load_review_files(review_lines), "review_id",
                   ["user_id", "business_id", "stars"])


def business_upsert(business: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Business table after merging valid landed lines by business_id.

    Every id with a valid line gets exactly one row, from its newest line;
    other business rows stay as they are, repeats included.
    """
    return _merged(business, load_business_files(business_lines), "business_id",
                   ["full_address", "categories"])


def business_address_changes(business: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Businesses whose newest landed address differs from the one currently held.

    The current address is that of the greatest ``(full_address,
    categories)`` row; a null current address differs from any text.
    """
    current = reports.best_business_rows(business).select(
        "business_id", F.col("full_address").alias("old_address")
    )
    valid = load_business_files(business_lines)
    newest = newest_per_key(valid, "business_id", ["full_address", "landed_at"]).select(
        "business_id", F.col("full_address").alias("new_address"), "landed_at"
    )
    joined = current.join(newest, "business_id", "inner")
    return joined.where(~F.col("old_address").eqNullSafe(F.col("new_address"))).select(
        "business_id", "old_address", "new_address", "landed_at"
    )


def late_review_files(review_lines: DataFrame) -> DataFrame:
    """Landed review files whose UTC landing day is after the date in their name."""
    return late_landed_files(review_lines)


def late_business_files(business_lines: DataFrame) -> DataFrame:
    """Landed business files whose UTC landing day is after the date in their name."""
    return late_landed_files(business_lines)


def late_landed_files(lines: DataFrame) -> DataFrame:
    """Landed files whose UTC landing day is after the ``dt=YYYY-MM-DD`` in their path.

    ``days_late`` is the landing day minus the file date; ``line_count`` the
    file's lines.  One row per late file.
    """
    per_file = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("line_count")
    )
    dated = per_file.select(
        "source_file",
        F.to_date(F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)).alias("file_date"),
        "landed_at",
        "line_count",
    ).withColumn("days_late", F.datediff(utc_day("landed_at"), F.col("file_date")))
    return dated.where(F.col("days_late") > 0).select(
        "source_file", "file_date", "landed_at", F.col("days_late").cast("int"), "line_count"
    )


def reviews_landed_per_day(review_lines: DataFrame) -> DataFrame:
    """Landed review lines per UTC landing day: all, valid and invalid."""
    checked = review_line_checks(review_lines)
    return checked.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_count"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_count"),
    )


def redelivered_review_lines(review_lines: DataFrame) -> DataFrame:
    """Non-blank lines that repeat, verbatim, a line that landed before them.

    Lines are ordered by ``(landed_at, source_file, line_no)``.  The first
    occurrence of each text is found by a grouped minimum (which aggregates
    partially, so a text repeated very often is reduced before the shuffle)
    and every later occurrence is reported with the first one's line_id.
    """
    order = F.struct("landed_at", "source_file", "line_no", "line_id")
    nonblank = review_lines.where(drop_line_break("line") != "")
    first = nonblank.groupBy("line").agg(F.min(order).alias("_first"))
    joined = nonblank.join(first, "line", "inner")
    return joined.where(order != F.col("_first")).select(
        "line_id", "source_file", "line_no", F.col("_first.line_id").alias("first_line_id")
    )
