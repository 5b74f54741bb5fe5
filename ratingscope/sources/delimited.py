"""Caret- and tab-delimited text as tables.

The business, review and user files hold one record per line, fields separated
by ``^`` with no header, quoting or escaping.  Spark's CSV reader would treat a
leading quote as an opening quote and turn empty fields into nulls, so lines are
read with ``spark.read.text`` and split with :func:`split_fields` instead.

The same parsing applies to a DataFrame that already holds lines (for example a
landing table with a ``line`` column), so every reader comes in two forms: one
over files and one over a line column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.text import CARET, TAB, field_or_empty, with_fields
from ratingscope.schemas import BUSINESS_COLUMNS, MEMBER_COLUMNS, REVIEW_COLUMNS

ON_SHORT = ("error", "drop")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file, or of every file in a folder, as a ``line`` column.

    Reading a folder takes every regular file directly in it and skips names
    starting with ``_`` or ``.`` (job markers and hidden files).  Line breaks
    ``\\n``, ``\\r\\n`` and ``\\r`` all end a line.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def guard_field_count(
    lines: DataFrame, fields: Column, min_fields: int, on_short: str, line_col: str
) -> DataFrame:
    """Drop lines with too few fields, or fail the job naming the first one seen.

    The check sits in a filter so Catalyst cannot prune it away with an unused
    column: with ``error`` the job fails as soon as a short line is read.
    """
    if on_short not in ON_SHORT:
        raise ValueError(f"on_short must be one of {ON_SHORT}, not {on_short!r}")
    enough = F.size(fields) >= F.lit(min_fields)
    if on_short == "drop":
        return lines.where(enough)
    message = F.concat(
        F.lit(f"line has fewer than {min_fields} fields: "),
        F.coalesce(F.to_json(F.array(F.col(line_col))), F.lit("null")),
    )
    return lines.where(F.when(enough, F.lit(True)).otherwise(F.raise_error(message)))


def parse_delimited(
    lines: DataFrame,
    columns: Sequence[str],
    *,
    line_col: str = "line",
    sep: str = CARET,
    min_fields: int | None = None,
    on_short: str = "error",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split a line column into named text columns.

    Fields beyond the line's end come out as empty text, never null; fields
    after the last named column are ignored.  ``keep`` names columns of
    ``lines`` carried through unchanged (for example a line id).
    """
    min_fields = len(columns) if min_fields is None else min_fields
    parsed = with_fields(lines, F.col(line_col), "_fields", sep)
    checked = guard_field_count(parsed, F.col("_fields"), min_fields, on_short, line_col)
    return checked.select(
        *keep, *[field_or_empty(F.col("_fields"), i).alias(c) for i, c in enumerate(columns)]
    )


def parse_business(lines: DataFrame, *, line_col: str = "line", on_short: str = "error",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Business lines to ``business_id, full_address, categories``.

    A line needs an id and an address; missing categories become empty text.
    """
    return parse_delimited(
        lines, BUSINESS_COLUMNS, line_col=line_col, min_fields=2, on_short=on_short, keep=keep
    )


def typed_stars(stars_text: Column) -> Column:
    """Stars text trimmed of spaces and read as a double; a non-number fails the job."""
    number = F.trim(stars_text).try_cast("double")
    return F.when(number.isNotNull() | stars_text.isNull(), number).otherwise(
        F.raise_error(F.concat(F.lit("stars field is not a number: "), stars_text))
    )


def parse_review(lines: DataFrame, *, line_col: str = "line", typed: bool = True,
                 on_short: str = "error", keep: Sequence[str] = ()) -> DataFrame:
    """Review lines to ``review_id, user_id, business_id, stars``.

    With ``typed`` the stars become a double (values outside 1 to 5 are kept);
    without it they stay exactly as written, so ``4``, ``4.0`` and `` 4`` stay
    distinct.  Fields after the fourth are ignored.
    """
    parsed = parse_delimited(
        lines, REVIEW_COLUMNS, line_col=line_col, min_fields=4, on_short=on_short, keep=keep
    )
    if typed:
        parsed = parsed.withColumn("stars", typed_stars(F.col("stars")))
    return parsed


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = CARET,
                   min_fields: int | None = None, on_short: str = "error") -> DataFrame:
    """Read delimited text files (a file or a folder of them) into named text columns.

    The shared reader behind :func:`read_business`, :func:`read_review` and
    :func:`read_member`; ``min_fields`` defaults to the number of columns.
    """
    return parse_delimited(read_lines(spark, path), columns, sep=sep, min_fields=min_fields,
                           on_short=on_short)


def read_member(spark: SparkSession, path: str, on_short: str = "error") -> DataFrame:
    """Read caret-delimited user files as ``user_id, name, url``."""
    return read_delimited(spark, path, MEMBER_COLUMNS, min_fields=1, on_short=on_short)


def read_business(spark: SparkSession, path: str, on_short: str = "error") -> DataFrame:
    """Read caret-delimited business files as a three-column table."""
    return parse_business(read_lines(spark, path), on_short=on_short)


def read_review(spark: SparkSession, path: str, typed: bool = True,
                on_short: str = "error") -> DataFrame:
    """Read caret-delimited review files as a four-column table."""
    return parse_review(read_lines(spark, path), typed=typed, on_short=on_short)


def parse_key_value(lines: DataFrame, key: str, value: str, value_type: str = "double",
                    line_col: str = "line", on_missing_tab: str = "error") -> DataFrame:
    """Split ``key<TAB>value`` lines at their first tab and type the value.

    A line without a tab fails the job with an error naming it
    (``on_missing_tab="error"``) or is left out (``"drop"``).
    """
    if on_missing_tab not in ("error", "drop"):
        raise ValueError(f"on_missing_tab must be 'error' or 'drop', not {on_missing_tab!r}")
    line = F.col(line_col)
    if on_missing_tab == "error":
        message = F.concat(F.lit("line has no tab: "), F.col(line_col))
        line = F.when(F.instr(line, TAB) > 0, line).otherwise(F.raise_error(message))
        return lines.select(
            F.substring_index(line, TAB, 1).alias(key),
            F.substring(line, F.instr(line, TAB) + 1, F.length(line)).cast(value_type).alias(value),
        )
    return lines.select(
        F.substring_index(line, TAB, 1).alias(key),
        F.substring(line, F.instr(line, TAB) + 1, F.length(line)).cast(value_type).alias(value),
    ).where(F.instr(line, TAB) > 0)


def read_key_value(spark: SparkSession, path: str, key: str = "business_id",
                   value: str = "avg_stars", value_type: str = "double") -> DataFrame:
    """Read tab-delimited key-value result files back as a typed table."""
    return parse_key_value(read_lines(spark, path), key, value, value_type)
