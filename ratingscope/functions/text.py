"""Line splitting, field access and number formatting as Spark expressions.

Everything here returns a :class:`pyspark.sql.Column`, so it is evaluated on
the executors inside whole-stage generated code; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CARET = "^"
TAB = "\t"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def drop_line_break(line: Column | str) -> Column:
    """Drop one carriage return that ends a line: it belongs to the line break."""
    return F.regexp_replace(_as_column(line), r"\r\z", "")


def split_fields(line: Column | str, sep: str = CARET) -> Column:
    """Split a delimited line into its fields, with no quoting or escaping.

    Follows the classic ``String.split`` rule the source files were written
    for: empty fields at the end do not count (``r^u^b^`` has three fields),
    a blank line has none, and a carriage return ending the line is part of
    the line break.  Spark's own ``split`` keeps trailing empty fields, so the
    trailing separators are removed first.
    """
    pattern = re.escape(sep)
    body = F.regexp_replace(drop_line_break(line), pattern + r"+\z", "")
    return F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, pattern, -1)
    )


def with_fields(df: DataFrame, line: Column | str, name: str = "_fields",
                sep: str = CARET) -> DataFrame:
    """``df`` plus a column ``name`` holding each line's fields, split once per line.

    The split goes through a one-row generator.  Filters on the fields are
    then evaluated on the split result: without the generator, Catalyst would
    push them below the projection and substitute the whole split into every
    reference, re-splitting the line once per reference.
    """
    return df.select("*", F.explode(F.array(split_fields(line, sep))).alias(name))


def field(fields: Column, index: int) -> Column:
    """The field at a 0-based position, or null when the line is shorter."""
    return F.get(fields, index)


def field_or_empty(fields: Column, index: int) -> Column:
    """The field at a 0-based position, or empty text when the line is shorter."""
    return F.coalesce(F.get(fields, index), F.lit(""))


def double_text(value: Column | str) -> Column:
    """Print a double as the shortest decimal that reads back as the same value.

    Spark's cast gives ``5.0`` and ``3.6666666666666665``: at least one digit
    after the point, and exactly the digits needed for an exact round trip.
    """
    return _as_column(value).cast("double").cast("string")


def whole_star(text: Column | str) -> Column:
    """Stars written as a whole number from 1 to 5, or null otherwise.

    The text is trimmed of spaces; ``4`` and ``4.0`` both give 4.0 while
    ``4.5``, ``0``, ``6`` and non-numbers give null.
    """
    trimmed = F.trim(_as_column(text))
    return F.when(trimmed.rlike(r"\A0*[1-5](\.0+)?\z"), trimmed.try_cast("double"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_as_column(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
