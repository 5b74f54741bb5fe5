"""Joins whose strategy depends on a checked size.

A join side is broadcast only after measuring it: its rows and the bytes of
its values are counted in one aggregate job, run while the plan is built, and
checked against ``ratingscope.broadcast.maxRows`` and
``ratingscope.broadcast.maxBytes``.  Above either limit the join shuffles both
sides on the key, and adaptive execution splits any partition a hot key makes
too large.

Measuring runs the side's plan once more, so it is used where that pass is
cheap next to what it saves: a dimension, landed lines or a checkpointed
table about to meet the review table, which a wrong guess would shuffle.  A
side that is itself an aggregate over a whole table (per-user totals of the
reviews, the category glue or city dictionary of the businesses) would cost
as much to measure as to join, so it is joined without a hint: adaptive
execution sees its real size when its shuffle stage finishes and broadcasts
it only if it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.aggregates import one_row_per_key
from ratingscope.session import broadcast_max_bytes, broadcast_max_rows


# Bytes counted per row on top of its values, for the hash table's own overhead.
ROW_OVERHEAD_BYTES = 32


def measured_size(df: DataFrame) -> tuple[int, int]:
    """``(rows, bytes)`` of ``df``: its row count and the bytes of its values.

    Values are measured as text (``octet_length`` of the value cast to
    string), plus a fixed overhead per row.  One aggregate job; only the two
    totals reach the driver.
    """
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    row_bytes = sum(widths[1:], widths[0]) + F.lit(ROW_OVERHEAD_BYTES) if widths else F.lit(0)
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    return int(totals["rows"]), int(totals["bytes"] or 0)


def fits_broadcast(df: DataFrame, max_rows: int | None = None,
                   max_bytes: int | None = None) -> bool:
    """Whether ``df`` is within the broadcast row and byte limits (session limits by default)."""
    spark = df.sparkSession
    row_limit = broadcast_max_rows(spark) if max_rows is None else max_rows
    byte_limit = broadcast_max_bytes(spark) if max_bytes is None else max_bytes
    rows, size = measured_size(df)
    return rows <= row_limit and size <= byte_limit


def distinct_keys_fit(present: DataFrame, max_rows: int | None = None) -> bool:
    """Whether the distinct values of the one-column ``present`` fit a broadcast.

    The keys as given bound their distinct set in rows and bytes and are
    measured without a shuffle; only when that bound is over the limit is
    the distinct set itself measured.
    """
    return fits_broadcast(present, max_rows) or fits_broadcast(present.distinct(), max_rows)


def maybe_broadcast(df: DataFrame, max_rows: int | None = None,
                    bound: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it is within the row and byte limits.

    ``bound``, when given, holds at least ``df``'s rows and bytes (the rows
    ``df`` deduplicates, say) and is cheaper to measure; it is checked first,
    and ``df`` itself only when the bound is over the limit.
    """
    if bound is not None and fits_broadcast(bound, max_rows):
        return F.broadcast(df)
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_broadcast_semi(facts: DataFrame, keys: DataFrame, key: str,
                        broadcast: bool | None = None, max_rows: int | None = None) -> DataFrame:
    """Fact rows whose key is in a key set; repeated keys never multiply rows.

    ``broadcast=None`` broadcasts the distinct keys when they fit the row
    limit; ``True`` forces it and ``False`` forbids it.  Without a broadcast
    the join shuffles on the key with the keys as given (a semi-join needs no
    distinct), which lets Spark derive a bounded runtime Bloom filter from
    them and drop non-matching fact rows before the shuffle.
    """
    present = keys.select(key).where(F.col(key).isNotNull())
    distinct = present.distinct()
    if broadcast or (broadcast is None and distinct_keys_fit(present, max_rows)):
        key_set = F.broadcast(distinct)
    else:
        key_set = present
    return facts.join(key_set, on=key, how="left_semi").select(*facts.columns)


def join_anti(facts: DataFrame, keys: DataFrame, key: str, max_rows: int | None = None) -> DataFrame:
    """Fact rows whose non-null key equals no key of ``keys``."""
    present = keys.select(key).where(F.col(key).isNotNull())
    key_set = present.distinct()
    if distinct_keys_fit(present, max_rows):
        key_set = F.broadcast(key_set)
    kept = facts.where(F.col(key).isNotNull()).join(key_set, on=key, how="left_anti")
    return kept.select(*facts.columns)


def join_one_per_key(left: DataFrame, right: DataFrame, key: str,
                     on_missing: str = "error", broadcast_left: bool = False,
                     collapse: bool = True) -> DataFrame:
    """Equi-join giving at most one row per key.

    With ``collapse`` each side is first reduced to one row per key, its
    greatest row (see :func:`one_row_per_key`); pass ``False`` when both sides
    already hold one row per key.  Right-only keys are dropped.  A left key
    with no right row fails the job with an error naming it
    (``on_missing="error"``) or is left out (``"drop"``).  With
    ``broadcast_left`` the right side is first cut down to the left's keys by
    a broadcast semi-join, which keeps a small left side from shuffling a
    large right side.
    """
    if on_missing not in ("error", "drop"):
        raise ValueError(f"on_missing must be 'error' or 'drop', not {on_missing!r}")
    if broadcast_left:
        right = right.join(F.broadcast(left.select(key)), on=key, how="left_semi")
    if collapse:
        left = one_row_per_key(left.where(F.col(key).isNotNull()), key)
        right = one_row_per_key(right.where(F.col(key).isNotNull()), key)
    if on_missing == "drop":
        return left.join(right, on=key, how="inner")
    marked = right.withColumn("_matched", F.lit(True))
    joined = left.join(marked, on=key, how="left")
    message = F.concat(F.lit(f"no matching row for {key} "), F.col(key).cast("string"))
    checked = joined.where(
        F.when(F.col("_matched").isNotNull(), F.lit(True)).otherwise(F.raise_error(message))
    )
    return checked.drop("_matched")
