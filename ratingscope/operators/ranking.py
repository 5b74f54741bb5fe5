"""Ordering, top-k and ranking.

Ties are always broken by a key in ascending binary order, so every result is
deterministic.  A score sorts descending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position within its partition in the low 33 bits.
_ROW_BITS = 33


def rank_order(score: str, key: str) -> list[Column]:
    return [F.col(score).desc_nulls_last(), F.col(key).asc()]


def top_k(df: DataFrame, score: str, key: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows by score descending, then key ascending.

    The cut falls inside a tie if it has to.  Spark plans this as a
    ``TakeOrderedAndProject``: each task keeps only its best ``k`` rows, so the
    final merge sees at most ``k`` rows per partition.
    """
    return df.orderBy(*rank_order(score, key)).limit(k)


def sort_by_key(df: DataFrame, key: str, others: Sequence[str] | None = None,
                spread_by: str | None = None) -> DataFrame:
    """Order a whole result by key, then by the other columns, nulls first.

    This is a global sort: rows are range-partitioned on the sort columns.
    ``spread_by`` names a column that tells rows apart and is left out of the
    result.  Its hash comes last in the order, so that rows which end up equal
    (a key with a huge share of them) spread over many partitions, and a repeated
    task sends each row to the same one.
    """
    others = [c for c in df.columns if c not in (key, spread_by)] if others is None else list(others)
    order = [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in others]]
    if spread_by is None:
        return df.orderBy(*order)
    return df.orderBy(*order, F.xxhash64(spread_by)).drop(spread_by)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], score: str, key: str,
                    k: int, rank: str = "rank") -> DataFrame:
    """Ranks 1 to ``k`` within each group, by score descending then key ascending.

    Filtering ``row_number() <= k`` lets Spark insert a partial group limit
    before the shuffle (``WindowGroupLimit``), so each map task sends at most
    ``k`` rows per group and a huge group never reaches one task whole.
    """
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*rank_order(score, key))
    ranked = df.withColumn(rank, F.row_number().over(window))
    return ranked.where(F.col(rank) <= k)


def rank_all(df: DataFrame, score: str, key: str, rank: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, 3... by score descending, then key ascending.

    A window over the whole table would run in one task.  Instead the rows are
    range-partitioned and sorted, the sorted table is checkpointed so its
    partitions are fixed, each row takes its position within its partition,
    and a table of partition sizes (one row per partition) gives each
    partition's offset.  Ranks are unique and gapless.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = rank_order(score, key)
    # Without an explicit count, adaptive execution sizes the range partitions.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    sorted_rows = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    position = F.monotonically_increasing_id()
    located = sorted_rows.select(
        "*",
        F.shiftright(position, _ROW_BITS).alias("_part"),
        position.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_pos"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    numbered = located.join(F.broadcast(offsets), on="_part", how="inner")
    return numbered.select(
        *df.columns, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).alias(rank)
    )
