"""Category names from the ``List(A, B, C)`` categories text.

Names are separated by ``", "`` but some names contain ``", "`` themselves
(``Wine, Beer & Cider``), so splitting alone would break them apart.  Names of a
given list of categories are recognised first, from left to right and the
longest first.  For names that the list lacks the data decides: the pieces of
such a name always occur together, adjacent and in order, so two adjacent pieces
are glued into one name when they are together in at least ``TOGETHER_SHARE`` of
the occurrences of either, counting ``APART_PRIOR`` more in which they were apart.
A few businesses that list a piece alone thus change nothing for the others.  All
counting is done with grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.operators.joins import maybe_broadcast
from ratingscope.operators.ranking import top_k_per_group
from ratingscope.plans.reports import best_business_rows, business_averages

NAME_SEP = ", "
TOGETHER_SHARE = 0.6
APART_PRIOR = 2


def category_pieces(categories: F.Column) -> F.Column:
    """The ``", "``-separated pieces inside ``List(...)``, empty for ``List()``."""
    inner = F.regexp_extract(categories, r"^List\((.*)\)$", 1)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, NAME_SEP))


def glued_pieces(pieces: DataFrame) -> DataFrame:
    """Adjacent piece pairs ``(prev, piece)`` that mostly occur together."""
    single = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("_n"))
    pairs = pieces.where(F.col("prev").isNotNull()).groupBy("prev", "piece").agg(
        F.count(F.lit(1)).alias("_pair")
    )
    glue = (
        pairs.join(single.withColumnRenamed("piece", "prev").withColumnRenamed("_n", "_n_prev"),
                   "prev")
        .join(single, "piece")
        .where(F.col("_pair") >= TOGETHER_SHARE * (F.greatest("_n", "_n_prev") + APART_PRIOR))
    )
    return glue.select("prev", "piece", F.lit(True).alias("_glued"))


def _with_listed_spans(listed: DataFrame, names: DataFrame) -> DataFrame:
    """``listed`` with ``_spans``: where its pieces form a listed name of several pieces.

    A span is ``(start, end, name)``, its end exclusive.  Spans never overlap: the
    leftmost is taken first, and the longest of those that start together.
    """
    parts = F.split("name", NAME_SEP)
    several = names.where(F.size(parts) > 1).select(
        F.get(parts, 0).alias("piece"), parts.alias("_parts"), F.col("name").alias("_name")
    ).distinct()
    pieces = listed.select("business_id", "_pieces", F.posexplode("_pieces").alias("pos", "piece"))
    size = F.size("_parts")
    found = pieces.join(maybe_broadcast(several), "piece").where(
        F.slice("_pieces", F.col("pos") + 1, size) == F.col("_parts")
    ).groupBy("business_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("pos").alias("start"), (-size).alias("shortness"),
        (F.col("pos") + size).alias("end"), F.col("_name").alias("name")))).alias("_found"))
    chosen = F.aggregate(
        "_found",
        F.slice("_found", 1, 0),
        lambda taken, span: F.when(
            span["start"] >= F.coalesce(F.get(taken, F.size(taken) - 1)["end"], F.lit(0)),
            F.concat(taken, F.array(span)),
        ).otherwise(taken),
    )
    return listed.join(found.select("business_id", chosen.alias("_spans")), "business_id", "left")


def _not_both_listed(glue: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of ``glue`` of which at least one piece is no listed name itself."""
    single = names.select("name").distinct()
    flagged = glue.join(single.select(F.col("name").alias("prev"), F.lit(True).alias("_a")),
                        "prev", "left").join(
        single.select(F.col("name").alias("piece"), F.lit(True).alias("_b")), "piece", "left")
    return flagged.where(F.col("_a").isNull() | F.col("_b").isNull()).select(*glue.columns)


def business_categories(business: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Distinct ``(business_id, category)`` pairs, one business row per id.

    ``names`` is a list of category names (``name``).  Two pieces that are both
    listed as names are never glued into a name that the list lacks.
    """
    rows = best_business_rows(business).where(F.col("categories").isNotNull())
    listed = rows.select("business_id", category_pieces(F.col("categories")).alias("_pieces"))
    if names is None:
        return _glued_names(listed.select("business_id", "_pieces", F.posexplode("_pieces").alias(
            "pos", "piece")).withColumn("prev", F.get("_pieces", F.col("pos") - 1)))
    names = names.where(F.col("name").isNotNull())
    spanned = _with_listed_spans(listed, names)
    whole = spanned.select("business_id", F.explode("_spans.name").alias("category"))

    def outside(pos: F.Column) -> F.Column:
        return ~F.coalesce(F.exists("_spans", lambda s: (s["start"] <= pos) & (pos < s["end"])),
                           F.lit(False))

    before = F.col("pos") - 1
    rest = spanned.select("business_id", "_pieces", "_spans",
                          F.posexplode("_pieces").alias("pos", "piece")).where(
        outside(F.col("pos"))
    ).withColumn("prev", F.when(outside(before), F.get("_pieces", before)))
    return whole.unionByName(_glued_names(rest, names)).distinct()


def _glued_names(pieces: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """``(business_id, category)`` of pieces, those that belong together glued."""
    with_prev = pieces.select("business_id", "pos", "piece", "prev").where(F.col("piece") != "")
    # The glue pairs aggregate the whole table; measuring them first would
    # run that aggregation twice, so adaptive execution picks the join.
    glue = glued_pieces(with_prev)
    if names is not None:
        glue = _not_both_listed(glue, names)
    marked = with_prev.join(glue, ["prev", "piece"], "left")
    starts = F.when(F.col("_glued").isNull(), 1).otherwise(0)
    window = Window.partitionBy("business_id").orderBy("pos")
    numbered = marked.withColumn("_name", F.sum(starts).over(window))
    glued = numbered.groupBy("business_id", "_name").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda s: s["piece"]),
            NAME_SEP,
        ).alias("category")
    )
    return glued.select("business_id", "category").distinct()


def category_counts(business: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Businesses per category name."""
    return business_categories(business, names).groupBy("category").agg(
        F.count(F.lit(1)).alias("business_count")
    )


def top_rated_by_category(review: DataFrame, business: DataFrame, k: int = 3,
                          names: DataFrame | None = None) -> DataFrame:
    """Ranks 1 to ``k`` by mean stars within each category, ties by id."""
    rated = business_averages(review).where(F.col("avg_stars").isNotNull())
    members = business_categories(business, names).join(rated, "business_id", "inner")
    ranked = top_k_per_group(members, "category", "avg_stars", "business_id", k)
    return ranked.select("category", F.col("rank").cast("int"), "business_id", "avg_stars")


def category_rating_summary(review: DataFrame, business: DataFrame,
                            names: DataFrame | None = None) -> DataFrame:
    """Per category name: businesses, their review rows, rated rows and mean stars.

    Reviews are reduced to one row per business before they meet the
    categories, so a business with a huge share of the reviews arrives as one
    row per category it lists.
    """
    per_business = review.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("stars").alias("_sum"),
        F.count("stars").alias("_rated"))
    joined = business_categories(business, names).join(per_business, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("review_count"),
        F.coalesce(F.sum("_rated"), F.lit(0)).cast("long").alias("rated_count"),
        (F.sum("_sum") / F.sum("_rated")).alias("avg_stars"),
    )
