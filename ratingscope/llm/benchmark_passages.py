"""Passages of benchmark items inside documents, so that training data can be cleaned of them.

A prefix-filtered set join on built-in functions alone.  Every item is cut into windows
of a fixed number of words, and each window is a set of short shingles.  A document that
holds a window holds all its shingles, so it is enough to look for one of them: the
rarest, by how often the documents have it.  Where it occurs, its place in the window
says where the window would have to lie, which rules out what would begin or end
outside the document.  What is left is compared word by word.

The documents never move.  What is broadcast to them is measured first, and a benchmark
too large for one broadcast goes over them in several parts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.llm.stages import discard, stage
from ratingscope.operators.joins import measured_size
from ratingscope.session import broadcast_max_bytes, broadcast_max_rows

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

#: What separates words: every ASCII character but letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text, with their capitals; none for a null text."""
    return F.coalesce(
        F.array_remove(F.split(text, _SEPARATORS), ""), F.array().cast("array<string>")
    )


def _lowered(words: Column) -> Column:
    """Words as one text, with only A-Z lowered."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def _shingle(words: Column, at: Column, size: int) -> Column:
    """The code of ``size`` words from place ``at``, counted from 1.

    All letters are lowered here, which is quicker than A-Z alone and can only let more
    windows through to the comparison.
    """
    return F.xxhash64(*[F.lower(F.get(words, at - 1 + k)) for k in range(size)])


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """item_id, text and n_words of every window; an item shorter than one is a window."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = words.where(F.size("words") > 0).withColumn("start", F.explode(F.sequence(F.lit(1), last)))
    window = F.slice("words", F.col("start"), window_words)
    return starts.select("item_id", _lowered(window).alias("window"), F.size(window).alias("n_words")).distinct()


def _parts(table: DataFrame, code: str) -> list[DataFrame]:
    """The table in parts that are each small enough to be broadcast."""
    spark = table.sparkSession
    rows, size = measured_size(table)
    count = 1 + max(rows // broadcast_max_rows(spark), size // broadcast_max_bytes(spark))
    return [F.broadcast(table.where(F.pmod(F.xxhash64(code), F.lit(count)) == k)) for k in range(count)]


def _places(docs: DataFrame, size: int, first: int) -> DataFrame:
    """Every place of every document from ``first`` on, with the shingle that begins there.

    Place 0 stands for the document itself and has no shingle.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_code"), _words(F.col("text")).alias("words"))
    places = words.withColumn("at", F.explode(F.sequence(F.lit(first), F.greatest(F.size("words"), F.lit(first)))))
    return places.withColumn("shingle", F.when(F.col("at") > 0, _shingle(F.col("words"), F.col("at"), size)))


def _rarest_shingles(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Each window that may occur, with the place and code of its rarest shingle.

    A window with a shingle that no document has is left out.
    """
    chosen = []
    for size in sizes:
        own = windows.where(F.least("n_words", F.lit(SHINGLE_WORDS)) == size)
        last = F.col("n_words") - size + 1
        placed = own.withColumn("place", F.explode(F.sequence(F.lit(1), last)))
        placed = placed.withColumn("shingle", _shingle(F.split("window", " "), F.col("place"), size))
        placed = stage(placed, "window-shingles")
        counts = None
        for part in _parts(placed.select("shingle").distinct(), "shingle"):
            found = _places(docs, size, 1).select("shingle").join(part, "shingle")
            found = found.groupBy("shingle").agg(F.count("*").alias("occurrences"))
            counts = found if counts is None else counts.union(found)
        rated = placed.join(counts, "shingle", "left")
        rank = F.struct(F.coalesce("occurrences", F.lit(0)).alias("occurrences"), "place", "shingle")
        best = rated.groupBy("window_id", "window", "n_words").agg(F.min(rank).alias("rarest"))
        chosen.append(
            best.where("rarest.occurrences > 0").select(
                "window_id", "window", "n_words", F.lit(size).alias("size"), "rarest.place", "rarest.shingle"
            )
        )
    table = chosen[0]
    for other in chosen[1:]:
        table = table.union(other)
    return stage(table, "rarest-shingles")


def _occurrences(docs: DataFrame, prefixes: DataFrame, sizes: list[int]) -> DataFrame:
    """Where windows occur, and one row with place 0 for each document.

    Returns doc_id, text_code, start, n_words (of the window or the document) and window_id.
    """
    found, first = None, 0
    for size in sizes:
        for part in _parts(prefixes.where(F.col("size") == size).drop("size"), "window_id"):
            part = part.withColumnRenamed("n_words", "length")
            start = F.col("at") - F.col("place") + 1
            inside = (start >= 1) & (start + F.col("length") - 1 <= F.size("words"))
            same = F.when(inside, _lowered(F.slice("words", start, F.col("length"))) == F.col("window"))
            places = _places(docs, size, first)
            hits = places.join(part, (places["shingle"] == part["shingle"]) & same, "left")
            hits = hits.where("at = 0 or window_id is not null").select(
                "doc_id",
                "text_code",
                F.when(F.col("at") == 0, 0).otherwise(start).alias("start"),
                F.when(F.col("at") == 0, F.size("words")).otherwise(F.col("length")).alias("n_words"),
                "window_id",
            )
            found, first = hits if found is None else found.union(hits), 1
    return stage(found, "occurrences")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is passages of benchmark items, and of which.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``;
    other columns are ignored.  Words are runs of ASCII letters and digits and of all
    characters beyond ASCII; only A-Z are lowered.  A word is hit if it lies in an
    occurrence of ``window_words`` consecutive words of an item, or of all words of a
    shorter item.  Null and empty texts have no words and are never hit.

    Returns one row per row of ``docs``, repeated rows included: doc_id, n_words, n_hit
    and ``item_ids``, the ids of the items that occur, as sorted texts.  Items that
    repeat an id count as one, and those with a null id are hit but not named.
    """
    windows = stage(_item_windows(items, window_words), "item-windows")
    texts = windows.select("window", "n_words").distinct()
    distinct = stage(texts.withColumn("window_id", F.monotonically_increasing_id()), "windows")
    least = F.least("n_words", F.lit(SHINGLE_WORDS)).alias("size")
    sizes = sorted(row["size"] for row in distinct.select(least).distinct().collect()) or [SHINGLE_WORDS]
    prefixes = _rarest_shingles(docs, distinct, sizes)
    found = _occurrences(docs, prefixes, sizes)
    discard(prefixes)

    document = ["doc_id", "text_code"]
    hits = found.where("start > 0").select(*document, "start", (F.col("start") + F.col("n_words")).alias("end"))
    before = Window.partitionBy(*document).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    new = hits.distinct().withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
    n_hit = new.groupBy(*document).agg(F.sum("new").alias("n_hit"))

    named = found.where("start > 0").select(*document, "window_id").distinct()
    named = named.join(distinct.select("window_id", "window"), "window_id").join(windows.drop("n_words"), "window")
    named = named.groupBy(*document).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))

    # Rows that repeat both id and text are counted, and come out as often as they went in.
    every = found.where("start = 0").groupBy(*document, "n_words").agg(F.count("*").alias("copies"))
    every = every.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    for part in (n_hit, named):
        renamed = part.withColumnsRenamed({"doc_id": "id", "text_code": "code"})
        same = every["doc_id"].eqNullSafe(renamed["id"]) & (every["text_code"] == renamed["code"])
        every = every.join(renamed, same, "left").drop("id", "code")
    return every.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
