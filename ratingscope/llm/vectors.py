"""Near-duplicate vectors by exact cosine, in tiles that stop early.

Vectors are turned to the principal axes of the whole table, so most of a dot
product lies in its first terms.  A tile of vectors is compared with another a
block of axes at a time.  What the remaining axes can add is at most the product
of the two suffix norms; pairs that cannot reach the threshold any more are
dropped, and a tile without other pairs stops.  The cosine of what is left is
taken from the vectors as given.

Equal vectors count as one, and a tile gives for each vector a number of links and
one vector that it is joined with, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.components import connected_components
from ratingscope.llm.stages import stage

SIMILAR_COSINE = 0.93

#: Vectors of one label in a tile.
TILE = 1000

#: Axes that are added at a time.
AXES = 16


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of ``embedding``, the axes by falling share of its squares.

    All rows count.  What reaches the driver is one square matrix for each length.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                rows = _unit(_matrix(batch["embedding"].filter(pa.array(sizes == size))))
                sums[size] = sums.get(size, 0) + rows.T @ rows
        for size, total in sums.items():
            places = np.arange(size * size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), size), pa.int32()), pa.array(places), pa.array(total.ravel())],
                ["size", "place", "value"],
            )

    summed = (
        vectors.select("size", "embedding")
        .mapInArrow(products, "size int, place long, value double")
        .groupBy("size", "place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sizes, places, values = (summed[name].to_numpy() for name in ("size", "place", "value"))
    axes = {}
    for size in np.unique(sizes).tolist():
        square = np.zeros(size * size)
        square[places[sizes == size]] = values[sizes == size]
        axes[size] = np.linalg.eigh(square.reshape(size, size))[1][:, ::-1]
    return axes


def linked_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` (unit vectors) whose cosine is ``least`` or more."""
    a, b = x @ axes, y @ axes
    dots = np.zeros((len(a), len(b)))
    left, right = (np.sqrt(np.cumsum((m**2)[:, ::-1], axis=1)[:, ::-1]) for m in (a, b))
    for at in range(0, a.shape[1], AXES):
        dots += a[:, at : at + AXES] @ b[:, at : at + AXES].T
        stop = at + AXES
        rest = np.outer(left[:, stop], right[:, stop]) if stop < a.shape[1] else 0.0
        possible = dots + rest >= least - 1e-9
        if possible.sum() <= len(a) + len(b):
            break
    i, j = np.nonzero(possible)
    keep = np.concatenate(
        [np.einsum("ij,ij->i", x[i[k : k + 65536]], y[j[k : k + 65536]]) >= least for k in range(0, len(i), 65536)]
        or [np.empty(0, dtype=bool)]
    )
    return i[keep], j[keep]


def _least_reached(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest one that the links lead to."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[i], least[j])
        after = least.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if (after == least).all():
            return least
        least = after


def find_similar_vectors(vectors: DataFrame, least: float = SIMILAR_COSINE) -> DataFrame:
    """Links between vectors of one label, and the groups that they form.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns vec_id, n_links (other rows with a cosine of ``least`` or more),
    component_id (the smallest vec_id that links lead to, its own included) and
    kept (whether that is its own), one row per input row.  Rows without a label,
    and vectors that are null, empty, zero or hold a null or non-finite value, link
    with nothing, nor do vectors of different lengths.  A row without vec_id links
    with nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    sound = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
        " and exists(embedding, v -> v != 0)"
    )
    classes = stage(
        rows.where(sound)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding")),
        "vector-classes",
    )
    axes = principal_axes(classes)

    def compare(tile: pa.Table) -> pa.Table:
        part, low, high = tile["part"].to_numpy(), tile["low"][0].as_py(), tile["high"][0].as_py()
        units, ids, copies = _unit(_matrix(tile["embedding"])), tile["vec_id"].to_numpy(), tile["copies"].to_numpy()
        x, y = np.flatnonzero(part == low), np.flatnonzero(part == high)
        i, j = linked_pairs(units[x], units[y], axes[units.shape[1]], least)
        i, j = x[i], y[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        joined = ids[_least_reached(len(ids), i, j)]
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "joined": joined[linked]})

    group = ["label", "size"]
    counts = classes.groupBy(*group).agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    tiles = (
        classes.join(counts, group)
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
        .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")})
        .select(*group, "vec_id", "copies", "embedding", "part", "low", "high")
    )
    found = stage(
        tiles.groupBy(*group, "low", "high").applyInArrow(compare, "vec_id long, links long, joined long"),
        "vector-links",
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select("vec_id", "joined"))
    heads = (
        classes.select("label", "embedding", "copies", F.col("vec_id").alias("head"))
        .join(links.withColumnRenamed("vec_id", "head"), "head", "left")
        .join(joined.withColumnRenamed("node", "head"), "head", "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "head").alias("component_id"),
        )
    )
    linkable = rows.withColumn("label", F.when(sound, F.col("label")))
    component = F.coalesce("component_id", "vec_id")
    return linkable.join(heads, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
