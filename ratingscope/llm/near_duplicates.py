"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  A signature has 32 symbols of 16 bits; two sets agree
in each symbol with the probability of their similarity.  Signatures are cut into
8 chunks of 4 symbols.  By the pigeonhole principle, two signatures that differ in
at most 15 symbols differ in at most one symbol of some chunk, so every such pair
meets in an index keyed by a chunk with one symbol left out.  Where all members of a
bucket agree in the symbol left out, too, another bucket has them all, so it is dropped.

Documents that meet are not paired with each other, as a group of copies would
give a square of pairs.  Equal sets count as one.  Each is compared with the
smallest of its bucket, which joins up most groups.  Only what still lies in
different components of one bucket is then compared pair by pair, on sketches
inside the tasks.  Every link is confirmed on the full sets, and only texts of pairs
still in question are moved for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.components import connected_components
from ratingscope.llm.stages import discard, stage
from ratingscope.llm.texts import WordCodes, lower_words, mix, text_blocks, word_windows
from ratingscope.operators.joins import join_broadcast_semi, maybe_broadcast

SHINGLE_WORDS = 5

#: Linked documents share at least this many hundredths of their joint shingles.
SIMILAR_PERCENT = 75

CHUNKS, CHUNK_SYMBOLS = 8, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Pairs that met are compared further up to this many different symbols.  Of those with
#: a similarity of 0.75, about one in 700,000 has more.
MOST_COMPARED = 20

#: Smallest hashes of a set that are compared before its full set is; 256 estimate a
#: similarity of 0.75 with a standard error of 0.027, and smaller sets exactly.
SKETCH = 256
SKETCH_MARGIN = 0.1
#: Between smaller sets, only hashes that happen to be equal make a difference.
WHOLE_MARGIN = 0.01

#: Members of a bucket that one task compares with each other at once.
TILE = 1000

_MULTIPLIERS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None, codes: WordCodes) -> np.ndarray:
    """Sorted distinct codes of the text's shingles; a shorter text is one shingle."""
    words = lower_words(text)
    found = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    return np.unique(word_windows(found, min(SHINGLE_WORDS, len(words)))) if words else found


def signature(found: np.ndarray) -> np.ndarray:
    """The set's MinHash symbols: for each multiplier, the top bits of the least product."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 4096):
        least = np.minimum(least, (found[at : at + 4096] * _MULTIPLIERS[:, None]).min(axis=1))
    return (least >> np.uint64(48)).astype("<u2")


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """For each signature, its chunks with one symbol left out, each with its own tag."""
    chunks = symbols.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
    keys = []
    for out in range(CHUNK_SYMBOLS):
        a, b, c = (chunks[:, :, k] for k in range(CHUNK_SYMBOLS) if k != out)
        tag = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(out)
        keys.append(a | b << np.uint64(16) | c << np.uint64(32) | tag << np.uint64(48))
    return np.stack(keys, axis=2).reshape(len(symbols), -1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch, texts in text_blocks(batches):
        sets = [shingles(text, codes) for text in texts]
        marks = [(int(mix(s).sum()), int((mix(s ^ _MULTIPLIERS[0]) >> np.uint64(1)).sum())) for s in sets]
        symbols = [signature(s).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(map(len, sets), pa.int64()),
                pa.array([f"{a:x}.{b:x}" if len(s) else None for s, (a, b) in zip(sets, marks, strict=True)]),
                pa.array(symbols, pa.binary()),
                pa.array([(s[:SKETCH] >> np.uint64(32)).astype("<u4").tobytes() for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_code", "symbols", "sketch"],
        )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each document, with the symbol that each leaves out."""
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), "<u2").reshape(-1, SYMBOLS)
        keys = index_keys(symbols)
        docs = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs), pa.array(keys.ravel()), pa.array(symbols.ravel().astype(np.int32))],
            ["doc_id", "key", "left_out"],
        )


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures differ in few enough symbols."""
    for batch in batches:
        x, y = (
            np.frombuffer(b"".join(batch[name].to_pylist()), "<u2").reshape(-1, SYMBOLS)
            for name in ("symbols", "other_symbols")
        )
        near = (x != y).sum(axis=1) <= MOST_COMPARED
        yield batch.select(["doc_id", "other"]).filter(pa.array(near))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    codes = WordCodes()
    for batch, texts in text_blocks(batches):
        linked, last, y = [], None, np.empty(0)
        for text, other in zip(texts, batch["other_text"].cast(pa.binary()).to_pylist(), strict=True):
            if other != last:  # pairs of one document mostly come together
                last, y = other, shingles(other, codes)
            x = shingles(text, codes)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
        yield batch.select(["doc_id", "other"]).filter(pa.array(linked, pa.bool_()))


def _confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Of the pairs doc_id and other, those that are links, stored."""
    pairs = stage(pairs, "near-duplicate-pairs")
    own = join_broadcast_semi(docs, pairs, "doc_id").join(maybe_broadcast(pairs), "doc_id")
    others = join_broadcast_semi(docs, pairs.select(F.col("other").alias("doc_id")), "doc_id")
    links = stage(
        own.join(others.toDF("other", "other_text"), "other")
        .select("doc_id", "other", "text", "other_text")
        .mapInArrow(_confirmed, "doc_id long, other long"),
        "near-duplicate-links",
    )
    discard(pairs)
    return links


class Sketches:
    """The sketches of one bucket's members, compared one against all."""

    def __init__(self, sketches: list[np.ndarray]) -> None:
        self.sketches = sketches
        self.flat = np.concatenate(sketches)
        self.values, self.places = np.unique(self.flat, return_inverse=True)
        self.starts = np.cumsum([0, *map(len, sketches[:-1])])
        whole = np.iinfo(np.uint32).max
        self.reach = np.array([s[-1] if len(s) == SKETCH else whole for s in sketches], dtype=np.uint32)
        self.margins = np.array([SKETCH_MARGIN if len(s) == SKETCH else WHOLE_MARGIN for s in sketches])

    def similarity(self, i: int) -> np.ndarray:
        """Jaccard similarities with member ``i``, up to where both sketches reach."""
        mine = np.zeros(len(self.values), dtype=bool)
        mine[np.searchsorted(self.values, self.sketches[i])] = True
        both = np.add.reduceat(mine[self.places], self.starts, dtype=np.int64)
        own = np.searchsorted(self.sketches[i], self.reach, side="right")
        theirs = np.add.reduceat(self.flat <= self.reach[i], self.starts, dtype=np.int64)
        return both / (own + theirs - both)

    def may_link(self, i: int) -> np.ndarray:
        """Which members may be linked with member ``i``."""
        return self.similarity(i) >= SIMILAR_PERCENT / 100 - np.maximum(self.margins, self.margins[i])


def _meetings(bucket: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Members of one bucket's tiles, each with those of other components to compare it with.

    Pairs whose signatures differ in too many symbols are passed over.  A pair may
    meet in several buckets; only the first of them, by its tag, gives it.
    """
    chunk, out = divmod(bucket["key"][0].as_py() >> 48, CHUNK_SYMBOLS)
    component, part = (bucket[name].to_numpy() for name in ("component", "part"))
    symbols = np.frombuffer(b"".join(bucket["symbols"].to_pylist()), "<u2").reshape(-1, SYMBOLS)
    low, high = bucket["low"][0].as_py(), bucket["high"][0].as_py()
    columns = np.flatnonzero(part == high)
    for i in np.flatnonzero(part == low).tolist():
        others = columns[component[columns] != component[i]]
        if low == high:
            others = others[others > i]
        same = symbols[others] == symbols[i]
        near = same.sum(axis=1) >= SYMBOLS - MOST_COMPARED
        others, same = others[near], same[near].reshape(-1, CHUNKS, CHUNK_SYMBOLS)
        agreed = same.sum(axis=2)
        first = (agreed >= CHUNK_SYMBOLS - 1).argmax(axis=1) == chunk
        first &= np.where(agreed[:, chunk] == CHUNK_SYMBOLS, out == 0, ~same[:, chunk, out])
        if first.any():
            yield i, others[first]


def _members_to_compare(bucket: pa.Table) -> pa.Table:
    """The members of one bucket's tiles that have any to be compared with, each id once."""
    met = np.zeros(len(bucket), dtype=bool)
    for i, others in _meetings(bucket):
        met[i] = met[others] = True
    rows = np.flatnonzero(met)
    _, first = np.unique(bucket["doc_id"].to_numpy()[rows], return_index=True)
    return bucket.drop_columns("symbols").take(pa.array(rows[first]))


def _compare_bucket(bucket: pa.Table) -> pa.Table:
    """Pairs of one bucket's tiles in different components that may be links."""
    ids = bucket["doc_id"].to_numpy()
    sketches = Sketches([np.frombuffer(s, "<u4") for s in bucket["sketch"].to_pylist()])
    left, right = [], []
    for i, others in _meetings(bucket):
        others = others[sketches.may_link(i)[others]]
        left.append(np.full(len(others), ids[i]))
        right.append(ids[others])
    found = [np.concatenate(side) if side else np.empty(0, np.int64) for side in (left, right)]
    return pa.table(found, names=["doc_id", "other"])


def _shared_buckets(keyed: DataFrame) -> DataFrame:
    """The members of each bucket with several, and the smallest of them.

    Members that agree in a whole chunk meet under each of its keys.  One of these is
    enough, so others stay only if some members differ in the symbol they leave out.
    """
    first = F.shiftright("key", 48) % CHUNK_SYMBOLS == 0
    buckets = keyed.groupBy("key").agg(
        F.min("doc_id").alias("least"),
        F.count("*").alias("size"),
        (F.min("left_out") != F.max("left_out")).alias("mixed"),
    )
    buckets = buckets.where((F.col("size") > 1) & (first | F.col("mixed"))).select("key", "least")
    return keyed.select("doc_id", "key").join(buckets, "key")


def _tiles(placed: DataFrame) -> DataFrame:
    """Which members of each bucket are to be compared, in tiles of at most two parts.

    Only members of different components need it, so the largest component of a bucket
    is never compared with itself: its members go to one tile for each part of the
    others, and only the others, mostly few, are repeated.  Parts of the largest
    component have numbers below 0.  Buckets of a single component give no rows, and
    where there are two, the others are not compared with each other either.
    """
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("members"))
    sizes = sizes.groupBy("key").agg(
        F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("size"), F.count("*").alias("components")
    )
    others = F.col("size") - F.col("main.members")
    mixed = sizes.where(others > 0).select(
        "key",
        F.col("main.component").alias("main"),
        F.ceil(F.col("main.members") / TILE).cast("int").alias("main_parts"),
        F.ceil(others / TILE).cast("int").alias("other_parts"),
        "components",
    )
    is_main = F.col("component") == F.col("main")
    code = F.xxhash64("doc_id")
    part = F.when(is_main, -1 - F.pmod(code, "main_parts")).otherwise(F.pmod(code, "other_parts")).cast("int")
    first = F.when(is_main, F.lit(0)).otherwise(-F.col("main_parts"))
    last = F.when(~is_main & (F.col("components") == 2), F.lit(-1)).otherwise(F.col("other_parts") - 1)
    members = placed.join(mixed, "key").withColumn("part", part)
    members = members.withColumn("with", F.explode(F.sequence(first, last)))
    return members.select(
        "key", "doc_id", "component", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")
    )


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    anything but white space, with A-Z lowered.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to, the document's own
    included) and kept (whether that is its own), one row per input row.  A text
    that is null or has no words links with nothing.  Rows that repeat an id are
    one document to the links.  Rows without an id get no links and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_code string, symbols binary, sketch binary"),
        "near-duplicate-signatures",
    )
    named = signed.where("doc_id is not null and set_code is not null")
    classes = named.groupBy("set_code").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("symbols", "doc_id").alias("symbols")
    )
    classes = stage(classes.select("doc_id", "symbols"), "near-duplicate-classes")
    met = stage(_shared_buckets(classes.mapInArrow(_keys, "doc_id long, key long, left_out int")), "near-duplicate-buckets")
    discard(classes)

    members = named.select("doc_id", "symbols", "sketch")
    members = stage(join_broadcast_semi(members, met.select("doc_id").distinct(), "doc_id"), "near-duplicate-members")
    symbols = members.select("doc_id", "symbols")
    stars = (
        met.where("doc_id != least").select("doc_id", F.col("least").alias("other")).distinct()
        .join(symbols, "doc_id")
        .join(symbols.toDF("other", "other_symbols"), "other")
        .select("doc_id", "other", "symbols", "other_symbols")
        .mapInArrow(_near, "doc_id long, other long")
    )
    links = _confirm(stars, docs)
    joined = connected_components(links)

    placed = met.join(maybe_broadcast(joined), met["doc_id"] == joined["node"], "left").select(
        "key", met["doc_id"], F.coalesce("component", met["doc_id"]).alias("component")
    )
    tile = ["key", "low", "high"]
    # Most members turn out by their symbols to have none to be compared with, so they need no sketch.
    tiles = _tiles(placed).join(symbols, "doc_id").groupBy(tile).applyInArrow(
        _members_to_compare, "doc_id long, key long, component long, part int, low int, high int"
    )
    tiles = stage(tiles, "near-duplicate-tiles")
    pairs = (
        join_broadcast_semi(members, tiles.select("doc_id").distinct(), "doc_id")
        .join(maybe_broadcast(tiles), "doc_id")
        .groupBy(tile)
        .applyInArrow(_compare_bucket, "doc_id long, other long")
    )
    late = _confirm(pairs, docs)
    discard(tiles)
    discard(met)
    discard(members)
    # Members already point at their component, so its own links need no second look.
    joined = connected_components(joined.union(late))

    # Only texts with copies or links need to look up their group.
    heads = named.groupBy("set_code").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    groups = heads.join(joined, heads["head"] == joined["node"], "left").where("component is not null or head != last")
    groups = groups.select("set_code", F.coalesce("component", "head").alias("component_id"))
    groups = maybe_broadcast(stage(groups, "near-duplicate-groups"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(groups, "set_code", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
