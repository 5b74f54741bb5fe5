"""Removal of passages that repeat across documents, by a sparse suffix sort.

Every 100-byte window that also starts earlier is found, and what such windows
cover is removed.  Sorting all suffixes to that depth would move every byte a
hundred times, so the digits of the radix sort are taken where they tell most.

The first digit of a window is its least 32-byte gram, by hash, and the leftmost if
that is there twice.  Neighbouring windows share its place, so a run of them is one
row, some 35 times fewer than there are suffixes.  Equal windows have it at the same
distance from their start, so those of one run all differ.  A first digit that occurs once is settled.  The second digit is the
content of the whole run: equal runs hold equal windows, and all but the earliest
are repeats.  Where runs share a first digit and then differ, at the edges of a
passage, a third digit tells whether they agree at all beyond the gram: of the other
68 bytes of a common window, 34 or more lie on one side of it.  Only runs that agree
there are sorted by single windows, by their full content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.llm.stages import stage
from ratingscope.llm.texts import mix, text_blocks

#: Bytes in a row that must also start earlier to be removed.
WINDOW = 100

GRAM = 32
GRAMS = WINDOW - GRAM + 1

#: Stands for a missing document id, which comes before all others.
NO_ID = -(1 << 63)

_ODD = np.uint64(0xD6E8FEB86659FD93)
_ROWS = "first long, rest long, doc long, start int, n int, kind int"

#: What a row is: windows to sort, or repeats.
_SORT, _REPEAT = 0, 1

#: The lowest bit of ``kind`` says that; above them are short codes of the bytes
#: around the gram, to the left and to the right.
_KIND_BITS, _SIDE_BITS = 1, 14

#: Least bytes of a window on one side or the other of its gram.
SIDE = (WINDOW - GRAM + 1) // 2


def grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of each run of 32 bytes."""
    codes = mix(np.ndarray(len(text) - 7, "<u8", text, strides=(1,)))
    for width in (8, 16):
        codes = mix(codes[:-width] * _ODD + codes[width:])
    return codes


def window_codes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the whole window at each start."""
    found = codes[starts]
    for at in (GRAM, 2 * GRAM, WINDOW - GRAM):
        found = mix(found * _ODD + codes[starts + at])
    return found


def _slide(values: np.ndarray, width: int, keep) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values, done = keep(values[:-done], values[done:]), done * 2
    return keep(values[: -(width - done)], values[width - done :]) if width > done else values


def runs(text: bytes) -> tuple[np.ndarray, ...]:
    """First digit, content, first window, number of windows and kind of each run."""
    codes = grams(text)
    least = _slide(codes, GRAMS, np.minimum)
    # The leftmost least gram is another one if a lesser one comes in, or if it drops out itself.
    leaves = codes[: len(least) - 1] == least[:-1]
    starts = np.flatnonzero(np.append(True, leaves | (least[1:] != least[:-1])))
    counts = np.diff(np.append(starts, len(least)))
    ends = window_codes(codes, np.append(starts, starts + counts - 1))
    content = mix(ends[: len(starts)] * _ODD + ends[len(starts) :]) + counts.astype(np.uint64)

    # Where the run's least gram is: the first such place in its last window.
    edge = np.zeros(GRAMS - 1, dtype=np.uint64)
    places = np.flatnonzero(codes == _slide(np.concatenate((edge, least, edge)), GRAMS, np.maximum))
    at = np.searchsorted(places, starts + counts - 1)
    while (wrong := codes[places[at]] != least[starts]).any():
        at += wrong
    middle = places[at]
    kinds = np.full(len(starts), _SORT, dtype=np.int32)
    for side, low in enumerate((middle - SIDE, middle)):
        ends = [codes[np.clip(low + k, 0, len(codes) - 1)] for k in (0, SIDE)]
        code = mix(ends[0] * _ODD + ends[1]) >> np.uint64(64 - _SIDE_BITS)
        kinds |= code.astype(np.int32) << np.int32(_KIND_BITS + side * _SIDE_BITS)
    return least[starts], content, starts, counts, kinds


def _settle(first, rest, doc, start, n, kind) -> Iterator[pa.RecordBatch]:
    """Settle what repeats within one block of texts, and pass on the earliest.

    However often a passage occurs, each block sends one row for it to be sorted.
    Repeats go to partitions of their own, neighbouring ones as one row.
    """
    order = np.lexsort((start, doc, rest, first))
    first, rest, doc, start, n, kind = (x[order] for x in (first, rest, doc, start, n, kind))
    same = np.append(False, (first[1:] == first[:-1]) & (rest[1:] == rest[:-1]))
    heads = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    itself = same & (doc == doc[heads]) & (start == start[heads])  # a row given twice
    again, other = np.flatnonzero(same & ~itself), np.flatnonzero(~same)
    again = again[np.lexsort((start[again], doc[again]))]
    d, s, e = doc[again], start[again], start[again] + n[again]
    cuts = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (s[1:] > e[:-1]))) if len(d) else again
    lengths = (np.maximum.reduceat(e, cuts) - s[cuts]) if len(d) else again
    spread = mix((d[cuts] ^ s[cuts]).astype(np.uint64)).view(np.int64)
    columns = [
        (first[other].view(np.int64), spread),
        (rest[other].view(np.int64), spread),
        (doc[other], d[cuts]),
        (start[other].astype(np.int32), s[cuts].astype(np.int32)),
        (n[other].astype(np.int32), lengths.astype(np.int32)),
        (kind[other].astype(np.int32), np.full(len(cuts), _REPEAT, dtype=np.int32)),
    ]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c)) for c in columns], ["first", "rest", "doc", "start", "n", "kind"]
    )


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches, most=16 << 20):
        found = [
            (doc, runs(text))
            for doc, text in zip(batch["doc"].to_pylist(), texts, strict=True)
            if text and len(text) >= WINDOW
        ]
        if found:
            first, rest, start, n, kind = (np.concatenate(c) for c in zip(*(r for _, r in found), strict=True))
            doc = np.repeat([d for d, _ in found], [len(r[0]) for _, r in found])
            yield from _settle(first, rest, doc, start, n, kind)


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the runs asked for."""
    for batch, texts in text_blocks(batches):
        first, rest, doc, start = [], [], [], []
        for d, text, asked in zip(batch["doc"].to_pylist(), texts, batch["asked"], strict=True):
            spans = asked.values
            lows, counts = (spans.field(k).to_numpy() for k in (0, 1))
            wanted = np.unique(np.concatenate([np.arange(a, a + c) for a, c in zip(lows, counts, strict=True)]))
            wanted = wanted[wanted <= len(text) - WINDOW]
            if not len(wanted):
                continue
            codes = grams(text)
            first.append(window_codes(codes, wanted))
            # 32 more bits make a code of 96; whole second codes would double what is moved.
            rest.append(window_codes(codes ^ _ODD, wanted) >> np.uint64(32))
            start.append(wanted)
            doc.append(np.full(len(wanted), d))
        if first:
            first, rest, doc, start = (np.concatenate(c) for c in (first, rest, doc, start))
            yield from _settle(first, rest, doc, start, np.ones_like(start), np.zeros_like(start))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches):
        rows = []
        for text, repeats in zip(texts, batch["repeats"].to_pylist(), strict=True):
            text, kept, at, removed, spans = text or b"", [], 0, 0, 0
            end = -1
            for low, count in sorted((r["start"], r["n"]) for r in repeats or ()):
                high = min(low + count - 1 + WINDOW, len(text))
                if low > end:
                    kept.append(text[at:low])
                    spans += 1
                    end = low
                removed += max(high - end, 0)
                end = at = max(end, high)
            kept.append(text[at:])
            rows.append((len(text), removed, spans, b"".join(kept)))
        n_bytes, removed, spans, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(n_bytes), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())],
            ["doc", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of any 100-byte string that also starts earlier.

    Reads ``doc_id`` and ``text`` as UTF-8; other columns are ignored.  Earlier is in
    a document with a smaller doc_id, or further ahead in the same one.  Strings are
    judged on the input, not on what is left, and never cross documents.  Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the remaining
    bytes, which need not be whole characters), one row per input row.  A null text
    counts as empty.  Rows that repeat an id are one document: they are not repeats
    of each other, and each loses what is found in any of them.  A missing id comes
    before all others.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    here = F.struct("doc", "start")
    alike = Window.partitionBy("first", "rest").orderBy("doc", "start")
    sorted_runs = texts.mapInArrow(_find_runs, _ROWS).withColumn("earliest", F.first(here).over(alike))
    kind = F.col("kind").bitwiseAND((1 << _KIND_BITS) - 1)
    sides = [F.shiftright("kind", _KIND_BITS + k * _SIDE_BITS).bitwiseAND((1 << _SIDE_BITS) - 1) for k in (0, 1)]

    def differ(*digits: str) -> Column:
        alike = Window.partitionBy("first", *digits)
        return F.min("rest").over(alike) != F.max("rest").over(alike)

    sorted_runs = (
        sorted_runs.withColumns({"differ": differ(), "later": F.col("earliest") != here})
        .where((kind == _REPEAT) | F.col("later") | F.col("differ"))
        .withColumns({"left": sides[0], "right": sides[1]})
        .withColumns({"near_left": differ("left"), "near_right": differ("right")})
        .withColumn("repeat", (kind == _REPEAT) | F.col("later"))
    )
    wanted = F.col("repeat") | F.col("near_left") | F.col("near_right")
    settled = stage(sorted_runs.where(wanted).select("doc", "start", "n", "repeat"), "repeated-runs")
    span = F.struct("start", "n")
    asked = settled.where("not repeat").groupBy("doc").agg(F.collect_list(span).alias("asked"))
    windows = texts.join(asked, "doc").mapInArrow(_find_windows, _ROWS)
    repeated = windows.withColumn("earliest", F.first(here).over(alike)).where(
        (F.col("kind") == _REPEAT) | (F.col("earliest") != here)
    )
    repeats = (
        settled.where("repeat").select("doc", "start", "n").union(repeated.select("doc", "start", "n"))
        .groupBy("doc")
        .agg(F.collect_list(span).alias("repeats"))
    )
    cut = texts.join(repeats, "doc", "left").mapInArrow(
        _cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
