"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams in order.  A document has
the language whose profile its own is nearest to, counting for each of its
n-grams how far out of place it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.llm.texts import text_blocks

#: N-grams in a profile.
PROFILE_GRAMS = 300

#: The answer for texts without a letter.
UNDETERMINED = "und"

_SPACE = np.uint64(32)
_MERGE_AT = 4_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: bytes | None) -> np.ndarray:
    """Codes of the text's n-grams of 1 to 3 characters, repeated as they occur.

    Letters are lowered and everything else is a word boundary, which counts as a
    character at the start and end of an n-gram but never inside one.
    """
    points = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le"), dtype="<u4")
    points = np.concatenate(([32], np.where(_letters()[points], points, 32), [32]))
    inside = points != 32
    points = points[np.append(True, inside[1:] | inside[:-1])].astype(np.uint64)
    if len(points) < 3:
        return np.empty(0, dtype=np.uint64)
    inside = points != _SPACE
    twos = points[:-1] | points[1:] << np.uint64(21)
    threes = twos[:-1] | points[2:] << np.uint64(42)
    return np.concatenate((points[inside], twos, threes[inside[1:-1]]))


def _counted(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(codes, return_counts=True)
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[starts], np.add.reduceat(counts, starts)


def learn_profiles(docs: DataFrame, size: int = PROFILE_GRAMS) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, over all rows given.

    Reads ``text`` and ``lang``; rows without a language are left out.  Equally
    frequent n-grams are ordered by their codes.  What reaches the driver is
    ``size`` rows for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            return _counted(*(np.concatenate(column) for column in zip(*parts, strict=True)))

        for batch, texts in text_blocks(batches):
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), texts, strict=True):
                by_lang.setdefault(lang, []).append(grams(text))
            for lang, codes in by_lang.items():
                parts = found.setdefault(lang, [])
                parts.append(_counted(np.concatenate(codes)))
                if sum(len(part[0]) for part in parts) > _MERGE_AT:
                    parts[:] = [merge(parts)]
        for lang, parts in found.items():
            codes, counts = merge(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "gram", "n"],
            )

    counted = (
        docs.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").select("lang", "gram").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """The places of all profiled n-grams, ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]], size: int) -> None:
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for lang in self.langs for g in profiles[lang]], dtype=np.uint64))
        self.places = np.full((len(self.langs), len(self.grams) + 1), -1, dtype=np.int64)
        for row, lang in enumerate(self.langs):
            at = np.searchsorted(self.grams, np.array(profiles[lang], dtype=np.uint64))
            self.places[row, at] = np.arange(len(at))

    def nearest(self, text: bytes | None) -> tuple[str, float]:
        """The language, and by what share its distance is less than the next one's."""
        codes, counts = _counted(grams(text))
        if not len(codes) or not self.langs:
            return UNDETERMINED, 0.0
        if len(codes) > self.size:  # what can be among the first, before sorting
            least = np.partition(counts, len(counts) - self.size)[len(counts) - self.size]
            codes, counts = codes[counts >= least], counts[counts >= least]
        codes = codes[np.lexsort((codes, -counts))][: self.size]
        at = np.searchsorted(self.grams, codes)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == codes[known]
        places = self.places[:, np.where(known, at, len(self.grams))]
        out = np.where(places < 0, self.size, np.abs(places - np.arange(len(codes)))).sum(axis=1)
        best = int(out.argmin())
        others = np.delete(out, best)
        next_best = int(others.min()) if len(others) else self.size * len(codes)
        return self.langs[best], (next_best - int(out[best])) / next_best if next_best else 0.0


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_GRAMS) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A text that is null
    or has no letter is ``und`` with score 0, and so is every text when there are
    no profiles.  Of equally near languages the first by name is taken, at score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = Profiles(profiles, size)
        for batch, texts in text_blocks(batches):
            found = [ready.nearest(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return read.mapInArrow(run, "doc_id long, lang_pred string, score double")
