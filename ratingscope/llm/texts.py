"""Words and text blocks, as the operators on documents read them inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Most text that one step of array work takes at once.  A longer document is
#: a block of its own, since no text is ever cut.
BLOCK_BYTES = 4 << 20

#: Most distinct words that a Python worker remembers; frequent ones come early.
REMEMBERED_WORDS = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """A 64-bit code for each word, computed once and then looked up."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = code
        return code


def lower_words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than space and ``\\t`` to ``\\r``, with A-Z lowered."""
    return text.lower().split() if text else []


def mix(codes: np.ndarray) -> np.ndarray:
    """A new array with the bits of each 64-bit code scattered over the whole code."""
    codes = codes ^ (codes >> np.uint64(32))
    codes *= _ODD
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(32)
    return codes


def word_windows(codes: np.ndarray, size: int) -> np.ndarray:
    """The code of every run of ``size`` consecutive words, by its first word."""
    count = len(codes) - size + 1
    total = mix(codes[:count])
    for k in range(1, size):
        total *= _ODD
        total += codes[k : k + count]
    return mix(total)


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of the batches with about ``most`` bytes of text, and their texts in UTF-8."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.binary())
        ends = np.cumsum(np.array(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop
