"""Groups of words that are spelling variants of a much more frequent word.

Comparing all words with each other is out of the question, and so is looking up all
strings one edit away, as an alphabet has too many letters.  So letters are first reduced
to a few symbols.  Words one edit apart are then equal or one edit apart in symbols, and a
word's full neighbourhood is small enough to write down and to join with the reduced
words of the vocabulary.  Every pair found is checked on the words themselves.

A bitmap of the reduced vocabulary, of a fixed size, goes along to where neighbourhoods
are written down, so nearly all strings that no word has are dropped there.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.stages import discard, stage
from ratingscope.llm.texts import mix, text_blocks

LEAST_LENGTH = 7
LEAST_COUNT = 2

#: How many times as frequent as a variant its form must be.
FORM_FACTOR = 10

#: One letter in so many words is dropped where words are taken from texts.
DROPPED_ONE_IN = 31

#: Symbols that letters are reduced to.
SYMBOLS = 8

#: The bitmap of reduced words has two to the power of this many bits, 16 MB.
BITMAP_POWER = 27

#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000

_ODD = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_ODD, -1, 1 << 64))
_REDUCED = "key long, word string, n long"


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word and n.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are the runs of the
    letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lowered.  In one of
    ``DROPPED_ONE_IN`` pairs of a document and a word, chosen by their checksum, the word
    loses a letter, as a writer would drop it.  Only words of ``LEAST_LENGTH`` letters
    that occur ``LEAST_COUNT`` times are returned.  Null texts have no words.
    """
    run_of_letters = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        words, numbers = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
        return pa.RecordBatch.from_arrays([words, numbers], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch, texts in text_blocks(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                seed = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                for word, count in Counter(run_of_letters.findall((text or b"").lower().decode())).items():
                    code = zlib.crc32(word.encode(), seed)
                    if code % DROPPED_ONE_IN == 0:
                        at = code % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < LEAST_LENGTH:
                            continue
                    total[word] += count
            if len(total) > HELD_WORDS:
                yield rows(total)
                total.clear()
        yield rows(total)

    found = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _powers(length: int) -> np.ndarray:
    """Powers of an odd number, by which the symbols of a word are weighted."""
    return np.cumprod(np.append(np.uint64(1), np.full(length, _ODD, dtype=np.uint64)))


def reduced(words: list[str], length: int) -> np.ndarray:
    """The symbols of words that all have ``length`` letters, from 1 to ``SYMBOLS``."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return (letters % SYMBOLS + 1).astype(np.uint64).reshape(-1, length)


def own_keys(symbols: np.ndarray) -> np.ndarray:
    """One code for each row of symbols."""
    return mix((symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


def neighbour_keys(symbols: np.ndarray) -> np.ndarray:
    """The codes of all rows of symbols up to one edit from each row, with repeats."""
    count, length = symbols.shape
    powers = _powers(length)
    before = np.zeros((count, length + 1), dtype=np.uint64)
    np.cumsum(symbols * powers[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
    after = before[:, -1:] - before
    keys = [before[:, :-1] + after[:, 1:] * _INVERSE]
    for symbol in range(1, SYMBOLS + 1):
        keys.append(before[:, :-1] + np.uint64(symbol) * powers[:-1] + after[:, 1:])
        keys.append(before + np.uint64(symbol) * powers + after * np.uint64(_ODD))
    return mix(np.concatenate(keys, axis=1))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Words of one length with their counts and symbols, some thousands at a time."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == length)
            most = 1 + 2_000_000 // (SYMBOLS * length)
            for start in range(0, len(places), most):
                own = batch.take(pa.array(places[start : start + most]))
                yield own["word"], own["n"], reduced(own["word"].to_pylist(), length)


def _write_reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, counts, symbols in _by_length(batches):
        keys = pa.array(own_keys(symbols).view(np.int64))
        yield pa.RecordBatch.from_arrays([keys, words, counts], ["key", "word", "n"])


def _bitmap(reduced_words: DataFrame) -> np.ndarray:
    """A bit for the start of every key that occurs, put together by Spark in rows of 4 KB."""
    bit = F.shiftrightunsigned("key", 64 - BITMAP_POWER) + 1
    rows = reduced_words.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bitmap = np.zeros((1 << BITMAP_POWER) // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():
        bits = np.frombuffer(row["bits"], dtype=np.uint8)
        bitmap[(row["row"] - 1) * len(bits) :][: len(bits)] = bits
    return bitmap


def find_near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    Reads ``word`` and ``n``, each word once.  Returns word, n, near_word and near_n,
    every pair in both directions.
    """
    vocabulary = stage(words.select("word", "n").mapInArrow(_write_reduced, _REDUCED), "reduced-words")
    shared = words.sparkSession.sparkContext.broadcast(_bitmap(vocabulary))

    def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, counts, symbols in _by_length(batches):
            keys = neighbour_keys(symbols)
            bits = keys >> np.uint64(64 - BITMAP_POWER)
            in_use = shared.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
            rows, columns = np.nonzero(in_use)
            found = np.unique(np.stack([rows.astype(np.uint64), keys[rows, columns]], axis=1), axis=0)
            places = pa.array(found[:, 0].astype(np.int64))
            keys = pa.array(np.ascontiguousarray(found[:, 1]).view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, own.take(places), counts.take(places)], ["key", "word", "n"])

    near = vocabulary.withColumnsRenamed({"word": "near_word", "n": "near_n"})
    found = vocabulary.select("word", "n").mapInArrow(neighbourhoods, _REDUCED).join(near, "key")
    return found.where(F.levenshtein("word", "near_word", 1) == 1).select("word", "n", "near_word", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to: word and root.

    A form is ``FORM_FACTOR`` times as frequent as its word, so chains are short; each
    round doubles how far they are followed.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        followed = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        after = stage(followed, "roots")
        discard(roots)
        roots = after


def group_spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word, and the one that its forms lead to.

    Reads ``word`` and ``n``, each word once.  A word's form is its most frequent near
    word, the smallest in code-point order if several are, provided it is at least
    ``FORM_FACTOR`` times as frequent.  Returns one row per word: word, form (null if it
    has none), root (the word itself if it has no form), n, n_near and form_n.
    """
    words = stage(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word"))
    near = find_near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    has_form = -F.col("best.rank") >= FORM_FACTOR * F.col("n")
    found = found.select(
        "word",
        F.when(has_form, F.col("best.near_word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.rank")).alias("form_n"),
    )
    found = stage(found, "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
