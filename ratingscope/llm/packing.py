"""Packing tokenised documents into training sequences of a fixed length.

Documents become token ids with an end id after each; only a document longer
than a sequence is cut.  The pieces are then packed by bounded-space online
best-fit: a task streams over its pieces and keeps a fixed number of open
sequences, in a bitset keyed by their free space, so finding the tightest fit
is one shift and one lowest-bit lookup.  When too many are open, the fullest
closes first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ratingscope.llm.texts import REMEMBERED_WORDS

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096

_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


#: A word of plain letters with marks after it, which splits into just those two parts.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=>?@\[-`{-~]*)")

#: How byte-level vocabularies spell the bytes 0x80 to 0xA0 and 0xAD.
_BYTE_SPELLING = {0x80 + k: 0x122 + k for k in range(33)} | {0xAD: 0x143}


class WordTokens(dict):
    """Token ids of each white-space separated word, as little-endian 32-bit bytes.

    The vocabulary drops white space and never joins characters across it, so a
    text's ids are those of its words in order.  Words repeat, so most are looked
    up.  A new plain word is split into its letters and its marks, which repeat
    still more, and only a part that is new goes through the merges.  Any other
    word goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SPELLING)
        ids = array("I", [token.id for token in self.merge(spelled)]).tobytes()
        if len(self.parts) < REMEMBERED_WORDS:
            self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            letters, parts = letters.lower(), self.parts
            ids = parts[letters] if letters in parts else self._part(letters)
            if marks:
                ids += parts[marks] if marks in parts else self._part(marks)
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One encoder for all tasks that a Python worker runs."""
    return WordTokens(tokenizer_json)


def tokenize(
    docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """The token ids of every document, in pieces of at most ``most`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Each document ends
    with ``end_id``, so a null or empty text gives one piece holding that id alone.
    Returns doc_id, piece (from 0), start, length and ids (unsigned little-endian
    32-bit integers).  Repeated rows give repeated pieces.  ``tokenizer_file`` is
    read on the driver and must drop white space, as word-end vocabularies do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()
    width = most * 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = encoder.encode(text) + end
                    for piece, k in enumerate(range(0, len(ids), width)):
                        cut = ids[k : k + width]
                        rows.append((doc, piece, k // 4, len(cut) // 4, cut))
                columns = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES
                )

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return read.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, capacity: int, most_open: int, first_id: int) -> None:
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while a sequence with s free places is open
        self.count = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.count -= 1
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset of a piece: the tightest fit, or a new sequence."""
        if fitting := self.spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES
) -> DataFrame:
    """``pieces`` with the sequence and the place in it that each one gets.

    Reads ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and keeps every
    column; ``sequence_id`` and ``offset`` are added, or replaced if present.
    Pieces are dealt to tasks and ordered by a hash, so neither long runs of
    similar lengths nor small input files hurt the fit, and a repeated task packs
    alike.  Tasks get as many pieces as the session's partition size allows.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = T.StructType(
        [*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            if batch.num_rows:
                placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array(c, pa.int64()) for c in zip(*placed, strict=True))],
                    [*batch.schema.names, "sequence_id", "offset"],
                )

    order = F.xxhash64("doc_id", "piece")
    dealt = kept.repartition(order).sortWithinPartitions(order, "doc_id", "piece", "length")
    return dealt.mapInArrow(run, schema)
