"""Sampled SentencePiece segmentations, and their lossless decoding.

A text can be cut into a vocabulary's pieces in many ways, and training on samples of
them makes a model robust.  For each word, a forward pass over the lattice of its
pieces sums the weight of all ways to reach each position.  A backward pass then
draws the pieces from the end, each with its share of that sum, so a segmentation
comes up in proportion to its weight.

Both passes go over all words of some texts at once.  Words lie side by side, the
longest first, so that all characters at one place of their words are neighbours, and a
step of either pass is array work.  Every draw has its own random number, which follows
from the row's id, the word's place in the text and the place in the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.texts import mix, text_blocks

#: Lower values weigh pieces more alike and so give more varied segmentations.
SHARPNESS = 2.0

#: Text whose words are segmented at once.
BLOCK_BYTES = 1 << 19

_SPACE = "▁"
_ODD = 0x9E3779B97F4A7C15

#: What stands for a space mark in the text itself, which must stay apart from the spaces.
_OWN_MARK = 0x110000


def piece_weight(rank: float, sharpness: float = SHARPNESS) -> float:
    """The logarithm of a piece's weight, by its place in the vocabulary's merges."""
    return -sharpness * float(np.log(rank + 10.0))


class Pieces:
    """The vocabulary's pieces with weights, and the bytes that they stand for."""

    def __init__(self, model: bytes, sharpness: float) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.text = [b""] * size
        found: dict[str, tuple[int, float]] = {}
        for k in range(size):
            piece = vocabulary.id_to_piece(k)
            if vocabulary.is_byte(k):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.text[k] = k, bytes([value])
            elif not (vocabulary.is_control(k) or vocabulary.is_unknown(k)):
                found[piece] = k, piece_weight(min(-vocabulary.get_score(k), size), sharpness)
                self.text[k] = piece.replace(_SPACE, " ").encode()
        #: The weight of a character that is spelled in bytes.
        self.spelled = piece_weight(size, sharpness)
        self.longest = max(map(len, found), default=1)

        # All beginnings of pieces, so a search knows where to stop, in an open hash table.
        beginnings = list(dict.fromkeys(piece[:end] for piece in found for end in range(1, len(piece) + 1)))
        self.ids = np.array([found.get(x, (-1, 0.0))[0] for x in beginnings], dtype=np.int32)
        self.weights = np.array([found.get(x, (-1, 0.0))[1] for x in beginnings])
        self.codes = np.array([self._code(x) for x in beginnings], dtype=np.uint64)
        self._shift = np.uint64(64 - (4 * len(beginnings)).bit_length())
        self._table = np.full(1 << (64 - int(self._shift)), -1, dtype=np.int32)
        for k, slot in enumerate(self._slots(self.codes).tolist()):
            while self._table[slot] >= 0:
                slot = (slot + 1) % len(self._table)
            self._table[slot] = k

    @staticmethod
    def _code(text: str) -> int:
        code = 0
        for k, character in enumerate(text):
            code += (ord(character) + 1) * pow(_ODD, k + 1, 1 << 64)
        return code % (1 << 64)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return ((codes ^ (codes >> np.uint64(29))) * np.uint64(_ODD) >> self._shift).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The beginning of a piece that each code stands for, or -1."""
        slots = self._slots(codes)
        found = self._table[slots]
        open_ = np.flatnonzero((found >= 0) & (self.codes[found] != codes))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self._table)
            found[open_] = self._table[slots[open_]]
            open_ = open_[(found[open_] >= 0) & (self.codes[found[open_]] != codes[open_])]
        return found


class Lattices:
    """The ways to cut each of some words, with the space before it, into pieces."""

    def __init__(self, words: list[str], pieces: Pieces) -> None:
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(-sizes, kind="stable")
        #: Each word's place beside the others, and the characters of each.
        self.ranks = np.empty(len(words), dtype=np.int64)
        self.ranks[order] = np.arange(len(words))
        self.sizes = sizes[order]
        # How many words have a character at each place, and where the first of them lies.
        counts = np.cumsum(np.bincount(sizes)[::-1])[::-1][1:]
        self.columns = np.cumsum(counts) - counts

        text = "".join([_SPACE + words[k] for k in order.tolist()])
        letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        rank = np.repeat(np.arange(len(words)), self.sizes)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        letters[(letters == ord(_SPACE)) & (at > 0)] = _OWN_MARK
        where = self.columns[at] + rank
        characters = np.empty(len(letters), dtype=np.uint64)
        characters[where] = letters + np.uint64(1)  # from 1 on, so each of them changes a code

        #: By the last character of a piece and its length: its weight, later its share, and its id.
        self.shares = np.full((len(letters), pieces.longest), -np.inf, dtype=np.float32)
        self.ids = np.zeros((len(letters), pieces.longest), dtype=np.int32)
        self._find_pieces(pieces, characters, at, rank)
        alone = np.flatnonzero(np.isneginf(self.shares[:, 0]))
        self.shares[alone, 0] = pieces.spelled
        self.ids[alone, 0] = -characters[alone].astype(np.int64)
        self._sum_forward(counts)

    def _find_pieces(self, pieces: Pieces, characters: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
        codes, power = np.zeros(len(at), dtype=np.uint64), 1
        for length in range(pieces.longest):
            inside = at + length < self.sizes[rank]
            at, rank, codes = at[inside], rank[inside], codes[inside]
            end = self.columns[at + length] + rank
            power = power * _ODD % (1 << 64)
            codes = codes + characters[end] * np.uint64(power)
            found = pieces.find(codes)
            is_piece = found >= 0
            is_piece[is_piece] = pieces.ids[found[is_piece]] >= 0
            self.shares[end[is_piece], length] = pieces.weights[found[is_piece]]
            self.ids[end[is_piece], length] = pieces.ids[found[is_piece]]
            at, rank, codes = at[found >= 0], rank[found >= 0], codes[found >= 0]

    def _sum_forward(self, counts: np.ndarray) -> None:
        """Turn weights into running shares of all ways to reach the end of each character."""
        total = np.zeros(len(self.shares))
        for at, (start, count) in enumerate(zip(self.columns.tolist(), counts.tolist(), strict=True)):
            longest = min(at + 1, self.shares.shape[1])
            ways = self.shares[start : start + count, :longest].astype(np.float64)
            for length in range(1, min(at, longest) + 1):
                before = self.columns[at - length]
                ways[:, length - 1] += total[before : before + count]
            most = ways.max(axis=1)
            sums = np.cumsum(np.exp(ways - most[:, None]), axis=1)
            total[start : start + count] = most + np.log(sums[:, -1])
            self.shares[start : start + count, :longest] = sums / sums[:, -1:]
            self.shares[start : start + count, longest:] = 1.0

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a segmentation of each word, one after the other, and how many each has.

        An id below 0 is a character to be spelled in bytes: -1 for U+0000, and so on.
        """
        rank = self.ranks[words]
        end, open_ = self.sizes[rank] - 1, np.arange(len(words))
        sizes, steps = np.zeros(len(words), dtype=np.int64), []
        while len(open_):
            position = self.columns[end] + rank
            number = mix(seeds[open_] + end.astype(np.uint64) * np.uint64(_ODD)) >> np.uint64(40)
            # Both sides have 24 bits, so a number never reaches the last share.
            drawn = (number.astype(np.float32) / np.float32(1 << 24))[:, None] < self.shares[position]
            length = drawn.argmax(axis=1)
            steps.append((open_, self.ids[position, length]))
            sizes[open_] += 1
            end = end - length - 1
            left = end >= 0
            end, rank, open_ = end[left], rank[left], open_[left]
        ids, ends = np.empty(sizes.sum(), dtype=np.int32), np.cumsum(sizes)
        for step, (places, drawn) in enumerate(steps):
            ids[ends[places] - 1 - step] = drawn
        return ids, sizes


def _spell(ids: np.ndarray, owners: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with characters in place of pieces spelled in bytes, and whose each id is."""
    spelled = ids < 0
    if not spelled.any():
        return ids, owners
    characters = [_SPACE.encode() if k == -_OWN_MARK - 1 else chr(-k - 1).encode() for k in ids[spelled].tolist()]
    sizes = np.ones(len(ids), dtype=np.int64)
    sizes[spelled] = list(map(len, characters))
    whole = np.repeat(ids, sizes)
    whole[np.repeat(spelled, sizes)] = pieces.byte_ids[np.frombuffer(b"".join(characters), dtype=np.uint8)]
    return whole, np.repeat(owners, sizes)


class _Places(dict):
    """Different words, numbered as they come."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


def _segment(texts: list[bytes | None], seeds: list[int], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and how many each has."""
    places = _Places()
    rows = [
        [] if text is None else list(map(places.__getitem__, text.decode("utf-8", "replace").split(" ")))
        for text in texts
    ]
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    if not places:
        return np.zeros(0, dtype=np.int32), counts
    words = np.fromiter(chain.from_iterable(rows), np.int64, counts.sum())
    in_text = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    seeds = mix(np.repeat(np.array(seeds, dtype=np.uint64), counts) + mix(in_text.astype(np.uint64)))
    ids, sizes = Lattices(list(places), pieces).draw(words, seeds)
    ids, owners = _spell(ids, np.repeat(np.repeat(np.arange(len(rows)), counts), sizes), pieces)
    return ids, np.bincount(owners, minlength=len(rows))


@lru_cache(maxsize=1)
def _pieces(model: bytes, sharpness: float) -> Pieces:
    """One vocabulary for all tasks that a Python worker runs."""
    return Pieces(model, sharpness)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """doc_id and ``ids``, a sampled segmentation of every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  The same id, text and
    ``seed`` always give the same ids, wherever the row is, so repeated rows get the
    same.  Characters outside the vocabulary are spelled in bytes.  A null text has null
    ids, an empty one the space that every text starts with.  ``model_file`` is read on
    the driver.
    """
    model = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model, sharpness)
        for batch, texts in text_blocks(batches, most=BLOCK_BYTES):
            seeds = [xxhash.xxh3_64_intdigest(f"{seed} {doc}") for doc in batch["doc_id"].to_pylist()]
            ids, sizes = _segment(texts, seeds, pieces)
            missing = pa.array([text is None for text in texts])
            offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            rows = pa.ListArray.from_arrays(offsets, pa.array(ids), mask=missing)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], rows], ["doc_id", "ids"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return read.mapInArrow(run, "doc_id long, ids array<int>")


def join_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for, exactly as it was.

    Keeps all columns; ``text`` is added, or replaced if present.  Null ids give a
    null text.
    """
    model = _read(model_file)
    kept = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(_pieces(model, SHARPNESS).text, pa.binary())
        for batch in batches:
            ids = batch["ids"]
            ends = np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False))
            parts = pa.ListArray.from_arrays(
                pa.array(np.append(0, ends), pa.int32()), spelled.take(ids.flatten()), mask=ids.is_null()
            )
            texts = pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    schema = kept.withColumn("text", F.lit(None).cast("string")).schema
    return kept.mapInArrow(run, schema)
