"""Which tokens of two vocabularies stand for the same stretch of a text.

Two tokenizers cut a text at different places.  Laid over each other on the text's bytes,
their tokens form groups that both vocabularies begin and end together.  The groups come
from interval coalescing: all tokens of both are sorted by start, and a group breaks where
a start reaches the furthest end so far.  Inside a group, every two tokens that overlap
are linked.

Both vocabularies cut at a space between two words whatever the words are, so a text's
tokens are those of its words in order.  Words repeat, so each is aligned once, together
with all other new words, and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingscope.llm.stages import stage
from ratingscope.llm.texts import text_blocks

#: Links of the words that a Python worker remembers before it starts anew.
REMEMBERED_LINKS = 2_000_000

#: Text that is aligned at once.
BLOCK_BYTES = 1 << 20

#: Most linked ids whose counts are broadcast; the counts of all others are joined.
BROADCAST_LINKS = 1_000_000

#: The space between two words: with nothing on either side that either vocabulary takes for white space.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

_SPACE = "▁"


def _byte_spelling() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Bytes that print stand for themselves, the others for characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [value for value in range(256) if value not in plain]
    return {chr(value): value for value in plain} | {chr(0x100 + k): value for k, value in enumerate(other)}


class Vocabularies:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        spelling = _byte_spelling()
        names = [self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(spelling.get(c, 0x3F) for c in name) for name in names]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = []
        for k in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(k)
            if not self.b.is_byte(k) and re.search(f"[^{_SPACE}]{_SPACE}", piece):
                raise ValueError(f"piece {piece!r} runs on into the next word, so words cannot be aligned alone")
            spelled = bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace(_SPACE, " ").encode()
            self.b_bytes.append(spelled)
        self.a_sizes = np.array([len(x) for x in self.a_bytes], dtype=np.int64)
        self.b_sizes = np.array([len(x) for x in self.b_bytes], dtype=np.int64)
        self.words = Words(self)


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two rows of tokens that cover the same bytes.

    Takes where each token ends.  Returns the group of each A and of each B token, and
    the places of the A and B token of every link, in order.
    """
    starts = np.concatenate([np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])])
    ends = np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    breaks = np.append(0, starts[order][1:] >= furthest[:-1])
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(breaks)
    a_starts, b_starts = starts[: len(a_ends)], starts[len(a_ends) :]
    first = np.searchsorted(b_ends, a_starts, side="right")
    count = np.searchsorted(b_starts, a_ends, side="left") - first
    a_places = np.repeat(np.arange(len(a_ends)), count)
    b_places = np.arange(len(a_places)) + np.repeat(first - np.cumsum(count) + count, count)
    return groups[: len(a_ends)], groups[len(a_ends) :], a_places, b_places


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Words(dict):
    """The place of each known word in the arrays that hold its alignment.

    A key without a space is a word from between two spaces.  If it begins or ends with
    other white space, the vocabularies may cut elsewhere, and its place is -1.  A key
    that starts with a space is a stretch of text that both are known to cut off.
    """

    def __init__(self, vocabularies: Vocabularies) -> None:
        super().__init__()
        self.vocabularies = vocabularies
        self.texts_by_end = [[f"{k}{end}" for end in ",|;" for k in range(len(ids))]
                             for ids in (vocabularies.a_bytes, vocabularies.b_bytes)]
        self.forget()

    def forget(self) -> None:
        """Start anew, so that memory stays bounded; frequent words come back soon."""
        self.clear()
        self.new: list[str] = []
        self.groups: list[str] = []
        #: For each word: A tokens, B tokens, groups and links.
        self.sizes = np.zeros((0, 4), dtype=np.int64)
        self.starts = np.zeros(0, dtype=np.int64)
        #: The number of each link of each word, and the links by their numbers.
        self.links = np.zeros(0, dtype=np.int64)
        self.numbers: dict[int, int] = {}

    def __missing__(self, word: str) -> int:
        stretch = word[:1] == " "
        if not stretch and (not word or word[0].isspace() or word[-1].isspace()):
            place = -1
        else:
            place = len(self.groups) + len(self.new)
            self.new.append(word if stretch else " " + word)
        self[word] = place
        return place

    def places(self, text: str) -> list[int]:
        """The places of all words of a text, which :meth:`align_new` fills if they are new."""
        places = list(map(self.__getitem__, text.split(" ")))
        if -1 in places:
            places = [self[" " + stretch] for stretch in _BETWEEN_WORDS.split(text)]
        return places

    def align_new(self) -> None:
        """Align all words met since the last call, as one long row of bytes."""
        if not self.new:
            return
        known, size = self.vocabularies, len(self.new)
        a = [x.ids for x in known.a.encode_batch_fast(self.new, add_special_tokens=False)]
        b = known.b.encode([word[1:] for word in self.new], num_threads=1)
        whole = "".join(self.new).encode()
        if any(
            b"".join(map(spelling.__getitem__, chain.from_iterable(ids))) != whole
            for ids, spelling in ((a, known.a_bytes), (b, known.b_bytes))
        ):
            for k, word in enumerate(self.new):
                spelled = {b"".join([known.a_bytes[x] for x in a[k]]), b"".join([known.b_bytes[x] for x in b[k]])}
                if spelled != {word.encode()}:
                    a[k], b[k] = [], []
        self.new = []
        n_a, n_b = (np.fromiter(map(len, side), np.int64, size) for side in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_groups, b_groups, a_places, b_places = coalesce(
            np.cumsum(known.a_sizes[a_ids]), np.cumsum(known.b_sizes[b_ids])
        )
        a_word = np.repeat(np.arange(size), n_a)
        n_links = np.bincount(a_word[a_places], minlength=size)
        n_groups = np.bincount(a_word[np.flatnonzero(np.diff(a_groups, prepend=-1))], minlength=size)

        # All ids in the order they are written in, each with the mark that follows it.
        order = np.lexsort((np.repeat([0, 1], [len(a_ids), len(b_ids)]), np.concatenate([a_groups, b_groups])))
        a_end = np.diff(a_groups, append=-1) != 0
        b_end = 2 * (np.diff(b_groups, append=-1) != 0)
        written = [self.texts_by_end[0][k] for k in (a_ids + a_end * len(known.a_bytes)).tolist()]
        written += [self.texts_by_end[1][k] for k in (b_ids + b_end * len(known.b_bytes)).tolist()]
        written = [written[k] for k in order.tolist()]
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

        links, which = np.unique((a_ids[a_places] << 32) | b_ids[b_places], return_inverse=True)
        numbers = [self.numbers.setdefault(link, len(self.numbers)) for link in links.tolist()]
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(n_links) - n_links)
        self.links = np.append(self.links, np.array(numbers, dtype=np.int64)[which])
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, n_links], axis=1)])


class Block:
    """The alignments of a few texts: sizes, groups and links."""

    def __init__(self, words: Words, texts: list[bytes | None]) -> None:
        rows = [words.places(text.decode()) if text else [] for text in texts]
        words.align_new()
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        places = np.fromiter(chain.from_iterable(rows), np.int64, lengths.sum())
        ends = np.cumsum(lengths)
        misspelled = np.append(0, np.cumsum(words.sizes[places, 0] == 0))
        for k in np.flatnonzero(misspelled[ends] > misspelled[ends - lengths]).tolist():
            rows[k] = []
        if misspelled[-1]:
            lengths = np.fromiter(map(len, rows), np.int64, len(rows))
            places = np.fromiter(chain.from_iterable(rows), np.int64, lengths.sum())
            ends = np.cumsum(lengths)
        self.groups = ["".join([words.groups[place] for place in row])[:-1] for row in rows]
        sums = np.zeros((len(places) + 1, 4), dtype=np.int64)
        np.cumsum(words.sizes[places], axis=0, out=sums[1:])
        #: For each text: A tokens, B tokens, groups and links.
        self.sizes = sums[ends] - sums[ends - lengths]
        links = words.links[_ranges(words.starts[places], words.sizes[places, 3])]
        texts_of_links = np.repeat(np.arange(len(rows)), self.sizes[:, 3])
        #: Each text's different links by their numbers, and how often the text has them.
        both, self.times = np.unique(texts_of_links << 40 | links, return_counts=True)
        self.text, self.link = both >> 40, both & ((1 << 40) - 1)


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: bytes) -> Vocabularies:
    """Both vocabularies once for all tasks that a Python worker runs."""
    return Vocabularies(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """The token groups of every whole text, and its links.

    Reads ``doc_id`` and ``text``; other columns are ignored.  The byte-level vocabulary
    reads the text after a space, as the other one does by itself.  Returns one row per
    row: doc_id, n_a and n_b (tokens of either), n_groups, n_links, ``groups`` as
    ``a1,a2|b1;a3|b2,b3``, and ``links``, each different link with how often the text has
    it.  A link holds the id of the byte-level vocabulary in its upper 32 bits and that of
    the other in the lower ones.  Texts that are null, empty, or that either vocabulary
    spells otherwise have no tokens.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = a.read(), b.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabularies(*files).words
        for batch, texts in text_blocks(batches, most=BLOCK_BYTES):
            if len(words.links) > REMEMBERED_LINKS:
                words.forget()
            block = Block(words, texts)
            links = np.fromiter(words.numbers, np.int64, len(words.numbers))[block.link]
            items = pa.StructArray.from_arrays([pa.array(links), pa.array(block.times)], ["link", "times"])
            ends = np.searchsorted(block.text, np.arange(len(texts) + 1))
            columns = {
                "doc_id": batch["doc_id"],
                **{name: pa.array(block.sizes[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                "groups": pa.array(block.groups, pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
        " links array<struct<link: long, times: long>>",
    )


def _count_links(links: DataFrame) -> DataFrame:
    """In how many texts each link occurs, and whether its byte-level id has none more common."""
    counts = stage(links.groupBy("link").agg(F.count("*").alias("n_texts")), "link-counts")
    a_id = F.shiftright("link", 32)
    # One row for each id of the vocabulary at most.
    best = counts.groupBy(a_id.alias("a_id")).agg(F.max("n_texts").alias("most"))
    return counts.join(F.broadcast(best), a_id == F.col("a_id")).select(
        "link", "n_texts", (F.col("n_texts") == F.col("most")).cast("long").alias("is_best")
    )


def _least_broadcast_count(counts: DataFrame, most: int) -> int:
    """The least count from which on there are ``most`` links at the utmost."""
    step = F.floor(F.log2("n_texts") * 8).alias("step")
    total, least = 0, None
    for row in counts.groupBy(step).agg(F.count("*").alias("links"), F.min("n_texts").alias("least")).sort(
        F.desc("step")
    ).collect():
        total += row["links"]
        if total > most:
            break
        least = row["least"]
    return (1 << 62) if least is None else least


def rate_links(aligned: DataFrame, most: int = BROADCAST_LINKS) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of ``links``.

    A link counts as often as it has texts in the whole table.  ``count_sum`` adds that up
    over all links of a text; ``n_best`` is how many of them are the most common one of
    their byte-level id, ties included.  Other columns stay; the table is stored on the
    way, so drop first what is not needed.  The counts of the ``most`` most frequent links
    are broadcast, those of all others joined.
    """
    rows = stage(aligned.withColumn("row_code", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row_code", F.inline("links"))
    counts = _count_links(links)
    least = _least_broadcast_count(counts, most)
    frequent, rare = F.broadcast(counts.where(F.col("n_texts") >= least)), counts.where(F.col("n_texts") < least)
    rated = links.join(frequent, "link")
    if not rare.isEmpty():
        rated = rated.unionByName(links.join(frequent, "link", "left_anti").join(rare, "link"))
    sums = rated.groupBy("row_code").agg(
        F.sum(F.col("is_best") * F.col("times")).alias("n_best"),
        F.sum(F.col("n_texts") * F.col("times")).alias("count_sum"),
    )
    return rows.drop("links").join(sums, "row_code", "left").drop("row_code").fillna(0, ["n_best", "count_sum"])
