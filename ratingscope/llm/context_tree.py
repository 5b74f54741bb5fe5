"""Text probabilities by context-tree weighting, learned from the whole corpus.

A byte is eight binary decisions.  For each of them, every context of up to seven
preceding bytes has a Krichevsky-Trofimov estimate, and a node of the tree mixes its
own estimate with those of its longer contexts by how well each would have coded
the training data, so all depths count.

Each of the main languages has a tree of its own, and a text has the mixed
probability of them all, so its language is learned from its words, not given.

Contexts run on across words, so the order of words counts, too.

The trees hold every context of the corpus, so they never lie in one place.  Contexts
that end on the same two bytes form a branch of their own.  Branches are mixed apart
from each other, then their sums decide the shares of the few shorter contexts, and
with these the branches rate their bytes.  Texts get the frequent ones of these rates
by broadcast, in a table of bounded size, and all others by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.stages import discard, stage
from ratingscope.llm.texts import lower_words, mix, text_blocks

#: Preceding bytes in the longest context.
DEPTH = 7

#: Most languages with a tree of their own; all others share one more.
LANGUAGES = 8

#: Bytes that all contexts of a branch end on.  Shorter contexts are few enough, at most
#: 257, for the driver.
BRANCH_DEPTH = 2

#: Contexts with a next byte that one step of array work takes at once, and whatever
#: belongs to the last branch among them.
GRAMS_AT_ONCE = 100_000

#: Most words, and most contexts with a next byte, that are broadcast; rarer ones are joined.
FREQUENT_WORDS, FREQUENT_GRAMS = 300_000, 1_000_000

#: Added to every count in the word probabilities that serve as the base.
BASE_COUNT = 0.1

#: Stands for the end of a text, after its last word.
END = b"\n"

#: Text whose contexts are counted at once, before they are sent on.
COUNTED_BYTES = 16 << 20

_COUNTED_AT = 1_000_000
_SLOT_BITS = 23


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _matrix(lists: pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of ``size`` numbers as the rows of a matrix."""
    return lists.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts."""
    found: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for _, texts in text_blocks(batches):
        for text in texts:
            found.update(lower_words(text))
        if len(found) > _COUNTED_AT:
            yield flush()
    yield flush()


def text_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, given as words, with its context, and where each text begins.

    A space ends every word, and ``END`` the text.  The byte is in the lowest eight
    bits, the one before it in the next; before a text there are only spaces.
    """
    before = b" " * DEPTH
    padded = [before + b" ".join([*words, END]) for words in texts]
    flat = np.frombuffer(b"".join(padded), dtype=np.uint8).astype(np.uint64)
    found = flat.copy()
    for back in range(1, DEPTH + 1):
        found[back:] |= flat[:-back] << np.uint64(8 * back)
    starts = np.cumsum([0, *map(len, padded[:-1])])
    inside = np.ones(len(flat), dtype=bool)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return found[inside], starts - DEPTH * np.arange(len(texts))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each longest context in training texts, for every tree.

    Those of other texts count 0.
    """
    for batch, texts in text_blocks(batches, most=COUNTED_BYTES):
        by_tree: dict[int | None, list[list[bytes]]] = {}
        for text, tree in zip(texts, batch["tree"].to_pylist(), strict=True):
            by_tree.setdefault(tree, []).append(lower_words(text))
        for tree, members in by_tree.items():
            grams, n = np.unique(text_grams(members)[0], return_counts=True)
            trees = np.full(len(grams), tree or 0, dtype=np.int32)
            n = n if tree is not None else np.zeros_like(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(trees), pa.array(n)], ["gram", "tree", "n"]
            )


def _most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Rows with the greatest ``n``, at most ``most`` and none of equal rank apart."""
    rank = F.floor(F.log2("n") * 16)
    sizes = counted.where("n > 0").groupBy(rank.alias("rank")).count().collect()
    total, least = 0, None
    for row in sorted(sizes, reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row.rank
    return counted.where((F.col("n") > 0) & (rank >= least)) if least is not None else counted.limit(0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(np.prod([x + k for k in range(8)], axis=0))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of all decisions at a node."""
    logs, seen = np.zeros(zeros.shape), zeros + ones > 0
    a, b = zeros[seen], ones[seen]
    logs[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return logs


def _add_up_at(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows at each place."""
    return np.stack([np.bincount(places, column, size) for column in rows.T], axis=1)


class Level(NamedTuple):
    """The nodes with contexts of one length, for one of a byte's eight decisions."""

    above: np.ndarray  #: place of the node with the next shorter context
    seen: np.ndarray  #: whether training texts have it, for each tree
    one: np.ndarray  #: estimate that the decision is a one
    share: np.ndarray  #: share of that estimate against those of longer contexts


class Sums(NamedTuple):
    """Nodes with how often their decision was a zero and a one, and what longer contexts
    make of the training data (the log of its probability)."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray | None


class State(NamedTuple):
    """What the contexts down to a node leave to longer ones, have mixed, and say."""

    left: np.ndarray
    mixed: np.ndarray
    best: np.ndarray


def climb(bit: int, sums: Sums, longest: int, shortest: int) -> tuple[list[Level], Sums]:
    """Weigh the nodes from the longest contexts to the shortest, and sum up for the next."""
    levels = []
    for depth in range(longest, shortest - 1, -1):
        own = _log_estimate(sums.zeros, sums.ones)
        both = own if sums.longer is None else np.logaddexp(own, sums.longer)
        weighted = own if sums.longer is None else both - np.log(2)
        shorter = sums.nodes & np.uint64((1 << 8 * (depth - 1) + bit) - 1 if depth else 0)
        nodes, above = np.unique(shorter, return_inverse=True)
        total = sums.zeros + sums.ones
        levels.append(Level(above, total > 0, (sums.ones + 0.5) / (total + 1), np.exp(own - both)))
        sums = Sums(nodes, *(_add_up_at(above, rows, len(nodes)) for rows in (sums.zeros, sums.ones, weighted)))
    return levels, sums


def descend(levels: list[Level], state: State) -> State:
    """Mix the estimates from the shortest contexts to the longest that is known."""
    for level in reversed(levels):
        left, mixed, best = (rows[level.above] for rows in state)
        best = np.where(level.seen, mixed + left * level.one, best)
        state = State(left * (1 - level.share), mixed + left * level.share * level.one, best)
    return state


def _leaves(grams: np.ndarray, counts: np.ndarray, bit: int) -> tuple[Sums, np.ndarray, np.ndarray]:
    """Nodes of the longest contexts, the place of each gram's node, and its decision."""
    nodes, at = np.unique(grams >> np.uint64(8 - bit), return_inverse=True)
    is_one = ((grams >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
    zeros, ones = (_add_up_at(at, counts * side[:, None], len(nodes)) for side in (~is_one, is_one))
    return Sums(nodes, zeros, ones, None), at, is_one


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Sorted batches, cut only where a branch ends, with their grams and counts."""
    held: list[pa.RecordBatch] = []
    rows = 0

    def arrays(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        size = len(table["counts"][0])
        return table, table["gram"].to_numpy().view(np.uint64), _matrix(table["counts"], size)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        branches = batch["branch"].to_numpy()
        if rows >= GRAMS_AT_ONCE and branches[0] != branches[-1]:
            end = int(np.searchsorted(branches, branches[-1]))
            yield arrays(pa.Table.from_batches([*held[:-1], batch.slice(0, end)]))
            held = [batch.slice(end)]
            rows = held[0].num_rows
    if held:
        yield arrays(pa.Table.from_batches(held))


def _sum_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the branches add to the nodes with shorter contexts."""
    for _, grams, counts in _whole_branches(batches):
        for bit in range(8):
            _, sums = climb(bit, _leaves(grams, counts, bit)[0], DEPTH, BRANCH_DEPTH)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(sums.nodes), bit, dtype=np.int32)),
                    pa.array(sums.nodes.view(np.int64)),
                    _lists(np.concatenate((sums.zeros, sums.ones, sums.longer), axis=1)),
                ],
                ["bit", "node", "sums"],
            )


def mix_short_contexts(bit: int, sums: Sums) -> State:
    """The state at each of the nodes that branches hang on."""
    levels, root = climb(bit, sums, BRANCH_DEPTH - 1, 0)
    shape = len(root.nodes), sums.zeros.shape[1]
    return descend(levels, State(np.ones(shape), np.zeros(shape), np.full(shape, 0.5)))


def rate_grams(grams: np.ndarray, counts: np.ndarray, short: list[tuple[np.ndarray, State]]) -> np.ndarray:
    """Log10 probability of each byte after its context, in every tree."""
    logs = np.zeros(counts.shape)
    for bit, (nodes, states) in enumerate(short):
        leaves, at, is_one = _leaves(grams, counts, bit)
        levels, sums = climb(bit, leaves, DEPTH, BRANCH_DEPTH)
        places = np.searchsorted(nodes, sums.nodes)
        one = descend(levels, State(*(rows[places] for rows in states))).best[at]
        logs += np.log10(np.where(is_one[:, None], one, 1 - one))
    return logs


def _rate_contexts(texts: DataFrame, size: int) -> DataFrame:
    """Every byte with its context in ``texts``, and ``logs``, for each tree its log10 probability."""
    counted = texts.select("text", "tree").mapInArrow(_count_grams, "gram long, tree int, n long")
    by_tree = F.array(*(F.sum(F.when(F.col("tree") == k, F.col("n")).otherwise(0)) for k in range(size)))
    grams = stage(counted.groupBy("gram").agg(F.sum("n").alias("n"), by_tree.alias("counts")), "context-counts")
    branch = F.shiftright("gram", 8).bitwiseAND((1 << 8 * BRANCH_DEPTH) - 1).cast("int")
    branches = grams.withColumn("branch", branch).repartition("branch").sortWithinPartitions("branch")

    summed = branches.mapInArrow(_sum_branches, "bit int, node long, sums array<double>")
    added = [F.sum(F.col("sums")[k]) for k in range(3 * size)]
    # At most 256 contexts with 255 nodes each, whatever the corpus.
    top = summed.groupBy("bit", "node").agg(F.array(*added).alias("sums")).orderBy("bit", "node").toArrow()
    bits, nodes = (top[name].to_numpy() for name in ("bit", "node"))
    parts = np.split(_matrix(top["sums"], 3 * size), 3, axis=1)
    short = []
    for bit in range(8):
        own = bits == bit
        sums = Sums(nodes[own].view(np.uint64), *(part[own] for part in parts))
        short.append((sums.nodes, mix_short_contexts(bit, sums)))
    shared = texts.sparkSession.sparkContext.broadcast(short)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, codes, counts in _whole_branches(batches):
            logs = _lists(rate_grams(codes, counts, shared.value).astype(np.float32))
            columns = [table[name].combine_chunks() for name in ("gram", "n")]
            yield pa.RecordBatch.from_arrays([*columns, logs], ["gram", "n", "logs"])

    rated = stage(branches.mapInArrow(rate, "gram long, n long, logs array<float>"), "context-scores")
    discard(grams)
    return rated


class FrequentGrams:
    """Places of the frequent grams, given from the rarest; any other is at ``len(grams)``.

    Where two fall on one slot, the more frequent one has it, and the other counts as rare.
    """

    def __init__(self, grams: np.ndarray) -> None:
        self.grams = np.append(grams, np.uint64(0))
        self.slots = np.full(1 << _SLOT_BITS, len(grams), dtype=np.int32)
        self.slots[self._slot(grams)] = np.arange(len(grams), dtype=np.int32)

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return mix(grams) >> np.uint64(64 - _SLOT_BITS)

    def places(self, grams: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(grams)]
        at[self.grams[at] != grams] = len(self.grams) - 1
        return at


class FrequentWords(dict):
    """Places of the frequent words; any other word is at -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


def _mixed(logs: Column) -> Column:
    """Log10 of the sum of the probabilities whose log10 are given."""
    most = F.array_max(logs)
    return most + F.log10(F.aggregate(logs, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - most)))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of every text, by the trees and by word counts alone.

    Reads ``doc_id``, ``text``, ``lang`` (of texts to learn from) and whatever
    ``learn`` does, which marks those; other columns are ignored.  A text is its
    words, with A-Z lowered, and then its end, which counts as a token.  Returns
    doc_id, n_tokens, n_known (tokens that training texts have), train_tokens (all
    tokens of those texts), base_score and score, one row per input row.  A null
    text counts as empty, and a null mark as false.  Without training texts every
    bit is as likely as not.
    """
    spark = docs.sparkSession
    learned = docs.where(learn).groupBy("lang").count().where("lang is not null")
    main = [row.lang for row in learned.orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()]
    size = len(main) + 1
    tree = F.lit(len(main))
    for k, lang in enumerate(main):
        tree = F.when(F.col("lang") == lang, k).otherwise(tree)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.when(learn, tree).alias("tree"))

    learned_texts = texts.where("tree is not null")
    texts_by_tree = np.zeros(size)
    for row in learned_texts.groupBy("tree").count().collect():
        texts_by_tree[row.tree] = row["count"]
    ends = int(texts_by_tree.sum())

    counted = learned_texts.select("text").mapInArrow(_count_words, "word binary, n long")
    words = stage(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens = (totals.tokens or 0) + ends
    base = float(np.log10(tokens + BASE_COUNT * (totals.distinct + (ends > 0) + 1)))
    frequent = _most_frequent(words, FREQUENT_WORDS).toArrow()
    shared_words = spark.sparkContext.broadcast((frequent["word"].to_pylist(), frequent["n"].to_numpy()))

    rated = _rate_contexts(texts, size)
    frequent = _most_frequent(rated, FREQUENT_GRAMS).orderBy("n", "gram").toArrow()
    known_logs = frequent["logs"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    known_logs = np.append(known_logs.T, np.zeros((size, 1), dtype=np.float32), axis=1)
    shared_grams = spark.sparkContext.broadcast((frequent["gram"].to_numpy().view(np.uint64), known_logs))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, counts = shared_words.value
        places = FrequentWords(zip(known_words, range(len(known_words)), strict=True))
        bases = np.append(np.log10(counts + BASE_COUNT), 0.0)
        known_grams, logs = shared_grams.value
        frequent = FrequentGrams(known_grams)
        for batch, texts in text_blocks(batches):
            rows, split = [], list(map(lower_words, texts))
            for words in split:
                at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                rare = np.flatnonzero(at < 0).tolist()
                rows.append((len(words), len(words) - len(rare), bases[at].sum(), [words[k] for k in rare]))
            n_words, known, base_sums, rare_words = zip(*rows, strict=True)

            grams, starts = text_grams(split)
            at = frequent.places(grams)
            sums = np.stack([np.add.reduceat(tree[at], starts, dtype=np.float64) for tree in logs], axis=1)
            rare = np.flatnonzero(at == len(known_grams))
            ends = np.searchsorted(rare, np.append(starts, len(grams)))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "words": pa.array(n_words),
                    "known": pa.array(known),
                    "base": pa.array(base_sums),
                    "logs": _lists(sums),
                    "rare_words": pa.array(rare_words, pa.list_(pa.binary())),
                    "rare_grams": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[rare].view(np.int64))),
                }
            )

    sums = texts.select("doc_id", "text").mapInArrow(
        add_up,
        "doc_id long, words long, known long, base double, logs array<double>, "
        "rare_words array<binary>, rare_grams array<long>",
    )
    sums = stage(sums.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    count = F.coalesce("n", F.lit(0))
    more_words = (
        sums.select("row", F.explode("rare_words").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more_known"), F.sum(F.log10(count + BASE_COUNT)).alias("more_base"))
    )
    more_grams = (
        sums.select("row", F.explode("rare_grams").alias("gram"))
        .join(rated, "gram")
        .groupBy("row")
        .agg(F.array(*(F.sum(F.col("logs")[k]) for k in range(size))).alias("more_logs"))
    )
    whole = (
        sums.drop("rare_words", "rare_grams")
        .join(more_words, "row", "left")
        .join(more_grams, "row", "left")
        .fillna(0, ["more_known", "more_base"])
    )
    shares = (texts_by_tree + 1) / (ends + size)
    fixed = F.array(*(F.lit(float(x)) for x in np.log10(shares)))
    no_logs = F.array(*(F.lit(0.0) for _ in range(size)))
    both = F.zip_with("logs", F.coalesce("more_logs", no_logs), lambda x, y: x + y)
    n_tokens = F.col("words") + 1
    return whole.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.col("more_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") + float(np.log10(ends + BASE_COUNT)) - n_tokens * base).alias("base_score"),
        _mixed(F.zip_with(both, fixed, lambda x, y: x + y)).alias("score"),
    )
