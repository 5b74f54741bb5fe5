"""Quality scores from a logistic regression on hashed word n-grams.

Training follows the regularised leader (FTRL-Proximal): each weight has its own
learning rate and stays exactly zero until its feature has earned it.  The
labelled rows are dealt over a few shards that train side by side, and the
shards' weights are averaged.  A text's score is the sparse dot product of its
features with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratingscope.llm.texts import mix, text_blocks, word_windows

#: Hashed features; also bounds the model that every task gets (4 bytes each).
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS

#: Most labelled rows that the model is fitted on, the first ones by a hash of their id.
TRAINING_ROWS = 40_000

SHARDS = 8
PASSES = 3

#: Feature totals vary with a text's length, so each text's counts are scaled to this sum.
FEATURE_SUM = 40.0

#: The code of every pair of equal words, so that stuttering shows whatever the word.
SAME_WORD_AGAIN = 0x5851F42D4C957F2D

#: Most distinct words whose codes a Python worker remembers between its tasks.
REMEMBERED_WORDS = 250_000

_WORD = re.compile(r"([^\W_]*)(.*)", re.DOTALL)


class FeatureWords(dict):
    """For each white-space separated word, the codes of the word and of its shape.

    The word is its leading letters and digits in lower case; its shape is their
    case and what follows them, so that marks tacked onto words and shouting show
    in any word.  The lower 24 bits hold the shape's code.
    """

    def __missing__(self, word: bytes) -> int:
        letters, rest = _WORD.match(word.decode("utf-8", "replace")).groups()
        case = "A" if letters.isupper() and len(letters) > 1 else "Aa" if letters[:1].isupper() else "a"
        shape = xxh3_64_intdigest(f"{case if letters else ''} {rest}".encode()) & 0xFFFFFF
        code = xxh3_64_intdigest(letters.lower().encode()) >> 24 << 24 | shape
        if len(self) < REMEMBERED_WORDS:
            self[word] = code
        return code

    def features(self, text: bytes | None) -> np.ndarray:
        """Slots of the text's features, repeated as often as they occur."""
        words = text.split() if text else []
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        terms, shapes = codes >> np.uint64(24), codes & np.uint64(0xFFFFFF)
        found = [mix(terms), mix(shapes + np.uint64(1 << 60))]
        if len(words) > 1:
            pairs = word_windows(terms, 2)
            pairs[terms[1:] == terms[:-1]] = SAME_WORD_AGAIN
            found += [pairs, word_windows(shapes, 2)]
        return (np.concatenate(found) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@lru_cache(maxsize=1)
def feature_words() -> FeatureWords:
    """One set of remembered words for all tasks that a Python worker runs."""
    return FeatureWords()


class FollowTheLeader:
    """Logistic regression updated one text at a time (FTRL-Proximal)."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull = np.zeros(SLOTS + 1)
        self.squares = np.zeros(SLOTS + 1)

    def weights(self, slots: np.ndarray) -> np.ndarray:
        pull = self.pull[slots]
        rate = (self.beta + np.sqrt(self.squares[slots])) / self.alpha + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / rate)

    def update(self, slots: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(slots)
        gradient = (_sigmoid(weights @ values) - label) * values
        before = self.squares[slots]
        after = before + gradient**2
        self.pull[slots] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.alpha * weights
        self.squares[slots] = after


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def _scaled(slots: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct slots with their scaled counts, and the constant term's slot last."""
    values = counts * (FEATURE_SUM / max(int(counts.sum()), 1))
    return np.append(slots, SLOTS), np.append(values, 1.0)


def fit_shard(shard: pa.Table) -> pa.Table:
    """The used slots and their weights, learned from one shard's rows in the order of ``place``."""
    model = FollowTheLeader()
    order = pc.sort_indices(shard["place"]).to_pylist()
    labels, slots, counts = (shard[name] for name in ("label", "slots", "counts"))
    for _ in range(PASSES):
        for row in order:  # features are read in place, as copies of them all would fill the worker's memory
            features = _scaled(slots[row].values.to_numpy(), counts[row].values.to_numpy())
            model.update(*features, labels[row].as_py())
    used = np.flatnonzero(model.squares)
    return pa.table({"slot": pa.array(used, pa.int32()), "weight": model.weights(used)})


def train(labelled: DataFrame) -> np.ndarray:
    """Weights fitted to ``text`` and ``label`` (1 good, 0 poor) of the given rows.

    At most :data:`TRAINING_ROWS` rows are meant to be given.  Rows without a label
    are left out.  Without any rows all weights are zero, so every score is 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = feature_words()
        for batch, texts in text_blocks(batches):
            counted = [np.unique(words.features(text), return_counts=True) for text in texts]
            slots, counts = (pa.array(side, pa.list_(pa.int32())) for side in zip(*counted, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["place"], batch["label"], slots, counts],
                ["shard", "place", "label", "slots", "counts"],
            )

    place = F.xxhash64("text", "label")
    rows = labelled.where("label is not null").select(
        F.pmod(place, F.lit(SHARDS)).cast("int").alias("shard"), place.alias("place"), F.col("label").cast("double").alias("label"), "text"
    )
    features = rows.mapInArrow(extract, "shard int, place long, label double, slots array<int>, counts array<int>")
    parts = features.groupBy("shard").applyInArrow(fit_shard, "slot int, weight double")
    averaged = parts.groupBy("slot").agg((F.sum("weight") / SHARDS).alias("weight")).toArrow()
    weights = np.zeros(SLOTS + 1, dtype=np.float32)
    weights[averaged["slot"].to_numpy()] = averaged["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``carry`` and the probability that each whole text is good.

    A null text counts as empty, and an empty one gets the score of the constant
    term alone.  ``score`` replaces any column of that name.
    """
    carry = [name for name in carry if name != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, w = feature_words(), shared.value
        for batch, texts in text_blocks(batches):
            sums = [
                float(w[slots].sum(dtype=np.float64)) * FEATURE_SUM / max(len(slots), 1)
                for slots in map(words.features, texts)
            ]
            scores = _sigmoid(np.array(sums) + float(w[SLOTS]))
            carried = [batch[name] for name in carry]
            yield pa.RecordBatch.from_arrays([*carried, pa.array(scores)], [*carry, "score"])

    schema = docs.select(*carry, F.lit(0.0).alias("score")).schema
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(run, schema)


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> np.ndarray:
    """Weights fitted to the texts of labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 poor).  The fit uses at most
    ``most`` labels, the first ones by a hash of their id, so the broadcast side
    of the join is bounded.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return train(texts.join(F.broadcast(chosen), "doc_id"))
