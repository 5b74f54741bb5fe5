"""Sampled segmentations against all segmentations of short words, and on odd texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
import sentencepiece

from ratingscope.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def weights():
    """The weight of every piece by its text, read from the model apart from the library's own tables."""
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    size = model.get_piece_size()
    return {
        model.id_to_piece(k): (k, math.exp(pieces.piece_weight(min(-model.get_score(k), size))))
        for k in range(size)
        if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))
    }


def _all_ways(marked, weights):
    """Every way to cut a text into pieces, with its weight."""
    if not marked:
        return {(): 1.0}
    found = {}
    for end in range(1, len(marked) + 1):
        if marked[:end] in weights:
            k, weight = weights[marked[:end]]
            for rest, other in _all_ways(marked[end:], weights).items():
                found[(k, *rest)] = weight * other
    return found


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_segmentations_come_up_in_proportion_to_their_weight(spark, weights):
    words, rows = ["tea", "onto", "a"], 20_000
    encoded = pieces.sample_pieces(_docs(spark, [" ".join(words)] * rows), MODEL).collect()
    counts = Counter(tuple(r.ids) for r in encoded)
    ways = {(): 1.0}
    for word in words:
        own = _all_ways("▁" + word, weights)
        total = sum(own.values())
        ways = {(*a, *b): x * y / total for a, x in ways.items() for b, y in own.items()}
    assert set(counts) <= set(ways)
    for way, share in ways.items():
        assert abs(counts[way] / rows - share) < 5 * math.sqrt(share * (1 - share) / rows) + 1 / rows


def test_words_of_any_length_are_segmented_whole(spark, weights):
    """In a long word too, every place lies inside a piece in some sample."""
    word = "international" * 12
    encoded = pieces.sample_pieces(_docs(spark, [word] * 3000), MODEL, sharpness=0.5)
    length = {k: len(piece) for piece, (k, _) in weights.items()}
    spanned = set()
    for row in encoded.collect():
        start = 0
        for k in row.ids:
            spanned.update(range(start + 1, start + length[k]))
            start += length[k]
    assert spanned == set(range(1, len(word) + 1))


def test_odd_texts_decode_to_themselves(spark):
    texts = ["", " ", None, "▁ own ▁mark", "東京タワー 🎈", "x" * 30_000, "\x00\n\t", "  two  ", "é" * 300, "ჿ \U0010fffd"]
    encoded = pieces.sample_pieces(_docs(spark, texts).repartition(2), MODEL)
    assert {r.doc_id: r.text for r in pieces.join_pieces(encoded, MODEL).collect()} == dict(enumerate(texts))
