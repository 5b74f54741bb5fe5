"""Benchmark passages, aligned tokens and spelling variants against brute force."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingscope.llm import benchmark_passages, spelling, token_alignment

DOCS = "doc_id long, text string, item_id string, word string, start string, n_words string, link string"


def _docs(spark, texts):
    """Documents from made-up texts, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, text, "x", "x", "x", "x", "x") for k, text in enumerate(texts)], DOCS)


# Benchmark passages.


def _ascii_lower(text):
    return text.encode().lower().decode()


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text or ""))


def _passages(texts, items):
    """Every window of every item looked for at every place of every text."""
    for text in texts:
        words, hit, ids = _words(text), set(), set()
        for item_id, item in items:
            item_words = _words(item)
            size = min(10, len(item_words))
            for start in range(len(item_words) - size + 1 if size else 0):
                window = item_words[start : start + size]
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == window:
                        hit.update(range(at, at + size))
                        ids.update([str(item_id)] if item_id is not None else [])
        yield len(words), len(hit), sorted(ids)


@pytest.fixture(scope="module")
def benchmark():
    """Made-up prose of few words, items cut from it, and texts that hold passages of the items."""
    rng = random.Random(11)
    words = ["Ab", "cd", "ÉCOLE", "école", "Ef", "of", "the", "x1", "7"]
    prose = [" ".join(rng.choices(words, k=rng.randint(12, 60))) for _ in range(30)]
    items = [(k, text) for k, text in enumerate(prose[:12])]
    items += [(2, prose[13]), (90, "Only, THIS one!"), (91, "solo"), (92, "of the"), (93, ""), (94, None), (95, "..."),
              (None, prose[14]), (96, prose[0]), (97, prose[0])]
    texts = [*prose, *prose[:3], None, "", "...", "solo", "a solo only this one", "ONLY this", "of\nthe", prose[0].upper()]
    texts += [f"{rng.choice(prose)} {item.replace(' ', ', ')} {rng.choice(prose)}" for item in prose[:6]]
    texts += [" ".join(prose[5].split()[3:12]), " ".join(prose[5].split()[2:12]), " ".join(prose * 4)]
    return texts, items


def _found(spark, docs, items):
    items = spark.createDataFrame([(i, t, "x", 1) for i, t in items], "item_id long, text string, window string, at int")
    rows = benchmark_passages.find_benchmark_passages(docs, items).collect()
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows}, len(rows)


def test_passages_equal_a_search_for_every_window(spark, benchmark):
    texts, items = benchmark
    found, n_rows = _found(spark, _docs(spark, texts).repartition(3), items)
    assert n_rows == len(texts)
    assert [found[k] for k in range(len(texts))] == list(_passages(texts, items))


def test_passages_are_the_same_when_the_benchmark_is_broadcast_in_parts(spark, benchmark, monkeypatch):
    texts, items = benchmark
    monkeypatch.setattr(benchmark_passages, "broadcast_max_rows", lambda spark: 40)
    found, _ = _found(spark, _docs(spark, texts), items)
    assert [found[k] for k in range(len(texts))] == list(_passages(texts, items))


def test_passages_of_empty_tables_and_repeated_rows(spark, benchmark):
    texts, items = benchmark
    assert _found(spark, _docs(spark, texts[:0]), items) == ({}, 0)
    found, _ = _found(spark, _docs(spark, texts), [])
    assert all(hit == 0 and ids == [] for _, hit, ids in found.values())
    docs = _docs(spark, texts[:4])
    twice, n_rows = _found(spark, docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long"))), items)
    assert n_rows == 12 and twice[1] == next(iter(_passages(texts[1:2], items)))


# Aligned tokens.


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

ODD_TEXTS = [
    "Plain words, repeated words.", "Plain words, repeated words.", None, "", " ", "  two  spaces ", "a\nb\n\n c\t d", "▁ mark",
    "<|endoftext|> and </s> <unk>", "naïve café 東京タワー 🎈🎈", "x" * 3000, "don't 's it's 12345 3.14", "no break   space",
    "\x00 zero \x1c \x85 mark", "end ", "\r\n;\r x", "ÀÉ " * 40, " lead", "a" + " " * 30 + "b", "é combining",
]


def _alignment(texts):
    """Each text encoded whole, and every A token compared with every B token."""
    a = Tokenizer.from_file(_tokenizer(FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=_tokenizer(FILES[1]))
    spelled = {chr(k): k for k in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    for k in range(256):
        if k not in spelled.values():
            spelled[chr(256 + len([c for c in spelled if ord(c) > 255]))] = k
    rows = []
    for text in texts:
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        pieces = b.encode(text) if text else []
        of_a = [bytes(spelled[c] for c in a.id_to_token(k)) for k in ids]
        of_b = [
            bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
            for k in pieces
        ]
        if not text or b"".join(of_a) != (" " + text).encode() or b"".join(of_b) != (" " + text).encode():
            rows.append(([], 0, 0, []))
            continue
        ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in (of_a, of_b)]
        links = [
            (x, y)
            for i, x in enumerate(ids)
            for j, y in enumerate(pieces)
            if max(ends[0][i] - len(of_a[i]), ends[1][j] - len(of_b[j])) < min(ends[0][i], ends[1][j])
        ]
        groups, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            sides = [
                ",".join(str(x) for x, end in zip(side, own, strict=True) if last < end <= cut)
                for side, own in zip((ids, pieces), ends, strict=True)
            ]
            groups.append("|".join(sides))
            last = cut
        rows.append((groups, len(ids), len(pieces), links))
    counts = Counter(link for *_, links in rows for link in set(links))
    best = {}
    for (x, _), count in counts.items():
        best[x] = max(best.get(x, 0), count)
    return [
        (a, b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for groups, a, b, links in rows
    ]


@pytest.mark.parametrize("most", [10_000, 40, 0])
def test_alignment_equals_a_comparison_of_all_tokens(spark, benchmark, most):
    """Also where the counts of only some links are broadcast, or of none."""
    texts = ODD_TEXTS + [t for t in benchmark[0] if t is None or len(t) < 400]
    aligned = token_alignment.align_texts(_docs(spark, texts).repartition(3), *map(_tokenizer, FILES))
    rows = {r.doc_id: r for r in token_alignment.rate_links(aligned, most).collect()}
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for k, wanted in enumerate(_alignment(texts)):
        assert tuple(rows[k][c] for c in columns) == wanted, texts[k]


def test_alignment_of_an_empty_table(spark):
    aligned = token_alignment.align_texts(_docs(spark, []), *map(_tokenizer, FILES))
    assert token_alignment.rate_links(aligned).count() == 0


def test_forgotten_words_are_aligned_again(benchmark):
    texts = [text for text in benchmark[0] if text]
    with open(_tokenizer(FILES[1]), "rb") as pieces, open(_tokenizer(FILES[0]), encoding="utf-8") as byte_level:
        words = token_alignment.Vocabularies(byte_level.read(), pieces.read()).words
    whole = token_alignment.Block(words, [text.encode() for text in texts])
    for k, text in enumerate(texts):
        words.forget()
        part = token_alignment.Block(words, [text.encode()])
        assert part.groups == [whole.groups[k]] and (part.sizes[0] == whole.sizes[k]).all()


# Spelling variants.


def _counted(texts):
    """Word counts by the rule that :func:`spelling.count_words` states."""
    counts = Counter()
    for doc, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = _ascii_lower(word)
            code = zlib.crc32(f"{doc}:{word}".encode())
            counts[word[: code % len(word)] + word[code % len(word) + 1 :] if code % 31 == 0 else word] += 1
    return {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def _variants(counts):
    """Every word compared with every other."""
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if _one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = n, len(near)
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, n_near, counts.get(forms[word])


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcàÿzq×", k=rng.randint(7, 12)))
        n = 5_000_000
        for _ in range(12):
            counts[word] = n
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abcàÿ") + word[at + rng.randint(0, 1) :]])
            n = max(2, n // rng.choice([1, 9, 10, 11]))
    counts |= {"a" * 7: 2, "a" * 8: 20, "a" * 9: 200, "é" * 3000: 2, "é" * 3001: 40, "alone" * 3: 2}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    found = [tuple(r) for r in spelling.group_spelling_variants(words).collect()]
    key = lambda row: row[0]
    assert sorted(found, key=key) == sorted(_variants(counts), key=key)
    assert spelling.group_spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_as_written(spark, benchmark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdÀé", k=rng.randint(5, 11))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=80)).capitalize() for _ in range(60)]
    texts += [None, "", "1234567", "Straße-Straßen", "x" * 20_000 + " " + "x" * 20_000, texts[0]]
    found = {r.word: r.n for r in spelling.count_words(_docs(spark, texts)).collect()}
    assert found == _counted(texts)
    assert spelling.count_words(_docs(spark, [])).count() == 0
