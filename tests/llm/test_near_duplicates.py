"""How the members of a bucket are dealt out for comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from ratingscope.llm import near_duplicates


def _tiles(spark, members):
    placed = spark.createDataFrame(members, "key long, doc_id long, component long")
    return near_duplicates._tiles(placed).collect()


def test_all_members_of_different_components_meet_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 5)
    rng = random.Random(1)
    members = [(key, doc, rng.choice([0, 0, 0, doc, doc % 3])) for key in range(4) for doc in range(40)]
    members += [(9, doc, 7) for doc in range(30)]  # one component: nothing to compare
    met, component = defaultdict(int), {(key, doc): c for key, doc, c in members}
    tiles = defaultdict(list)
    for row in _tiles(spark, members):
        tiles[row.key, row.low, row.high].append(row)
    for (key, low, high), rows in tiles.items():
        assert len(rows) <= 40
        for a, b in combinations(rows, 2):
            if {a.part, b.part} == {low, high} and component[key, a.doc_id] != component[key, b.doc_id]:
                met[key, min(a.doc_id, b.doc_id), max(a.doc_id, b.doc_id)] += 1
    wanted = {
        (key, a, b)
        for key in range(4)
        for a, b in combinations(range(40), 2)
        if component[key, a] != component[key, b]
    }
    assert set(met) == wanted and set(met.values()) == {1}


def test_rows_grow_in_proportion_to_a_large_group_of_copies(spark):
    """One stray document in a bucket of near copies is repeated, and the copies are not."""
    for size in (3_000, 12_000):
        rows = _tiles(spark, [(1, doc, 0) for doc in range(size)] + [(1, size, size)])
        assert len(rows) <= 1.01 * size


def test_two_components_of_a_bucket_share_one_tile(spark):
    """The smaller one is not dealt out again to be compared with itself."""
    rows = _tiles(spark, [(1, 10, 10), (1, 11, 11), (2, 20, 20), (2, 21, 20), (2, 22, 22)])
    assert sorted((row.key, row.doc_id) for row in rows) == [(1, 10), (1, 11), (2, 20), (2, 21), (2, 22)]


def test_only_members_with_others_to_compare_stay_in_a_tile():
    """Sketches are moved for these alone."""
    one = np.arange(near_duplicates.SYMBOLS)
    near, far = np.where(one < 20, one, 999), np.where(one < 3, one, 999 + one)
    columns = {"doc_id": [1, 2, 3, 2], "component": [1, 2, 3, 2]} | dict.fromkeys(("key", "part", "low", "high"), [0] * 4)
    symbols = [row.astype("<u2").tobytes() for row in (one, near, far, near)]
    met = near_duplicates._members_to_compare(pa.table(columns | {"symbols": symbols}))
    assert met["doc_id"].to_pylist() == [1, 2] and "symbols" not in met.column_names


def _keyed(spark, signatures):
    rows = [(doc, symbols.astype("<u2").tobytes()) for doc, symbols in enumerate(signatures)]
    signed = spark.createDataFrame(rows, "doc_id long, symbols binary")
    return signed.mapInArrow(near_duplicates._keys, "doc_id long, key long, left_out int")


def test_copies_meet_once_for_each_chunk(spark):
    """Rows that are moved for a group of copies: one for each chunk, not for each of its keys."""
    one = np.arange(near_duplicates.SYMBOLS)
    near = one.copy()
    near[2] = 999  # left out by one key of the first chunk
    far = one + 100
    buckets = defaultdict(set)
    for row in near_duplicates._shared_buckets(_keyed(spark, [one, one, far])).collect():
        buckets[row.key].add((row.doc_id, row.least))
    assert list(buckets.values()) == [{(0, 0), (1, 0)}] * near_duplicates.CHUNKS
    rows = near_duplicates._shared_buckets(_keyed(spark, [one, near, far])).collect()
    assert len({row.key for row in rows}) == near_duplicates.CHUNKS
    assert sorted(row.doc_id for row in rows) == [0] * near_duplicates.CHUNKS + [1] * near_duplicates.CHUNKS


def test_sketches_estimate_the_similarity_of_sets():
    rng = np.random.default_rng(3)
    for size in (1, 12, 120, 1200, 12_000):
        codes = rng.integers(0, 2**64, 5 * size, dtype=np.uint64)
        parts = [np.sort(part) for part in (codes[: 4 * size], codes[: 3 * size], codes[2 * size :])]
        sketches = [(part[: near_duplicates.SKETCH] >> np.uint64(32)).astype("<u4") for part in parts]
        found = near_duplicates.Sketches(sketches).similarity(0)
        assert np.abs(found - [1, 3 / 4, 2 / 5]).max() < (0.1 if 4 * size > near_duplicates.SKETCH else 1e-9)


def test_small_sets_that_are_no_links_are_not_compared_in_full():
    """A large group of texts that are nearly similar enough would else give all its pairs."""
    whole = [np.arange(start, start + 100, dtype="<u4") for start in (0, 14, 17)]
    assert near_duplicates.Sketches(whole).may_link(0).tolist() == [True, True, False]
    cut = [np.arange(start, start + 256, dtype="<u4") for start in (0, 75, 150)]
    assert near_duplicates.Sketches(cut).may_link(0).tolist() == [True, True, False]
