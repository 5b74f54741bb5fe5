"""Vector links against all pairs, with odd rows."""

from __future__ import annotations

import numpy as np

from ratingscope.llm.vectors import find_similar_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24))
    found = [centres[i % 6] + rng.normal(size=24) * (0.05 + 0.3 * (i % 3)) for i in range(90)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(found)]
    rows += [(90, rows[0][1], 0), (91, None, 0), (92, [0.0] * 24, 0), (93, [None] + [1.0] * 23, 0)]
    rows += [(94, [float("nan")] * 24, 0), (95, rows[0][1], None), (96, [1.0, 2.0], 0)]
    schema = "vec_id long, embedding array<float>, label int"
    vectors = spark.createDataFrame(rows, schema)
    sound = [i for i in range(91)]
    unit = np.array([rows[i][1] for i in sound], dtype=np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([rows[i][2] for i in sound])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in find_similar_vectors(vectors).collect()}
    assert [got[i].n_links for i in sound] == linked.sum(axis=1).tolist() and linked.any()
    reach = np.linalg.matrix_power((linked | np.eye(91, dtype=bool)).astype(float), 12) > 0
    assert [got[i].component_id for i in sound] == reach.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(91, 97))
    assert find_similar_vectors(spark.createDataFrame([], schema)).count() == 0
