"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm import negatives


def all_pairs(x: np.ndarray, ids: list[int], labels: list[int], anchors: list[int], k: int) -> set:
    scores = x @ x.T
    found = set()
    for a in anchors:
        order = sorted((j for j in range(len(x)) if ids[j] != ids[a]), key=lambda j: (-scores[a, j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a]][:k]:
            top = scores[a, p]
            fits = [j for j in order if labels[j] != labels[a] and 80 * top <= 100 * scores[a, j] <= 100 * top]
            found |= {(ids[a], ids[p], r + 1, ids[j], top, scores[a, j]) for r, j in enumerate(fits[:k])}
    return found


@pytest.mark.parametrize("width,batch", [(3, 10000), (20, 37)])
def test_hard_negatives_equal_all_pairs(spark, width, batch):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(400, width)).round(1) * np.linspace(0.1, 2, width)
    x[50:80] = x[50]
    x[90] = 0
    labels = [1 if i % 3 else int(i % 4) for i in range(400)]
    rows = [(i, v.tolist(), label, "a") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1, "a"), (1010, [None] * width, 1, "a"), (1020, [float("inf")] * width, 1, "a"),
           (1030, [9.0] * width, None, "a"), (1040, [9.0], 1, "a")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, score string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = negatives.hard_negatives(table, table.filter("vec_id % 10 = 0"), positives=4, negatives=4).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    scaled = np.floor(256 * x.astype(np.float32).astype(float)).astype(int)
    want = all_pairs(scaled, list(range(400)), labels, list(range(0, 400, 10)), 4)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_index_keeps_every_row_over_the_threshold():
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(500, 30)) * np.geomspace(1, 300, 30))
    queries = rows[:20]
    scores = queries @ rows.T
    for share in (0.9, 0.3, 0.0, -1.0):
        least = share * scores.max(1)
        left, found = negatives.Index(rows).reach(queries, least)
        assert set(np.flatnonzero((scores >= least[:, None]).any(0))) <= set(left)
        assert (found == scores[:, left]).all()
        assert len(left) < 500 or share <= 0.3


def test_no_rows_no_negatives(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(table, table).count() == 0
    assert negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0
