"""Hard negatives against a comparison of all pairs, on vectors made up for the tests."""

from itertools import islice

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives as module
from shelfwise.llm.hard_negatives import cells_by_bound, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def all_pairs(rows, every):
    """Each anchor's, positive's and negative's ids and scores, by comparing everything."""
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    whole = np.floor(256 * np.array([r[1] for r in rows], dtype="f4").astype(float)).astype(int)
    found = []
    for a in (i for i, vec_id in enumerate(ids) if vec_id % every == 0):
        scores = whole @ whole[a]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(near[:3], 1)]
    return sorted(found)


def vectors(count, size, seed):
    """Clusters of unequal size, one of them a third of all rows and partly equal."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, size)) / np.sqrt(size)
    near = np.where(draw.random(count) < 0.33, 0, draw.integers(0, 12, count))
    spread = np.where(near == 0, draw.integers(0, 2, count) * 0.2, 0.5)
    points = centres[near] + spread[:, None] * draw.normal(size=(count, size)) / np.sqrt(size)
    return [(i, p.astype("f4").tolist(), int(label), "x") for i, (p, label) in enumerate(zip(points, draw.integers(0, 4, count)))]


def test_results_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 8)
    monkeypatch.setattr(module, "CHUNK", 100)
    rows = vectors(1500, 16, 5)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.expr("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, 50)


def test_unusable_rows_take_no_part(spark):
    rows = vectors(40, 4, 1)
    odd = [(100, None, 1, "x"), (110, [1.0, None, 0.0, 0.0], 1, "x"), (120, [float("nan")] * 4, 1, "x"),
           (130, [float("inf")] * 4, 1, "x"), (140, [1.0] * 4, None, "x"), (None, [1.0] * 4, 1, "x"), (150, [1e30] * 4, 1, "x")]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.expr("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, 10)


def test_short_vectors_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 1.0], 1, "x"), (1, [1.0], 1, "x"), (1, [1.0], 1, "x"), (2, [0.5, 0.25], 2, "x"), (3, [], 2, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 256 * 256, 256 * 192)] * 2
    none = hard_negatives(frame.limit(0), F.lit(True))
    assert none.collect() == [] and none.columns == ["anchor_id", "positive_id", "rank", "negative_id",
                                                     "positive_score", "negative_score"]


def test_cells_come_by_falling_bound_and_each_once():
    draw = np.random.default_rng(2)
    one, two = draw.normal(size=9), draw.normal(size=7)
    pairs = list(cells_by_bound(one, two, 0, 63, -100))
    sums = [one[i] + two[j] for i, j in pairs]
    assert len(set(pairs)) == 63 and sums == sorted(sums, reverse=True)
    assert list(cells_by_bound(one, two, 10, 20, -100)) == list(islice(pairs, 10, 20))
    kept = list(cells_by_bound(one * 100, two * 100, 0, 63, 50))
    assert kept == pairs[:len(kept)] and all(100 * s < 50 for s in sums[len(kept):])
