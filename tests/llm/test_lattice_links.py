"""Vector links against all cosines, on vectors made up for the tests."""

import numpy as np

from shelfwise.llm.lattice_links import lattice_points, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def vectors():
    draw = np.random.default_rng(3)
    rows = []
    for size, spread in ((150, 0.25), (60, 0.42), (30, 0.05), *((2, 0.4),) * 150, *((1, 0.0),) * 300):
        centre = draw.normal(size=64)
        centre /= np.linalg.norm(centre)
        for _ in range(size):
            step = draw.normal(size=64)
            rows.append(((centre + spread * step / np.linalg.norm(step)) * draw.uniform(0.1, 9)).astype("f4").tolist())
    return rows + [rows[0]] * 5


def all_links(rows):
    x = np.array(rows, dtype="f4").astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = x @ x.T >= 0.9
    low = np.arange(len(x))
    while True:
        new = np.where(close, low, len(x)).min(axis=1)
        if (new == low).all():
            return close.sum(axis=1) - 1, low
        low = new


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)


def test_links_equal_those_of_all_cosines(spark):
    rows = vectors()
    counts, low = all_links(rows)
    got = {r.vec_id: r for r in vector_links(frame(spark, enumerate(rows))).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= counts).all() and found.sum() >= 0.999 * counts.sum()
    assert np.mean([got[i].component_id == low[i] for i in range(len(rows))]) > 0.995
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_unusable_vectors_link_with_nothing(spark):
    one = [1.0, 2.0]
    rows = [(1, one), (2, one), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]),
            (8, [float("inf"), 1.0]), (9, [1.0, 2.0, 0.0]), (None, one), (2, one)]
    got = sorted(map(tuple, vector_links(frame(spark, rows)).collect()), key=str)
    want = [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (None, 3, 1, False)] + [(i, 0, i, True) for i in range(3, 10)]
    assert got == sorted(want, key=str)
    assert vector_links(frame(spark, [])).collect() == []


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 3
    near = lattice_points(x)
    assert ((2 * near).sum(axis=1) % 4 == 0).all() and (np.ptp(near % 1, axis=1) == 0).all()
    assert (np.square(x - near).sum(axis=1) <= 1 + 1e-9).all()
