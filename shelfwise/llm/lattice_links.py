"""Linking near-duplicate embeddings by lattice hashing.

Each table projects the vectors to eight dimensions at random and decodes the
result to the nearest point of the E8 lattice, the densest packing there.  The
point names the cell that a vector lies in.  A vector is compared with the
vectors of its own cell and of the neighbouring cells that are closest to it; a pair close to the
threshold meets in one of the tables nearly always.  Cosines are then exact.

A cell's vectors are split into chunks of bounded size, and those that probe
the cell stream past each chunk, so no task holds a whole cell.  Equal vectors
are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.llm.components import components

TABLES, PROBES, SCALE = 10, 4, 1.8
CHUNK = 2_000


def _even_sum(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    near = np.rint(x)
    off, rows = x - near, np.arange(len(x))
    worst = np.abs(off).argmax(axis=1)
    near[rows, worst] += np.where(near.sum(axis=1) % 2 != 0, np.where(off[rows, worst] >= 0, 1, -1), 0)
    return near


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: even-sum whole points, or such points moved by one half."""
    whole, half = _even_sum(x), _even_sum(x - 0.5) + 0.5
    return np.where((np.square(x - whole).sum(axis=1) <= np.square(x - half).sum(axis=1))[:, None], whole, half)


def _neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors."""
    pairs = [np.bincount([i, j], [a, b], 8) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


def cells(vectors: np.ndarray) -> np.ndarray:
    """For each unit vector and table the keys of its own cell and of the ``PROBES`` closest others."""
    draw = np.random.default_rng([8, vectors.shape[1]])
    around, mix = _neighbours(), draw.integers(1, 2**62, 8) * 2 + 1
    keys = np.empty((len(vectors), TABLES, 1 + PROBES), dtype=np.int64)
    for table in range(TABLES):
        placed = vectors @ draw.normal(size=(vectors.shape[1], 8)) / SCALE
        own = lattice_points(placed)
        closest = np.argpartition(-(placed - own) @ around.T, PROBES, axis=1)[:, :PROBES]
        points = np.concatenate([own[:, None], own[:, None] + around[closest]], axis=1)
        with np.errstate(over="ignore"):
            keys[:, table] = ((2 * points).astype(np.int64) * mix).sum(axis=2) * TABLES + table
    return keys


def _visits(nodes: DataFrame) -> DataFrame:
    """Rows ``cell``, ``own`` (whether the vector lies in the cell or only probes it) and ``node``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["embedding"].map(len)):
                vectors = np.stack(same["embedding"].to_numpy()).astype(float)
                keys = cells(vectors / np.linalg.norm(vectors, axis=1)[:, None])
                for table, probe in product(range(TABLES), range(1 + PROBES)):
                    yield pd.DataFrame({"cell": keys[:, table, probe], "own": probe == 0, "node": same["node"].to_numpy()})

    return nodes.select("node", "embedding").mapInPandas(run, "cell long, own boolean, node long")


def _compare(least: float):
    """Compares the vectors of each chunk with those that follow it, batch by batch."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, nodes, vectors = None, [], []
        for frame in frames:
            for key, rows in frame.groupby(["cell", "chunk", "probing"], sort=False):
                if key[:2] != current:
                    current, nodes, vectors = key[:2], [], []
                unit = np.stack(rows["embedding"].to_numpy()).astype(float)
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                ids = rows["node"].to_numpy()
                if not key[2]:
                    nodes.append(ids)
                    vectors.append(unit)
                    continue
                held = np.concatenate(nodes)
                one, other = np.nonzero(unit @ np.concatenate(vectors).T >= least)
                a, b = ids[one], held[other]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b].drop_duplicates()
    return run


def _linked_pairs(nodes: DataFrame, least: float) -> DataFrame:
    visits = stored(_visits(nodes), "lattice-visits")
    sizes = stored(visits.where("own").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks")),
                   "lattice-cells")
    placed = visits.join(sizes, "cell")
    held = placed.where("own").select("cell", F.expr("int(pmod(xxhash64(node), chunks))").alias("chunk"),
                                      F.lit(False).alias("probing"), "node")
    probing = placed.select("cell", F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"),
                            F.lit(True).alias("probing"), "node")
    # The vectors join last, so they move through one shuffle only.
    together = held.union(probing).join(nodes.select("node", "embedding"), "node") \
        .repartition("cell", "chunk").sortWithinPartitions("cell", "chunk", "probing")
    return stored(together.mapInPandas(_compare(least), "a long, b long").distinct(), "lattice-links")


def vector_links(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``) with its links.

    Vectors are linked if their cosine, in double precision, is at least
    ``least``.  Vectors that are null, empty or zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different lengths with each other.  Columns:
    ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable by links)
    and ``kept`` (whether that is the vector's own).  Repeated rows are linked vectors like any others.
    """
    usable = F.expr("""coalesce(size(embedding) > 0 and exists(embedding, v -> v != 0) and
                       forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity')), false)""")
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit("vector"), "embedding").alias("b")))
    rows = vectors.select("vec_id", "embedding", key.alias("key"))
    nodes = stored(rows.where("key is not null").groupBy("key")
                   .agg(F.first("embedding").alias("embedding"), F.min("vec_id").alias("least_id"),
                        F.count(F.lit(1)).alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "lattice-nodes")
    pairs = _linked_pairs(nodes, least)
    ends = pairs.union(pairs.select("b", "a")).toDF("node", "other")
    copies = nodes.select(F.col("node").alias("other"), F.col("copies").alias("other_copies"))
    others = ends.join(copies, "other").groupBy("node").agg(F.sum("other_copies").alias("others"))
    labelled = stored(nodes.select("key", "node", "least_id", "copies").join(components(pairs), "node", "left")
                      .join(others, "node", "left")
                      .select("key", "least_id", F.coalesce("label", "node").alias("label"),
                              (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "lattice-labels")
    firsts = labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    known = stored(labelled.join(firsts, "label").select("key", "n_links", "component_id"), "lattice-found")
    found = rows.select("vec_id", "key").join(known, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
