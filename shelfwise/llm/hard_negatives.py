"""Hard negatives for contrastive training, found with an inverted multi-index.

Each vector is cut in two halves, and each half has a codebook of its own.  A pair
of codes, one for each half, names the cell that a vector lies in.  No vector of a
cell can score higher with an anchor than the sum of two half bounds: the score of
the half's centroid plus what the code's radius allows.  A heap walks over the two
sorted lists of half bounds and gives an anchor's cells from the highest bound down,
so it can stop as soon as no cell left could change what was found.

Results are exact.  The codebooks, trained on a bounded sample, only decide how many
cells have to be read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

SAMPLE = 20_000         # vectors that the codebooks are trained on, at most (or four per code, if that is more)
CELL_ROWS = 512         # vectors in a cell, on average
CHUNK = 2_000           # vectors of one cell that a task holds at once
FIRST_CELLS, MORE = 8, 8    # cells that a first round reads for an anchor; growth per round
LARGEST = 1 << 22       # components from here on could overflow an inner product
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def _matrix(vectors: pd.Series, length: int) -> np.ndarray:
    """The vectors as rows, short ones filled up with zeros."""
    rows = np.zeros((len(vectors), length))
    for at, vector in enumerate(vectors):
        rows[at, :len(vector)] = vector
    return rows


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's closest centroid and its distance."""
    codes = np.concatenate([(np.square(centroids).sum(axis=1) - 2 * part @ centroids.T).argmin(axis=1)
                            for part in np.array_split(rows, len(rows) // 1000 + 1)])
    return codes, np.linalg.norm(rows - centroids[codes], axis=1)


def _trained(rows: np.ndarray, codes: int) -> np.ndarray:
    """``codes`` centroids of ``rows`` by k-means."""
    centroids = rows[np.linspace(0, len(rows) - 1, codes).astype(int)]
    for _ in range(8):
        near, _ = _nearest(rows, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, rows)
        counts = np.bincount(near, minlength=codes)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass
class MultiIndex:
    """Vectors by cell and chunk, and what bounds a cell's scores."""

    rows: DataFrame
    chunks: DataFrame
    length: int
    codebooks: list[np.ndarray]
    radii: list[np.ndarray]

    @property
    def cells(self) -> int:
        return len(self.radii[0]) * len(self.radii[1])

    @classmethod
    def build(cls, rows: DataFrame) -> MultiIndex:
        """Trains the codebooks on a sample of ``rows`` and files every row under its cell."""
        count, length = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        codes = max(1, ceil(sqrt(count / CELL_ROWS)))
        sample = rows.orderBy(F.xxhash64("row"), "row").limit(max(SAMPLE, 4 * codes)).select("vector").toPandas()["vector"]
        half = length // 2
        sampled = _matrix(sample, length)
        codebooks = [_trained(sampled[:, :half], codes), _trained(sampled[:, half:], codes)]

        def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                vectors = _matrix(frame["vector"], length)
                (one, near), (two, far) = (_nearest(part, book) for part, book in
                                           zip((vectors[:, :half], vectors[:, half:]), codebooks))
                yield frame.assign(cell=one * codes + two, first=near, second=far)

        schema = "row long, vec_id long, label string, vector array<int>, cell long, first double, second double"
        filed = stored(rows.select("row", "vec_id", "label", "vector").mapInPandas(placed, schema), "index-cells")
        radii = [np.zeros(codes), np.zeros(codes)]
        for side, (code, distance) in enumerate(((f"cell div {codes}", "first"), (f"cell % {codes}", "second"))):
            for found in filed.groupBy(F.expr(code).alias("code")).agg(F.max(distance).alias("radius")).collect():
                radii[side][found.code] = found.radius
        chunks = stored(filed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks")), "index-sizes")
        spread = filed.join(chunks, "cell").select(
            "cell", F.expr("int(pmod(xxhash64(row), chunks))").alias("chunk"), "row", "vec_id", "label", "vector")
        return cls(stored(spread, "index-rows"), chunks, length, codebooks, radii)

    def visits(self, start: int, stop: int):
        """Gives each anchor's cells from place ``start`` to ``stop`` in the order of their bounds.

        An anchor's cells end where the bound falls below the lowest score that could still count.
        """
        length, codebooks, radii = self.length, self.codebooks, self.radii
        half, codes = length // 2, len(radii[1])

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                anchors = _matrix(frame["vector"], length)
                bounds = [part @ book.T + np.linalg.norm(part, axis=1)[:, None] * radius for part, book, radius in
                          zip((anchors[:, :half], anchors[:, half:]), codebooks, radii)]
                found = []
                for row, low, one, two in zip(frame["row"], frame["low"], *bounds):
                    found += [(row, i * codes + j) for i, j in cells_by_bound(one, two, start, stop, low)]
                    if len(found) > 50_000:
                        yield pd.DataFrame(found, columns=["row", "cell"])
                        found = []
                yield pd.DataFrame(found, columns=["row", "cell"], dtype="int64")
        return run


def cells_by_bound(one: np.ndarray, two: np.ndarray, start: int, stop: int, low: float) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``one`` and ``two`` by falling sum, from the ``start``-th to before the ``stop``-th.

    Ends early where the sum is less than ``low``; a small margin covers rounding.
    """
    first, second = np.argsort(-one, kind="stable"), np.argsort(-two, kind="stable")
    margin = 1 + 1e-9 * (np.abs(one).max() + np.abs(two).max())
    heap = [(-(one[first[0]] + two[second[0]]), 0, 0)]
    for place in range(stop):
        if not heap or -heap[0][0] + margin < low:
            return
        _, i, j = heapq.heappop(heap)
        if place >= start:
            yield int(first[i]), int(second[j])
        # Each pair is reached once: along its row, whose start is reached down the first column.
        if j + 1 < len(second):
            heapq.heappush(heap, (-(one[first[i]] + two[second[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-(one[first[i + 1]] + two[second[0]]), i + 1, 0))


def _best_in(same_label: bool, most: int, length: int):
    """Compares the vectors of each chunk with the anchors that visit it and keeps each window's best."""
    def compared(held: pd.DataFrame, vectors: np.ndarray, anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
        scores = _matrix(anchors["vector"], length) @ vectors.T
        labels, _ = pd.factorize(pd.concat([anchors["label"], held["label"]]))
        allowed = (labels[:len(anchors), None] == labels[len(anchors):]) == same_label
        allowed &= anchors["row"].to_numpy()[:, None] != held["row"].to_numpy()
        # Anchors with fewer windows get NaN for the others, which no score fits.
        lows, highs = (pd.DataFrame([list(limits) for limits in anchors[name]], dtype=float).to_numpy() for name in ("lows", "highs"))
        for window in range(lows.shape[1]):
            fits = allowed & (scores >= lows[:, window, None]) & (scores <= highs[:, window, None])
            if scores.shape[1] > most:
                least = -np.partition(np.where(fits, -scores, np.inf), most - 1, axis=1)[:, most - 1]
                fits &= scores >= least[:, None]
            anchor, other = np.nonzero(fits)
            found = pd.DataFrame({"anchor": anchors["row"].to_numpy()[anchor], "window": window,
                                  "score": scores[anchor, other].astype("int64"), "vec_id": held["vec_id"].to_numpy()[other]})
            found = found.sort_values(["anchor", "score", "vec_id"], ascending=[True, False, True])
            yield found[found.groupby("anchor").cumcount() < most]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, held, vectors = None, [], None, None
        for frame in frames:
            for key, rows in frame.groupby(["cell", "chunk", "visiting"], sort=False):
                if key[:2] != current:
                    current, parts, held = key[:2], [], None
                if not key[2]:
                    parts.append(rows)
                    continue
                if held is None:
                    held = pd.concat(parts)
                    vectors = _matrix(held["vector"], length)
                for start in range(0, len(rows), 500):
                    yield from compared(held, vectors, rows.iloc[start:start + 500])
    return run


def best_in_windows(index: MultiIndex, anchors: DataFrame, windows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` highest-scoring vectors of each anchor in each of its score windows.

    ``anchors`` has ``row``, ``label`` and ``vector``; ``windows`` has ``anchor`` (such a row), ``window``
    (0, 1, ...), ``low`` and ``high``, both included.  Vectors of the anchor's own label count, or only those of
    other labels.  Returns ``anchor``, ``window``, ``rank`` (from 1), ``score`` and ``vec_id``.
    """
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    best, start, stop = None, 0, FIRST_CELLS
    while start < index.cells:
        limits = windows if best is None else windows.join(
            best.where(F.col("rank") == most).select("anchor", "window", F.col("score").alias("least")),
            ["anchor", "window"], "left").withColumn("low", F.greatest("low", "least"))
        spans = limits.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("window", "low", "high"))).alias("w"))
        probing = stored(anchors.join(spans, F.col("row") == F.col("anchor")).select(
            "row", "label", "vector", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"),
            F.array_min("w.low").alias("low")), "anchor-windows")
        visits = stored(probing.select("row", "vector", "low").mapInPandas(index.visits(start, stop), "row long, cell long"),
                        "cell-visits")
        if visits.isEmpty():
            break
        nothing = F.lit(None).cast("array<long>")
        held = index.rows.join(visits.select("cell").distinct(), "cell", "left_semi").select(
            "cell", "chunk", F.lit(False).alias("visiting"), "row", "vec_id", "label", "vector",
            nothing.alias("lows"), nothing.alias("highs"))
        visiting = visits.join(index.chunks, "cell").join(probing, "row").select(
            "cell", F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"), F.lit(True).alias("visiting"),
            "row", F.lit(0).cast("long").alias("vec_id"), "label", "vector", "lows", "highs")
        found = held.union(visiting).repartition("cell", "chunk").sortWithinPartitions("cell", "chunk", "visiting") \
            .mapInPandas(_best_in(same_label, most, index.length), "anchor long, window int, score long, vec_id long")
        if best is not None:
            found = found.union(best.select("anchor", "window", "score", "vec_id"))
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "best-in-windows")
        start, stop = stop, stop * MORE
    return best.select("anchor", "window", "rank", "score", "vec_id")


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Vectors of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components become whole numbers, ``floor(scale * x)``;
    the score of two rows is their inner product, exact in 64 bits, and ties go to the smaller ``vec_id``.  An
    anchor's positives are its ``positives`` best other rows of the same label.  For each of them the best
    ``negatives`` rows of other labels are returned whose score is within ``percent`` of the positive's.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    Rows take no part if the id, label or vector is null, or if a component is null, not finite or too
    large to multiply (``LARGEST``).  Shorter vectors count as filled up with zeros, repeated rows as
    rows of their own, and an empty table gives no rows.
    """
    usable = F.expr(f"""vec_id is not null and label is not null and embedding is not null and forall(embedding,
                        x -> x is not null and not isnan(x) and abs(double(x)) * {scale} < {LARGEST})""")
    rows = stored(vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"), is_anchor.alias("is_anchor"),
        F.expr(f"transform(embedding, x -> int(floor({scale} * double(x))))").alias("vector")), "index-input")
    anchors = rows.where("is_anchor").select("row", "label", "vector")
    if anchors.isEmpty():
        return rows.limit(0).selectExpr("vec_id as anchor_id", "vec_id as positive_id", "int(0) as rank",
                                        "vec_id as negative_id", "row as positive_score", "row as negative_score")
    index = MultiIndex.build(rows)
    everything = anchors.select(F.col("row").alias("anchor"), F.lit(0).alias("window"),
                                F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = best_in_windows(index, anchors, everything, True, positives).select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = F.expr(f"({percent[0]} * positive_score + 99) div 100"), F.expr(f"({percent[1]} * positive_score) div 100")
    # A positive that scores below zero has an empty window.
    windows = near.where("positive_score >= 0").select("anchor", "window", low.alias("low"), high.alias("high"))
    return best_in_windows(index, anchors, windows, False, negatives).join(near, ["anchor", "window"]) \
        .join(rows.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor") \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
