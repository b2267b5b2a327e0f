"""Customer segments: k-means on standardised recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import pin

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def rfm_features(rfm: DataFrame) -> DataFrame:
    """``recency_days``, ``ln(1 + frequency)`` and ``ln(1 + monetary)``, each
    scaled to mean 0 and standard deviation 1 over all customers."""
    raw = rfm.selectExpr("customer_id", "CAST(recency_days AS DOUBLE) AS r",
                         "ln(1 + CAST(frequency AS DOUBLE)) AS f", "ln(1 + CAST(monetary AS DOUBLE)) AS m")
    # Six numbers: the mean and standard deviation of each feature.
    stats = raw.agg(*[F.avg(c).alias(f"{c}_mu") for c in "rfm"],
                    *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"]).first()
    scaled = []
    for c, name in zip("rfm", FEATURES):
        mu, sd = stats[f"{c}_mu"] or 0.0, stats[f"{c}_sd"] or 0.0
        scaled.append(f"({c} - ({mu!r})) / ({sd!r}) AS {name}" if sd > 0 else f"0.0 AS {name}")
    return raw.selectExpr("customer_id", *scaled)


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each point's nearest centre (ties to the lower segment), as SQL over the
    few centre coordinates."""
    dist = [" + ".join(f"pow({f} - ({c[i]!r}), 2)" for i, f in enumerate(FEATURES)) for c in centres]
    arr = "array(" + ", ".join(f"named_struct('d', {d}, 's', {s})" for s, d in enumerate(dist)) + ")"
    return points.selectExpr("*", f"CAST(array_min({arr}).s AS INT) AS segment")


def customer_segments(rfm: DataFrame, k: int = 4, seeds: tuple[int, ...] = (1, 2, 3),
                      max_rounds: int = 50) -> DataFrame:
    """Segment customers with k-means (k-means|| starts, several seeds, best kept),
    then run Lloyd rounds to a fixed point so every customer is nearest its
    own segment's centre and each centre is its members' mean."""
    points = rfm_features(rfm)
    points = pin(points)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    centres = best[1]
    assigned = _assign(points, centres)
    for _ in range(max_rounds):
        means = assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        # k rows: the new centres; an emptied segment keeps its old centre.
        new = [list(c) for c in centres]
        for row in means:
            new[row["segment"]] = [float(row[f]) for f in FEATURES]
        if new == centres:
            break
        centres = new
        assigned = pin(_assign(points, centres))
    else:
        raise RuntimeError(f"segments have not settled after {max_rounds} rounds; allow more with max_rounds")
    return assigned.select("customer_id", "segment")
