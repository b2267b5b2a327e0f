"""Connected components of a link table, without gathering links or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable from it, for each linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter, and no links give no rows.  In each round every node points to
    its smallest neighbour, chains of pointers are followed to their ends, and
    the links are moved to those ends, so the link table shrinks to nothing in a
    few rounds.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return stored(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "component-links")

    left = tidy(links)
    labels = None
    while not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("a").alias("low")) \
            .union(left.select(F.col("b").alias("node"), F.col("a").alias("low")))
        points = stored(ends.groupBy("node").agg(F.min("low").alias("label")), "component-pointers")
        moved = True
        while moved:
            onward = points.select(F.col("node").alias("label"), F.col("label").alias("next"))
            jumped = stored(points.join(onward, "label").select("node", F.col("next").alias("label"),
                                                                (F.col("next") != F.col("label")).alias("moved")),
                            "component-pointers")
            moved = not jumped.where("moved").isEmpty()
            points = jumped.drop("moved")
        labels = points if labels is None else relabelled(labels, points)
        left = tidy(left.join(points.select(F.col("node").alias("a"), F.col("label").alias("a2")), "a")
                    .join(points.select(F.col("node").alias("b"), F.col("label").alias("b2")), "b")
                    .select(F.col("a2").alias("a"), F.col("b2").alias("b")))
    return left.select(F.col("a").alias("node"), F.col("b").alias("label")) if labels is None else labels


def relabelled(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """``labels`` after the labels that are nodes of ``merged`` took their new label."""
    new = merged.select(F.col("node").alias("label"), F.col("label").alias("merged"))
    return stored(labels.join(new, "label", "left").select("node", F.coalesce("merged", "label").alias("label")),
                  "component-labels")
