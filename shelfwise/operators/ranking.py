"""Ranks and sequence numbers that do not gather a group into one task.

A window without ``partitionBy`` sends every row to one task, and a window
partitioned by a hot group (one category holding a third of all products)
sorts that group in one task.  These helpers instead range-partition the rows
on the full sort order, so any group can span many partitions, and pin that
layout with a reliable checkpoint.  Each row's position is then its partition's
offset (from per-partition counts, a table with one row per partition) plus its
place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import pin


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def global_positions(df: DataFrame, order: list[Column], name: str = "_pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total ``order``.

    ``order`` should be a total order (end with a unique key) for the result
    to be reproducible.  Rows are range-partitioned and sorted on ``order``,
    then checkpointed, so positions come from a fixed layout even when a task
    is retried.
    """
    n = num_partitions or _partitions(df)
    laid = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_pid", F.spark_partition_id()))
    laid = pin(laid)
    laid = laid.withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (laid.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_pid", "_local", "_offset"))


def group_positions(df: DataFrame, group: list[str], order: list[Column], name: str = "_pos") -> DataFrame:
    """Row number within each ``group`` by ``order`` (which must break all ties)."""
    full = [F.col(g).asc_nulls_first() for g in group] + order
    pos = global_positions(df, full, "_gpos")
    if not group:
        return pos.withColumnRenamed("_gpos", name)
    starts = pos.groupBy(*group).agg(F.min("_gpos").alias("_start"))
    return (pos.join(starts, [pos[g].eqNullSafe(starts[g]) for g in group])
            .select(pos["*"], "_start")
            .withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
            .drop("_gpos", "_start"))


def global_prefix_sum(df: DataFrame, order: list[Column], value: str, name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    The running sum inside a range partition is a window over that partition
    alone (partitions are balanced by the range split); partition totals give
    each partition its starting offset.
    """
    n = num_partitions or _partitions(df)
    laid = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_pid", F.spark_partition_id()))
    laid = pin(laid)
    laid = laid.withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_pid").cast("long"), 33))
    w = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    laid = laid.withColumn("_run", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = laid.groupBy("_pid").agg(F.sum(value).alias("_t"))
    offsets = totals.select("_pid", F.coalesce(
        F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (laid.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_run"))
            .drop("_pid", "_local", "_offset", "_run"))


def group_rank(df: DataFrame, group: list[str], value: str, name: str, dense: bool,
               descending: bool = True, pinned: bool = False) -> DataFrame:
    """``rank`` (with gaps) or ``dense_rank`` of ``value`` within ``group``.

    The ranked table has one row per group and distinct value: dense ranks are
    positions among the distinct values; ranks with gaps are one plus the
    number of the group's rows with a greater value.  It is joined back on the
    group and value.
    """
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    keys = group + [value]
    # The ranked rows are read several times (sampling for the range split,
    # the pinned layout, the join back), so they are materialised once rather
    # than recomputed from the fact each time.  They are already reduced (one
    # row per product or stock pair), so this is a small write.  Callers that
    # already pinned them say so with ``pinned``.
    if not pinned:
        df = pin(df)
    if dense:
        distinct = df.select(*keys).distinct()
        ranked = group_positions(distinct, group, [v], name)
    else:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
        order = [F.col(g).asc_nulls_first() for g in group] + [v]
        before = global_prefix_sum(counts, order, "_cnt", "_before")
        if group:
            starts = before.groupBy(*group).agg(F.min("_before").alias("_start"))
            before = before.join(starts, [before[g].eqNullSafe(starts[g]) for g in group]) \
                .select(before["*"], "_start")
        else:
            before = before.withColumn("_start", F.lit(0))
        ranked = before.select(*keys, (F.col("_before") - F.col("_start") + 1).alias(name))
    cond = [df[k].eqNullSafe(ranked[k]) for k in keys]
    return df.join(ranked, cond, "left").select(df["*"], ranked[name].cast("int").alias(name))
