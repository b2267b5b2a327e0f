"""Helpers that the corpus operators share: stored tables, text rules, kept rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import scratch_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts the lineage, fixes generated ids, and gives the table a known size, so
    that later joins broadcast it when it is small and split hot keys when not.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed at the end of the block, so that they take no room later."""
    made = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        path = scratch_path(spark, label)
        df.write.parquet(path)
        made.append(spark._jvm.org.apache.hadoop.fs.Path(path))
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        for folder in made:
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def ascii_lower(col: Column) -> Column:
    """``col`` with A-Z in lower case and every other character as it is."""
    return F.translate(col, ASCII_UPPER, ASCII_UPPER.lower())


def single_spaced(text: Column) -> Column:
    """``text`` (null: empty) with each run of ASCII white space as one space."""
    # A lone space already is its own replacement, so the pattern passes over it.
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\t-\\r][ \\t-\\r]*| [ \\t-\\r]+", " ")


def keep_rows(docs: DataFrame, kept: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names, with the columns of ``docs``.

    ``kept`` has ``doc_id``, ``key`` and ``copies``: how many rows share both.
    ``key`` computes the same key on ``docs``.  Of rows that are alike in both,
    one stays.
    """
    names = docs.columns
    wanted = kept.select(F.col("doc_id").alias("_kept_id"), F.col("key").alias("_kept_key"),
                         F.col("copies").alias("_copies"))
    keyed = docs.withColumn("_key", key)

    def matching(rows: DataFrame) -> DataFrame:
        return keyed.join(rows, (F.col("_key") == F.col("_kept_key"))
                          & F.col("doc_id").eqNullSafe(F.col("_kept_id")))

    single = matching(wanted.where("_copies = 1"))
    repeated = matching(wanted.where("_copies > 1")).dropDuplicates(["_kept_id", "_kept_key"])
    return single.select(*names).unionByName(repeated.select(*names))
