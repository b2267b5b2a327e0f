"""High-water marks of the feeds: one ``updated_at`` per feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("last_extracted_at", T.TimestampNTZType()),
    T.StructField("last_extracted_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def checkpoint_values(state: DataFrame) -> dict[str, dt.datetime | None]:
    """The stored marks as a dictionary, feed name to timestamp (or None).

    The state table holds one row per feed, so reading it to the driver is
    bounded; the marks then enter extraction filters as literals, which lets
    Parquet and JDBC scans push them down.
    """
    rows = state.select("source_name", F.col("last_extracted_at").cast("timestamp_ntz")).collect()
    return {r[0]: r[1] for r in rows}


def checkpoint_of(state: DataFrame | dict, feed: str) -> dt.datetime | None:
    marks = state if isinstance(state, dict) else checkpoint_values(state)
    return marks.get(feed)


def cleared_checkpoints(state: DataFrame) -> DataFrame:
    """Every stored feed with its mark cleared, so the next incremental run
    extracts each feed in full."""
    return state.select("source_name", F.lit(None).cast("timestamp_ntz").alias("last_extracted_at"))


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)
