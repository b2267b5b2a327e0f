"""The CRM customer table, read with the checkpoint applied at the source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parse import ts_literal

CRM_FIELDS = ("id", "first_name", "last_name", "email", "phone", "city", "loyalty_tier",
              "created_at", "updated_at")


def changed_since(table: DataFrame, checkpoint: dt.datetime | None) -> DataFrame:
    """The nine CRM columns of rows changed strictly after ``checkpoint``.

    With no checkpoint every row is returned.  The mark is a literal, so the
    predicate reaches the Parquet reader (or the database, for JDBC) and rows
    are skipped there; a null ``updated_at`` never passes it.
    """
    cols = [F.col(c) for c in CRM_FIELDS]
    cols[-2] = F.col("created_at").cast("timestamp_ntz").alias("created_at")
    cols[-1] = F.col("updated_at").cast("timestamp_ntz").alias("updated_at")
    if checkpoint is None:
        return table.select(*cols)
    return table.where(F.col("updated_at").cast("timestamp_ntz") > ts_literal(checkpoint)).select(*cols)


def read_crm_jdbc(spark: SparkSession, url: str, table: str, checkpoint: dt.datetime | None,
                  properties: dict | None = None, num_partitions: int | None = None,
                  lower: dt.datetime | None = None, upper: dt.datetime | None = None) -> DataFrame:
    """Read the CRM table over JDBC, in parallel ranges of ``updated_at``.

    When ``num_partitions`` and bounds are given, Spark issues one range query
    per partition; the checkpoint filter is pushed into every query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("preferTimestampNTZ", True)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if num_partitions and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", "updated_at")
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", num_partitions))
    return changed_since(reader.load(), checkpoint)
