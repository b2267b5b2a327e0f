"""Shuffling a corpus of any size into shards, in two passes.

The first pass scatters the records into buckets that fit in memory, by a seeded
hash of each record's place in the input.  So a bucket's size depends on the
number of records only: copies and records with a common key spread like any
others.  The second pass gives each bucket a Fisher-Yates shuffle and writes it.
Read bucket after bucket, the records are then in random order, and the shards
are equal runs of that order.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from shelfwise.llm.common import stored

BUCKET_BYTES = 32 << 20
ROW_BYTES = 64


def _bytes(records: DataFrame) -> int:
    """About how much memory all ``records`` take: their texts, and a fixed amount a row."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)).cast("long")
             for f in records.schema if isinstance(f.dataType, (StringType, BinaryType))]
    return records.agg(F.sum(reduce(add, texts, F.lit(ROW_BYTES).cast("long")))).first()[0] or 0


def shuffled_buckets(records: DataFrame, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` in shuffled buckets, as a stored table.

    Columns: ``bucket``, ``place`` (0, 1, ... within the bucket) and ``record``, the
    input row as a struct.
    """
    spark = records.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each task gets equally many buckets.
    buckets = tasks * max(1, -(-_bytes(records) // (bucket_bytes * tasks)))
    row = F.struct(*[F.col(f"`{name}`") for name in records.columns])
    scattered = records.select(row.alias("record"), F.monotonically_increasing_id().alias("origin")) \
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(buckets))) \
        .withColumn("task", F.expr(f"int(bucket % {tasks})"))
    # Sorting first makes the shuffle start from the same order whenever it runs.
    gathered = scattered.repartitionById(tasks, "task").sortWithinPartitions("bucket", "origin") \
        .groupBy("task", "bucket").agg(F.collect_list("record").alias("records"))
    return stored(gathered.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record")),
                  "shuffled-buckets")


def shuffled_shards(records: DataFrame, shards: int = 16, seed: int = 0,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` dealt at random into ``shards`` whose row counts differ by one at most.

    Columns: ``record`` (the input row as a struct, so no names clash), ``shard``
    and ``slot``, which runs from 0 without gaps in each shard.  Rows are never
    compared: repeated rows, null ids and null or empty texts are dealt like
    others.  With fewer rows than shards some shards are empty; no rows give no
    rows.  The same stored input, ``seed`` and number of shuffle partitions give
    the same shards.  ``records`` is to be a stored table or a fixed computation of one, since the
    rows are told apart by their place in it.
    """
    placed = shuffled_buckets(records, seed, bucket_bytes)
    # One row per bucket, thus one for many megabytes of records.
    starts = stored(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
                    .select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("start"),
                            F.sum("rows").over(Window.partitionBy()).alias("total")), "bucket-starts")
    at = F.col("start") + F.col("place")
    return placed.join(starts, "bucket") \
        .withColumn("shard", F.floor(at * shards / F.col("total")).cast("int")) \
        .select("record", "shard", (at - F.ceil(F.col("shard") * F.col("total") / shards)).alias("slot"))


def write_shards(records: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Writes the shuffled shards as Parquet, one folder per shard; ``path`` must not exist yet."""
    dealt = shuffled_shards(records, shards, seed)
    dealt.select("shard", "slot", "record").write.partitionBy("shard").parquet(path)


def shard_digests(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Every document's shard and slot, with the size and CRC-32 of its text (null: none) to verify it."""
    text = F.coalesce("record.text", F.lit(""))
    return shuffled_shards(documents.select("doc_id", "text"), shards, seed).select(
        F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
