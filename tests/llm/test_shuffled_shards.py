"""Shards hold every record once, evenly and in random order."""

import zlib
from collections import Counter

from shelfwise.llm.common import stored
from shelfwise.llm.shuffled_shards import shard_digests, shuffled_shards, write_shards


def check_shards(rows, shards):
    """Shard sizes differ by one at most, and slots run from 0 without gaps."""
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) <= set(range(shards))
    counts = [sizes[s] for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_every_record_lands_once_in_even_shards(spark):
    table = stored(spark.range(5003).selectExpr("id as doc_id", "repeat('x', int(id % 90)) as text"), "test-records")
    rows = shuffled_shards(table, shards=7, seed=3, bucket_bytes=4096).collect()
    check_shards(rows, 7)
    assert sorted(r.record.doc_id for r in rows) == list(range(5003))


def test_order_is_random_and_depends_on_the_seed_only(spark):
    table = stored(spark.range(4000).withColumnRenamed("id", "doc_id"), "test-records")

    def order(seed):
        rows = shuffled_shards(table, 4, seed, bucket_bytes=8192).collect()
        return [r.record.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]

    first = order(1)
    assert first == order(1) and first != order(2)
    # In a random order half of all neighbours ascend, and each quarter holds a quarter of the low ids.
    assert abs(sum(a < b for a, b in zip(first, first[1:])) / 4000 - 0.5) < 0.04
    assert all(abs(sum(i < 1000 for i in first[q:q + 1000]) - 250) < 80 for q in range(0, 4000, 1000))


def test_repeated_rows_nulls_and_clashing_names(spark):
    # Invented rows; one of them makes up most of the table.
    made = [(1, "same", 0, "a")] * 900 + [(None, None, 1, None), (2, "", 2, "b"), (3, "ключ 🔑", 3, "c")]
    table = stored(spark.createDataFrame(made, "doc_id long, text string, shard int, `record.slot` string"), "test-records")
    rows = shuffled_shards(table, 4, bucket_bytes=2048).collect()
    check_shards(rows, 4)
    assert Counter(tuple(r.record) for r in rows) == Counter(made)
    digests = {r.doc_id: r for r in shard_digests(table).collect()}
    assert (digests[None].size, digests[None].text_crc32) == (1, 0)
    assert digests[3].size == 1 + len("ключ 🔑".encode()) and digests[3].text_crc32 == zlib.crc32("ключ 🔑".encode())
    assert shuffled_shards(table.limit(0)).collect() == []
    few = shuffled_shards(table.where("doc_id > 1"), 16).collect()
    check_shards(few, 16)


def test_written_shards_read_back(spark, scratch):
    table = stored(spark.range(100).selectExpr("id as doc_id", "string(id) as text"), "test-records")
    write_shards(table, f"{scratch}/shards", shards=4)
    rows = spark.read.parquet(f"{scratch}/shards").collect()
    check_shards(rows, 4)
    assert sorted(r.record.doc_id for r in rows) == list(range(100))
