"""The stored facts, which full, incremental and streamed loads all merge into.

Every load brings a batch of rows and a rule: the incoming row always wins, or only
the newer version does.  A batch is written once, and that copy serves to find the
months it touches, to number new rows and to merge.  Each stored row keeps its key; new keys
continue after the last one handed out, which a small table remembers, so no load
reads a fact's history for them.

A streamed sale also stores when and in which file it landed.  Files can arrive in
any grouping, and these decide between versions with the same ``updated_at``.  Batch
loads leave both null, so a file that lands later wins such a tie.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfwise.operators.loading import FACT_COLUMNS, SNAPSHOT_COLUMNS, upsert
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.checkpoints import STATE_SCHEMA

FCT_SALES = "core/fct_sales"
FCT_SNAPSHOTS = "core/fct_inventory_snapshots"
STATE = "state/pipeline_state"
LAST_KEYS = "state/last_keys"
LANDING = {"src_landed_at": "timestamp_ntz", "src_file": "string"}
SNAPSHOT_KEY = ["snapshot_date", "store_id", "product_id"]
#: So many keys at most are sent to every task; more are joined by a shuffle.
FEW_KEYS = 1_000_000


@dataclass(frozen=True)
class Merge:
    """What a merge did: rows inserted or overwritten, and the parts rewritten."""

    rows: int = 0
    parts: list[str] = field(default_factory=list)


def last_key(wh: Warehouse, table: str) -> int:
    """The last key handed out for ``table``."""
    if not wh.exists(LAST_KEYS):
        return 0
    found = wh.read(LAST_KEYS).where(F.col("table_name") == table).first()
    return found["last_key"] if found else 0


def _keep_last_key(wh: Warehouse, table: str, key: int) -> None:
    new = wh.spark.createDataFrame([(table, key)], "table_name string, last_key long")
    if wh.exists(LAST_KEYS):
        new = wh.read(LAST_KEYS).where(F.col("table_name") != table).unionByName(new)
    wh.replace(LAST_KEYS, new)


def _staged(wh: Warehouse, table: str, rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``rows`` written to staging and read back with new keys, and the last of these.

    A row's number is its place in its file after the rows of the files before, so numbering
    moves no rows; the table of files has one row for each task that wrote.
    """
    written = wh.write_only(f"staging/{table.split('/')[-1]}_batch", rows)
    stored = wh.spark.read.schema(rows.schema).parquet(*written.values()) \
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    upto = F.sum("rows").over(Window.orderBy("_file"))
    files = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("rows")).select("_file", "rows", upto.alias("upto"))
    start, count = last_key(wh, table), files.agg(F.max("upto")).first()[0] or 0
    numbered = stored.join(F.broadcast(files), "_file") \
        .withColumn(key, F.lit(start + 1) + F.col("upto") - F.col("rows") + F.col("_row")).drop("_file", "_row", "rows", "upto")
    return numbered, start + count


def _known_keys(wh: Warehouse, table: str, incoming: DataFrame, parts: list[str], keys: list[str]) -> tuple[DataFrame, bool]:
    """The keys of ``incoming`` that ``parts`` of ``table`` hold, and whether they are few enough to broadcast.

    Only key columns are shuffled to find them.  Most loads bring new rows, so the keys found are few, and
    the fact can then be read and rewritten where it lies.
    """
    stored = wh.read(table, schema=incoming.schema, parts=parts).select(*keys)
    written = wh.write_only(f"staging/{table.split('/')[-1]}_known", incoming.select(*keys).join(stored, keys, "left_semi"))
    known = wh.spark.read.schema(stored.schema).parquet(*written.values())
    few = known.count() <= FEW_KEYS
    return (F.broadcast(known) if few else known), few


def _merged(wh: Warehouse, table: str, incoming: DataFrame, part: str, parts: list[str], keys: list[str],
            key: str, guard: tuple[str, ...], strict: bool, known: tuple[DataFrame, bool] | None) -> int:
    """Rewrites ``parts`` of ``table`` with ``incoming`` merged in; returns the rows inserted or overwritten.

    ``known`` is what ``_known_keys`` gives, or null if nothing is stored that ``incoming`` could replace.
    """
    new = incoming.withColumn("_new", F.lit(True))
    if wh.exists(table):
        current = wh.read(table, schema=incoming.schema, parts=parts).select(*incoming.columns).withColumn("_new", F.lit(False))
        if known is None:
            new = current.unionByName(new)
        else:
            found, few = known
            new = upsert(current, new, keys, keep=(key,), guard=guard, strict=strict,
                         known=current.join(found, keys, "left_semi"), few=few)
    counted = Observation(f"merge_{time.time_ns()}")
    wh.replace_parts(table, new.observe(counted, F.count_if("_new").alias("rows")).drop("_new"), part, parts, gather=False)
    return int(counted.get.get("rows") or 0)


def merge_sales_into(wh: Warehouse, costed: DataFrame, newest_wins: bool = False) -> Merge:
    """Merges costed sales, one row per ``sale_id``, into the sales fact.

    Rewrites the months of the incoming rows and those where their stored versions are, since an
    update can move a sale to another month.  With ``newest_wins`` a stored row is only replaced by an
    equal or later version (``updated_at``, then landing time and file).
    """
    landing = [F.col(c) if c in costed.columns else F.lit(None).cast(kind).alias(c) for c, kind in LANDING.items()]
    rows = costed.select(*FACT_COLUMNS, *landing, F.trunc("sale_date", "month").alias("sale_month"))
    with wh.transaction():
        incoming, last = _staged(wh, FCT_SALES, rows, "sale_key")
        months, known = months_touched(wh, FCT_SALES, incoming)
        if not months:
            return Merge()
        guard = ("updated_at", *LANDING) if newest_wins else ()
        count = _merged(wh, FCT_SALES, incoming, "sale_month", months, ["sale_id"], "sale_key", guard, False, known)
        _keep_last_key(wh, FCT_SALES, last)
        refresh_id_ranges(wh, FCT_SALES, months)
    return Merge(count, months)


def delete_sales_from(wh: Warehouse, sales: DataFrame) -> list[str]:
    """Deletes stored ``sales`` (``sale_id`` and ``sale_date`` as stored) from the fact; returns the months rewritten."""
    months = [str(r[0]) for r in sales.select(F.trunc("sale_date", "month")).distinct().collect()]
    if months:
        with wh.transaction():
            kept = wh.read(FCT_SALES, parts=months).join(sales.select("sale_id"), "sale_id", "left_anti")
            wh.replace_parts(FCT_SALES, kept, "sale_month", months)
            refresh_id_ranges(wh, FCT_SALES, months)
    return months


def merge_snapshots_into(wh: Warehouse, rows: DataFrame, newest_wins: bool = False) -> Merge:
    """Adds stock snapshots, reading only the dates that they are of.

    A date, store and product that is stored already is skipped; with ``newest_wins`` a later
    ``updated_at`` replaces it.
    """
    with wh.transaction():
        incoming, last = _staged(wh, FCT_SNAPSHOTS, rows.select(*SNAPSHOT_COLUMNS), "snapshot_key")
        dates = [str(r[0]) for r in incoming.select("snapshot_date").distinct().collect()]
        if not dates:
            return Merge()
        if not newest_wins and wh.exists(FCT_SNAPSHOTS):
            incoming = incoming.join(wh.read(FCT_SNAPSHOTS, schema=incoming.schema, parts=dates).select(*SNAPSHOT_KEY),
                                     SNAPSHOT_KEY, "left_anti").select(*incoming.columns)
            dates = [str(r[0]) for r in incoming.select("snapshot_date").distinct().collect()]
            if not dates:
                return Merge()
        # Without ``newest_wins``, only rows that are not stored are left.
        known = _known_keys(wh, FCT_SNAPSHOTS, incoming, dates, SNAPSHOT_KEY) if newest_wins and wh.exists(FCT_SNAPSHOTS) else None
        count = _merged(wh, FCT_SNAPSHOTS, incoming, "snapshot_date", dates, SNAPSHOT_KEY, "snapshot_key", ("updated_at",), True, known)
        _keep_last_key(wh, FCT_SNAPSHOTS, last)
    return Merge(count, dates)


def store_mark(wh: Warehouse, feed: str, mark: dt.datetime | None, at: dt.datetime) -> None:
    """Stores a feed's high-water mark; the table has one row per feed."""
    marks = {r["source_name"]: tuple(r) for r in wh.read(STATE).collect()} if wh.exists(STATE) else {}
    marks[feed] = (feed, mark, None, at)
    wh.replace(STATE, wh.spark.createDataFrame(sorted(marks.values()), STATE_SCHEMA))


def months_touched(wh: Warehouse, fact_table: str, incoming: DataFrame) -> tuple[list[str], tuple[DataFrame, bool] | None]:
    """The months a merge of ``incoming`` rewrites: its own months and the
    months where its sale ids are stored now.  Also returns these ids, as ``_known_keys`` does.

    Stored months are looked up only in the months whose sale id range (a
    table with one row per month) can hold an incoming id, so a merge reads
    the ``sale_id`` column of those months instead of the whole fact.
    """
    months, known = incoming.select("sale_month"), None
    if wh.exists(fact_table):
        # One row per month: small by construction, so it is broadcast.
        near = incoming.select("sale_id").join(F.broadcast(wh.read(f"{fact_table}_id_ranges")), F.expr("sale_id >= lo AND sale_id <= hi")) \
            .select(F.col("sale_month").cast("string")).distinct().collect()
        if near:
            parts = [r[0] for r in near]
            known = _known_keys(wh, fact_table, incoming, parts, ["sale_id"])
            months = months.union(wh.read(fact_table, parts=parts).join(known[0], "sale_id", "left_semi").select("sale_month"))
    return [str(r[0]) for r in months.distinct().collect()], known


def refresh_id_ranges(wh: Warehouse, fact_table: str, months: list[str]) -> None:
    """Recompute the smallest and largest sale id of the rewritten months."""
    ranges_table = f"{fact_table}_id_ranges"
    fact = wh.read(fact_table, parts=months)
    fresh = fact.groupBy("sale_month").agg(F.min("sale_id").alias("lo"), F.max("sale_id").alias("hi"))
    if wh.exists(ranges_table):
        kept = wh.read(ranges_table).where(~F.col("sale_month").cast("string").isin(months))
        fresh = kept.unionByName(fresh)
    wh.replace(ranges_table, fresh)
