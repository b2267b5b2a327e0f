"""Load runs into a warehouse: extract, clean, stage, merge, snapshot, marts, audit.

A run processes the feeds in the order products, customers, sales, inventory.
Per feed it extracts the rows (all of them, or for an incremental run only
those changed after the feed's stored high-water mark), cleans them, writes the
clean batch to staging, merges it into core and only then stores the feed's new
mark, so a stop at any point leaves marks that never run ahead of the data.
The outcome counts and the new mark come from ``observe`` on the staging write,
so each feed is read and cleaned once.  Finally the stores are registered, the
six marts rebuilt and the run closed in the run log.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.parse import iso_timestamp_sql, ts_literal
from shelfwise.operators import marts as M
from shelfwise.operators.cleaning import (
    SUPERSEDED,
    WIDE_MONEY,
    CleanResult,
    clean_customers,
    clean_inventory,
    clean_products,
    clean_sales,
)
from shelfwise.operators.loading import (
    assign_keys,
    cost_sales,
    customer_dimension,
    merge_customers,
    merge_products,
    new_stores,
    product_dimension,
    snapshot_rows,
    upsert,
)
from shelfwise.plans.facts import FCT_SALES, FCT_SNAPSHOTS, STATE, merge_sales_into, merge_snapshots_into, store_mark
from shelfwise.plans.warehouse import Warehouse
from shelfwise.session import pin, scratch_path
from shelfwise.sources.checkpoints import checkpoint_values
from shelfwise.sources.crm import changed_since
from shelfwise.sources.product_docs import read_product_json_files, scan_product_docs
from shelfwise.sources.sales_files import SALES_FIELDS, read_sales_csv, sales_lines
from shelfwise.sources.stock_api import fetched_pages
from shelfwise.sources.stock_pages import scan_stock_pages
from shelfwise.sources.tables import (
    CUSTOMERS_FEED,
    FEEDS,
    INVENTORY_FEED,
    PRODUCTS_FEED,
    SALES_FEED,
    RawFeeds,
)

STAGING = {SALES_FEED: "staging/stg_sales", PRODUCTS_FEED: "staging/stg_products",
           CUSTOMERS_FEED: "staging/stg_customers", INVENTORY_FEED: "staging/stg_inventory"}
DIM_PRODUCTS = "core/dim_products"
DIM_CUSTOMERS = "core/dim_customers"
DIM_STORES = "core/dim_stores"
INVENTORY_BATCH = "staging/inventory_batch"
RUNS = "state/pipeline_runs"
MART_TABLES = ("dm_daily_sales", "dm_store_sales", "dm_product_sales", "dm_average_check",
               "dm_top_products", "dm_inventory_balance")

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.DecimalType(8, 2)),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("feed_counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("mart_rows", T.MapType(T.StringType(), T.LongType())),
    T.StructField("source_metrics", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

FEED_RESULT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("rows_valid", T.LongType()),
    T.StructField("rows_duplicate", T.LongType()),
    T.StructField("rows_dropped", T.LongType()),
    T.StructField("rows_staged", T.LongType()),
    T.StructField("checkpoint_after", T.TimestampNTZType()),
])


@dataclass
class FeedOutcome:
    feed: str
    rows_extracted: int
    rows_valid: int
    rows_duplicate: int
    rows_dropped: int
    rows_staged: int
    checkpoint_after: dt.datetime | None
    rows_merged: int = 0
    totals: dict = field(default_factory=dict)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# --- extraction -------------------------------------------------------------

def _after(df: DataFrame, ts_sql: str, mark: dt.datetime | None) -> DataFrame:
    """Rows whose parsed time is strictly after ``mark``; all rows when there is none."""
    if mark is None:
        return df
    return df.where(f"{ts_sql} > TIMESTAMP_NTZ'{mark.isoformat(sep=' ')}'")


def extract_feeds(feeds: RawFeeds, marks: dict[str, dt.datetime | None]) -> dict[str, DataFrame]:
    """The raw rows each feed extracts given ``marks`` (None: the whole feed).

    Sales lines, product records and stock items are compared on their parsed
    ``updated_at``; an unparseable time is never later than a mark.  The CRM
    filter is a literal on a timestamp column, so it is pushed into the scan.
    A load stores no landing file or time of a sale, so lines come without them.
    """
    return {
        PRODUCTS_FEED: _after(scan_product_docs(feeds.product_docs).records,
                              iso_timestamp_sql("updated_at"), marks.get(PRODUCTS_FEED)),
        CUSTOMERS_FEED: changed_since(feeds.crm_customers, marks.get(CUSTOMERS_FEED)),
        SALES_FEED: _after(sales_lines(feeds.pos_sales, required=("updated_at",)).select(*SALES_FIELDS),
                           iso_timestamp_sql("updated_at"), marks.get(SALES_FEED)),
        INVENTORY_FEED: _after(scan_stock_pages(feeds.stock_pages),
                               iso_timestamp_sql("updated_at"), marks.get(INVENTORY_FEED)),
    }


CLEANERS = {PRODUCTS_FEED: clean_products, CUSTOMERS_FEED: clean_customers,
            SALES_FEED: clean_sales, INVENTORY_FEED: clean_inventory}


# What each feed reports about its valid rows.
TOTALS = {
    SALES_FEED: {"total_sales_volume": ("sum", "total_amount"), "total_items_sold": ("sum", "quantity")},
    PRODUCTS_FEED: {"active_products_count": ("count_if", "is_active")},
    CUSTOMERS_FEED: {"valid_emails_count": ("count", "email")},
    INVENTORY_FEED: {"total_stock_units": ("sum", "quantity_on_hand")},
}


def _observed(result: CleanResult, feed: str) -> tuple[DataFrame, Observation]:
    """The valid rows, observed for the outcome counts, the feed's totals and the newest valid time."""
    obs = Observation(f"{feed}_{time.time_ns()}")
    r = F.col("reason")
    totals = [F.expr(f"{how}(if(reason IS NULL, {column}, NULL))").alias(name) for name, (how, column) in TOTALS[feed].items()]
    observed = result.tagged.observe(
        obs,
        F.count(F.lit(1)).alias("input"),
        F.count_if(r.isNull()).alias("valid"),
        F.count_if(r == SUPERSEDED).alias("duplicate"),
        F.max(F.when(r.isNull(), F.col("updated_at"))).alias("mark"), *totals)
    return observed.where("reason IS NULL").select(*result.columns), obs


# --- the run ----------------------------------------------------------------

class ConstraintViolation(RuntimeError):
    """A core table would break a declared constraint; nothing was written."""


class LoadRun:
    """One FULL or INCREMENTAL run of the four feeds into ``warehouse``.

    With ``enforce_constraints`` the run first builds the core rows it would
    write and checks them against the declared constraints; any violation
    aborts the run before staging or core is touched.
    """

    def __init__(self, feeds: RawFeeds, warehouse: Warehouse, run_type: str = "FULL",
                 run_ts: dt.datetime | None = None, as_of: dt.date = M.DEFAULT_AS_OF,
                 marks: dict[str, dt.datetime | None] | None = None, enforce_constraints: bool = False):
        self.feeds = feeds
        self.enforce_constraints = enforce_constraints
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.run_type = "INCREMENTAL" if str(run_type).upper() == "INCREMENTAL" else "FULL"
        self.run_ts = run_ts or utc_now()
        self.as_of = as_of
        self._given_marks = marks
        self.outcomes: list[FeedOutcome] = []
        self.mart_rows: dict[str, int] = {}

    # marks ------------------------------------------------------------------

    def stored_marks(self) -> dict[str, dt.datetime | None]:
        if self._given_marks is not None:
            return dict(self._given_marks)
        if self.wh.exists(STATE):
            return checkpoint_values(self.wh.read(STATE))
        return {}

    # feeds ------------------------------------------------------------------

    def _stage(self, feed: str, extracted: DataFrame) -> tuple[FeedOutcome, DataFrame | None]:
        """Clean and stage one feed; returns its outcome and the staged rows (None if empty).

        The batch is written before its counts are known; an empty batch's
        folder is never committed, so staging keeps its previous content.
        """
        valid, obs = _observed(CLEANERS[feed](extracted), feed)
        if feed == CUSTOMERS_FEED:
            valid = valid.drop("full_name")
        target = INVENTORY_BATCH if feed == INVENTORY_FEED else STAGING[feed]
        rows = valid.withColumn("loaded_at", ts_literal(self.run_ts))
        written = self.wh.write_only(target, rows)
        m = obs.get
        valid_n = int(m.get("valid", 0) or 0)
        dup_n = int(m.get("duplicate", 0) or 0)
        input_n = int(m.get("input", 0) or 0)
        outcome = FeedOutcome(feed, input_n, valid_n, dup_n, input_n - valid_n - dup_n, valid_n, m.get("mark"),
                              totals={name: m.get(name) or 0 for name in TOTALS[feed]})
        if valid_n == 0:
            return outcome, None
        self.wh.commit_replace(target, written)
        return outcome, self.wh.read(target).drop("loaded_at")

    def _finish_feed(self, outcome: FeedOutcome, marks: dict) -> None:
        if outcome.rows_valid > 0:
            store_mark(self.wh, outcome.feed, outcome.checkpoint_after, self.run_ts)
        else:
            outcome.checkpoint_after = marks.get(outcome.feed)
        self.outcomes.append(outcome)

    def _merge_dimension(self, table: str, incoming: DataFrame, natural: str, key: str, keep: tuple[str, ...] = ()) -> int:
        """Merge ``incoming`` into a dimension; returns the rows inserted or overwritten."""
        fresh = incoming.limit(0).withColumn(key, F.lit(None).cast("long"))
        dim = self.wh.read(table) if self.wh.exists(table) else fresh
        keyed = assign_keys(dim, incoming, [natural], key).select(*dim.columns)
        merged = upsert(dim.withColumn("_new", F.lit(False)), keyed.withColumn("_new", F.lit(True)), [natural], keep=(key, *keep))
        counted = Observation(f"merge_{time.time_ns()}")
        self.wh.replace(table, merged.observe(counted, F.count_if("_new").alias("rows")).drop("_new"))
        return int(counted.get.get("rows") or 0)

    def _load_products(self, batch: DataFrame) -> int:
        return self._merge_dimension(DIM_PRODUCTS, product_dimension(batch), "product_id", "product_key")

    def _load_customers(self, batch: DataFrame) -> int:
        incoming = customer_dimension(batch.withColumn("full_name", F.concat("first_name", F.lit(" "), "last_name")))
        return self._merge_dimension(DIM_CUSTOMERS, incoming, "customer_id", "customer_key", keep=("created_at",))

    def _load_sales(self, batch: DataFrame) -> int:
        products = self.wh.read(DIM_PRODUCTS) if self.wh.exists(DIM_PRODUCTS) else \
            self.spark.createDataFrame([], "product_id string, cost_price decimal(12,2)")
        return merge_sales_into(self.wh, cost_sales(batch, products)).rows

    def _load_inventory(self, batch: DataFrame) -> int:
        last = batch.agg(F.max("fetch_date")).first()[0]
        self.wh.replace(STAGING[INVENTORY_FEED], batch.where(F.col("fetch_date") == F.lit(last))
                        .withColumn("loaded_at", ts_literal(self.run_ts)))
        return merge_snapshots_into(self.wh, snapshot_rows(batch)).rows

    def _register_stores(self, sales: DataFrame | None, inventory: DataFrame | None) -> None:
        sources = [s.select("store_id") for s in (sales, inventory) if s is not None]
        if not sources:
            return
        ids = sources[0] if len(sources) == 1 else sources[0].unionByName(sources[1])
        existing = self.wh.read(DIM_STORES) if self.wh.exists(DIM_STORES) else \
            self.spark.createDataFrame([], "store_id string, store_name string, city string, region string, "
                                           "store_key long")
        fresh = new_stores(existing, ids)
        keyed = assign_keys(existing, fresh, ["store_id"], "store_key")
        self.wh.replace(DIM_STORES, existing.unionByName(keyed.select(*existing.columns)))

    # marts --------------------------------------------------------------------

    def refresh_marts(self) -> dict[str, int]:
        self.mart_rows = refresh_marts(self.wh, self.run_ts, self.as_of)
        return self.mart_rows

    # audit ------------------------------------------------------------------

    def _run_id(self) -> int:
        if not self.wh.exists(RUNS):
            return 1
        return int(self.wh.read(RUNS).agg(F.max("run_id")).first()[0] or 0) + 1

    def _record(self, run_id: int, status: str, finished: dt.datetime | None = None,
                error: str | None = None) -> None:
        duration = None
        if finished is not None:
            duration = round((finished - self.run_ts).total_seconds(), 2)
        success = status == "SUCCESS"
        feed_counts = {o.feed: o.rows_valid for o in self.outcomes} if success else None
        metrics = json.dumps({"sources": {o.feed: {"input": o.rows_extracted, "valid": o.rows_valid,
                                                   "duplicates": o.rows_duplicate, "dropped": o.rows_dropped,
                                                   "staged": o.rows_staged, "merged": o.rows_merged, **o.totals}
                                          for o in self.outcomes},
                              "totals": {"extracted": sum(o.rows_extracted for o in self.outcomes),
                                         "staged": sum(o.rows_staged for o in self.outcomes),
                                         "merged": sum(o.rows_merged for o in self.outcomes)},
                              "marts": self.mart_rows}, default=str) if success else None
        row = (run_id, self.run_type, status, self.run_ts, finished,
               None if duration is None else Decimal(str(duration)).quantize(Decimal("0.01")),
               sum(o.rows_extracted for o in self.outcomes) if success else None,
               sum(o.rows_staged for o in self.outcomes) if success else None,
               error, feed_counts, dict(self.mart_rows) if success else None, metrics, utc_now())
        self.wh.append(RUNS, self.spark.createDataFrame([row], RUN_SCHEMA))

    def run(self) -> DataFrame:
        """Run the load; returns one row per feed with its counts and new mark."""
        run_id = self._run_id()
        self._record(run_id, "RUNNING")
        try:
            marks = self.stored_marks()
            use = marks if self.run_type == "INCREMENTAL" else {}
            extracted = extract_feeds(self.feeds, use)
            if self.enforce_constraints:
                self._check_before_writing(extracted)
            staged_sales = staged_inventory = None
            for feed in (PRODUCTS_FEED, CUSTOMERS_FEED, SALES_FEED, INVENTORY_FEED):
                # Staging, the core merge and the feed's new mark commit together,
                # so a stop at any point never leaves a mark ahead of its data.
                with self.wh.transaction():
                    outcome, batch = self._stage(feed, extracted[feed])
                    if batch is not None:
                        if feed == PRODUCTS_FEED:
                            outcome.rows_merged = self._load_products(batch)
                        elif feed == CUSTOMERS_FEED:
                            outcome.rows_merged = self._load_customers(batch)
                        elif feed == SALES_FEED:
                            outcome.rows_merged = self._load_sales(batch)
                            staged_sales = batch
                        else:
                            outcome.rows_merged = self._load_inventory(batch)
                            staged_inventory = batch
                    self._finish_feed(outcome, marks)
            with self.wh.transaction():
                self._register_stores(staged_sales, staged_inventory)
                self.refresh_marts()
            self._record(run_id, "SUCCESS", utc_now())
        except Exception as err:
            self._record(run_id, "FAILED", utc_now(), f"{type(err).__name__}: {err}")
            raise
        return self.result()

    def _check_before_writing(self, extracted: dict[str, DataFrame]) -> None:
        from shelfwise.operators.quality import check_constraints
        products = product_dimension(clean_products(extracted[PRODUCTS_FEED], money=WIDE_MONEY).valid, WIDE_MONEY)
        stored = self.wh.read(DIM_PRODUCTS).drop("product_key") if self.wh.exists(DIM_PRODUCTS) else products.limit(0)
        sales = cost_sales(clean_sales(extracted[SALES_FEED], money=WIDE_MONEY).valid, merge_products(stored, products),
                           money=WIDE_MONEY)
        customers = customer_dimension(clean_customers(extracted[CUSTOMERS_FEED]).valid)
        snapshots = snapshot_rows(clean_inventory(extracted[INVENTORY_FEED]).valid)
        stores = new_stores(self.spark.createDataFrame([], "store_id string"),
                            sales.select("store_id").unionByName(snapshots.select("store_id")))
        found = pin(check_constraints({"dim_products": products, "fct_sales": sales, "dim_customers": customers,
                                       "dim_stores": stores, "fct_inventory_snapshots": snapshots}))
        kinds = found.groupBy("table_name", "column_name", "rule") \
            .agg(F.count(F.lit(1)).alias("n"), F.min("row_key").alias("first")).orderBy("table_name", "column_name", "rule")
        # One line for each table, column and rule, so the message has a bounded length.
        listed = "; ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['n']} rows, first {r['first']}"
                           for r in kinds.collect())
        if listed:
            raise ConstraintViolation(f"load stopped before writing: {listed}")

    def metrics(self) -> DataFrame:
        """Every feed's counts, rows merged into core, and totals of its valid rows (null: not its own)."""
        kinds = {"total_sales_volume": "decimal(18,2)"}
        names = [name for totals in TOTALS.values() for name in totals]
        rows = [(o.feed, o.rows_extracted, o.rows_extracted, o.rows_valid, o.rows_duplicate, o.rows_dropped, o.rows_staged,
                 o.rows_merged, *[None if name not in o.totals else str(o.totals[name]) for name in names]) for o in self.outcomes]
        counts = "feed string, extracted long, input long, valid long, duplicates long, dropped long, staged long, merged long"
        texts = self.spark.createDataFrame(rows, counts + "".join(f", {name} string" for name in names))
        return texts.withColumns({name: F.col(name).cast(kinds.get(name, "long")) for name in names})

    def result(self) -> DataFrame:
        rows = [(o.feed, o.rows_extracted, o.rows_valid, o.rows_duplicate, o.rows_dropped, o.rows_staged,
                 o.checkpoint_after) for o in self.outcomes]
        return self.spark.createDataFrame(rows, FEED_RESULT_SCHEMA)


def load_delivered(warehouse: Warehouse, sales_csv: str, catalog_json: str, customers: DataFrame, fetch_page,
                   run_type: str = "FULL", stock_url: str = "") -> LoadRun:
    """Runs a load from the sources as they are delivered; returns the finished run.

    ``sales_csv`` and ``catalog_json`` are folders or globs of files, and an absent one is an empty batch.
    ``fetch_page`` answers requests for pages of stock, like ``stock_api.fetch_page`` does over HTTP.
    """
    spark = warehouse.spark
    feeds = RawFeeds(spark, pos_sales=read_sales_csv(spark, sales_csv), product_docs=read_product_json_files(spark, catalog_json),
                     crm_customers=customers,
                     stock_pages=fetched_pages(spark, stock_url, scratch_path(spark, "stock-pages"), fetch=fetch_page))
    run = LoadRun(feeds, warehouse, run_type)
    run.run()
    return run


# --- marts over a warehouse -------------------------------------------------

def core_tables(wh: Warehouse) -> dict[str, DataFrame]:
    spark = wh.spark
    empty_products = spark.createDataFrame([], "product_id string, product_name string, category string, "
                                               "brand string, cost_price decimal(12,2)")
    empty_stores = spark.createDataFrame([], "store_id string, store_name string, city string, region string")
    return {
        "fact": wh.read(FCT_SALES) if wh.exists(FCT_SALES) else None,
        "products": wh.read(DIM_PRODUCTS) if wh.exists(DIM_PRODUCTS) else empty_products,
        "stores": wh.read(DIM_STORES) if wh.exists(DIM_STORES) else empty_stores,
        "snapshots": wh.read(FCT_SNAPSHOTS) if wh.exists(FCT_SNAPSHOTS) else None,
    }


def build_mart(name: str, tables: dict[str, DataFrame], as_of: dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    """One mart from the core tables; an unknown mart name is an error."""
    fact, products, stores = tables["fact"], tables["products"], tables["stores"]
    builders = {
        "dm_daily_sales": lambda: M.daily_sales(fact),
        "dm_store_sales": lambda: M.store_sales(fact, stores),
        "dm_product_sales": lambda: M.product_sales(fact, products),
        "dm_average_check": lambda: M.average_check(fact),
        "dm_top_products": lambda: M.top_products(fact, products),
        "dm_inventory_balance": lambda: M.inventory_balance(tables["snapshots"], fact, stores, products, as_of),
    }
    if name not in builders:
        raise KeyError(f"unknown mart {name}")
    return builders[name]()


def refresh_marts(wh: Warehouse, run_ts: dt.datetime | None = None, as_of: dt.date = M.DEFAULT_AS_OF,
                  names: tuple[str, ...] = MART_TABLES) -> dict[str, int]:
    """Rebuild marts from the current core tables, each fully replaced and
    stamped with one ``refreshed_at``; returns the rows written to each."""
    run_ts = run_ts or utc_now()
    tables = core_tables(wh)
    if tables["fact"] is None:
        return {}
    counts: dict[str, int] = {}
    for name in names:
        if name == "dm_inventory_balance" and tables["snapshots"] is None:
            continue
        mart = build_mart(name, tables, as_of).withColumn("refreshed_at", ts_literal(run_ts))
        obs = Observation(f"{name}_{time.time_ns()}")
        wh.replace(f"marts/{name}", mart.observe(obs, F.count(F.lit(1)).alias("rows")))
        counts[name] = int(obs.get.get("rows", 0))
    return counts


def read_mart(wh: Warehouse, name: str = "dm_daily_sales", limit: int = 100) -> DataFrame:
    """The first ``limit`` rows of a mart in its own order, ties by its key."""
    if not 1 <= int(limit) <= 500:
        raise ValueError("limit must be between 1 and 500")
    if name not in M.MART_ORDER:
        raise KeyError(f"unknown mart {name}")
    order, keys = M.MART_ORDER[name]
    df = wh.read(f"marts/{name}").drop("refreshed_at")
    return df.orderBy(*[F.expr(o) for o in order + keys]).limit(int(limit))


def current_runs(wh: Warehouse) -> DataFrame:
    """Each run's latest status row."""
    runs = wh.read(RUNS)
    w = "row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, status DESC) AS _rn"
    return runs.selectExpr("*", w).where("_rn = 1").drop("_rn")
