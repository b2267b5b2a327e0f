"""Ready-to-run jobs over a folder of raw landing tables.

Each job takes a Spark session and the folder holding the raw tables
(``pos_sales``, ``product_docs``, ``crm_customers``, ``stock_pages``,
``feed_checkpoints``, ``run_log``) and returns a DataFrame.  They cover the
feed scans, the cleaners and their quality report, the star-schema loads and
the six marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import marts as M
from shelfwise.operators.cleaning import clean_customers, clean_products
from shelfwise.operators.loading import FACT_COLUMNS, PRODUCT_DIM_COLUMNS, STORE_DIM_COLUMNS
from shelfwise.plans import star
from shelfwise.session import pin
from shelfwise.sources.checkpoints import checkpoint_values
from shelfwise.sources.crm import changed_since
from shelfwise.sources.product_docs import scan_product_docs
from shelfwise.sources.sales_files import scan_sales_files
from shelfwise.sources.stock_pages import scan_stock_pages
from shelfwise.sources.tables import (
    CUSTOMERS_FEED,
    INVENTORY_FEED,
    PRODUCTS_FEED,
    SALES_FEED,
    RawFeeds,
)


def feeds(spark: SparkSession, source_dir: str) -> RawFeeds:
    return RawFeeds.from_folder(spark, source_dir)


# --- scans ------------------------------------------------------------------

def scan_sales_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines as text, with CSV null tokens recognised."""
    return scan_sales_files(feeds(spark, source_dir).pos_sales)


def scan_product_docs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One text row per product record of the catalog documents."""
    return scan_product_docs(feeds(spark, source_dir).product_docs).records.drop("file_name", "received_at")


def scan_crm_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM rows changed since the customers checkpoint, filtered at the scan."""
    f = feeds(spark, source_dir)
    return changed_since(f.crm_customers, checkpoint_values(f.feed_checkpoints).get(CUSTOMERS_FEED))


def scan_stock_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One text row per stock item of every API page."""
    return scan_stock_pages(feeds(spark, source_dir).stock_pages)


# --- cleaning ---------------------------------------------------------------

def clean_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.cleaned_sales(feeds(spark, source_dir)).valid


def clean_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_products(star.product_records(feeds(spark, source_dir))).valid


def clean_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    return clean_customers(changed_since(f.crm_customers, None)).valid


def clean_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.cleaned_inventory(feeds(spark, source_dir)).valid


def quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept, superseded and dropped rows per feed, with each feed's totals."""
    f = feeds(spark, source_dir)
    none_dec = F.lit(None).cast("decimal(18,2)")
    none_long = F.lit(None).cast("long")
    valid = F.col("reason").isNull()
    sales = star.cleaned_sales(f)
    products = clean_products(star.product_records(f))
    customers = clean_customers(changed_since(f.crm_customers, None))
    inventory = star.cleaned_inventory(f)
    parts = [
        sales.counts(F.lit(SALES_FEED).alias("feed"),
                     F.sum(F.when(valid, F.col("total_amount"))).cast("decimal(18,2)").alias("total_sales_volume"),
                     F.sum(F.when(valid, F.col("quantity"))).cast("long").alias("total_items_sold"),
                     none_long.alias("active_products_count"), none_long.alias("valid_emails_count"),
                     none_long.alias("total_stock_units")),
        products.counts(F.lit(PRODUCTS_FEED).alias("feed"), none_dec.alias("total_sales_volume"),
                        none_long.alias("total_items_sold"),
                        F.count_if(valid & F.col("is_active")).alias("active_products_count"),
                        none_long.alias("valid_emails_count"), none_long.alias("total_stock_units")),
        customers.counts(F.lit(CUSTOMERS_FEED).alias("feed"), none_dec.alias("total_sales_volume"),
                         none_long.alias("total_items_sold"), none_long.alias("active_products_count"),
                         F.count_if(valid & F.col("email").isNotNull()).alias("valid_emails_count"),
                         none_long.alias("total_stock_units")),
        inventory.counts(F.lit(INVENTORY_FEED).alias("feed"), none_dec.alias("total_sales_volume"),
                         none_long.alias("total_items_sold"), none_long.alias("active_products_count"),
                         none_long.alias("valid_emails_count"),
                         F.sum(F.when(valid, F.col("quantity_on_hand"))).cast("long").alias("total_stock_units")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    zero_if_null = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
                    for c in ("input_count", "valid_count", "duplicate_count", "dropped_count")}
    out = out.withColumns(zero_if_null)
    # An empty feed still reports its totals as zero, not null.
    out = out.withColumns({
        "total_sales_volume": F.when(F.col("feed") == SALES_FEED, F.coalesce("total_sales_volume", F.lit(0)))
        .cast("decimal(18,2)"),
        "total_items_sold": F.when(F.col("feed") == SALES_FEED, F.coalesce("total_items_sold", F.lit(0))).cast("long"),
        "total_stock_units": F.when(F.col("feed") == INVENTORY_FEED, F.coalesce("total_stock_units", F.lit(0)))
        .cast("long"),
    })
    return out.select("feed", "input_count", "valid_count", "duplicate_count", "dropped_count",
                      "total_sales_volume", "total_items_sold", "active_products_count",
                      "valid_emails_count", "total_stock_units")


# --- star schema ------------------------------------------------------------

def upsert_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.product_dim(feeds(spark, source_dir)).select(*PRODUCT_DIM_COLUMNS)


def upsert_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.customer_dim(feeds(spark, source_dir))


def upsert_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.sales_fact(feeds(spark, source_dir)).select(*FACT_COLUMNS)


def discover_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.store_dim(feeds(spark, source_dir)).select(*STORE_DIM_COLUMNS)


def append_snapshots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.snapshot_table(feeds(spark, source_dir))


# --- marts ------------------------------------------------------------------

def mart_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.daily_sales(star.cleaned_sales(feeds(spark, source_dir)).valid)


def mart_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    # The totals feed both the mart and the store list, so they are computed once.
    totals = pin(M.store_totals(star.sales_fact(f)))
    return M.store_sales(None, star.store_dim(f, sales=totals), totals)


def mart_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    products = star.product_dim(f)
    return M.product_sales(star.sales_fact(f, products), products)


def mart_average_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.average_check(star.cleaned_sales(feeds(spark, source_dir)).valid)


def mart_top_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    f = feeds(spark, source_dir)
    products = star.product_dim(f)
    return M.top_products(star.sales_fact(f, products), products, k)


def mart_inventory_balance(spark: SparkSession, source_dir: str,
                           as_of: dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    f = feeds(spark, source_dir)
    products = pin(star.product_dim(f))
    units = pin(M.recent_units(star.cleaned_sales(f).valid, as_of))
    # Only the latest row of each store and product counts, so only these are pinned.
    snapshots = pin(M.latest_snapshots(star.snapshot_table(f)))
    stores = star.store_dim(f, sales=units, inventory=snapshots)
    return M.inventory_balance(snapshots, None, stores, products, as_of, units)


# --- warehouse runs -----------------------------------------------------------

def _fresh_warehouse(spark: SparkSession, label: str):
    from shelfwise.plans.warehouse import Warehouse
    from shelfwise.session import scratch_path
    return Warehouse.create(spark, scratch_path(spark, label))


def _full_run(spark: SparkSession, source_dir: str):
    from shelfwise.plans.pipeline import LoadRun
    run = LoadRun(feeds(spark, source_dir), _fresh_warehouse(spark, "full-load"), "FULL")
    result = run.run()
    return run, result


def full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A FULL run into an empty warehouse; one row per feed with its counts and mark."""
    return _full_run(spark, source_dir)[1]


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """An INCREMENTAL run from the stored feed checkpoints; one row per feed."""
    from shelfwise.plans.pipeline import LoadRun
    f = feeds(spark, source_dir)
    marks = checkpoint_values(f.feed_checkpoints)
    return LoadRun(f, _fresh_warehouse(spark, "incremental-load"), "INCREMENTAL", marks=marks).run()


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each staging table holds after a FULL run."""
    from shelfwise.plans.pipeline import STAGING
    run, _ = _full_run(spark, source_dir)
    rows = [(name.split("/")[-1], run.wh.read(name).count() if run.wh.exists(name) else 0)
            for name in STAGING.values()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def refresh_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written to each of the six marts by a refresh after a FULL run."""
    from shelfwise.plans.pipeline import refresh_marts
    run, _ = _full_run(spark, source_dir)
    counts = refresh_marts(run.wh, as_of=M.DEFAULT_AS_OF)
    return spark.createDataFrame(list(counts.items()), "mart_name string, rows bigint")


def read_mart_job(spark: SparkSession, source_dir: str, mart: str = "dm_daily_sales",
                  limit: int = 100) -> DataFrame:
    """The first rows of a mart after a FULL run, in the mart's order."""
    from shelfwise.plans.pipeline import read_mart
    run, _ = _full_run(spark, source_dir)
    return read_mart(run.wh, mart, limit)


def run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run-log row a FULL run leaves behind."""
    from shelfwise.plans.pipeline import current_runs
    run, _ = _full_run(spark, source_dir)
    return current_runs(run.wh).select(
        "run_type", "status", "rows_extracted", "rows_loaded", "error_message", "feed_counts",
        "mart_rows", "started_at", "finished_at", "duration_seconds")


def checkpoint_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed's high-water mark after an INCREMENTAL run."""
    return incremental_load(spark, source_dir).selectExpr("feed AS source_name",
                                                          "checkpoint_after AS last_extracted_at")


def reset_checkpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clear every stored mark and return the marks the next run will use."""
    from shelfwise.plans.pipeline import STATE
    from shelfwise.sources.checkpoints import STATE_SCHEMA, cleared_checkpoints
    f = feeds(spark, source_dir)
    wh = _fresh_warehouse(spark, "checkpoints")
    wh.replace(STATE, f.feed_checkpoints.select(*STATE_SCHEMA.names))
    cleared = cleared_checkpoints(wh.read(STATE)).select(
        "source_name", "last_extracted_at", F.lit(None).cast("string").alias("last_extracted_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    wh.replace(STATE, cleared)
    return wh.read(STATE).select("source_name", "last_extracted_at")


def replay_daily_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after one incremental run per landing day, in order."""
    from shelfwise.operators.replay import replay_daily_runs as replay
    f = feeds(spark, source_dir)
    return replay(star.sales_lines_of(f), star.product_dim(f))


def quarantine_product_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog documents that are not valid JSON, with their id and file."""
    return scan_product_docs(feeds(spark, source_dir).product_docs).quarantine
