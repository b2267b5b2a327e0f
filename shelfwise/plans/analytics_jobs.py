"""Ready-to-run analyses over a folder of raw landing tables.

Each job takes a Spark session and the folder of raw tables and returns a
DataFrame.  The star schema they read is built lazily from the raw feeds (see
``star``), exactly as a load would leave it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import pin

from shelfwise.functions.parse import iso_timestamp_sql
from shelfwise.operators import analytics as A
from shelfwise.operators import forecast as FC
from shelfwise.operators import marts as M
from shelfwise.operators import quality as Q
from shelfwise.operators import runs as R
from shelfwise.operators import segments as SG
from shelfwise.operators import sketches as SK
from shelfwise.operators.cleaning import WIDE_MONEY, clean_customers, clean_products
from shelfwise.operators.loading import assign_keys, merge_products, product_dimension, split_at_checkpoint
from shelfwise.plans import star
from shelfwise.plans.jobs import feeds
from shelfwise.sources.checkpoints import checkpoint_values
from shelfwise.sources.crm import changed_since
from shelfwise.sources.product_docs import scan_product_docs
from shelfwise.sources.sales_files import sales_lines
from shelfwise.sources.stock_pages import scan_stock_pages
from shelfwise.sources.tables import CUSTOMERS_FEED, INVENTORY_FEED, PRODUCTS_FEED, SALES_FEED


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales without their costs, for analyses that need no catalog."""
    return star.cleaned_sales(feeds(spark, source_dir)).valid


def _fact(spark: SparkSession, source_dir: str):
    f = feeds(spark, source_dir)
    products = star.product_dim(f)
    return f, products, star.sales_fact(f, products)


def payment_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.payment_mix_daily(_sales(spark, source_dir))


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_sales_summary(_sales(spark, source_dir))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    _, products, fact = _fact(spark, source_dir)
    return A.revenue_rollup(fact, products)


def category_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_daily_trend(_sales(spark, source_dir), star.product_dim(feeds(spark, source_dir)))


def top_products_per_store(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return A.top_products_per_store(_sales(spark, source_dir), k)


def discount_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.discount_effect(_fact(spark, source_dir)[2])


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    _, products, fact = _fact(spark, source_dir)
    return A.loss_making_products(fact, products)


def store_missing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.store_missing_days(_sales(spark, source_dir))


def basket_size_histogram(spark: SparkSession, source_dir: str, width: str = "50.00") -> DataFrame:
    return A.basket_size_histogram(_sales(spark, source_dir), width)


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_price_history(clean_products(star.product_records(feeds(spark, source_dir))).tagged)


def customer_rfm(spark: SparkSession, source_dir: str, as_of: dt.date = A.DEFAULT_AS_OF) -> DataFrame:
    return A.customer_rfm(_sales(spark, source_dir), as_of)


def loyalty_tier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.loyalty_tier_sales(_sales(spark, source_dir), star.customer_dim(feeds(spark, source_dir)))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_cohort_retention(_sales(spark, source_dir))


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    return A.duplicate_customer_emails(clean_customers(changed_since(f.crm_customers, None)).valid)


def co_purchased_products(spark: SparkSession, source_dir: str, min_visits: int = 2) -> DataFrame:
    return A.co_purchased_products(_sales(spark, source_dir), min_visits)


def rolling_sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rolling_sales_velocity(_sales(spark, source_dir))


def stock_level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stock_level_changes(star.snapshot_table(feeds(spark, source_dir)))


def stockout_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stockout_history(star.snapshot_table(feeds(spark, source_dir)))


def stock_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stock_sales_reconciliation(star.snapshot_table(feeds(spark, source_dir)), _sales(spark, source_dir))


def orphan_facts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    fact = pin(_sales(spark, source_dir).select("product_id", "customer_id", "store_id", "total_amount"))
    return A.orphan_facts_report(fact, star.product_dim(f), star.customer_dim(f), star.store_dim(f, sales=fact))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    f, products, fact = _fact(spark, source_dir)
    totals = pin(M.store_totals(fact))
    return A.revenue_reconciliation(fact, M.daily_sales(fact), M.store_sales(None, star.store_dim(f, sales=totals), totals),
                                    M.product_sales(fact, products))


# --- quality ----------------------------------------------------------------

def validate_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.validate_contracts(sales_lines(feeds(spark, source_dir).pos_sales, with_order=True))


def reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removed sales lines per file and reason; the removed lines themselves are
    written to a quarantine table first and the summary is read from it."""
    from shelfwise.plans.jobs import _fresh_warehouse
    wh = _fresh_warehouse(spark, "quarantine")
    wh.replace("quarantine/sales_rejects", Q.rejected_sales(star.cleaned_sales(feeds(spark, source_dir)).tagged))
    return Q.reject_report(wh.read("quarantine/sales_rejects"))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_rows_report(sales_lines(feeds(spark, source_dir).pos_sales))


def duplicate_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_sales_report(sales_lines(feeds(spark, source_dir).pos_sales))


def incremental_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    ts = iso_timestamp_sql("updated_at")
    frames = {
        SALES_FEED: (sales_lines(f.pos_sales), ts),
        PRODUCTS_FEED: (scan_product_docs(f.product_docs).records, ts),
        CUSTOMERS_FEED: (f.crm_customers, "CAST(updated_at AS TIMESTAMP_NTZ)"),
        INVENTORY_FEED: (scan_stock_pages(f.stock_pages), ts),
    }
    return Q.incremental_filter(frames, checkpoint_values(f.feed_checkpoints))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star.build_star(feeds(spark, source_dir), marks={}, money=WIDE_MONEY)
    return Q.check_constraints({
        "dim_customers": s.customers, "dim_products": s.products, "dim_stores": s.stores,
        "fct_sales": s.sales, "fct_inventory_snapshots": s.snapshots,
    })


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys after loading batch A into an empty dimension and merging batch B."""
    f = feeds(spark, source_dir)
    b = star.product_batches(f)
    first = product_dimension(clean_products(b.first).valid)
    empty = first.limit(0).withColumn("product_key", F.lit(None).cast("long"))
    dim = pin(assign_keys(empty, first, ["product_id"], "product_key"))
    second = product_dimension(clean_products(b.second).valid)
    keyed = assign_keys(dim, second, ["product_id"], "product_key")
    final = merge_products(dim, keyed.select(*dim.columns))
    return final.select("product_id", "product_key")


# --- sketches, samples, models ----------------------------------------------

def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_distinct_customers(_sales(spark, source_dir))


def approx_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_basket_quantiles(_sales(spark, source_dir))


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_heavy_products(_sales(spark, source_dir))


def sample_sales_audit(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return SK.sample_sales_audit(_fact(spark, source_dir)[2], fraction, seed)


def forecast_store_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.forecast_store_daily_revenue(_sales(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return SG.customer_segments(A.customer_rfm(_sales(spark, source_dir)))


# --- run log ----------------------------------------------------------------

def run_history(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return R.run_history(feeds(spark, source_dir).run_log, n)


def run_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.run_reliability(feeds(spark, source_dir).run_log)


def feed_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.feed_quality_trend(feeds(spark, source_dir).run_log)
