"""The star schema as lazy DataFrames, derived from the raw feeds.

These builders give each core table exactly as a load would leave it: the
product and customer dimensions loaded from the batch at or before the stored
checkpoint and then merged with the batch after it, the sales fact costed from
that product dimension, the store dimension discovered from sales and stock,
and the snapshot table appended one fetch date at a time.  Nothing is written;
a query pulls in only the tables it reads, and Catalyst plans the whole chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parse import iso_timestamp_sql, parse_iso_timestamp
from shelfwise.operators.cleaning import MONEY, clean_customers, clean_inventory, clean_products, clean_sales
from shelfwise.operators.loading import (
    SNAPSHOT_COLUMNS,
    STORE_DIM_COLUMNS,
    cost_sales,
    customer_dimension,
    discover_stores,
    merge_customers,
    merge_products,
    product_dimension,
    snapshot_rows,
    split_at_checkpoint,
)
from shelfwise.sources.checkpoints import checkpoint_values
from shelfwise.sources.crm import changed_since
from shelfwise.sources.product_docs import scan_product_docs
from shelfwise.sources.sales_files import SALES_FIELDS, sales_lines
from shelfwise.sources.stock_pages import scan_stock_pages
from shelfwise.sources.tables import CUSTOMERS_FEED, PRODUCTS_FEED, RawFeeds


@dataclass(frozen=True)
class ProductBatches:
    first: DataFrame
    second: DataFrame


def product_records(feeds: RawFeeds) -> DataFrame:
    return scan_product_docs(feeds.product_docs).records


def product_batches(feeds: RawFeeds, marks: dict | None = None) -> ProductBatches:
    """Catalog records split at the products checkpoint on parsed ``updated_at``."""
    marks = checkpoint_values(feeds.feed_checkpoints) if marks is None else marks
    records = product_records(feeds)
    first, second = split_at_checkpoint(records, parse_iso_timestamp("updated_at"), marks.get(PRODUCTS_FEED))
    return ProductBatches(first, second)


def product_dim(feeds: RawFeeds, marks: dict | None = None, money: str = MONEY) -> DataFrame:
    """The product dimension after loading batch A into an empty table and
    merging batch B over it.

    Both batches are cleaned in one pass, each as its own batch; a product of
    batch B then replaces the same product of batch A.
    """
    marks = checkpoint_values(feeds.feed_checkpoints) if marks is None else marks
    mark = marks.get(PRODUCTS_FEED)
    ts = iso_timestamp_sql("updated_at")
    if mark is None:
        batch = f"CASE WHEN {ts} IS NOT NULL THEN 2 END"
    else:
        m = f"TIMESTAMP_NTZ'{mark.isoformat(sep=' ')}'"
        batch = f"CASE WHEN {ts} <= {m} THEN 1 WHEN {ts} > {m} THEN 2 END"
    records = product_records(feeds).selectExpr("*", f"{batch} AS load_batch").where("load_batch IS NOT NULL")
    valid = clean_products(records, per=("load_batch",), money=money).valid_with("load_batch")
    latest = valid.selectExpr("*", "row_number() OVER (PARTITION BY product_id ORDER BY load_batch DESC) AS _rn") \
        .where("_rn = 1").drop("_rn", "load_batch")
    return product_dimension(latest, money)


def customer_dim(feeds: RawFeeds, marks: dict | None = None) -> DataFrame:
    """The customer dimension after loading the CRM rows at or before the
    customers checkpoint and merging the rows after it (creation times kept)."""
    marks = checkpoint_values(feeds.feed_checkpoints) if marks is None else marks
    rows = changed_since(feeds.crm_customers, None)
    first, second = split_at_checkpoint(rows, "updated_at", marks.get(CUSTOMERS_FEED))
    dim = customer_dimension(clean_customers(first).valid)
    return merge_customers(dim, clean_customers(second).valid)


def sales_lines_of(feeds: RawFeeds) -> DataFrame:
    """The raw sales lines of the feed, with their landing file and time."""
    return sales_lines(feeds.pos_sales, required=("updated_at",))


def cleaned_sales(feeds: RawFeeds):
    """The whole sales feed cleaned as one batch (a ``CleanResult``)."""
    return clean_sales(sales_lines(feeds.pos_sales))


def sales_fact(feeds: RawFeeds, products: DataFrame | None = None, marks: dict | None = None) -> DataFrame:
    """The sales fact: the cleaned sales feed costed from the product dimension."""
    products = product_dim(feeds, marks) if products is None else products
    # The files that lines came from decide only between equal lines, so they are left out of the shuffle.
    return cost_sales(clean_sales(sales_lines(feeds.pos_sales).select(*SALES_FIELDS)).valid, products)


def cleaned_inventory(feeds: RawFeeds):
    """Every stock item cleaned per fetch date (a ``CleanResult``)."""
    return clean_inventory(scan_stock_pages(feeds.stock_pages))


def snapshot_table(feeds: RawFeeds) -> DataFrame:
    """The snapshot fact after appending each fetch date in order.

    Cleaning already leaves one row per fetch date, store and product, and a
    run only appends its own date, so the table is the cleaned rows dated by
    their fetch.
    """
    return snapshot_rows(cleaned_inventory(feeds).valid).select(*SNAPSHOT_COLUMNS)


def store_dim(feeds: RawFeeds, sales: DataFrame | None = None, inventory: DataFrame | None = None) -> DataFrame:
    """Stores seen in the cleaned sales feed or the cleaned stock feed."""
    sales = cleaned_sales(feeds).valid if sales is None else sales
    inventory = cleaned_inventory(feeds).valid if inventory is None else inventory
    spark = feeds.pos_sales.sparkSession
    empty = spark.createDataFrame([], "store_id string, store_name string, city string, region string")
    return discover_stores(empty, sales, inventory).select(*STORE_DIM_COLUMNS)


@dataclass(frozen=True)
class Star:
    """All core tables of one load, lazily."""

    products: DataFrame
    customers: DataFrame
    stores: DataFrame
    sales: DataFrame
    snapshots: DataFrame


def build_star(feeds: RawFeeds, marks: dict | None = None, money: str = MONEY) -> Star:
    """All core tables; empty ``marks`` give them as a full load into an empty warehouse does."""
    marks = checkpoint_values(feeds.feed_checkpoints) if marks is None else marks
    products = product_dim(feeds, marks, money)
    sales = clean_sales(sales_lines(feeds.pos_sales), money=money).valid
    inventory = cleaned_inventory(feeds).valid
    return Star(products=products, customers=customer_dim(feeds, marks),
                stores=store_dim(feeds, sales, inventory), sales=cost_sales(sales, products, money=money),
                snapshots=snapshot_rows(inventory).select(*SNAPSHOT_COLUMNS))


def with_sale_month(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_month", F.trunc("sale_date", "month"))
