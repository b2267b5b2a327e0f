"""Access to the raw landing tables of the four feeds and the two state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("pos_sales", "product_docs", "crm_customers", "stock_pages",
              "feed_checkpoints", "run_log")

# The names the four feeds go by in checkpoints, metrics and run records.
SALES_FEED = "sales_csv"
PRODUCTS_FEED = "products_json"
CUSTOMERS_FEED = "customers_postgres"
INVENTORY_FEED = "inventory_api"
FEEDS = (SALES_FEED, PRODUCTS_FEED, CUSTOMERS_FEED, INVENTORY_FEED)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table stored as Parquet at ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawFeeds:
    """The raw inputs of one load, as lazy DataFrames read on first use.

    ``pos_sales`` holds till export lines (one row per CSV line with its landing
    file), ``product_docs`` whole catalog JSON files, ``crm_customers`` the CRM
    table, ``stock_pages`` the responses of the paged stock API,
    ``feed_checkpoints`` the stored high-water marks and ``run_log`` past runs.
    Tables can also be given directly as DataFrames.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **tables: DataFrame):
        self._spark = spark
        self._root = root
        self._tables = dict(tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "RawFeeds":
        return cls(spark, root)

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._root is None:
                raise KeyError(f"no {name} table given")
            self._tables[name] = read_table(self._spark, self._root, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "RawFeeds":
        """A copy with some tables swapped for other DataFrames."""
        merged = dict(self._tables)
        merged.update(tables)
        return RawFeeds(self._spark, self._root, **merged)

    def only(self, **tables: DataFrame) -> "RawFeeds":
        """The given tables, with every other feed empty."""
        names = ("pos_sales", "product_docs", "crm_customers", "stock_pages")
        return self.replace(**{name: self.table(name).limit(0) for name in names if name not in tables}, **tables)

    pos_sales = property(lambda self: self.table("pos_sales"))
    product_docs = property(lambda self: self.table("product_docs"))
    crm_customers = property(lambda self: self.table("crm_customers"))
    stock_pages = property(lambda self: self.table("stock_pages"))
    feed_checkpoints = property(lambda self: self.table("feed_checkpoints"))
    run_log = property(lambda self: self.table("run_log"))
