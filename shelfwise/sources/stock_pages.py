"""Responses of the paged stock API, flattened to one text row per stock item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOCK_FIELDS = ("store_id", "product_id", "quantity_on_hand", "reorder_level",
                "last_restock_date", "updated_at")


def scan_stock_pages(pages: DataFrame) -> DataFrame:
    """Every item of every page, with the page's id, fetch time and the item's
    0-based position; pages delivered twice are both kept, values unchanged."""
    return (pages.select("page_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                         F.posexplode("items").alias("position", "_item"))
            .select("page_id", "fetched_at", F.col("position").cast("int"),
                    *[F.col(f"_item.{c}").cast("string").alias(c) for c in STOCK_FIELDS]))
