"""Planning stock transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A store keeps so many days of sales before it gives anything away.
COVER_DAYS = 90


def transfer_plan(balance: DataFrame) -> DataFrame:
    """Which store sends how many ``units`` of a product to which store that runs short of it.

    ``balance`` has one row per store and product with ``quantity_on_hand``, ``reorder_level`` and
    ``avg_daily_sales_30d``.  A store at or below its reorder level needs the units that bring it one above.  Others spare
    what exceeds that level and ``COVER_DAYS`` days of sales.  The emptiest stores are served first and the largest
    surpluses used first; rows with a null level or quantity take no part.

    Needs and surpluses of a product are laid end to end on two scales.  Between two neighbouring marks of
    either scale, one store sends to one other, so a sort finds all transfers and stores are never paired.
    """
    least = "CAST(reorder_level AS BIGINT) + 1"
    needed = f"{least} - quantity_on_hand"
    spare = f"quantity_on_hand - greatest({least}, CAST(ceil({COVER_DAYS} * coalesce(avg_daily_sales_30d, 0)) AS BIGINT))"
    sides = balance.where("quantity_on_hand IS NOT NULL AND reorder_level IS NOT NULL").selectExpr(
        "product_id", "store_id", "quantity_on_hand", "quantity_on_hand <= reorder_level AS short",
        f"CASE WHEN quantity_on_hand <= reorder_level THEN {needed} ELSE {spare} END AS amount")
    marks = sides.where("amount > 0").selectExpr(
        "product_id", "CASE WHEN short THEN store_id END AS to_store", "CASE WHEN NOT short THEN store_id END AS from_store",
        "sum(amount) OVER (PARTITION BY product_id, short ORDER BY if(short, quantity_on_hand, -amount), store_id ROWS UNBOUNDED PRECEDING) AS upto") \
        .groupBy("product_id", "upto").agg(F.max("to_store").alias("to_store"), F.max("from_store").alias("from_store"))
    # The store of a stretch is the one whose share ends at the next mark of its scale; read backwards, the last one seen.
    backwards = "OVER (PARTITION BY product_id ORDER BY upto DESC ROWS UNBOUNDED PRECEDING)"
    return marks.selectExpr(
        "product_id", f"last(from_store, true) {backwards} AS from_store", f"last(to_store, true) {backwards} AS to_store",
        "upto - lead(upto, 1, 0L) OVER (PARTITION BY product_id ORDER BY upto DESC) AS units") \
        .where("from_store IS NOT NULL AND to_store IS NOT NULL")
