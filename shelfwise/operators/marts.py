"""The six analytical marts, as functions of the core tables.

Each mart reduces the fact first (to one row per basket, day, store or
product) and only then joins dimensions or applies windows, so every join and
window runs over aggregated rows.  Ratios are exact and rounded half away from
zero to two places.  Ranks over products and stock rows use the range-split
ranking in ``ranking`` because those groups grow with the data; windows over
days and stores stay plain windows (at most one row per calendar day, and store
ids have five digits).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arith import div_round_sql, pct_sql
from shelfwise.operators.ranking import group_rank
from shelfwise.session import pin

DEFAULT_AS_OF = dt.date(2026, 7, 1)
VELOCITY_DAYS = 30
OVERSTOCK_DAYS = 90
NO_SALES_COVER_DAYS = "999.0"

# Mart table name -> (sort order of its rows as SQL, key columns).
MART_ORDER = {
    "dm_daily_sales": (["sale_date"], ["sale_date"]),
    "dm_store_sales": (["total_revenue DESC"], ["store_id"]),
    "dm_product_sales": (["category", "total_revenue DESC"], ["product_id"]),
    "dm_average_check": (["store_id", "sale_date"], ["store_id", "sale_date"]),
    "dm_top_products": (["category", "rank_in_category"], ["category", "rank_in_category"]),
    "dm_inventory_balance": (["category", "quantity_on_hand"], ["store_id", "product_id"]),
}


def baskets(fact: DataFrame, by: list[str]) -> DataFrame:
    """One row per ``by`` + ``sale_id`` with the basket's amount and units."""
    return fact.groupBy(*by, "sale_id").agg(F.sum("total_amount").alias("basket_amount"),
                                            F.sum("quantity").alias("basket_units"))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Revenue, orders, items, customers and average order per sales day, with
    month-to-date revenue and growth over the previous sales day."""
    days = baskets(fact, ["sale_date"]).groupBy("sale_date").agg(
        F.sum("basket_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("basket_units").alias("total_items_sold"))
    customers = (fact.where("customer_id IS NOT NULL").select("sale_date", "customer_id")
                 .distinct().groupBy("sale_date").agg(F.count(F.lit(1)).alias("unique_customers")))
    # One row per calendar day with sales, so the unpartitioned lag is bounded.
    d = days.join(customers, "sale_date", "left").selectExpr(
        "*",
        "sum(total_revenue) OVER (PARTITION BY trunc(sale_date, 'month') ORDER BY sale_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_monthly_revenue",
        "lag(total_revenue) OVER (ORDER BY sale_date) AS prev_day_revenue")
    growth = div_round_sql("(total_revenue - prev_day_revenue) * 100", "prev_day_revenue", 2, 18)
    return d.selectExpr(
        "sale_date", "CAST(total_revenue AS DECIMAL(14,2)) AS total_revenue",
        "CAST(total_orders AS BIGINT) AS total_orders",
        "CAST(total_items_sold AS BIGINT) AS total_items_sold",
        "CAST(coalesce(unique_customers, 0) AS BIGINT) AS unique_customers",
        f"{div_round_sql('total_revenue', 'total_orders', 2, 18)} AS avg_order_value",
        "CAST(running_monthly_revenue AS DECIMAL(14,2)) AS running_monthly_revenue",
        "CAST(prev_day_revenue AS DECIMAL(14,2)) AS prev_day_revenue",
        f"CASE WHEN prev_day_revenue > 0 THEN {growth} ELSE CAST(0 AS DECIMAL(18,2)) END AS dod_growth_pct",
    ).orderBy("sale_date")


def store_totals(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, profit, orders and items per store (and ``by``)."""
    return fact.groupBy(*by, "store_id", "sale_id").agg(
        F.sum("total_amount").alias("a"), F.sum("profit_amount").alias("p"), F.sum("quantity").alias("q")
    ).groupBy(*by, "store_id").agg(F.sum("a").alias("total_revenue"), F.sum("p").alias("total_profit"),
                              F.count(F.lit(1)).alias("orders_count"), F.sum("q").alias("items_sold"))


def store_sales(fact: DataFrame | None, stores: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Revenue, profit, orders, items and average order per store, with a dense
    revenue rank and each store's share of all revenue.  Callers that have the
    ``store_totals`` of the fact give these instead."""
    per = store_totals(fact) if totals is None else totals
    s = per.join(stores.select("store_id", "store_name", "city"), "store_id", "left")
    # Store ids have five digits, so windows over all stores stay small.
    s = s.selectExpr("*", "sum(total_revenue) OVER () AS _all",
                     "dense_rank() OVER (ORDER BY total_revenue DESC) AS _rank")
    return s.selectExpr(
        "store_id", "coalesce(store_name, concat('Store ', store_id)) AS store_name",
        "coalesce(city, 'Unknown') AS city",
        "CAST(total_revenue AS DECIMAL(14,2)) AS total_revenue",
        "CAST(total_profit AS DECIMAL(14,2)) AS total_profit",
        "CAST(orders_count AS BIGINT) AS orders_count", "CAST(items_sold AS BIGINT) AS items_sold",
        f"{div_round_sql('total_revenue', 'orders_count', 2, 18)} AS avg_order_value",
        "CAST(_rank AS INT) AS revenue_rank",
        f"{pct_sql('total_revenue', '_all')} AS store_revenue_share_pct",
    ).orderBy(F.col("total_revenue").desc(), "store_id")


def product_totals(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units, revenue, cost and profit per product (and ``by``)."""
    return fact.groupBy(*by, "product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("total_amount").alias("total_revenue"),
        F.sum("cost_amount").alias("total_cost"), F.sum("profit_amount").alias("total_profit"))


def product_sales(fact: DataFrame | None, products: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Units, revenue, cost, profit and margin per product, with a dense rank
    and revenue share inside its category.  Callers that have the
    ``product_totals`` of the fact give these instead."""
    p = (product_totals(fact) if totals is None else totals).join(
        products.select("product_id", "product_name", "category", "brand"), "product_id", "left")
    p = p.selectExpr(
        "product_id", "coalesce(product_name, 'Unknown Product') AS product_name",
        "coalesce(category, 'General') AS category", "coalesce(brand, 'Generic') AS brand",
        "CAST(units_sold AS BIGINT) AS units_sold",
        "CAST(total_revenue AS DECIMAL(14,2)) AS total_revenue",
        "CAST(total_cost AS DECIMAL(14,2)) AS total_cost",
        "CAST(total_profit AS DECIMAL(14,2)) AS total_profit")
    # One row per product, read by the totals, the ranking and the output.
    p = pin(p)
    cat = p.groupBy("category").agg(F.sum("total_revenue").alias("_cat_total"))
    p = group_rank(p, ["category"], "total_revenue", "category_rank", dense=True, pinned=True).join(cat, "category")
    margin = div_round_sql("total_profit * 100", "total_revenue", 2, 18)
    return p.selectExpr(
        "product_id", "product_name", "category", "brand", "units_sold", "total_revenue",
        "total_cost", "total_profit",
        f"CASE WHEN total_revenue > 0 THEN {margin} ELSE CAST(0 AS DECIMAL(18,2)) END AS profit_margin_pct",
        "category_rank",
        f"{pct_sql('total_revenue', '_cat_total')} AS category_revenue_share_pct",
    ).orderBy("category", F.col("total_revenue").desc(), "product_id")


def check_days(fact: DataFrame) -> DataFrame:
    """Baskets per store and day: count, sum, smallest and largest amount."""
    return baskets(fact, ["store_id", "sale_date"]).groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("basket_amount").alias("_sum"),
        F.min("basket_amount").alias("min_check_amount"), F.max("basket_amount").alias("max_check_amount"))


def average_check(fact: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """Baskets per store and day: count, mean, smallest and largest amount,
    against the store's mean of its rounded daily means.  Callers that have the
    ``check_days`` of the fact give these instead."""
    days = check_days(fact) if days is None else days
    days = days.selectExpr("*", f"{div_round_sql('_sum', 'orders_count', 2, 10)} AS avg_check_amount")
    store = days.groupBy("store_id").agg(F.sum("avg_check_amount").alias("_s"),
                                         F.count(F.lit(1)).alias("_n"))
    return days.join(store, "store_id").selectExpr(
        "store_id", "sale_date", "CAST(orders_count AS BIGINT) AS orders_count", "avg_check_amount",
        "CAST(min_check_amount AS DECIMAL(10,2)) AS min_check_amount",
        "CAST(max_check_amount AS DECIMAL(10,2)) AS max_check_amount",
        f"{div_round_sql('_s', '_n', 2, 10)} AS store_overall_avg_check",
        f"{div_round_sql('avg_check_amount * _n - _s', '_n', 2, 10)} AS check_deviation_from_avg",
    ).orderBy("store_id", "sale_date")


def top_products(fact: DataFrame | None, products: DataFrame, k: int = 5, totals: DataFrame | None = None) -> DataFrame:
    """The ``k`` products with most revenue in each category (ties by product
    id), with each product's dense revenue rank over all sold products."""
    p = (product_totals(fact) if totals is None else totals).select("product_id", "units_sold", "total_revenue")
    p = p.join(products.select("product_id", "product_name", "category"), "product_id", "left").selectExpr(
        "product_id", "coalesce(product_name, concat('Product ', product_id)) AS product_name",
        "coalesce(category, 'General') AS category", "CAST(units_sold AS BIGINT) AS units_sold",
        "CAST(total_revenue AS DECIMAL(14,2)) AS total_revenue")
    p = group_rank(p, [], "total_revenue", "overall_rank", dense=True)
    # Filtering a row_number lets Spark keep only the top k per category on the
    # map side (a group limit) before the category shuffle.
    top = p.selectExpr("*", "row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, "
                            "product_id) AS rank_in_category").where(f"rank_in_category <= {int(k)}")
    return top.selectExpr("category", "CAST(rank_in_category AS INT) AS rank_in_category", "product_id",
                          "product_name", "units_sold", "total_revenue", "overall_rank") \
        .orderBy("category", "rank_in_category")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot row of every store and product (a pair has at most
    one row per snapshot date, so each window group is small)."""
    order = ["snapshot_date DESC"] + (["snapshot_key DESC"] if "snapshot_key" in snapshots.columns else []) \
        + ["updated_at DESC"]
    return snapshots.selectExpr(
        "*", f"row_number() OVER (PARTITION BY store_id, product_id ORDER BY {', '.join(order)}) AS _rn") \
        .where("_rn = 1").drop("_rn")


def recent_units(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF, by: tuple[str, ...] = ()) -> DataFrame:
    """Per store and product ever sold, the units sold on or after ``as_of − 30`` days (null if none)."""
    recent = F.expr(f"CASE WHEN sale_date >= date_sub(DATE'{as_of.isoformat()}', {VELOCITY_DAYS}) THEN quantity END")
    return fact.groupBy(*by, "store_id", "product_id").agg(F.sum(recent).alias("_units"))


def inventory_balance(snapshots: DataFrame, fact: DataFrame | None, stores: DataFrame, products: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF, velocity: DataFrame | None = None) -> DataFrame:
    """Latest stock per store and product with 30-day sales velocity, days of
    stock left, a stock status and the stock rank inside the category.

    Velocity counts sales on or after ``as_of − 30`` days, with no upper bound.
    Callers that have the ``recent_units`` of the fact give these instead.
    """
    if velocity is None:
        velocity = fact.where(f"sale_date >= date_sub(DATE'{as_of.isoformat()}', {VELOCITY_DAYS})") \
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_units"))
    s = latest_snapshots(snapshots).select("store_id", "product_id", "quantity_on_hand", "reorder_level")
    s = (s.join(velocity, ["store_id", "product_id"], "left")
         .join(stores.select("store_id", "store_name"), "store_id", "left")
         .join(products.select("product_id", "product_name", "category"), "product_id", "left"))
    s = s.selectExpr("*", f"coalesce({div_round_sql('_units', str(VELOCITY_DAYS), 2, 18)}, "
                          "CAST(0 AS DECIMAL(18,2))) AS avg_daily_sales_30d")
    s = s.selectExpr(
        "store_id", "product_id", "coalesce(store_name, concat('Store ', store_id)) AS store_name",
        "coalesce(product_name, concat('Product ', product_id)) AS product_name",
        "coalesce(category, 'General') AS category",
        "CAST(quantity_on_hand AS INT) AS quantity_on_hand", "CAST(reorder_level AS INT) AS reorder_level",
        "avg_daily_sales_30d",
        f"CASE WHEN avg_daily_sales_30d > 0 THEN {div_round_sql('quantity_on_hand', 'avg_daily_sales_30d', 1, 18)} "
        f"ELSE CAST({NO_SALES_COVER_DAYS} AS DECIMAL(18,1)) END AS days_of_stock_remaining",
        "CASE WHEN quantity_on_hand <= 0 THEN 'OUT_OF_STOCK' "
        "WHEN quantity_on_hand <= reorder_level THEN 'CRITICAL_LOW' "
        f"WHEN avg_daily_sales_30d > 0 AND quantity_on_hand > avg_daily_sales_30d * {OVERSTOCK_DAYS} "
        "THEN 'OVERSTOCK' ELSE 'OPTIMAL' END AS stock_status")
    s = group_rank(s, ["category"], "quantity_on_hand", "category_stock_rank", dense=False)
    return s.orderBy("category", "quantity_on_hand", "store_id", "product_id")
