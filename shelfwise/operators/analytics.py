"""Sales, customer and stock analyses over the core tables.

Every function reduces the fact to one row per group it reports on before
joining a dimension or running a window, and windows are partitioned by keys
whose groups stay small (a store and product's days, a product's versions, a
customer's months).  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arith import div_round_sql, pct_sql
from shelfwise.operators.marts import baskets

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _with_category(fact: DataFrame, products: DataFrame, group: list[str], aggs: list) -> DataFrame:
    """Aggregate the fact per ``group`` + product, then attach the product's
    category ("General" when unknown) and aggregate per ``group`` + category."""
    per = fact.groupBy(*group, "product_id").agg(*aggs)
    return per.join(products.select("product_id", "category"), "product_id", "left") \
        .withColumn("category", F.coalesce("category", F.lit("General")))


def payment_mix_daily(fact: DataFrame) -> DataFrame:
    """Orders, revenue and revenue share per payment method and sales day."""
    per = baskets(fact.withColumn("_m", F.col("payment_method")), ["sale_date", "_m"]) \
        .groupBy("sale_date", "_m").agg(F.count(F.lit(1)).alias("orders"),
                                        F.sum("basket_amount").alias("revenue"))
    day = per.groupBy("sale_date").agg(F.sum("revenue").alias("_day"))
    return per.join(day, "sale_date").selectExpr(
        "sale_date", "_m AS payment_method", "CAST(orders AS BIGINT) AS orders",
        "CAST(revenue AS DECIMAL(18,2)) AS revenue", f"{pct_sql('revenue', '_day')} AS share_pct")


def monthly_sales_summary(fact: DataFrame) -> DataFrame:
    """Monthly revenue, orders, items, customers, average order and growth over
    the previous month with sales (a window over months, so one row per month)."""
    m = fact.withColumn("sale_month", F.trunc("sale_date", "month"))
    per = baskets(m, ["sale_month"]).groupBy("sale_month").agg(
        F.sum("basket_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.sum("basket_units").alias("items"))
    cust = m.where("customer_id IS NOT NULL").select("sale_month", "customer_id").distinct() \
        .groupBy("sale_month").agg(F.count(F.lit(1)).alias("customers"))
    d = per.join(cust, "sale_month", "left").selectExpr("*", "lag(revenue) OVER (ORDER BY sale_month) AS _prev")
    growth = div_round_sql("(revenue - _prev) * 100", "_prev", 2, 18)
    return d.selectExpr(
        "sale_month", "CAST(revenue AS DECIMAL(18,2)) AS revenue", "CAST(orders AS BIGINT) AS orders",
        "CAST(items AS BIGINT) AS items", "CAST(coalesce(customers, 0) AS BIGINT) AS customers",
        f"{div_round_sql('revenue', 'orders', 2, 18)} AS avg_order_value",
        f"CASE WHEN _prev > 0 THEN {growth} ELSE CAST(0 AS DECIMAL(18,2)) END AS mom_growth_pct")


def revenue_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and units by month, store and category with subtotals
    per month and store, per month, and a grand total.

    The fact is first reduced to one row per month, store and category; the
    rollup then expands only those rows.
    """
    m = fact.withColumn("sale_month", F.trunc("sale_date", "month"))
    per = _with_category(m, products, ["sale_month", "store_id"],
                         [F.sum("total_amount").alias("r"), F.sum("profit_amount").alias("p"),
                          F.sum("quantity").alias("u")])
    base = per.groupBy("sale_month", "store_id", "category").agg(
        F.sum("r").alias("r"), F.sum("p").alias("p"), F.sum("u").alias("u"))
    rolled = base.rollup("sale_month", "store_id", "category").agg(
        F.sum("r").alias("revenue"), F.sum("p").alias("profit"), F.sum("u").alias("units"),
        F.grouping_id().alias("_gid"))
    return rolled.selectExpr(
        "CAST(3 - bit_count(_gid) AS INT) AS level", "sale_month", "store_id", "category",
        "CAST(revenue AS DECIMAL(18,2)) AS revenue", "CAST(profit AS DECIMAL(18,2)) AS profit",
        "CAST(units AS BIGINT) AS units")


def category_daily_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Daily revenue per category and its trailing seven-calendar-day average
    (days without sales count as zero)."""
    per = _with_category(fact, products, ["sale_date"], [F.sum("total_amount").alias("r")])
    day = per.groupBy("category", "sale_date").agg(F.sum("r").alias("revenue"))
    w = ("OVER (PARTITION BY category ORDER BY unix_date(sale_date) "
         "RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)")
    d = day.selectExpr("*", f"sum(revenue) {w} AS _sum7", f"count(1) {w} AS _days7")
    return d.selectExpr("category", "sale_date", "CAST(revenue AS DECIMAL(18,2)) AS revenue",
                        f"{div_round_sql('_sum7', '7', 2, 18)} AS avg_7d",
                        "CAST(_days7 AS INT) AS days_with_sales_7d")


def top_products_per_store(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with most units in each store (then revenue, then id).

    The row-number filter becomes a per-store group limit that Spark applies
    before the shuffle, so a large store ships only its top rows.
    """
    per = fact.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"),
                                                     F.sum("total_amount").alias("revenue"))
    ranked = per.selectExpr("*", "row_number() OVER (PARTITION BY store_id ORDER BY units DESC, "
                                 "revenue DESC, product_id) AS rank").where(f"rank <= {int(k)}")
    return ranked.selectExpr("store_id", "CAST(rank AS INT) AS rank", "product_id",
                             "CAST(units AS BIGINT) AS units", "CAST(revenue AS DECIMAL(18,2)) AS revenue")


def discount_effect(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue, profit and margin for each applied discount level."""
    per = fact.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"), F.sum("profit_amount").alias("profit"))
    margin = div_round_sql("profit * 100", "revenue", 2, 18)
    return per.selectExpr(
        "discount", "CAST(lines AS BIGINT) AS lines", "CAST(units AS BIGINT) AS units",
        "CAST(revenue AS DECIMAL(18,2)) AS revenue", "CAST(profit AS DECIMAL(18,2)) AS profit",
        f"CASE WHEN revenue > 0 THEN {margin} END AS margin_pct")


def loss_making_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products with at least one line sold at a loss, how often and how much."""
    per = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("profit_amount") < 0).alias("loss_lines"),
        F.sum(F.when(F.col("profit_amount") < 0, F.col("profit_amount"))).alias("loss_amount"))
    per = per.where("loss_lines > 0")
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    return per.join(known, "product_id", "left").selectExpr(
        "product_id", "CAST(lines AS BIGINT) AS lines", "CAST(loss_lines AS BIGINT) AS loss_lines",
        "CAST(loss_amount AS DECIMAL(18,2)) AS loss_amount",
        f"{pct_sql('loss_lines', 'lines')} AS loss_line_pct",
        "_known IS NULL AS unknown_product")


def store_missing_days(fact: DataFrame) -> DataFrame:
    """Calendar days without a sale between each store's first and last sales day.

    Consecutive sales days with a gap give the missing run directly: every day
    of the run shares its length.  The window runs over a store's sales days.
    """
    days = fact.select("store_id", "sale_date").distinct()
    gaps = days.selectExpr("store_id", "sale_date",
                           "lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS _next") \
        .where("datediff(_next, sale_date) > 1")
    return gaps.selectExpr(
        "store_id", "explode(sequence(date_add(sale_date, 1), date_sub(_next, 1))) AS missing_date",
        "CAST(datediff(_next, sale_date) - 1 AS INT) AS gap_length")


def basket_size_histogram(fact: DataFrame, width: str = "50.00") -> DataFrame:
    """Baskets per store in fixed-width amount buckets (count and amount)."""
    b = baskets(fact, ["store_id", "sale_date"])
    w = f"CAST({width} AS DECIMAL(14,2))"
    b = b.selectExpr("store_id", "basket_amount",
                     f"CAST(basket_amount - pmod(basket_amount, {w}) AS DECIMAL(14,2)) AS bucket_start")
    return b.groupBy("store_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("basket_amount").cast("decimal(18,2)").alias("amount"))


def product_price_history(tagged_products: DataFrame) -> DataFrame:
    """Periods during which a product's cost and retail price stayed the same.

    ``tagged_products`` is the tagged frame of ``clean_products``: every record
    that passes the required-field, time and price rules is a version, whether
    or not it is the latest.  Exact repeats count once, and among versions with
    the same ``updated_at`` only the last delivered one counts.
    """
    v = tagged_products.where(
        "(reason IS NULL OR reason = 'superseded') AND _price_ok AND updated_at IS NOT NULL")
    v = v.selectExpr("product_id", "updated_at", "cost_price", "retail_price", "received_at", "doc_id",
                     "position")
    v = v.selectExpr("*", "row_number() OVER (PARTITION BY product_id, updated_at "
                          "ORDER BY received_at DESC NULLS LAST, doc_id DESC NULLS LAST, "
                          "position DESC NULLS LAST) AS _rn").where("_rn = 1")
    v = v.selectExpr("*", "lag(cost_price) OVER (PARTITION BY product_id ORDER BY updated_at) AS _pc",
                     "lag(retail_price) OVER (PARTITION BY product_id ORDER BY updated_at) AS _pr",
                     "row_number() OVER (PARTITION BY product_id ORDER BY updated_at) AS _i")
    starts = v.where("_i = 1 OR NOT (cost_price <=> _pc) OR NOT (retail_price <=> _pr)")
    out = starts.selectExpr(
        "product_id", "updated_at AS valid_from",
        "lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to",
        "cost_price", "retail_price")
    return out.selectExpr("*", "valid_to IS NULL AS is_current")


def customer_rfm(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First and last sale, recency in days, frequency and spend per loyalty customer."""
    per = baskets(fact.where("customer_id IS NOT NULL").withColumn("_d", F.col("sale_date")),
                  ["customer_id", "_d"])
    agg = per.groupBy("customer_id").agg(
        F.min("_d").alias("first_sale_date"), F.max("_d").alias("last_sale_date"),
        F.count(F.lit(1)).alias("frequency"), F.sum("basket_amount").alias("monetary"))
    return agg.selectExpr(
        "customer_id", "first_sale_date", "last_sale_date",
        f"CAST(datediff(DATE'{as_of.isoformat()}', last_sale_date) AS INT) AS recency_days",
        "CAST(frequency AS BIGINT) AS frequency", "CAST(monetary AS DECIMAL(18,2)) AS monetary")


def loyalty_tier_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by loyalty tier and city; anonymous and unmatched sales form the
    group whose tier and city are both null.

    The fact is reduced to one row per customer before the dimension join (the
    anonymous sales become a single row by partial aggregation).
    """
    per = baskets(fact, ["customer_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("basket_amount").alias("revenue"))
    dim = customers.select("customer_id", "loyalty_tier", "city")
    j = per.join(dim, "customer_id", "left")
    agg = j.groupBy("loyalty_tier", "city").agg(
        F.count("customer_id").alias("customers"), F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"))
    return agg.selectExpr(
        "loyalty_tier", "city", "CAST(customers AS BIGINT) AS customers", "CAST(orders AS BIGINT) AS orders",
        "CAST(revenue AS DECIMAL(18,2)) AS revenue",
        f"{div_round_sql('revenue', 'orders', 2, 18)} AS avg_order_value")


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers whose first purchase fell in a month, how many bought
    in each later month."""
    months = fact.where("customer_id IS NOT NULL").selectExpr(
        "customer_id", "trunc(sale_date, 'month') AS m").distinct()
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    j = months.join(first, "customer_id").selectExpr(
        "cohort_month", "CAST(months_between(m, cohort_month) AS INT) AS month_offset")
    active = j.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    size = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(size, "cohort_month").selectExpr(
        "cohort_month", "month_offset", "CAST(cohort_size AS BIGINT) AS cohort_size",
        "CAST(active_customers AS BIGINT) AS active_customers",
        f"CAST({pct_sql('active_customers', 'cohort_size')} AS DECIMAL(5,2)) AS retention_pct")


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Cleaned email addresses held by two or more customer ids, with the ids."""
    e = customers.where("email IS NOT NULL").select("email", "id").distinct()
    return e.groupBy("email").agg(F.count(F.lit(1)).alias("customers"),
                                  F.array_sort(F.collect_list("id")).alias("customer_ids")) \
        .where("customers >= 2").selectExpr("email", "CAST(customers AS BIGINT) AS customers", "customer_ids")


def co_purchased_products(fact: DataFrame, min_visits: int = 2) -> DataFrame:
    """Product pairs bought in the same visit (customer, store, day) in at
    least ``min_visits`` visits.

    A pair can only reach ``min_visits`` if each of its products does, so
    products seen in fewer visits are dropped before the visit self-join;
    skew-join splitting in adaptive execution handles unusually large visits.
    """
    lines = fact.where("customer_id IS NOT NULL").select("customer_id", "store_id", "sale_date",
                                                         "product_id").distinct()
    often = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_v")).where(f"_v >= {int(min_visits)}")
    lines = lines.join(often.select("product_id"), "product_id", "left_semi")
    a = lines.withColumnRenamed("product_id", "product_a")
    b = lines.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, ["customer_id", "store_id", "sale_date"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("customer_id").alias("customers")) \
        .where(f"visits >= {int(min_visits)}")


def rolling_sales_velocity(fact: DataFrame) -> DataFrame:
    """Units per store, product and sales day with the trailing 30-day total and
    velocity (units / 30)."""
    day = fact.groupBy("store_id", "product_id", "sale_date").agg(F.sum("quantity").alias("units"))
    d = day.selectExpr("*", "sum(units) OVER (PARTITION BY store_id, product_id ORDER BY unix_date(sale_date) "
                            "RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS units_30d")
    return d.selectExpr("store_id", "product_id", "sale_date", "CAST(units AS BIGINT) AS units",
                        "CAST(units_30d AS BIGINT) AS units_30d",
                        f"{div_round_sql('units_30d', '30', 2, 18)} AS velocity")


def stock_level_changes(snapshots: DataFrame) -> DataFrame:
    """Change in stock from the previous snapshot of the same store and product."""
    w = "OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date)"
    d = snapshots.selectExpr("store_id", "product_id", "snapshot_date", "quantity_on_hand",
                             "last_restock_date", f"lag(snapshot_date) {w} AS prev_snapshot_date",
                             f"lag(quantity_on_hand) {w} AS prev_quantity")
    return d.selectExpr(
        "store_id", "product_id", "snapshot_date", "quantity_on_hand", "prev_snapshot_date",
        "prev_quantity", "CAST(quantity_on_hand - prev_quantity AS INT) AS change",
        "CASE WHEN prev_snapshot_date IS NULL THEN NULL "
        "ELSE coalesce(last_restock_date > prev_snapshot_date, false) END AS restocked")


def stockout_history(snapshots: DataFrame) -> DataFrame:
    """Snapshots, out-of-stock snapshots, first and last out date and the
    longest run of consecutive out-of-stock snapshots per store and product."""
    w = "OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date)"
    s = snapshots.selectExpr("store_id", "product_id", "snapshot_date", "quantity_on_hand = 0 AS _out",
                             f"row_number() {w} AS _i")
    runs = s.where("_out").selectExpr("store_id", "product_id",
                                      f"_i - row_number() {w} AS _run")
    longest = runs.groupBy("store_id", "product_id", "_run").agg(F.count(F.lit(1)).alias("_len")) \
        .groupBy("store_id", "product_id").agg(F.max("_len").alias("longest_out_run"))
    base = s.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if("_out").alias("out_snapshots"),
        F.min(F.when(F.col("_out"), F.col("snapshot_date"))).alias("first_out_date"),
        F.max(F.when(F.col("_out"), F.col("snapshot_date"))).alias("last_out_date"))
    return base.join(longest, ["store_id", "product_id"], "left").selectExpr(
        "store_id", "product_id", "CAST(snapshots AS BIGINT) AS snapshots",
        "CAST(out_snapshots AS BIGINT) AS out_snapshots", "first_out_date", "last_out_date",
        "CAST(coalesce(longest_out_run, 0) AS INT) AS longest_out_run")


def stock_sales_reconciliation(snapshots: DataFrame, fact: DataFrame) -> DataFrame:
    """For consecutive snapshots of a store and product, the stock drop against
    the units sold in between (after the first date, up to the second).

    Sales are reduced to one row per store, product and day and placed in the
    same ordered stream as the snapshots; each sales day then takes the next
    snapshot date as its interval end, so no range join is needed.
    """
    snaps = snapshots.selectExpr("store_id", "product_id", "snapshot_date AS d", "1 AS _kind",
                                 "quantity_on_hand", "last_restock_date", "CAST(NULL AS BIGINT) AS units")
    sold = fact.groupBy("store_id", "product_id", "sale_date").agg(F.sum("quantity").alias("units")) \
        .selectExpr("store_id", "product_id", "sale_date AS d", "0 AS _kind",
                    "CAST(NULL AS INT) AS quantity_on_hand", "CAST(NULL AS DATE) AS last_restock_date",
                    "CAST(units AS BIGINT) AS units")
    pairs = snapshots.select("store_id", "product_id").distinct()
    sold = sold.join(pairs, ["store_id", "product_id"], "left_semi")
    events = snaps.unionByName(sold).selectExpr(
        "*", "min(CASE WHEN _kind = 1 THEN d END) OVER (PARTITION BY store_id, product_id ORDER BY d, _kind "
             "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS _to")
    units = events.where("_kind = 0 AND _to IS NOT NULL").groupBy("store_id", "product_id", "_to") \
        .agg(F.sum("units").alias("units_sold"))
    w = "OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date)"
    steps = snapshots.selectExpr("store_id", "product_id", "snapshot_date AS date_to",
                                 "quantity_on_hand AS _q_to", "last_restock_date",
                                 f"lag(snapshot_date) {w} AS date_from",
                                 f"lag(quantity_on_hand) {w} AS _q_from").where("date_from IS NOT NULL")
    j = steps.join(units.withColumnRenamed("_to", "date_to"), ["store_id", "product_id", "date_to"], "left")
    return j.selectExpr(
        "store_id", "product_id", "date_from", "date_to", "CAST(_q_from - _q_to AS INT) AS stock_drop",
        "CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold",
        "coalesce(last_restock_date > date_from, false) AS restocked")


def orphan_facts_report(fact: DataFrame, products: DataFrame, customers: DataFrame,
                        stores: DataFrame) -> DataFrame:
    """Facts whose product, customer or store has no dimension row."""
    def orphans(label: str, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
        per = fact.where(f"{key} IS NOT NULL").groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_r"))
        missing = per.join(dim.select(F.col(dim_key).alias(key)).distinct(), key, "left_anti")
        return missing.agg(
            F.lit(label).alias("dimension"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("fact_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_ids"),
            F.coalesce(F.sum("_r"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    return orphans("product", "product_id", products, "product_id") \
        .unionByName(orphans("customer", "customer_id", customers, "customer_id")) \
        .unionByName(orphans("store", "store_id", stores, "store_id"))


def revenue_reconciliation(fact: DataFrame, daily: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Total revenue of the fact against the daily, store and product marts."""
    parts = [fact.agg(F.lit("fct_sales").alias("source"), F.sum("total_amount").alias("t"))]
    for name, mart in (("dm_daily_sales", daily), ("dm_store_sales", stores), ("dm_product_sales", products)):
        parts.append(mart.agg(F.lit(name).alias("source"), F.sum("total_revenue").alias("t")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.selectExpr("source", "CAST(coalesce(t, 0) AS DECIMAL(18,2)) AS total_revenue")
    # Four rows, so the window over all of them is trivial.
    return u.selectExpr("*", "max(CASE WHEN source = 'fct_sales' THEN total_revenue END) OVER () AS _fact") \
        .selectExpr("source", "total_revenue", "total_revenue = _fact AS matches_fact")
