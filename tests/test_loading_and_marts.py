import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import marts as M
from shelfwise.operators.loading import (
    FACT_COLUMNS,
    append_snapshots,
    assign_keys,
    cost_sales,
    discover_stores,
    merge_customers,
    merge_sales,
    product_dimension,
)
from shelfwise.operators.ranking import group_positions, group_rank

FACT_SCHEMA = ("sale_id string, sale_date date, store_id string, product_id string, customer_id string, "
               "quantity int, unit_price decimal(12,2), discount decimal(5,2), total_amount decimal(12,2), "
               "cost_amount decimal(12,2), profit_amount decimal(12,2), payment_method string, "
               "updated_at timestamp_ntz")
TS = dt.datetime(2026, 1, 1)


def fact(spark, rows):
    """rows: (sale_id, date, store, product, customer, qty, total[, profit])."""
    data = []
    for r in rows:
        sid, d, store, product, cust, qty, total = r[:7]
        profit = r[7] if len(r) > 7 else Decimal("0")
        data.append((sid, d, store, product, cust, qty, Decimal(total), Decimal("0"), Decimal(total),
                     Decimal("0"), Decimal(profit), "CARD", TS))
    return spark.createDataFrame(data, FACT_SCHEMA)


def test_unknown_product_costs_seventy_percent(spark):
    sales = spark.createDataFrame(
        [("S", dt.date(2026, 1, 1), "ST", "NOPE", None, 1, Decimal("0.05"), Decimal("0"), Decimal("0.05"),
          "CARD", TS)],
        "sale_id string, sale_date date, store_id string, product_id string, customer_id string, quantity int, "
        "unit_price decimal(12,2), discount decimal(5,2), total_amount decimal(12,2), payment_method string, "
        "updated_at timestamp_ntz")
    products = spark.createDataFrame([("P", Decimal("1.00"))], "product_id string, cost_price decimal(12,2)")
    r = cost_sales(sales, products).first()
    assert r["cost_amount"] == Decimal("0.04") and r["profit_amount"] == Decimal("0.02")


def test_customer_update_keeps_creation_time_and_takes_nulls(spark):
    schema = ("customer_id string, full_name string, email string, phone string, city string, loyalty_tier string, "
              "created_at timestamp_ntz, updated_at timestamp_ntz")
    dim = spark.createDataFrame([("C", "A B", "a@b.c", None, "X", "Gold", dt.datetime(2020, 1, 1), TS),
                                 ("D", "D D", "d@d.d", None, "Y", "Gold", dt.datetime(2020, 1, 1), TS)], schema)
    batch = spark.createDataFrame([("C", "A B", None, None, "Z", "Gold", dt.datetime(2025, 1, 1),
                                    dt.datetime(2019, 1, 1))], schema)
    out = {r["customer_id"]: r for r in merge_customers(dim, batch).collect()}
    assert out["C"]["email"] is None and out["C"]["city"] == "Z"
    assert out["C"]["created_at"] == dt.datetime(2020, 1, 1)
    assert out["D"]["email"] == "d@d.d"


def test_sales_guard_keeps_newer_rows(spark):
    stored = fact(spark, [("S", dt.date(2026, 1, 1), "A", "P", None, 1, "10")])
    older = fact(spark, [("S", dt.date(2026, 1, 1), "A", "P", None, 5, "50")]) \
        .withColumn("updated_at", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    assert merge_sales(stored, older).first()["quantity"] == 5
    assert merge_sales(stored, older, newer_or_equal=True).first()["quantity"] == 1


def test_store_discovery_inserts_only_new_ids(spark):
    existing = spark.createDataFrame([("A", "Mine", "Here", "North")], "store_id string, store_name string, "
                                                                        "city string, region string")
    ids = spark.createDataFrame([("A",), ("B",), ("b",), (None,)], "store_id string")
    out = {r["store_id"]: r for r in discover_stores(existing, ids).collect()}
    assert set(out) == {"A", "B", "b"}
    assert out["A"]["store_name"] == "Mine" and out["B"]["store_name"] == "Store B"
    assert out["B"]["city"] == "Central City" and out["B"]["region"] == "Central Region"
    again = discover_stores(discover_stores(existing, ids), ids)
    assert again.count() == 3


def test_snapshot_append_skips_stored_rows(spark):
    schema = ("snapshot_date date, store_id string, product_id string, quantity_on_hand int, reorder_level int, "
              "last_restock_date date, updated_at timestamp_ntz")
    day = dt.date(2026, 1, 5)
    stored = spark.createDataFrame([(day, "S", "P", 5, 1, None, TS)], schema)
    batch = spark.createDataFrame([(day, "S", "P", 9, 1, None, TS), (day, "S", "Q", 3, 1, None, TS)], schema)
    out = {r["product_id"]: r["quantity_on_hand"] for r in append_snapshots(stored, batch).collect()}
    assert out == {"P": 5, "Q": 3}


def test_margin_percentage_is_exact(spark):
    p = spark.createDataFrame([("P", "n", "c", "b", Decimal("800.00"), Decimal("1000.00"), True, TS),
                               ("Q", "n", "c", "b", Decimal("1100.00"), Decimal("100.00"), True, TS)],
                              "product_id string, product_name string, category string, brand string, "
                              "cost_price decimal(12,2), retail_price decimal(12,2), is_active boolean, "
                              "updated_at timestamp_ntz")
    out = {r["product_id"]: r for r in product_dimension(p).collect()}
    assert out["P"]["margin_amount"] == Decimal("200.00") and out["P"]["margin_pct"] == Decimal("20.00")
    assert out["Q"]["margin_pct"] == Decimal("-1000.00")


def test_surrogate_keys_continue_and_stay_fixed(spark):
    existing = spark.createDataFrame([("A", 1), ("B", 2)], "product_id string, product_key long")
    incoming = spark.createDataFrame([("B",), ("D",), ("C",)], "product_id string")
    out = {r["product_id"]: r["product_key"] for r in
           assign_keys(existing, incoming, ["product_id"], "product_key").collect()}
    assert out == {"B": 2, "C": 3, "D": 4}


def test_daily_mart_growth_and_running_month(spark):
    f = fact(spark, [("a", dt.date(2026, 1, 30), "S", "P", None, 1, "100"),
                     ("b", dt.date(2026, 2, 2), "S", "P", "C", 1, "150")])
    rows = M.daily_sales(f).collect()
    assert [r["dod_growth_pct"] for r in rows] == [Decimal("0.00"), Decimal("50.00")]
    assert [r["running_monthly_revenue"] for r in rows] == [Decimal("100.00"), Decimal("150.00")]
    assert rows[0]["prev_day_revenue"] is None and rows[1]["unique_customers"] == 1


def test_average_check_uses_mean_of_daily_means(spark):
    f = fact(spark, [("a", dt.date(2026, 1, 1), "S", "P", None, 1, "10"),
                     ("b", dt.date(2026, 1, 1), "S", "P", None, 1, "20"),
                     ("c", dt.date(2026, 1, 2), "S", "P", None, 1, "45")])
    rows = M.average_check(f).collect()
    assert all(r["store_overall_avg_check"] == Decimal("30.00") for r in rows)
    assert [r["check_deviation_from_avg"] for r in rows] == [Decimal("-15.00"), Decimal("15.00")]


def test_inventory_balance_window_cover_and_status(spark):
    as_of = dt.date(2026, 7, 1)
    f = fact(spark, [("a", as_of - dt.timedelta(days=30), "S", "P1", None, 30, "1"),
                     ("b", as_of - dt.timedelta(days=31), "S", "P1", None, 50, "1"),
                     ("c", as_of, "S", "P3", None, 30, "1"), ("d", as_of, "S", "P4", None, 30, "1")])
    schema = ("snapshot_date date, store_id string, product_id string, quantity_on_hand int, reorder_level int, "
              "last_restock_date date, updated_at timestamp_ntz")
    snaps = spark.createDataFrame([(as_of, "S", "P1", 100, 10, None, TS), (as_of, "S", "P2", 100, 10, None, TS),
                                   (as_of, "S", "P3", 90, 10, None, TS), (as_of, "S", "P4", 91, 10, None, TS),
                                   (as_of, "S", "P5", 0, 10, None, TS)], schema)
    stores = spark.createDataFrame([], "store_id string, store_name string, city string, region string")
    products = spark.createDataFrame([], "product_id string, product_name string, category string")
    out = {r["product_id"]: r for r in M.inventory_balance(snaps, f, stores, products, as_of).collect()}
    assert out["P1"]["avg_daily_sales_30d"] == Decimal("1.00")
    assert out["P2"]["days_of_stock_remaining"] == Decimal("999.0") and out["P2"]["stock_status"] == "OPTIMAL"
    assert out["P3"]["stock_status"] == "OPTIMAL" and out["P4"]["stock_status"] == "OVERSTOCK"
    assert out["P5"]["stock_status"] == "OUT_OF_STOCK"
    assert out["P1"]["store_name"] == "Store S" and out["P1"]["category"] == "General"
    assert out["P1"]["product_name"] == "Product P1"
    assert sorted(r["category_stock_rank"] for r in out.values()) == [1, 1, 3, 4, 5]


def test_fallback_labels_for_facts_without_dimensions(spark):
    f = fact(spark, [("a", dt.date(2026, 1, 1), "S", "P", None, 1, "10")])
    stores = spark.createDataFrame([], "store_id string, store_name string, city string, region string")
    products = spark.createDataFrame([], "product_id string, product_name string, category string, brand string")
    s = M.store_sales(f, stores).first()
    assert (s["store_name"], s["city"], s["revenue_rank"]) == ("Store S", "Unknown", 1)
    p = M.product_sales(f, products).first()
    assert (p["product_name"], p["category"], p["brand"]) == ("Unknown Product", "General", "Generic")
    t = M.top_products(f, products).first()
    assert (t["product_name"], t["category"], t["overall_rank"]) == ("Product P", "General", 1)


def test_top_products_ties_break_by_product_id(spark):
    rows = [(f"s{i}", dt.date(2026, 1, 1), "S", f"P{i}", None, 1, str(v)) for i, v in
            enumerate([50, 40, 30, 20, 10, 10, 5])]
    out = M.top_products(fact(spark, rows), spark.createDataFrame([], "product_id string, product_name string, "
                                                                      "category string")).collect()
    assert [r["product_id"] for r in out] == ["P0", "P1", "P2", "P3", "P4"]
    assert [r["overall_rank"] for r in out] == [1, 2, 3, 4, 5]


def test_range_split_ranks_match_windows(spark):
    import random
    rnd = random.Random(7)
    data = [(rnd.choice("abc"), rnd.randint(0, 20), i) for i in range(400)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(5)
    want = df.selectExpr("*", "rank() OVER (PARTITION BY g ORDER BY v DESC) AS r",
                         "dense_rank() OVER (PARTITION BY g ORDER BY v DESC) AS d",
                         "row_number() OVER (PARTITION BY g ORDER BY v DESC, id) AS n")
    got = group_rank(group_rank(df, ["g"], "v", "r", dense=False), ["g"], "v", "d", dense=True)
    got = group_positions(got, ["g"], [F.col("v").desc(), F.col("id")], "n")
    assert sorted((r["id"], r["r"], r["d"], r["n"]) for r in want.collect()) == \
        sorted((r["id"], r["r"], r["d"], r["n"]) for r in got.collect())


def test_fact_columns_are_declared_once():
    assert len(FACT_COLUMNS) == len(set(FACT_COLUMNS)) == 13
