"""Queries without reference SQL, checked against brute force or their stated bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F
from shelfwise.operators.analytics import co_purchased_products, customer_rfm
from shelfwise.operators.forecast import forecast_store_daily_revenue, seasonal_naive
from shelfwise.operators.quality import check_constraints, validate_contracts
from shelfwise.operators.segments import customer_segments, rfm_features
from shelfwise.plans import analytics_jobs as A
from shelfwise.plans import jobs as J
from shelfwise.plans import star
from shelfwise.sources.tables import RawFeeds


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def fact(spark, mid_dir):
    return star.sales_fact(RawFeeds.from_folder(spark, mid_dir)).persist()


def test_forecast_beats_seasonal_naive(spark, fact):
    actual = fact.where("sale_date BETWEEN DATE'2026-06-01' AND DATE'2026-06-30'") \
        .groupBy("store_id", "sale_date").agg(F.sum("total_amount").cast("double").alias("a"))

    def error(fc):
        j = fc.join(actual, (fc.store_id == actual.store_id) & (fc.forecast_date == actual.sale_date), "left")
        return j.agg(F.sum(F.abs(F.col("forecast_revenue") - F.coalesce("a", F.lit(0.0))))).first()[0]
    ours = forecast_store_daily_revenue(fact)
    assert ours.where("forecast_revenue < 0").count() == 0
    assert error(ours) < error(seasonal_naive(fact))


def test_segments_are_a_stable_partition(fact):
    rfm = customer_rfm(fact)
    seg = customer_segments(rfm)
    pts = rfm_features(rfm).join(seg, "customer_id").collect()
    feats = ("f_recency", "f_frequency", "f_monetary")
    groups = {}
    for r in pts:
        groups.setdefault(r["segment"], []).append([r[f] for f in feats])
    assert sorted(groups) == [0, 1, 2, 3]
    centres = {s: [sum(x[i] for x in g) / len(g) for i in range(3)] for s, g in groups.items()}
    for r in pts:
        d = {s: sum((r[f] - c[i]) ** 2 for i, f in enumerate(feats)) for s, c in centres.items()}
        assert d[r["segment"]] <= min(d.values()) + 1e-9


def test_co_purchased_pairs_match_brute_force(spark):
    rows = [("s1", "C1", "S", "2026-01-01", "A"), ("s2", "C1", "S", "2026-01-01", "B"),
            ("s3", "C1", "S", "2026-01-01", "B"), ("s4", "C2", "S", "2026-01-01", "A"),
            ("s5", "C2", "S", "2026-01-01", "B"), ("s6", "C2", "S", "2026-01-01", "C"),
            ("s7", "C3", "T", "2026-01-02", "A"), ("s8", "C3", "T", "2026-01-02", "C"),
            ("s9", None, "S", "2026-01-01", "A"), ("s10", None, "S", "2026-01-01", "B")]
    f = spark.createDataFrame(rows, "sale_id string, customer_id string, store_id string, sale_date string, "
                                    "product_id string").withColumn("sale_date", F.to_date("sale_date"))
    got = {(r["product_a"], r["product_b"]): (r["visits"], r["customers"]) for r in co_purchased_products(f).collect()}
    assert got == {("A", "B"): (2, 2), ("A", "C"): (2, 2)}


def test_contract_violations_are_listed_sorted(spark):
    # Made-up raw lines for the test.
    rows = [("S1", "2026-01-01", "ST", "P", None, "2.5", "10", "1.5", None, "card", "2026-01-01T10:00:00"),
            ("S2", "01.01.2026", "ST", "P", None, "2", "10", None, "20", "card", "junk"),
            ("S3", "2026-01-01", "ST", "P", None, "2", "10", "0.1", "19.8", "card", "2026-01-01T10:00:00")]
    schema = ("sale_id string, sale_date string, store_id string, product_id string, customer_id string, "
              "quantity string, unit_price string, discount string, total_amount string, payment_method string, "
              "updated_at string")
    lines = spark.createDataFrame(rows, schema).withColumn("file_name", F.lit("f.csv")) \
        .withColumn("_src_order", F.monotonically_increasing_id())
    out = {r["sale_id"]: r["violations"] for r in validate_contracts(lines).collect()}
    assert out == {"S1": ["discount_invalid", "quantity_invalid", "total_amount_invalid"],
                   "S2": ["sale_date_invalid", "updated_at_invalid"]}


def test_reject_rows_add_up_to_removed_rows(spark, small_dir):
    rejects = A.reject_report(spark, small_dir).agg(F.sum("rows")).first()[0]
    q = J.quality_metrics(spark, small_dir).where("feed = 'sales_csv'").first()
    assert rejects == q["duplicate_count"] + q["dropped_count"]


def test_constraint_check_names_each_violation(spark):
    dims = spark.createDataFrame([("P1", "x" * 300, "c", "b", 1.0, 2.0, 1.0, 5000.0),
                                  ("P1", "ok", "c", "b", 1.0, 2.0, 1.0, 50.0),
                                  ("P2", None, "c", "b", 1.0, 2.0, 1.0, 50.0)],
                                 "product_id string, product_name string, category string, brand string, "
                                 "cost_price double, retail_price double, margin_amount double, margin_pct double") \
        .withColumn("updated_at", F.current_timestamp())
    got = {(r["row_key"], r["column_name"], r["rule"]) for r in check_constraints({"dim_products": dims}).collect()}
    assert got == {("P1", "product_name", "too_long"), ("P1", "margin_pct", "overflow"),
                   ("P1", "product_id", "key_duplicate"), ("P2", "product_name", "not_null")}


def test_revenue_agrees_across_marts(spark, small_dir):
    assert all(r["matches_fact"] for r in A.revenue_reconciliation(spark, small_dir).collect())
