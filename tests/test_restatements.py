"""Restated days, voided and recovered sales, and stock transfers, on small made-up rows."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from shelfwise.operators.transfers import transfer_plan
from shelfwise.plans.facts import  merge_snapshots_into
from shelfwise.plans.pipeline import DIM_PRODUCTS, DIM_STORES
from shelfwise.plans.warehouse import Warehouse


def line(sale, updated="2026-01-05T10:00:00", **fields):
    return {"sale_id": sale, "sale_date": "2026-01-01", "store_id": "A", "product_id": "P", "quantity": "1",
            "unit_price": "10", "updated_at": updated, **fields}


@pytest.fixture()
def warehouse(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "warehouse"))
    wh.replace(DIM_PRODUCTS, spark.createDataFrame([("P", "Cup", "Home", "B", Decimal(4))],
               "product_id string, product_name string, category string, brand string, cost_price decimal(12,2)"))
    wh.replace(DIM_STORES, spark.createDataFrame([("A", "Store A", "X", "N")], "store_id string, store_name string, city string, region string"))
    merge_snapshots_into(wh, spark.createDataFrame([(dt.date(2026, 1, 1), "A", "P", 5, 1, None, dt.datetime(2026, 1, 1))],
                         "snapshot_date date, store_id string, product_id string, quantity_on_hand int, reorder_level int, "
                         "last_restock_date date, updated_at timestamp_ntz"))
    return wh


def greedy(rows):
    plan = {}
    for product in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == product]
        short = sorted((q, s, level + 1 - q) for _, s, q, level, _ in mine if q <= level)
        spare = [(q - max(level + 1, math.ceil(90 * v)), s) for _, s, q, level, v in mine if q > level]
        spare = sorted([-n, s] for n, s in spare if n > 0)
        for _, to, need in short:
            for giver in spare:
                units = min(need, -giver[0])
                if units > 0:
                    plan[product, giver[1], to] = units
                    giver[0] += units
                    need -= units
    return plan


def test_transfers_equal_serving_store_after_store(spark):
    draw = random.Random(8)
    rows = [(f"P{p}", f"S{s:02}", draw.choice([0, 1, 2, 5, 20, 60, 300]), draw.choice([3, 10]), Decimal(draw.choice(["0", "0.01", "0.33", "2"])))
            for p in range(12) for s in range(draw.randint(1, 15))]
    frame = spark.createDataFrame(rows, "product_id string, store_id string, quantity_on_hand int, reorder_level int, avg_daily_sales_30d decimal(18,2)")
    got = transfer_plan(frame).collect()
    plan = {(r.product_id, r.from_store, r.to_store): r.units for r in got}
    assert len(plan) == len(got) > 20
    assert plan == greedy(rows)
    assert transfer_plan(frame.limit(0)).collect() == []
