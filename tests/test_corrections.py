"""Restated costs, repaired facts and compared tables, on small made-up rows."""

import datetime as dt
from shelfwise.operators.loading import FACT_COLUMNS
from shelfwise.plans.facts import FCT_SALES, merge_sales_into
from shelfwise.plans.warehouse import Warehouse
from test_loading_and_marts import fact

DAY = dt.date(2026, 3, 10)


def test_fact_stores_every_declared_column(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    assert merge_sales_into(warehouse, fact(spark, [])).rows == 0
    assert merge_sales_into(warehouse, fact(spark, [("a", DAY, "A", "P", None, 1, "5")])).rows == 1
    assert set(FACT_COLUMNS) < set(warehouse.read(FCT_SALES).columns)
