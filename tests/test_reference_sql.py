"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from shelfwise.operators.reference_sql import ORACLES
from shelfwise.plans import analytics_jobs as A
from shelfwise.plans import jobs as J

JOBS = {
    "scan_sales_files": J.scan_sales_files_job,
    "scan_product_docs": J.scan_product_docs_job,
    "scan_stock_pages": J.scan_stock_pages_job,
    "scan_crm_customers": J.scan_crm_customers_job,
    "clean_sales": J.clean_sales_job,
    "clean_products": J.clean_products_job,
    "clean_customers": J.clean_customers_job,
    "clean_inventory": J.clean_inventory_job,
    "append_snapshots": J.append_snapshots_job,
    "upsert_products": J.upsert_products_job,
    "upsert_customers": J.upsert_customers_job,
    "upsert_sales": J.upsert_sales_job,
    "discover_stores": J.discover_stores_job,
    "quality_metrics": J.quality_metrics,
    "mart_daily_sales": J.mart_daily_sales,
    "mart_store_sales": J.mart_store_sales,
    "mart_product_sales": J.mart_product_sales,
    "mart_average_check": J.mart_average_check,
    "mart_top_products": J.mart_top_products,
    "mart_inventory_balance": J.mart_inventory_balance,
}
JOBS.update({name: getattr(A, name) for name in ORACLES if name not in JOBS and hasattr(A, name)})

TABLES = ("pos_sales", "product_docs", "crm_customers", "stock_pages", "feed_checkpoints", "run_log")


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return (type(v).__name__, v)


def _rows(cols, records):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, folder, name):
    df = JOBS[name](spark, folder)
    cols = df.columns
    got = _rows(cols, [r.asDict() for r in df.collect()])
    con = _duck(folder)
    cur = con.execute(ORACLES[name])
    names = [d[0] for d in cur.description]
    want = _rows(cols, [dict(zip(names, r)) for r in cur.fetchall()])
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]
