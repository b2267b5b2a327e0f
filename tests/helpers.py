"""Builders for small input frames used across the tests."""

from __future__ import annotations

from shelfwise.sources.sales_files import SALES_FIELDS

SALES_TEXT_SCHEMA = ", ".join(f"{c} string" for c in SALES_FIELDS) + ", file_name string, landed_at timestamp_ntz"


def sales_rows(spark, rows: list[dict], file_name: str = "f1.csv", landed_at=None):
    """Raw sales lines from dicts of text fields; absent fields are null."""
    import datetime as dt
    landed_at = landed_at or dt.datetime(2026, 1, 2, 2, 0)
    data = [tuple(r.get(c) for c in SALES_FIELDS) + (r.get("file_name", file_name), r.get("landed_at", landed_at))
            for r in rows]
    return spark.createDataFrame(data, SALES_TEXT_SCHEMA)


def collect_sorted(df, *keys):
    return sorted((r.asDict() for r in df.collect()), key=lambda d: tuple(str(d[k]) for k in keys))
