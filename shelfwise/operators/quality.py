"""Data-quality reports: raw-contract violations, rejects, late rows, duplicates
and constraint checks on the loaded core tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parse import decimal_sql, iso_date_sql, iso_timestamp_sql
from shelfwise.functions.text import lit_sql, strip_sql
from shelfwise.sources.sales_files import SALES_FIELDS

# Rule names of the raw sales row contract, checked in this order and reported sorted.
CONTRACT_RULES = [
    ("sale_id_missing", "sale_id IS NULL"),
    ("sale_date_invalid", f"{iso_date_sql('sale_date')} IS NULL"),
    ("store_id_missing", "store_id IS NULL"),
    ("product_id_missing", "product_id IS NULL"),
    ("quantity_invalid", f"NOT coalesce({decimal_sql('quantity')} > 0 AND "
                         f"{decimal_sql('quantity')} = floor({decimal_sql('quantity')}), false)"),
    ("unit_price_invalid", f"NOT coalesce({decimal_sql('unit_price')} > 0, false)"),
    ("discount_invalid", f"discount IS NOT NULL AND NOT coalesce({decimal_sql('discount')} BETWEEN 0 AND 1, false)"),
    ("total_amount_invalid", f"NOT coalesce({decimal_sql('total_amount')} >= 0, false)"),
    ("updated_at_invalid", f"{iso_timestamp_sql('updated_at')} IS NULL"),
]


def file_positions(lines: DataFrame) -> DataFrame:
    """Add ``row_number``: the 1-based position of each line within its landing file.

    Lines keep the order they have in the source (``_src_order``, from the
    reader); a file's lines are numbered by a window over that file only.
    """
    order = "_src_order" if "_src_order" in lines.columns else "landed_at"
    return lines.selectExpr("*", f"row_number() OVER (PARTITION BY file_name ORDER BY {order}) AS row_number")


def validate_contracts(lines: DataFrame) -> DataFrame:
    """Each raw sales line that breaks the raw row contract, with the sorted
    names of the rules it breaks; nothing is changed or dropped."""
    checks = ", ".join(f"CASE WHEN {cond} THEN {lit_sql(name)} END" for name, cond in CONTRACT_RULES)
    v = file_positions(lines).selectExpr(
        "file_name", "CAST(row_number AS BIGINT) AS row_number", "sale_id",
        f"array_sort(filter(array({checks}), x -> x IS NOT NULL)) AS violations")
    return v.where("size(violations) > 0")


def rejected_sales(tagged_sales: DataFrame) -> DataFrame:
    """The raw lines cleaning removed, each with its first failing rule."""
    raw = [f"raw_{c} AS {c}" for c in SALES_FIELDS]
    return tagged_sales.where("reason IS NOT NULL").selectExpr(*raw, "file_name", "landed_at", "reason")


def reject_report(rejected: DataFrame) -> DataFrame:
    """Removed raw lines per landing file and reason."""
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def late_rows_report(lines: DataFrame) -> DataFrame:
    """Lines whose parsed ``updated_at`` is at or before the newest time of
    files that landed strictly earlier (which a strict high-water mark skips).

    The mark of each landing time is a running maximum over one row per
    landing time; the lines then meet their file's mark in an equi-join.
    """
    t = lines.selectExpr("file_name", "landed_at", f"{iso_timestamp_sql('updated_at')} AS _ts")
    per_time = t.groupBy("landed_at").agg(F.max("_ts").alias("_max"))
    marks = per_time.selectExpr(
        "landed_at", "max(_max) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _mark")
    j = t.join(marks, "landed_at")
    late = F.col("_ts") <= F.col("_mark")
    return j.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"), F.min(F.when(late, F.col("_ts"))).alias("oldest_late_at"))


def duplicate_sales_report(lines: DataFrame) -> DataFrame:
    """Sale ids delivered more than once: copies, distinct versions, files and
    the range of parsed ``updated_at``."""
    version = "named_struct(" + ", ".join(f"'{c}', {c}" for c in SALES_FIELDS) + ")"
    d = lines.where("sale_id IS NOT NULL").selectExpr(
        f"{strip_sql('sale_id')} AS _id", f"{version} AS _v", "file_name",
        f"{iso_timestamp_sql('updated_at')} AS _ts")
    agg = d.groupBy("_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("_v").alias("versions"),
        F.count_distinct("file_name").alias("files"), F.min("_ts").alias("first_updated_at"),
        F.max("_ts").alias("last_updated_at"))
    return agg.where("copies > 1").selectExpr("_id AS sale_id", "copies", "versions", "files",
                                               "first_updated_at", "last_updated_at")


def incremental_filter(frames: dict[str, tuple[DataFrame, str]], marks: dict[str, dt.datetime | None]) -> DataFrame:
    """Per feed: raw rows, rows with an unparseable ``updated_at`` and the rows
    an incremental extraction would take given ``marks``.

    ``frames`` maps a feed name to its raw rows and the SQL of their parsed time.
    """
    out = None
    for feed, (df, ts_sql) in frames.items():
        mark = marks.get(feed)
        selected = "count(1)" if mark is None else \
            f"count_if({ts_sql} > TIMESTAMP_NTZ'{mark.isoformat(sep=' ')}')"
        part = df.selectExpr(f"{lit_sql(feed)} AS feed", "count(1) AS rows_in",
                             f"count_if({ts_sql} IS NULL) AS rows_unparseable", f"{selected} AS rows_selected")
        out = part if out is None else out.unionByName(part)
    return out


# Declared constraints of the core tables: key, required columns, text limits, decimals.
CORE_CONSTRAINTS = {
    "dim_customers": {
        "key": ["customer_id"],
        "not_null": ["customer_id", "full_name", "created_at", "updated_at"],
        "max_len": {"customer_id": 64, "full_name": 200, "email": 255, "phone": 50, "city": 100,
                    "loyalty_tier": 50},
        "decimal": {},
    },
    "dim_products": {
        "key": ["product_id"],
        "not_null": ["product_id", "product_name", "category", "cost_price", "retail_price", "updated_at"],
        "max_len": {"product_id": 64, "product_name": 255, "category": 100, "brand": 100},
        "decimal": {"cost_price": (12, 2), "retail_price": (12, 2), "margin_amount": (12, 2),
                    "margin_pct": (5, 2)},
    },
    "dim_stores": {
        "key": ["store_id"],
        "not_null": ["store_id", "store_name"],
        "max_len": {"store_id": 64, "store_name": 100, "city": 100, "region": 100},
        "decimal": {},
    },
    "fct_sales": {
        "key": ["sale_id"],
        "not_null": ["sale_id", "sale_date", "store_id", "product_id", "quantity", "unit_price",
                     "total_amount", "payment_method", "updated_at"],
        "max_len": {"sale_id": 64, "store_id": 64, "product_id": 64, "customer_id": 64, "payment_method": 50},
        "decimal": {"unit_price": (12, 2), "discount": (5, 2), "total_amount": (12, 2),
                    "cost_amount": (12, 2), "profit_amount": (12, 2)},
    },
    "fct_inventory_snapshots": {
        "key": ["snapshot_date", "store_id", "product_id"],
        "not_null": ["snapshot_date", "store_id", "product_id", "quantity_on_hand", "reorder_level", "updated_at"],
        "max_len": {"store_id": 64, "product_id": 64},
        "decimal": {},
    },
}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row of the core tables that breaks a declared constraint: one row
    per table, row key, column and rule (key_duplicate, not_null, too_long,
    overflow).  An empty result means the load may proceed.

    Duplicate keys come from one aggregation per table; the other rules are a
    single pass that emits an array of violations per row.
    """
    out = None
    for name, df in tables.items():
        spec = CORE_CONSTRAINTS[name]
        key_sql = " || '|' || ".join(f"coalesce(CAST({k} AS STRING), '')" for k in spec["key"])
        checks = []
        for c in spec["not_null"]:
            checks.append(f"CASE WHEN {c} IS NULL THEN named_struct('column_name', '{c}', 'rule', 'not_null') END")
        for c, n in spec["max_len"].items():
            checks.append(f"CASE WHEN char_length({c}) > {n} THEN "
                          f"named_struct('column_name', '{c}', 'rule', 'too_long') END")
        for c, (p, s) in spec["decimal"].items():
            limit = "9" * (p - s) + "." + "9" * s
            checks.append(f"CASE WHEN abs({c}) > {limit} THEN "
                          f"named_struct('column_name', '{c}', 'rule', 'overflow') END")
        rows = df.selectExpr(f"{key_sql} AS row_key", f"filter(array({', '.join(checks)}), x -> x IS NOT NULL) AS _v") \
            .selectExpr("row_key", "explode(_v) AS _x") \
            .selectExpr(f"'{name}' AS table_name", "row_key", "_x.column_name AS column_name", "_x.rule AS rule")
        dups = df.groupBy(*spec["key"]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
            .selectExpr(f"'{name}' AS table_name", f"{key_sql} AS row_key",
                        f"'{'|'.join(spec['key'])}' AS column_name", "'key_duplicate' AS rule")
        part = rows.unionByName(dups)
        out = part if out is None else out.unionByName(part)
    return out.distinct()
