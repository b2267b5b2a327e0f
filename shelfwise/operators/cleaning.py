"""Feed cleaners: required fields, keep-latest per key, value checks, normalisation.

Every cleaner tags each input row with the reason it was removed (null when it
is kept), in the order the rules apply: required fields, parse ``updated_at``,
keep the latest version per key, value checks.  The clean batch, the quality
counts and the reject reports are all projections of that one tagged frame, so
``input = valid + duplicate + dropped`` holds by construction.

Keep-latest is one window per key.  Rows that fail the earlier rules are put in
groups of their own (keyed by a hash of the row) instead of sharing a null key,
so a large number of rows without an id cannot pile up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parse import decimal_sql, flag_sql, iso_date_sql, iso_timestamp_sql
from shelfwise.functions.text import lit_sql, null_tokens_sql, strip_sql, title_sql
from shelfwise.sources.sales_files import SALES_FIELDS

# Removal reasons, in the order the rules apply.
MISSING_REQUIRED = "missing_required"
BAD_UPDATED_AT = "bad_updated_at"
SUPERSEDED = "superseded"
BAD_SALE_DATE = "bad_sale_date"
BAD_QUANTITY_OR_PRICE = "bad_quantity_or_price"
BAD_PRICE = "bad_price"
BAD_QUANTITY = "bad_quantity"

PAYMENT_METHODS = ["CARD", "CASH", "QR", "ONLINE"]
EMPTY_PHONE_TOKENS = ["", "nan", "None"]

SALES_COLUMNS = ["sale_id", "sale_date", "store_id", "product_id", "customer_id", "quantity",
                 "unit_price", "discount", "total_amount", "payment_method", "updated_at"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "cost_price",
                   "retail_price", "is_active", "updated_at"]
CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "full_name", "email", "phone", "city",
                    "loyalty_tier", "created_at", "updated_at"]
INVENTORY_COLUMNS = ["fetch_date", "store_id", "product_id", "quantity_on_hand", "reorder_level",
                     "last_restock_date", "updated_at"]


@dataclass(frozen=True)
class CleanResult:
    """A cleaned batch: every input row with its outcome, and the kept columns.

    ``tagged`` has the typed output columns plus ``reason`` (null for kept rows)
    and the raw columns used for reports; ``valid`` the kept rows only.
    """

    tagged: DataFrame
    columns: tuple[str, ...]

    @property
    def valid(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).select(*self.columns)

    def valid_with(self, *extra: str) -> DataFrame:
        """The kept rows with some of the tagged frame's other columns."""
        return self.tagged.where(F.col("reason").isNull()).select(*self.columns, *extra)

    def count_columns(self) -> list[Column]:
        """Aggregate expressions for the four outcome counts."""
        r = F.col("reason")
        return [
            F.count(F.lit(1)).alias("input_count"),
            F.count_if(r.isNull()).alias("valid_count"),
            F.count_if(r == SUPERSEDED).alias("duplicate_count"),
            F.count_if(r.isNotNull() & (r != SUPERSEDED)).alias("dropped_count"),
        ]

    def counts(self, *extra: Column) -> DataFrame:
        """One row with input, valid, duplicate and dropped counts (plus ``extra``)."""
        return self.tagged.agg(*self.count_columns(), *extra)

# The type of stored amounts, and a wider one for judging amounts before they are stored.
MONEY = "DECIMAL(12,2)"
WIDE_MONEY = "DECIMAL(24,2)"


def _reason_sql(checks: list[tuple[str, str]]) -> str:
    """SQL for the reason of the first failing check (checks are 'passes' conditions)."""
    arms = " ".join(f"WHEN NOT coalesce({passes}, false) THEN {lit_sql(reason)}" for passes, reason in checks)
    return f"CASE {arms} END"


def _keyed(df: DataFrame, has_required: str, keys: list[str], row_cols: list[str]) -> DataFrame:
    """Hash-partition rows on their keep-latest key before any parsing.

    The key is the batch key for rows with the required fields and a hash of
    the row otherwise, so rows lacking an id spread over tasks instead of
    sharing one null key.  The keep-latest window is partitioned by the same
    key, so this is the one shuffle it needs anyway, and the parsing that
    follows runs in as many tasks as there are shuffle partitions.  The key is
    computed on both sides of the shuffle, so it is not moved with the rows.
    """
    fields = ", ".join(f"'k{i}', CASE WHEN {has_required} THEN {k} END" for i, k in enumerate(keys))
    key = (f"named_struct({fields}, 'h', CASE WHEN {has_required} THEN 0 "
           f"ELSE xxhash64({', '.join(row_cols)}) END)")
    return df.repartition(F.expr(key)).selectExpr("*", f"{key} AS _k")


def _rank_sql(eligible: str, order: list[str], per: tuple[str, ...] = ()) -> str:
    """Position of a row among the eligible rows of its key (and of ``per``), newest first
    (ineligible rows sort after them; their rank is not used)."""
    groups = ", ".join(["_k"] + [f"`{c}`" for c in per])
    return f"row_number() OVER (PARTITION BY {groups} ORDER BY {eligible} DESC, {', '.join(order)})"


def _require(df: DataFrame, column: str, feed: str) -> None:
    if column not in df.columns:
        raise ValueError(f"{feed} batch has no {column} column; cleaning needs it to keep the latest rows")


def _with_defaults(df: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Add absent columns as nulls (of the given SQL types, string by default)."""
    types = types or {}
    absent = [c for c in columns if c not in df.columns]
    if not absent:
        return df
    return df.selectExpr("*", *[f"CAST(NULL AS {types.get(c, 'STRING')}) AS {c}" for c in absent])


def clean_sales(lines: DataFrame, per: tuple[str, ...] = (), money: str = MONEY) -> CleanResult:
    """Clean raw sales lines (text, as ``sales_lines`` gives them) into staging rows.

    Rules, in order: ``sale_id``, ``sale_date``, ``store_id``, ``product_id``
    present; ``updated_at`` parses as ISO 8601; the three ids lose surrounding
    Unicode white space; the latest ``updated_at`` per ``sale_id`` is kept (ties
    by the greatest remaining raw text); ``sale_date`` is an ISO date; quantity
    and unit price are numbers above 0.  Then quantity truncates toward zero,
    discount defaults to 0 and is clamped to [0, 1], a given total above 0 is
    rounded half-even to cents and any other total is recomputed as
    ``quantity × unit_price × (1 − discount)``, and the payment method is
    upper-cased into CARD, CASH, QR, ONLINE or OTHER.  ``customer_id`` is kept as
    delivered.  A newer invalid row still removes an older valid one.  With
    ``per`` (for example ``("file_name",)``) each value of those columns is a
    batch of its own: the latest row is kept per batch and ``sale_id``.  The
    tagged rows then also have ``_k``, by which they are partitioned: windows
    over all batches of a sale that use it need no further shuffle.  Amounts
    that do not fit ``money`` become null.
    """
    _require(lines, "updated_at", "sales")
    lines = _with_defaults(lines, list(SALES_FIELDS))
    extra = [c for c in ("file_name", "landed_at") if c in lines.columns]
    extra += [c for c in per if c not in extra]
    raw = [f"raw_{c}" for c in SALES_FIELDS]
    required = " AND ".join(f"raw_{c} IS NOT NULL" for c in ("sale_id", "sale_date", "store_id", "product_id"))
    df = _keyed(lines.selectExpr(*[f"`{c}` AS raw_{c}" for c in SALES_FIELDS], *extra), f"({required})",
                [strip_sql("raw_sale_id")], raw + extra).selectExpr(
        "*",
        f"{iso_timestamp_sql('raw_updated_at')} AS updated_at",
        f"{strip_sql('raw_sale_id')} AS sale_id",
        f"{strip_sql('raw_store_id')} AS store_id",
        f"{strip_sql('raw_product_id')} AS product_id",
        f"({required}) AS _has_required",
    )
    order = ["updated_at DESC"] + [f"{c} DESC" for c in raw if c != "raw_sale_id"] + [f"{c} DESC" for c in extra]
    eligible = "(_has_required AND updated_at IS NOT NULL)"
    qty = decimal_sql("raw_quantity", 20, 10)
    price = decimal_sql("raw_unit_price", 20, 10)
    disc = f"CAST(least(greatest(coalesce({decimal_sql('raw_discount', 20, 10)}, 0), 0), 1) AS DECIMAL(11,10))"
    given = decimal_sql("raw_total_amount")
    computed = f"bround(CAST(try_cast({qty} AS INT) AS DECIMAL(10,0)) * {price} * (1 - {disc}), 2)"
    payment = f"upper({strip_sql('raw_payment_method')})"
    methods = ", ".join(lit_sql(m) for m in PAYMENT_METHODS)
    df = df.selectExpr("*", f"{_rank_sql(eligible, order, per)} AS _rank")
    tagged = df.selectExpr(
        *raw, *extra, *(["_k"] if per else []), "sale_id",
        f"{iso_date_sql('raw_sale_date')} AS sale_date",
        "store_id", "product_id",
        "raw_customer_id AS customer_id",
        f"try_cast({qty} AS INT) AS quantity",
        f"try_cast({price} AS {money}) AS unit_price",
        f"try_cast({disc} AS DECIMAL(5,2)) AS discount",
        f"try_cast(CASE WHEN {given} > 0 THEN bround({given}, 2) ELSE {computed} END AS {money}) "
        "AS total_amount",
        f"CASE WHEN {payment} IN ({methods}) THEN {payment} ELSE 'OTHER' END AS payment_method",
        "updated_at",
        _reason_sql([
            ("_has_required", MISSING_REQUIRED),
            ("updated_at IS NOT NULL", BAD_UPDATED_AT),
            ("_rank = 1", SUPERSEDED),
            (f"{iso_date_sql('raw_sale_date')} IS NOT NULL", BAD_SALE_DATE),
            (f"{qty} > 0 AND {price} > 0", BAD_QUANTITY_OR_PRICE),
        ]) + " AS reason",
    )
    return CleanResult(tagged, tuple(SALES_COLUMNS))


def clean_products(records: DataFrame, per: tuple[str, ...] = (), money: str = MONEY) -> CleanResult:
    """Clean catalog records (as ``scan_product_docs`` gives them) into one row per product.

    Rules, in order: ``product_id`` and ``product_name`` present; ``updated_at``
    parses; ``product_id`` stripped; the latest ``updated_at`` per product is
    kept (ties by later ``received_at``, greater ``doc_id``, greater position);
    prices parse as decimals, a missing cost is 0, retail must be above 0 and
    cost at least 0.  Name and category are stripped and title-cased (category
    defaults to Uncategorized), brand stripped (default Generic), and
    ``is_active`` is false only for false, "false" or "0".  With ``per`` each
    value of those columns is a batch of its own.
    """
    df = _with_defaults(records, PRODUCT_COLUMNS + ["received_at", "doc_id", "position"],
                        {"received_at": "TIMESTAMP_NTZ", "doc_id": "BIGINT", "position": "INT"})
    extra = ["received_at", "doc_id", "position"] + [c for c in ("file_name",) if c in df.columns]
    extra += [c for c in per if c not in extra]
    raw = [f"raw_{c}" for c in PRODUCT_COLUMNS]
    df = _keyed(df.selectExpr(*[f"`{c}` AS raw_{c}" for c in PRODUCT_COLUMNS], *extra),
                "(raw_product_id IS NOT NULL AND raw_product_name IS NOT NULL)",
                [f"`{c}`" for c in per] + [strip_sql("raw_product_id")], raw + extra[:3]).selectExpr(
        "*",
        f"{iso_timestamp_sql('raw_updated_at')} AS updated_at",
        f"{strip_sql('raw_product_id')} AS product_id",
        "(raw_product_id IS NOT NULL AND raw_product_name IS NOT NULL) AS _has_required",
    )
    eligible = "(_has_required AND updated_at IS NOT NULL)"
    order = ["updated_at DESC", "received_at DESC NULLS LAST", "doc_id DESC NULLS LAST",
             "position DESC NULLS LAST"]
    df = df.selectExpr("*", f"{_rank_sql(eligible, order)} AS _rank")
    cost = f"coalesce({decimal_sql('raw_cost_price')}, 0)"
    retail = decimal_sql("raw_retail_price")
    tagged = df.selectExpr(
        *raw, *extra, "product_id",
        f"{title_sql(strip_sql('raw_product_name'))} AS product_name",
        f"coalesce({title_sql(strip_sql('raw_category'))}, 'Uncategorized') AS category",
        f"coalesce({strip_sql('raw_brand')}, 'Generic') AS brand",
        f"try_cast({cost} AS {money}) AS cost_price",
        f"try_cast({retail} AS {money}) AS retail_price",
        f"{flag_sql('raw_is_active')} AS is_active",
        "updated_at", "_has_required",
        f"coalesce({retail} > 0 AND {cost} >= 0, false) AS _price_ok",
        _reason_sql([
            ("_has_required", MISSING_REQUIRED),
            ("updated_at IS NOT NULL", BAD_UPDATED_AT),
            ("_rank = 1", SUPERSEDED),
            (f"{retail} > 0 AND {cost} >= 0", BAD_PRICE),
        ]) + " AS reason",
    )
    return CleanResult(tagged, tuple(PRODUCT_COLUMNS))


def clean_customers(rows: DataFrame) -> CleanResult:
    """Clean CRM rows into one current row per customer.

    Rules, in order: ``id``, ``first_name``, ``last_name`` and ``updated_at``
    present; ``id`` stripped; the latest ``updated_at`` per id is kept (ties by
    the greatest remaining text).  Names are stripped and title-cased and joined
    into ``full_name``; email is stripped and lower-cased and kept only when it
    holds both an @ and a dot; empty, "nan" and "None" phones are null; city and
    tier are title-cased with defaults Unknown and Standard; a missing
    ``created_at`` falls back to ``updated_at``.
    """
    cols = ["id", "first_name", "last_name", "email", "phone", "city", "loyalty_tier",
            "created_at", "updated_at"]
    raw = [f"raw_{c}" for c in cols]
    required = " AND ".join(f"raw_{c} IS NOT NULL" for c in ("id", "first_name", "last_name", "updated_at"))
    df = _keyed(rows.selectExpr(*[f"`{c}` AS raw_{c}" for c in cols]), f"({required})",
                [strip_sql("raw_id")], raw).selectExpr(
        "*", f"{strip_sql('raw_id')} AS id", "CAST(raw_updated_at AS TIMESTAMP_NTZ) AS updated_at",
        f"({required}) AS _has_required")
    order = ["updated_at DESC"] + [f"{c} DESC" for c in raw if c != "raw_updated_at"]
    df = df.selectExpr("*", f"{_rank_sql('_has_required', order)} AS _rank")
    first = title_sql(strip_sql("raw_first_name"))
    last = title_sql(strip_sql("raw_last_name"))
    email = f"lower({strip_sql('raw_email')})"
    phone = null_tokens_sql(strip_sql("raw_phone"), EMPTY_PHONE_TOKENS)
    tagged = df.selectExpr(
        *raw, "id", f"{first} AS first_name", f"{last} AS last_name",
        f"concat({first}, ' ', {last}) AS full_name",
        f"CASE WHEN contains({email}, '@') AND contains({email}, '.') THEN {email} END AS email",
        f"{phone} AS phone",
        f"coalesce({title_sql(strip_sql('raw_city'))}, 'Unknown') AS city",
        f"coalesce({title_sql(strip_sql('raw_loyalty_tier'))}, 'Standard') AS loyalty_tier",
        "coalesce(CAST(raw_created_at AS TIMESTAMP_NTZ), updated_at) AS created_at",
        "updated_at",
        _reason_sql([("_has_required", MISSING_REQUIRED), ("_rank = 1", SUPERSEDED)]) + " AS reason",
    )
    return CleanResult(tagged, tuple(CUSTOMER_COLUMNS))


def clean_inventory(items: DataFrame) -> CleanResult:
    """Clean stock items (as ``scan_stock_pages`` gives them) per fetch date.

    A batch is one fetch date (the date of ``fetched_at``) with every item of
    every page fetched that day.  Rules, in order: both ids present;
    ``updated_at`` parses; ids stripped; the latest ``updated_at`` per fetch
    date, store and product is kept (ties by the greatest remaining text); both
    counts parse as numbers, a missing reorder level is 10, both must be at
    least 0, and both truncate toward zero.  The restock date is an ISO date or
    null.
    """
    cols = ["store_id", "product_id", "quantity_on_hand", "reorder_level", "last_restock_date", "updated_at"]
    raw = [f"raw_{c}" for c in cols]
    df = _keyed(items.selectExpr("page_id", "fetched_at", "position", *[f"`{c}` AS raw_{c}" for c in cols]),
                "(raw_store_id IS NOT NULL AND raw_product_id IS NOT NULL)",
                ["to_date(fetched_at)", strip_sql("raw_store_id"), strip_sql("raw_product_id")],
                ["page_id", "position"] + raw).selectExpr(
        "*",
        "to_date(fetched_at) AS fetch_date",
        f"{iso_timestamp_sql('raw_updated_at')} AS updated_at",
        f"{strip_sql('raw_store_id')} AS store_id",
        f"{strip_sql('raw_product_id')} AS product_id",
        "(raw_store_id IS NOT NULL AND raw_product_id IS NOT NULL) AS _has_required",
    )
    order = ["updated_at DESC"] + [f"raw_{c} DESC" for c in ("quantity_on_hand", "reorder_level",
                                                          "last_restock_date", "updated_at", "store_id",
                                                          "product_id")] + ["page_id DESC", "position DESC"]
    eligible = "(_has_required AND updated_at IS NOT NULL)"
    df = df.selectExpr("*", f"{_rank_sql(eligible, order)} AS _rank")
    qty = decimal_sql("raw_quantity_on_hand")
    reorder = f"coalesce({decimal_sql('raw_reorder_level')}, 10)"
    tagged = df.selectExpr(
        "page_id", "fetched_at", "position", *raw, "fetch_date", "store_id", "product_id",
        f"try_cast({qty} AS INT) AS quantity_on_hand",
        f"try_cast({reorder} AS INT) AS reorder_level",
        f"{iso_date_sql('raw_last_restock_date')} AS last_restock_date",
        "updated_at",
        _reason_sql([
            ("_has_required", MISSING_REQUIRED),
            ("updated_at IS NOT NULL", BAD_UPDATED_AT),
            ("_rank = 1", SUPERSEDED),
            (f"{qty} >= 0 AND {reorder} >= 0", BAD_QUANTITY),
        ]) + " AS reason",
    )
    return CleanResult(tagged, tuple(INVENTORY_COLUMNS))
