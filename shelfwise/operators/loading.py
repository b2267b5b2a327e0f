"""Star-schema loads as DataFrame functions: each takes the current table and a
cleaned batch and returns the new table.

Upserts never join the whole target to the whole batch.  Target rows the batch
does not touch are found with an anti join on the key (the batch is the small
side and is broadcast when the optimizer measures it small), and only the
preserved columns of updated rows are looked up in the target.  Facts keep
their natural keys and declare no foreign keys, so every dimension lookup is a
left join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arith import div_round_sql
from shelfwise.functions.parse import ts_literal
from shelfwise.operators.cleaning import MONEY
from shelfwise.operators.ranking import global_positions

CUSTOMER_DIM_COLUMNS = ["customer_id", "full_name", "email", "phone", "city", "loyalty_tier",
                        "created_at", "updated_at"]
PRODUCT_DIM_COLUMNS = ["product_id", "product_name", "category", "brand", "cost_price",
                       "retail_price", "margin_amount", "margin_pct", "is_active", "updated_at"]
STORE_DIM_COLUMNS = ["store_id", "store_name", "city", "region"]
FACT_COLUMNS = ["sale_id", "sale_date", "store_id", "product_id", "customer_id", "quantity",
                "unit_price", "discount", "total_amount", "cost_amount", "profit_amount",
                "payment_method", "updated_at"]
SNAPSHOT_COLUMNS = ["snapshot_date", "store_id", "product_id", "quantity_on_hand", "reorder_level",
                    "last_restock_date", "updated_at"]

# Placeholder attributes of a store first seen in a feed.
NEW_STORE_CITY = "Central City"
NEW_STORE_REGION = "Central Region"
# Share of the unit price taken as unit cost when the product is unknown.
UNKNOWN_PRODUCT_COST_SHARE = "0.7"


def split_at_checkpoint(df: DataFrame, ts: Column | str, checkpoint: dt.datetime | None
                        ) -> tuple[DataFrame, DataFrame]:
    """Rows at or before ``checkpoint`` and rows after it; a null time is in neither.

    With no checkpoint every dated row is in the second part.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    if checkpoint is None:
        return df.where(F.lit(False)), df.where(t.isNotNull())
    mark = ts_literal(checkpoint)
    return df.where(t <= mark), df.where(t > mark)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], keep: tuple[str, ...] = (),
           guard: tuple[str, ...] = (), strict: bool = False, known: DataFrame | None = None, few: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``: the incoming row wins, nulls included.

    ``keep`` names target columns an update leaves as they were (for example
    ``created_at`` or a surrogate key).  With ``guard`` an incoming row replaces
    a stored one only when its ``guard`` columns, compared in order with nulls
    first, are equal or greater (``strict``: greater).  Target rows whose key is not in the batch are untouched and
    nothing is deleted.  A caller that has the target rows whose keys are in the batch gives them as ``known``; if they are
    ``few``, they are broadcast and neither table is shuffled.
    """
    cols = target.columns
    types = dict(target.dtypes)
    for c in keep:
        if c not in batch.columns:
            batch = batch.withColumn(c, F.lit(None).cast(types[c]))
    batch = batch.select(*cols)
    if not guard and not keep:
        untouched = target.join(batch.select(*keys), keys, "left_anti")
        return untouched.unionByName(batch)
    looked_up = list(dict.fromkeys((*keep, *guard)))
    spread = F.broadcast if few else lambda rows: rows
    stored = (target if known is None else known).select(
        *keys, F.lit(True).alias("_known"), *[F.col(c).alias(f"_old_{c}") for c in looked_up])
    joined = batch.join(spread(stored), keys, "left")
    if guard:
        new, old = F.struct(*guard), F.struct(*[F.col(f"_old_{c}").alias(c) for c in guard])
        joined = joined.where(F.col("_known").isNull() | (new > old if strict else new >= old))
    incoming = joined.select(*[
        F.coalesce(F.col(f"_old_{c}"), F.col(c)).alias(c) if c in keep else F.col(c) for c in cols])
    replaced = incoming if known is None else joined.where("_known")
    untouched = target.join(spread(replaced.select(*keys)), keys, "left_anti")
    return untouched.unionByName(incoming)


def product_dimension(products: DataFrame, money: str = MONEY) -> DataFrame:
    """Cleaned products with margin amount and margin percentage.

    ``margin_pct = (retail − cost) / retail × 100`` is rounded half away from
    zero from the exact decimals.  Values outside decimal(5,2) are kept and
    reported by the constraint check.
    """
    pct = div_round_sql("(retail_price - cost_price) * 100", "retail_price", 2, 18)
    return products.selectExpr(
        "product_id", "product_name", "category", "brand", "cost_price", "retail_price",
        f"CAST(retail_price - cost_price AS {money}) AS margin_amount",
        f"coalesce({pct}, CAST(0 AS DECIMAL(18,2))) AS margin_pct",
        "is_active", "updated_at")


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Cleaned customers in dimension form, keyed by ``customer_id``."""
    return customers.select(F.col("id").alias("customer_id"), *CUSTOMER_DIM_COLUMNS[1:])


def merge_customers(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert customers: every attribute is replaced except the creation time."""
    return upsert(dim, customer_dimension(batch) if "id" in batch.columns else batch,
                  ["customer_id"], keep=("created_at",) + (("customer_key",) if "customer_key" in dim.columns else ()))


def merge_products(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert products: every attribute of an incoming product is replaced."""
    incoming = product_dimension(batch) if "margin_pct" not in batch.columns else batch
    keep = ("product_key",) if "product_key" in dim.columns else ()
    return upsert(dim, incoming, ["product_id"], keep=keep)


def cost_sales(sales: DataFrame, products: DataFrame, keep: tuple[str, ...] = (),
               money: str = MONEY) -> DataFrame:
    """Cost cleaned sales from the product dimension as it stands now.

    The unit cost is the product's ``cost_price`` when ``product_id`` matches
    exactly, otherwise 70 % of the unit price.  ``cost_amount`` and
    ``profit_amount`` are computed exactly and rounded half away from zero to
    cents; the cost is fixed at load time.  Columns named in ``keep`` are
    carried through.
    """
    costs = products.selectExpr("product_id", "cost_price AS _unit_cost")
    line_cost = (f"(CAST(quantity AS DECIMAL(10,0)) * coalesce(CAST(_unit_cost AS DECIMAL(20,10)), "
                 f"unit_price * {UNKNOWN_PRODUCT_COST_SHARE}))")
    return sales.join(costs, "product_id", "left").selectExpr(
        "sale_id", "sale_date", "store_id", "product_id", "customer_id", "quantity", "unit_price",
        "discount", "total_amount",
        f"try_cast(round({line_cost}, 2) AS {money}) AS cost_amount",
        f"try_cast(round(total_amount - {line_cost}, 2) AS {money}) AS profit_amount",
        "payment_method", "updated_at", *keep)


def merge_sales(fact: DataFrame, batch: DataFrame, newer_or_equal: bool = False) -> DataFrame:
    """Upsert costed sales on ``sale_id``.

    By default the incoming row always wins, even when older.  With
    ``newer_or_equal`` a stored row is replaced only by one whose
    ``updated_at`` is equal or newer.
    """
    return upsert(fact, batch.select(*fact.columns), ["sale_id"],
                  guard=("updated_at",) if newer_or_equal else ())


def new_stores(existing: DataFrame, store_ids: DataFrame) -> DataFrame:
    """Store dimension rows for ids not yet in ``existing``, with placeholder
    attributes; existing stores are never updated."""
    ids = store_ids.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    fresh = ids.join(existing.select("store_id"), "store_id", "left_anti")
    return fresh.select("store_id", F.concat(F.lit("Store "), F.col("store_id")).alias("store_name"),
                        F.lit(NEW_STORE_CITY).alias("city"), F.lit(NEW_STORE_REGION).alias("region"))


def discover_stores(existing: DataFrame, *id_sources: DataFrame) -> DataFrame:
    """The store dimension after registering every store id in ``id_sources``."""
    ids = None
    for src in id_sources:
        part = src.select("store_id")
        ids = part if ids is None else ids.unionByName(part)
    return existing.select(*STORE_DIM_COLUMNS).unionByName(new_stores(existing, ids))


def snapshot_rows(inventory: DataFrame) -> DataFrame:
    """Cleaned inventory rows as snapshot rows dated by their fetch."""
    return inventory.select(F.col("fetch_date").alias("snapshot_date"), *SNAPSHOT_COLUMNS[1:])


def rows_not_stored(snapshots: DataFrame, batch: DataFrame) -> DataFrame:
    """Snapshot rows of ``batch`` whose date, store and product are not stored yet."""
    keys = ["snapshot_date", "store_id", "product_id"]
    return batch.join(snapshots.select(*keys), keys, "left_anti")


def append_snapshots(snapshots: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot table after appending ``batch``, skipping rows already stored."""
    return snapshots.select(*SNAPSHOT_COLUMNS).unionByName(
        rows_not_stored(snapshots, batch.select(*SNAPSHOT_COLUMNS)))


def assign_keys(existing: DataFrame, incoming: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Give rows of ``incoming`` not in ``existing`` new surrogate keys.

    New keys continue after the largest existing key, numbered in natural-key
    order, so they are distinct, larger than every earlier key and independent
    of partitioning or of how often the job runs.  Rows already keyed keep
    their key.  Returns ``incoming`` with ``key`` filled in.
    """
    known = existing.select(*natural, key)
    # One scalar: the largest key handed out so far.
    base = existing.agg(F.max(key)).first()[0] or 0
    matched = incoming.join(known, natural, "left")
    fresh = matched.where(F.col(key).isNull()).drop(key)
    order = [F.col(c).asc_nulls_first() for c in natural]
    numbered = global_positions(fresh, order, "_seq").withColumn(key, (F.lit(base) + F.col("_seq")).cast("long")).drop("_seq")
    return matched.where(F.col(key).isNotNull()).unionByName(numbered.select(*matched.columns))
