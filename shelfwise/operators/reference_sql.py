"""Reference SQL of the queries, for DuckDB over the raw tables.

Each constant is one statement over views named after the raw tables
(``pos_sales``, ``product_docs``, ``crm_customers``, ``stock_pages``,
``feed_checkpoints``, ``run_log``).  They restate what the Spark jobs compute
in a second engine, and the tests compare the two.  The shared CTEs below spell
out the cleaning rules once; each statement picks the ones it needs.
"""

from __future__ import annotations

from shelfwise.functions import duck as D

SALES_FIELDS = ("sale_id", "sale_date", "store_id", "product_id", "customer_id", "quantity",
                "unit_price", "discount", "total_amount", "payment_method", "updated_at")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "brand", "cost_price", "retail_price",
                  "is_active", "updated_at")
STOCK_FIELDS = ("store_id", "product_id", "quantity_on_hand", "reorder_level", "last_restock_date", "updated_at")

_PAY = D.strip("payment_method")

# Sales lines with null tokens, then every line tagged with its removal reason.
SALES_TAGGED_CTE = f"""
sales_lines AS (
  SELECT {", ".join(f"{D.null_tokens(c)} AS {c}" for c in SALES_FIELDS)}, file_name, landed_at
  FROM pos_sales),
sales_parsed AS (
  SELECT *, {D.iso_ts("updated_at")} AS ts, {D.strip("sale_id")} AS sid, {D.strip("store_id")} AS st,
         {D.strip("product_id")} AS pid,
         (sale_id IS NOT NULL AND sale_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL) AS has_req
  FROM sales_lines),
sales_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY (has_req AND ts IS NOT NULL), CASE WHEN has_req AND ts IS NOT NULL THEN sid END
      ORDER BY ts DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in SALES_FIELDS if c != "sale_id")},
               file_name DESC NULLS LAST, landed_at DESC NULLS LAST) AS rk
  FROM sales_parsed),
sales_typed AS (
  SELECT *, {D.dec("quantity", 20, 10)} AS q, {D.dec("unit_price", 20, 10)} AS p,
         CAST(least(greatest(coalesce({D.dec("discount", 20, 10)}, 0), 0), 1) AS DECIMAL(11,10)) AS d,
         {D.dec("total_amount")} AS g, {D.iso_date("sale_date")} AS sdate
  FROM sales_ranked),
sales_tagged AS (
  SELECT sid AS sale_id, sdate AS sale_date, st AS store_id, pid AS product_id, customer_id,
         CAST(trunc(q) AS INTEGER) AS quantity, CAST(p AS DECIMAL(12,2)) AS unit_price,
         CAST(d AS DECIMAL(5,2)) AS discount,
         CAST(CASE WHEN g > 0 THEN round_even(g, 2)
                   ELSE round_even(CAST(trunc(q) AS INTEGER) * CAST(p AS DECIMAL(18,6)) * CAST(1 - d AS DECIMAL(8,6)), 2)
              END AS DECIMAL(12,2)) AS total_amount,
         CASE WHEN upper({_PAY}) IN ('CARD', 'CASH', 'QR', 'ONLINE') THEN upper({_PAY}) ELSE 'OTHER' END AS payment_method,
         ts AS updated_at, file_name, landed_at, q AS raw_q, p AS raw_p,
         CASE WHEN NOT has_req THEN 'missing_required'
              WHEN ts IS NULL THEN 'bad_updated_at'
              WHEN rk <> 1 THEN 'superseded'
              WHEN sdate IS NULL THEN 'bad_sale_date'
              WHEN NOT coalesce(q > 0 AND p > 0, false) THEN 'bad_quantity_or_price' END AS reason
  FROM sales_typed),
sales_valid AS (
  SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity, unit_price, discount, total_amount,
         payment_method, updated_at
  FROM sales_tagged WHERE reason IS NULL)"""

# Product records from the catalog documents (text values as JSON spells them).
PRODUCT_RECORDS_CTE = f"""
doc_json AS (
  SELECT doc_id, file_name, received_at,
         CASE WHEN json_valid(body) THEN
              CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$')
                   WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'
                   THEN json_extract(body, '$.products') END END AS recs
  FROM product_docs),
doc_elems AS (
  SELECT doc_id, file_name, received_at, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i, recs
  FROM doc_json WHERE recs IS NOT NULL),
product_records AS (
  SELECT doc_id, file_name, received_at, CAST(i AS INTEGER) AS position,
         {", ".join(f"json_extract_string(recs, '$[' || i || '].{c}') AS {c}" for c in PRODUCT_FIELDS)}
  FROM doc_elems)"""


def _products_tagged(batch_expr: str) -> str:
    """Product records tagged per batch (``batch_expr`` names each record's batch)."""
    return f"""
product_parsed AS (
  SELECT *, {D.iso_ts("updated_at")} AS ts, {D.strip("product_id")} AS pid,
         (product_id IS NOT NULL AND product_name IS NOT NULL) AS has_req
  FROM product_records),
product_batched AS (SELECT *, {batch_expr} AS batch FROM product_parsed),
product_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY batch, (has_req AND ts IS NOT NULL), CASE WHEN has_req AND ts IS NOT NULL THEN pid END
      ORDER BY ts DESC NULLS LAST, received_at DESC NULLS LAST, doc_id DESC NULLS LAST,
               position DESC NULLS LAST) AS rk
  FROM product_batched WHERE batch IS NOT NULL),
product_tagged AS (
  SELECT batch, pid AS product_id, {D.title(D.strip("product_name"))} AS product_name,
         coalesce({D.title(D.strip("category"))}, 'Uncategorized') AS category,
         coalesce({D.strip("brand")}, 'Generic') AS brand,
         CAST(coalesce({D.dec("cost_price")}, 0) AS DECIMAL(12,2)) AS cost_price,
         CAST({D.dec("retail_price")} AS DECIMAL(12,2)) AS retail_price,
         NOT coalesce(lower({D.strip("is_active")}) IN ('false', '0'), false) AS is_active,
         ts AS updated_at,
         CASE WHEN NOT has_req THEN 'missing_required'
              WHEN ts IS NULL THEN 'bad_updated_at'
              WHEN rk <> 1 THEN 'superseded'
              WHEN NOT coalesce({D.dec("retail_price")} > 0 AND coalesce({D.dec("cost_price")}, 0) >= 0, false)
              THEN 'bad_price' END AS reason
  FROM product_ranked)"""


PRODUCTS_ONE_BATCH_CTE = PRODUCT_RECORDS_CTE + "," + _products_tagged("'all'")

_PRODUCTS_MARK = "(SELECT max(last_extracted_at) FROM feed_checkpoints WHERE source_name = 'products_json')"

# The product dimension: batch A (at or before the products checkpoint) loaded
# first, then batch B (after it) merged over it.
PRODUCT_DIM_CTE = PRODUCT_RECORDS_CTE + "," + _products_tagged(
    f"CASE WHEN {_PRODUCTS_MARK} IS NULL AND ts IS NOT NULL THEN 'B' WHEN ts <= {_PRODUCTS_MARK} THEN 'A' "
    f"WHEN ts > {_PRODUCTS_MARK} THEN 'B' END") + f""",
product_valid AS (SELECT * FROM product_tagged WHERE reason IS NULL),
dim_products AS (
  SELECT product_id, product_name, category, brand, cost_price, retail_price,
         CAST(retail_price - cost_price AS DECIMAL(12,2)) AS margin_amount,
         coalesce({D.div_round("(retail_price - cost_price) * 100", "retail_price", 2, 18)}, 0) AS margin_pct,
         is_active, updated_at
  FROM product_valid
  WHERE batch = 'B' OR product_id NOT IN (SELECT product_id FROM product_valid WHERE batch = 'B'))"""

# The sales fact: cleaned sales costed from the product dimension.
SALES_FACT_CTE = SALES_TAGGED_CTE + "," + PRODUCT_DIM_CTE + """,
fct_sales AS (
  SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.customer_id, s.quantity, s.unit_price, s.discount,
         s.total_amount,
         CAST(round(s.quantity * coalesce(CAST(p.cost_price AS DECIMAL(20,10)), s.unit_price * 0.7), 2)
              AS DECIMAL(12,2)) AS cost_amount,
         CAST(round(s.total_amount - s.quantity * coalesce(CAST(p.cost_price AS DECIMAL(20,10)), s.unit_price * 0.7), 2)
              AS DECIMAL(12,2)) AS profit_amount,
         s.payment_method, s.updated_at
  FROM sales_valid s LEFT JOIN dim_products p ON s.product_id = p.product_id)"""

# Stock items, cleaned per fetch date, and the snapshot table they make.
STOCK_TAGGED_CTE = f"""
stock_items AS (
  SELECT page_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, CAST(pos - 1 AS INTEGER) AS position,
         {", ".join(f"items[pos].{c} AS {c}" for c in STOCK_FIELDS)}
  FROM (SELECT page_id, fetched_at, items, unnest(range(1, len(items) + 1)) AS pos FROM stock_pages)),
stock_parsed AS (
  SELECT *, CAST(fetched_at AS DATE) AS fetch_date, {D.iso_ts("updated_at")} AS ts,
         {D.strip("store_id")} AS st, {D.strip("product_id")} AS pid,
         (store_id IS NOT NULL AND product_id IS NOT NULL) AS has_req
  FROM stock_items),
stock_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY (has_req AND ts IS NOT NULL), CASE WHEN has_req AND ts IS NOT NULL THEN fetch_date END,
                   CASE WHEN has_req AND ts IS NOT NULL THEN st END, CASE WHEN has_req AND ts IS NOT NULL THEN pid END
      ORDER BY ts DESC NULLS LAST, quantity_on_hand DESC NULLS LAST, reorder_level DESC NULLS LAST,
               last_restock_date DESC NULLS LAST, updated_at DESC NULLS LAST, store_id DESC NULLS LAST,
               product_id DESC NULLS LAST, page_id DESC, position DESC) AS rk
  FROM stock_parsed),
stock_tagged AS (
  SELECT fetch_date, st AS store_id, pid AS product_id,
         CAST(trunc({D.dec("quantity_on_hand")}) AS INTEGER) AS quantity_on_hand,
         CAST(trunc(coalesce({D.dec("reorder_level")}, 10)) AS INTEGER) AS reorder_level,
         {D.iso_date("last_restock_date")} AS last_restock_date, ts AS updated_at,
         CASE WHEN NOT has_req THEN 'missing_required'
              WHEN ts IS NULL THEN 'bad_updated_at'
              WHEN rk <> 1 THEN 'superseded'
              WHEN NOT coalesce({D.dec("quantity_on_hand")} >= 0 AND coalesce({D.dec("reorder_level")}, 10) >= 0, false)
              THEN 'bad_quantity' END AS reason
  FROM stock_ranked),
snapshots AS (
  SELECT fetch_date AS snapshot_date, store_id, product_id, quantity_on_hand, reorder_level, last_restock_date,
         updated_at
  FROM stock_tagged WHERE reason IS NULL)"""

CLEAN_SALES_SQL = f"WITH {SALES_TAGGED_CTE} SELECT * FROM sales_valid"

CLEAN_PRODUCTS_SQL = f"""WITH {PRODUCTS_ONE_BATCH_CTE}
SELECT product_id, product_name, category, brand, cost_price, retail_price, is_active, updated_at
FROM product_tagged WHERE reason IS NULL"""

CLEAN_INVENTORY_SQL = f"""WITH {STOCK_TAGGED_CTE}
SELECT fetch_date, store_id, product_id, quantity_on_hand, reorder_level, last_restock_date, updated_at
FROM stock_tagged WHERE reason IS NULL"""

APPEND_SNAPSHOTS_SQL = f"WITH {STOCK_TAGGED_CTE} SELECT * FROM snapshots"

UPSERT_PRODUCTS_SQL = f"WITH {PRODUCT_DIM_CTE} SELECT * FROM dim_products"

UPSERT_SALES_SQL = f"WITH {SALES_FACT_CTE} SELECT * FROM fct_sales"

SCAN_SALES_FILES_SQL = f"""WITH {SALES_TAGGED_CTE.split("sales_parsed AS")[0].rstrip().rstrip(",")}
SELECT {", ".join(SALES_FIELDS)}, file_name FROM sales_lines"""

SCAN_STOCK_PAGES_SQL = f"""WITH {STOCK_TAGGED_CTE.split("stock_parsed AS")[0].rstrip().rstrip(",")}
SELECT * FROM stock_items"""

SCAN_PRODUCT_DOCS_SQL = f"""WITH {PRODUCT_RECORDS_CTE}
SELECT doc_id, position, {", ".join(PRODUCT_FIELDS)} FROM product_records"""

_BASKETS = "SELECT {by}, sale_id, sum(total_amount) AS a, sum(quantity) AS q FROM fct_sales GROUP BY ALL"

MART_DAILY_SALES_SQL = f"""WITH {SALES_FACT_CTE},
b AS ({_BASKETS.format(by="sale_date")}),
d AS (SELECT sale_date, sum(a) AS rev, count(*) AS orders, sum(q) AS items FROM b GROUP BY sale_date),
c AS (SELECT sale_date, count(DISTINCT customer_id) AS uc FROM fct_sales WHERE customer_id IS NOT NULL GROUP BY 1),
w AS (
  SELECT d.*, coalesce(c.uc, 0) AS uc,
         sum(rev) OVER (PARTITION BY date_trunc('month', d.sale_date) ORDER BY d.sale_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         lag(rev) OVER (ORDER BY d.sale_date) AS prev
  FROM d LEFT JOIN c ON d.sale_date = c.sale_date)
SELECT sale_date, CAST(rev AS DECIMAL(14,2)) AS total_revenue, CAST(orders AS BIGINT) AS total_orders,
       CAST(items AS BIGINT) AS total_items_sold, CAST(uc AS BIGINT) AS unique_customers,
       {D.div_round("rev", "orders")} AS avg_order_value, CAST(run AS DECIMAL(14,2)) AS running_monthly_revenue,
       CAST(prev AS DECIMAL(14,2)) AS prev_day_revenue,
       CASE WHEN prev > 0 THEN {D.div_round("(rev - prev) * 100", "prev")} ELSE CAST(0 AS DECIMAL(18,2)) END
         AS dod_growth_pct
FROM w ORDER BY sale_date"""

_STORES_CTE = f"""{SALES_TAGGED_CTE},
{STOCK_TAGGED_CTE},
dim_stores AS (
  SELECT store_id, 'Store ' || store_id AS store_name, 'Central City' AS city, 'Central Region' AS region
  FROM (SELECT store_id FROM sales_valid UNION SELECT store_id FROM stock_tagged WHERE reason IS NULL))"""

DISCOVER_STORES_SQL = f"WITH {_STORES_CTE} SELECT * FROM dim_stores"

MART_STORE_SALES_SQL = f"""WITH {SALES_FACT_CTE},
{STOCK_TAGGED_CTE},
dim_stores AS (
  SELECT store_id, 'Store ' || store_id AS store_name, 'Central City' AS city
  FROM (SELECT store_id FROM sales_valid UNION SELECT store_id FROM stock_tagged WHERE reason IS NULL)),
b AS (SELECT store_id, sale_id, sum(total_amount) AS a, sum(profit_amount) AS p, sum(quantity) AS q
      FROM fct_sales GROUP BY ALL),
s AS (SELECT store_id, sum(a) AS rev, sum(p) AS prof, count(*) AS orders, sum(q) AS items FROM b GROUP BY 1),
w AS (SELECT s.*, sum(rev) OVER () AS total_all, dense_rank() OVER (ORDER BY rev DESC) AS rnk FROM s)
SELECT w.store_id, coalesce(d.store_name, 'Store ' || w.store_id) AS store_name, coalesce(d.city, 'Unknown') AS city,
       CAST(rev AS DECIMAL(14,2)) AS total_revenue, CAST(prof AS DECIMAL(14,2)) AS total_profit,
       CAST(orders AS BIGINT) AS orders_count, CAST(items AS BIGINT) AS items_sold,
       {D.div_round("rev", "orders")} AS avg_order_value, CAST(rnk AS INTEGER) AS revenue_rank,
       {D.pct("rev", "total_all")} AS store_revenue_share_pct
FROM w LEFT JOIN dim_stores d ON w.store_id = d.store_id"""

MART_PRODUCT_SALES_SQL = f"""WITH {SALES_FACT_CTE},
t AS (SELECT product_id, sum(quantity) AS u, sum(total_amount) AS r, sum(cost_amount) AS c, sum(profit_amount) AS p
      FROM fct_sales GROUP BY 1),
j AS (SELECT t.product_id, coalesce(d.product_name, 'Unknown Product') AS product_name,
             coalesce(d.category, 'General') AS category, coalesce(d.brand, 'Generic') AS brand,
             CAST(u AS BIGINT) AS units_sold, CAST(r AS DECIMAL(14,2)) AS total_revenue,
             CAST(c AS DECIMAL(14,2)) AS total_cost, CAST(p AS DECIMAL(14,2)) AS total_profit
      FROM t LEFT JOIN dim_products d ON t.product_id = d.product_id),
w AS (SELECT j.*, dense_rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS rnk,
             sum(total_revenue) OVER (PARTITION BY category) AS cat_total FROM j)
SELECT product_id, product_name, category, brand, units_sold, total_revenue, total_cost, total_profit,
       CASE WHEN total_revenue > 0 THEN {D.div_round("total_profit * 100", "total_revenue")}
            ELSE CAST(0 AS DECIMAL(18,2)) END AS profit_margin_pct,
       CAST(rnk AS INTEGER) AS category_rank, {D.pct("total_revenue", "cat_total")} AS category_revenue_share_pct
FROM w"""

MART_AVERAGE_CHECK_SQL = f"""WITH {SALES_FACT_CTE},
b AS ({_BASKETS.format(by="store_id, sale_date")}),
d AS (SELECT store_id, sale_date, count(*) AS n, sum(a) AS total, min(a) AS mn, max(a) AS mx FROM b GROUP BY ALL),
d2 AS (SELECT *, {D.div_round("total", "n", 2, 10)} AS avg_check FROM d),
s AS (SELECT store_id, sum(avg_check) AS ssum, count(*) AS days FROM d2 GROUP BY 1)
SELECT d2.store_id, sale_date, CAST(n AS BIGINT) AS orders_count, avg_check AS avg_check_amount,
       CAST(mn AS DECIMAL(10,2)) AS min_check_amount, CAST(mx AS DECIMAL(10,2)) AS max_check_amount,
       {D.div_round("ssum", "days", 2, 10)} AS store_overall_avg_check,
       {D.div_round("avg_check * days - ssum", "days", 2, 10)} AS check_deviation_from_avg
FROM d2 JOIN s ON d2.store_id = s.store_id"""

MART_TOP_PRODUCTS_SQL = f"""WITH {SALES_FACT_CTE},
t AS (SELECT product_id, sum(quantity) AS u, sum(total_amount) AS r FROM fct_sales GROUP BY 1),
j AS (SELECT t.product_id, coalesce(d.product_name, 'Product ' || t.product_id) AS product_name,
             coalesce(d.category, 'General') AS category, CAST(u AS BIGINT) AS units_sold,
             CAST(r AS DECIMAL(14,2)) AS total_revenue
      FROM t LEFT JOIN dim_products d ON t.product_id = d.product_id),
w AS (SELECT j.*, dense_rank() OVER (ORDER BY total_revenue DESC) AS overall_rank,
             row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS rank_in_category
      FROM j)
SELECT category, CAST(rank_in_category AS INTEGER) AS rank_in_category, product_id, product_name, units_sold,
       total_revenue, CAST(overall_rank AS INTEGER) AS overall_rank
FROM w WHERE rank_in_category <= 5"""

MART_INVENTORY_BALANCE_SQL = f"""WITH {SALES_FACT_CTE},
{STOCK_TAGGED_CTE},
dim_stores AS (
  SELECT store_id, 'Store ' || store_id AS store_name
  FROM (SELECT store_id FROM sales_valid UNION SELECT store_id FROM stock_tagged WHERE reason IS NULL)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id
                                              ORDER BY snapshot_date DESC, updated_at DESC) AS rn FROM snapshots)
  WHERE rn = 1),
vel AS (SELECT store_id, product_id, sum(quantity) AS units FROM fct_sales
        WHERE sale_date >= DATE '2026-07-01' - INTERVAL 30 DAY GROUP BY ALL),
j AS (
  SELECT l.store_id, l.product_id, coalesce(s.store_name, 'Store ' || l.store_id) AS store_name,
         coalesce(p.product_name, 'Product ' || l.product_id) AS product_name,
         coalesce(p.category, 'General') AS category, l.quantity_on_hand, l.reorder_level,
         coalesce({D.div_round("v.units", "30")}, CAST(0 AS DECIMAL(18,2))) AS v
  FROM latest l LEFT JOIN vel v ON l.store_id = v.store_id AND l.product_id = v.product_id
  LEFT JOIN dim_stores s ON l.store_id = s.store_id LEFT JOIN dim_products p ON l.product_id = p.product_id)
SELECT store_id, product_id, store_name, product_name, category, quantity_on_hand, reorder_level,
       v AS avg_daily_sales_30d,
       CASE WHEN v > 0 THEN {D.div_round("quantity_on_hand", "v", 1, 18)} ELSE CAST(999.0 AS DECIMAL(18,1)) END
         AS days_of_stock_remaining,
       CASE WHEN quantity_on_hand <= 0 THEN 'OUT_OF_STOCK' WHEN quantity_on_hand <= reorder_level THEN 'CRITICAL_LOW'
            WHEN v > 0 AND quantity_on_hand > v * 90 THEN 'OVERSTOCK' ELSE 'OPTIMAL' END AS stock_status,
       CAST(rank() OVER (PARTITION BY category ORDER BY quantity_on_hand DESC) AS INTEGER) AS category_stock_rank
FROM j"""


CRM_FIELDS = ("id", "first_name", "last_name", "email", "phone", "city", "loyalty_tier", "created_at", "updated_at")


def _customers_tagged(batch_expr: str) -> str:
    """CRM rows tagged per batch (``batch_expr`` names each row's batch)."""
    first, last = D.title(D.strip("first_name")), D.title(D.strip("last_name"))
    email = f"lower({D.strip('email')})"
    phone = D.strip("phone")
    return f"""
crm AS (SELECT {", ".join(CRM_FIELDS[:7])}, CAST(created_at AS TIMESTAMP) AS created_at,
               CAST(updated_at AS TIMESTAMP) AS updated_at FROM crm_customers),
cust_batched AS (
  SELECT *, {batch_expr} AS batch, {D.strip("id")} AS sid,
         (id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND updated_at IS NOT NULL) AS has_req
  FROM crm),
cust_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY batch, has_req, CASE WHEN has_req THEN sid END
      ORDER BY updated_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in CRM_FIELDS if c != "updated_at")})
      AS rk
  FROM cust_batched WHERE batch IS NOT NULL),
cust_tagged AS (
  SELECT batch, sid AS id, {first} AS first_name, {last} AS last_name, {first} || ' ' || {last} AS full_name,
         CASE WHEN contains({email}, '@') AND contains({email}, '.') THEN {email} END AS email,
         CASE WHEN {phone} IN ('', 'nan', 'None') THEN NULL ELSE {phone} END AS phone,
         coalesce({D.title(D.strip("city"))}, 'Unknown') AS city,
         coalesce({D.title(D.strip("loyalty_tier"))}, 'Standard') AS loyalty_tier,
         coalesce(created_at, updated_at) AS created_at, updated_at,
         CASE WHEN NOT has_req THEN 'missing_required' WHEN rk <> 1 THEN 'superseded' END AS reason
  FROM cust_ranked)"""


_CUSTOMERS_MARK = "(SELECT max(last_extracted_at) FROM feed_checkpoints WHERE source_name = 'customers_postgres')"

CUSTOMER_DIM_CTE = _customers_tagged(
    f"CASE WHEN {_CUSTOMERS_MARK} IS NULL AND updated_at IS NOT NULL THEN 'B' "
    f"WHEN updated_at <= {_CUSTOMERS_MARK} THEN 'A' WHEN updated_at > {_CUSTOMERS_MARK} THEN 'B' END") + """,
cust_valid AS (SELECT * FROM cust_tagged WHERE reason IS NULL),
dim_customers AS (
  SELECT b.id AS customer_id, b.full_name, b.email, b.phone, b.city, b.loyalty_tier,
         coalesce(a.created_at, b.created_at) AS created_at, b.updated_at
  FROM (SELECT * FROM cust_valid WHERE batch = 'B') b
  LEFT JOIN (SELECT * FROM cust_valid WHERE batch = 'A') a ON a.id = b.id
  UNION ALL
  SELECT id, full_name, email, phone, city, loyalty_tier, created_at, updated_at FROM cust_valid
  WHERE batch = 'A' AND id NOT IN (SELECT id FROM cust_valid WHERE batch = 'B'))"""

CLEAN_CUSTOMERS_SQL = f"""WITH {_customers_tagged("'all'")}
SELECT id, first_name, last_name, full_name, email, phone, city, loyalty_tier, created_at, updated_at
FROM cust_tagged WHERE reason IS NULL"""

UPSERT_CUSTOMERS_SQL = f"WITH {CUSTOMER_DIM_CTE} SELECT * FROM dim_customers"

SCAN_CRM_CUSTOMERS_SQL = f"""SELECT {", ".join(CRM_FIELDS[:7])}, CAST(created_at AS TIMESTAMP) AS created_at,
       CAST(updated_at AS TIMESTAMP) AS updated_at
FROM crm_customers
WHERE {_CUSTOMERS_MARK} IS NULL OR updated_at > {_CUSTOMERS_MARK}"""

DUPLICATE_CUSTOMER_EMAILS_SQL = f"""WITH {_customers_tagged("'all'")},
e AS (SELECT DISTINCT email, id FROM cust_tagged WHERE reason IS NULL AND email IS NOT NULL)
SELECT email, CAST(count(*) AS BIGINT) AS customers, list_sort(list(id)) AS customer_ids
FROM e GROUP BY email HAVING count(*) >= 2"""

QUALITY_METRICS_SQL = f"""WITH {SALES_TAGGED_CTE}, {PRODUCTS_ONE_BATCH_CTE}, {_customers_tagged("'all'")},
{STOCK_TAGGED_CTE}
SELECT 'sales_csv' AS feed, count(*) AS input_count, count_if(reason IS NULL) AS valid_count,
       count_if(reason = 'superseded') AS duplicate_count,
       count_if(reason IS NOT NULL AND reason <> 'superseded') AS dropped_count,
       CAST(coalesce(sum(CASE WHEN reason IS NULL THEN total_amount END), 0) AS DECIMAL(18,2)) AS total_sales_volume,
       CAST(coalesce(sum(CASE WHEN reason IS NULL THEN quantity END), 0) AS BIGINT) AS total_items_sold,
       CAST(NULL AS BIGINT) AS active_products_count, CAST(NULL AS BIGINT) AS valid_emails_count,
       CAST(NULL AS BIGINT) AS total_stock_units
FROM sales_tagged
UNION ALL
SELECT 'products_json', count(*), count_if(reason IS NULL), count_if(reason = 'superseded'),
       count_if(reason IS NOT NULL AND reason <> 'superseded'), NULL, NULL,
       count_if(reason IS NULL AND is_active), NULL, NULL
FROM product_tagged
UNION ALL
SELECT 'customers_postgres', count(*), count_if(reason IS NULL), count_if(reason = 'superseded'),
       count_if(reason IS NOT NULL AND reason <> 'superseded'), NULL, NULL, NULL,
       count_if(reason IS NULL AND email IS NOT NULL), NULL
FROM cust_tagged
UNION ALL
SELECT 'inventory_api', count(*), count_if(reason IS NULL), count_if(reason = 'superseded'),
       count_if(reason IS NOT NULL AND reason <> 'superseded'), NULL, NULL, NULL, NULL,
       CAST(coalesce(sum(CASE WHEN reason IS NULL THEN quantity_on_hand END), 0) AS BIGINT)
FROM stock_tagged"""

PAYMENT_MIX_DAILY_SQL = f"""WITH {SALES_FACT_CTE},
b AS ({_BASKETS.format(by="sale_date, payment_method")}),
p AS (SELECT sale_date, payment_method, count(*) AS orders, sum(a) AS revenue FROM b GROUP BY ALL),
d AS (SELECT sale_date, sum(revenue) AS day_total FROM p GROUP BY 1)
SELECT p.sale_date, payment_method, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       {D.pct("revenue", "day_total")} AS share_pct
FROM p JOIN d ON p.sale_date = d.sale_date"""

MONTHLY_SALES_SUMMARY_SQL = f"""WITH {SALES_FACT_CTE},
f AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM fct_sales),
b AS (SELECT sale_month, sale_id, sum(total_amount) AS a, sum(quantity) AS q FROM f GROUP BY ALL),
m AS (SELECT sale_month, sum(a) AS revenue, count(*) AS orders, sum(q) AS items FROM b GROUP BY 1),
c AS (SELECT sale_month, count(DISTINCT customer_id) AS customers FROM f WHERE customer_id IS NOT NULL GROUP BY 1),
w AS (SELECT m.*, coalesce(c.customers, 0) AS customers, lag(revenue) OVER (ORDER BY m.sale_month) AS prev
      FROM m LEFT JOIN c ON m.sale_month = c.sale_month)
SELECT sale_month, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(items AS BIGINT) AS items, CAST(customers AS BIGINT) AS customers,
       {D.div_round("revenue", "orders")} AS avg_order_value,
       CASE WHEN prev > 0 THEN {D.div_round("(revenue - prev) * 100", "prev")} ELSE CAST(0 AS DECIMAL(18,2)) END
         AS mom_growth_pct
FROM w"""

REVENUE_ROLLUP_SQL = f"""WITH {SALES_FACT_CTE},
f AS (SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month, s.store_id,
             coalesce(p.category, 'General') AS category, s.total_amount, s.profit_amount, s.quantity
      FROM fct_sales s LEFT JOIN dim_products p ON s.product_id = p.product_id)
SELECT CAST(3 - bit_count(grouping(sale_month, store_id, category)) AS INTEGER) AS level, sale_month, store_id,
       category, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, CAST(sum(profit_amount) AS DECIMAL(18,2)) AS profit,
       CAST(sum(quantity) AS BIGINT) AS units
FROM f GROUP BY ROLLUP (sale_month, store_id, category)"""

CATEGORY_DAILY_TREND_SQL = f"""WITH {SALES_FACT_CTE},
d AS (SELECT coalesce(p.category, 'General') AS category, s.sale_date, sum(s.total_amount) AS revenue
      FROM fct_sales s LEFT JOIN dim_products p ON s.product_id = p.product_id GROUP BY ALL),
w AS (SELECT *, sum(revenue) OVER r AS s7, count(*) OVER r AS n7 FROM d
      WINDOW r AS (PARTITION BY category ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
SELECT category, sale_date, CAST(revenue AS DECIMAL(18,2)) AS revenue, {D.div_round("s7", "7")} AS avg_7d,
       CAST(n7 AS INTEGER) AS days_with_sales_7d
FROM w"""

TOP_PRODUCTS_PER_STORE_SQL = f"""WITH {SALES_FACT_CTE},
t AS (SELECT store_id, product_id, sum(quantity) AS units, sum(total_amount) AS revenue FROM fct_sales GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY units DESC, revenue DESC, product_id) AS rank FROM t)
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM r WHERE rank <= 3"""

DISCOUNT_EFFECT_SQL = f"""WITH {SALES_FACT_CTE},
t AS (SELECT discount, count(*) AS lines, sum(quantity) AS units, sum(total_amount) AS revenue,
             sum(profit_amount) AS profit FROM fct_sales GROUP BY 1)
SELECT discount, CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(profit AS DECIMAL(18,2)) AS profit,
       CASE WHEN revenue > 0 THEN {D.div_round("profit * 100", "revenue")} END AS margin_pct
FROM t"""

LOSS_MAKING_PRODUCTS_SQL = f"""WITH {SALES_FACT_CTE},
t AS (SELECT product_id, count(*) AS lines, count_if(coalesce(profit_amount < 0, false)) AS loss_lines,
             sum(CASE WHEN profit_amount < 0 THEN profit_amount END) AS loss_amount FROM fct_sales GROUP BY 1)
SELECT product_id, CAST(lines AS BIGINT) AS lines, CAST(loss_lines AS BIGINT) AS loss_lines,
       CAST(loss_amount AS DECIMAL(18,2)) AS loss_amount, {D.pct("loss_lines", "lines")} AS loss_line_pct,
       product_id NOT IN (SELECT product_id FROM dim_products) AS unknown_product
FROM t WHERE loss_lines > 0"""

STORE_MISSING_DAYS_SQL = f"""WITH {SALES_FACT_CTE},
d AS (SELECT DISTINCT store_id, sale_date FROM fct_sales),
g AS (SELECT store_id, sale_date, lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS nxt FROM d)
SELECT store_id, CAST(unnest(generate_series(sale_date + 1, nxt - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date,
       CAST(nxt - sale_date - 1 AS INTEGER) AS gap_length
FROM g WHERE nxt - sale_date > 1"""

BASKET_SIZE_HISTOGRAM_SQL = f"""WITH {SALES_FACT_CTE},
b AS ({_BASKETS.format(by="store_id, sale_date")}),
h AS (SELECT store_id, a, CAST(a - (((a % 50.00) + 50.00) % 50.00) AS DECIMAL(14,2)) AS bucket_start FROM b)
SELECT store_id, bucket_start, CAST(count(*) AS BIGINT) AS baskets, CAST(sum(a) AS DECIMAL(18,2)) AS amount
FROM h GROUP BY ALL"""

CUSTOMER_RFM_SQL = f"""WITH {SALES_FACT_CTE},
b AS (SELECT customer_id, sale_date, sale_id, sum(total_amount) AS a FROM fct_sales
      WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       CAST(date_diff('day', max(sale_date), DATE '2026-07-01') AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(a) AS DECIMAL(18,2)) AS monetary
FROM b GROUP BY customer_id"""

LOYALTY_TIER_SALES_SQL = f"""WITH {SALES_FACT_CTE}, {CUSTOMER_DIM_CTE},
b AS (SELECT customer_id, sale_id, sum(total_amount) AS a FROM fct_sales GROUP BY ALL),
j AS (SELECT b.*, c.loyalty_tier, c.city FROM b LEFT JOIN dim_customers c ON b.customer_id = c.customer_id)
SELECT loyalty_tier, city, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(a) AS DECIMAL(18,2)) AS revenue,
       {D.div_round("sum(a)", "count(*)")} AS avg_order_value
FROM j GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {SALES_FACT_CTE},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS m FROM fct_sales
      WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM m GROUP BY 1),
j AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.m) AS INTEGER) AS month_offset
      FROM m JOIN c ON m.customer_id = c.customer_id),
a AS (SELECT cohort_month, month_offset, count(*) AS active FROM j GROUP BY ALL),
z AS (SELECT cohort_month, count(*) AS size FROM c GROUP BY 1)
SELECT a.cohort_month, month_offset, CAST(size AS BIGINT) AS cohort_size, CAST(active AS BIGINT) AS active_customers,
       CAST({D.pct("active", "size")} AS DECIMAL(5,2)) AS retention_pct
FROM a JOIN z ON a.cohort_month = z.cohort_month"""

ROLLING_SALES_VELOCITY_SQL = f"""WITH {SALES_FACT_CTE},
d AS (SELECT store_id, product_id, sale_date, sum(quantity) AS units FROM fct_sales GROUP BY ALL),
w AS (SELECT *, sum(units) OVER (PARTITION BY store_id, product_id ORDER BY sale_date
                                 RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS u30 FROM d)
SELECT store_id, product_id, sale_date, CAST(units AS BIGINT) AS units, CAST(u30 AS BIGINT) AS units_30d,
       {D.div_round("u30", "30")} AS velocity
FROM w"""

STOCK_LEVEL_CHANGES_SQL = f"""WITH {STOCK_TAGGED_CTE},
w AS (SELECT *, lag(snapshot_date) OVER p AS prev_snapshot_date, lag(quantity_on_hand) OVER p AS prev_quantity
      FROM snapshots WINDOW p AS (PARTITION BY store_id, product_id ORDER BY snapshot_date))
SELECT store_id, product_id, snapshot_date, quantity_on_hand, prev_snapshot_date, prev_quantity,
       CAST(quantity_on_hand - prev_quantity AS INTEGER) AS change,
       CASE WHEN prev_snapshot_date IS NULL THEN NULL
            ELSE coalesce(last_restock_date > prev_snapshot_date, false) END AS restocked
FROM w"""

STOCKOUT_HISTORY_SQL = f"""WITH {STOCK_TAGGED_CTE},
s AS (SELECT *, quantity_on_hand = 0 AS is_out,
             row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date) AS i FROM snapshots),
o AS (SELECT store_id, product_id,
             i - row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date) AS run
      FROM s WHERE is_out),
r AS (SELECT store_id, product_id, max(n) AS longest FROM
        (SELECT store_id, product_id, run, count(*) AS n FROM o GROUP BY ALL) GROUP BY ALL)
SELECT s.store_id, s.product_id, CAST(count(*) AS BIGINT) AS snapshots, CAST(count_if(coalesce(is_out, false)) AS BIGINT) AS out_snapshots,
       min(CASE WHEN is_out THEN snapshot_date END) AS first_out_date,
       max(CASE WHEN is_out THEN snapshot_date END) AS last_out_date,
       CAST(coalesce(max(r.longest), 0) AS INTEGER) AS longest_out_run
FROM s LEFT JOIN r ON s.store_id = r.store_id AND s.product_id = r.product_id
GROUP BY s.store_id, s.product_id"""

DUPLICATE_SALES_REPORT_SQL = f"""WITH {SALES_TAGGED_CTE.split("sales_parsed AS")[0].rstrip().rstrip(",")},
d AS (SELECT {D.strip("sale_id")} AS sid, ({", ".join(SALES_FIELDS)}) AS v, file_name,
             {D.iso_ts("updated_at")} AS ts
      FROM sales_lines WHERE sale_id IS NOT NULL)
SELECT sid AS sale_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT v) AS BIGINT) AS versions,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files, min(ts) AS first_updated_at, max(ts) AS last_updated_at
FROM d GROUP BY sid HAVING count(*) > 1"""

LATE_ROWS_REPORT_SQL = f"""WITH {SALES_TAGGED_CTE.split("sales_parsed AS")[0].rstrip().rstrip(",")},
t AS (SELECT file_name, CAST(landed_at AS TIMESTAMP) AS landed_at, {D.iso_ts("updated_at")} AS ts FROM sales_lines),
p AS (SELECT landed_at, max(ts) AS mx FROM t GROUP BY 1),
m AS (SELECT landed_at, max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM p)
SELECT file_name, min(t.landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(coalesce(ts <= mark, false)) AS BIGINT) AS late_rows, min(CASE WHEN ts <= mark THEN ts END) AS oldest_late_at
FROM t JOIN m ON t.landed_at = m.landed_at GROUP BY file_name"""

RUN_HISTORY_SQL = """SELECT run_id, run_type, status, started_at, finished_at, duration_seconds, rows_extracted,
       rows_loaded, error_message
FROM run_log ORDER BY started_at DESC, run_id DESC LIMIT 20"""

RUN_RELIABILITY_SQL = """SELECT CAST(date_trunc('week', started_at) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS runs,
       CAST(count_if(status = 'SUCCESS') AS BIGINT) AS succeeded, CAST(count_if(status = 'FAILED') AS BIGINT) AS failed,
       CAST(count_if(status = 'RUNNING' OR finished_at IS NULL) AS BIGINT) AS unfinished,
       CAST(count_if(run_type = 'FULL') AS BIGINT) AS full_runs,
       CAST(quantile_disc(duration_seconds, 0.5) AS DECIMAL(8,2)) AS median_duration_seconds,
       CAST(max(duration_seconds) AS DECIMAL(8,2)) AS max_duration_seconds,
       CAST(coalesce(sum(CASE WHEN status = 'SUCCESS' THEN rows_loaded END), 0) AS BIGINT) AS rows_loaded
FROM run_log GROUP BY 1"""

ORACLES = {
    "scan_sales_files": SCAN_SALES_FILES_SQL,
    "scan_product_docs": SCAN_PRODUCT_DOCS_SQL,
    "scan_stock_pages": SCAN_STOCK_PAGES_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_inventory": CLEAN_INVENTORY_SQL,
    "append_snapshots": APPEND_SNAPSHOTS_SQL,
    "upsert_products": UPSERT_PRODUCTS_SQL,
    "upsert_sales": UPSERT_SALES_SQL,
    "discover_stores": DISCOVER_STORES_SQL,
    "mart_daily_sales": MART_DAILY_SALES_SQL,
    "mart_store_sales": MART_STORE_SALES_SQL,
    "mart_product_sales": MART_PRODUCT_SALES_SQL,
    "mart_average_check": MART_AVERAGE_CHECK_SQL,
    "mart_top_products": MART_TOP_PRODUCTS_SQL,
    "mart_inventory_balance": MART_INVENTORY_BALANCE_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "upsert_customers": UPSERT_CUSTOMERS_SQL,
    "scan_crm_customers": SCAN_CRM_CUSTOMERS_SQL,
    "duplicate_customer_emails": DUPLICATE_CUSTOMER_EMAILS_SQL,
    "quality_metrics": QUALITY_METRICS_SQL,
    "payment_mix_daily": PAYMENT_MIX_DAILY_SQL,
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY_SQL,
    "revenue_rollup": REVENUE_ROLLUP_SQL,
    "category_daily_trend": CATEGORY_DAILY_TREND_SQL,
    "top_products_per_store": TOP_PRODUCTS_PER_STORE_SQL,
    "discount_effect": DISCOUNT_EFFECT_SQL,
    "loss_making_products": LOSS_MAKING_PRODUCTS_SQL,
    "store_missing_days": STORE_MISSING_DAYS_SQL,
    "basket_size_histogram": BASKET_SIZE_HISTOGRAM_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "loyalty_tier_sales": LOYALTY_TIER_SALES_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "rolling_sales_velocity": ROLLING_SALES_VELOCITY_SQL,
    "stock_level_changes": STOCK_LEVEL_CHANGES_SQL,
    "stockout_history": STOCKOUT_HISTORY_SQL,
    "duplicate_sales_report": DUPLICATE_SALES_REPORT_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "run_history": RUN_HISTORY_SQL,
    "run_reliability": RUN_RELIABILITY_SQL,
}
