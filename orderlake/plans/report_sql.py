"""Independent SQL statements of the reports and tables, for DuckDB over the raw tables.

Each constant states in plain SQL what the matching query returns, over views
named after the raw tables (``customers``, ``order_headers``, ``order_items``,
``order_payments``, ``order_reviews``, ``products``, ``sellers``,
``product_category_name_translation``). The tests run them and compare.
"""

TRANSLATED_PRODUCTS = """
    SELECT p.product_id, CAST(p.product_weight_g AS INTEGER) AS product_weight_g,
           t.product_category_name_english AS category
    FROM products p JOIN product_category_name_translation t
      ON p.product_category = t.product_category_name
"""

DELIVERED_ORDERS = """
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           order_approved_at AS order_approved_timestamp, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM order_headers WHERE order_status = 'delivered'
"""

CLEAN_CUSTOMERS = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM customers
"""

CLEAN_ORDER_ITEMS = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST((price + freight_value) * order_item_id AS DECIMAL(18,2)) AS total_price
FROM order_items
"""

CLEAN_ORDER_PAYMENTS = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
"""

CLEAN_ORDER_REVIEWS = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
"""

CLEAN_ORDERS = DELIVERED_ORDERS

CLEAN_PRODUCTS = TRANSLATED_PRODUCTS

CLEAN_SELLERS = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
"""

ORDERS_PER_DAY = """
SELECT CAST(order_purchase_timestamp AS DATE) AS day, COUNT(*)::BIGINT AS orders
FROM order_headers WHERE order_status = 'delivered'
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_CITIES_BY_ORDERS = f"""
SELECT c.customer_city, COUNT(o.order_id)::BIGINT AS order_count
FROM customers c JOIN ({DELIVERED_ORDERS}) o ON c.customer_id = o.customer_id
GROUP BY 1 ORDER BY order_count DESC NULLS LAST, customer_city ASC NULLS FIRST LIMIT 10
"""

CATEGORY_SALES_RANKED = f"""
WITH totals AS (
    SELECT tp.category, SUM(i.price) AS raw_total
    FROM order_items i JOIN ({TRANSLATED_PRODUCTS}) tp ON i.product_id = tp.product_id
    GROUP BY tp.category)
SELECT category, CAST(ROUND(raw_total, 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(RANK() OVER (ORDER BY raw_total DESC NULLS LAST) AS INTEGER) AS rank
FROM totals
"""

CATEGORY_SALES_WITH_OTHERS = f"""
WITH ranked AS ({CATEGORY_SALES_RANKED})
SELECT category, total_sales FROM ranked WHERE rank <= 15
UNION
SELECT 'Others', CAST(ROUND(SUM(total_sales), 2) AS DECIMAL(38,2)) FROM ranked WHERE rank > 15
ORDER BY total_sales DESC NULLS LAST, category
"""

CATEGORY_SALES_WITH_OTHERS_UPPER = f"""
WITH ranked AS (
    SELECT category, total_sales,
           RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS rrank
    FROM ({CATEGORY_SALES_RANKED}))
SELECT UPPER(category) AS category, total_sales FROM ranked WHERE rrank <= 15
UNION ALL
SELECT 'OTHERS', CAST(ROUND(SUM(total_sales), 2) AS DECIMAL(38,2)) FROM ranked WHERE rrank > 15
ORDER BY total_sales DESC NULLS LAST, category
"""

TOP_CATEGORIES = f"""
SELECT category FROM ({CATEGORY_SALES_RANKED})
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST LIMIT 5
"""

CATEGORY_SALES_BY_MONTH = f"""
WITH pairs AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS year_month, tp.category,
           (i.price + i.freight_value) * i.order_item_id AS total_price
    FROM order_headers o
    JOIN order_items i ON o.order_id = i.order_id
    JOIN ({TRANSLATED_PRODUCTS}) tp ON i.product_id = tp.product_id
    WHERE o.order_status = 'delivered'
      AND strftime(o.order_purchase_timestamp, '%Y-%m') >= '2017-01'
      AND tp.category IN ({TOP_CATEGORIES}))
SELECT year_month,
  CAST(ROUND(SUM(CASE WHEN category LIKE 'health_%' THEN total_price END), 2) AS DECIMAL(38,2)) AS health_beauty,
  CAST(ROUND(SUM(CASE WHEN category LIKE 'watches_%' THEN total_price END), 2) AS DECIMAL(38,2)) AS watches_gifts,
  CAST(ROUND(SUM(CASE WHEN category = 'bed_bath_table' THEN total_price END), 2) AS DECIMAL(38,2)) AS bed_bath_table,
  CAST(ROUND(SUM(CASE WHEN category = 'sports_leisure' THEN total_price END), 2) AS DECIMAL(38,2)) AS sports_leisure,
  CAST(ROUND(SUM(CASE WHEN category LIKE 'computer_%' THEN total_price END), 2) AS DECIMAL(38,2))
    AS computer_accessories
FROM pairs GROUP BY year_month ORDER BY year_month
"""


def _city_stats(first: str, first_col: str, min_orders: int) -> str:
    return f"""
WITH pairs AS (
    SELECT c.customer_city,
           date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.{first_col} AS DATE)) AS d1,
           date_diff('day', CAST(o.{first_col} AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS d2,
           date_diff('day', CAST(o.order_delivered_customer_date AS DATE),
                     CAST(o.order_estimated_delivery_date AS DATE)) AS d3
    FROM ({DELIVERED_ORDERS}) o JOIN customers c ON o.customer_id = c.customer_id)
SELECT customer_city,
       CAST(SUM(d1) AS DOUBLE) / COUNT(d1) AS {first},
       CAST(SUM(d2) AS DOUBLE) / COUNT(d2) AS deliver_days,
       CAST(SUM(d3) AS DOUBLE) / COUNT(d3) AS delay_days
FROM pairs GROUP BY customer_city HAVING COUNT(*) >= {min_orders}
ORDER BY {first} + deliver_days + delay_days ASC NULLS FIRST, customer_city ASC NULLS FIRST
"""


def city_delivery_stats_sql(min_orders: int = 911) -> str:
    return _city_stats("carrier_days", "order_delivered_carrier_date", min_orders)


def city_approval_stats_sql(min_orders: int = 911) -> str:
    return _city_stats("approve_days", "order_approved_timestamp", min_orders)


CITY_DELIVERY_STATS = city_delivery_stats_sql()
CITY_APPROVAL_STATS = city_approval_stats_sql()

TOP_CATEGORIES_BY_AVG_PRICE = """
SELECT p.product_category,
       CAST(SUM(i.price + i.freight_value) AS DOUBLE) / COUNT(i.price + i.freight_value) AS avg_total_price
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.product_category IS NOT NULL
GROUP BY 1 ORDER BY avg_total_price DESC NULLS LAST, product_category ASC NULLS FIRST LIMIT 10
"""

TOP_CATEGORIES_BY_REVIEWS = """
SELECT t.product_category_name_english AS category, COUNT(r.review_score)::BIGINT AS total_reviews
FROM order_reviews r
JOIN order_items i ON r.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
JOIN product_category_name_translation t ON p.product_category = t.product_category_name
WHERE t.product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY total_reviews DESC, category ASC LIMIT 10
"""

KPIS = f"""
SELECT (SELECT COUNT(DISTINCT product_id) FROM ({TRANSLATED_PRODUCTS}))::BIGINT AS number_of_products,
       (SELECT COUNT(DISTINCT customer_unique_id) FROM customers)::BIGINT AS number_of_customers,
       (SELECT COUNT(DISTINCT review_id) FROM order_reviews)::BIGINT AS number_of_reviews,
       (SELECT COUNT(DISTINCT customer_id) FROM customers)::BIGINT AS number_of_orders
"""

BATCH_ROW_COUNTS = """
SELECT 'customers' AS table_name, load_date, COUNT(*)::BIGINT AS row_count FROM customers GROUP BY load_date
UNION ALL SELECT 'order_headers', load_date, COUNT(*) FROM order_headers GROUP BY load_date
UNION ALL SELECT 'order_items', load_date, COUNT(*) FROM order_items GROUP BY load_date
UNION ALL SELECT 'order_payments', load_date, COUNT(*) FROM order_payments GROUP BY load_date
UNION ALL SELECT 'order_reviews', load_date, COUNT(*) FROM order_reviews GROUP BY load_date
"""

TABLE_PREVIEW = """
SELECT * FROM order_headers
ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, load_date NULLS FIRST, order_status NULLS FIRST,
         order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
         order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
         order_estimated_delivery_date NULLS FIRST
LIMIT 20
"""


def _first_arrival(source: str, compare: list[str], columns: str) -> str:
    keys = ", ".join(compare)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in compare)
    return f"""
WITH s AS ({source}),
     f AS (SELECT {keys}, MIN(load_date) AS first_date FROM s GROUP BY {keys})
SELECT {columns} FROM s WHERE EXISTS (
    SELECT 1 FROM f WHERE {on} AND s.load_date = f.first_date)
"""


INCREMENTAL_CUSTOMERS = _first_arrival(
    "SELECT * FROM customers",
    ["customer_id"],
    "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state",
)

INCREMENTAL_ORDER_ITEMS = _first_arrival(
    "SELECT * FROM order_items",
    ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, "
    "CAST((price + freight_value) * order_item_id AS DECIMAL(18,2)) AS total_price",
)

INCREMENTAL_ORDER_PAYMENTS = _first_arrival(
    "SELECT * FROM order_payments",
    ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "order_id, payment_sequential, payment_type, payment_installments, payment_value",
)

INCREMENTAL_ORDERS = _first_arrival(
    "SELECT * FROM order_headers WHERE order_status = 'delivered'",
    ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
     "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at AS order_approved_timestamp, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date",
)

INCREMENTAL_ORDER_REVIEWS = _first_arrival(
    "SELECT * FROM order_reviews",
    ["review_id", "order_id", "review_score", "review_comment_title", "review_creation_date",
     "review_answer_timestamp"],
    "review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, "
    "review_answer_timestamp",
)


# ---- loads and audits ---------------------------------------------------------------

# Batch-fed tables: (processed name, raw name, first-arrival statement keeping load_date).
_BATCH = [
    ("customers", "customers", _first_arrival(
        "SELECT * FROM customers", ["customer_id"], "load_date")),
    ("order_items", "order_items", _first_arrival(
        "SELECT * FROM order_items",
        ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
        "load_date")),
    ("order_payments", "order_payments", _first_arrival(
        "SELECT * FROM order_payments",
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"], "load_date")),
    ("orders", "order_headers", _first_arrival(
        "SELECT * FROM order_headers WHERE order_status = 'delivered'",
        ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
         "order_delivered_customer_date", "order_estimated_delivery_date"], "load_date")),
    ("order_reviews", "order_reviews", _first_arrival(
        "SELECT * FROM order_reviews",
        ["review_id", "order_id", "review_score", "review_comment_title", "review_creation_date",
         "review_answer_timestamp"], "load_date")),
]

FULL_LOAD = f"""
SELECT 'customers' AS table_name, COUNT(*)::BIGINT AS rows_written FROM customers
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'order_payments', COUNT(*) FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*) FROM order_reviews
UNION ALL SELECT 'orders', COUNT(*) FROM order_headers WHERE order_status = 'delivered'
UNION ALL SELECT 'products', COUNT(*) FROM ({TRANSLATED_PRODUCTS})
UNION ALL SELECT 'sellers', COUNT(*) FROM sellers
"""

EXPORT_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS rows_written FROM {t}" for t in [
        "customers", "order_headers", "order_items", "order_payments", "order_reviews", "products", "sellers",
        "product_category_name_translation"]
)

INCREMENTAL_BACKFILL = " UNION ALL ".join(
    f"""SELECT b.load_date, '{name}' AS table_name,
           CASE WHEN b.load_date = (SELECT MIN(load_date) FROM {raw}) THEN 'created' ELSE 'appended' END AS status,
           COALESCE(x.n, 0)::BIGINT AS rows_written
    FROM (SELECT DISTINCT load_date FROM {raw}) b
    LEFT JOIN (SELECT load_date, COUNT(*) AS n FROM ({fa}) GROUP BY load_date) x ON b.load_date = x.load_date"""
    for name, raw, fa in _BATCH
)

# The single-batch load applies the latest batch date present in every batch-fed table.
_LOAD_DAY = "(SELECT MAX(load_date) FROM (" + " INTERSECT ".join(
    f"SELECT DISTINCT load_date FROM {raw}" for _, raw, _ in _BATCH) + "))"

INCREMENTAL_LOAD = " UNION ALL ".join(
    [f"""SELECT '{name}' AS table_name,
           CASE WHEN NOT EXISTS (SELECT 1 FROM {raw} WHERE load_date = {_LOAD_DAY})
                THEN 'skipped'
                WHEN (SELECT MIN(load_date) FROM {raw}) = {_LOAD_DAY}
                THEN 'created' ELSE 'appended' END AS status,
           CASE WHEN NOT EXISTS (SELECT 1 FROM {raw} WHERE load_date = {_LOAD_DAY})
                THEN 0
                ELSE (SELECT COUNT(*) FROM ({fa}) x WHERE x.load_date = {_LOAD_DAY})
           END::BIGINT AS rows_written"""
     for name, raw, fa in _BATCH]
    + [f"SELECT 'products', 'replaced', (SELECT COUNT(*) FROM ({TRANSLATED_PRODUCTS}))::BIGINT",
       "SELECT 'sellers', 'replaced', (SELECT COUNT(*) FROM sellers)::BIGINT"]
)


def _reconcile(name: str, full: str, incremental: str) -> str:
    return f"""SELECT '{name}' AS table_name,
        (SELECT COUNT(*) FROM ({full}))::BIGINT AS full_rows,
        (SELECT COUNT(*) FROM ({incremental}))::BIGINT AS incremental_rows,
        (SELECT COUNT(*) FROM (({full}) EXCEPT ALL ({incremental})))::BIGINT AS only_in_full,
        (SELECT COUNT(*) FROM (({incremental}) EXCEPT ALL ({full})))::BIGINT AS only_in_incremental"""


LOAD_RECONCILIATION = " UNION ALL ".join([
    _reconcile("customers", CLEAN_CUSTOMERS, INCREMENTAL_CUSTOMERS),
    _reconcile("order_items", CLEAN_ORDER_ITEMS, INCREMENTAL_ORDER_ITEMS),
    _reconcile("order_payments", CLEAN_ORDER_PAYMENTS, INCREMENTAL_ORDER_PAYMENTS),
    _reconcile("order_reviews", CLEAN_ORDER_REVIEWS, INCREMENTAL_ORDER_REVIEWS),
    _reconcile("orders", CLEAN_ORDERS, INCREMENTAL_ORDERS),
])

PUBLISH_REPORTS = f"""
SELECT 'orders_per_day' AS report_name, (SELECT COUNT(*) FROM ({ORDERS_PER_DAY}))::BIGINT AS rows_written
UNION ALL SELECT 'order_per_city', (SELECT COUNT(*) FROM ({TOP_CITIES_BY_ORDERS}))
UNION ALL SELECT 'categorywise_total_sales', (SELECT COUNT(*) FROM ({CATEGORY_SALES_WITH_OTHERS}))
UNION ALL SELECT 'product_category_sales_by_month', (SELECT COUNT(*) FROM ({CATEGORY_SALES_BY_MONTH}))
UNION ALL SELECT 'city_by_delivery_time_stats', (SELECT COUNT(*) FROM ({CITY_DELIVERY_STATS}))
UNION ALL SELECT 'kpis', 1
"""

ORDERS_PER_DAY_STREAM = f"""
SELECT CAST(order_purchase_timestamp AS DATE) AS day, COUNT(*)::BIGINT AS orders
FROM ({INCREMENTAL_ORDERS}) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CATEGORY_SALES_STREAM = f"""
SELECT tp.category, CAST(ROUND(SUM(i.price), 2) AS DECIMAL(38,2)) AS total_sales
FROM ({INCREMENTAL_ORDER_ITEMS}) i JOIN ({TRANSLATED_PRODUCTS}) tp ON i.product_id = tp.product_id
GROUP BY tp.category
"""


def _bulk_load_sql() -> str:
    """A table loads (all its rows) only when no row breaks a declared constraint."""
    from orderlake.specs import RAW_TABLES

    parts = []
    for name, spec in RAW_TABLES.items():
        checks = [f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in spec.not_null]
        checks += [f"COUNT(*) FILTER (WHERE length({c}) > {n})" for c, n in spec.max_length.items()]
        if spec.primary_key:
            k = spec.primary_key
            checks.append(f"(SELECT COUNT(*) FROM (SELECT {k} FROM {name} WHERE {k} IS NOT NULL "
                          f"GROUP BY 1 HAVING COUNT(*) > 1))")
        bad = " + ".join(checks) or "0"
        parts.append(f"""SELECT '{name}' AS table_name,
            CASE WHEN {bad} = 0 THEN 'loaded' ELSE 'rejected' END AS status,
            (CASE WHEN {bad} = 0 THEN COUNT(*) ELSE 0 END)::BIGINT AS rows_loaded
        FROM {name}""")
    return " UNION ALL ".join(parts)


BULK_LOAD_DATABASE = _bulk_load_sql()

# The same published reports over the incrementally stored tables: each raw table is
# replaced by its stored rows (first arrivals; delivered orders only).
PUBLISH_REPORTS_INCREMENTAL = f"""
WITH customers AS ({_first_arrival("SELECT * FROM customers", ["customer_id"], "*")}),
order_headers AS ({_first_arrival(
    "SELECT * FROM order_headers WHERE order_status = 'delivered'",
    ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
     "order_delivered_customer_date", "order_estimated_delivery_date"], "*")}),
order_items AS ({_first_arrival(
    "SELECT * FROM order_items",
    ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"], "*")}),
order_reviews AS ({_first_arrival(
    "SELECT * FROM order_reviews",
    ["review_id", "order_id", "review_score", "review_comment_title", "review_creation_date",
     "review_answer_timestamp"], "*")})
SELECT * FROM ({PUBLISH_REPORTS})
"""

CUSTOMERS_AS_TEXT = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       CAST(load_date AS VARCHAR) AS load_date
FROM customers
"""

LATEST_PAYMENT_BATCH = f"SELECT * FROM order_payments WHERE load_date = {_LOAD_DAY}"

CONSTRAINT_CHECK = """
SELECT 'order_headers' AS table_name, 'not_null' AS rule, 'order_id' AS column_name,
       COUNT(*) FILTER (WHERE order_id IS NULL)::BIGINT AS violations FROM order_headers
UNION ALL SELECT 'order_headers', 'not_null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'customers', 'not_null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'customer_unique_id', COUNT(*) FILTER (WHERE customer_unique_id IS NULL) FROM customers
UNION ALL SELECT 'order_items', 'not_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_payments', 'not_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_payments
UNION ALL SELECT 'order_reviews', 'not_null', 'review_id', COUNT(*) FILTER (WHERE review_id IS NULL) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'not_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_reviews
UNION ALL SELECT 'products', 'not_null', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'sellers', 'not_null', 'seller_id', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM sellers
UNION ALL SELECT 'order_headers', 'primary_key', 'order_id',
    (SELECT COUNT(*) FROM (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'customers', 'primary_key', 'customer_id',
    (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'products', 'primary_key', 'product_id',
    (SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'customers', 'max_length', 'customer_state', COUNT(*) FILTER (WHERE length(customer_state) > 2) FROM customers
UNION ALL SELECT 'sellers', 'max_length', 'seller_state', COUNT(*) FILTER (WHERE length(seller_state) > 2) FROM sellers
"""

BY_QUERY = {
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_order_items": CLEAN_ORDER_ITEMS,
    "clean_order_payments": CLEAN_ORDER_PAYMENTS,
    "clean_order_reviews": CLEAN_ORDER_REVIEWS,
    "clean_orders": CLEAN_ORDERS,
    "clean_products": CLEAN_PRODUCTS,
    "clean_sellers": CLEAN_SELLERS,
    "orders_per_day": ORDERS_PER_DAY,
    "top_cities_by_orders": TOP_CITIES_BY_ORDERS,
    "category_sales_ranked": CATEGORY_SALES_RANKED,
    "category_sales_with_others": CATEGORY_SALES_WITH_OTHERS,
    "category_sales_with_others_upper": CATEGORY_SALES_WITH_OTHERS_UPPER,
    "top_categories": TOP_CATEGORIES,
    "category_sales_by_month": CATEGORY_SALES_BY_MONTH,
    "city_delivery_stats": CITY_DELIVERY_STATS,
    "city_approval_stats": CITY_APPROVAL_STATS,
    "top_categories_by_avg_price": TOP_CATEGORIES_BY_AVG_PRICE,
    "top_categories_by_reviews": TOP_CATEGORIES_BY_REVIEWS,
    "kpis": KPIS,
    "batch_row_counts": BATCH_ROW_COUNTS,
    "table_preview": TABLE_PREVIEW,
    "constraint_check": CONSTRAINT_CHECK,
    "incremental_customers": INCREMENTAL_CUSTOMERS,
    "incremental_order_items": INCREMENTAL_ORDER_ITEMS,
    "incremental_order_payments": INCREMENTAL_ORDER_PAYMENTS,
    "incremental_orders": INCREMENTAL_ORDERS,
    "incremental_order_reviews": INCREMENTAL_ORDER_REVIEWS,
    "refresh_products": CLEAN_PRODUCTS,
    "refresh_sellers": CLEAN_SELLERS,
    "customers_stream_ingest": INCREMENTAL_CUSTOMERS,
    "orders_stream_ingest": INCREMENTAL_ORDERS,
    "order_items_stream_ingest": INCREMENTAL_ORDER_ITEMS,
    "order_payments_stream_ingest": INCREMENTAL_ORDER_PAYMENTS,
    "order_reviews_stream_ingest": INCREMENTAL_ORDER_REVIEWS,
    "reviews_csv_round_trip": "SELECT * FROM order_reviews",
    "full_load": FULL_LOAD,
    "full_load_dates": FULL_LOAD,
    "full_load_mapped": FULL_LOAD,
    "mirror_processed_csv": FULL_LOAD,
    "export_tables": EXPORT_TABLES,
    "incremental_backfill": INCREMENTAL_BACKFILL,
    "incremental_load": INCREMENTAL_LOAD,
    "load_reconciliation": LOAD_RECONCILIATION,
    "publish_reports": PUBLISH_REPORTS,
    "orders_per_day_stream": ORDERS_PER_DAY_STREAM,
    "category_sales_stream": CATEGORY_SALES_STREAM,
    "bulk_load_database": BULK_LOAD_DATABASE,
    "publish_reports_incremental": PUBLISH_REPORTS_INCREMENTAL,
    "read_csv_inferred": "SELECT * FROM product_category_name_translation",
    "read_csv_strings": CUSTOMERS_AS_TEXT,
    "read_load_batch": LATEST_PAYMENT_BATCH,
    "write_compacted": "SELECT * FROM order_items",
}
