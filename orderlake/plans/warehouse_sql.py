"""The analyst tables in plain SQL over the raw tables, to compare the library's results with."""

ORDER_FACTS = """
WITH states AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date, min(load_date) AS since
    FROM order_headers GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY since DESC,
        order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
        order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
        order_estimated_delivery_date DESC NULLS LAST, order_status DESC NULLS LAST, customer_id DESC NULLS LAST) AS place
    FROM states
), lines AS (
    SELECT order_id, count(*) AS n, sum(price) AS price, sum(freight_value) AS freight
    FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM order_items) GROUP BY order_id
), paid AS (
    SELECT order_id, sum(payment_value) AS value
    FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM order_payments) GROUP BY order_id
), scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM order_reviews) GROUP BY order_id
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, coalesce(n, 0) AS item_count, price AS item_value, freight AS freight_value,
       value AS paid_value, score AS mean_review_score
FROM ranked LEFT JOIN lines USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN scores USING (order_id)
WHERE place = 1
"""

SELLER_SCORECARD = f"""
WITH facts AS ({ORDER_FACTS}), lines AS (SELECT DISTINCT * EXCLUDE (load_date) FROM order_items),
sales AS (SELECT seller_id, count(DISTINCT order_id) AS orders, sum(price) AS sales FROM lines GROUP BY seller_id),
rated AS (
    SELECT seller_id, avg(score) AS score,
           avg(CASE WHEN done::DATE > due::DATE THEN 1.0 WHEN done IS NOT NULL AND due IS NOT NULL THEN 0.0 END) AS late
    FROM (SELECT DISTINCT l.seller_id, l.order_id, f.order_delivered_customer_date AS done,
                 f.order_estimated_delivery_date AS due, f.mean_review_score AS score
          FROM lines l JOIN facts f USING (order_id))
    GROUP BY seller_id
)
SELECT seller_id, coalesce(orders, 0), sales, late, score
FROM (SELECT DISTINCT seller_id FROM sellers) LEFT JOIN sales USING (seller_id) LEFT JOIN rated USING (seller_id)
"""

CUSTOMER_RETENTION = """
WITH bought AS (
    SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM order_headers JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
), first AS (SELECT person, min(month) AS cohort FROM bought GROUP BY person)
SELECT cohort, date_diff('month', cohort, month), count(*) FROM bought JOIN first USING (person) GROUP BY ALL
"""

PRODUCT_SALES_RANKED = """
WITH sales AS (
    SELECT product_id, sum(price) AS total
    FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM order_items) WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, total AS total_sales, rank() OVER (ORDER BY total DESC NULLS LAST) AS sales_rank,
       sum(total) OVER (ORDER BY total DESC NULLS LAST) AS running_sales
FROM sales
"""

MONTHLY_SALES = f"""
WITH facts AS ({ORDER_FACTS})
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS year_month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum((l.price + l.freight_value) * l.order_item_id) AS total_sales
FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM order_items) l JOIN facts USING (order_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp >= '2017-01-01' GROUP BY 1
"""

KPI_HISTORY = """
WITH days AS (SELECT load_date FROM customers UNION SELECT load_date FROM order_reviews),
ids AS (
    SELECT 1 AS kind, customer_unique_id AS id, min(load_date) AS since FROM customers GROUP BY id
    UNION ALL SELECT 2, customer_id AS id, min(load_date) FROM customers GROUP BY id
    UNION ALL SELECT 3, review_id AS id, min(load_date) FROM order_reviews GROUP BY id
)
SELECT days.load_date, count(*) FILTER (kind = 1) AS number_of_customers, count(*) FILTER (kind = 2) AS number_of_orders,
       count(*) FILTER (kind = 3) AS number_of_reviews
FROM days LEFT JOIN ids ON since <= load_date GROUP BY days.load_date
"""
