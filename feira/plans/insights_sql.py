"""Restated SQL (DuckDB dialect) for the profiles and operational analyses.

Self-contained queries over the raw tables registered as views under their
own names, used to test the Spark plans.  They join row by row where the
Spark plans pre-aggregate.
"""

from feira.plans.reviews_sql import (ORDER_REVIEW_FACT, STAGED_CUSTOMERS, STAGED_ORDERS,
                                     STAGED_REVIEWS)
from feira.sources.schemas import RAW_SCHEMAS

TABLE_SHAPES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST({len(schema.fields)} AS INTEGER) AS column_count FROM {t}"
    for t, schema in RAW_SCHEMAS.items())

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls FROM {t}"
    for t, schema in RAW_SCHEMAS.items() for f in schema.fields)

_NUMERIC = ("IntegerType", "DoubleType", "LongType")

DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count({f.name}) AS count, "
    f"avg(CAST({f.name} AS DOUBLE)) AS mean, stddev_samp(CAST({f.name} AS DOUBLE)) AS stddev, "
    f"CAST(min({f.name}) AS DOUBLE) AS min, CAST(max({f.name}) AS DOUBLE) AS max FROM {t}"
    for t in ("order_items", "order_payments", "products")
    for f in RAW_SCHEMAS[t].fields if type(f.dataType).__name__ in _NUMERIC)

SELLER_DELIVERY_PERFORMANCE = f"""
WITH pairs AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
o AS (SELECT * FROM ({STAGED_ORDERS}) s
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
j AS (
    SELECT p.seller_id, p.order_id,
           CAST(o.order_delivered_customer_date AS DATE)
           - CAST(o.order_estimated_delivery_date AS DATE) >= 1 AS late
    FROM pairs p JOIN o ON o.order_id = p.order_id
)
SELECT seller_id, count(DISTINCT order_id) AS delivered_orders,
       count(DISTINCT order_id) FILTER (WHERE late) AS late_orders,
       count(DISTINCT order_id) FILTER (WHERE late) / count(DISTINCT order_id) AS late_share
FROM j GROUP BY seller_id
"""

ORDER_STATUS_BY_MONTH = f"""
SELECT last_day(CAST(order_purchase_timestamp AS DATE)) AS month_end_date, order_status,
       count(*) AS orders
FROM ({STAGED_ORDERS}) o GROUP BY ALL
"""

GEOLOCATION_ZIP_CENTROIDS = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS rows,
       count(DISTINCT (geolocation_lat, geolocation_lng))
           FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS points,
       avg(geolocation_lat) AS mean_lat, avg(geolocation_lng) AS mean_lng
FROM geolocation GROUP BY 1
"""

MONTHLY_BUYERS_EXACT = f"""
SELECT last_day(CAST(o.order_purchase_timestamp AS DATE)) AS month_end_date,
       count(DISTINCT c.customer_unique_id) AS buyers
FROM ({STAGED_ORDERS}) o JOIN ({STAGED_CUSTOMERS}) c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

REVIEW_COVERAGE_BY_MONTH = f"""
WITH o AS (
    SELECT DISTINCT order_id, last_day(CAST(order_purchase_timestamp AS DATE)) AS month_end_date
    FROM ({STAGED_ORDERS}) s
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT month_end_date, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM ({STAGED_REVIEWS}) r
                                           WHERE order_id IS NOT NULL)) AS reviewed_orders,
       reviewed_orders / delivered_orders AS coverage
FROM o GROUP BY 1
"""

FREIGHT_SHARE_BY_STATE = f"""
WITH l AS (SELECT DISTINCT * FROM order_items
           WHERE price IS NOT NULL AND freight_value IS NOT NULL),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered'),
j AS (
    SELECT s.iso_code, l.price, l.freight_value
    FROM l JOIN o ON o.order_id = l.order_id
    JOIN ({STAGED_CUSTOMERS}) c ON c.customer_id = o.customer_id
    JOIN states s ON s.iso_code = c.customer_state
)
SELECT iso_code, count(*) AS lines,
       CAST(round(sum(CAST(price AS DECIMAL(18,2))), 2) AS DOUBLE) AS price_total,
       CAST(round(sum(CAST(freight_value AS DECIMAL(18,2))), 2) AS DOUBLE) AS freight_total,
       CASE WHEN sum(CAST(price AS DECIMAL(18,2))) <> 0 THEN
           CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE)
           / CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) END AS freight_share
FROM j GROUP BY 1
"""

ORDER_DELIVERY_TIMELINE = f"""
SELECT order_id, customer_id, d AS order_purchase_date,
       CAST(d + CAST(5 - dayofweek(d) AS INTEGER) AS DATE) AS sales_week_end,
       last_day(d) AS month_end_date,
       CAST(CAST(order_delivered_customer_date AS DATE) - d AS INTEGER) AS delivery_days,
       CAST(delay AS INTEGER) AS delay_days,
       CASE WHEN delay <= 0 THEN 'ahead of time delivery'
            WHEN delay BETWEEN 1 AND 7 THEN 'delay 1-6 days'
            ELSE 'delay >= 7 days' END AS delivery_status
FROM (SELECT *, CAST(order_purchase_timestamp AS DATE) AS d,
             CAST(order_delivered_customer_date AS DATE)
             - CAST(order_estimated_delivery_date AS DATE) AS delay
      FROM ({STAGED_ORDERS}) s WHERE order_status = 'delivered') o
"""

ORDER_PAYMENT_RECONCILIATION = """
WITH i AS (
    SELECT order_id, round(sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))), 2) AS t
    FROM (SELECT DISTINCT * FROM order_items) x WHERE order_id IS NOT NULL GROUP BY 1
),
p AS (
    SELECT order_id, round(sum(CAST(payment_value AS DECIMAL(18,2))), 2) AS t
    FROM (SELECT DISTINCT * FROM order_payments) x WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.t AS DOUBLE) AS items_total,
       CAST(p.t AS DOUBLE) AS payments_total, CAST(p.t - i.t AS DOUBLE) AS difference
FROM i FULL OUTER JOIN p ON p.order_id = i.order_id
WHERE i.t IS NULL OR p.t IS NULL OR abs(p.t - i.t) > 0.01
"""

DELIVERED_ORDERS_DROPPED = """
WITH c AS (SELECT DISTINCT order_id FROM shop_orders
           WHERE order_status = 'delivered' AND order_id IS NOT NULL),
f AS (
    SELECT order_id,
           order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL) AS has_lines,
           order_id IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL) AS has_payments,
           order_id IN (SELECT i.order_id FROM order_items i
                        JOIN products p ON p.product_id = i.product_id
                        JOIN category_translation t
                          ON t.product_category_name = p.product_category_name
                        WHERE i.order_id IS NOT NULL) AS has_translated_line
    FROM c
)
SELECT * FROM f WHERE NOT (has_lines AND has_payments AND has_translated_line)
"""

UNTRANSLATED_CATEGORIES = """
WITH p AS (
    SELECT * FROM products
    WHERE product_category_name IS NULL
       OR product_category_name NOT IN (SELECT product_category_name FROM category_translation)
)
SELECT p.product_category_name, count(DISTINCT p.product_id) AS products,
       count(i.product_id) AS lines
FROM p LEFT JOIN order_items i ON i.product_id = p.product_id
GROUP BY 1
"""

CUSTOMERS_UNKNOWN_STATE = f"""
SELECT customer_state, count(*) AS customers FROM ({STAGED_CUSTOMERS}) c
WHERE customer_state IS NULL OR customer_state NOT IN (SELECT iso_code FROM states)
GROUP BY 1
"""

LATE_DELIVERY_BY_STATE = f"""
WITH r AS (
    SELECT last_day(CAST(o.order_purchase_timestamp AS DATE)) AS month_end_date, s.iso_code,
           CAST(o.order_delivered_customer_date AS DATE)
           - CAST(o.order_estimated_delivery_date AS DATE) >= 1 AS late
    FROM ({STAGED_ORDERS}) o
    JOIN ({STAGED_CUSTOMERS}) c ON c.customer_id = o.customer_id
    JOIN states s ON s.iso_code = c.customer_state
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT month_end_date, iso_code, count(*) AS orders,
       count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM r GROUP BY ALL
"""

REVIEW_SCORE_BY_CATEGORY = f"""
WITH oc AS (
    SELECT DISTINCT i.order_id, t.product_category_name_english AS category
    FROM order_items i JOIN products p ON p.product_id = i.product_id
    JOIN category_translation t ON t.product_category_name = p.product_category_name
),
j AS (
    SELECT oc.category, r.review_score FROM ({STAGED_REVIEWS}) r
    JOIN oc ON oc.order_id = r.order_id WHERE r.review_score BETWEEN 1 AND 5
)
SELECT category, count(*) AS reviews,
       sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(*)) // (2 * count(*)))
           / 100.0 AS avg_score
FROM j GROUP BY 1
"""

REVIEW_RESPONSE_TIME = f"""
WITH r AS (
    SELECT last_day(CAST(review_creation_date AS DATE)) AS month_end_date,
           review_answer_timestamp IS NOT NULL AS answered,
           CAST(review_answer_timestamp AS DATE) - CAST(review_creation_date AS DATE) AS days
    FROM ({STAGED_REVIEWS}) s
)
SELECT month_end_date, count(*) AS reviews, count(*) FILTER (WHERE answered) AS answered,
       CASE WHEN count(days) > 0 THEN sign(sum(days))
            * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100.0 END
           AS avg_answer_days,
       CAST(max(days) AS INTEGER) AS max_answer_days
FROM r GROUP BY 1
"""

PAYMENT_MIX_BY_MONTH = f"""
WITH m AS (SELECT DISTINCT order_id, last_day(CAST(order_purchase_timestamp AS DATE)) AS month_end_date
           FROM ({STAGED_ORDERS}) s),
p AS (SELECT DISTINCT * FROM order_payments)
SELECT m.month_end_date, p.payment_type, count(*) AS payments,
       CAST(round(sum(CAST(p.payment_value AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_value,
       CASE WHEN count(p.payment_installments) > 0 THEN sign(sum(p.payment_installments))
            * ((200 * abs(sum(p.payment_installments)) + count(p.payment_installments))
               // (2 * count(p.payment_installments))) / 100.0 END AS avg_installments
FROM p JOIN m ON m.order_id = p.order_id
GROUP BY ALL
"""

REPEAT_BUYERS = f"""
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders,
       min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase
FROM ({STAGED_ORDERS}) o JOIN ({STAGED_CUSTOMERS}) c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT o.order_id) >= 2
"""

DISTINCT_VALUES = """
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, order_status AS value,
       count(*) AS rows FROM shop_orders GROUP BY 3
UNION ALL SELECT 'order_payments', 'payment_type', payment_type, count(*) FROM order_payments GROUP BY 3
UNION ALL SELECT 'shop_customers', 'customer_state', customer_state, count(*) FROM shop_customers GROUP BY 3
UNION ALL SELECT 'products', 'product_category_name', product_category_name, count(*) FROM products GROUP BY 3
"""

DELIVERY_STAGE_DAYS_BY_MONTH = f"""
WITH r AS (
    SELECT last_day(CAST(order_purchase_timestamp AS DATE)) AS month_end_date,
           CAST(order_approved_at AS DATE) - CAST(order_purchase_timestamp AS DATE) AS a,
           CAST(order_delivered_carrier_date AS DATE) - CAST(order_approved_at AS DATE) AS c,
           CAST(order_delivered_customer_date AS DATE)
               - CAST(order_delivered_carrier_date AS DATE) AS d,
           CAST(order_estimated_delivery_date AS DATE)
               - CAST(order_delivered_customer_date AS DATE) AS s
    FROM ({STAGED_ORDERS}) o
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT month_end_date, count(*) AS orders,
       CASE WHEN count(a) > 0 THEN sign(sum(a)) * ((200 * abs(sum(a)) + count(a)) // (2 * count(a))) / 100.0 END AS approval_days,
       CASE WHEN count(c) > 0 THEN sign(sum(c)) * ((200 * abs(sum(c)) + count(c)) // (2 * count(c))) / 100.0 END AS carrier_days,
       CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((200 * abs(sum(d)) + count(d)) // (2 * count(d))) / 100.0 END AS customer_days,
       CASE WHEN count(s) > 0 THEN sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))) / 100.0 END AS estimate_slack_days
FROM r GROUP BY 1
"""

CUSTOMER_RETENTION_COHORTS = f"""
WITH p AS (
    SELECT DISTINCT customer_unique_id AS person,
           last_day(CAST(order_purchase_timestamp AS DATE)) AS m
    FROM ({STAGED_ORDERS}) o JOIN ({STAGED_CUSTOMERS}) c USING (customer_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
          AND order_purchase_timestamp IS NOT NULL
), f AS (SELECT person, min(m) AS cohort_month FROM p GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM p JOIN f USING (person) JOIN s USING (cohort_month) GROUP BY 1, 2, 4
"""

DELAY_SCORE_CORRELATION = f"""
WITH r AS (
    SELECT month_end_date, review_score AS score,
           CAST(order_delivered_customer_date AS DATE)
               - CAST(order_estimated_delivery_date AS DATE) AS delay
    FROM ({ORDER_REVIEW_FACT}) f
    WHERE review_score BETWEEN 1 AND 5 AND order_delivered_customer_date IS NOT NULL
), g AS (SELECT * FROM r UNION ALL SELECT NULL, score, delay FROM r)
SELECT month_end_date, count(*) AS reviews,
       CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT delay) > 1
            THEN corr(delay, score) END AS correlation
FROM g GROUP BY 1
"""

_ORDER_COLUMNS = """order_id, customer_id, order_status, order_purchase_timestamp,
    order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
    order_estimated_delivery_date"""

ORDER_HISTORY = f"""
WITH v AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_seq DESC) = 1
), k AS (
    SELECT * FROM v
    QUALIFY row({_ORDER_COLUMNS}) IS DISTINCT FROM
        lag(row({_ORDER_COLUMNS})) OVER (PARTITION BY order_id ORDER BY changed_at)
)
SELECT {_ORDER_COLUMNS}, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to
FROM k
"""

CURRENT_ORDERS = f"""
SELECT {_ORDER_COLUMNS}, changed_at FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_seq DESC) = 1
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
), h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       any_value(hx.n) AS orders_a, any_value(hy.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(hx.n) * any_value(hy.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN h hx ON hx.product_id = x.product_id JOIN h hy ON hy.product_id = y.product_id
GROUP BY 1, 2
"""

DELIVERY_BY_DISTANCE = f"""
WITH p AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat,
           radians(avg(geolocation_lng)) AS lng
    FROM geolocation GROUP BY 1
), l AS (
    SELECT sin(f.lat) * sin(t.lat) + cos(f.lat) * cos(t.lat) * cos(f.lng - t.lng) AS cosine,
           6371 * acos(CASE WHEN cosine > 1 THEN 1 ELSE cosine END) AS km,
           CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS days,
           CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
           freight_value
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN ({STAGED_ORDERS}) o ON o.order_id = i.order_id AND o.order_status = 'delivered'
                            AND o.order_delivered_customer_date IS NOT NULL
    JOIN ({STAGED_CUSTOMERS}) c ON c.customer_id = o.customer_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN p t ON t.zip = c.customer_zip_code_prefix
    LEFT JOIN p f ON f.zip = s.seller_zip_code_prefix
)
SELECT CAST(floor(km / 100) * 100 AS INTEGER) AS distance_from_km, count(*) AS lines,
       avg(days) AS avg_delivery_days, avg(CAST(late AS INTEGER)) AS late_share, avg(freight_value) AS avg_freight
FROM l GROUP BY 1
"""
