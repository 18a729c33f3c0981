"""Restated SQL (DuckDB dialect) for staging, the review models and their data tests.

Self-contained queries over the raw tables registered as views under their
own names, used to test the Spark plans.  Staging picks one row per key with
``row_number``; the Spark plans reach the same rows with an aggregation.
"""

STAGED_ORDERS = """
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date
FROM (SELECT DISTINCT * FROM shop_orders) o
"""

STAGED_REVIEWS = """
WITH typed AS (
    SELECT review_id, order_id,
           CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(review_score) AS INTEGER) END AS review_score,
           review_creation_date, review_answer_timestamp
    FROM order_reviews
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id, order_id
        ORDER BY review_score ASC NULLS LAST, review_creation_date ASC NULLS LAST,
                 review_answer_timestamp ASC NULLS LAST) AS rn
    FROM typed
)
SELECT review_id, order_id, review_score,
       CASE review_score WHEN 1 THEN 'Very Dissatisfied' WHEN 2 THEN 'Dissatisfied'
            WHEN 3 THEN 'Neutral' WHEN 4 THEN 'Satisfied' WHEN 5 THEN 'Very Satisfied'
            ELSE 'no review' END AS review_score_desc,
       review_creation_date, review_answer_timestamp
FROM ranked WHERE rn = 1
"""

STAGED_CUSTOMERS = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, customer_unique_id
        ORDER BY customer_zip_code_prefix COLLATE "C" ASC NULLS LAST,
                 customer_city COLLATE "C" ASC NULLS LAST,
                 customer_state COLLATE "C" ASC NULLS LAST) AS rn
    FROM shop_customers
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       'BR-' || customer_state AS customer_state
FROM ranked WHERE rn = 1
"""

STATE_DIMENSION = "SELECT state, iso_code, region FROM states"

ORDER_REVIEW_FACT = f"""
WITH o AS ({STAGED_ORDERS}), r AS ({STAGED_REVIEWS})
SELECT o.order_id, o.customer_id, o.order_status,
       md5(strftime(o.order_purchase_date, '%Y-%m-%d')) AS purchase_date_id,
       o.order_purchase_date, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, r.review_id, r.review_score, r.review_score_desc,
       r.review_creation_date, r.review_answer_timestamp,
       CAST(o.order_purchase_date + CAST(6 - dayofweek(o.order_purchase_date) AS INTEGER) AS DATE)
           AS week_end_date,
       last_day(o.order_purchase_date) AS month_end_date
FROM o LEFT JOIN r ON r.order_id = o.order_id
WHERE o.order_status = 'delivered'
  AND o.order_purchase_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-30'
"""

SATISFACTION_BY_DELAY = f"""
WITH f AS ({ORDER_REVIEW_FACT}), c AS ({STAGED_CUSTOMERS}),
rows AS (
    SELECT f.month_end_date, f.review_score_desc, f.review_score,
           CASE WHEN d <= 0 THEN 'ahead of time delivery'
                WHEN d BETWEEN 1 AND 7 THEN 'delay 1-6 days'
                ELSE 'delay >= 7 days' END AS delivery_status
    FROM (SELECT *, CAST(order_delivered_customer_date AS DATE)
                    - CAST(order_estimated_delivery_date AS DATE) AS d FROM f) f
    LEFT JOIN c ON c.customer_id = f.customer_id
    WHERE f.review_score_desc IS NOT NULL
),
agg AS (
    SELECT month_end_date, review_score_desc, delivery_status,
           GROUPING(review_score_desc) AS g_desc, GROUPING(delivery_status) AS g_status,
           count(*) AS n, CAST(sum(review_score) AS BIGINT) AS s, count(review_score) AS k
    FROM rows
    GROUP BY GROUPING SETS ((month_end_date), (month_end_date, review_score_desc),
                            (month_end_date, delivery_status))
)
SELECT month_end_date,
       CASE WHEN g_desc = 1 THEN 'All' ELSE review_score_desc END AS review_score_desc,
       CASE WHEN g_status = 1 THEN 'All' ELSE delivery_status END AS delivery_status,
       CAST(n AS BIGINT) AS number_of_orders,
       CASE WHEN k > 0 THEN sign(s) * ((200 * abs(s) + k) // (2 * k)) / 100.0 END
           AS avg_review_score
FROM agg
"""

DELIVERY_BY_STATE = f"""
WITH f AS ({ORDER_REVIEW_FACT}), c AS ({STAGED_CUSTOMERS})
SELECT f.month_end_date, s.state, s.iso_code, count(*) AS number_of_orders,
       CAST(quantile_disc(CAST(f.order_delivered_customer_date AS DATE)
                          - CAST(f.order_purchase_timestamp AS DATE), 0.5) AS BIGINT)
           AS median_delivery_days
FROM f JOIN c ON c.customer_id = f.customer_id
JOIN states s ON s.iso_code = c.customer_state
GROUP BY ALL
"""

CHECK_NOT_NULL = f"""
WITH r AS ({STAGED_REVIEWS}), o AS ({STAGED_ORDERS}), c AS ({STAGED_CUSTOMERS})
SELECT 'staged_reviews' AS model, 'review_id' AS column_name,
       CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS failures FROM r
UNION ALL SELECT 'staged_reviews', 'review_score', count(*) FILTER (WHERE review_score IS NULL) FROM r
UNION ALL SELECT 'staged_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM o
UNION ALL SELECT 'staged_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM o
UNION ALL SELECT 'staged_customers', 'customer_unique_id',
       count(*) FILTER (WHERE customer_unique_id IS NULL) FROM c
UNION ALL SELECT 'staged_customers', 'customer_state',
       count(*) FILTER (WHERE customer_state IS NULL) FROM c
"""

CHECK_UNIQUE = f"""
WITH r AS ({STAGED_REVIEWS}), o AS ({STAGED_ORDERS}), c AS ({STAGED_CUSTOMERS})
SELECT 'staged_reviews' AS model, 'review_id' AS column_name, CAST(count(*) AS BIGINT) AS failures
FROM (SELECT review_id FROM r WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'staged_orders', 'order_id', count(*)
FROM (SELECT order_id FROM o WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'staged_customers', 'customer_unique_id', count(*)
FROM (SELECT customer_unique_id FROM c WHERE customer_unique_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'staged_customers', 'customer_state', count(*)
FROM (SELECT customer_state FROM c WHERE customer_state IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1)
"""

CHECK_ACCEPTED_SCORES = f"""
SELECT review_score, count(*) AS rows FROM ({STAGED_REVIEWS}) r
WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5)
GROUP BY review_score
"""

CHECK_RELATIONSHIPS = f"""
WITH r AS ({STAGED_REVIEWS}), o AS ({STAGED_ORDERS}), c AS ({STAGED_CUSTOMERS})
SELECT 'reviews_to_orders' AS relationship, order_id AS key_value, count(*) AS rows
FROM r WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'orders_to_customers', customer_id, count(*)
FROM o WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

CHECK_DELIVERY_AFTER_PURCHASE = f"""
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date
FROM ({STAGED_ORDERS}) o
WHERE order_delivered_customer_date < order_purchase_timestamp
"""

CHECK_FACT_NOT_EMPTY = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows FROM ({SATISFACTION_BY_DELAY}) s
HAVING count(*) = 0
"""

CHECK_ORPHAN_REVIEWS = f"""
SELECT r.review_id, r.order_id FROM ({STAGED_REVIEWS}) r
WHERE NOT EXISTS (SELECT 1 FROM ({STAGED_ORDERS}) o WHERE o.order_id = r.order_id)
"""

CUSTOMER_ID_CONFLICTS = f"""
SELECT customer_id, count(DISTINCT customer_unique_id) AS persons, count(*) AS rows
FROM ({STAGED_CUSTOMERS}) c
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT customer_unique_id) >= 2
"""
