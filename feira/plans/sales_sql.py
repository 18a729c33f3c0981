"""Restated SQL (DuckDB dialect) for the sales datasets, used to test the Spark plans.

Each constant is a self-contained query over the raw tables registered as
views under their own names.  They restate each dataset's definition in the
most direct form (a row-level spine join, a plain grouping-sets query), so
that the optimised Spark plans can be checked against them.  DuckDB's
``dayofweek`` starts at 0 on Sunday; integer division is ``//``.
"""

SALES_FACT = """
SELECT o.order_id, i.product_id, o.customer_id, o.order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date,
       CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
       CAST(CAST(o.order_delivered_customer_date AS DATE)
            - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS delivery_time_in_days,
       CAST(CAST(o.order_purchase_timestamp AS DATE)
            + CAST(5 - dayofweek(o.order_purchase_timestamp) AS INTEGER) AS DATE) AS week_end_date,
       last_day(CAST(o.order_purchase_timestamp AS DATE)) AS month_end_date,
       i.order_item_id, i.seller_id, i.price, i.freight_value,
       i.price + i.freight_value AS total_price,
       c.product_category_name_english AS product_category_name,
       p2.payment_sequential, p2.payment_type, p2.payment_value
FROM shop_orders o
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
JOIN category_translation c ON c.product_category_name = p.product_category_name
JOIN order_payments p2 ON p2.order_id = o.order_id
WHERE o.order_status = 'delivered'
"""

_LINES = f"""
sales_fact AS ({SALES_FACT}),
lines AS (
    SELECT DISTINCT week_end_date, product_category_name AS category, seller_id, customer_id,
           delivery_time_in_days, order_id, order_item_id, freight_value, total_price
    FROM sales_fact
    WHERE week_end_date IS NOT NULL AND product_category_name IS NOT NULL
),
spans AS (
    SELECT category, min(week_end_date) AS lo, max(week_end_date) AS hi
    FROM lines GROUP BY category
),
spine AS (
    SELECT category, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end_date
    FROM spans
)"""


def _rollup(zero_filled: bool) -> str:
    if zero_filled:
        cols = """coalesce(l.delivery_time_in_days, 0) AS delivery_time_in_days,
               coalesce(l.order_item_id, 0) AS order_item_id,
               coalesce(l.freight_value, 0) AS freight_value,
               coalesce(l.total_price, 0) AS total_price"""
        mean_n = "count(*)"
    else:
        cols = "l.delivery_time_in_days, l.order_item_id, l.freight_value, l.total_price"
        mean_n = "count(delivery_time_in_days)"
    return f"""
WITH {_LINES},
filled AS (
    SELECT s.week_end_date, s.category, l.seller_id, l.customer_id, l.order_id, {cols}
    FROM spine s
    LEFT JOIN lines l ON l.category = s.category AND l.week_end_date = s.week_end_date
),
expanded AS (
    SELECT 'WEEKLY' AS frequency, week_end_date AS period_end_date, * EXCLUDE (week_end_date)
    FROM filled
    UNION ALL
    SELECT 'MONTHLY' AS frequency, last_day(week_end_date) AS period_end_date,
           * EXCLUDE (week_end_date)
    FROM filled
),
agg AS (
    SELECT period_end_date, frequency, category, seller_id,
           GROUPING(category) AS g_category, GROUPING(seller_id) AS g_seller,
           count(customer_id) AS customers, count(order_id) AS orders,
           CAST(sum(delivery_time_in_days) AS BIGINT) AS days_sum, {mean_n} AS days_n,
           CAST(sum(order_item_id) AS BIGINT) AS inventory,
           sum(CAST(freight_value AS DECIMAL(18,2))) AS freight,
           sum(CAST(total_price AS DECIMAL(18,2))) AS value
    FROM expanded
    GROUP BY GROUPING SETS ((period_end_date, frequency),
                            (period_end_date, frequency, category),
                            (period_end_date, frequency, category, seller_id))
)
SELECT period_end_date, frequency,
       CASE WHEN g_category = 1 THEN 'All' ELSE category END AS category,
       CASE WHEN g_seller = 1 THEN 'All' ELSE seller_id END AS seller,
       CAST(customers AS BIGINT) AS number_of_customers,
       CASE WHEN days_n > 0 THEN sign(days_sum)
            * ((200 * abs(days_sum) + days_n) // (2 * days_n)) / 100.0 END
           AS average_delivery_time_in_days,
       CAST(orders AS BIGINT) AS number_of_orders,
       inventory AS item_inventory,
       CAST(round(freight, 2) AS DOUBLE) AS total_transport_price,
       CAST(round(value, 2) AS DOUBLE) AS total_value
FROM agg
WHERE g_seller = 1 OR seller_id IS NOT NULL
"""


SALES_ROLLUP = _rollup(False)
SALES_ROLLUP_ZERO_FILLED = _rollup(True)

WEEKLY_CATEGORY_SALES = f"""
SELECT period_end_date AS week_end_date, category, number_of_orders, total_value
FROM ({SALES_ROLLUP}) r
WHERE frequency = 'WEEKLY' AND seller = 'All' AND category <> 'All'
"""

CATEGORY_WEEK_SPINE = f"""
WITH {_LINES},
counts AS (SELECT category, week_end_date, count(*) AS n FROM lines GROUP BY ALL)
SELECT s.category, s.week_end_date, sp.lo AS first_week, sp.hi AS last_week,
       CAST(coalesce(c.n, 0) AS BIGINT) AS line_rows, coalesce(c.n, 0) = 0 AS is_interpolated
FROM spine s
JOIN spans sp ON sp.category = s.category
LEFT JOIN counts c ON c.category = s.category AND c.week_end_date = s.week_end_date
"""

CATEGORY_MONTHLY_SALES_SELLER_LEVEL = f"""
SELECT period_end_date, category, seller, number_of_orders, item_inventory, total_value
FROM ({SALES_ROLLUP}) r
WHERE frequency = 'MONTHLY' AND category <> 'All' AND seller <> 'All'
"""

SORTED_HEAD = f"""
SELECT * FROM ({SALES_ROLLUP}) r
ORDER BY period_end_date, frequency, category COLLATE "C", seller COLLATE "C"
LIMIT 20
"""

CATEGORY_SHARE_OF_MONTH = f"""
WITH r AS (SELECT * FROM ({SALES_ROLLUP}) x WHERE frequency = 'MONTHLY' AND seller = 'All')
SELECT c.period_end_date, c.category, c.total_value,
       CASE WHEN t.total_value <> 0 THEN c.total_value / t.total_value END AS share
FROM r c
JOIN r t ON t.period_end_date = c.period_end_date AND t.category = 'All'
WHERE c.category <> 'All'
"""

TOP_CATEGORY_TREND = f"""
WITH r AS (
    SELECT * FROM ({SALES_ROLLUP_ZERO_FILLED}) x
    WHERE frequency = 'MONTHLY' AND seller = 'All' AND category <> 'All'
),
best AS (
    SELECT category FROM r GROUP BY category
    ORDER BY sum(CAST(total_value AS DECIMAL(38,2))) DESC, category COLLATE "C"
    LIMIT 20
)
SELECT period_end_date, category, total_value FROM r WHERE category IN (SELECT category FROM best)
"""

MONTHLY_FORWARD_FILLED = f"""
WITH r AS (
    SELECT * FROM ({SALES_ROLLUP_ZERO_FILLED}) x WHERE frequency = 'MONTHLY' AND seller = 'All'
)
SELECT period_end_date, frequency, category, seller, total_value,
       last(nullif(total_value, 0) IGNORE NULLS) OVER (
           PARTITION BY frequency, category, seller ORDER BY period_end_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_value_filled
FROM r
"""

WEEKLY_ROLLING_VALUE = f"""
WITH r AS (
    SELECT * FROM ({SALES_ROLLUP_ZERO_FILLED}) x WHERE frequency = 'WEEKLY' AND seller = 'All'
)
SELECT a.period_end_date, a.frequency, a.category, a.seller, a.total_value,
       CASE WHEN count(b.total_value) > 0 THEN
           sign(sum(CAST(round(b.total_value * 100) AS BIGINT)))
           * ((2 * abs(sum(CAST(round(b.total_value * 100) AS BIGINT))) + count(b.total_value))
              // (2 * count(b.total_value))) / 100.0 END AS total_value_rolled
FROM r a
JOIN r b ON b.frequency = a.frequency AND b.category = a.category AND b.seller = a.seller
        AND b.period_end_date BETWEEN a.period_end_date - INTERVAL 22 DAY AND a.period_end_date
GROUP BY ALL
"""

TOP_SELLERS_BY_MONTH = f"""
WITH {_LINES},
per_seller AS (
    SELECT last_day(week_end_date) AS month_end_date, seller_id,
           sum(CAST(total_price AS DECIMAL(18,2))) AS value
    FROM lines WHERE seller_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_end_date
                                 ORDER BY value DESC NULLS LAST, seller_id COLLATE "C") AS rank
    FROM per_seller
)
SELECT month_end_date, CAST(rank AS INTEGER) AS rank, seller_id,
       CAST(round(value, 2) AS DOUBLE) AS total_value
FROM ranked WHERE rank <= 10
"""

SALES_BY_SELLER_STATE = f"""
WITH {_LINES}
SELECT last_day(l.week_end_date) AS month_end_date, s.seller_state,
       count(*) AS lines, CAST(round(sum(CAST(l.total_price AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_value
FROM lines l JOIN sellers s ON s.seller_id = l.seller_id
GROUP BY ALL
"""

DELIVERY_DAYS_EXACT_QUANTILES_BY_CATEGORY = f"""
WITH {_LINES},
g AS (
    SELECT category, list(delivery_time_in_days ORDER BY delivery_time_in_days) AS v,
           count(*) AS n
    FROM lines WHERE delivery_time_in_days IS NOT NULL GROUP BY 1
)
SELECT category, n AS lines,
       v[CAST(greatest(1, ceil(n * 0.1)) AS BIGINT)] AS p10,
       v[CAST(greatest(1, ceil(n * 0.5)) AS BIGINT)] AS p50,
       v[CAST(greatest(1, ceil(n * 0.9)) AS BIGINT)] AS p90
FROM g
"""

SALES_CELLS = f"""
WITH {_LINES}
SELECT week_end_date, category, seller_id, count(customer_id) AS number_of_customers,
       count(order_id) AS number_of_orders, count(delivery_time_in_days) AS delivered_lines,
       CAST(sum(delivery_time_in_days) AS BIGINT) AS delivery_days,
       CAST(sum(order_item_id) AS BIGINT) AS item_inventory,
       sum(freight_value) AS total_transport_price, sum(total_price) AS total_value
FROM lines GROUP BY ALL
"""
