"""DuckDB reference SQL for the exact popularity queries."""

from reachpoint.queries.inputs_sql import IS_PURCHASE, PURCHASES, TRANSACTION_LINES

_POPULARITY = f"""
{PURCHASES},
overall AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity FROM purchases GROUP BY ALL
)"""

POPULARITY_TOP_REPORT = f"""
WITH {TRANSACTION_LINES},
counts AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity
    FROM transaction_lines WHERE reason IS NULL AND {IS_PURCHASE} GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INTEGER AS product_rank,
       product_id, popularity,
       (SELECT count(*) FROM transaction_lines) AS n_rows,
       (SELECT count(reason) FROM transaction_lines) AS n_rejected,
       (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM counts QUALIFY product_rank <= 10
"""

POPULARITY_COUNTRY_LISTING = f"""
WITH {TRANSACTION_LINES},
counts AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity
    FROM transaction_lines
    WHERE reason IS NULL AND country = 'Korvenia' AND {IS_PURCHASE} GROUP BY ALL
)
SELECT product_id, popularity, row_number() OVER (ORDER BY product_id) AS list_position,
       (SELECT count(*) FROM transaction_lines) AS n_rows,
       (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM counts
"""

POPULARITY_REQUEST_BATCH = f"""
WITH {PURCHASES},
counts AS (
    SELECT request_id, h, product_id, count(DISTINCT customer_id) AS popularity
    FROM popularity_requests r JOIN purchases p ON r.country = 'all' OR r.country = p.country
    WHERE h >= 0 GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY if(h > 0, popularity, 0) DESC, product_id
       ) AS list_position,
       product_id, popularity
FROM counts QUALIFY h = 0 OR list_position <= h
"""

ROW_COUNT = "SELECT count(*) AS n_rows FROM invoice_rows"

FILTER_PURCHASES = f"WITH {PURCHASES} SELECT * FROM purchases"

FILTER_COUNTRY = "SELECT * FROM invoice_rows WHERE country = 'Korvenia'"

PRODUCT_CUSTOMER_PAIRS = f"""
WITH {PURCHASES}
SELECT DISTINCT product_id, customer_id FROM purchases WHERE country = 'Upper_Veldria'
"""

PAIR_COUNT = f"""
WITH {PURCHASES}
SELECT count(*) AS n_pairs FROM (SELECT DISTINCT product_id, customer_id FROM purchases)
"""

PRODUCT_POPULARITY = f"WITH {_POPULARITY} SELECT * FROM overall"

SORTED_POPULARITY = f"""
WITH {_POPULARITY}
SELECT *, row_number() OVER (ORDER BY product_id) AS list_position FROM overall
"""

POPULARITY_REPORT = f"""
WITH {PURCHASES},
counts AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE country = 'Korvenia' GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INTEGER AS product_rank, *
FROM counts QUALIFY product_rank <= 10
"""

TOP_PRODUCTS = f"""
WITH {_POPULARITY},
uses AS (
    SELECT product_id, description, count(*) AS n
    FROM purchases WHERE description IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT product_id, first(description ORDER BY n DESC, description) AS description
    FROM uses GROUP BY product_id
)
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INTEGER AS product_rank,
       product_id, popularity, description
FROM overall LEFT JOIN usual USING (product_id) QUALIFY product_rank <= 20
"""

POPULARITY_BY_COUNTRY = f"""
WITH {_POPULARITY},
counts AS (
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE country IS NOT NULL GROUP BY ALL
)
SELECT c.*,
       row_number() OVER (
           PARTITION BY country ORDER BY c.popularity DESC, product_id) AS product_rank,
       overall.popularity AS overall_popularity
FROM counts c JOIN overall USING (product_id)
"""

COUNTRY_INPUT_SUMMARY = f"""
WITH marked AS (SELECT *, {IS_PURCHASE} AS bought FROM invoice_rows)
SELECT if(grouping(m.country) = 1, 'all', 'country') AS scope,
       coalesce(m.country, 'all') AS country,
       count(*) AS n_rows,
       count(*) FILTER (bought) AS n_purchases,
       count(DISTINCT (product_id, customer_id)) FILTER (bought) AS n_pairs,
       count(DISTINCT product_id) FILTER (bought) AS n_products,
       count(DISTINCT customer_id) FILTER (bought) AS n_customers
FROM marked m GROUP BY ROLLUP (m.country)
HAVING grouping(m.country) = 1 OR m.country IS NOT NULL
"""

POPULARITY_NET_OF_RETURNS = """
WITH delivered_once AS (
    SELECT DISTINCT * EXCLUDE (loaded_on) FROM invoice_rows
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND quantity IS NOT NULL
),
balances AS (
    SELECT product_id, customer_id, sum(quantity) AS balance
    FROM delivered_once GROUP BY ALL HAVING bool_or(quantity > 0)
)
SELECT product_id, count(*) AS popularity, count(*) FILTER (balance > 0) AS net_popularity
FROM balances GROUP BY ALL
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH {PURCHASES},
counts AS (
    SELECT date_trunc('month', invoice_ts)::DATE AS month_start, product_id,
           count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE invoice_ts IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY month_start ORDER BY popularity DESC, product_id) AS n
    FROM counts
)
SELECT a.month_start, a.n::INTEGER AS product_rank, a.product_id, a.popularity, b.n AS previous_rank
FROM ranked a LEFT JOIN ranked b
    ON a.product_id = b.product_id AND a.month_start = b.month_start + INTERVAL 1 MONTH
WHERE a.n <= 10
"""

ROLLING_POPULARITY = f"""
WITH {PURCHASES}
SELECT date_trunc('week', invoice_ts)::DATE + days AS window_end, product_id,
       count(DISTINCT customer_id) AS popularity
FROM purchases, (VALUES (7), (14), (21), (28)) AS ahead(days)
WHERE invoice_ts IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_POPULARITY = f"""
WITH {PURCHASES},
active AS (
    SELECT DISTINCT product_id, customer_id, date_trunc('month', invoice_ts)::DATE AS month_start
    FROM purchases WHERE invoice_ts IS NOT NULL
)
SELECT m.product_id, m.month_start,
       count(*) FILTER (a.month_start = m.month_start) AS n_buyers,
       count(DISTINCT customer_id)
           - count(DISTINCT customer_id) FILTER (a.month_start < m.month_start) AS n_new_buyers,
       count(DISTINCT customer_id) AS popularity_to_date
FROM (SELECT DISTINCT product_id, month_start FROM active) m
JOIN active a ON a.product_id = m.product_id AND a.month_start <= m.month_start
GROUP BY m.product_id, m.month_start
"""

LEADER_SHARED_BUYERS = f"""
WITH {_POPULARITY},
pairs AS (SELECT DISTINCT product_id, customer_id FROM purchases),
leaders AS (SELECT product_id FROM overall ORDER BY popularity DESC, product_id LIMIT 20),
shared AS (
    SELECT a.product_id AS leader_id, b.product_id, count(*) AS shared_buyers
    FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id != b.product_id
    WHERE a.product_id IN (SELECT product_id FROM leaders) GROUP BY ALL
)
SELECT leader_id,
       (row_number() OVER (
           PARTITION BY leader_id ORDER BY shared_buyers DESC, product_id
       ))::INTEGER AS product_rank,
       product_id, shared_buyers, popularity
FROM shared JOIN overall USING (product_id) QUALIFY product_rank <= 5
"""

WAREHOUSE_TOP_PRODUCTS = """
WITH counts AS (
    SELECT n_name AS country, l_partkey::VARCHAR AS product_id,
           count(DISTINCT o_custkey) AS popularity
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE l_partkey IS NOT NULL AND l_quantity >= 1 AND NOT isnan(l_quantity)
        AND l_returnflag IS DISTINCT FROM 'R'
    GROUP BY ALL
)
SELECT country,
       (row_number() OVER (
           PARTITION BY country ORDER BY popularity DESC, product_id))::INTEGER AS product_rank,
       product_id, popularity
FROM counts QUALIFY product_rank <= 10
"""

POPULARITY_INCREMENTAL_MERGE = f"""
WITH {PURCHASES},
arrivals AS (SELECT product_id, customer_id, min(loaded_on) AS arrival FROM purchases GROUP BY ALL)
SELECT product_id, count(*) AS popularity,
       min(arrival) AS first_added_on, max(arrival) AS last_added_on
FROM arrivals GROUP BY ALL
"""
