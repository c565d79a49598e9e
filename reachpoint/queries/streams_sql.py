"""DuckDB reference SQL for the final results of the exact streaming queries."""

from reachpoint.queries.inputs_sql import (
    IS_PURCHASE,
    LAYOUTS,
    NEAREST_PER_LAYOUT,
    POINT_LINES,
    PURCHASES,
    TRANSACTION_LINES,
    distance,
)

LINES_PER_FILE = f"""
WITH {TRANSACTION_LINES}
SELECT file_name, count(*) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND {IS_PURCHASE}) AS n_purchases
FROM transaction_lines GROUP BY ALL
"""

ALL_TIME_POPULARITY = f"""
WITH {PURCHASES}
SELECT product_id, count(DISTINCT customer_id) AS popularity, max(invoice_ts) AS last_purchase_ts
FROM purchases GROUP BY ALL
"""

DAILY_POPULARITY = f"""
WITH {PURCHASES}
SELECT invoice_ts::DATE AS purchase_day, product_id, count(DISTINCT customer_id) AS popularity
FROM purchases WHERE loaded_on - invoice_ts::DATE <= 7 GROUP BY ALL
"""

COUNTRY_LEADERS = f"""
WITH {PURCHASES},
counts AS (
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE country IS NOT NULL GROUP BY ALL
)
SELECT country,
       (row_number() OVER (
           PARTITION BY country ORDER BY popularity DESC, product_id))::INTEGER AS product_rank,
       product_id, popularity
FROM counts QUALIFY product_rank <= 5
"""

CENTER_LOAD = f"""
WITH {NEAREST_PER_LAYOUT}
SELECT date_trunc('hour', logged_at) AS hour_start, center_rank,
       count(*) AS n_points, max(distance) AS max_distance
FROM nearest WHERE layout_name = 'current' AND logged_at IS NOT NULL GROUP BY ALL
"""

OUTLIER_ALERTS = f"""
WITH {POINT_LINES}, {LAYOUTS}
SELECT file_name, line_no, center_rank, {distance("p", "c")} AS distance
FROM point_lines p, layouts c WHERE reason IS NULL AND layout_name = 'current'
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY distance, center_rank) = 1
    AND distance >= 0.5
"""

WEEKLY_OBJECTIVE = f"""
WITH {NEAREST_PER_LAYOUT}
SELECT date_trunc('week', logged_at)::DATE AS week_start, count(*) AS n_points,
       coalesce(max(distance, 11)[11], 0) AS objective
FROM nearest WHERE layout_name = 'current' AND logged_at IS NOT NULL GROUP BY ALL
"""
