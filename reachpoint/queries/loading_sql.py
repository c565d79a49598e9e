"""DuckDB reference SQL for the loading queries."""

from reachpoint.queries.inputs_sql import POINT_LINES, TRANSACTION_LINES

READ_TRANSACTIONS = f"""
WITH {TRANSACTION_LINES}
SELECT * EXCLUDE (line, reason) FROM transaction_lines WHERE reason IS NULL
"""

READ_POINTS = f"""
WITH {POINT_LINES}
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS point_id,
       file_name, line_no, features[1] AS x, features[2] AS y
FROM point_lines WHERE reason IS NULL
"""

PARSE_VECTOR = f"""
WITH {POINT_LINES}
SELECT file_name, line_no, unnest(range(len(features)))::INTEGER AS axis, unnest(features) AS value
FROM point_lines WHERE is_vector
"""

REJECTED_INPUT_LINES = f"""
WITH {TRANSACTION_LINES}, {POINT_LINES}
SELECT 'invoice_text' AS source_table, file_name, line_no, line, reason
FROM transaction_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'pickup_text', file_name, line_no, line, reason FROM point_lines WHERE reason IS NOT NULL
"""

POINT_VALIDATION_REPORT = """
WITH all_points AS (
    SELECT 'pickup_points' AS source_table, 2 AS dimension, point_id, features, 1 AS weight
    FROM pickup_points
    UNION ALL SELECT 'demand_points', 2, point_id, features, weight FROM demand_points
    UNION ALL SELECT 'site_points', 2, point_id, features, weight FROM site_points
    UNION ALL SELECT 'grouped_points', 3, point_id, features, weight FROM grouped_points
    UNION ALL SELECT 'signal_points', 12, point_id, features, 1 FROM signal_points
)
SELECT source_table,
       CASE WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) != dimension THEN 'wrong_dimension'
            WHEN list_count(features) != dimension THEN 'null_coordinate'
            WHEN len(list_filter(features, lambda x: isfinite(x))) != dimension THEN 'not_finite'
            WHEN weight IS NULL OR weight < 0 THEN 'bad_weight'
            ELSE 'ok'
       END AS status,
       count(*) AS n_rows, min(point_id) AS first_point_id
FROM all_points GROUP BY ALL
"""
