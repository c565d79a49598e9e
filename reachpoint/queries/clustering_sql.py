"""DuckDB reference SQL for the non-iterative clustering queries."""

from reachpoint.queries.inputs_sql import PICKUPS, distance, valid_points_sql

INITIAL_RADIUS = f"""
WITH members AS (
    SELECT set_id, point_id, features,
           row_number() OVER (PARTITION BY set_id ORDER BY point_id) AS place,
           point_id > min(point_id) OVER (PARTITION BY set_id, features) AS is_copy
    FROM {valid_points_sql("grouped_points", 3)} WHERE set_id IS NOT NULL
),
leading_vectors AS (
    SELECT * FROM members WHERE NOT is_copy
    QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY point_id) <= 16
),
closest AS (
    SELECT a.set_id, min({distance("a", "b", 3)}) AS gap
    FROM leading_vectors a JOIN leading_vectors b
        ON a.set_id = b.set_id AND a.point_id < b.point_id
    GROUP BY ALL
)
SELECT set_id, count(*) AS n_points, coalesce(min(gap) / 2, 0) AS initial_radius,
       bool_or(is_copy AND place <= 16) AS had_duplicates
FROM members LEFT JOIN closest USING (set_id) GROUP BY set_id
"""

LOCATION_WEIGHTS = f"""
WITH {PICKUPS}
SELECT min(point_id) AS point_id, features[1] + 0.0 AS x, features[2] + 0.0 AS y, count(*) AS weight
FROM pickups GROUP BY ALL
"""
