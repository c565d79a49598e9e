"""DuckDB reference SQL for the exact layout queries."""

from reachpoint.queries.inputs_sql import NEAREST_PER_LAYOUT

_FARTHEST_FIRST = f"""
{NEAREST_PER_LAYOUT},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY layout_name ORDER BY distance DESC, point_id) AS place
    FROM nearest
)"""

ASSIGN_NEAREST = f"""
WITH {NEAREST_PER_LAYOUT}
SELECT point_id, center_rank, distance FROM nearest WHERE layout_name = 'dense'
"""

UNCOVERED_POINTS = f"""
WITH {NEAREST_PER_LAYOUT}
SELECT point_id, features[1] AS x, features[2] AS y
FROM nearest WHERE layout_name = 'current' AND distance >= 0.25
"""

FARTHEST_POINTS = f"""
WITH {_FARTHEST_FIRST}
SELECT place::INTEGER AS outlier_rank, point_id, center_rank, distance
FROM placed WHERE layout_name = 'current' AND place <= 100
"""

CENTER_WEIGHTS = f"""
WITH {NEAREST_PER_LAYOUT}
SELECT layout_name, center_rank, count(point_id) AS weight
FROM layouts LEFT JOIN nearest USING (layout_name, center_rank) GROUP BY ALL
"""

KCENTER_OBJECTIVE = f"""
WITH {_FARTHEST_FIRST}
SELECT layout_name, count(*)::INTEGER AS n_centers, (SELECT count(*) FROM pickups) AS n_points,
       coalesce(max(distance), 0) AS objective
FROM layouts LEFT JOIN (SELECT * FROM placed WHERE place = 101) USING (layout_name)
GROUP BY layout_name
"""

OUTLIER_BUDGET_CURVE = f"""
WITH {_FARTHEST_FIRST}
SELECT place - 1 AS z, distance AS objective
FROM placed WHERE layout_name = 'current' AND regexp_full_match(z::VARCHAR, '0|10*')
"""

LAYOUT_REASSIGNMENT = f"""
WITH {NEAREST_PER_LAYOUT}
SELECT a.center_rank AS current_rank, b.center_rank AS proposed_rank, count(*) AS n_points,
       count(*) FILTER (b.distance < a.distance) AS n_closer,
       count(*) FILTER (b.distance > a.distance) AS n_farther
FROM nearest a JOIN nearest b USING (point_id)
WHERE a.layout_name = 'current' AND b.layout_name = 'proposed' GROUP BY ALL
"""

CENTER_REMOVAL_IMPACT = f"""
WITH {_FARTHEST_FIRST},
centers AS (SELECT center_rank FROM layouts WHERE layout_name = 'current'),
served AS (SELECT * FROM placed WHERE layout_name = 'current'),
reassigned AS (
    SELECT removed.center_rank, point_id, min(distance) AS distance
    FROM centers removed JOIN ranked_centers other ON other.center_rank != removed.center_rank
    WHERE other.layout_name = 'current' GROUP BY ALL
),
after_removal AS (
    SELECT center_rank, coalesce(max(distance, 101)[101], 0) AS objective_without
    FROM reassigned GROUP BY ALL
)
SELECT c.center_rank,
       (SELECT count(*) FROM served WHERE served.center_rank = c.center_rank) AS n_points,
       coalesce((SELECT distance FROM served WHERE place = 101), 0) AS objective,
       objective_without
FROM centers c LEFT JOIN after_removal USING (center_rank)
"""
