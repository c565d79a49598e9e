"""DuckDB reference SQL for the exact proximity queries, using brute-force pairwise comparison."""

from reachpoint.queries.inputs_sql import distance, valid_points_sql

_DEMAND = f"demand AS {valid_points_sql('demand_points', 2)}"
_SITES = f"sites AS {valid_points_sql('site_points', 2)}"

DISTANCE_FROM_FIRST_READING = f"""
WITH readings AS {valid_points_sql("signal_points", 12)}
SELECT a.point_id, {distance("a", "b", 12)} AS distance
FROM readings a, (SELECT * FROM readings ORDER BY point_id LIMIT 1) b
"""

PAIRWISE_DISTANCES = f"""
WITH members AS {valid_points_sql("grouped_points", 3)}
SELECT a.set_id, a.point_id AS left_id, b.point_id AS right_id, {distance("a", "b", 3)} AS distance
FROM members a JOIN members b ON a.set_id = b.set_id AND a.point_id < b.point_id
"""

RADIUS_JOIN = f"""
WITH {_DEMAND}
SELECT a.point_id AS left_id, b.point_id AS right_id, {distance("a", "b")} AS distance
FROM demand a, demand b WHERE distance < 25
"""

BALL_WEIGHTS = f"""
WITH {_DEMAND}, {_SITES}
SELECT s.point_id AS site_id, count(d.point_id) AS n_points,
       coalesce(sum(d.weight), 0)::BIGINT AS ball_weight
FROM sites s LEFT JOIN demand d ON d.weight >= 0 AND {distance("s", "d")} < 50
GROUP BY ALL
"""

HEAVIEST_BALL = f"""
WITH {_DEMAND}, {_SITES}
SELECT s.point_id AS site_id, s.features[1] AS x, s.features[2] AS y,
       coalesce(sum(d.weight), 0)::BIGINT AS ball_weight
FROM sites s LEFT JOIN demand d ON d.weight >= 0 AND {distance("s", "d")} < 1000
GROUP BY ALL ORDER BY ball_weight DESC, site_id LIMIT 1
"""

UNCOVERED_WEIGHT = f"""
WITH {_DEMAND}, {_SITES},
reached AS (
    SELECT d.point_id, d.weight, coalesce(min({distance("d", "s")}), 'infinity') AS distance
    FROM demand d LEFT JOIN sites s ON true WHERE d.weight >= 0 GROUP BY ALL
),
totals AS (
    SELECT radius, coalesce(sum(weight), 0)::BIGINT AS total_weight,
           coalesce(sum(weight) FILTER (distance >= radius), 0)::BIGINT AS uncovered_weight
    FROM (VALUES (25), (50), (100), (200), (400)) AS radii(radius) LEFT JOIN reached ON true
    GROUP BY radius
)
SELECT radius, total_weight, total_weight // 3 AS z, uncovered_weight,
       uncovered_weight <= z AS feasible
FROM totals
"""

NEAREST_SITE = f"""
WITH {_DEMAND}, {_SITES},
closest AS (
    SELECT d.point_id, min({{'distance': {distance("d", "s")}, 'site_id': s.point_id}}) AS site
    FROM demand d, sites s GROUP BY ALL
)
SELECT point_id, site.site_id AS site_id, site.distance AS distance FROM closest
"""

ISOLATED_POINTS = f"""
WITH {_DEMAND},
fifth AS (
    SELECT a.point_id, min({distance("a", "b")}, 5)[5] AS isolation
    FROM demand a JOIN demand b ON a.point_id != b.point_id GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY isolation DESC, point_id))::INTEGER AS outlier_rank, *
FROM fifth WHERE isolation IS NOT NULL QUALIFY outlier_rank <= 100
"""
