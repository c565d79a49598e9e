"""DuckDB CTEs over the input tables, shared by the other SQL modules."""

# Regex patterns for numeric fields in the raw files.
_INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def valid_points_sql(table: str, dimension: int) -> str:
    """Build a subquery for the rows whose vectors consist of `dimension` finite numbers."""
    all_finite = " AND ".join(
        f"isfinite(features[{axis + 1}])" for axis in range(dimension)
    )
    return f"(SELECT * FROM {table} WHERE len(features) = {dimension} AND {all_finite})"


def distance(left: str, right: str, dimension: int = 2) -> str:
    """Build SQL for the Euclidean distance between two rows, summed in coordinate order."""
    diffs = [
        f"({left}.features[{axis + 1}] - {right}.features[{axis + 1}])"
        for axis in range(dimension)
    ]
    return "sqrt({})".format(" + ".join(f"{diff} * {diff}" for diff in diffs))


IS_PURCHASE = "quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL"

PURCHASES = f"purchases AS (SELECT * FROM invoice_rows WHERE {IS_PURCHASE})"

TRANSACTION_LINES = rf"""
transaction_lines AS (
    SELECT file_name, line_no,
           nullif(f[1], '') AS transaction_id,
           nullif(f[2], '') AS product_id,
           nullif(f[3], '') AS description,
           try_cast(f[4] AS INTEGER) AS quantity,
           CASE WHEN strftime(try_cast(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[5]
                THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_ts,
           CASE WHEN regexp_full_match(f[6], '{DECIMAL_PATTERN}') AND isfinite(try_cast(f[6] AS DOUBLE))
                THEN try_cast(f[6] AS DOUBLE) END AS unit_price,
           try_cast(f[7] AS BIGINT) AS customer_id,
           nullif(f[8], '') AS country,
           line,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN len(f) != 8 THEN 'field_count'
                WHEN f[4] != '' AND (quantity IS NULL OR NOT regexp_full_match(f[4], '{_INTEGER_PATTERN}'))
                    THEN 'quantity'
                WHEN f[7] != ''
                    AND (customer_id IS NULL OR NOT regexp_full_match(f[7], '{_INTEGER_PATTERN}'))
                    THEN 'customer'
           END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM invoice_text)
)"""

POINT_LINES = f"""
point_lines AS (
    SELECT file_name, line_no, line,
           list_transform(f, lambda text: try_cast(trim(text) AS DOUBLE)) AS features,
           list_bool_and(list_transform(f, lambda text:
               regexp_full_match(text, ' *{DECIMAL_PATTERN} *')
               AND coalesce(isfinite(try_cast(trim(text) AS DOUBLE)), false))) AS is_vector,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN len(f) != 2 THEN 'field_count'
                WHEN NOT is_vector THEN 'coordinate'
           END AS reason
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM pickup_text)
)"""

LAYOUTS = f"layouts AS {valid_points_sql('center_layouts', 2)}"

PICKUPS = f"pickups AS {valid_points_sql('pickup_points', 2)}"

NEAREST_PER_LAYOUT = f"""
{PICKUPS},
{LAYOUTS},
ranked_centers AS (
    SELECT c.layout_name, p.point_id, p.features, p.logged_at, c.center_rank,
           {distance("p", "c")} AS distance,
           row_number() OVER (
               PARTITION BY c.layout_name, p.point_id ORDER BY distance, c.center_rank) AS choice
    FROM pickups p, layouts c
),
nearest AS (SELECT * FROM ranked_centers WHERE choice = 1)"""
