"""Helpers for building small test inputs and comparing results."""

import numpy as np
import pyarrow as pa

from reachpoint.operators.points import valid_points
from reachpoint.scale.bounded import create_local_dataframe

TRANSACTION_COLUMNS = (
    "transaction_id string, product_id string, description string, quantity int,"
    " invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string,"
    " loaded_on date"
)
LINE_COLUMNS = "file_name string, line_no bigint, line string"


def rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, mapping NaN to "NaN" so it compares equal."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (
        [x if x == x else "NaN" for x in column.to_pylist()] for column in table.columns
    )
    return list(zip(*columns))


def collect_sorted_rows(table) -> list[tuple]:
    return sorted(
        rows(table), key=lambda row: [(type(value).__name__, value) for value in row]
    )


def make_point_table(spark, vectors, ids=None, **extra_columns):
    """Build a validated point DataFrame in random row order, treating scalars as 1-D points."""
    vectors = np.asarray(vectors, float)
    vectors = vectors[:, None] if vectors.ndim == 1 else vectors
    ids = np.arange(len(vectors)) if ids is None else np.asarray(ids, np.int64)
    features = pa.array(vectors.tolist(), pa.list_(pa.float64()))
    table = pa.table({"point_id": ids, "features": features, **extra_columns})
    shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
    return valid_points(spark.createDataFrame(shuffled), vectors.shape[1])


def create_centers_df(spark, vectors):
    centers_df = make_point_table(spark, vectors)
    return centers_df.select(
        centers_df.point_id.cast("int").alias("center_rank"), "features"
    )


def create_raw_lines_df(spark, **lines_by_file):
    """Build a DataFrame of raw lines from keyword arguments mapping file names to their lines."""
    records = [
        (name, *numbered)
        for name, lines in lines_by_file.items()
        for numbered in enumerate(lines)
    ]
    return create_local_dataframe(spark, records, LINE_COLUMNS)


def clumps(
    seed: int, n: int, dimension: int = 2, spread: float = 6, extent: float = 60
):
    """Generate clustered points with outliers and many ties.

    Coordinates are rounded to whole numbers, and about a third of the points are identical.
    """
    rng = np.random.default_rng(seed)
    centers = rng.uniform(-extent, extent, (7, dimension))
    vectors = centers[rng.integers(7, size=n)] + rng.normal(0, spread, (n, dimension))
    outlier_mask = rng.random(n) < 0.03
    vectors[outlier_mask] *= rng.uniform(2, 9, (outlier_mask.sum(), 1))
    vectors[rng.random(n) < 1 / 3] = centers[0]
    return vectors.round()
