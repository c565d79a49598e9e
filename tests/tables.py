"""Test helpers for reading a directory of tables through DuckDB and as NumPy arrays."""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np

from reachpoint.queries.inputs import DIMENSIONS
from reachpoint.queries.inputs_sql import valid_points_sql
from tests import brute_force


@dataclass
class Points:
    """Valid points sorted by ID, with one optional extra column."""

    ids: np.ndarray
    vectors: np.ndarray
    extra: np.ndarray

    def __getitem__(self, selection) -> "Points":
        return Points(
            self.ids[selection], self.vectors[selection], self.extra[selection]
        )

    def vectors_of(self, ids) -> np.ndarray:
        indices = np.searchsorted(self.ids, ids)
        assert list(self.ids[indices]) == list(ids)
        return self.vectors[indices]


class TableStore:
    """A directory of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.sql = duckdb.connect().sql
        for path in folder.glob("*.parquet"):
            self.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")

    def points(self, table_name: str, extra: str = "1", where: str = "true") -> Points:
        source = valid_points_sql(table_name, DIMENSIONS[table_name])
        return self.points_of(
            f"SELECT point_id, features, {extra} FROM {source} WHERE {where}"
        )

    def points_of(self, query: str) -> Points:
        return Points(*map(np.array, zip(*self.sql(f"{query} ORDER BY 1").fetchall())))

    @cached_property
    def pickups(self) -> Points:
        return self.points("pickup_points")

    @cached_property
    def pickup_solution(self) -> brute_force.Solution:
        return brute_force.kcenter_outliers(
            self.pickups.ids, self.pickups.vectors, 10, 100, 16
        )

    @property
    def pickup_centers(self) -> np.ndarray:
        return self.pickups.vectors[self.pickup_solution.rows]
