"""Jobs that load raw text into typed tables and quarantine invalid lines.

The jobs take a DataFrame of lines, as returned by `sources.text.read_lines` for a file or folder.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when

from reachpoint.operators.points import assign_shards
from reachpoint.scale.lineage import materialize
from reachpoint.sources.stored import store
from reachpoint.sources.text import (
    SPLIT_KEYS,
    SPLIT_AGGREGATES,
    PointLines,
    accepted_lines,
    number_lines,
    parse_transaction_lines,
    line_position_columns,
    rejected_lines,
    require_all_accepted,
    with_line_numbers,
)


def validate_lines(parsed_df: DataFrame, output: str, strict: bool) -> None:
    """Write the rejected lines to `output/rejected`, or fail on the first one if `strict`."""
    if strict:
        require_all_accepted(parsed_df)
    store(rejected_lines(parsed_df), f"{output}/rejected")


def validate_point_lines(
    lines: DataFrame, dimension: int | None, output: str, strict: bool
) -> PointLines:
    """Parse and validate point lines. If `dimension` is None, expect the most common one."""
    point_lines = PointLines(lines, dimension)
    validate_lines(point_lines.parsed, output, strict)
    return point_lines


def validate_and_deduplicate(
    parsed_df: DataFrame,
    predicate: Column,
    keys: Sequence[str],
    output: str,
    strict: bool,
) -> tuple[DataFrame, tuple[int, int, int]]:
    """Validate lines and return the distinct non-null `keys` of accepted ones matching `predicate`.

    Also returns the counts of all lines, rejected lines and distinct keys. A single aggregation
    over the text computes all of this, so that nothing is stored or shuffled per input line.
    """
    is_rejected = isnotnull("reason")
    is_file_scan = "line_no" not in parsed_df.columns
    group_cols = {key: when(~is_rejected & predicate, col(key)) for key in keys}
    group_cols["rejected"] = when(
        is_rejected, struct(*line_position_columns(parsed_df), "line", "reason")
    )
    keyed_df = parsed_df.withColumns(group_cols)
    if is_file_scan:
        grouped = keyed_df.groupingSets(
            [[*group_cols], [*SPLIT_KEYS]], *group_cols, *SPLIT_KEYS
        )
        aggregated_df = grouped.agg(*map(expr, SPLIT_AGGREGATES))
    else:
        aggregated_df = keyed_df.groupBy(*group_cols).agg(count("*").alias("n_lines"))
    aggregated_df = materialize(aggregated_df)

    split_stats = (
        aggregated_df.where(isnotnull("split_start")) if is_file_scan else None
    )
    line_groups = (
        aggregated_df.where(isnull("split_start")) if is_file_scan else aggregated_df
    )
    rejected_df = line_groups.where(isnotnull("rejected")).select("rejected.*")
    validate_lines(with_line_numbers(rejected_df, split_stats), output, strict)
    counts = (
        line_groups.agg(F.sum("n_lines"), count("rejected"), count(keys[0]))
        .fillna(0)
        .first()
    )
    return line_groups.select(*keys).dropna(), tuple(counts)


def load_transactions(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write the typed transactions to `output/transactions`. A rerun overwrites them."""
    parsed_df = parse_transaction_lines(number_lines(lines))
    validate_lines(parsed_df, output, strict)
    return store(accepted_lines(parsed_df), f"{output}/transactions")


def load_points(
    lines: DataFrame, output: str, dimension: int | None = None, strict: bool = False
) -> DataFrame:
    """Write the points, numbered in line order, to `output/points`. A rerun overwrites them."""
    return store(
        validate_point_lines(lines, dimension, output, strict).points(),
        f"{output}/points",
    )


def quarantine_lines(
    parsed_by_source: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Write the rejected lines of several inputs to one table, partitioned by `source_table`."""
    rejected_dfs = [
        rejected_lines(parsed_df).select(lit(source).alias("source_table"), "*")
        for source, parsed_df in parsed_by_source.items()
    ]
    return store(
        reduce(DataFrame.unionByName, rejected_dfs),
        f"{output}/rejected",
        ["source_table"],
    )


def write_shards(points: DataFrame, num_shards: int, output: str) -> DataFrame:
    """Write the points partitioned into near-equal shards, regardless of the id distribution."""
    return store(
        assign_shards(points, num_shards, scatter=True), f"{output}/points", ["shard"]
    )
