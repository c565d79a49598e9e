"""Readers for transaction and point files in headerless, unquoted CSV format.

Parsing never drops a line. It adds a `reason` column that is null for accepted lines, so that a
job can either quarantine rejected lines or fail on them.

Input is either a table with `file_name`, `line_no` and `line`, or a raw file scan. A scan reads
large files in parallel splits, so line numbers are unknown. Each line instead has a `split_start`
and a `serial` that increments within the split. Line numbers are derived from these once the lines
in each split have been counted.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    mode,
    monotonically_increasing_id,
    nullif,
    replace,
    shiftright,
    size,
    split,
    trim,
    url_decode,
    when,
)

from reachpoint.arguments import require_integer, require_non_empty_string
from reachpoint.functions.bits import bit_mask, count_bits_below
from reachpoint.functions.evaluation import evaluate_once
from reachpoint.functions.parsing import (
    count_fields,
    parse_decimal,
    parse_integer,
    parse_numbers,
    parse_timestamp,
)
from reachpoint.functions.vectors import is_valid_vector
from reachpoint.operators.points import with_dimension
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import join_run_offsets, exclusive_running_sum
from reachpoint.scale.skew import lookup_join
from reachpoint.sources.tables import file_stream_reader

# The fields of a transaction line, in order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

SPLIT_KEYS = ("file_name", "split_start")
SPLIT_AGGREGATES = ("count(*) AS n_lines", "min(serial) AS first_serial")


class RejectedLineError(ValueError):
    """Raised when an input line is rejected in strict mode."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file or directory into `file_name`, `split_start`, `line` and `serial`."""
    require_non_empty_string(path=path)
    return _with_file_metadata(spark.read.text(path)).withColumn(
        "serial", monotonically_increasing_id()
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files arriving in a directory. Call `number_lines` on each micro-batch."""
    require_non_empty_string(path=path)
    return _with_file_metadata(file_stream_reader(spark).text(path))


def line_position_columns(lines: DataFrame) -> list[str]:
    """Return the columns of `lines` that identify a line's source position."""
    return [
        name for name in (*SPLIT_KEYS, "serial", "line_no") if name in lines.columns
    ]


def number_lines(lines: DataFrame) -> DataFrame:
    """Return `file_name`, 0-based `line_no` and `line`, checkpointing unnumbered input first."""
    if "line_no" in lines.columns:
        return lines
    if "serial" not in lines.columns:
        lines = lines.withColumn("serial", monotonically_increasing_id())
    lines = materialize(lines)
    return with_line_numbers(lines, _aggregate_splits(lines)).select(
        "file_name", "line_no", "line"
    )


def with_line_numbers(lines: DataFrame, split_stats: DataFrame | None) -> DataFrame:
    """Add `line_no`, if missing, to any subset of a scan, given the full scan's `SPLIT_AGGREGATES`."""
    if "line_no" in lines.columns:
        return lines
    first_line_no = exclusive_running_sum(
        "n_lines", Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(
        *SPLIT_KEYS, (first_line_no - col("first_serial")).alias("line_no")
    )
    return lookup_join(lines, offsets, SPLIT_KEYS).withColumn(
        "line_no", expr("line_no + serial")
    )


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Add the eight typed transaction fields and a rejection `reason`.

    Empty fields become null. Invalid timestamps and prices also become null, since no count depends
    on them. An invalid quantity or customer ID rejects the line.
    """
    raw = {
        name: nullif(get("_fields", position), lit(""))
        for position, name in enumerate(TRANSACTION_FIELDS)
    }
    typed = {
        **raw,
        "quantity": parse_integer(raw["quantity"], "int"),
        "invoice_ts": parse_timestamp(raw["invoice_ts"]),
        "unit_price": parse_decimal(raw["unit_price"]),
        "customer_id": parse_integer(raw["customer_id"], "bigint"),
    }
    reason = (
        _shape_rejection_reason(size("_fields"), len(TRANSACTION_FIELDS))
        .when(raw["quantity"].isNotNull() & typed["quantity"].isNull(), "quantity")
        .when(
            raw["customer_id"].isNotNull() & typed["customer_id"].isNull(), "customer"
        )
    )
    return (
        lines.withColumn("_fields", evaluate_once(split("line", ",")))
        .withColumns({**typed, "reason": reason})
        .drop("_fields")
    )


def parse_point_lines(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse each line into a `features` vector and add a rejection `reason`."""
    require_integer(1, dimension=dimension)
    invalid_reason = _shape_rejection_reason(count_fields("line"), dimension).otherwise(
        "coordinate"
    )
    reason = when(is_valid_vector("features", dimension), lit(None)).otherwise(
        invalid_reason
    )
    parsed = lines.withColumn("features", evaluate_once(parse_numbers("line")))
    return parsed.withColumn("reason", reason)


def infer_dimension(lines: DataFrame) -> int:
    """Return the most common vector length among the lines that parse as vectors."""
    vectors = lines.select(
        evaluate_once(parse_numbers("line")).alias("vector")
    ).dropna()
    dimension = vectors.agg(mode(size("vector"), deterministic=True)).first()[0]
    if dimension is None:
        raise ValueError("the input holds no points")
    return dimension


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("reason").isNull()).drop("line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source position and rejection reason."""
    position_cols = [
        name for name in ("file_name", "line_no") if name in parsed.columns
    ]
    return parsed.where(col("reason").isNotNull()).select(
        *position_cols, "line", "reason"
    )


def require_all_accepted(parsed: DataFrame) -> None:
    """Raise `RejectedLineError`, reporting one offending line, if any line is rejected."""
    rejected_row = rejected_lines(parsed).first()
    if rejected_row is not None:
        raise RejectedLineError(f"rejected input line: {rejected_row.asDict()}")


class PointLines:
    """Parsed point lines in a single checkpoint that retains raw text only for rejected lines.

    If `dimension` is None, it is inferred as the most common vector length.
    """

    def __init__(self, lines: DataFrame, dimension: int | None):
        self._dimension = infer_dimension(lines) if dimension is None else dimension
        parsed = parse_point_lines(
            lines.select(*line_position_columns(lines), "line"), self._dimension
        )
        rejected_text = when(isnotnull("reason"), col("line"))
        self._lines = materialize(parsed.withColumn("line", rejected_text))
        self._is_scan = "line_no" not in lines.columns
        self._splits = (
            materialize(_aggregate_splits(self._lines)) if self._is_scan else None
        )
        self.parsed = with_line_numbers(self._lines, self._splits)

    def counts(self) -> Row:
        """Return the total (`n_rows`) and rejected (`n_rejected`) line counts."""
        return self._lines.selectExpr(
            "count(*) AS n_rows", "count(reason) AS n_rejected"
        ).first()

    def accepted(self) -> DataFrame:
        """Return the `file_name`, `line_no` and `features` of the accepted lines."""
        points = accepted_lines(self.parsed).select("file_name", "line_no", "features")
        return with_dimension(points, self._dimension)

    def points(self) -> DataFrame:
        """Return the accepted lines with a consecutive 0-based `point_id` in file and line order.

        To avoid a sort, points are counted per run, and each ID is the run's offset plus the
        point's index within the run. For a scan, the runs are its splits, which are still ordered.
        A table is unordered, so each run covers 64 line numbers, with a bitmap of those present.
        """
        points = accepted_lines(self._lines)
        if self._is_scan:
            points = points.withColumn("ordinal", monotonically_increasing_id())
            run_id = col("split_start")
            summary = F.min("ordinal")
            index_in_run = col("ordinal") - col("summary")
        else:
            run_id = shiftright("line_no", 6)
            summary = bit_or(bit_mask(col("line_no")))
            index_in_run = count_bits_below(col("summary"), col("line_no"))
        points = points.withColumn("run", run_id)
        keys = ["file_name", "run"]
        runs = points.groupBy(*keys).agg(
            count("*").alias("length"), summary.alias("summary")
        )
        numbered = with_line_numbers(
            join_run_offsets(points, runs, keys), self._splits
        ).select(
            (col("offset") + index_in_run).alias("point_id"),
            "file_name",
            "line_no",
            "features",
        )
        return with_dimension(numbered, self._dimension)


def read_transactions(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read transaction files. Invalid lines raise an error if `strict`, and are skipped otherwise."""
    require_non_empty_string(path=path)
    parsed = parse_transaction_lines(
        _with_file_metadata(spark.read.text(path)).drop("split_start")
    )
    if strict:
        require_all_accepted(parsed)
    return accepted_lines(parsed)


def read_points(
    spark: SparkSession, path: str, dimension: int | None = None, strict: bool = True
) -> DataFrame:
    """Read point files. Invalid lines raise an error if `strict`, and are skipped otherwise.

    If `dimension` is None, it is inferred as the most common vector length.
    """
    lines = PointLines(read_lines(spark, path), dimension)
    if strict:
        require_all_accepted(lines.parsed)
    return lines.points()


def _aggregate_splits(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*SPLIT_KEYS).agg(*map(expr, SPLIT_AGGREGATES))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    # Spark reports the path as a URI, where "+" is literal; escape it so it isn't decoded as a space.
    escaped_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return df.select(
        url_decode(escaped_path).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def _shape_rejection_reason(n_fields: Column, expected: int) -> Column:
    return when(trim("line") == "", "blank").when(n_fields != expected, "field_count")
