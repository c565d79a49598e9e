import gzip
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, raise_error, when

from reachpoint.functions.parsing import parse_vector
from reachpoint.functions.vectors import euclidean
from reachpoint.kernels.geometry import distance
from reachpoint.operators.points import (
    InvalidPointError,
    assign_shards,
    build_validation_report,
)
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.scale.limits import BROADCAST_VALUES
from reachpoint.sources.stored import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    load,
    store,
)
from reachpoint.sources.tables import stream_table
from reachpoint.sources.text import (
    PointLines,
    RejectedLineError,
    read_lines,
    read_points,
    read_transactions,
)
from tests.support import (
    LINE_COLUMNS,
    create_raw_lines_df,
    make_point_table,
    collect_sorted_rows,
)


@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_ids_follow_line_order_regardless_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    (tmp_path / "b.txt").write_text(
        "x,y\n" + "\r\n".join(f"{n}, 0," for n in range(50, 400))
    )
    (tmp_path / "a.txt.gz").write_bytes(
        gzip.compress(b"".join(b"%d,0\n\n" % n for n in range(50)))
    )
    points_df = read_points(spark, str(tmp_path), strict=False)
    line_numbers = [*range(0, 100, 2), *range(1, 351)]
    expected = [(n, line_no, [n, 0]) for n, line_no in enumerate(line_numbers)]
    assert collect_sorted_rows(points_df.drop("file_name")) == expected


def test_ids_follow_file_name_code_point_order(spark, tmp_path):
    file_names = sorted(
        f"a{separator}b.txt" for separator in (" ", "!", "^", "Z", "%", "%20", "+")
    )
    for index, name in enumerate(file_names):
        (tmp_path / name).write_text(f"{index}\n")
    assert collect_sorted_rows(read_points(spark, str(tmp_path))) == [
        (index, f"file:{tmp_path}/{name}", 0, [index])
        for index, name in enumerate(file_names)
    ]


@pytest.mark.parametrize("broadcast_values", [10**6, 8])
def test_ids_are_consecutive_for_unordered_lines_with_gaps(
    spark, configure, broadcast_values
):
    configure(BROADCAST_VALUES.setting, broadcast_values)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    line_keys = [(name, n) for name in ("a", "b") for n in [*range(200), 255, 10**12]]
    rows = [(name, n, "x" if n % 5 == 1 else "1,2") for name, n in reversed(line_keys)]
    lines_df = create_local_dataframe(spark, rows, LINE_COLUMNS).repartition(5)
    valid_keys = [key for key in line_keys if key[1] % 5 != 1]
    numbered_df = PointLines(lines_df, dimension=2).points().drop("features")
    assert collect_sorted_rows(numbered_df) == [
        (n, *key) for n, key in enumerate(valid_keys)
    ]


def test_read_points_enforces_inferred_or_explicit_dimension(spark, tmp_path):
    (tmp_path / "points.txt").write_text("1,2,3\n4,5\n6,7,8")
    assert read_points(spark, str(tmp_path), strict=False).count() == 2
    assert read_points(
        spark, str(tmp_path), dimension=2, strict=False
    ).first().features == [4, 5]
    with pytest.raises(
        RejectedLineError, match="'line_no': 1, 'line': '4,5'.*field_count"
    ):
        read_points(spark, str(tmp_path))


def test_long_lines_are_parsed_without_truncation(spark):
    lines_df = create_raw_lines_df(
        spark, a=["1.5," * 200_000, "1.5," * 200_000 + "x", "0" * 500_000 + "7,1"]
    )
    sizes_df = lines_df.select("line_no", array_size(parse_vector("line")))
    assert collect_sorted_rows(sizes_df) == [(0, 200_000), (1, None), (2, 2)]


def test_transaction_text_fields_are_preserved_verbatim(spark, tmp_path):
    # Both lines are synthetic; the second is intentionally malformed.
    lines = ['7,09a,"MUG\\ ,+2,2024-03-10 02:30:00,n/a,,Land ', "7,9,,x,,,,"]
    (tmp_path / "till.csv").write_text("\n".join(lines))
    valid_df = read_transactions(spark, str(tmp_path), strict=False)
    assert collect_sorted_rows(valid_df.drop("file_name")) == [
        ("7", "09a", '"MUG\\ ', 2, datetime(2024, 3, 10, 2, 30), None, None, "Land ")
    ]
    with pytest.raises(RejectedLineError, match="quantity"):
        read_transactions(spark, str(tmp_path))


def test_stream_table_reads_parquet_directory(spark, tmp_path):
    spark.range(50, numPartitions=3).write.parquet(f"{tmp_path}/numbers.parquet")
    stream_df = stream_table(spark, str(tmp_path), "numbers")
    query = stream_df.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 50


def test_read_lines_requires_path(spark):
    with pytest.raises(ValueError, match="path"):
        read_lines(spark, None)


def test_distance_implementations_match_exactly(spark):
    a, b = np.random.default_rng(1).normal(size=(2, 500, 12))
    pairs_df = make_point_table(spark, a, other=b.tolist())
    distance_cols = euclidean("features", "other"), euclidean("features", "other", 12)
    assert collect_sorted_rows(pairs_df.select("point_id", *distance_cols)) == [
        (n, dist, dist) for n, dist in enumerate(distance(a, b))
    ]


def test_float_vector_distances_use_double_precision(spark):
    a, b = (
        np.random.default_rng(2)
        .normal(size=(2, 100, 5))
        .astype(np.float32)
        .astype(float)
    )
    pairs_df = make_point_table(spark, a, other=b.tolist())
    float_cols = [col(name).cast("array<float>") for name in ("features", "other")]
    distances_df = pairs_df.select(
        "point_id", euclidean(*float_cols), euclidean(*float_cols, 5)
    )
    assert collect_sorted_rows(distances_df) == [
        (n, dist, dist) for n, dist in enumerate(distance(a, b))
    ]


@pytest.mark.parametrize(
    ("other", "dimension"),
    [
        ([0, 0, 9], 2),
        ([0, 0], None),
        ([0, 0, np.nan], 3),
        ([0, None, 1], None),
        (None, None),
    ],
)
def test_distance_requires_finite_vectors_of_equal_length(spark, other, dimension):
    pair_df = create_local_dataframe(
        spark, [([0, 0, 5], other)], "a array<double>, b array<double>"
    )
    with pytest.raises(PySparkException, match="expected two vectors"):
        pair_df.select(euclidean("a", "b", dimension)).collect()


def test_strict_validation_error_includes_table_and_point_id(spark):
    valid_df = make_point_table(spark, [1, 2])
    invalid_df = make_point_table(spark, [1, 2], weight=[0, -1])
    report_df = build_validation_report({"good": (valid_df, 1)}, strict=True)
    assert collect_sorted_rows(report_df) == [("good", "ok", 2, 0)]
    with pytest.raises(InvalidPointError, match="bad: point 1: bad_weight"):
        build_validation_report(
            {"good": (valid_df, 1), "bad": (invalid_df, 1)}, strict=True
        )


def test_scatter_balances_shards_for_strided_ids(spark):
    points_df = spark.range(0, 160_000, 16).toDF("point_id")
    shard_sizes = collect_sorted_rows(
        assign_shards(points_df, 16, scatter=True).groupBy("shard").count()
    )
    assert [shard for shard, size in shard_sizes if abs(size - 625) < 100] == list(
        range(16)
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store(spark.range(3), str(tmp_path))
    failing_df = spark.range(9).select(
        when(col("id") == 8, raise_error("lost")).otherwise(1)
    )
    with pytest.raises(PySparkException):
        store(failing_df.toDF("id"), str(tmp_path))
    assert load(spark, str(tmp_path)).count() == 3
    assert store(spark.range(5), str(tmp_path)).count() == 5


def test_writer_removes_only_its_own_old_snapshots(spark, tmp_path):
    store(spark.range(1), str(tmp_path))
    (existing_snapshot,) = tmp_path.glob("_writes/*")
    table = SnapshotTable(spark, str(tmp_path))
    for size in range(2, 7):
        table.replace(spark.range(size))
    assert existing_snapshot.exists() and len(list(tmp_path.glob("_writes/*"))) == 3
    assert load(spark, str(tmp_path)).count() == 6


def test_append_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in ("first", "second", "first"):
        AppendTable(spark, str(tmp_path)).append(spark.range(2), batch_id)
    assert AppendTable(spark, str(tmp_path)).read().count() == 4


def test_direct_parquet_read_after_rerun_cannot_return_duplicates(spark, tmp_path):
    for _ in range(2):
        store(spark.range(10), str(tmp_path))
    with pytest.raises(PySparkException):
        spark.read.parquet(str(tmp_path))
    assert (
        spark.read.parquet(*SnapshotTable(spark, str(tmp_path)).data_folders()).count()
        == 10
    )


def test_append_table_uses_tiered_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), compact_after=2)
    for batch_id in range(9):
        new_rows_df = table.append_unseen(spark.range(batch_id + 1), batch_id, ["id"])
        assert collect_sorted_rows(new_rows_df) == [(batch_id,)]
    assert (
        len(table.data_folders()) == 2
        and len(list(tmp_path.glob("_commits/*.json"))) == 2
    )
    assert collect_sorted_rows(load(spark, str(tmp_path))) == [(n,) for n in range(9)]


def test_empty_table_preserves_schema(spark, tmp_path):
    empty_df = create_local_dataframe(spark, [], "day date, n int")
    assert store(empty_df, str(tmp_path), ["day"]).dtypes == empty_df.dtypes
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path / "elsewhere"))


def test_compaction_deletes_old_writes_but_retains_batch_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for batch_id in range(7):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    reopened = KeyedTable(spark, str(tmp_path), ["id"])
    assert len(list(tmp_path.glob("_writes/*"))) == 3
    assert reopened.has(0) and reopened.read().count() == 7


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (AppendTable(spark, str(tmp_path)) for _ in range(2))
    first_writer.append(spark.range(1), "one")
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(1), "other")


def test_accumulate_is_idempotent_across_replays_and_compaction(spark, tmp_path):
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
        batch_df = create_local_dataframe(
            spark, [(-1, 1), (batch_id, 1)], "key int, n bigint"
        )
        table.accumulate(batch_df, batch_id, n=F.sum("n"))
    assert collect_sorted_rows(load(spark, str(tmp_path))) == [
        (-1, 5),
        *((key, 1) for key in range(5)),
    ]
