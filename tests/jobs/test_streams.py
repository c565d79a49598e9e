"""Streaming results match batch results regardless of arrival order or restart point."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reachpoint.operators.points import valid_points
from reachpoint.queries import streams_sql
from reachpoint.queries.inputs import read_layout
from reachpoint.sources.tables import stream_table
from reachpoint.sources.text import stream_lines
from reachpoint.streaming.clustering import StreamCoreset, StreamKCenter
from reachpoint.streaming.monitoring import CenterLoad, OutlierAlerts, WeeklyObjective
from reachpoint.streaming.transactions import (
    CountryTopProducts,
    DailyPopularity,
    LivePopularity,
    TransactionIngest,
)
from tests import brute_force
from tests.support import (
    create_centers_df,
    clumps,
    make_point_table,
    collect_sorted_rows,
)


def stream_one_file_per_batch(spark, input_dir, batches):
    """Return a stream that delivers each Arrow table as one micro-batch."""
    input_dir.mkdir(exist_ok=True)
    for batch in batches:
        pq.write_table(
            batch, input_dir / f"{len(list(input_dir.iterdir())):03d}.parquet"
        )
    schema = spark.read.parquet(str(input_dir)).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


@pytest.mark.parametrize(
    ("job", "settings", "source", "last_table", "sql"),
    [
        (TransactionIngest, {}, "invoice_text", "rejected", streams_sql.LINES_PER_FILE),
        (
            LivePopularity,
            {},
            "invoice_rows",
            "popularity",
            streams_sql.ALL_TIME_POPULARITY,
        ),
        (
            CountryTopProducts,
            {"h": 5},
            "invoice_rows",
            "leaders",
            streams_sql.COUNTRY_LEADERS,
        ),
        (
            DailyPopularity,
            {"max_delay": 7},
            "invoice_rows",
            "popularity",
            streams_sql.DAILY_POPULARITY,
        ),
        (CenterLoad, {}, "pickup_points", "hours", streams_sql.CENTER_LOAD),
        (
            WeeklyObjective,
            {"z": 10},
            "pickup_points",
            "weeks",
            streams_sql.WEEKLY_OBJECTIVE,
        ),
        (
            OutlierAlerts,
            {"radius": 0.5},
            "pickup_text",
            "rejected",
            streams_sql.OUTLIER_ALERTS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_counts_rows_exactly_once(
    spark, made_up_tables, tmp_path, stopped_at, job, settings, source, last_table, sql
):
    rows = pq.read_table(f"{made_up_tables.folder}/{source}.parquet")
    batches = [
        rows.slice(0, 0),
        *(rows.take(np.arange(n, len(rows), 3)) for n in range(3)),
    ]
    stream = stream_one_file_per_batch(spark, tmp_path / "in", batches)
    if source == "pickup_points":
        stream = valid_points(stream, 2)
    if source.startswith("pickup"):
        settings = {**settings, "centers": read_layout(spark, made_up_tables.folder)}

    def run_job():
        return collect_sorted_rows(
            job(spark, str(tmp_path / "out"), **settings).catch_up(stream)
        )

    with stopped_at(last_table, write=2):
        run_job()
    expected = collect_sorted_rows(made_up_tables.sql(sql).to_arrow_table())
    assert run_job() == expected

    # Delete the last checkpoint commit so Spark replays a batch that was already written.
    for commit_file in tmp_path.glob("out/checkpoint/commits/*3*"):
        commit_file.unlink()
    assert run_job() == expected


def shuffle_bytes_written(df):
    """Execute the DataFrame and return its total shuffle write bytes. AQE must be disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleBytesWritten").value()
    return total


def test_unsorted_input_shuffles_as_compactly_as_sorted_input(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.enabled", False)
    # Synthetic purchases that fit in a single Arrow batch.
    country, product, customer = (
        np.random.default_rng(0).integers([20, 30, 500], size=(9000, 3)).T
    )
    unsorted_table = pa.table(
        {
            "country": [f"Country {n}" for n in country],
            "product_id": (product**3).astype(str),
            "customer_id": customer,
            "quantity": np.ones(9000, np.int32),
        }
    )
    sorted_table = unsorted_table.sort_by(
        [(name, "ascending") for name in unsorted_table.column_names]
    )
    pq.write_table(unsorted_table, tmp_path / "mixed")
    pq.write_table(sorted_table, tmp_path / "sorted")
    job = CountryTopProducts(spark, str(tmp_path / "out"), h=5)
    unsorted_bytes, sorted_bytes = (
        shuffle_bytes_written(job.prepare(spark.read.parquet(str(tmp_path / name))))
        for name in ("mixed", "sorted")
    )
    assert 0 < unsorted_bytes <= 1.05 * sorted_bytes


def test_null_empty_and_duplicate_keys_across_batches(spark, tmp_path):
    # Synthetic sales whose string keys differ only in length, case or whitespace.
    noon = datetime(2024, 1, 5, 12)
    sales = pa.table(
        {
            "country": ["N", "N", "N", "N", "N ", "", None, "N", "N", "N"],
            "product_id": ["9", "9", "10", "", "a", "A", "9", None, "9", "9"],
            "customer_id": [1, 1, 1, -1, 2, 2, 3, 4, None, 5],
            "quantity": [1, 1, 1, 1, 1, 1, 1, 1, 1, None],
            "invoice_ts": [None, noon, *[None] * 8],
        }
    )
    stream = stream_one_file_per_batch(
        spark, tmp_path / "in", [sales[7:], sales[:1], sales]
    )
    top_products_df = CountryTopProducts(
        spark, str(tmp_path / "leaders"), h=5
    ).catch_up(stream)
    assert collect_sorted_rows(top_products_df) == [
        ("", 1, "A", 1),
        ("N", 1, "", 1),
        ("N", 2, "10", 1),
        ("N", 3, "9", 1),
        ("N ", 1, "a", 1),
    ]
    popularity_df = LivePopularity(spark, str(tmp_path / "popularity")).catch_up(stream)
    assert collect_sorted_rows(popularity_df) == [
        ("", 1, None),
        ("10", 1, None),
        ("9", 2, noon),
        ("A", 1, None),
        ("a", 1, None),
    ]


@pytest.mark.parametrize("arrival", ["shuffled", "spreading outward", "closing in"])
def test_coreset_error_does_not_accumulate_across_batches(
    spark, tmp_path, stopped_at, arrival
):
    vectors = clumps(4, 900, spread=3, extent=200)
    if arrival != "shuffled":
        by_distance = np.argsort(np.abs(vectors - vectors[0]).sum(axis=1))
        vectors = vectors[
            by_distance if arrival == "spreading outward" else by_distance[::-1]
        ]
    rows = make_point_table(spark, vectors).toArrow().sort_by("point_id")
    batches = [rows.slice(start, 100) for start in range(0, 900, 100)]
    stream = valid_points(stream_one_file_per_batch(spark, tmp_path / "in", batches), 2)

    with stopped_at("summary", write=4):
        StreamCoreset(spark, str(tmp_path / "out"), size=40).catch_up(stream)
    coreset_df = StreamCoreset(spark, str(tmp_path / "out"), size=40).catch_up(stream)

    ids, _, weights = zip(*collect_sorted_rows(coreset_df))
    radius = brute_force.objective(
        vectors, vectors[brute_force.farthest_first(vectors, 40)], 0
    )
    assert len(ids) <= 40 and sum(weights) == 900
    assert brute_force.can_assign(vectors, vectors[list(ids)], weights, 8 * radius)
    assert len(list(tmp_path.glob("out/summary/_commits/*.json"))) <= 4


def test_coreset_merges_many_partitions_by_sampling_and_pruning(spark, tmp_path):
    vectors = clumps(5, 2000, spread=3, extent=200)
    job = StreamCoreset(spark, str(tmp_path), size=3)
    job.store(make_point_table(spark, vectors).repartition(80), batch_id=0)
    ids, _, weights = zip(*collect_sorted_rows(job.result()))
    radius = brute_force.objective(
        vectors, vectors[brute_force.farthest_first(vectors, 3)], 0
    )
    assert len(ids) <= 3 and sum(weights) == 2000
    assert brute_force.can_assign(vectors, vectors[list(ids)], weights, 8 * radius)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, made_up_tables, tmp_path
):
    stream = stream_table(spark, made_up_tables.folder, "invoice_rows")
    query = LivePopularity(spark, str(tmp_path)).start(stream)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_state_rows_are_looked_up_once_and_counted_only_on_request(
    spark, configure, tmp_path
):
    def run_and_get_state_metrics(customer_ids):
        # Synthetic purchases of a single product.
        sale = {"product_id": "9", "quantity": 1, "invoice_ts": datetime(2024, 1, 5)}
        sales = pa.Table.from_pylist([sale | {"customer_id": n} for n in customer_ids])
        job = LivePopularity(spark, str(tmp_path / "out"))
        query = job.start(stream_one_file_per_batch(spark, tmp_path / "in", [sales]))
        query.awaitTermination()
        assert job.result().first().popularity == customer_ids.stop
        return query.lastProgress.stateOperators

    lookups = [
        op.customMetrics["rocksdbGetCount"]
        for op in run_and_get_state_metrics(range(50))
    ]
    assert sorted(lookups) == [1, 50]

    conf_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    assert spark.conf.get(conf_key, None) is None
    configure(conf_key, "true")
    assert sorted(
        op.numRowsTotal for op in run_and_get_state_metrics(range(40, 60))
    ) == [1, 60]


def test_centers_update_when_new_cluster_arrives(spark, tmp_path):
    coordinates = [*range(30), *range(1000, 1030), -5000, *range(9000, 9030)]
    rows = make_point_table(spark, coordinates).toArrow().sort_by("point_id")

    def run_and_get_centers(batch):
        stream = valid_points(
            stream_one_file_per_batch(spark, tmp_path / "in", [batch]), 1
        )
        centers_df = StreamKCenter(spark, str(tmp_path / "out"), k=3, z=1).catch_up(
            stream
        )
        return {(row.features[0] // 1000, row.n_points) for row in centers_df.collect()}

    assert run_and_get_centers(rows.slice(0, 60)) == {(0, 60), (1, 60)}
    assert run_and_get_centers(rows.slice(60)) == {(0, 91), (1, 91), (9, 91)}


def test_raw_files_are_ingested_incrementally_with_line_numbers(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "in").mkdir()
    stream = stream_lines(spark, str(tmp_path / "in"))
    # Synthetic sales whose invoice number equals their line number, plus one malformed line.
    text = "".join(f"{n},9,MUG,1,,,7,North\n" for n in range(60)) + "broken"
    for name in ("monday.csv", "tuesday.csv"):
        (tmp_path / "in" / name).write_text(text)
        job = TransactionIngest(spark, str(tmp_path / "out"))
        counts_df = job.catch_up(stream)
    assert collect_sorted_rows(counts_df.drop("file_name")) == [(60, 1, 60)] * 2
    assert job.transactions.read().where("line_no != bigint(transaction_id)").isEmpty()


def test_monitor_rejects_empty_centers(spark, tmp_path):
    with pytest.raises(ValueError, match="no centers"):
        CenterLoad(spark, str(tmp_path), create_centers_df(spark, []))
