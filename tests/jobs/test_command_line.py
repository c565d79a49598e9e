import pyarrow.parquet as pq
import pytest

from reachpoint.cli import main
from reachpoint.sources.stored import load
from reachpoint.sources.text import RejectedLineError
from tests.support import collect_sorted_rows

# Synthetic sales: a repeat purchase, a return, a null customer, two countries and a malformed line.
SALES = """\
1,9,MUG,2,2024-01-01 10:00:00,1.5,1,North
2,9,MUG,1,2024-01-02 10:00:00,1.5,1,South
3,9,MUG,-3,2024-01-03 10:00:00,1.5,1,North
4,10,JUG,1,2024-01-04 10:00:00,2.5,2,North
5,7,CUP,1,2024-01-05 10:00:00,0.5,1,North
6,7,CUP,1,2024-01-06 10:00:00,0.5,2,South
7,7,CUP,0,2024-01-07 10:00:00,0.5,3,North
8,7,CUP,1,2024-01-08 10:00:00,0.5,,North
not a sale
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command on the given input text and returns its stdout."""

    def run_cli(text, command):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / "input.txt").write_text(text)
        main([*command.split(), str(tmp_path / "in"), str(tmp_path / "out")])
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize(
    ("top", "country", "n_pairs", "listed"),
    [
        (2, "all", 4, [("7", 2), ("10", 1)]),
        (0, "all", 4, [("10", 1), ("7", 2), ("9", 1)]),
        (-1, "all", 4, []),
        (5, "South", 2, [("7", 1), ("9", 1)]),
        (0, "south", 0, []),
    ],
)
def test_popularity_report_is_written_in_sorted_order(
    run, tmp_path, top, country, n_pairs, listed
):
    stdout = run(SALES, f"popularity --partitions 3 --top {top} --country {country}")
    files = sorted(tmp_path.glob("out/report/_writes/*/*.parquet"))
    report_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [(row["product_id"], row["popularity"]) for row in report_rows] == listed
    assert f"n_rows: 9\nn_rejected: 1\nn_pairs: {n_pairs}\n" in stdout


def test_rejected_line_numbers_are_preserved_across_file_splits(
    spark, configure, run, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 150)
    stdout = run(SALES * 3, "popularity --partitions 40 --top 1 --country all")
    assert "n_rows: 27\nn_rejected: 3\n" in stdout
    rejected = load(spark, f"{tmp_path}/out/rejected").select("line_no", "line")
    assert collect_sorted_rows(rejected) == [
        (line_no, "not a sale") for line_no in (8, 17, 26)
    ]


def test_strict_mode_raises_on_rejected_line(run):
    with pytest.raises(RejectedLineError, match="not a sale"):
        run(SALES, "popularity --partitions 1 --top 1 --country all --strict")


@pytest.mark.parametrize(
    ("job", "text", "table", "n_accepted"),
    [
        ("load-transactions", SALES, "transactions", 8),
        ("stream-transactions", SALES, "transactions", 8),
        ("load-points", "1,2\nx\n3,4", "points", 2),
    ],
    ids=["transactions", "stream", "points"],
)
def test_ingestion_is_idempotent(spark, run, tmp_path, job, text, table, n_accepted):
    run(text, job)
    run(text, job)
    assert load(spark, f"{tmp_path}/out/{table}").count() == n_accepted
    assert load(spark, f"{tmp_path}/out/rejected").count() == 1


@pytest.mark.parametrize("job", ["cluster-direct", "cluster-coreset --shards 2"])
def test_clustering_stores_centers_and_reports_timings(spark, run, tmp_path, job):
    stdout = run("0,0\n1,0\n2,0\n500,0\n501,0\n9000,0\nx,y", f"{job} -k 2 -z 1")
    report, centers = (
        load(spark, f"{tmp_path}/out/{name}") for name in ("report", "centers")
    )
    assert collect_sorted_rows(report.select("n_points", "n_centers")) == [(6, 2)]
    assert report.first().objective <= 2 and centers.count() == 2
    assert "seconds for solving" in stdout


def test_predefined_query_result_is_stored(spark, made_up_tables, tmp_path):
    main(["query", "top_products", made_up_tables.folder, str(tmp_path)])
    assert load(spark, str(tmp_path)).count() == 20


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "pair_count: The number of distinct product" in capsys.readouterr().out


def test_clustering_raises_without_valid_points(run):
    with pytest.raises(ValueError, match="no points"):
        run("x,y", "cluster-coreset -k 1 -z 0 --shards 1 --dimension 2")


@pytest.mark.parametrize(
    "line",
    [
        "popularity --partitions 0 --top 1 --country all",
        "popularity --partitions 1 --top many --country all",
        "popularity --partitions 1 --top 1",
        "cluster-direct -k 0 -z 0",
        "cluster-direct -k 1 -z -1",
        "cluster-coreset -k 1 -z 0",
    ],
)
def test_missing_or_invalid_arguments_are_rejected(run, tmp_path, line):
    with pytest.raises(SystemExit):
        run(SALES, line)
    assert not (tmp_path / "out").exists()
