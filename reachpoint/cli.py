"""The command line: run a job, store its results and print a summary."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from reachpoint.plans.clustering import (
    ClusteringResult,
    run_coreset_clustering,
    run_direct_clustering,
)
from reachpoint.plans.ingest import load_points, load_transactions
from reachpoint.plans.popularity import popularity_from_files
from reachpoint.queries.catalog import all_queries
from reachpoint.session import get_session
from reachpoint.sources.stored import store
from reachpoint.sources.text import read_lines, stream_lines
from reachpoint.streaming.transactions import TransactionIngest

# Row limit for console previews; stored tables are never truncated.
_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(get_session(f"reachpoint {options.job}"), options)
    print(f"results are in {options.output}")


def _run_popularity(spark: SparkSession, options: argparse.Namespace) -> None:
    result = popularity_from_files(
        spark,
        options.partitions,
        options.top,
        options.country,
        options.input,
        options.output,
        options.strict,
    )
    _print_values(result.counts)
    result.products.drop(*result.counts).show(_PREVIEW_ROWS, truncate=False)


def _cluster_direct(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_lines(spark, options.input)
    budgets = (options.k, options.z)
    _print_clustering(
        run_direct_clustering(
            lines, *budgets, options.output, options.dimension, options.strict
        )
    )


def _cluster_coreset(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_lines(spark, options.input)
    budgets = (options.k, options.z, options.shards)
    _print_clustering(
        run_coreset_clustering(
            lines, *budgets, options.output, options.dimension, options.strict
        )
    )


def _load_transactions(spark: SparkSession, options: argparse.Namespace) -> None:
    valid_df = load_transactions(
        read_lines(spark, options.input), options.output, options.strict
    )
    _print_values({"n_accepted": valid_df.count()})


def _load_points(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_lines(spark, options.input)
    valid_df = load_points(lines, options.output, options.dimension, options.strict)
    _print_values({"n_accepted": valid_df.count()})


def _stream_transactions(spark: SparkSession, options: argparse.Namespace) -> None:
    job = TransactionIngest(spark, options.output)
    job.start(stream_lines(spark, options.input), options.every).awaitTermination()
    if job.transactions.exists:
        job.result().show(_PREVIEW_ROWS, truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.tables)
    store(result, options.output).show(_PREVIEW_ROWS)


def _print_clustering(result: ClusteringResult) -> None:
    result.report.show(_PREVIEW_ROWS, truncate=False)
    _print_values(
        {f"seconds for {name}": f"{secs:.3f}" for name, secs in result.seconds.items()}
    )


def _print_values(values: Mapping[str, object]) -> None:
    for name, value in values.items():
        print(f"{name}: {value}")


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reachpoint", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(name, help=description, description=description)
        job.set_defaults(run=handler)
        return job

    job = add_job(
        "popularity", _run_popularity, "list products by their distinct customers"
    )
    _add_text_arguments(job)
    job.add_argument(
        "--partitions",
        type=_int_at_least(1),
        required=True,
        help="the fewest partitions to parse in",
    )
    job.add_argument(
        "--top",
        type=int,
        required=True,
        help="products to list; 0 for all, negative for none",
    )
    job.add_argument("--country", required=True, help="an exact country name, or 'all'")

    job = add_job(
        "cluster-direct", _cluster_direct, "cluster each point file without a coreset"
    )
    _add_clustering_arguments(job)

    job = add_job(
        "cluster-coreset", _cluster_coreset, "cluster all points through a coreset"
    )
    _add_clustering_arguments(job)
    job.add_argument(
        "--shards", type=_int_at_least(1), required=True, help="the shard count"
    )

    job = add_job(
        "load-transactions", _load_transactions, "store transaction files as a table"
    )
    _add_text_arguments(job)

    job = add_job("load-points", _load_points, "store point files as a table with ids")
    _add_point_arguments(job)

    job = add_job(
        "stream-transactions", _stream_transactions, "load newly arrived transactions"
    )
    job.add_argument("input", help="the folder in which transaction files arrive")
    job.add_argument(
        "output", help="the folder for the tables and the stream's progress"
    )
    job.add_argument("--every", help="keep running at an interval such as '1 minute'")

    job = add_job("query", _query, "run a ready-made query on Parquet tables")
    queries = all_queries()
    job.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    job.add_argument("tables", help="the folder that holds the tables")
    job.add_argument("output", help="the folder for the result")
    job.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def _add_text_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "input", help="a file or folder of headerless, comma-separated text"
    )
    job.add_argument("output", help="the folder for results and rejected lines")
    job.add_argument(
        "--strict", action="store_true", help="fail on a line that cannot be used"
    )


def _add_point_arguments(job: argparse.ArgumentParser) -> None:
    _add_text_arguments(job)
    job.add_argument(
        "--dimension",
        type=_int_at_least(1),
        help="coordinates per point (default: the most common)",
    )


def _add_clustering_arguments(job: argparse.ArgumentParser) -> None:
    _add_point_arguments(job)
    job.add_argument(
        "-k", type=_int_at_least(1), required=True, help="the most centers"
    )
    job.add_argument(
        "-z", type=_int_at_least(0), required=True, help="the outliers to ignore"
    )
