"""Run batch jobs, streaming jobs and predefined queries."""

import argparse
import inspect
import random
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.numbers import is_finite
from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.jobs.errors import BadLinesError
from tallygrid.jobs.generation import (
    DEFAULT_BATCH_POINTS,
    DEFAULT_MIN_BYTES,
    fill_point_folder,
)
from tallygrid.jobs.hotspots import run_hotspot_job
from tallygrid.jobs.incremental import CellCountTable, TransactionTable
from tallygrid.jobs.transactions import run_transaction_job
from tallygrid.jobs.words import (
    SPACES_AND_COMMAS,
    validate_input_files,
    run_word_count_job,
)
from tallygrid.learning.classifier import score_transactions, train_classifier
from tallygrid.operators.spatial.ranking import TOP_CELLS
from tallygrid.operators.transactions.rule import DEFAULT_RULE, ValueRule
from tallygrid.queries import files, models, spatial, streams, text, transactions
from tallygrid.session import create_session_builder
from tallygrid.sources.points import generate_points, write_points
from tallygrid.streaming import jobs as stream_jobs
from tallygrid.streaming.sinks import state_partitions
from tallygrid.streaming.sources import stream_lines, stream_rows

# Job name -> (job function, table that defines the Parquet input schema, or None for text input).
_STREAMING_JOBS = {
    "hotspots": (stream_jobs.stream_hotspots, None),
    "words": (stream_jobs.stream_word_counts, None),
    "daily-cell-counts": (stream_jobs.stream_daily_cell_counts, "points"),
    "baskets": (stream_jobs.stream_basket_report, "transaction_records"),
    "high-value-customers": (
        stream_jobs.stream_high_value_customers,
        "transaction_records",
    ),
    "distinct-transactions": (
        stream_jobs.stream_distinct_transactions,
        "transaction_records",
    ),
}
_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (spatial, transactions, text, files, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_QUERIES_WITH_STORE = [
    name
    for name, query in _QUERIES.items()
    if "store" in inspect.signature(query).parameters
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Invalid arguments exit with a usage message."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query" and args.store and args.name not in _QUERIES_WITH_STORE:
        parser.error(
            f"{args.name} stores nothing; --store is for {', '.join(_QUERIES_WITH_STORE)}"
        )
    try:
        args.run(
            create_session_builder(f"tallygrid {args.command}").getOrCreate(), args
        )
    except (AnalysisException, BadLinesError, FileExistsError) as error:
        print(f"tallygrid {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, **options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(run=handler)
        return subparser

    hotspots = add_command("hotspots", _hotspots)
    reports = add_command("transactions", _transactions)
    word_commands = [
        add_command("words", _words),
        add_command("vocabulary", _vocabulary),
    ]
    generate = add_command("generate-points", _generate_points)
    fill = add_command("fill-points", _fill_points)
    merge = add_command("merge-points", _merge_points)
    upsert = add_command("upsert-transactions", _upsert_transactions)
    check_delivery = add_command("check-delivery", _check_delivery)
    train = add_command("train-classifier", _train_classifier)
    score = add_command("score-transactions", _score_transactions)
    stream = add_command("stream", _stream)
    query = add_command(
        "query",
        _query,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {function.__doc__}" for name, function in _QUERIES.items()
        ),
    )

    for command in (hotspots, reports, *word_commands):
        command.add_argument("input", help="text file, folder or glob")
        command.add_argument("output", help="folder for the results")
    for command in (hotspots, reports):
        command.add_argument(
            "--strict", action="store_true", help="fail instead of skipping lines"
        )
        command.add_argument(
            "--as-written", action="store_true", help="reproduce legacy reports"
        )
    for command in word_commands:
        command.add_argument(
            "--style", choices=["tuple", "colon"], default="tuple", help="line format"
        )
    for command in (hotspots, generate, fill, merge):
        command.add_argument(
            "--grid", type=_grid, default=DEFAULT_GRID, metavar="WIDTH,HEIGHT,CELL"
        )

    hotspots.add_argument(
        "-k", type=_positive, default=TOP_CELLS, help="number of hotspots"
    )
    reports.add_argument("--min-total", type=float, default=DEFAULT_RULE.min_total)
    reports.add_argument("--high-total", type=float, default=DEFAULT_RULE.high_total)
    reports.add_argument("--factor", type=_positive, default=DEFAULT_RULE.factor)
    reports.add_argument(
        "--many-files", action="store_true", help="write customers in parallel"
    )
    for command in (generate, fill):
        command.add_argument("output", help="folder to append to")
        command.add_argument("--seed", type=int, help="default: a new one for each run")
    generate.add_argument(
        "--count", type=_positive, default=11_000_000, help="default: 100 MiB"
    )
    fill.add_argument(
        "--min-bytes",
        type=_positive,
        default=DEFAULT_MIN_BYTES,
        help="default: 100 MiB",
    )
    fill.add_argument("--batch-points", type=_positive, default=DEFAULT_BATCH_POINTS)
    stream.add_argument(
        "job", choices=_STREAMING_JOBS, help="the first two read text, the rest Parquet"
    )
    stream.add_argument(
        "--every", help='keep running and look for input, e.g. every "1 minute"'
    )
    stream.add_argument(
        "--state-partitions", type=_positive, help="default: one per core"
    )
    for command in (merge, stream):
        command.add_argument("input", help="folder in which files arrive")
        command.add_argument("table", help="folder of the stored table")
    query.add_argument(
        "name", choices=_QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help="folder that holds the tables")
    query.add_argument(
        "--store", help=f"keep there what these store: {', '.join(_QUERIES_WITH_STORE)}"
    )
    for command in (upsert, train, score):
        command.add_argument(
            "input", help="Parquet file or folder of transaction records"
        )
    upsert.add_argument("table", help="folder of the stored table")
    upsert.add_argument("name", help="name of this load; a known name is refused")
    for command in (train, score):
        command.add_argument("model", help="folder of the model")
    check_delivery.add_argument("input", help="folder of text files")
    for command in (query, check_delivery, score):
        command.add_argument(
            "--output", help="write the result there as Parquet instead of showing it"
        )
    return parser


def _grid(text: str) -> Grid:
    try:
        return Grid(*map(int, text.split(",")))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, got {text!r}"
        )
    return int(text)


def _hotspots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank grid cells by density relative to their neighbours."""
    result = run_hotspot_job(
        spark,
        args.input,
        args.output,
        args.grid,
        args.k,
        strict=args.strict,
        as_written=args.as_written,
    )
    print(f"Reports: {result.folder}")


def _transactions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report totals per item count and the high-value customers."""
    run_transaction_job(
        spark,
        args.input,
        args.output,
        ValueRule(args.min_total, args.high_total, args.factor),
        strict=args.strict,
        as_written=args.as_written,
        single_file=not args.many_files,
    )


def _words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count lines and space-delimited words."""
    run_word_count_job(spark, args.input, args.output, style=args.style)


def _vocabulary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count words delimited by spaces and commas."""
    run_word_count_job(spark, args.input, args.output, SPACES_AND_COMMAS, args.style)


def _generate_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append uniform random points to a folder of text files."""
    seed = random.getrandbits(63) if args.seed is None else args.seed
    write_points(
        generate_points(spark, args.count, args.grid, seed), args.output, args.grid
    )
    print(f"Wrote {args.count} points with seed {seed}")


def _fill_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append batches of uniform random points until a folder reaches the target size."""
    sizes = args.min_bytes, args.batch_points
    batch_stats = fill_point_folder(spark, args.output, *sizes, args.grid, args.seed)
    batch_stats.orderBy("batch_no", ascending=False).show()


def _merge_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new point files into a table of cell counts."""
    print(
        f"New files: {CellCountTable(spark, args.table, args.grid).merge_folder(args.input)}"
    )


def _upsert_transactions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of records into a table of each transaction's current version."""
    if not TransactionTable(spark, args.table).upsert(
        spark.read.parquet(args.input), args.name
    ):
        raise FileExistsError(f"a load named {args.name!r} has been applied before")


def _check_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the lines of each file in a folder and report unreadable files."""
    _write_or_show(validate_input_files(spark, args.input), args.output)


def _train_classifier(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a high-value transaction classifier on item count and description, and save it."""
    records = spark.read.parquet(args.input)
    train_classifier(records.filter(is_finite(records["trans_total"])), args.model)


def _score_transactions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Use a saved model to add each transaction's probability of being high-value."""
    _write_or_show(
        score_transactions(spark.read.parquet(args.input), args.model), args.output
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files from a folder into a table, resuming where the last run stopped."""
    job, schema_name = _STREAMING_JOBS[args.job]
    input_stream = (
        stream_rows(spark, args.input, schema_name)
        if schema_name
        else stream_lines(spark, args.input)
    )
    with state_partitions(spark, args.state_partitions):
        stream_handle = job(input_stream, args.table, every=args.every)
    stream_handle.result().show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    options = {"store": args.store} if args.store else {}
    _write_or_show(_QUERIES[args.name](spark, args.data_dir, **options), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
