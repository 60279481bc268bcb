"""The command line: one subcommand per job. ``--help`` lists them."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from basketcover.errors import BasketcoverError
from basketcover.jobs.cleaning import clean_point_files
from basketcover.jobs.deliveries import PopularityStore
from basketcover.jobs.experiments import (
    Setting,
    compare_solvers,
    run_scaling_benchmark,
    run_parameter_sweep,
)
from basketcover.jobs.exports import ExportLedger
from basketcover.jobs.kcenter import parse_points, run_plain, run_two_round
from basketcover.jobs.loading import load_invoices, load_points
from basketcover.jobs.popularity import report_popularity
from basketcover.jobs.transactions import write_transactions
from basketcover.operators.retail.purchases import ALL_COUNTRIES
from basketcover.plans.catalog import PLANS
from basketcover.runtime import build_session
from basketcover.sinks.tables import write_new
from basketcover.sources.invoice_text import valid_invoices
from basketcover.sources.text import read_lines, read_numbered_lines, stream_lines
from basketcover.streaming.retail import NewPairs

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def popularity(spark: SparkSession, args: Arguments) -> None:
    """Count lines and pairs in invoice text, and list the most popular products."""
    lines = read_lines(spark, args.path, args.partitions)
    report = report_popularity(
        lines, args.top, args.country, args.partitions, args.strict
    )
    print(
        f"lines: {report.n_lines}\npairs: {report.n_pairs}\nskipped: {report.n_invalid}"
    )
    _write_and_show(report.products, args)


def kcenter(spark: SparkSession, args: Arguments) -> None:
    """Find k centers with z outliers for each point file; --shares takes two rounds."""
    lines = read_numbered_lines(spark, args.path, args.as_one_file, args.shares)
    if args.shares is None:
        run = run_plain(lines, args.k, args.z, args.strict)
    else:
        run = run_two_round(lines, args.k, args.z, args.shares, args.strict)
    print(*(f"{name}: {value}" for name, value in run.settings.items()), sep="\n")
    n_points = run.files.selectExpr("zeroifnull(sum(n_points))").first()[0]
    print(f"points: {n_points}\nskipped: {lines.count() - n_points}")
    print(
        *(f"{phase}: {seconds:.3f} s" for phase, seconds in run.seconds.items()),
        sep="\n",
    )
    _write_and_show(run.files, args)


def sweep(spark: SparkSession, args: Arguments) -> None:
    """Tabulate the two-round objective of one point set under several settings."""
    points = parse_points(read_numbered_lines(spark, args.path, as_one_file=True))
    settings = [Setting(*values) for values in args.setting]
    run_parameter_sweep(points, settings, args.folder).show(
        len(settings), truncate=False
    )


def compare(spark: SparkSession, args: Arguments) -> None:
    """Compare the two-round objective of each point file with that of the plain solver."""
    lines = read_numbered_lines(spark, args.path, args.as_one_file)
    _write_and_show(compare_solvers(lines, args.k, args.z, args.shares), args)


def scaling(spark: SparkSession, args: Arguments) -> None:
    """Time the phases of the two-round job for several numbers of shares, into a growing table."""
    lines = read_numbered_lines(spark, args.path, args.as_one_file)
    _write_and_show(
        run_scaling_benchmark(lines, args.k, args.z, args.shares, args.folder), args
    )


def clean(spark: SparkSession, args: Arguments) -> None:
    """Rewrite point files without their invalid lines and their z outliers."""
    _write_and_show(
        clean_point_files(spark, args.path, args.folder, args.k, args.z, args.shares),
        args,
    )


def transactions(spark: SparkSession, args: Arguments) -> None:
    """Turn an archive of invoice text into a table of transactions and their baskets."""
    report = write_transactions(spark, args.path, args.folder, args.partitions)
    print(
        f"lines: {report.n_lines}\nused: {report.n_used}\nquarantined: {report.n_quarantined}"
    )
    _write_and_show(report.transactions, args)


def record(spark: SparkSession, args: Arguments) -> None:
    """Add Parquet invoice rows to pair and popularity tables that remember each export."""
    ExportLedger(spark, args.folder).record(spark.read.parquet(args.path))


def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Take a range of exports back out of the tables that "record" keeps at the path."""
    _write_and_show(ExportLedger(spark, args.path).withdraw(*args.exports), args)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load invoice or point text into a typed table and a quarantine."""
    job = load_invoices if args.format == "invoices" else load_points
    result = job(read_numbered_lines(spark, args.path), args.folder)
    print(f"loaded: {result.n_loaded}\nquarantined: {result.n_quarantined}")


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge invoice text into stored pair and popularity tables."""
    delivery = valid_invoices(read_lines(spark, args.path))
    _write_and_show(PopularityStore(spark, args.folder).merge(delivery), args)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of invoice text and store each product-customer pair once."""
    trigger = {"availableNow": True} if args.once else {}
    job = NewPairs(spark, args.folder, args.country)
    job.start(stream_lines(spark, args.path), **trigger).awaitTermination()


def plan(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    _write_and_show(PLANS[args.name](spark, args.path), args)


def _write_and_show(rows: DataFrame, args: Arguments) -> None:
    (write_new(rows, args.output) if args.output else rows).show(
        args.show, truncate=False
    )


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def build_parser() -> argparse.ArgumentParser:
    """The parser; it rejects missing and invalid arguments before Spark starts."""
    result, stored, strict, country, sizes = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    result.add_argument(
        "--output", help="new folder that receives all result rows as Parquet"
    )
    result.add_argument(
        "--show", type=_int_at_least(0), default=100, help="rows to print"
    )
    stored.add_argument(
        "--folder", required=True, help="where the job keeps its tables"
    )
    strict.add_argument("--strict", action="store_true", help="stop at an invalid line")
    country.add_argument(
        "--country", "-S", default=ALL_COUNTRIES, help="a name, or 'all'"
    )
    sizes.add_argument(
        "-k", type=_int_at_least(1), required=True, help="number of centers"
    )
    sizes.add_argument(
        "-z", type=_int_at_least(0), required=True, help="number of outliers"
    )
    problem = argparse.ArgumentParser(add_help=False, parents=[sizes])
    problem.add_argument(
        "--as-one-file", action="store_true", help="all files form one point set"
    )

    parser = argparse.ArgumentParser(prog="basketcover")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, parents=options
        )
        own.add_argument("path", help="input file, folder or glob")
        own.set_defaults(command=command)
        return own

    counting = add(popularity, country, strict, result)
    counting.add_argument(
        "--top", "-H", type=_int_at_least(0), required=True, help="0 lists all"
    )
    counting.add_argument(
        "--partitions", "-K", type=_int_at_least(1), help="tasks that parse"
    )
    add(kcenter, problem, strict, result).add_argument(
        "--shares", "-L", type=_int_at_least(1)
    )
    add(sweep, stored).add_argument(
        "--setting",
        nargs=3,
        type=int,
        action="append",
        required=True,
        metavar=("K", "Z", "L"),
    )
    add(compare, problem, result).add_argument(
        "--shares", "-L", type=_int_at_least(1), required=True
    )
    add(scaling, problem, stored, result).add_argument(
        "--shares", "-L", nargs="+", type=_int_at_least(1), required=True
    )
    cleaning = add(clean, sizes, stored, result)
    cleaning.add_argument("--shares", "-L", type=_int_at_least(1), required=True)
    archive = add(transactions, stored, result)
    archive.add_argument("--partitions", "-K", type=_int_at_least(1), required=True)
    add(record, stored)
    add(withdraw, result).add_argument(
        "--exports",
        nargs=2,
        type=date.fromisoformat,
        required=True,
        metavar=("FIRST", "LAST"),
    )
    add(load, stored).add_argument(
        "--format", choices=["invoices", "points"], required=True
    )
    add(merge, stored, result)
    add(watch, stored, country).add_argument(
        "--once", action="store_true", help="catch up, stop"
    )
    add(plan, result).add_argument("name", choices=sorted(PLANS), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketcover").setLevel(logging.INFO)
    try:
        args.command(build_session(f"basketcover {args.command.__name__}"), args)
    except (BasketcoverError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
