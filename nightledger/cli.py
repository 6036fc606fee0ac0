"""Run the layered job, keep its tables current and look into its logs."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.datasets import DATASETS
from nightledger.operators.books import read_rule_book, get_applicable_rules
from nightledger.plans.dataset import Dataset
from nightledger.plans.job import ALL_LAYERS, LayeredJob
from nightledger.plans.run_record import RunFormatter
from nightledger.plans.workspace import Workspace
from nightledger.queries.catalog import QUERIES
from nightledger.runs import reports
from nightledger.runs.records import ALL_LEVELS, LAYERS, search
from nightledger.runs.summaries import layer_counters, read_entries
from nightledger.runs.templates import message_templates
from nightledger.runs.writes import update_summary_files
from nightledger.session import get_session
from nightledger.sources.deliveries import (
    CsvFolder,
    list_hidden_csv_files,
    raise_on_hidden_files,
)
from nightledger.sources.site_files import read_logs, read_summary_files, stream_logs
from nightledger.sources.text_files import stream_text
from nightledger.storage.tables import read_parquet
from nightledger.streaming.archive import LogArchive
from nightledger.streaming.layers import StreamingPipeline
from nightledger.streaming.runs import RunFollower

# Reports on log lines alone, and on log lines together with summary entries.
LOG_REPORTS = {
    "levels": reports.level_counts,
    "segments": reports.layer_segments,
    "durations": reports.layer_durations,
    "failures": reports.failure_causes,
    "templates": message_templates,
}
RUN_REPORTS = {
    "overview": reports.run_overview,
    "reconcile": reports.reconcile_statuses,
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take CSV files through all layers, or run one layer from what the one before has stored."""
    if not args.input and (args.dry_run or args.layer in (ALL_LAYERS, "bronze")):
        raise SystemExit("the bronze layer and dry runs need --input")
    _create_job(spark, args).run(
        args.input and _create_source(spark, args), args.layer, args.dry_run
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a later delivery of CSV files into silver, and publish gold again."""
    _create_job(spark, args).merge_source(_create_source(spark, args), args.delivery)


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the quarantined rows that meet a rule set to silver, and publish gold again."""
    book = read_rule_book(read_parquet(spark, args.rule_book), args.dataset.schema)
    rules = get_applicable_rules(book, args.rule_set)
    if not rules:
        raise SystemExit(
            f"{args.rule_set} has no usable rule, so it would release every row"
        )
    job = _create_job(spark, args)
    job.store.release(rules)
    job.run(layer="gold")


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw batches from all layers, and bring back the answers that they had replaced."""
    _create_job(spark, args).roll_back(args.batch)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy silver and quarantine as they are now to a new workspace."""
    _create_job(spark, args).store.snapshot(Workspace.under(args.to))


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the CSV files that land in a folder through all layers, each exactly once."""
    raise_on_hidden_files(args.input, list_hidden_csv_files(spark, args.input))
    job = StreamingPipeline(spark, args.workspace, args.dataset, args.multiline)
    job.start(stream_text(spark, args.input), args.every).awaitTermination()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect the new lines of logs that grow and rotate, before rotation discards them."""
    LogArchive(spark, args.to, args.folder, args.name).follow(
        args.every
    ).awaitTermination()


def summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply sent run summaries to the sites' JSON files."""
    update_summary_files(args.folder, read_parquet(spark, args.writes))


def logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on the log and summary files below a folder, of one site or of many."""
    if args.report == "counters":
        report = layer_counters(read_entries(read_summary_files(spark, args.folder)))
    elif args.report == "search":
        report = search(_read_log_lines(spark, args), args.level, args.text)
    elif args.report in RUN_REPORTS:
        entries = read_entries(read_summary_files(spark, args.folder))
        report = RUN_REPORTS[args.report](_read_log_lines(spark, args), entries)
    else:
        report = LOG_REPORTS[args.report](_read_log_lines(spark, args))
    _write_or_show(report, args)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show where every run stands, reading only the log lines that are new since the last call."""
    if args.rotating:
        collected = LogArchive(
            spark, f"{args.state}/archive", args.folder, args.rotating
        )
        collected.follow().awaitTermination()
        lines = collected.stream()
    else:
        lines = stream_logs(spark, args.folder)
    follower = RunFollower(spark, args.state)
    follower.start(lines).awaitTermination()
    _write_or_show(follower.runs(), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    function = QUERIES[args.name]
    options = {"output": args.keep} if args.keep else {}
    if options.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{args.name} stores nothing that --keep could keep")
    _write_or_show(function(spark, args.tables, **options), args)


def build_parser() -> argparse.ArgumentParser:
    """The command line: one subcommand for each of the functions above."""
    parser = argparse.ArgumentParser(prog="nightledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser, epilog: str = ""
    ) -> Callable:
        subparser = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    job, files, csv, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    job.add_argument("workspace", help="the folder of the layers and logs")
    job.add_argument(
        "--dataset",
        type=find_dataset,
        default="sleep",
        help=f"{', '.join(DATASETS)} or your.module:NAME (default: %(default)s)",
    )
    files.add_argument(
        "--source", nargs="+", default=(), help="files in the input (default: all)"
    )
    csv.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether quoted cells may hold line breaks (default: they may)",
    )
    output.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    argument = add(run, job, files, csv)
    argument(
        "--input",
        help="the folder of the CSV files; not needed for silver or gold alone",
    )
    argument("--layer", choices=(ALL_LAYERS, *LAYERS), default=ALL_LAYERS)
    argument("--dry-run", action="store_true", help="only check that the files exist")

    argument = add(merge, job, files, csv)
    argument("--input", required=True, help="the folder of the CSV files")
    argument(
        "--delivery", required=True, type=int, help="the delivery's number, from 1"
    )

    argument = add(release, job)
    argument("--rule-book", required=True, help="a Parquet table of rules")
    argument("--rule-set", required=True)

    argument = add(rollback, job)
    argument(
        "--batch", required=True, nargs="+", help="the _batch_id values to withdraw"
    )

    argument = add(snapshot, job)
    argument("--to", required=True, help="a new workspace")

    argument = add(watch, job, csv)
    argument("--input", required=True, help="the folder in which the CSV files land")
    argument(
        "--every",
        help="how often, such as '1 minute' (default: load what is there and stop)",
    )

    argument = add(archive)
    argument(
        "folder", help="the folder of the log, or one with a folder site_id=N per site"
    )
    argument("--to", required=True, help="the folder of the archive")
    argument(
        "--name", default="job.log", help="the live log file (default: %(default)s)"
    )
    argument(
        "--every", help="how often, such as '1 minute' (default: look once and stop)"
    )

    argument = add(summaries)
    argument("folder", help="a folder with a folder site_id=N per site")
    argument("--writes", required=True, help="a Parquet table of sent summaries")

    argument = add(logs, output)
    argument("report", choices=(*RUN_REPORTS, *LOG_REPORTS, "counters", "search"))
    argument(
        "folder",
        help="a workspace's logs folder, or one with a folder site_id=N per site",
    )
    argument("--archive", help="take the log lines from this archive instead")
    argument("--level", default=ALL_LEVELS, help="the level to search")
    argument("--text", default="", help="the text to search for")

    argument = add(follow, output)
    argument(
        "folder",
        help="a workspace's logs folder, or one with a folder site_id=N per site",
    )
    argument(
        "--state",
        required=True,
        help="the folder in which progress is kept between calls",
    )
    argument(
        "--rotating",
        metavar="NAME",
        help="the name under which the logs grow and rotate",
    )

    purposes = (
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    argument = add(query, output, epilog="\n".join(purposes))
    argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    argument("tables", help="the folder of the tables")
    argument(
        "--keep",
        help="a folder for what the query stores on the way (default: scratch)",
    )
    return parser


def find_dataset(name: str) -> Dataset:
    """One of the library's datasets, or one that ``module:NAME`` points to."""
    try:
        dataset = DATASETS.get(name) or pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not isinstance(dataset, Dataset):
        raise argparse.ArgumentTypeError(f"{name} is not a Dataset")
    return dataset


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, logging its steps to the console."""
    args = build_parser().parse_args(argv)
    console = logging.StreamHandler()
    console.setFormatter(RunFormatter())
    logging.basicConfig(handlers=[console])
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(get_session(), args)


def _create_job(spark: SparkSession, args: argparse.Namespace) -> LayeredJob:
    return LayeredJob(spark, args.dataset, Workspace.under(args.workspace))


def _create_source(spark: SparkSession, args: argparse.Namespace) -> CsvFolder:
    return CsvFolder(spark, args.input, args.source, args.multiline)


def _read_log_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.archive:
        return LogArchive(spark, args.archive, args.folder).lines()
    return read_logs(spark, args.folder)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)
