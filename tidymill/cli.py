"""Command-line interface. Run with ``python -m tidymill``, or pass ``tidymill/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidymill.finance import ingest, reports, totals
from tidymill.finance import queries as finance_queries
from tidymill.operators.compaction import compact
from tidymill.policies import queries as policy_queries
from tidymill.policies.documents import service_users_in_folder
from tidymill.policies.history import PolicyStore
from tidymill.session import build_session
from tidymill.sources.filesystem import Location
from tidymill.sources.snapshots import SnapshotTable
from tidymill.streaming import queries as stream_queries
from tidymill.streaming.finance import FileIngest, TopCountries
from tidymill.streaming.job import read_parquet_stream
from tidymill.streaming.policies import PairRegister
from tidymill.streaming.surveys import BrandScores, LongAnswers, SurveyJob
from tidymill.streaming.text import WordCounts, WordWindows
from tidymill.surveys import queries as survey_queries
from tidymill.surveys.frequencies import frequencies_from_csv
from tidymill.surveys.long_form import export_long
from tidymill.surveys.responses import ResponseStore
from tidymill.text import queries as text_queries
from tidymill.text.counting import count_tokens_in_files

QUERIES = {
    name: function
    for module in (
        finance_queries,
        survey_queries,
        policy_queries,
        text_queries,
        stream_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

STREAM_JOBS = {
    "sales-files": FileIngest,
    "top-countries": TopCountries,
    "long-answers": LongAnswers,
    "brand-scores": BrandScores,
    "policy-pairs": PairRegister,
    "word-counts": WordCounts,
    "word-windows": WordWindows,
}


def _ingest_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the sales CSV files of a folder to a partitioned table, and list the unusable files."""
    return ingest.ingest_folder(
        spark, args.folder, args.table, args.location, **dict(args.csv)
    )


def _sales_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Produce the four monthly rankings from CSV files or from a loaded table."""
    report_options = {
        "signed": args.signed,
        "nulls_first": args.nulls_first,
        "float32": args.float32,
    }
    if args.folder:
        return reports.reports_from_folder(
            spark, args.folder, **report_options, **dict(args.csv)
        )
    return reports.reports_from_table(spark, args.table, **report_options)


def _survey_long(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reshape a wide CSV of responses into a new CSV folder with one row per brand and attribute."""
    export_long(
        spark,
        args.responses,
        args.mapping,
        args.folder,
        args.ids,
        args.filler,
        **dict(args.csv),
    )


def _survey_frequencies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count each answer to every question of a CSV export, by month."""
    return frequencies_from_csv(spark, args.responses, **dict(args.csv))


def _policy_users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the distinct services and users named in a folder of JSON policy exports."""
    pairs = service_users_in_folder(spark, args.folder)
    return pairs.select("users", "service") if args.by_user else pairs


def _word_count(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the space-separated tokens of text files."""
    return count_tokens_in_files(spark, args.path)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query over a data folder of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet delivery into a stored table. Running it again changes nothing."""
    batch_df = spark.read.parquet(args.delivery)
    if args.table == "ledger":
        ingest.insert_new_records(batch_df, args.location)
    elif args.table == "totals":
        totals.merge_totals(
            batch_df, args.location, name=Location(spark, args.delivery).uri()
        )
    elif args.table == "responses":
        ResponseStore(spark, args.location).upsert(batch_df)
    else:
        PolicyStore(spark, args.location).upsert(batch_df)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files of a table that merges or streams have written."""
    return compact(SnapshotTable(spark, args.location))


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a continuous job on the Parquet files that arrive in a folder."""
    job_cls = STREAM_JOBS[args.job]
    if issubclass(job_cls, SurveyJob) != bool(args.mapping):
        raise SystemExit("--mapping is needed for the survey jobs, and only for them")
    job = (
        job_cls(spark, args.location, spark.read.parquet(args.mapping))
        if args.mapping
        else job_cls(spark, args.location)
    )
    stream = read_parquet_stream(
        spark, args.folder, spark.read.parquet(args.folder).schema, args.files_per_batch
    )
    job.start(stream, args.every).awaitTermination()
    return job.read()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tidymill", description="Turn messy exports into tidy tables and reports."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, *positional: str, has_result: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        if has_result:
            subparser.add_argument(
                "--output",
                help="a new Parquet folder for the whole result; else its first rows are shown",
            )
        return subparser

    def add_csv_command(
        name: str, handler: Callable, *positional: str, has_result: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, *positional, has_result=has_result)
        subparser.add_argument(
            "--csv",
            action="append",
            default=[],
            type=lambda option: option.partition("=")[::2],
            metavar="NAME=VALUE",
            help="an option of Spark's CSV reader, such as sep, escape or multiLine; may be repeated",
        )
        return subparser

    subparser = add_csv_command("ingest-sales", _ingest_sales, "folder")
    subparser.add_argument("--table", default="financial")
    subparser.add_argument(
        "--location", help="where the table's files lie; by default in the warehouse"
    )

    subparser = add_csv_command("sales-reports", _sales_reports)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="a folder of CSV files")
    source_group.add_argument(
        "--table", help="a table's name, or its location as a path with a slash"
    )
    subparser.add_argument(
        "--signed", action="store_true", help="count losses and returns as negative"
    )
    subparser.add_argument(
        "--nulls-first", action="store_true", help="rank missing measures first"
    )
    subparser.add_argument(
        "--float32", action="store_true", help="hold money in single precision"
    )

    subparser = add_csv_command(
        "survey-long", _survey_long, "responses", "mapping", "folder", has_result=False
    )
    subparser.add_argument(
        "--ids",
        nargs="+",
        help="the columns to carry along; by default the response's id and end",
    )
    subparser.add_argument("--filler", help="text for blank ids and answers")
    add_csv_command("survey-frequencies", _survey_frequencies, "responses")

    add_command("policy-users", _policy_users, "folder").add_argument(
        "--by-user", action="store_true", help="users first"
    )
    add_command("word-count", _word_count, "path")

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    subparser.add_argument("data_dir")

    subparser = add_command("merge", _merge, has_result=False)
    subparser.add_argument(
        "table", choices=["ledger", "totals", "responses", "policies"]
    )
    subparser.add_argument("delivery")
    subparser.add_argument("location")

    add_command("compact", _compact, "location")

    subparser = add_command("stream", _stream)
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument("folder")
    subparser.add_argument(
        "location", help="where the job keeps its results and its checkpoint"
    )
    subparser.add_argument(
        "--mapping", help="the mapping sheet as Parquet, for the survey jobs"
    )
    subparser.add_argument(
        "--every", help="such as '5 minutes'; else the job stops once it has caught up"
    )
    subparser.add_argument("--files-per-batch", type=int, default=1_000)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:40}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = args.run(build_session(args.master), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
