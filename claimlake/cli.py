"""Command-line interface: ``python -m claimlake <command>``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimlake.models.dataset import resolve_dataset
from claimlake.models.marts import PERIOD_END, PERIOD_START
from claimlake.plans import build, elt, lineage, stored_fact
from claimlake.plans.attach import PRODUCTS, attach, get_published_tables
from claimlake.quality.quarantine import quarantine_raw_rows
from claimlake.queries import streams
from claimlake.queries.catalog import REPORT_MODULES, all_queries, discover_queries
from claimlake.session import build_session
from claimlake.sources.bronze import register_parquet_sources
from claimlake.sources.code_list import store_code_list
from claimlake.sources.lake import GOLD, LAYERS, SILVER, Lake, Schemas
from claimlake.sources.tables import DIAGNOSIS_CODES, read_table

REPORTS = discover_queries(*REPORT_MODULES)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a failed data test, 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimlake").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0
    try:
        return options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"claimlake: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument("--source", required=True, help="folder of input tables")

    lake_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument("--lake", required=True, help="root folder of the lake")
    for layer in LAYERS:
        lake_args.add_argument(
            f"--{layer}-schema",
            default=Schemas().of(layer),
            help="default: %(default)s",
        )

    existing_lake_args = argparse.ArgumentParser(add_help=False, parents=[lake_args])
    existing_lake_args.add_argument(
        "--source", help="folder of the raw tables, if the lake was built from Parquet"
    )

    validation_args = argparse.ArgumentParser(add_help=False)
    validation_args.add_argument(
        "--strict-dates", action="store_true", help="fail on a value that is no date"
    )
    validation_args.add_argument(
        "--fail-on-tests",
        action="store_true",
        help="exit with status 1 if a data test fails",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are printed",
    )

    parser = argparse.ArgumentParser(
        prog="claimlake",
        description="Land, model, test and report on insurance claims.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    elt_cmd = add_command("elt", _run_elt, source_args, lake_args, validation_args)
    elt_cmd.add_argument(
        "--addresses",
        help="CSV file of the archives to fetch into --source, unless they landed",
    )
    elt_cmd.add_argument(
        "--code-list",
        help="semicolon-delimited diagnosis codes; by default the table in --source",
    )
    elt_cmd.add_argument("--stop-after", choices=elt.STEPS, default=elt.STEPS[-1])

    build_cmd = add_command(
        "build", _run_build, source_args, lake_args, validation_args
    )
    build_cmd.add_argument(
        "--layers", nargs="+", choices=(SILVER, GOLD), default=(SILVER, GOLD)
    )

    backfill_cmd = add_command("backfill", _run_backfill, existing_lake_args)
    backfill_cmd.add_argument(
        "--first", type=date.fromisoformat, help="a day of the first month"
    )
    backfill_cmd.add_argument(
        "--last", type=date.fromisoformat, help="a day of the last month"
    )

    report_cmd = add_command("report", _run_report, existing_lake_args, output_args)
    report_cmd.add_argument("name", choices=REPORTS, metavar="name")
    report_cmd.add_argument(
        "--first",
        type=date.fromisoformat,
        help="leave out the claims that start before this day",
    )
    report_cmd.add_argument(
        "--last",
        type=date.fromisoformat,
        help="leave out the claims that start after this day",
    )

    publish_cmd = add_command("publish", _run_publish, existing_lake_args)
    publish_cmd.add_argument("name", choices=PRODUCTS)
    publish_cmd.add_argument(
        "--secret-file",
        type=Path,
        help="file with the secret behind the extract's pseudonyms",
    )

    add_command("catalog", _run_catalog, existing_lake_args, output_args)

    quarantine_cmd = add_command(
        "quarantine", _run_quarantine, source_args, output_args
    )
    quarantine_cmd.add_argument(
        "--target",
        required=True,
        help="folder for the accepted and the quarantined rows",
    )

    add_command("unreferenced", _run_unreferenced, lake_args)

    stream_cmd = add_command("stream", _run_stream, source_args)
    stream_cmd.add_argument("name", choices=discover_queries(streams))
    stream_cmd.add_argument(
        "--target", required=True, help="folder of the job's table and checkpoint"
    )

    add_command("query", _run_query, source_args, output_args).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    subparsers.add_parser("list", help="List the ready-to-run queries.")
    return parser


def _run_elt(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run or resume the full ELT pipeline, from zipped source files to tested marts."""
    lake = _open_lake(spark, options)
    elt.run_elt(
        options.source,
        lake,
        addresses=options.addresses,
        code_list=options.code_list,
        strict_dates=options.strict_dates,
        stop_after=options.stop_after,
    )
    return (
        _get_test_exit_code(lake, options) if options.stop_after == elt.STEPS[-1] else 0
    )


def _run_build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build and test the staging views and marts from raw Parquet tables."""
    lake = _open_lake(spark, options)
    register_parquet_sources(lake, options.source)
    store_code_list(lake, read_table(spark, options.source, DIAGNOSIS_CODES))
    build.build_models(lake, options.layers, options.strict_dates)
    return _get_test_exit_code(lake, options) if GOLD in options.layers else 0


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill a range of months in the fact table, or by default the months that differ from the raw tables."""
    lake = _open_lake(spark, options)
    table = build.mart_table(lake, build.FACT)
    dataset = attach(lake, options.source)
    if options.first or options.last:
        rebuilt = stored_fact.backfill_months(
            table, dataset, options.first or PERIOD_START, options.last or PERIOD_END
        )
    else:
        rebuilt = stored_fact.backfill_stale_months(table, dataset)
    print("Months rebuilt:", ", ".join(f"{month:%Y-%m}" for month in rebuilt) or "none")
    lake.register_published(GOLD, build.FACT, table)
    return 0


def _run_report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a report against a lake, using its stored fact table."""
    dataset = attach(_open_lake(spark, options), options.source)
    if options.first or options.last:
        dataset = dataset.starting_between(
            options.first or date.min, options.last or date.max
        )
    return _output_result(REPORTS[options.name](spark, dataset), options)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the provider bridge, study cohorts or research extract as a gold table, replacing the prior version."""
    lake = _open_lake(spark, options)
    report_kwargs = {}
    if options.name == "research_claims_extract":
        if not options.secret_file:
            raise ValueError("The extract needs a --secret-file.")
        report_kwargs["secret"] = options.secret_file.read_text().strip()
    REPORTS[options.name](
        spark,
        attach(lake, options.source),
        lake.path(GOLD, options.name),
        **report_kwargs,
    )
    lake.register_published(
        GOLD, options.name, get_published_tables(lake)[GOLD, options.name]
    )
    return 0


def _run_catalog(spark: SparkSession, options: argparse.Namespace) -> int:
    """List a lake's raw tables, staging views and marts with their size, description and lineage."""
    lake = _open_lake(spark, options)
    attach(lake, options.source)
    return _output_result(lineage.list_objects(lake), options)


def _run_quarantine(spark: SparkSession, options: argparse.Namespace) -> int:
    """Split raw Parquet tables into accepted and quarantined rows, and list the validation failures."""
    return _output_result(
        quarantine_raw_rows(
            spark, resolve_dataset(spark, options.source), options.target
        ),
        options,
    )


def _run_unreferenced(spark: SparkSession, options: argparse.Namespace) -> int:
    """List directories of superseded versions and aborted writes, which can be deleted once no job uses the lake."""
    for table in get_published_tables(_open_lake(spark, options)).values():
        for directory in table.unreferenced():
            print(directory)
    return 0


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Incrementally update a streaming job's table with the files that have arrived since its last run."""
    discover_queries(streams)[options.name](spark, options.source, options.target)
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a predefined query against a directory of input tables."""
    return _output_result(all_queries()[options.name](spark, options.source), options)


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        options.lake,
        Schemas(options.bronze_schema, options.silver_schema, options.gold_schema),
    )


def _get_test_exit_code(lake: Lake, options: argparse.Namespace) -> int:
    return int(
        options.fail_on_tests
        and not lake.read(GOLD, build.TEST_RESULTS).filter("failures > 0").isEmpty()
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return 0
