"""Build a lake's silver views and gold tables from its bronze layer, and run data quality tests."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimlake.models import marts, staging
from claimlake.operators.joins import broadcast_if_medium_sized, union_all
from claimlake.plans.stored_fact import MONTH_COLUMN, fact_table, add_claim_month
from claimlake.quality.checks import FACT_TESTS, run_tests
from claimlake.session import map_concurrently, materialize
from claimlake.sources.lake import BRONZE, GOLD, SILVER, Lake
from claimlake.sources.manifest import (
    BENEFICIARY_SOURCES,
    CARRIER_SOURCES,
    INPATIENT,
    SOURCES,
    Source,
)
from claimlake.sources.published import PublishedTable, Version
from claimlake.sources.tables import DIAGNOSIS_CODES

logger = logging.getLogger(__name__)

SOURCE_VIEWS = {
    source: "stg_inpatient" if source == INPATIENT else f"stg_{source.name}"
    for source in SOURCES
}
VIEWS = (*SOURCE_VIEWS.values(), "stg_beneficiaries", "stg_carrier")

FACT = "fct_medical_claims"
MARTS = ("dim_date", "dim_providers", FACT)

MART_TESTS = {FACT: FACT_TESTS}
TEST_RESULTS = "test_results"

PARSED_ROWS_PER_FILE = 500_000


class SimulatedInterruption(Exception):
    """Raised to interrupt a job deliberately and test failure recovery."""


def build_models(
    lake: Lake, layers: Collection[str] = (SILVER, GOLD), strict_dates: bool = False
) -> None:
    """Build the selected layers in dependency order. Marts are fully refreshed and then tested.

    The bronze tables and the diagnosis code list must be registered, and so must silver unless it is selected.
    """
    if unknown_layers := set(layers) - {SILVER, GOLD}:
        raise ValueError(
            f"Only {SILVER} and {GOLD} can be built, not {', '.join(sorted(unknown_layers))}."
        )
    if SILVER in layers:
        create_staging_views(lake, strict_dates)
    if GOLD in layers:
        publish_marts(lake, write_marts(lake))
        run_mart_tests(lake)


def create_staging_views(lake: Lake, strict_dates: bool = False) -> None:
    """Create the eight staging views, which store nothing. With ``strict_dates``, fail on a value that is no date."""

    def create_source_view(source: Source) -> None:
        columns = ", ".join(staging.staged_columns(source, strict_dates))
        source_columns = ", ".join(source.columns)
        raw_sql = f"(SELECT {source_columns}, '{source.file_year}' AS file_year FROM {lake.name(BRONZE, source.bronze_table)})"
        lake.create_view(
            SILVER,
            SOURCE_VIEWS[source],
            f"SELECT {columns} FROM {raw_sql} WHERE {staging.has_ids_sql(source)}",
        )
        if strict_dates:
            # A view parses only the columns a query selects, so read every date column once to validate it.
            view = lake.read(SILVER, SOURCE_VIEWS[source])
            view.agg(
                *(F.max(name) for name, dtype in view.dtypes if dtype == "date")
            ).first()

    def build_union_sql(sources: Sequence[Source]) -> str:
        return " UNION ALL ".join(
            f"TABLE {lake.name(SILVER, SOURCE_VIEWS[source])}" for source in sources
        )

    map_concurrently(lake.spark, create_source_view, SOURCES)
    lake.create_view(SILVER, "stg_carrier", build_union_sql(CARRIER_SOURCES))
    latest_snapshot_sql = f"""
        SELECT patient_id, {staging.LATEST_SNAPSHOT_SQL} AS snapshot
        FROM ({build_union_sql(BENEFICIARY_SOURCES)})
        GROUP BY patient_id
    """
    lake.create_view(
        SILVER,
        "stg_beneficiaries",
        f"SELECT patient_id, snapshot.* FROM ({latest_snapshot_sql})",
    )


def mart_table(lake: Lake, name: str) -> PublishedTable:
    """Return the ``PublishedTable`` that stores the named mart."""
    location = lake.path(GOLD, name)
    return (
        fact_table(lake.spark, location)
        if name == FACT
        else PublishedTable(lake.spark, location)
    )


def write_marts(
    lake: Lake, parse_once: bool = False, interrupt_at: date | None = None
) -> dict[str, Version]:
    """Write a new version of every mart from the staging views. Readers see the old version until it is published.

    Two marts read the claims, so for text bronze data ``parse_once`` first materializes the required columns as Parquet.
    With ``interrupt_at``, only the fact table's earlier months are written, then ``SimulatedInterruption`` is raised.
    """

    def read_staging_view(view: str) -> DataFrame:
        df = lake.read(SILVER, view)
        required_columns = [
            name
            for name in df.columns
            if name in (*marts.INPUT_COLUMNS, *marts.PATIENT_COLUMNS)
        ]
        return (
            materialize(df.select(required_columns), view, PARSED_ROWS_PER_FILE)
            if parse_once
            else df.select(required_columns)
        )

    views = ("stg_inpatient", "stg_carrier", "stg_beneficiaries")
    inpatient, carrier, beneficiaries = map_concurrently(
        lake.spark, read_staging_view, views
    )
    patients = broadcast_if_medium_sized(beneficiaries)
    codes = lake.read(BRONZE, DIAGNOSIS_CODES)
    mart_dfs = {
        "dim_date": marts.build_date_dimension(lake.spark),
        "dim_providers": marts.build_provider_dimension(inpatient, carrier),
        FACT: add_claim_month(
            marts.build_claims_fact(inpatient, carrier, patients, codes)
        ),
    }
    if interrupt_at:
        mart_table(lake, FACT).write(
            mart_dfs[FACT].filter(col(MONTH_COLUMN) < interrupt_at)
        )
        raise SimulatedInterruption(f"The fact was written only up to {interrupt_at}.")
    return dict(
        zip(
            MARTS,
            map_concurrently(
                lake.spark,
                lambda name: mart_table(lake, name).write(mart_dfs[name]),
                MARTS,
            ),
        )
    )


def publish_marts(lake: Lake, versions: Mapping[str, Version]) -> None:
    """Publish the given mart versions and register them in the catalog. This is idempotent."""
    for name, version in versions.items():
        table = mart_table(lake, name)
        if table.current() != version:
            table.publish(version)
        lake.register_published(GOLD, name, table)


def run_mart_tests(lake: Lake) -> DataFrame:
    """Run the data quality tests declared for each mart, then store, log and return the results."""
    outcomes = union_all(
        run_tests(lake.read(GOLD, name), tests).select(
            lit(name).alias("model_name"), "*"
        )
        for name, tests in MART_TESTS.items()
    )
    results = lake.store(GOLD, TEST_RESULTS, outcomes)
    for result in results.collect():
        level = logging.WARNING if result.failures else logging.INFO
        logger.log(
            level,
            "%(status)s: %(test_name)s on %(model_name)s.%(column_name)s (%(failures)d)",
            result.asDict(),
        )
    return results


def build_model_inventory(lake: Lake) -> DataFrame:
    """Return every model with its layer, materialization (view or table) and row count."""

    def describe_model(layer: str, name: str) -> DataFrame:
        materialization = (
            "view"
            if lake.spark.catalog.getTable(lake.name(layer, name)).tableType == "VIEW"
            else "table"
        )
        summary = lake.read(layer, name).agg(
            lit(name), lit(layer), lit(materialization), count("*")
        )
        return summary.toDF("model_name", "layer", "materialized", "row_count")

    return union_all(
        [
            *(describe_model(SILVER, name) for name in VIEWS),
            *(describe_model(GOLD, name) for name in MARTS),
        ]
    )
