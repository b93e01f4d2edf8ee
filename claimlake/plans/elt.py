"""End-to-end batch ELT job: land, register and stage the archives, then write, publish and test the marts.

Every step is idempotent and never exposes partial results. A job that stopped at any point can therefore be
resumed by rerunning it, and no file is landed twice.
"""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimlake.plans import build
from claimlake.quality.deliveries import find_incomplete_samples
from claimlake.sources.bronze import list_landed_files, register_csv_sources
from claimlake.sources.code_list import read_code_list, store_code_list
from claimlake.sources.fetching import fetch_missing_archives, read_source_urls
from claimlake.sources.lake import BRONZE, Lake
from claimlake.sources.landing import land_archives, receipts_table
from claimlake.sources.manifest import SOURCES
from claimlake.sources.tables import ARCHIVES, DIAGNOSIS_CODES, read_table

logger = logging.getLogger(__name__)

STEPS = (
    "land",
    "register",
    "load_codes",
    "stage",
    "write_marts",
    "publish_marts",
    "test",
)
HELD_BACK_SAMPLES_TABLE = "held_back_samples"
MAX_RETRIES = 1


def run_elt(
    source: str,
    target: Lake,
    *,
    addresses: str | None = None,
    code_list: str | None = None,
    strict_dates: bool = False,
    file_types: Collection[str] | None = None,
    stop_after: str = STEPS[-1],
    interrupt_at: date | None = None,
) -> None:
    """Update the ``target`` lake from the archives in the ``source`` directory.

    If ``addresses`` (a CSV file of URLs) is given, archives missing from the lake are first downloaded to ``source``.
    Diagnosis codes are read from the delimited file ``code_list``, defaulting to the table in ``source``. For a
    partial run, restrict landing to ``file_types`` or set ``stop_after`` to a step name. Incomplete samples are
    recorded in the bronze table ``held_back_samples``, and test results in the gold table ``test_results``.
    To simulate a failure while writing the fact table, set ``interrupt_at`` to the month to fail on.
    """
    if stop_after not in STEPS:
        raise ValueError(f"The steps are {', '.join(STEPS)}, not {stop_after!r}.")

    written_marts = {}
    actions = {
        "land": lambda: run_landing(source, target, addresses, file_types),
        "register": lambda: register_complete_samples(target),
        "load_codes": lambda: load_codes(source, target, code_list),
        "stage": lambda: build.create_staging_views(target, strict_dates),
        "write_marts": lambda: written_marts.update(
            build.write_marts(target, parse_once=True, interrupt_at=interrupt_at)
        ),
        "publish_marts": lambda: build.publish_marts(target, written_marts),
        "test": lambda: build.run_mart_tests(target),
    }
    for step in STEPS[: STEPS.index(stop_after) + 1]:
        run_step(step, actions[step])


def run_step(
    name: str, action: Callable[[], object], retries: int = MAX_RETRIES
) -> None:
    """Run a step, retrying up to ``retries`` times on failure. This is in addition to Spark's task-level retries."""
    for retries_left in range(retries, -1, -1):
        logger.info("Running step %s", name)
        try:
            action()
            return
        except Exception as exc:
            if not retries_left or isinstance(exc, build.SimulatedInterruption):
                raise
            logger.warning("Step %s failed and is run again", name, exc_info=True)


def run_landing(
    source: str,
    lake: Lake,
    addresses: str | None = None,
    file_types: Collection[str] | None = None,
) -> None:
    """Download missing archives from ``addresses``, if given, then land ``source``. Retry downloads that yield no file."""

    def filter_file_types(df: DataFrame) -> DataFrame:
        return (
            df
            if file_types is None
            else df.filter(col("file_type").isin(list(file_types)))
        )

    for _ in range(1 + MAX_RETRIES):
        fetched = (
            fetch_missing_archives(
                lake, filter_file_types(read_source_urls(lake.spark, addresses)), source
            )
            if addresses
            else 0
        )
        land_archives(lake, filter_file_types(read_table(lake.spark, source, ARCHIVES)))
        if not fetched:
            return


def register_complete_samples(lake: Lake) -> None:
    """Register the raw tables over the samples that have all six files, and report the incomplete samples."""
    receipts = receipts_table(lake).read()
    # Each window partition has at most one row per source.
    files = list_landed_files(receipts).withColumn(
        "sample_files", F.count("*").over(Window.partitionBy("sample_no"))
    )
    register_csv_sources(
        lake, files.filter(col("sample_files") == len(SOURCES)).drop("sample_files")
    )
    if count := lake.store(
        BRONZE, HELD_BACK_SAMPLES_TABLE, find_incomplete_samples(receipts)
    ).count():
        logger.warning(
            "Samples held back for lack of a source: %d; see %s",
            count,
            lake.name(BRONZE, HELD_BACK_SAMPLES_TABLE),
        )


def load_codes(source: str, lake: Lake, code_list: str | None = None) -> None:
    """Load diagnosis codes into the lake from the delimited file ``code_list``, defaulting to the table in ``source``."""
    spark = lake.spark
    store_code_list(
        lake,
        (
            read_code_list(spark, code_list)
            if code_list
            else read_table(spark, source, DIAGNOSIS_CODES)
        ),
    )
