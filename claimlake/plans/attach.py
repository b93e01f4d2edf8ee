"""Attach to a lake built by an earlier session."""

from functools import partial

from claimlake.models.dataset import ClaimsDataset
from claimlake.plans import build
from claimlake.plans.elt import HELD_BACK_SAMPLES_TABLE
from claimlake.plans.stored_fact import read_between
from claimlake.sources.bronze import (
    FILES_TABLE,
    register_listed_files,
    register_parquet_sources,
)
from claimlake.sources.lake import BRONZE, GOLD, SILVER, Lake
from claimlake.sources.manifest import SOURCES
from claimlake.sources.published import PublishedTable
from claimlake.sources.raw import BronzeTables
from claimlake.sources.tables import DIAGNOSIS_CODES

# Optional gold tables that are only built on demand.
PRODUCTS = ("claim_provider_bridge", "new_diagnosis_cohorts", "research_claims_extract")


def get_published_tables(lake: Lake) -> dict[tuple[str, str], PublishedTable]:
    """Return the tables that batch jobs have published in the lake, keyed by layer and name."""
    unpartitioned = [
        (BRONZE, FILES_TABLE),
        (BRONZE, HELD_BACK_SAMPLES_TABLE),
        (BRONZE, DIAGNOSIS_CODES),
        (GOLD, build.TEST_RESULTS),
    ]
    unpartitioned += [(GOLD, name) for name in PRODUCTS]
    tables = {
        table_id: PublishedTable(lake.spark, lake.path(*table_id))
        for table_id in unpartitioned
    }
    tables |= {(GOLD, name): build.mart_table(lake, name) for name in build.MARTS}
    return {table_id: table for table_id, table in tables.items() if table.current()}


def attach(lake: Lake, raw_folder: str | None = None) -> ClaimsDataset:
    """Register any lake tables and views missing from the catalog, and return a dataset backed by the stored fact table.

    No data is written. A lake built from Parquet tables rather than landed files requires their
    ``raw_folder``, unless the catalog has persisted from the session that built it.
    """
    tables = get_published_tables(lake)
    if (GOLD, build.FACT) not in tables:
        raise FileNotFoundError(f"No marts have been built at {lake.root}.")
    for (layer, name), table in tables.items():
        if not lake.is_registered(layer, name, table.location):
            lake.register_published(layer, name, table)

    has_raw_tables = all(lake.exists(BRONZE, source.bronze_table) for source in SOURCES)
    if (BRONZE, FILES_TABLE) in tables:
        if not has_raw_tables:
            register_listed_files(lake)
    elif raw_folder:
        register_parquet_sources(lake, raw_folder)
    elif not has_raw_tables:
        raise ValueError(
            f"{lake.root} holds no landed files. Name the folder of the tables it was built from."
        )
    if not all(lake.exists(SILVER, view) for view in build.VIEWS):
        build.create_staging_views(lake)
    read_fact = partial(read_between, tables[GOLD, build.FACT])
    read_providers = tables[GOLD, "dim_providers"].read
    return ClaimsDataset(
        BronzeTables(lake), stored_fact=read_fact, stored_providers=read_providers
    )
