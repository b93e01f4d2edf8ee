"""Catalog of a lake's tables and views, with their descriptions, row counts and lineage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from claimlake.operators.joins import union_all
from claimlake.plans.build import FACT, MARTS, SOURCE_VIEWS, VIEWS
from claimlake.sources.lake import BRONZE, GOLD, SILVER, Lake
from claimlake.sources.manifest import BENEFICIARY_SOURCES, CARRIER_SOURCES, SOURCES
from claimlake.sources.tables import DIAGNOSIS_CODES

# Maps each object kind to its layer and object names.
CATALOG_OBJECTS = {
    "source": (BRONZE, [source.bronze_table for source in SOURCES]),
    "seed": (BRONZE, [DIAGNOSIS_CODES]),
    "staging": (SILVER, VIEWS),
    "mart": (GOLD, MARTS),
}

PARENTS = {
    **{view: [source.bronze_table] for source, view in SOURCE_VIEWS.items()},
    "stg_beneficiaries": [SOURCE_VIEWS[source] for source in BENEFICIARY_SOURCES],
    "stg_carrier": [SOURCE_VIEWS[source] for source in CARRIER_SOURCES],
    "dim_providers": ["stg_carrier", "stg_inpatient"],
    FACT: ["stg_carrier", "stg_inpatient", "stg_beneficiaries", DIAGNOSIS_CODES],
}


def list_objects(lake: Lake) -> DataFrame:
    """Return one row of catalog metadata per raw table, code list, staging view and mart of a built lake.

    ``parents`` lists the direct upstream dependencies, sorted and joined by '|', or is null if there are none.
    """

    def describe_object(kind: str, layer: str, name: str) -> DataFrame:
        return lake.read(layer, name).agg(
            lit(name).alias("object_name"),
            lit(kind).alias("kind"),
            count("*").alias("row_count"),
            lit(lake.description(layer, name)).cast("string").alias("description"),
            lit("|".join(sorted(PARENTS.get(name, []))) or None)
            .cast("string")
            .alias("parents"),
        )

    return union_all(
        describe_object(kind, layer, name)
        for kind, (layer, names) in CATALOG_OBJECTS.items()
        for name in names
    )
