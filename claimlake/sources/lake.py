"""Data lake layout: a root folder on shared storage and the catalog schemas that expose it to SQL users."""

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimlake.session import scratch_path
from claimlake.sources.descriptions import get_table_description
from claimlake.sources.published import UNPARTITIONED_KEY, PublishedTable
from claimlake.sources.storage import Folder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

# Set on every table and view that a lake registers. The value is a hash of its storage location.
SIGNATURE_PROPERTY = "claimlake.signature"


@dataclass(frozen=True)
class Schemas:
    """Catalog schema names for each layer. A layer set to ``None`` uses the default schema."""

    bronze: str | None = "claims_bronze"
    silver: str | None = "claims_silver"
    gold: str | None = "claims_gold"
    default: str = "claims"

    def of(self, layer: str) -> str:
        """Return the schema name for a layer. A configured name is trimmed, and no prefix is added."""
        configured_name = getattr(self, layer)
        return self.default if configured_name is None else configured_name.strip()


class Lake:
    """Resolves and registers the tables of each layer. All tables are external, so the catalog manages no files."""

    def __init__(self, spark: SparkSession, root: str, schemas: Schemas | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.uri
        self.schemas = schemas or Schemas()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with unique schema names in the shared scratch folder."""
        suffix = uuid.uuid4().hex[:12]
        return cls(
            spark,
            scratch_path(spark, "lake"),
            Schemas(*(f"claims_{layer}_{suffix}" for layer in LAYERS)),
        )

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def name(self, layer: str, name: str) -> str:
        return f"{quote_identifier(self.schemas.of(layer))}.{quote_identifier(name)}"

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a registered table or view."""
        return self.spark.table(self.name(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, name))

    def description(self, layer: str, name: str) -> str | None:
        """Return the catalog comment of a table or view."""
        return self.spark.catalog.getTable(self.name(layer, name)).description

    def is_foreign(self, layer: str, name: str) -> bool:
        """Return whether the table or view exists but was not registered by a lake."""
        return self.exists(layer, name) and self._signature_of(layer, name) is None

    def create_view(self, layer: str, name: str, query: str) -> None:
        self._create_schema(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, name)} {_table_metadata_sql(name, self.root)} AS {query}"
        )

    def is_registered(self, layer: str, name: str, location: str) -> bool:
        """Return whether the table is registered at ``location``. Raise if a different table has the same name."""
        qualified_name = self.name(layer, name)
        if not self.exists(layer, name):
            return False
        if self._signature_of(layer, name) != _signature(location):
            raise ValueError(
                f"{qualified_name} exists but is not a table over {location}. Give this lake its own schemas."
            )
        return True

    def unregister(self, layer: str, name: str, location: str) -> None:
        """Drop the table at ``location`` from the catalog without deleting its files."""
        if self.is_registered(layer, name, location):
            self.spark.sql(f"DROP TABLE {self.name(layer, name)}")

    def register_files(
        self,
        layer: str,
        name: str,
        location: str,
        schema: str,
        file_format: str,
        options: Mapping[str, str],
    ) -> None:
        """Register files in place as an external table. If already registered, refresh it to pick up new files."""
        if self.is_registered(layer, name, location):
            self.spark.catalog.refreshTable(self.name(layer, name))
            return
        options_sql = ", ".join(
            f"{key} {quote_literal(value)}" for key, value in options.items()
        )
        storage_sql = f"USING {file_format}" + (
            f" OPTIONS ({options_sql})" if options_sql else ""
        )
        self._create_table(
            layer,
            name,
            schema,
            f"{storage_sql} LOCATION {quote_literal(location)}",
            location,
        )

    def register_published(self, layer: str, name: str, table: PublishedTable) -> None:
        """Point a catalog table at the current published version of ``table``."""
        table.consolidate()
        version = table.current()
        schema = version.schema.toDDL()
        paths = {
            value: quote_literal(f"{table.location}/{folder}")
            for value, folder in version.folders.items()
        }
        if not table.partition_by:
            self.unregister(layer, name, table.location)
            self._create_table(
                layer,
                name,
                schema,
                f"USING parquet LOCATION {paths[UNPARTITIONED_KEY]}",
                table.location,
            )
            return

        # The table would appear empty until its partitions are added, so create it under a temporary name first.
        temp_name = f"{name}_pending"
        self.unregister(layer, temp_name, table.location)
        storage_sql = f"USING parquet PARTITIONED BY ({table.partition_by}) LOCATION {quote_literal(table.location)}"
        self._create_table(layer, temp_name, schema, storage_sql, table.location)
        if paths:
            partitions_sql = " ".join(
                f"PARTITION ({table.partition_by} = {quote_literal(value)}) LOCATION {path}"
                for value, path in paths.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(layer, temp_name)} ADD {partitions_sql}"
            )
        self.unregister(layer, name, table.location)
        self.spark.sql(
            f"ALTER TABLE {self.name(layer, temp_name)} RENAME TO {self.name(layer, name)}"
        )

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write and register ``df`` as an unpartitioned table, replacing any previous version, and read it back."""
        table = PublishedTable(self.spark, self.path(layer, name))
        table.replace(df)
        self.register_published(layer, name, table)
        return self.read(layer, name)

    def _signature_of(self, layer: str, name: str) -> str | None:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, name)}").collect()
        ).get(SIGNATURE_PROPERTY)

    def _create_schema(self, layer: str) -> None:
        schema = quote_identifier(self.schemas.of(layer))
        location = quote_literal(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")

    def _create_table(
        self, layer: str, name: str, schema: str, storage_sql: str, location: str
    ) -> None:
        self._create_schema(layer)
        self.spark.sql(
            f"CREATE TABLE {self.name(layer, name)} ({schema}) {storage_sql} {_table_metadata_sql(name, location)}"
        )


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a SQL string literal. Dollar signs are escaped to prevent Spark's ``${name}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _table_metadata_sql(name: str, location: str) -> str:
    return f"COMMENT {quote_literal(get_table_description(name))} TBLPROPERTIES ('{SIGNATURE_PROPERTY}' = '{_signature(location)}')"


def _signature(location: str) -> str:
    """Hash the location, because Spark redacts property values that contain words such as 'url' or 'token'."""
    return hashlib.sha256(location.encode()).hexdigest()
