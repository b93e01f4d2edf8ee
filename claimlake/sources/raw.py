"""Readers that supply the six raw tables and the diagnosis code lookup to the models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimlake.operators.joins import union_all
from claimlake.sources.lake import BRONZE, Lake
from claimlake.sources.manifest import Source
from claimlake.sources.tables import DIAGNOSIS_CODES, read_table, stream_table


class RawTables(Protocol):
    def rows(self, sources: Sequence[Source], labelled: bool) -> DataFrame:
        """Return the union of sources of one file type. If ``labelled``, add each source's ``file_year`` column."""

    def codes(self) -> DataFrame:
        """Return the diagnosis code lookup table."""


@dataclass(frozen=True)
class ParquetTables:
    """Reads Parquet tables from a folder. Sources of one file type share a single scan and its generated code."""

    spark: SparkSession
    folder: str

    def rows(self, sources: Sequence[Source], labelled: bool) -> DataFrame:
        df = self._scan(*(source.table for source in sources))
        return (
            df.selectExpr("*", f"{_file_year_sql(sources)} AS file_year")
            if labelled
            else df
        )

    def codes(self) -> DataFrame:
        return read_table(self.spark, self.folder, DIAGNOSIS_CODES)

    def _scan(self, *tables: str) -> DataFrame:
        return read_table(self.spark, self.folder, *tables)


@dataclass(frozen=True)
class StreamingTables(ParquetTables):
    """Reads Parquet tables from a folder as file streams. The diagnosis code lookup is read as a static table."""

    files_per_batch: int | None = None

    def _scan(self, *tables: str) -> DataFrame:
        return stream_table(
            self.spark, self.folder, *tables, files_per_batch=self.files_per_batch
        )


@dataclass(frozen=True)
class BronzeTables:
    """Reads the tables registered in a lake's bronze layer."""

    lake: Lake

    def rows(self, sources: Sequence[Source], labelled: bool) -> DataFrame:
        def read_source(source: Source) -> DataFrame:
            df = self.lake.read(BRONZE, source.bronze_table).select(*source.columns)
            return df.withColumn("file_year", lit(source.file_year)) if labelled else df

        return union_all(map(read_source, sources))

    def codes(self) -> DataFrame:
        return self.lake.read(BRONZE, DIAGNOSIS_CODES)


def _file_year_sql(sources: Sequence[Source]) -> str:
    first, *rest = sources
    if not rest:
        return f"'{first.file_year}'"
    path_condition = f"contains(_metadata.file_path, '/{first.table}.parquet')"
    return f"if({path_condition}, '{first.file_year}', {_file_year_sql(rest)})"
