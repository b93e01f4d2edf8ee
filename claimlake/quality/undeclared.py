"""Profile undeclared columns in the raw tables, to help decide which to add to the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from claimlake.functions import explode_rows, record
from claimlake.operators.joins import union_all
from claimlake.sources.lake import BRONZE, Lake, quote_identifier
from claimlake.sources.manifest import SOURCES, Source


def profile_undeclared_columns(lake: Lake) -> DataFrame:
    """Count rows and distinct patients per value, including null, of each undeclared column in the raw tables.

    A source with no undeclared columns is reported under a null name and value, so that all of its rows are counted.
    """

    def unpivot_undeclared_columns(source: Source) -> DataFrame:
        df = lake.read(BRONZE, source.bronze_table)
        null = lit(None).cast("string")
        name_value_pairs = [
            (lit(name), col(quote_identifier(name)))
            for name in df.columns
            if name not in source.columns
        ]
        return df.select(
            lit(source.file_type).alias("file_type"),
            lit(source.file_year).alias("file_year"),
            explode_rows(
                record(column_name=name, column_value=value)
                for name, value in name_value_pairs or [(null, null)]
            ),
            "desynpuf_id",
        )

    return (
        union_all(map(unpivot_undeclared_columns, SOURCES))
        .groupBy("file_type", "file_year", "column_name", "column_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("desynpuf_id").alias("patient_count"),
        )
    )
