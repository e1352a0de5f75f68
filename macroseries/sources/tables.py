"""Reading warehouse and landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.schemas import ALL_TABLES


def conform_columns(df: DataFrame, name: str) -> DataFrame:
    """Select a known table's declared columns, cast to the declared types.

    Unknown names (marts, reports) are returned unchanged.
    """
    schema = ALL_TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` with the table's declared schema.

    Nothing is inferred from the files; one that holds other types fails the read.
    """
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(directory, name))
