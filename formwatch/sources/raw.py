"""Readers for the raw source tables.

Each raw table is one Parquet dataset per name below a source folder. Readers
select columns by name and cast them to the declared types, so extra or
reordered columns in a delivery do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared column names and types."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS}
