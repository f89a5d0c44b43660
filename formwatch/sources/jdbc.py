"""Partitioned reads from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, column: str,
                     num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel range queries on ``column``.

    The bounds come from one small MIN/MAX query. They only decide the stride
    of the ranges; rows outside them still land in the first or last range, so
    nothing is lost if rows are added in between. NULL values of the column go
    to the first range.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
        properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    # By position, as some databases return the names in capitals.
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=num_partitions, properties=props)
