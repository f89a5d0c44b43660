"""Published tables that are replaced atomically, and the catalog around them.

A published table lives in ``<root>/<name>/<format>/``. Every run writes a new
version folder and then commits it by rewriting the small ``_CURRENT`` pointer
file in one atomic step. Readers resolve the pointer, so they see either the
previous complete table or the new complete table, never a mix; a run that
stops part-way leaves only an uncommitted folder that nobody reads, and a
rerun simply commits a fresh version.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from formwatch.sources import fs
from formwatch.sources.csv import read_csv, write_csv

POINTER = "_CURRENT"
AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("format", StringType()),
    StructField("rows", LongType()), StructField("bytes", LongType())])
COUNT_SCHEMA = StructType([StructField("table_name", StringType()),
                           StructField("rows", LongType())])


@dataclass(frozen=True)
class Written:
    """What one publish wrote: rows counted while writing, bytes on disk."""

    table_name: str
    format: str
    rows: int
    bytes: int
    path: str


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def format_dir(root: str, name: str, fmt: str) -> str:
    return f"{root.rstrip('/')}/{name}/{fmt}"


def current_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """The committed version folder of a published table; fails if none exists."""
    base = format_dir(root, name, fmt)
    pointer = f"{base}/{POINTER}"
    if not fs.exists(spark, pointer):
        raise FileNotFoundError(f"table {name} has no committed {fmt} version under {root}")
    return f"{base}/{fs.read_text(spark, pointer).strip()}"


def write_version(df: DataFrame, root: str, name: str, fmt: str,
                  partition_by: list[str] | None = None, rows: int | None = None) -> Written:
    """Write ``df`` into a new, not yet committed version folder.

    Parquet rows are counted from the written files' footers, which needs no
    data scan. For CSV, pass ``rows``: the count of the stored source the CSV
    was written from (the write either stores every row or fails).
    """
    spark = df.sparkSession
    path = f"{format_dir(root, name, fmt)}/{new_version()}"
    if fmt == "parquet":
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = spark.read.parquet(path).count()
    elif fmt == "csv":
        write_csv(df, path, mode="errorifexists")
        if rows is None:
            raise ValueError("the row count of a CSV export comes from its stored source")
    else:
        raise ValueError(f"unknown format {fmt}")
    return Written(name, fmt, int(rows), fs.data_bytes(spark, path), path)


def commit(spark: SparkSession, written: Written) -> None:
    """Make a written version the current one, atomically."""
    base = written.path.rsplit("/", 1)[0]
    fs.write_text_atomic(spark, f"{base}/{POINTER}", written.path.rsplit("/", 1)[1])


def publish(df: DataFrame, root: str, name: str, formats: tuple[str, ...] = ("parquet", "csv"),
            partition_by: list[str] | None = None) -> list[Written]:
    """Replace table ``name`` under ``root`` in every format, atomically per format.

    The DataFrame is computed once: Parquet is written first and committed,
    and every other format is derived from the committed Parquet rather than
    recomputed.
    """
    spark = df.sparkSession
    if formats[0] != "parquet":
        raise ValueError("Parquet is written first; other formats derive from it")
    first = write_version(df, root, name, "parquet", partition_by)
    commit(spark, first)
    out = [first]
    source = spark.read.parquet(first.path)
    for fmt in formats[1:]:
        w = write_version(source, root, name, fmt, rows=first.rows)
        commit(spark, w)
        out.append(w)
    return out


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                   schema: StructType | None = None) -> DataFrame:
    """Read the committed version of a published table."""
    path = current_path(spark, root, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if schema is None:
        raise ValueError("reading a CSV table needs its schema")
    return read_csv(spark, path, schema)


def audit_frame(spark: SparkSession, written: list[Written]) -> DataFrame:
    """Rows and bytes per table and format, as a DataFrame."""
    return spark.createDataFrame([(w.table_name, w.format, w.rows, w.bytes) for w in written],
                                 AUDIT_SCHEMA)


def register(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Point catalog table ``name`` at ``path``.

    An existing table is re-pointed with ``ALTER TABLE ... SET LOCATION``, a
    single catalog update, so queries see the old or the new data. A missing
    or unreadable location fails before the catalog is touched.
    """
    df = spark.read.format(fmt).load(path)
    df.schema  # resolves the location now, so a bad path fails here
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    if spark.catalog.tableExists(name):
        existing = spark.table(name).schema
        if existing == df.schema:
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {quoted}")
            return spark.table(name)
        spark.sql(f"DROP TABLE {quoted}")
    spark.sql(f"CREATE TABLE {quoted} USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Save ``df`` as table ``name``, replacing any earlier version atomically."""
    spark = df.sparkSession
    written = write_version(df, root, name, "parquet")
    commit(spark, written)
    return register(spark, name, written.path)


def row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, rows) for the named catalog tables, in one job."""
    if not names:
        return spark.createDataFrame([], COUNT_SCHEMA)
    parts = [spark.table(".".join(f"`{p}`" for p in n.split("."))).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), F.col("rows").cast("long"))
             for n in names]
    return reduce(DataFrame.unionByName, parts)


def inventory(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Every permanent table of the catalog database with its row count."""
    tables = [t.name for t in spark.catalog.listTables(database)
              if not t.isTemporary and (t.tableType or "").upper() != "VIEW"]
    prefix = f"{database}." if database else ""
    counts = row_counts(spark, [prefix + t for t in sorted(tables)])
    return counts.withColumn("table_name", F.regexp_replace("table_name", "^" + prefix.replace(".", "[.]"), ""))
