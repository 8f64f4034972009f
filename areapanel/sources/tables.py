"""Readers for the input tables and small generated inputs.

A *table folder* holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Releases of the district statistics keep their own
headers; :mod:`areapanel.operators.prepare` maps them to canonical names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The three district releases, oldest first, and the table each is stored in.
RELEASE_TABLES = {
    "2001_2012": "district_ipc_2001_2012",
    "2013": "district_ipc_2013",
    "2014": "district_ipc_2014",
}

GAZETTEER_SCHEMA = StructType(
    [
        StructField("name", StringType(), False),
        StructField("lat", DoubleType(), False),
        StructField("lon", DoubleType(), False),
    ]
)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a table folder, read as Parquet (pushdown and pruning apply)."""
    return spark.read.parquet(table_path(folder, table))


def read_releases(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every district release under its own header, keyed by release name, oldest first."""
    return {name: read_table(spark, folder, table) for name, table in RELEASE_TABLES.items()}


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """One CSV release with a header line.

    With no schema the types are inferred, which costs an extra pass over the
    file; pass a schema for large inputs.  ``null_value`` names a token such as
    ``NULL`` that stands for a missing value.
    """
    reader = spark.read.option("header", "true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_csv_dataset(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """A folder of same-schema CSV part files, each with its own header line."""
    return scan_csv(spark, folder, schema)


def scan_csv_text(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header line in every file, whose texts may hold commas, doubled quotes and line breaks.

    Without a schema all columns are text, so no pass over the data infers
    types.  A file whose header differs from the others fails the job.  Line
    breaks within texts keep Spark from splitting a file, so large inputs
    should come as several files.
    """
    reader = spark.read.options(header="true", multiLine="true", escape='"', enforceSchema="false", mode="FAILFAST")
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def read_csv_releases(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every district release stored as ``<table>.csv``, a file or a folder of files, under its published header."""
    return {name: scan_csv_text(spark, f"{folder.rstrip('/')}/{table}.csv") for name, table in RELEASE_TABLES.items()}


def year_range(spark: SparkSession, first: int = 2015, last: int = 2020) -> DataFrame:
    """One ``year int`` row per year from ``first`` to ``last``, both included."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))


def gazetteer_table(spark: SparkSession, rows: Iterable[tuple[str, float, float]]) -> DataFrame:
    """A gazetteer ``(name, lat, lon)`` from caller-supplied rows, names unique."""
    return spark.createDataFrame(list(rows), GAZETTEER_SCHEMA)
