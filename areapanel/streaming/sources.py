"""File streams over a landing folder, each under a declared schema.

A table is one file or a folder of part files.  Files are picked up as they land; the stream's checkpoint
records which files each micro-batch took, so a restarted stream neither
skips nor repeats a file.  Schemas are declared, never inferred, so a file
with a drifting header cannot change a running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The columns each release stream reads, in the release's own header order.
RELEASE_STREAM_SCHEMAS = {
    "2001_2012": "state_ut string, district string, year int, total_ipc_crimes int",
    "2013": "year int, state_ut string, district string, total_ipc_crimes int",
    "2014": "states_uts string, district string, year int, total_cognizable_ipc_crimes string",
}

REVISIONS_SCHEMA = (
    "revision_id bigint, published_at timestamp, ingested_at timestamp, state string, district string, "
    "year int, total_ipc_crimes double, change_kind string, note string"
)


def file_stream(spark: SparkSession, folder: str, table: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files named ``<table>*.parquet`` and of those inside folders of that name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def release_stream(spark: SparkSession, folder: str, release: str, table: str,
                   max_files_per_trigger: int = 64) -> DataFrame:
    """One release as a stream of rows under its own header (files named ``<table>*.parquet``)."""
    return file_stream(spark, folder, table, RELEASE_STREAM_SCHEMAS[release],
                       max_files_per_trigger)


def revisions_stream(spark: SparkSession, folder: str, table: str = "ipc_revisions") -> DataFrame:
    """The revisions feed as a stream of deliveries, all landed files in one micro-batch.

    Part files of one write are in no particular order; taking them together
    lets the per-delivery watermark order their rows itself.
    """
    return file_stream(spark, folder, table, REVISIONS_SCHEMA)
