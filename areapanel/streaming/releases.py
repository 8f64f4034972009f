"""Release files ingested as they land: the clean table appended, the panel kept current.

Both streams union the three release streams after each is mapped to
canonical names and typed under its own header, exactly as the batch
prepare job does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.operators.panel import area_year_totals
from areapanel.operators.prepare import clean_rows
from areapanel.plans.common import PANEL_SQL, with_clean
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet
from areapanel.sources.tables import RELEASE_TABLES
from areapanel.streaming.sources import release_stream

CLEAN_SCHEMA = "state string, district string, year int, total_ipc_crimes double"
PANEL_SCHEMA = "state string, year int, total_crimes double"


@dataclass(frozen=True)
class StreamLocations:
    """Sink and checkpoint folders of one streaming job."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def clean_release_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Clean rows of every release file landing in ``landing``, as one stream."""
    streams = [release_stream(spark, landing, release, table) for release, table in RELEASE_TABLES.items()]
    return clean_rows(streams)


def run_until_caught_up(query_builder) -> None:
    """Start a stream with an available-now trigger and wait until it has taken every landed file."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_clean_rows(spark: SparkSession, landing: str, where: StreamLocations) -> None:
    """Append the clean rows of newly landed release files to the clean table.

    The file sink commits each micro-batch in its metadata log, so a batch
    replayed after a restart is written once; readers of the table see only
    committed batches.
    """
    writer = (clean_release_stream(spark, landing).writeStream.format("parquet")
              .option("path", where.table).option("checkpointLocation", where.checkpoint)
              .outputMode("append"))
    run_until_caught_up(writer)


def read_stream_table(spark: SparkSession, where: StreamLocations, schema: str = CLEAN_SCHEMA) -> DataFrame:
    return read_parquet(spark, where.table, schema)


def stream_release_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest the release files in ``folder`` as a stream into the clean table, restart once, read it back."""
    where = StreamLocations(root or fresh_dir(spark, "stream_clean"))
    append_clean_rows(spark, folder, where)
    append_clean_rows(spark, folder, where)
    return read_stream_table(spark, where).select("state", "district", "year", "total_ipc_crimes")


def maintain_panel(spark: SparkSession, landing: str, where: StreamLocations) -> None:
    """Keep the area-year panel current as release rows land.

    The aggregation state (one running sum per area and year) lives in the
    checkpoint, so a restarted stream continues from it.  Each micro-batch
    emits the complete panel, which replaces the stored panel; replaying a
    batch writes the same panel again.
    """
    panel = area_year_totals(clean_release_stream(spark, landing))

    def publish(batch: DataFrame, _epoch: int) -> None:
        sink_parquet(batch, where.table)

    writer = (panel.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", where.checkpoint))
    run_until_caught_up(writer)


def stream_panel_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The panel maintained from release streams, after a restart; equals the batch panel."""
    where = StreamLocations(root or fresh_dir(spark, "stream_panel"))
    maintain_panel(spark, folder, where)
    maintain_panel(spark, folder, where)
    return read_stream_table(spark, where, PANEL_SCHEMA).select(
        "state", "year", F.col("total_crimes").cast("double"))


STREAM_RELEASE_ROWS_SQL = with_clean("SELECT state, district, year, total_ipc_crimes FROM clean")
STREAM_PANEL_TOTALS_SQL = with_clean("SELECT state, year, total_crimes FROM panel", PANEL_SQL)
