"""The three stage jobs and the entry point that chains them through written tables.

* **prepare** merges the releases into the clean table and writes it;
* **analyse** reads the clean table with a declared schema, writes the
  area-year panel, the clustered areas and the 2015-2020 forecast;
* **present** reads the panel, writes the hotspot markers and the report.

Each stage reads what the stage before it wrote, so a stage can be re-run
on its own and a lost executor never forces recomputation past the last
written table.  Every output is replaced as a whole on each run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.operators.panel import area_totals, area_year_totals
from areapanel.operators.prepare import CLEAN_SCHEMA, CSV_RELEASE_HEADERS, clean_rows
from areapanel.operators.report import summary_lines
from areapanel.operators import hotspots
from areapanel.plans.models import CLUSTERED_SCHEMA, FORECAST_SCHEMA, clustered_areas, forecast_table
from areapanel.plans.common import with_clean
from areapanel.session import fresh_dir
from areapanel.sources.sinks import EXACT_TEXT, read_parquet, sink_csv, sink_parquet, sink_parquet_by, sink_text
from areapanel.sources.tables import read_csv_releases, read_releases, read_table, scan_csv_text

PANEL_SCHEMA = "state string, year int, total_crimes double"
RELEASE_YEARS_SCHEMA = "state string, district string, total_ipc_crimes double, release string, year int"
MARKER_SCHEMA = ("state string, area_key string, lat double, lon double, total double, intensity double, "
                 "radius double, color string, popup string")
REPORT_SCHEMA = "line_no int, section string, line string"


@dataclass(frozen=True)
class StageOutputs:
    """Where the stages write, under one root folder."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def panel(self) -> str:
        return f"{self.root}/panel"

    @property
    def clusters(self) -> str:
        return f"{self.root}/clusters"

    @property
    def forecast(self) -> str:
        return f"{self.root}/forecast"

    @property
    def markers(self) -> str:
        return f"{self.root}/markers"

    @property
    def report_table(self) -> str:
        return f"{self.root}/report_lines"

    @property
    def report_text(self) -> str:
        return f"{self.root}/report_text"


def write_clean_table(clean: DataFrame, out: str) -> None:
    """Replace ``out`` with the clean table."""
    sink_parquet(clean.select("state", "district", "year", "total_ipc_crimes"), out)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The written clean table, under its declared schema (no inference)."""
    return read_parquet(spark, path, CLEAN_SCHEMA)


def clean_csv_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of releases stored as CSV under their published headers."""
    return clean_rows(read_csv_releases(spark, folder), CSV_RELEASE_HEADERS)


def prepare_job(spark: SparkSession, folder: str, out: str, from_csv: bool = False) -> None:
    """Stage 1: read each release under its own header, merge and clean, write the clean table."""
    write_clean_table(clean_csv_releases(spark, folder) if from_csv else clean_rows(read_releases(spark, folder)), out)


def prepare_csv_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Merge CSV releases into a clean CSV table for tools that read no Parquet; return it as read back."""
    sink_csv(clean_csv_releases(spark, folder), out, **EXACT_TEXT)
    return scan_csv_text(spark, out, CLEAN_SCHEMA)


def analyse_job(spark: SparkSession, clean_path: str, outputs: StageOutputs) -> None:
    """Stage 2: panel, clusters and forecast from the written clean table."""
    clean = read_clean_table(spark, clean_path)
    sink_parquet(area_year_totals(clean), outputs.panel)
    panel = read_parquet(spark, outputs.panel, PANEL_SCHEMA)
    sink_parquet(clustered_areas(panel), outputs.clusters)
    sink_parquet(forecast_table(panel), outputs.forecast)


def present_job(spark: SparkSession, panel_path: str, gazetteer: DataFrame, outputs: StageOutputs) -> None:
    """Stage 3: hotspot markers and the summary report from the written panel."""
    panel = read_parquet(spark, panel_path, PANEL_SCHEMA)
    totals = area_totals(panel, keep_null_area=False)
    sink_parquet(hotspots.hotspot_markers(totals, gazetteer), outputs.markers)
    sink_parquet(summary_lines(panel), outputs.report_table)
    sink_text(read_parquet(spark, outputs.report_table, REPORT_SCHEMA), outputs.report_text)


def run_stages(spark: SparkSession, folder: str, outputs: StageOutputs, from_csv: bool = False) -> DataFrame:
    """Run prepare, analyse and present in order; return the report lines as written."""
    prepare_job(spark, folder, outputs.clean, from_csv)
    analyse_job(spark, outputs.clean, outputs)
    present_job(spark, outputs.panel, read_table(spark, folder, "area_gazetteer"), outputs)
    return read_parquet(spark, outputs.report_table, REPORT_SCHEMA)


def prepare_releases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the releases into the clean table, write it and return it as written."""
    out = out or fresh_dir(spark, "clean")
    prepare_job(spark, folder, out)
    return read_clean_table(spark, out)


def analyse_clean_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Prepare, then analyse the written clean table; return the written panel."""
    outputs = StageOutputs(root or fresh_dir(spark, "stages"))
    prepare_job(spark, folder, outputs.clean)
    analyse_job(spark, outputs.clean, outputs)
    return read_parquet(spark, outputs.panel, PANEL_SCHEMA)


def run_all_stages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Entry point from raw releases to report; each stage reads the previous stage's output."""
    return run_stages(spark, folder, StageOutputs(root or fresh_dir(spark, "stages")))


def read_clusters(spark: SparkSession, outputs: StageOutputs) -> DataFrame:
    return read_parquet(spark, outputs.clusters, CLUSTERED_SCHEMA)


def read_forecast(spark: SparkSession, outputs: StageOutputs) -> DataFrame:
    return read_parquet(spark, outputs.forecast, FORECAST_SCHEMA)


def read_markers(spark: SparkSession, outputs: StageOutputs) -> DataFrame:
    return read_parquet(spark, outputs.markers, MARKER_SCHEMA)


def write_clean_by_year(clean: DataFrame, out: str) -> None:
    """Write one folder per year, replacing only the years present in ``clean``."""
    sink_parquet_by(clean.select("state", "district", "year", "total_ipc_crimes"), out, "year",
                    cluster_by=("state", "district"))


def read_clean_by_year(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, CLEAN_SCHEMA).select("state", "district", "year", "total_ipc_crimes")


def clean_by_year(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean table as one folder per year and return it as read back."""
    out = out or fresh_dir(spark, "clean_by_year")
    write_clean_by_year(clean_rows(read_releases(spark, folder)), out)
    return read_clean_by_year(spark, out)


def store_release_years(clean: DataFrame, path: str) -> None:
    """Write clean rows (with their ``release``) by release and year, replacing only the folders they fill."""
    sink_parquet_by(clean, path, "release", "year", cluster_by=("state", "district"))


def refresh_panel_years(stored_panel: str, stored_clean: str, new_clean: DataFrame) -> None:
    """Store a new release and recompute the stored panel for the years it touches; other year folders stay.

    Of the stored clean rows only the folders of those years are read.  The
    list of years is as short as the calendar; a null year is a year too.
    Running it again with the same release gives the same tables.
    """
    store_release_years(new_clean, stored_clean)
    years = [row["year"] for row in new_clean.select("year").distinct().collect()]
    touched = F.col("year").isin([y for y in years if y is not None])
    if None in years:
        touched = touched | F.col("year").isNull()
    affected = read_parquet(new_clean.sparkSession, stored_clean, RELEASE_YEARS_SCHEMA).where(touched)
    sink_parquet_by(area_year_totals(affected), stored_panel, "year", cluster_by=("state",))


def incremental_panel_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the panel of the older releases by year, then refresh only the years the 2014 release touches."""
    root = out or fresh_dir(spark, "panel_refresh")
    panel, stored_clean = f"{root}/panel", f"{root}/clean"
    *older, newest = [clean_rows([df]).withColumn("release", F.lit(name)) for name, df in read_releases(spark, folder).items()]
    store_release_years(reduce(DataFrame.unionByName, older), stored_clean)
    sink_parquet_by(area_year_totals(read_parquet(spark, stored_clean, RELEASE_YEARS_SCHEMA)), panel, "year")
    refresh_panel_years(panel, stored_clean, newest)
    return read_parquet(spark, panel, PANEL_SCHEMA).select("state", "year", "total_crimes")


def stage_tables(spark: SparkSession, outputs: StageOutputs) -> dict[str, DataFrame]:
    return {
        "clean": read_clean_table(spark, outputs.clean),
        "panel": read_parquet(spark, outputs.panel, PANEL_SCHEMA),
        "clusters": read_clusters(spark, outputs),
        "forecast": read_forecast(spark, outputs),
        "markers": read_markers(spark, outputs),
        "report": read_parquet(spark, outputs.report_table, REPORT_SCHEMA).orderBy(F.col("line_no")),
    }


CLEAN_TABLE_SQL = with_clean("SELECT state, district, year, total_ipc_crimes FROM clean")
