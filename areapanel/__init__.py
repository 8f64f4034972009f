"""areapanel: yearly statistics reported by area, as Spark DataFrame jobs.

The library merges releases whose headers differ into one clean
subarea-year table, totals and ranks it by area and year, clusters areas,
fits a pooled ridge trend, and produces map-ready hotspot markers and a
summary report.  Every operator is a function from DataFrames to
DataFrames that stays on Spark; actions happen only in sinks, model fits
and the stage jobs in :mod:`areapanel.plans.jobs`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
