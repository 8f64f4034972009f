"""Years in which a subarea's figures moved to another level for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["area", "district"]
BREAKS_SCHEMA = "area string, district string, year int, level_ratio double, growth double"
# Sums of squares this close count as equal, so that rounding decides nothing.
EQUAL = 1e-12


def best_cuts(z: np.ndarray, shortest: int, penalty: float) -> np.ndarray:
    """Where to cut series of one length (one per row) into level runs: ``cuts[r, i]`` if row r has a cut before i.

    Minimises the squared distances from each run's mean plus ``penalty`` per
    cut; among equals the fewest cuts win, then the earliest.  Works from the
    end: the best way to go on from each place is found once for all series.
    """
    rows, n = z.shape
    z = z - z.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(x, axis=1)], axis=1) for x in (z, z * z))

    def spread(i: int, j: int) -> np.ndarray:
        return squares[:, j] - squares[:, i] - (sums[:, j] - sums[:, i]) ** 2 / (j - i)

    total, n_cuts, following = np.zeros((rows, n)), np.zeros((rows, n), int), np.full((rows, n), n)
    for i in range(n - shortest, -1, -1):
        total[:, i] = spread(i, n)
        for j in range(i + shortest, n - shortest + 1):
            cost, cuts = spread(i, j) + penalty + total[:, j], 1 + n_cuts[:, j]
            same = np.abs(cost - total[:, i]) <= EQUAL
            better = np.where(same, cuts < n_cuts[:, i], cost < total[:, i])
            total[better, i], n_cuts[better, i], following[better, i] = cost[better], cuts[better], j
    found, at = np.zeros((rows, n + 1), bool), np.zeros(rows, int)
    while (at < n).any():
        at = np.where(at < n, following[np.arange(rows), np.minimum(at, n - 1)], n)
        found[np.arange(rows), at] = True
    return found[:, :n]


def level_shifts(years: np.ndarray, figures: np.ndarray, shortest: int, penalty: float) -> tuple[np.ndarray, ...]:
    """(row, year, level ratio, growth) of each shift in series of one length."""
    logs = np.log(figures)
    growth = np.median(np.diff(logs, axis=1) / np.diff(years, axis=1), axis=1)
    z = logs - growth[:, None] * (years - years[:, :1])
    cuts = best_cuts(z, shortest, penalty)
    run = np.cumsum(cuts, axis=1) + np.arange(len(z))[:, None] * (z.shape[1] + 1)
    means = np.bincount(run.ravel(), z.ravel()) / np.maximum(np.bincount(run.ravel()), 1)
    row, at = np.nonzero(cuts)
    return row, years[row, at], np.exp(means[run[row, at]] - means[run[row, at] - 1]), growth[row]


def find_shifts(batches: Iterator[pa.RecordBatch], shortest: int, penalty: float) -> Iterator[pa.RecordBatch]:
    """Shifts of all series of a batch, taken together by length."""
    for batch in batches:
        sizes = batch["years"].value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        years, figures = (batch[c].flatten().to_numpy().astype(float) for c in ("years", "figures"))
        for n in np.unique(sizes):
            mine = np.flatnonzero(sizes == n)
            cells = (ends[mine] - n)[:, None] + np.arange(n)
            row, year, ratio, growth = level_shifts(years[cells], figures[cells], shortest, penalty)
            names = [batch[c].take(pa.array(mine[row])) for c in SERIES]
            yield pa.RecordBatch.from_arrays([*names, pa.array(year.astype(np.int32)), pa.array(ratio), pa.array(growth)],
                                             [*SERIES, "year", "level_ratio", "growth"])


def subarea_breakpoints(restated: DataFrame, shortest: int = 3, penalty: float = 0.05) -> DataFrame:
    """Shifts in the level of each subarea (area, district, year, total_ipc_crimes), apart from its steady growth.

    Figures of 0 or less are left out and missing years aren't filled.  Growth
    is the median yearly change of the logarithm; what remains is cut into
    runs of at least ``shortest`` figures of one level each, and ``penalty``
    is what a further cut must save in squared distances.  One row per cut:
    the first year of the new level, its ratio to the old one, and the growth.
    A subarea has one figure a year, so its list of years stays short.
    """
    point = F.struct("year", "total_ipc_crimes")
    series = restated.where("total_ipc_crimes > 0").groupBy(*SERIES).agg(F.sort_array(F.collect_list(point)).alias("points"))
    long_enough = series.where(F.size("points") >= 2 * shortest).select(
        *SERIES, F.col("points.year").alias("years"), F.col("points.total_ipc_crimes").alias("figures"))
    return long_enough.mapInArrow(lambda batches: find_shifts(batches, shortest, penalty), BREAKS_SCHEMA)
