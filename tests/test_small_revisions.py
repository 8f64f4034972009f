"""Revisions, overlaps and gaps worked out by hand on a few rows made up for these tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from areapanel.operators import quality
from areapanel.operators import revisions as ops

KEYED = "state string, district string, year int, total_ipc_crimes double, release string"
FEED = ("revision_id long, published_at timestamp, ingested_at timestamp, state string, district string, year int, "
        "total_ipc_crimes double, change_kind string, note string")


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.createDataFrame([("A", "X", 2001, 10.0, "2001_2012"), ("A", "Y", 2001, 20.0, "2001_2012"),
                                  ("B", "Z", 2002, 5.0, "2001_2012")], KEYED)


@pytest.fixture(scope="module")
def feed(spark):
    early, late = datetime(2015, 1, 1), datetime(2015, 2, 1)
    rows = [(1, early, early, "A", "X", 2001, 15.0, "upsert", None),
            (2, late, late, "a ", "X", 2001, 12.0, "upsert", "the later one wins"),
            (3, early, early, "A", "Y", 2001, None, "delete", None),
            (4, early, early, "B", "W", 2002, 7.0, "upsert", None)]
    return spark.createDataFrame(rows + rows[:1], FEED)


def test_revised_totals(keyed, feed):
    got = ops.revised_totals(ops.apply_revisions(keyed, feed)).collect()
    assert {tuple(r) for r in got} == {("A", 2001, 12.0, 1, 1), ("B", 2002, 12.0, 2, 1)}


def test_revision_impact(keyed, feed):
    got = ops.revision_impact(keyed, feed).collect()
    assert {tuple(r) for r in got} == {("A", 2001, 30.0, 12.0, -18.0, 1), ("B", 2002, 5.0, 12.0, 7.0, 0)}


def test_overlapping_keys(spark):
    rows = [("2001_2012", "A", "X", 2012, 5.0), ("2001_2012", "A", "X", 2012, 5.0), ("2013", "a ", "x", 2012, 7.0),
            ("2013", "B", "Y", 2013, 1.0), ("2013", None, "Y", 2013, 1.0), ("2013", None, "Y", 2013, 1.0)]
    canonical = spark.createDataFrame(
        rows, "release string, state string, district string, year int, total_ipc_crimes double")
    got = quality.overlapping_keys(canonical, ["2001_2012", "2013"]).collect()
    assert [tuple(r) for r in got] == [("A", "X", 2012, 3, 2, 5.0, 7.0, 1)]


def test_year_gaps(spark):
    rows = [("A", "X", 2001), ("A", "x", 2002), ("A", "X", 2005), ("A", "Y", 2003), ("A", "Y", 2004), ("A", "Y", None)]
    got = quality.year_gaps(spark.createDataFrame(rows, "state string, district string, year int")).collect()
    assert [(r.state, r.district, r.first_year, r.last_year, r.missing) for r in got] == [("A", "X", 2001, 2005, 2)]
