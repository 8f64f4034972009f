"""Streams over tables stored as folders, and outputs that survive a failed rewrite."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from areapanel.operators import revisions as rev
from areapanel.sources.sinks import read_if_written, sink_parquet
from areapanel.streaming import revisions as stream
from areapanel.streaming.sources import REVISIONS_SCHEMA

DAY = dt.datetime(2015, 3, 1, tzinfo=dt.timezone.utc)


def delivery(number, published, arrived, year=2005, kind="upsert", district="D1"):
    # Made-up revisions for this test.
    return (number, DAY + dt.timedelta(days=published), DAY + dt.timedelta(days=arrived), "NORTH", district, year,
            None if kind == "delete" else 5.0, kind, None)


def land(spark, folder, rows, parts=1):
    spark.createDataFrame(rows, REVISIONS_SCHEMA).repartition(parts).write.mode("append").parquet(
        f"{folder}/ipc_revisions.parquet")


def test_revisions_in_part_files_are_all_read(spark, tmp_path):
    land(spark, tmp_path, [delivery(i, i, i) for i in range(6)], parts=3)
    assert stream.stream_revision_dedup(spark, str(tmp_path)).count() == 6


def test_equal_arrivals_in_two_batches_are_not_late(spark, tmp_path):
    state = stream.RevisionStreamState(str(tmp_path / "job"))
    land(spark, tmp_path, [delivery(1, 9, 10)])
    stream.track_lateness(spark, str(tmp_path), state)
    land(spark, tmp_path, [delivery(2, 1, 10), delivery(3, 2, 11)])
    stream.track_lateness(spark, str(tmp_path), state)
    assert [r.revision_id for r in stream.read_late(spark, state).collect()] == [3]


def test_deleting_the_last_key_of_a_year_empties_it(spark, tmp_path):
    state = stream.RevisionStreamState(str(tmp_path / "job"))
    keyed = spark.createDataFrame([("NORTH", "D1", 2005, 1.0), ("NORTH", "D2", 2006, 2.0)],
                                  "state string, district string, year int, total_ipc_crimes double")
    keyed = keyed.select(*[F.col(c) for c in rev.KEY], "total_ipc_crimes")
    land(spark, tmp_path, [delivery(1, 1, 1, kind="delete")])
    for _ in range(2):
        stream.maintain_revised_table(spark, str(tmp_path), keyed, state)
    assert [r.year for r in spark.read.parquet(state.table).collect()] == [2006]


def test_a_failed_rewrite_keeps_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_if_written(spark, path, "id long") is None
    sink_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        sink_parquet(spark.range(9).withColumn("id", F.raise_error(F.lit("stopped")).cast("long")), path)
    assert spark.read.parquet(path).count() == 3
    sink_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
