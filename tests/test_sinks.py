"""Outputs that replace earlier ones: whole, repaired after a stop, and without deleting what others wrote."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from areapanel.sources import sinks
from areapanel.sources.sinks import EXACT_TEXT, read_if_written, read_parquet, sink_csv, sink_parquet, sink_text
from areapanel.sources.tables import scan_csv_text


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="areapanel-sinks-")


def numbers(spark, n):
    return spark.range(n).coalesce(1)


def test_run_stopped_between_the_renames_is_completed_by_the_next_reader(spark, root, monkeypatch):
    path = f"{root}/table"
    sink_parquet(numbers(spark, 3), path)

    class Stopped(Exception):
        pass

    real = sinks._files

    class StopsAtSecondRename:
        def __init__(self, files):
            self.files, self.renames = files, 0

        def rename(self, *paths):
            self.renames += 1
            if self.renames == 2:
                raise Stopped
            return self.files.rename(*paths)

        def __getattr__(self, name):
            return getattr(self.files, name)

    def stopping(spark, path):
        files, hadoop = real(spark, path)
        return StopsAtSecondRename(files), hadoop

    monkeypatch.setattr(sinks, "_files", stopping)
    with pytest.raises(Stopped):
        sink_parquet(numbers(spark, 5), path)
    monkeypatch.setattr(sinks, "_files", real)
    assert not os.path.exists(path)
    assert read_parquet(spark, path).count() == 5
    assert read_if_written(spark, path, "id long").count() == 5


def test_unfinished_output_is_not_taken_for_a_stopped_swap(spark, root):
    numbers(spark, 2).write.parquet(f"{root}/table.new-0123456789ab")
    assert read_if_written(spark, f"{root}/table", "id long") is None
    with pytest.raises(AnalysisException):
        read_parquet(spark, f"{root}/table")


def test_only_own_outputs_are_deleted_when_replaced(spark, root):
    path = f"{root}/table"
    numbers(spark, 1).write.parquet(path)  # As if by an earlier run.
    for n in (2, 3, 4):
        sink_parquet(numbers(spark, n), path)
    assert read_parquet(spark, path).count() == 4
    aside = [f for f in os.listdir(root) if f != "table"]
    assert len(aside) == 1 and spark.read.parquet(f"{root}/{aside[0]}").count() == 1


def test_text_stays_until_the_new_one_is_complete(spark, root):
    path = f"{root}/text"
    lines = spark.createDataFrame([(2, "b"), (1, "a")], "line_no int, line string")
    sink_text(lines, path)
    with pytest.raises(Exception, match="no line"):
        sink_text(lines.selectExpr("line_no", "raise_error('no line') as line"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a", "b"]
    sink_text(lines.where("line_no = 2"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["b"]


def test_csv_files_do_not_grow_with_the_table(spark, root):
    rows = 2 * sinks.ROWS_PER_CSV_FILE + 1
    sink_csv(numbers(spark, rows), f"{root}/table", **EXACT_TEXT)
    assert len([f for f in os.listdir(f"{root}/table") if f.startswith("part-")]) == 3
    assert scan_csv_text(spark, f"{root}/table", "id long").distinct().count() == rows
