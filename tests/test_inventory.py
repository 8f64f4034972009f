"""Small operators on hand-built rows: sources, sinks, projections, sorts and casts."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from areapanel.operators import models, panel
from areapanel.operators.prepare import (
    cast_columns, drop_null_measure, normalize_columns, select_present, union_by_name,
)
from areapanel.operators.report import summary_report
from areapanel.sources.sinks import sink_csv, sink_parquet, sink_text
from areapanel.sources.tables import scan_csv, scan_csv_dataset, scan_parquet, year_range


def test_year_range(spark):
    got = year_range(spark, 2015, 2020)
    assert got.schema.simpleString() == "struct<year:int>"
    assert [r.year for r in got.orderBy("year").collect()] == list(range(2015, 2021))


def test_csv_and_parquet_round_trips(spark):
    root = tempfile.mkdtemp(prefix="areapanel-io-")
    df = spark.createDataFrame([("  A ", 1, 2.5), (None, 2, None)], "state string, year int, v double")
    sink_csv(df, f"{root}/csv")
    back = scan_csv_dataset(spark, f"{root}/csv", "state string, year int, v double")
    # The CSV writer trims outer spaces and writes nulls as empty fields.
    assert sorted(back.collect(), key=lambda r: r.year) == [("A", 1, 2.5), (None, 2, None)]
    sink_parquet(df, f"{root}/pq")
    sink_parquet(df.limit(1), f"{root}/pq")
    assert scan_parquet(spark, f"{root}/pq").count() == 1


def test_scan_csv_null_token(spark):
    root = tempfile.mkdtemp(prefix="areapanel-csvnull-")
    with open(os.path.join(root, "f.csv"), "w") as f:
        f.write("Area_Name,Year,Count\nA,2001,NULL\nB,2002,4\n")
    df = scan_csv(spark, os.path.join(root, "f.csv"), null_value="NULL")
    assert dict(df.dtypes)["Count"] == "int"
    assert sorted((r.Area_Name, r.Count) for r in df.collect()) == [("A", None), ("B", 4)]


def test_sink_text_keeps_line_order(spark):
    root = tempfile.mkdtemp(prefix="areapanel-text-") + "/t"
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(50, 0, -1)], "line_no int, line string")
    sink_text(lines.repartition(5), root)
    files = glob.glob(f"{root}/part-*")
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == [f"line {i}" for i in range(1, 51)]


def test_projection_sorts_and_casts(spark):
    df = spark.createDataFrame([("b", 2, "3.0"), (None, 1, "x"), ("a", None, " 7 ")],
                               "state string, year int, total_ipc_crimes string")
    assert panel.project_columns(df, "year", "state").columns == ["year", "state"]
    assert [r.state for r in panel.sort_by_keys(df, "state").collect()] == [None, "a", "b"]
    typed = cast_columns(df)
    assert dict(typed.dtypes)["total_ipc_crimes"] == "double"
    assert sorted(r.total_ipc_crimes for r in drop_null_measure(typed).collect()) == [3.0, 7.0]
    with pytest.raises(Exception, match="not numeric"):
        cast_columns(df, strict=True).collect()


def test_sort_and_rank_by_total(spark):
    totals = spark.createDataFrame([("b", 5.0), ("a", 5.0), (None, 9.0), ("c", 1.0)],
                                   "state string, total_crimes double")
    assert [r.state for r in panel.sort_by_total(totals).collect()] == ["a", "b", "c"]
    assert [(r.rank, r.state) for r in panel.rank_areas(totals, 2).collect()] == [(1, "a"), (2, "b")]


def test_header_mapping_and_union(spark):
    a = spark.createDataFrame([("X", 1)], "state_ut string, total_ipc_crimes int")
    b = spark.createDataFrame([(2, "Y", "d")], "total_cognizable_ipc_crimes int, states_uts string, district string")
    u = union_by_name(select_present(normalize_columns(a)), select_present(normalize_columns(b)))
    assert u.columns == ["state", "total_ipc_crimes", "district"]
    assert u.where(F.col("district").isNull()).count() == 1


def test_ridge_fit_and_report_names(spark):
    p = spark.createDataFrame([("A", 2001, 10.0), ("A", 2002, 20.0), ("B", 2001, 5.0)],
                              "state string, year int, total_crimes double")
    assert models.ridge_fit(p).first().n_train == 3
    assert summary_report(p, k=1).where("section = 'top'").count() == 1


def test_text_numbers(spark):
    from areapanel.functions.text import numeric_text, whole_number_text

    # Made-up cell values, including tokens and an over-long number.
    cells = [" 12 ", "NULL", "", None, "-", "NA", "1234.0", "7.", ".5", "+3", "1e3", "NaN", "99999999999"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = df.select(numeric_text("v").alias("d"), whole_number_text("v").alias("i")).collect()
    assert [r.d for r in got] == [12.0, None, None, None, None, None, 1234.0, 7.0, 0.5, 3.0, None, None, 99999999999.0]
    assert [r.i for r in got] == [12, None, None, None, None, None, None, None, None, None, None, None, None]


def test_numeric_text_matches_a_python_reading(spark):
    import random
    import re

    from areapanel.functions.text import WHITESPACE_CHARS, numeric_text, normalize_key

    rng = random.Random(11)
    alphabet = list("0123456789") * 3 + [".", "+", "-", " ", "\t", "\n", "a", "e", "N", "A"]
    cells = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 8))) for _ in range(2000)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, v string")
    got = {r.i: (r.d, r.k) for r in df.select("i", numeric_text("v").alias("d"), normalize_key("v").alias("k")).collect()}
    pattern = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    for i, c in enumerate(cells):
        s = c.strip(WHITESPACE_CHARS)
        want = float(s) if pattern.fullmatch(s) else None
        assert got[i] == (want, s.upper()), (repr(c), got[i])
