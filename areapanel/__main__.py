"""Run the stage jobs from the command line.

    python -m areapanel all     --tables DIR --out DIR   # prepare, analyse, present
    python -m areapanel prepare --tables DIR --out DIR
    python -m areapanel analyse --out DIR                # reads DIR/clean
    python -m areapanel present --tables DIR --out DIR   # reads DIR/panel and the gazetteer

``--tables`` holds ``<table>.parquet`` per input table; with ``--csv`` the
district releases are read from ``<table>.csv`` there, under their published
headers.  ``--out`` is the stage root (clean, panel, clusters, forecast, markers, report_lines, report_text).
The session comes from the environment, so the same module runs under
``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from areapanel.plans import jobs
from areapanel.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m areapanel", description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=["all", "prepare", "analyse", "present"])
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="stage output root")
    parser.add_argument("--csv", action="store_true", help="read the district releases as CSV")
    args = parser.parse_args(argv)
    if args.stage in ("all", "prepare", "present") and not args.tables:
        parser.error("--tables is required for this stage")

    spark = SparkSession.builder.appName(f"areapanel-{args.stage}").getOrCreate()
    outputs = jobs.StageOutputs(args.out.rstrip("/"))
    if args.stage == "all":
        jobs.run_stages(spark, args.tables, outputs, args.csv)
    elif args.stage == "prepare":
        jobs.prepare_job(spark, args.tables, outputs.clean, args.csv)
    elif args.stage == "analyse":
        jobs.analyse_job(spark, outputs.clean, outputs)
    else:
        jobs.present_job(spark, outputs.panel, read_table(spark, args.tables, "area_gazetteer"), outputs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
