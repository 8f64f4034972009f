"""Writers for stage outputs.

Every sink replaces its target as a whole, so that re-running a job never
appends to an earlier run's output.  The new output is written beside the old
one and swapped in when it is complete: a run that stops part-way leaves the
old output readable, and if it stops within the swap itself, the next reader
completes that.  What another run wrote is never deleted: it stays beside the
new output under a name ending in ``.replaced-<id>`` until its owner removes it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Publish task output only at job commit, never task by task.
COMMIT_AT_JOB_END = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}
# CSV in which quotes are doubled and nothing else is escaped, so that any text survives a round trip.
EXACT_TEXT = {"escape": '"', "quoteAll": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Spark reads a CSV file whose texts hold line breaks in one task, so no file grows with the table.
ROWS_PER_CSV_FILE = 200_000


# Outputs that this process swapped in, with their folder's time stamp: only these may be deleted when replaced.
_swapped_in: dict[str, int] = {}


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Parquet once all of ``df`` is written."""
    new = new_folder(path)
    df.write.options(**COMMIT_AT_JOB_END).parquet(new)
    swap_in(df.sparkSession, new, path)


def new_folder(path: str) -> str:
    """An unused name beside ``path`` for output that is to replace it."""
    return f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"


def swap_in(spark: SparkSession, new: str, path: str) -> None:
    """Move the finished folder ``new`` to ``path``; what stood there goes under another name.

    It is deleted if this process had written it, as a stream does that
    replaces its table with every batch.
    """
    files, hadoop = _files(spark, path)
    target, source, old = hadoop(path.rstrip("/")), hadoop(new), hadoop(new.replace(".new-", ".replaced-"))
    replaces = files.exists(target)
    own = replaces and _swapped_in.get(str(target)) == files.getFileStatus(target).getModificationTime()
    if replaces and not files.rename(target, old):
        raise OSError(f"cannot move the earlier output away from {path}; the new one is complete in {new}")
    if not files.rename(source, target):
        if replaces:
            files.rename(old, target)
        raise OSError(f"cannot move the new output to {path}; it is complete in {new}")
    _swapped_in[str(target)] = files.getFileStatus(target).getModificationTime()
    if own:
        files.delete(old, True)


def finish_swap(spark: SparkSession, path: str) -> bool:
    """Complete a swap that stopped after the old output was moved away; tell whether there was one.

    The old output is moved away only once the new one is complete, so a pair
    of both names without ``path`` itself means that the new one belongs there.
    """
    files, hadoop = _files(spark, path)
    target = hadoop(path.rstrip("/"))
    if files.exists(target) or not files.exists(target.getParent()):
        return False
    beside = {f.getPath().getName(): f for f in files.listStatus(target.getParent())}
    start = f"{target.getName()}.new-"
    waiting = [f for name, f in beside.items()
               if name.startswith(start) and name.replace(".new-", ".replaced-") in beside]
    newest = max(waiting, key=lambda f: f.getModificationTime(), default=None)
    return newest is not None and files.rename(newest.getPath(), target)


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and its class of paths."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    return hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def sink_csv(df: DataFrame, path: str, **options: str) -> None:
    """Replace ``path`` with ``df`` as CSV part files, each with a header line, once all of ``df`` is written.

    A file holds at most ``ROWS_PER_CSV_FILE`` rows, so that many tasks can share the reading.
    Spark's CSV writer strips outer white space from text fields by default;
    with the options ``EXACT_TEXT`` every text is written as it is.
    """
    new = new_folder(path)
    rows = {"maxRecordsPerFile": ROWS_PER_CSV_FILE}
    df.write.options(**COMMIT_AT_JOB_END | rows | options).option("header", "true").csv(new)
    swap_in(df.sparkSession, new, path)


def sink_text(lines: DataFrame, path: str, order: str = "line_no", text: str = "line") -> None:
    """Replace ``path`` with one text file holding ``text`` in ``order`` once it is complete.

    A report is small (a few lines per area and year), so one task writes it.
    """
    new = new_folder(path)
    (
        lines.repartition(1)
        .sortWithinPartitions(order)
        .select(F.col(text).alias("value"))
        .write.options(**COMMIT_AT_JOB_END)
        .text(new)
    )
    swap_in(lines.sparkSession, new, path)


def sink_parquet_by(df: DataFrame, path: str, *partition_cols: str,
                    cluster_by: tuple[str, ...] = ()) -> None:
    """Write one folder per value of ``partition_cols`` and replace only the folders written.

    Dynamic partition overwrite leaves folders for values absent from ``df``
    untouched, so re-loading one release rewrites only its own years.  Null
    values land in Spark's default-partition folder.

    With ``cluster_by`` the rows are first range-partitioned on the folder
    columns and then those columns, so each task holds a slice of one folder
    (a large folder is split over several tasks by the secondary columns) and
    writes one file, instead of every task writing a small file into every
    folder.
    """
    if cluster_by:
        df = df.repartitionByRange(*partition_cols, *cluster_by)
    (
        df.write.mode("overwrite")
        .options(**COMMIT_AT_JOB_END)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a written table back, with a declared schema when given (no inference)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" and finish_swap(spark, path):
            return reader.parquet(path)
        raise


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there; any other error is raised."""
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
