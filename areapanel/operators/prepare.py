"""Merging district releases whose headers differ into one clean table.

Each release is read under its own header, its known header variants are
renamed to canonical names, it is cut to the four kept columns and typed,
and only then are the releases unioned by name.  Typing before the union
means a text measure in one release cannot force a whole-union cast, and a
junk value becomes a rejected row instead of a failed job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.functions.text import as_double_measure, as_year, clean_name, strip_outer
from areapanel.functions.text import DECIMAL_NUMBER

# Header variants and their canonical names, as stored in the Parquet releases.
RELEASE_HEADERS = {
    "state_ut": "state",
    "states_uts": "state",
    "district": "district",
    "year": "year",
    "total_ipc_crimes": "total_ipc_crimes",
    "total_cognizable_ipc_crimes": "total_ipc_crimes",
    "other_ipc_crimes": "other_ipc_crimes",
}

# The same mapping for the headers of the published CSV releases.
CSV_RELEASE_HEADERS = {
    "STATE/UT": "state",
    "States/UTs": "state",
    "DISTRICT": "district",
    "District": "district",
    "YEAR": "year",
    "Year": "year",
    "TOTAL IPC CRIMES": "total_ipc_crimes",
    "Total Cognizable IPC crimes": "total_ipc_crimes",
    "Other IPC crimes": "other_ipc_crimes",
}

KEPT_COLUMNS = ("state", "district", "year", "total_ipc_crimes")
MEASURE = "total_ipc_crimes"
CLEAN_SCHEMA = "state string, district string, year int, total_ipc_crimes double"


class HeaderCollisionError(ValueError):
    """One release holds two header variants of the same canonical column."""


def normalize_columns(df: DataFrame, mapping: dict[str, str] = RELEASE_HEADERS) -> DataFrame:
    """Rename known header variants exactly (case-sensitive); other columns pass through.

    Spark's CSV reader numbers columns whose names differ at most in case
    (``YEAR2``, ``Year5``); these count as the variants that they were.
    """
    plain = [c.removesuffix(str(i)) for i, c in enumerate(df.columns)]
    names = [mapping.get(c, mapping.get(p, c)) for c, p in zip(df.columns, plain, strict=True)]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise HeaderCollisionError(f"release has several columns mapping to {clashes}: {df.columns}")
    return df.toDF(*names)


def select_present(df: DataFrame, columns: tuple[str, ...] = KEPT_COLUMNS) -> DataFrame:
    """Keep the wanted columns that exist, in wanted order; missing ones are no error."""
    return df.select(*[c for c in columns if c in df.columns])


def _typed_columns(df: DataFrame, raw: bool = False, strict: bool = False) -> list[Column]:
    """The kept columns of a canonical-named release as typed expressions.

    Missing columns become typed nulls.  Names lose outer white space and
    empty names become null unless ``raw`` is set.  The measure becomes a
    double when it is a decimal number and null otherwise; ``strict`` turns a
    non-numeric, non-null measure into an error instead.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in ("state", "district"):
        if name not in types:
            out.append(F.lit(None).cast("string").alias(name))
        elif raw:
            out.append(F.col(name).cast("string").alias(name))
        else:
            out.append(clean_name(F.col(name).cast("string")).alias(name))
    out.append(as_year("year", types["year"]).alias("year") if "year" in types
               else F.lit(None).cast("int").alias("year"))
    if MEASURE in types:
        value = as_double_measure(MEASURE, types[MEASURE])
        if strict:
            value = F.when(value.isNull() & F.col(MEASURE).isNotNull(),
                           F.raise_error(F.concat(F.lit("measure is not numeric: "),
                                                  F.col(MEASURE).cast("string")))).otherwise(value)
        out.append(value.alias(MEASURE))
    else:
        out.append(F.lit(None).cast("double").alias(MEASURE))
    return out


def conform_release(df: DataFrame, mapping: dict[str, str] = RELEASE_HEADERS, strict: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One release as ``(state, district, year, total_ipc_crimes)``, typed, nothing dropped, and the columns ``keep``."""
    named = select_present(normalize_columns(df, mapping), (*KEPT_COLUMNS, *keep))
    return named.select(*_typed_columns(named, strict=strict), *keep)


def cast_columns(df: DataFrame, strict: bool = False) -> DataFrame:
    """Type a canonical-named release: measure to double (text must be a decimal number), year to int.

    With ``strict`` a non-numeric, non-null measure fails the job instead of becoming null.
    """
    return df.select(*_typed_columns(df, raw=True, strict=strict),
                     *[c for c in df.columns if c not in KEPT_COLUMNS])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; missing columns become null and repeats stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def drop_null_measure(df: DataFrame, value: str = MEASURE) -> DataFrame:
    """Drop rows whose measure is null; null keys and zero measures stay."""
    return df.where(F.col(value).isNotNull())


def clean_rows(releases: dict[str, DataFrame] | list[DataFrame],
               mapping: dict[str, str] = RELEASE_HEADERS, strict: bool = False) -> DataFrame:
    """The clean subarea-year table: every release row with a numeric measure.

    Names lose outer white space (empty names become null) but keep their
    case; repeated rows and keys reported by several releases all stay.
    """
    frames = releases.values() if isinstance(releases, dict) else releases
    return drop_null_measure(union_by_name(*[conform_release(df, mapping, strict) for df in frames]))


def prepare_clean_table(releases: dict[str, DataFrame] | list[DataFrame],
                        mapping: dict[str, str] = RELEASE_HEADERS, strict: bool = False) -> DataFrame:
    """Differing releases in, ``(state, district, year, total_ipc_crimes)`` out: see :func:`clean_rows`."""
    return clean_rows(releases, mapping, strict)


def canonical_release_rows(releases: dict[str, DataFrame], mapping: dict[str, str] = RELEASE_HEADERS) -> DataFrame:
    """Every release row under canonical names with its release, before any filter.

    Names and year are the release's raw values; the measure is a double when
    its text is a decimal number and null otherwise.
    """
    parts = []
    for release, df in releases.items():
        named = select_present(normalize_columns(df, mapping))
        parts.append(named.select(F.lit(release).alias("release"), *_typed_columns(named, raw=True)))
    return union_by_name(*parts)


def _raw_measure_text(named: DataFrame) -> Column:
    if MEASURE not in named.columns:
        return F.lit(None).cast("string")
    return F.col(MEASURE).cast("string")


def rejected_rows(releases: dict[str, DataFrame], mapping: dict[str, str] = RELEASE_HEADERS) -> DataFrame:
    """Release rows the clean table drops, with the raw measure text and a reason.

    ``missing`` when the measure is null or empty after stripping outer white
    space, ``not_numeric`` otherwise.  Together with :func:`clean_rows` this
    accounts for every release row exactly once.
    """
    parts = []
    for release, df in releases.items():
        named = select_present(normalize_columns(df, mapping))
        typed = _typed_columns(named, raw=True)
        raw_text = _raw_measure_text(named)
        stripped = strip_outer(raw_text)
        parts.append(
            named.select(
                F.lit(release).alias("release"), *typed[:3],
                raw_text.alias("raw_value"),
                F.when(raw_text.isNull() | (stripped == ""), F.lit("missing"))
                .when(~stripped.rlike(DECIMAL_NUMBER), F.lit("not_numeric"))
                .alias("reason"),
            ).where(F.col("reason").isNotNull())
        )
    return union_by_name(*parts)


def header_mapping(releases: dict[str, DataFrame], mapping: dict[str, str] = RELEASE_HEADERS,
                   kept: tuple[str, ...] = KEPT_COLUMNS):
    """One row per release column: its position, exact name, canonical name and whether it is kept.

    This reads only the schemas, so it is a check that runs before any data moves.
    """
    rows = []
    for release, df in releases.items():
        for pos, column in enumerate(df.columns, start=1):
            canon = mapping.get(column)
            rows.append((release, pos, column, canon, canon in kept))
    return rows


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of all values of a row; both agree for unequal rows about once in 10^38 pairs.

    Spark's hash passes over nulls, so where they stand is hashed as well.
    """
    values = [F.col(c) for c in df.columns]
    return [F.xxhash64(F.lit(seed), *[v.isNull() for v in values], *values).alias(f"_hash{seed}") for seed in (1, 2)]


def validation_summary(releases: dict[str, DataFrame], mapping: dict[str, str] = RELEASE_HEADERS) -> DataFrame:
    """Per release: rows read, kept, rejected by reason, null keys and exact repeats.

    Almost every row is unique, so a task that looks for repeats holds nearly
    all rows it reads: it keeps 128 bits of hashes for each instead of all columns.
    The other counts need one running sum each.
    """
    counts, distinct = [], []
    for release, df in releases.items():
        named = normalize_columns(df, mapping)
        typed = named.select(*_typed_columns(named, raw=True), _raw_measure_text(named).alias("_raw"))
        missing = F.col("_raw").isNull() | (strip_outer(F.col("_raw")) == "")
        counts.append(typed.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(MEASURE).alias("rows_kept"),
            F.count_if(missing).alias("rows_missing"),
            F.count_if(~missing & F.col(MEASURE).isNull()).alias("rows_not_numeric"),
            *[F.count_if(F.col(key).isNull()).alias(f"null_{key}") for key in ("state", "district", "year")],
        ).select(F.lit(release).alias("release"), "*"))
        distinct.append(df.select(*_row_hashes(df)).distinct().agg(
            F.count(F.lit(1)).alias("_distinct")).select(F.lit(release).alias("release"), "*"))
    names = counts[0].columns[1:]
    return union_by_name(*counts, *distinct).groupBy("release").agg(
        *[F.max(c).alias(c) for c in names], (F.max("rows_read") - F.max("_distinct")).alias("repeated_rows"))
