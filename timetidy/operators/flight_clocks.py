"""The two flight conversions: clocks to ISO timestamps, and clocks to HH:MM.

Both are single projections (plus a filter that sets failing rows aside), so they run as one
map-only stage with no shuffle: the plan is scan -> filter -> project inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import (
    clock_failure,
    date_midnight,
    format_clock,
    format_clock_fails,
    hhmm_to_minutes,
    in_reach,
    is_blank,
    iso_from_minutes,
)
from ..schema import CLOCK_COLUMNS
from .columns import check_columns


def flight_midnight(df: DataFrame) -> Column:
    """Midnight of the flight date, taken from the first three columns by position."""
    y, m, d = df.columns[:3]
    return date_midnight(df[y], df[m], df[d])


def _failures(items: list[Column]) -> Column:
    return F.filter(F.array(*items), lambda s: s["reason"].isNotNull())


def timestamp_failures(df: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS) -> Column:
    """Array of (clock_column, value, reason) for each clock cell the conversion rejects."""
    cells = F.array(*[F.struct(F.lit(c).alias("clock_column"), df[c].alias("value")) for c in columns])

    def judged(midnight: Column) -> Column:
        return F.transform(cells, lambda cell: F.struct(
            cell["clock_column"].alias("clock_column"),
            cell["value"].alias("value"),
            clock_failure(midnight, cell["value"]).alias("reason"),
        ))

    # One expression is mapped over all clocks, as copies of it make a method too long for the JVM to
    # compile. The list of one midnight makes the date once for all of them.
    failures = F.flatten(F.transform(F.array(flight_midnight(df)), judged))
    return F.filter(failures, lambda s: s["reason"].isNotNull())


def with_clock_minutes(df: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS) -> DataFrame:
    """Rows whose named clocks all convert, with ``_midnight`` of the flight date and ``_minutes``.

    ``_minutes`` lists each clock's offset from midnight, NULL for a blank one. Every clock is
    blank or readable, and the date is real unless every clock is blank.
    """
    # One expression for all clocks, held by a generator, as in :func:`convert_timestamps`.
    minutes = F.transform(F.array(*[df[c] for c in columns]), hhmm_to_minutes)
    placed = F.transform(minutes, lambda m: F.when(in_reach(m), m))
    rows = df.select("*", flight_midnight(df).alias("_midnight"))
    rows = rows.select("*", F.inline(F.array(F.struct(placed.alias("_minutes")))))
    readable = [
        is_blank(df[c]) | (F.get("_minutes", F.lit(k)).isNotNull() & F.col("_midnight").isNotNull())
        for k, c in enumerate(columns)
    ]
    return rows.where(reduce(Column.__and__, readable, F.lit(True)))


def convert_timestamps(df: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS) -> DataFrame:
    """Rows whose clocks all convert, clocks as ISO timestamps on the flight date.

    The first three columns (year, month, day, by position) are dropped; other columns keep
    their order and values. Blank or NULL clocks become ''. No overnight correction is made:
    every clock uses the row's own date.
    """
    columns = check_columns(df, columns)
    place = {c: k for k, c in enumerate(columns)}
    # One expression is mapped over all clocks, as six copies of it make a method too long for the
    # JVM to compile. A generator of one row holds its results, so that the filter and the output
    # share them.
    minutes = F.transform(F.array(*[df[c] for c in columns]), hhmm_to_minutes)
    iso = F.transform(minutes, lambda m: F.when(in_reach(m), iso_from_minutes(F.col("_date"), m)))
    out = df.select("*", flight_midnight(df).cast("date").alias("_date"))
    out = out.select("*", F.inline(F.array(F.struct(iso.alias("_iso")))))
    converts = [is_blank(df[c]) | F.get("_iso", F.lit(k)).isNotNull() for c, k in place.items()]
    return out.where(reduce(Column.__and__, converts, F.lit(True))).select(
        *[
            F.coalesce(F.get("_iso", F.lit(place[c])), F.lit("")).alias(c) if c in place else df[c]
            for c in df.columns[3:]
        ]
    )


def timestamp_rejects(
    df: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS, keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per rejected clock cell: the ``keep`` columns, clock_column, value and reason."""
    columns = check_columns(df, columns)
    keep = list(keep) if keep is not None else list(df.columns)
    failures = timestamp_failures(df, columns)
    return (
        df.select(*[df[c] for c in keep], F.explode(failures).alias("_f"))
        .select(*keep, "_f.clock_column", "_f.value", "_f.reason")
    )


def format_clocks(df: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS) -> DataFrame:
    """Rows with no invalid four-digit clock, the clocks rewritten as HH:MM.

    '2400' and '0000' stay as they are; other shapes pass unchanged; NULL becomes ''. Every
    column is kept, in order.
    """
    columns = check_columns(df, columns)
    bad = F.lit(False)
    for c in columns:
        bad = bad | format_clock_fails(df[c])
    out = df.where(~bad)
    return out.select(*[format_clock(out[c]).alias(c) if c in columns else out[c] for c in out.columns])


def format_rejects(
    df: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS, keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per clock cell the HH:MM formatter rejects: ``keep`` columns, clock_column, value, reason."""
    columns = check_columns(df, columns)
    keep = list(keep) if keep is not None else list(df.columns)
    items = [
        F.struct(
            F.lit(c).alias("clock_column"),
            df[c].alias("value"),
            F.when(format_clock_fails(df[c]), F.lit("invalid_time")).alias("reason"),
        )
        for c in columns
    ]
    return (
        df.select(*[df[c] for c in keep], F.explode(_failures(items)).alias("_f"))
        .select(*keep, "_f.clock_column", "_f.value", "_f.reason")
    )
