"""Table operators over delivered flight rows: natural keys, latest delivery, airport codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import figure_int, parse_int
from ..schema import CLOCK_COLUMNS, NATURAL_KEY
from .flight_clocks import with_clock_minutes


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 64-bit hash of a row's cells, grouped together with (source_file, source_line).

    Rows loaded twice share their file and line, so (file, line, digest) identifies an exact
    copy while the shuffle carries three narrow columns instead of whole rows. ``xxhash64`` is
    native and cheap; a collision would need two different rows with the same file and line.
    """
    cols = list(columns) if columns is not None else df.columns
    return F.xxhash64(*[df[c] for c in cols])


def natural_key_columns(df: DataFrame) -> list[Column]:
    """The natural key, normalised: YEAR, MONTH, DAY as integers, the texts trimmed."""
    return [
        parse_int(df["YEAR"]).try_cast("int").alias("YEAR"),
        parse_int(df["MONTH"]).try_cast("int").alias("MONTH"),
        parse_int(df["DAY"]).try_cast("int").alias("DAY"),
        F.trim(df["AIRLINE"]).alias("AIRLINE"),
        F.trim(df["FLIGHT_NUMBER"]).alias("FLIGHT_NUMBER"),
        F.trim(df["ORIGIN_AIRPORT"]).alias("ORIGIN_AIRPORT"),
    ]


def with_natural_key(df: DataFrame) -> DataFrame:
    """Replace the six key columns by their normalised values, in place."""
    norm = dict(zip(NATURAL_KEY, natural_key_columns(df)))
    return df.select(*[norm[c] if c in norm else df[c] for c in df.columns])


def latest_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per natural key: the row of the latest delivery.

    Ties on ``delivered_at`` go to the larger ``source_file``, then the larger ``source_line``.
    Key columns come back normalised (integers, trimmed text); the rest unchanged. Built as a
    ``max_by`` aggregation, so partial aggregation runs map-side and a hot key costs no more
    than a cold one. Only the key and ``columns`` are returned where these are named; a report
    should name them, as the aggregation carries every column that it returns. Rows are grouped by a
    hash of the key first, so that sorting them seldom has to compare whole keys.
    """
    if columns is not None:
        needed = {*NATURAL_KEY, *columns, "delivered_at", "source_file", "source_line"}
        df = df.select(*[c for c in df.columns if c in needed])
    keyed = with_natural_key(df)
    rest = [c for c in keyed.columns if c not in NATURAL_KEY]
    winner = F.max_by(
        F.struct(*[keyed[c] for c in rest]),
        F.struct(keyed["delivered_at"], keyed["source_file"], keyed["source_line"]),
    )
    out = keyed.groupBy(F.xxhash64(*NATURAL_KEY).alias("_hash"), *NATURAL_KEY).agg(winner.alias("_w"))
    return out.select(*[F.col(f"_w.{c}").alias(c) if c in rest else F.col(c) for c in keyed.columns])


def flight_versions(df: DataFrame) -> DataFrame:
    """Every delivered version of each flight, with the period in which it was current.

    One row per natural key and ``delivered_at``; among rows delivered together the larger
    ``source_file`` and then the larger ``source_line`` wins. ``valid_from`` is the delivery and
    ``valid_to`` the flight's next one, NULL for the version that still holds.
    """
    keyed = with_natural_key(df)
    # In this order a delivery's last row is the one that wins, and the row after it the next delivery.
    order = Window.partitionBy(*NATURAL_KEY).orderBy("delivered_at", "source_file", "source_line")
    rows = keyed.select(
        "*", F.lead("delivered_at").over(order).alias("_next"), F.lead(F.lit(1)).over(order).isNull().alias("_last")
    )
    return rows.where(F.col("_last") | ~F.col("_next").eqNullSafe(F.col("delivered_at"))).select(
        *keyed.columns, F.col("delivered_at").alias("valid_from"), F.col("_next").alias("valid_to")
    )


def merged_versions(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """A table of :func:`flight_versions` with newly delivered rows merged in.

    Files may come in any order and more than once: a late one takes its place among the versions
    already there, and a repeated one changes nothing.
    """
    known = history.select(*[F.col(c).cast(delivered.schema[c].dataType).alias(c) for c in delivered.columns])
    return flight_versions(known.unionByName(delivered))


def airport_lookup(airports: DataFrame) -> DataFrame:
    """(key, airport_code, tz_name) for every airport, keyed by code and by sequence id.

    A fixed-size dimension, so Spark will usually broadcast it.
    """
    by_code = airports.select(
        F.col("airport_code").alias("key"), "airport_code", "tz_name"
    )
    by_seq = airports.select(
        F.col("airport_seq_id").alias("key"), "airport_code", "tz_name"
    )
    return by_code.unionByName(by_seq).dropDuplicates(["key"])


def with_airport_codes(
    df: DataFrame,
    airports: DataFrame,
    columns: Sequence[tuple[str, str]] = (("ORIGIN_AIRPORT", "origin"), ("DESTINATION_AIRPORT", "destination")),
    keep_unknown: bool = True,
    with_tz: bool = False,
) -> DataFrame:
    """Add a code column per airport column: a sequence id replaced by its code.

    With ``keep_unknown`` other text passes unchanged; otherwise rows whose airport is not in
    ``airports`` are dropped. ``with_tz`` also adds ``<name>_tz`` from the airport's zone.
    """
    lookup = airport_lookup(airports)
    out = df
    for src, name in columns:
        lk = lookup.select(
            F.col("key").alias(f"_{name}_key"),
            F.col("airport_code").alias(f"_{name}_code"),
            F.col("tz_name").alias(f"{name}_tz"),
        )
        how = "left" if keep_unknown else "inner"
        out = out.join(lk, out[src] == lk[f"_{name}_key"], how)
        code = (
            F.coalesce(F.col(f"_{name}_code"), out[src]) if keep_unknown else F.col(f"_{name}_code")
        )
        out = out.withColumn(name, code).drop(f"_{name}_key", f"_{name}_code")
        if not with_tz:
            out = out.drop(f"{name}_tz")
    return out


def flown_with_delay(df: DataFrame) -> DataFrame:
    """Flights flown to their destination with a usable arrival delay, as ``arrival_delay``."""
    return df.where(
        (F.col("CANCELLED") == "0") & (F.col("DIVERTED") == "0") & figure_int("ARRIVAL_DELAY").isNotNull()
    ).withColumn("arrival_delay", figure_int("ARRIVAL_DELAY"))


def unpivot_clocks(df: DataFrame, keep: Sequence[str], columns: Sequence[str] = CLOCK_COLUMNS) -> DataFrame:
    """One row per input row and clock column: ``keep`` columns, clock_column, value."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("clock_column"), df[c].alias("value")) for c in columns]
    )
    return df.select(*[df[k] for k in keep], F.inline(pairs))



def roll_forward_days(ts: Column, floor_ts: Column) -> Column:
    """``ts`` plus the fewest whole days (zero or more) that make it not earlier than ``floor_ts``.

    When either side is NULL, ``ts`` is returned unchanged.
    """
    # greatest() skips NULL, so a NULL floor gives zero days and ``ts`` comes back unchanged.
    days = F.greatest(F.lit(0), F.ceil(F.timestamp_diff("MINUTE", ts, floor_ts) / F.lit(1440)).cast("int"))
    return F.timestamp_add("DAY", days, ts)


def _on_or_after(minutes: Column, floor: Column) -> Column:
    """:func:`roll_forward_days` for minute offsets from one midnight."""
    return minutes + 1440 * F.greatest(F.lit(0), F.ceil((floor - minutes) / F.lit(1440)))


def typed_flights(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Text flight rows as a typed table: dates, timestamps, integers, booleans, airport codes.

    Only rows whose six clocks all convert are kept. Clocks become timestamps on the flight
    date (NULL when blank); then wheels_off, wheels_on and arrival each move on by whole days
    until not earlier than the latest non-null one before them (from departure on), and
    scheduled_arrival likewise against scheduled_departure. Airports given as a sequence id
    become their code; TAIL_NUMBER is trimmed, '' becoming NULL.
    """
    names = {
        "SCHEDULED_DEPARTURE": "scheduled_departure",
        "DEPARTURE_TIME": "departure",
        "WHEELS_OFF": "wheels_off",
        "WHEELS_ON": "wheels_on",
        "SCHEDULED_ARRIVAL": "scheduled_arrival",
        "ARRIVAL_TIME": "arrival",
    }
    rows = with_clock_minutes(df, tuple(names))
    minutes = {n: F.get("_minutes", F.lit(k)) for k, n in enumerate(names.values())}
    # Each later clock is compared with the nearest earlier non-null one, after its own move.
    ref = minutes["departure"]
    for n in ("wheels_off", "wheels_on", "arrival"):
        minutes[n] = _on_or_after(minutes[n], ref)
        ref = F.coalesce(minutes[n], ref)
    minutes["scheduled_arrival"] = _on_or_after(minutes["scheduled_arrival"], minutes["scheduled_departure"])
    rows = with_airport_codes(rows, airports)
    tail = F.trim(F.col("TAIL_NUMBER"))
    return rows.select(
        "source_file",
        "source_line",
        F.col("_midnight").cast("date").alias("flight_date"),
        F.col("AIRLINE").alias("airline"),
        parse_int(F.col("FLIGHT_NUMBER")).try_cast("int").alias("flight_number"),
        F.when(tail != "", tail).alias("tail_number"),
        "origin",
        "destination",
        *[F.timestamp_add("MINUTE", minutes[n], F.col("_midnight")).alias(n) for n in names.values()],
        parse_int(F.col("DEPARTURE_DELAY")).try_cast("int").alias("departure_delay"),
        parse_int(F.col("ARRIVAL_DELAY")).try_cast("int").alias("arrival_delay"),
        parse_int(F.col("DISTANCE")).try_cast("int").alias("distance"),
        F.coalesce(F.col("CANCELLED") == "1", F.lit(False)).alias("cancelled"),
        F.coalesce(F.col("DIVERTED") == "1", F.lit(False)).alias("diverted"),
    )
