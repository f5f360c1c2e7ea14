"""Flight jobs over the ``flight_records`` table: conversions, checks and reports.

Every public function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected. Conversions are map-only; reports aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import (
    clock_parsable,
    clock_shape,
    date_from_parts,
    figure_int,
    format_clock,
    format_clock_fails,
    hhmm_to_minutes,
    hhmm_to_timestamp,
    is_blank,
    is_four_digits,
    is_sentinel,
    parse_int,
    split_clock,
    strict_clock_minutes,
)
from ..functions.numeric import hash_bucket32
from ..operators.clock_repair import REPAIRS, repaired_clocks, with_clock_repairs
from ..operators.columns import drop_leading_columns, rewrite_columns, row_to_record
from ..operators.flight_clocks import (
    convert_timestamps,
    flight_midnight,
    format_clocks,
    timestamp_failures,
    timestamp_rejects,
)
from ..operators.flights import (
    flight_versions,
    latest_records,
    natural_key_columns,
    roll_forward_days,
    row_digest,
    unpivot_clocks,
)
from ..schema import CLOCK_COLUMNS, FILE_COLUMNS, NATURAL_KEY
from ..sources.tables import new_output_dir, read_table, spread_rows


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Spread only when the table arrives in fewer splits than the cluster has cores.
    return spread_rows(read_table(spark, tables_dir, "flight_records"))


def flight_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows with the six clocks as ISO timestamps on the flight date.

    Drops YEAR, MONTH, DAY; rows with a clock the conversion cannot accept are set aside
    (see :func:`flight_clock_validation`).
    """
    return convert_timestamps(spread_rows(_flights(spark, tables_dir)))


def flight_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows with the six clocks rewritten as HH:MM, every column kept."""
    return format_clocks(spread_rows(_flights(spark, tables_dir)))


def drop_date_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows without their first three (date) columns."""
    return drop_leading_columns(_flights(spark, tables_dir), 3)


def reversed_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six clock columns reversed by code point, in place (exercises ``rewrite_columns``)."""
    return rewrite_columns(_flights(spark, tables_dir), CLOCK_COLUMNS, F.reverse)


def clock_cell_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clock cell with its three flags: blank, midnight sentinel, exactly four digits."""
    cells = unpivot_clocks(_flights(spark, tables_dir), ["source_file", "source_line"])
    v = F.col("value")
    return cells.select(
        "source_file",
        "source_line",
        "clock_column",
        "value",
        is_blank(v).alias("is_blank"),
        is_sentinel(v).alias("is_sentinel"),
        is_four_digits(v).alias("is_four_digits"),
    )


def flight_records_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered row as a JSON object keyed by the 27 file columns."""
    fr = _flights(spark, tables_dir)
    return fr.select("source_file", "source_line", row_to_record(fr, FILE_COLUMNS).alias("record"))


def flight_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (YEAR, MONTH, DAY) text triple with its calendar date, if it is one."""
    parts = _flights(spark, tables_dir).select("YEAR", "MONTH", "DAY").distinct()
    d = date_from_parts(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    return parts.select("YEAR", "MONTH", "DAY", d.alias("flight_date"), d.isNotNull().alias("valid"))


def _distinct_clock_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = unpivot_clocks(_flights(spark, tables_dir), [])
    return cells.select("value").where(F.col("value").isNotNull()).distinct()


def clock_value_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clock value with its minute offset (H * 60 + M), NULL when unreadable."""
    values = _distinct_clock_values(spark, tables_dir)
    return values.select("value", hhmm_to_minutes("value").try_cast("int").alias("minutes"))


def departure_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DEPARTURE_TIME of every row as a wall-clock timestamp on the flight date."""
    fr = _flights(spark, tables_dir)
    ts = hhmm_to_timestamp(flight_midnight(fr), fr["DEPARTURE_TIME"])
    return fr.select(
        "source_file",
        "source_line",
        "DEPARTURE_TIME",
        ts.alias("departure_ts"),
        (is_blank(fr["DEPARTURE_TIME"]) | ts.isNotNull()).alias("ok"),
    )


def clock_value_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clock value, its HH:MM form, and whether the formatter accepts it."""
    values = _distinct_clock_values(spark, tables_dir)
    return values.select(
        "value", format_clock("value").alias("formatted"), (~format_clock_fails("value")).alias("valid")
    )


def clock_value_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clock value with a colon inserted after two characters."""
    values = _distinct_clock_values(spark, tables_dir)
    return values.select("value", split_clock("value").alias("split"))


def file_previews(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` rows of each delivery file by source_line (the header is the schema).

    For n = 1 each file's first line number is found first, so that whole rows are compared only
    where a file begins and the rest is never sorted.
    """
    fr = _flights(spark, tables_dir)
    cols = fr.columns
    if n == 1:
        begins = fr.groupBy(F.col("source_file").alias("_file")).agg(F.min("source_line").alias("_line"))
        begins = F.broadcast(begins)  # one short row per file
        rows = fr.join(begins, fr["source_file"].eqNullSafe(F.col("_file")) & fr["source_line"].eqNullSafe(F.col("_line")))
        return rows.groupBy("_file").agg(F.first(F.struct(*cols)).alias("_r")).select("_r.*")
    # Only the leading blocks of lines that can hold a file's first n rows are ranked, so even
    # a huge file contributes a bounded group to the window.
    blk = F.floor(F.col("source_line") / F.lit(4096)).alias("_blk")
    counts = fr.groupBy("source_file", blk).agg(F.count(F.lit(1)).alias("_c"))
    before = F.sum("_c").over(
        Window.partitionBy("source_file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    leading = counts.select("source_file", "_blk", F.coalesce(before, F.lit(0)).alias("_before")).where(
        F.col("_before") < n
    )
    candidates = fr.withColumn("_blk", blk).join(leading.select("source_file", "_blk"), ["source_file", "_blk"])
    w = Window.partitionBy("source_file").orderBy("source_line")
    ranked = candidates.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") <= n).select(*cols)


def flight_clock_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clock cell the timestamp conversion rejects, with its position and reason."""
    return timestamp_rejects(spread_rows(_flights(spark, tables_dir)), keep=["source_file", "source_line"])


def clock_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock cells counted by shape, per clock column and delivery file."""
    cells = unpivot_clocks(_flights(spark, tables_dir), ["source_file"])
    return (
        cells.groupBy("clock_column", "source_file", clock_shape("value").alias("shape"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def invalid_flight_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose YEAR, MONTH, DAY are no real date; ``has_clock`` marks rows that then fail."""
    fr = _flights(spark, tables_dir)
    has_clock = F.lit(False)
    for c in CLOCK_COLUMNS:
        has_clock = has_clock | ~is_blank(fr[c])
    return fr.where(flight_midnight(fr).isNull()).select(
        "source_file", "source_line", "YEAR", "MONTH", "DAY", has_clock.alias("has_clock")
    )


def flight_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than once with every column equal, and how many copies there are.

    Groups on (source_file, source_line, digest of all columns) so the shuffle carries a few
    narrow columns rather than whole rows.
    """
    fr = _flights(spark, tables_dir)
    return (
        fr.select("source_file", "source_line", row_digest(fr).alias("_d"))
        .groupBy("source_file", "source_line", "_d")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("source_file", "source_line", "copies")
    )


def _both_converted(fr: DataFrame) -> DataFrame:
    """Rows whose DEPARTURE_TIME and ARRIVAL_TIME both convert to timestamps, as _dep and _arr."""
    ok = F.lit(True)
    for c in ("DEPARTURE_TIME", "ARRIVAL_TIME"):
        ok = ok & ~is_blank(fr[c]) & clock_parsable(fr[c])
    rows = fr.where(ok & flight_midnight(fr).isNotNull())
    midnight = flight_midnight(rows)
    dep = hhmm_to_timestamp(midnight, rows["DEPARTURE_TIME"])
    arr = hhmm_to_timestamp(midnight, rows["ARRIVAL_TIME"])
    return rows.select("*", dep.alias("_dep"), arr.alias("_arr"))


def overnight_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: flights with both times converted, and those arriving 'before' departing."""
    rows = _both_converted(_flights(spark, tables_dir))
    return rows.groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("_arr") < F.col("_dep"), 1)).alias("n_backwards"),
    )


def overnight_corrected_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival timestamps, the arrival moved to a later day when it precedes departure."""
    rows = _both_converted(_flights(spark, tables_dir))
    return rows.select(
        "source_file",
        "source_line",
        F.col("_dep").alias("departure_ts"),
        roll_forward_days(F.col("_arr"), F.col("_dep")).alias("arrival_ts"),
    )


# Each consistency check: name, later clock, earlier clock, stated figure.
TIME_CHECKS = (
    ("departure_delay", "DEPARTURE_TIME", "SCHEDULED_DEPARTURE", "DEPARTURE_DELAY"),
    ("taxi_out", "WHEELS_OFF", "DEPARTURE_TIME", "TAXI_OUT"),
    ("air_time", "WHEELS_ON", "WHEELS_OFF", "AIR_TIME"),
    ("taxi_in", "ARRIVAL_TIME", "WHEELS_ON", "TAXI_IN"),
    ("arrival_delay", "ARRIVAL_TIME", "SCHEDULED_ARRIVAL", "ARRIVAL_DELAY"),
    ("scheduled_time", "SCHEDULED_ARRIVAL", "SCHEDULED_DEPARTURE", "SCHEDULED_TIME"),
)


def flight_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline and check: rows checked, and rows whose clocks disagree with the stated figure.

    Clock differences are taken modulo a day, so a leg across midnight still agrees.
    """
    fr = _flights(spark, tables_dir)
    checks = F.array(*[
        F.struct(F.lit(name).alias("check"), fr[later].alias("later"), fr[earlier].alias("earlier"), fr[figure].alias("figure"))
        for name, later, earlier, figure in TIME_CHECKS
    ])
    # The checks become rows first: one expression then serves them all, short enough for the JVM to compile.
    cells = fr.select("AIRLINE", F.inline(checks)).select(
        "AIRLINE", "check",
        (strict_clock_minutes("later") - strict_clock_minutes("earlier")).alias("diff"), figure_int("figure").alias("stated"),
    ).where(F.col("diff").isNotNull() & F.col("stated").isNotNull())
    cells = cells.withColumn("mismatch", F.pmod(F.col("diff") - F.col("stated"), F.lit(1440)) != 0)
    return cells.groupBy("AIRLINE", "check").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count(F.when(F.col("mismatch"), 1)).alias("n_mismatch"),
    )


def flight_clock_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable clocks that the flight's other clocks and stated minutes imply.

    All delivered rows are written with the agreed repairs in place, ready for the timestamp conversion.
    """
    fr = _flights(spark, tables_dir)
    repaired_clocks(fr).write.parquet(new_output_dir(spark, "repaired-clocks"))
    return with_clock_repairs(fr).select("source_file", "source_line", F.inline(REPAIRS))


def cancellation_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: cancelled flights with an arrival or without a reason, flown ones with a reason."""
    fr = _flights(spark, tables_dir)
    cancelled = fr["CANCELLED"] == "1"
    has_reason = ~is_blank(fr["CANCELLATION_REASON"])
    return fr.groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(cancelled, 1)).alias("n_cancelled"),
        F.count(F.when(cancelled & ~is_blank(fr["ARRIVAL_TIME"]), 1)).alias("n_cancelled_with_arrival"),
        F.count(F.when(cancelled & ~has_reason, 1)).alias("n_reason_missing"),
        F.count(F.when((fr["CANCELLED"] == "0") & has_reason, 1)).alias("n_reason_unexpected"),
        F.count(F.when(fr["DIVERTED"] == "1", 1)).alias("n_diverted"),
    )


def flight_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per flight (natural key), the latest delivery winning."""
    return latest_records(_flights(spark, tables_dir))


def flight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each flight and when it was current, to reproduce past reports."""
    return flight_versions(_flights(spark, tables_dir))


def flight_revision_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restated flight, every file column a later delivery changed, old and new value.

    A window over the flight's deliveries compares each with the one before. Exact copies (same
    file, line and row hash) are neighbours there and differ in nothing, so they add no rows.
    """
    base = _flights(spark, tables_dir)
    keyed = base.select(
        *[key.alias(f"_key_{c}") for c, key in zip(NATURAL_KEY, natural_key_columns(base))],
        *FILE_COLUMNS,
        "source_file",
        "source_line",
        "delivered_at",
        row_digest(base).alias("_h"),
    )
    keys = [f"_key_{c}" for c in NATURAL_KEY]
    w = Window.partitionBy(*keys).orderBy("delivered_at", "source_file", "source_line", "_h")
    diffs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lag(c).over(w).alias("old_value"),
                F.col(c).alias("new_value"),
            )
            for c in FILE_COLUMNS
        ]
    )
    stepped = keyed.select(
        *keys,
        F.lag("source_file").over(w).alias("old_file"),
        F.col("source_file").alias("new_file"),
        F.row_number().over(w).alias("_rn"),
        diffs.alias("_d"),
    ).where(F.col("_rn") > 1)
    return (
        stepped.select(*[F.col(k).alias(c) for k, c in zip(keys, NATURAL_KEY)], "old_file", "new_file", F.inline("_d"))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(*NATURAL_KEY, "column", "old_value", "new_value", "old_file", "new_file")
    )


def flight_sample(spark: SparkSession, tables_dir: str, rate_per_2_32: int = 42_949_673) -> DataFrame:
    """Every row of a reproducible one-in-a-hundred sample of flights, chosen by natural key.

    A key is sampled when the first 32 bits of MD5('42:' + key text) fall below the rate, so
    the choice depends on nothing but the key: not the run, partitioning or row order.
    """
    fr = _flights(spark, tables_dir)
    y, m, d, airline, number, origin = natural_key_columns(fr)
    text = F.concat_ws(
        "|",
        *[F.coalesce(p.cast("string"), F.trim(fr[c])) for p, c in ((y, "YEAR"), (m, "MONTH"), (d, "DAY"))],
        airline,
        number,
        origin,
    )
    h = hash_bucket32(F.concat(F.lit("42:"), text))
    return fr.where(h < F.lit(rate_per_2_32))


def flight_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: rows, repeats, flights, restated flights and rows the conversion sets aside.

    Two passes over the table: one aggregation by (file, line, row hash) that collapses exact
    copies and then rolls up per file, and one by (flight, file) for restatements.
    """
    fr = spread_rows(_flights(spark, tables_dir))
    failing = F.size(timestamp_failures(fr)) > 0
    copies = fr.select(
        "source_file", "source_line", "delivered_at", row_digest(fr).alias("_d"), failing.alias("_failing")
    ).groupBy("source_file", "source_line", "_d").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("delivered_at").alias("_at"),
        F.max(F.col("_failing").cast("int")).alias("_failing"),
    )
    per_file = copies.groupBy("source_file").agg(
        F.max("_at").alias("delivered_at"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") * F.col("_failing")).alias("failing_rows"),
        F.min("source_line").alias("first_line"),
        F.max("source_line").alias("last_line"),
    )
    key_files = fr.groupBy(F.struct(*natural_key_columns(fr)).alias("_key"), "source_file").agg(
        F.max("delivered_at").alias("_at")
    )
    first_at = F.min("_at").over(Window.partitionBy("_key"))
    keys = (
        key_files.select("source_file", (first_at < F.col("_at")).alias("_restated"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("_restated"), 1)).alias("restated"),
        )
    )
    out = per_file.join(keys, "source_file")
    return out.select(
        "source_file",
        "delivered_at",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "flights",
        "restated",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        "first_line",
        "last_line",
    )


def flight_partitioned_frame(df: DataFrame) -> DataFrame:
    """Converted rows plus part_year and part_month, the integers of the dropped YEAR and MONTH."""
    parted = df.select(
        "*",
        parse_int(df["YEAR"]).cast("int").alias("_part_year"),
        parse_int(df["MONTH"]).cast("int").alias("_part_month"),
    )
    converted = convert_timestamps(parted)
    return converted.withColumnRenamed("_part_year", "part_year").withColumnRenamed(
        "_part_month", "part_month"
    )


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each delivery file arrives: its flight-date span and the days from its last
    flight date to the day it was delivered."""
    fr = _flights(spark, tables_dir)
    dated = fr.select("source_file", "delivered_at", date_from_parts("YEAR", "MONTH", "DAY").alias("_d"))
    per = dated.groupBy("source_file").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("_d").alias("first_flight_date"),
        F.max("_d").alias("last_flight_date"),
    )
    return per.withColumn(
        "lag_days", F.datediff(F.to_date("delivered_at"), F.col("last_flight_date")).cast("int")
    )
