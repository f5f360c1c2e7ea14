"""Recovering clock cells from the flight's other clocks and the minutes stated between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import figure_int, strict_clock_minutes

# Clocks of one airport: a middle one, and the others with the sign and name of the stated minutes
# that lead to them from the middle.
AIRPORT_CLOCKS = (
    ("DEPARTURE_TIME", (("SCHEDULED_DEPARTURE", -1, "DEPARTURE_DELAY"), ("WHEELS_OFF", 1, "TAXI_OUT"))),
    ("ARRIVAL_TIME", (("WHEELS_ON", -1, "TAXI_IN"), ("SCHEDULED_ARRIVAL", -1, "ARRIVAL_DELAY"))),
)
SCHEDULED = ("SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL")  # midnight is '0000' here and '2400' elsewhere
REPAIRS = "clock_repairs"


def _four_digits(minutes: Column, clock: str) -> Column:
    text = F.concat(F.lpad(F.floor(minutes / 60).cast("string"), 2, "0"), F.lpad((minutes % 60).cast("string"), 2, "0"))
    return text if clock in SCHEDULED else F.when(minutes == 0, "2400").otherwise(text)


def with_clock_repairs(df: DataFrame) -> DataFrame:
    """Add ``clock_repairs``: (clock_column, value, repaired) per unusable clock with an implied time.

    Every usable clock implies a time for the others of its airport, modulo a day, where the stated
    minutes between them are usable. ``repaired`` is that time as 'HHMM', or NULL where the implied
    times differ. Blank and NULL clocks count as unusable.
    """
    minutes, offsets, repairs = {}, {}, []
    for middle, others in AIRPORT_CLOCKS:
        offsets[middle] = F.lit(0)
        for clock, sign, figure in others:
            offsets[clock] = F.pmod(figure_int(df[figure]), F.lit(1440)) * sign
        minutes |= {clock: strict_clock_minutes(df[clock]) for clock in (middle, *(c for c, _, _ in others))}
    known = df.select(
        "*", F.struct(*[m.alias(c) for c, m in minutes.items()]).alias("_at"),
        F.struct(*[o.alias(c) for c, o in offsets.items()]).alias("_offset"),
    )
    at, offset = (lambda c: F.col(f"_at.{c}")), (lambda c: F.col(f"_offset.{c}"))
    for middle, others in AIRPORT_CLOCKS:
        clocks = (middle, *(c for c, _, _ in others))
        for clock in clocks:
            implied = [F.pmod(at(c) - offset(c) + offset(clock), F.lit(1440)) for c in clocks if c != clock]
            one = F.coalesce(*implied)
            agreed = F.when(F.least(*implied) == F.greatest(*implied), _four_digits(one, clock))
            repair = F.struct(F.lit(clock).alias("clock_column"), F.col(clock).alias("value"), agreed.alias("repaired"))
            repairs.append(F.when(at(clock).isNull() & one.isNotNull(), repair))
    return known.select(*df.columns, F.array_compact(F.array(*repairs)).alias(REPAIRS))


def repaired_clocks(df: DataFrame) -> DataFrame:
    """``df`` with every agreed repair in place; all other cells stay as they are."""
    found = with_clock_repairs(df)
    agreed = F.filter(REPAIRS, lambda r: r["repaired"].isNotNull())
    by_clock = found.withColumn(REPAIRS, F.map_from_entries(F.transform(agreed, lambda r: F.struct(r["clock_column"], r["repaired"]))))
    clocks = [c for middle, others in AIRPORT_CLOCKS for c in (middle, *(o for o, _, _ in others))]
    return by_clock.select(*[F.coalesce(F.col(REPAIRS)[c], c).alias(c) if c in clocks else F.col(c) for c in df.columns])
