"""Clock and calendar expressions for flight delivery files.

A clock cell is text such as ``'0930'``. It is read as a minute offset from midnight of the
flight date: the first two characters are hours and the rest are minutes, with no range check,
so ``'2400'`` is the next midnight and ``'0075'`` is 01:15. Integer parts may carry outer
whitespace and a sign; only ASCII digits count. Every function here returns a native Spark
``Column`` so a whole job stays inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four ASCII digits.
_FOUR_DIGITS = r"^[0-9]{4}\z"
# Four digits forming a 24-hour time, 00:00 to 23:59.
_VALID_HHMM = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"
# The midnight sentinels the clock formatter leaves alone.
MIDNIGHT_SENTINELS = ("2400", "0000")

# Offsets beyond this many minutes (about 7,600 years) are no times; dates stay below year 10000.
_MOST_MINUTES = 4_000_000_000

_REST = 1 << 30  # substring length meaning "to the end of the text"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int(col: Column | str) -> Column:
    """The integer a text holds (outer whitespace and a sign allowed), else NULL.

    Spark's string-to-BIGINT cast already trims outer whitespace, takes one sign and accepts
    ASCII digits only (no decimal point, exponent or digit separators), and ``try_cast`` turns
    anything else into NULL, so no pattern matching is needed on this hot path.
    """
    return _c(col).try_cast("bigint")


def date_midnight(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Midnight of the date built from three integer texts, as TIMESTAMP_NTZ; NULL if no real date.

    Years run from 1 to 9999 in the proleptic Gregorian calendar.
    """
    y, m, d = (parse_int(p).try_cast("int") for p in (year, month, day))
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.year(ts).between(1, 9999), ts)


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date built from year, month and day texts, or NULL when it is no real date."""
    return date_midnight(year, month, day).cast("date")


def clock_hours(col: Column | str) -> Column:
    """Hours of a clock cell: the integer in its first two characters."""
    return parse_int(F.substring(_c(col), 1, 2))


def clock_rest_minutes(col: Column | str) -> Column:
    """Minutes of a clock cell: the integer in everything after its first two characters."""
    return parse_int(F.substring(_c(col), 3, _REST))


def clock_parsable(col: Column | str) -> Column:
    """True when the cell can be placed on a date."""
    return placed_minutes(col).isNotNull()


def placed_minutes(col: Column | str) -> Column:
    """The minute offset of :func:`hhmm_to_minutes`, or NULL where it leads outside the calendar."""
    minutes = hhmm_to_minutes(col)
    return F.when(in_reach(minutes), minutes)


def in_reach(minutes: Column) -> Column:
    """True for minute offsets that can be added to a date."""
    return minutes.between(-_MOST_MINUTES, _MOST_MINUTES)


def hhmm_to_minutes(col: Column | str) -> Column:
    """Minute offset of a clock cell, H * 60 + M, with no range check; NULL when unreadable."""
    # Under three characters the rest is '', which parses to NULL, so no length test is needed.
    c = _c(col)
    return F.try_add(clock_hours(c) * 60, clock_rest_minutes(c))


def is_blank(col: Column | str) -> Column:
    """True for '' and NULL."""
    c = _c(col)
    return c.isNull() | (c == "")


def hhmm_to_timestamp(midnight: Column, col: Column | str) -> Column:
    """Midnight of the flight date plus the clock's minute offset; NULL when blank or unreadable."""
    # A blank cell has NULL minutes; NULL propagates through the addition.
    return F.timestamp_add("MINUTE", placed_minutes(col), midnight)


def iso_from_minutes(date: Column, minutes: Column, sep: str = "T") -> Column:
    """ISO text of a date's midnight plus a minute offset, 'YYYY-MM-DD<sep>HH:MM:00'; NULL if either is.

    Equal to formatting :func:`hhmm_to_timestamp`, but done with date arithmetic and integer
    padding, which is several times cheaper per cell than timestamp addition and formatting.
    """
    days = F.floor(minutes / F.lit(1440)).cast("int")
    rem = F.pmod(minutes, F.lit(1440))
    hh = F.lpad((rem / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad(F.pmod(rem, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_add(date, days).cast("string"), F.lit(sep), hh, F.lit(":"), mm, F.lit(":00"))


def clock_failure(midnight: Column, col: Column | str) -> Column:
    """Why the timestamp conversion cannot accept a clock cell, or NULL when it can.

    Blank cells never fail. Otherwise the reasons, in order of precedence, are ``bad_date``
    (the row's date parts are no real date), ``too_short`` (under three characters) and
    ``not_integer`` (a part is no integer, or one too large for any date).
    """
    c = _c(col)
    return (
        F.when(is_blank(c), F.lit(None).cast("string"))
        .when(midnight.isNull(), F.lit("bad_date"))
        .when(F.length(c) < 3, F.lit("too_short"))
        .when(placed_minutes(c).isNull(), F.lit("not_integer"))
    )


def iso_timestamp(ts: Column | str, sep: str = "T") -> Column:
    """ISO text ``YYYY-MM-DD<sep>HH:MM:SS[.ffffff]`` of a TIMESTAMP_NTZ, or '' when NULL.

    Microseconds appear only when they are not zero. The text is cut from the timestamp's own
    string form (which prints the stored wall clock and trims trailing zeros of the fraction),
    so it never passes through the session time zone and needs no arithmetic.
    """
    text = _c(ts).cast("timestamp_ntz").cast("string")
    frac = F.when(F.length(text) > 19, F.rpad(F.substring(text, 20, 7), 7, "0")).otherwise(F.lit(""))
    iso = F.concat(F.substring(text, 1, 10), F.lit(sep), F.substring(text, 12, 8), frac)
    return F.coalesce(iso, F.lit(""))


def is_four_digits(col: Column | str) -> Column:
    """Exactly four ASCII digits, nothing trimmed."""
    return F.coalesce(_c(col).rlike(_FOUR_DIGITS), F.lit(False))


def is_sentinel(col: Column | str) -> Column:
    """The midnight sentinels '2400' and '0000'."""
    return F.coalesce(_c(col).isin(*MIDNIGHT_SENTINELS), F.lit(False))


def clock_predicates(col: Column | str) -> Column:
    """Struct of three flags for a clock cell: is_blank, is_sentinel, is_four_digits."""
    c = _c(col)
    return F.struct(
        is_blank(c).alias("is_blank"),
        is_sentinel(c).alias("is_sentinel"),
        is_four_digits(c).alias("is_four_digits"),
    )


def is_valid_hhmm(col: Column | str) -> Column:
    """Four digits forming a time of day from 00:00 to 23:59."""
    return F.coalesce(_c(col).rlike(_VALID_HHMM), F.lit(False))


def format_clock_fails(col: Column | str) -> Column:
    """True when the clock formatter rejects the cell: four digits, no sentinel, no valid time."""
    c = _c(col)
    return is_four_digits(c) & ~is_sentinel(c) & ~is_valid_hhmm(c)


def format_clock(col: Column | str) -> Column:
    """Rewrite a valid four-digit clock as HH:MM.

    The sentinels '2400' and '0000' and every value that is not four digits pass unchanged;
    NULL becomes ''. A four-digit value that is no valid time gives NULL (see
    :func:`format_clock_fails`).
    """
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit(""))
        .when(is_sentinel(c), c)
        .when(is_valid_hhmm(c), F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, 2)))
        .when(is_four_digits(c), F.lit(None).cast("string"))
        .otherwise(c)
    )


def split_clock(col: Column | str) -> Column:
    """Insert ':' after the first two characters, without any validation."""
    c = _c(col)
    return F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, _REST))


def clock_shape(col: Column | str) -> Column:
    """Shape of a clock cell: null, blank, sentinel, hhmm, bad_hhmm or other."""
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("blank"))
        .when(is_sentinel(c), F.lit("sentinel"))
        .when(is_valid_hhmm(c), F.lit("hhmm"))
        .when(is_four_digits(c), F.lit("bad_hhmm"))
        .otherwise(F.lit("other"))
    )


def strict_clock_minutes(col: Column | str) -> Column:
    """Minutes after midnight of a clean four-digit clock (hours up to 24, minutes up to 59).

    Used where a clock is compared with a stated figure; other shapes give NULL.
    """
    c = _c(col)
    ok = F.coalesce(c.rlike(r"^([01][0-9]|2[0-4])[0-5][0-9]\z"), F.lit(False))
    return F.when(
        ok, F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 3, 2).cast("int")
    )


def figure_int(col: Column | str) -> Column:
    """A stated figure (minutes or miles): an optional '-' then ASCII digits; else NULL."""
    c = _c(col)
    return F.when(F.coalesce(c.rlike(r"^-?[0-9]+\z"), F.lit(False)), c.try_cast("bigint"))


def truncate_timestamp(ts: Column | str, unit_seconds: int) -> Column:
    """A TIMESTAMP_NTZ rounded down to a whole number of ``unit_seconds`` (60 for minutes).

    Done with microsecond arithmetic on the wall clock: ``date_trunc`` would pass the value
    through the session time zone and move wall times that a clock change skips.
    """
    t = _c(ts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, t)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(unit_seconds * 1_000_000)), t)
