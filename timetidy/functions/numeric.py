"""Numeric expressions for telemetry: clamping, half-even rounding and reproducible draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def _lit(v):
    return v if isinstance(v, Column) else F.lit(v)


def clamp(col: Column | str, lo, hi) -> Column:
    """Hold a value inside [lo, hi]; NULL stays NULL (never a bound)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.least(_lit(hi), F.greatest(_lit(lo), c)))


def round_half_even(col: Column | str, scale: int = 1, printed_scale: int = 2) -> Column:
    """Round to ``scale`` decimals, exact ties to the even digit.

    The value is first taken as the decimal it prints as with ``printed_scale`` decimals, so
    20.15 (stored as 20.149999...) counts as a tie and gives 20.2.
    """
    c = _c(col)
    dec = c.cast(f"decimal(38,{printed_scale})")
    return F.bround(dec, scale).cast("double")


def hash_unit(key: Column | str, seed: int | str = 42) -> Column:
    """Reproducible value in [0, 1): the first eight hex digits of MD5('<seed>:<key>') / 2^32.

    Depends only on the key and seed, never on partitioning, retries or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(_TWO_POW_32)


def hash_bucket32(text: Column) -> Column:
    """The first eight hex digits of MD5 of a text, as an unsigned 32-bit integer (BIGINT)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_column(key: Column | str, lo, hi, seed: int = 42) -> Column:
    """A uniform draw in [lo, hi) keyed by a row key and a seed: lo + (hi - lo) * hash_unit."""
    lo_c, hi_c = _lit(lo), _lit(hi)
    return lo_c + (hi_c - lo_c) * hash_unit(key, seed)
