"""Ordered and time-series operators that stay parallel inside a single hot series.

A plain ``Window.partitionBy(series)`` sends a whole series to one task; if one sensor holds a
third of all rows, that task holds a third of the data. Every operator here instead cuts each
series into blocks that are contiguous in the order (``block = order div B``), does the
row-level work inside blocks, and carries a small per-block summary across blocks. Work per
task is then bounded by the block size, and the cross-block step handles ``rows / B`` summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import truncate_timestamp

DEFAULT_BLOCK = 4096
SCAN_BLOCK = 256  # states of a block are gathered in an array that grows step by step, so blocks are short
_EPOCH = "1970-01-01 00:00:00"
# Stand-ins for minus and plus infinity in integer clamp summaries.
_NEG = -(1 << 60)
_POS = 1 << 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a TIMESTAMP_NTZ since 1970-01-01 00:00:00, independent of any zone."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def time_block(ts: Column | str, seconds: int = 3600) -> Column:
    """Block number of a timestamp: whole ``seconds``-long slices of time since the epoch."""
    return F.floor(epoch_seconds(ts) / F.lit(seconds)).cast("bigint")


def grid_size(start: Column, end: Column, step_seconds: Column) -> Column:
    """Number of points start + k * step strictly before end (0 when start >= end)."""
    span = F.timestamp_diff("MICROSECOND", start, end)
    step = step_seconds.cast("bigint") * F.lit(1_000_000)
    return F.when(span > 0, F.ceil(span / step)).otherwise(F.lit(0)).cast("bigint")


def grid_position(ts: Column) -> Column:
    """Grid index k of a reading whose ts, truncated to the second, lies on its sensor's grid; else NULL."""
    second = truncate_timestamp(ts, 1)
    offset = F.timestamp_diff("SECOND", F.col("active_from"), second)
    exact = F.timestamp_add("SECOND", offset, F.col("active_from")) == second
    on_grid = exact & (F.pmod(offset, F.col("step_seconds")) == 0)
    return F.when(on_grid, (offset / F.col("step_seconds")).cast("bigint"))


def time_grid(
    windows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    step_seconds: str,
    chunk: int = 8192,
) -> DataFrame:
    """Evenly spaced timestamps over each half-open window: (keys..., k, t = start + k * step).

    Each window is first cut into chunks of ``chunk`` points and the chunks are spread over
    the cluster before expansion, so a week at one-second steps is built by many tasks.
    """
    n = grid_size(F.col(start), F.col(end), F.col(step_seconds))
    base = windows.select(*keys, F.col(start).alias("_start"), F.col(step_seconds).alias("_step"), n.alias("_n"))
    chunks = base.where(F.col("_n") > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk).cast("bigint"))).alias("_c")
    )
    chunks = chunks.repartition(*keys, "_c")
    first = F.col("_c") * chunk
    last = F.least(F.col("_n"), first + chunk) - 1
    points = chunks.select(*keys, "_start", "_step", F.explode(F.sequence(first, last)).alias("k"))
    t = F.timestamp_add("SECOND", F.col("k") * F.col("_step"), F.col("_start"))
    return points.select(*keys, "k", t.alias("t"))


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the values of the preceding row in the series.

    ``block`` must not decrease along ``order`` (for example ``seq div B`` or an hour slice of
    a timestamp). Within a block a lag window finds the preceding row; the first row of a block
    takes the last row of the nearest earlier non-empty block. Each block's last row comes from
    the same window (its ``lead`` is empty), and only those rows, one per block, are ordered
    per series. Without a ``block`` each series is ordered whole, in a single shuffle: for series that
    stay short however much data there is, such as those of one day.
    """
    keys, order, values = list(keys), list(order), list(values)
    if block is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[F.lag(v).over(whole).alias(f"{prefix}{v}") for v in values])
    rows = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order)
    lagged = rows.select(
        "*",
        F.row_number().over(w_in).alias("_rn"),
        F.lead(F.lit(1)).over(w_in).isNull().alias("_is_last"),
        *[F.lag(v).over(w_in).alias(f"{prefix}{v}") for v in values],
    )
    last = lagged.where(F.col("_is_last")).select(*keys, "_blk", F.struct(*values).alias("_last"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    carried = last.select(*keys, "_blk", F.lag("_last").over(w_blk).alias("_carry"))
    joined = lagged.join(carried, on=[*keys, "_blk"], how="left")
    first = F.col("_rn") == 1
    return joined.select(
        *[c for c in df.columns],
        *[
            F.when(first, F.col(f"_carry.{v}")).otherwise(F.col(f"{prefix}{v}")).alias(f"{prefix}{v}")
            for v in values
        ],
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of its series (or before it).

    Blocked like :func:`previous_row`: a running ``last(ignorenulls)`` inside each block, and
    for leading nulls of a block the last value of the nearest earlier block that has one.
    """
    keys = list(keys)
    rows = df.withColumn("_blk", block)
    hi = 0 if inclusive else -1
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, hi)
    filled = rows.withColumn("_in", F.last(value, ignorenulls=True).over(w_in))
    per_block = rows.groupBy(*keys, "_blk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_last")
    )
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, "_blk", F.last("_last", ignorenulls=True).over(w_blk).alias("_carry"))
    joined = filled.join(carried, on=[*keys, "_blk"], how="left")
    return joined.select(*df.columns, F.coalesce("_in", "_carry").alias(out))


def missing_runs(present: DataFrame, expected: DataFrame, keys: Sequence[str], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of missing positions: (keys..., first, last) over expected positions 0..n-1.

    ``present`` holds (keys..., k) for the positions that exist (duplicates allowed; positions
    outside [0, n) are ignored); ``expected`` holds (keys..., n). A series with nothing present
    gives one run covering 0..n-1. Each run is found from a present position and the next
    present one (via :func:`previous_row` in reverse), so no series is gathered in one task.
    """
    keys = list(keys)
    pres = (
        present.join(expected, keys)
        .where((F.col("k") >= 0) & (F.col("k") < F.col("n")))
        .select(*keys, "k")
        .distinct()
    )
    # Each present k with the present k before it: a run lies strictly between them.
    with_prev = previous_row(
        pres, keys, ["k"], F.floor(F.col("k") / block_size), ["k"], prefix="_p_"
    )
    inner = with_prev.where(F.col("_p_k").isNotNull() & (F.col("k") - F.col("_p_k") > 1)).select(
        *keys, (F.col("_p_k") + 1).alias("first"), (F.col("k") - 1).alias("last")
    )
    bounds = pres.groupBy(*keys).agg(F.min("k").alias("_min"), F.max("k").alias("_max"))
    edges = expected.join(bounds, keys, "left").where(F.col("n") > 0)
    leading = edges.where(F.col("_min").isNull() | (F.col("_min") > 0)).select(
        *keys,
        F.lit(0).cast("bigint").alias("first"),
        F.coalesce(F.col("_min") - 1, F.col("n") - 1).cast("bigint").alias("last"),
    )
    trailing = edges.where(F.col("_max").isNotNull() & (F.col("_max") < F.col("n") - 1)).select(
        *keys, (F.col("_max") + 1).cast("bigint").alias("first"), (F.col("n") - 1).cast("bigint").alias("last")
    )
    return inner.unionByName(leading).unionByName(trailing)


def _after(step: Column, state: Column) -> Column:
    """The state that one clamped step leads to."""
    return F.least(step["hi"], F.greatest(step["lo"], state + step["d"]))


def _composed(steps: Column) -> Column:
    """A run of clamped steps as a single one."""
    nothing = F.struct(*[F.lit(v).cast("bigint").alias(n) for n, v in (("d", 0), ("lo", _NEG), ("hi", _POS))])
    return F.aggregate(steps, nothing, lambda run, step: F.struct(
        (run["d"] + step["d"]).alias("d"), _after(step, run["lo"]).alias("lo"), _after(step, run["hi"]).alias("hi")
    ))


def _states(steps: Column, start: Column) -> Column:
    """The state before each of the sorted ``steps``."""
    nothing = F.struct(F.array().cast("array<bigint>").alias("before"), start.alias("now"))
    return F.aggregate(steps, nothing, lambda run, step: F.struct(
        F.concat(run["before"], F.array(run["now"])).alias("before"), _after(step, run["now"]).alias("now")
    ), lambda run: run["before"])


def _scanned(rows: DataFrame, keys: list[str], block_size: int, depth: int) -> DataFrame:
    """``rows`` (keys..., _step) with _state, the state before each step."""
    blk = F.floor(F.col("_step.o") / F.lit(block_size)) if depth else F.lit(0).cast("bigint")
    blocks = rows.groupBy(*keys, blk.alias("_blk")).agg(F.array_sort(F.collect_list("_step")).alias("_steps"))
    start = F.get("_steps", F.lit(0))["start"]
    if depth:
        run = F.struct(F.col("_blk").alias("o"), start.alias("start"), "_run.d", "_run.lo", "_run.hi")
        runs = blocks.select("*", _composed(F.col("_steps")).alias("_run")).select(*keys, run.alias("_step"))
        starts = _scanned(runs, keys, block_size, depth - 1).select(
            *[F.col(k).alias(f"_{k}") for k in keys], F.col("_step.o").alias("_of"), F.col("_state").alias("_start")
        )
        # This form of equality adds no filters to either side, so that Spark shuffles the rows once for
        # both uses of their blocks.
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        blocks, start = blocks.join(starts, [*same, F.col("_blk").eqNullSafe(F.col("_of"))], "left"), F.col("_start")
    states = F.arrays_zip(F.col("_steps").alias("_step"), _states(F.col("_steps"), start).alias("_state"))
    return blocks.select(*keys, F.inline(states).alias("_step", "_state"))


def bounded_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    step: Column | str,
    initial: Column | str | int,
    lo: Column | str | int,
    hi: Column | str | int,
    out: str = "level",
    carry: Sequence[str] = (),
    block_size: int = SCAN_BLOCK,
) -> DataFrame:
    """Running total per series, clamped to [lo, hi] after every step; integer arithmetic.

    Each output row holds the state *before* its own step: the first row holds ``initial`` and
    row i holds ``min(hi, max(lo, level[i-1] + step[i-1]))``. Clamping a windowed sum
    afterwards is wrong, because every clamp changes the state that follows.

    A run of clamped steps is itself one clamped step ``x -> min(H, max(L, x + a))``. So each series
    is cut into blocks of ``block_size`` consecutive ``order`` values, each block becomes one step,
    and the state before that step, found in the same way among blocks of blocks, is where the steps
    inside the block begin. No task holds more than a block, or one number for every
    ``block_size`` squared rows of a series.

    ``order`` must be integral and unique within a series, ``step``, ``lo`` and ``hi`` integral
    and non-null. Returns (keys..., order, carry..., out).
    """
    keys, carry = list(keys), list(carry)

    def whole(v) -> Column:
        return (v if isinstance(v, Column) else F.col(v) if isinstance(v, str) else F.lit(v)).cast("bigint")

    rows = df.select(*keys, F.struct(
        F.col(order).cast("bigint").alias("o"), whole(initial).alias("start"),
        whole(step).alias("d"), whole(lo).alias("lo"), whole(hi).alias("hi"), *carry,
    ).alias("_step"))
    return _scanned(rows, keys, block_size, depth=2).select(
        *keys, F.col("_step.o").alias(order), *[F.col(f"_step.{c}").alias(c) for c in carry], F.col("_state").alias(out)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | None,
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the series up to this row (or before it).

    Blocked like :func:`previous_row`: a windowed sum inside each block plus the total of all
    earlier blocks, taken from a per-block summary. Without a ``block`` each series is summed whole.
    """
    keys = list(keys)
    hi = 0 if inclusive else -1
    if block is None:
        whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, hi)
        return df.select("*", F.coalesce(F.sum(value).over(whole), F.lit(0)).alias(out))
    rows = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, hi)
    inside = rows.withColumn("_in", F.coalesce(F.sum(value).over(w_in), F.lit(0)))
    totals = rows.groupBy(*keys, "_blk").agg(F.sum(value).alias("_t"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_blk", F.coalesce(F.sum("_t").over(w_blk), F.lit(0)).alias("_before"))
    joined = inside.join(before, on=[*keys, "_blk"], how="left")
    return joined.select(*df.columns, (F.col("_in") + F.coalesce("_before", F.lit(0))).alias(out))
