"""Predicting a flight's arrival delay from what is known before departure.

The model is a backed-off median: the prediction for a flight is the median training delay of
the finest group it falls in (for example airline, origin and scheduled hour) with enough
training flights, else of coarser groups, ending at the airline. Medians minimise absolute
error, medians per group come from mergeable quantile summaries, and every step is a
distributed aggregation or join. Which grouping to use is chosen on held-out training months,
so the chosen model is never worse there than the airline median alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import is_valid_hhmm, parse_int
from ..operators.flights import flown_with_delay, latest_records, with_airport_codes
from ..sources.tables import ensure_checkpoint_dir, read_table

# Candidate groupings, finest first within each chain; each chain ends at the airline.
CANDIDATES = (
    (("AIRLINE",),),
    (("AIRLINE", "origin", "destination"), ("AIRLINE", "origin"), ("AIRLINE",)),
    (("AIRLINE", "origin", "hour"), ("AIRLINE", "origin"), ("AIRLINE",)),
    (("AIRLINE", "hour"), ("AIRLINE",)),
    (("origin", "destination", "hour"), ("origin", "destination"), ("AIRLINE",)),
    (("AIRLINE", "DAY_OF_WEEK", "hour"), ("AIRLINE", "hour"), ("AIRLINE",)),
)
MIN_GROUP = 30
FEATURES = ("AIRLINE", "origin", "destination", "DAY_OF_WEEK", "flight_month", "distance", "scheduled_time", "hour")


USED = (
    "CANCELLED", "DIVERTED", "ARRIVAL_DELAY", "DESTINATION_AIRPORT", "DAY_OF_WEEK", "DISTANCE", "SCHEDULED_TIME", "SCHEDULED_DEPARTURE",
)


def model_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current flown flights with a usable delay and the pre-departure features."""
    cur = flown_with_delay(latest_records(read_table(spark, tables_dir, "flight_records"), USED))
    cur = with_airport_codes(cur, read_table(spark, tables_dir, "airports"))
    return cur.select(
        "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT",
        "origin", "destination", "DAY_OF_WEEK",
        F.col("MONTH").alias("flight_month"),
        parse_int("DISTANCE").alias("distance"),
        parse_int("SCHEDULED_TIME").alias("scheduled_time"),
        F.when(is_valid_hhmm("SCHEDULED_DEPARTURE"), F.substring("SCHEDULED_DEPARTURE", 1, 2).cast("int")).alias("hour"),
        F.col("arrival_delay").cast("double").alias("label"),
    )


def _median_name(keys: tuple[str, ...]) -> str:
    return "_median_" + "_".join(keys)


def _medians(train: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return (
        train.groupBy(*keys)
        .agg(F.percentile_approx("label", 0.5, 10_000).alias(_median_name(keys)), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= (MIN_GROUP if len(keys) > 1 else 1))
        .drop("_n")
    )


def _with_medians(train: DataFrame, rows: DataFrame, chains) -> DataFrame:
    """``rows`` with the median of ``train`` for each grouping of ``chains``, worked out once each."""
    for keys in dict.fromkeys(keys for chain in chains for keys in chain):
        rows = rows.join(_medians(train, keys), list(keys), "left")
    return rows


def _prediction(chain) -> Column:
    """The median of the finest group along ``chain`` that has one."""
    return F.coalesce(*[F.col(_median_name(keys)) for keys in chain], F.lit(0.0)).cast("double")


def predict(train: DataFrame, rows: DataFrame, chain) -> DataFrame:
    """``rows`` with ``predicted_delay`` from the backed-off medians of ``train`` along ``chain``."""
    return _with_medians(train, rows, [chain]).select(*rows.columns, _prediction(chain).alias("predicted_delay"))


def best_chain(fit: DataFrame, hold: DataFrame, chains=CANDIDATES):
    """The chain of groupings with the least mean error on ``hold``, all of them tried in one pass."""
    errors = [F.avg(F.abs(_prediction(chain) - F.col("label"))) for chain in chains]
    found = _with_medians(fit, hold, chains).agg(*[e.alias(f"_e{i}") for i, e in enumerate(errors)]).first()
    return chains[min(range(len(chains)), key=lambda i: found[i] or 0.0)]


def arrival_delay_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted arrival delay for each current flight of months 10 to 12, trained on months 1 to 9.

    The feature table (one narrow row per current flight) is checkpointed to the shared folder
    once, so choosing among the candidate groupings does not rescan the flight records.
    """
    ensure_checkpoint_dir(spark)
    flights = model_flights(spark, tables_dir).checkpoint(eager=True)
    train = flights.where(F.col("flight_month").between(1, 9))
    test = flights.where(F.col("flight_month").between(10, 12))
    fit, hold = train.where(F.col("flight_month") <= 7), train.where(F.col("flight_month") >= 8)
    scored = predict(train, test, best_chain(fit, hold))
    return scored.select("YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "predicted_delay")
