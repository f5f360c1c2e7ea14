"""How many minutes of arrival delay go with the airline, the two airports and the hour.

A flight's expected delay is a base plus one effect for each of its four names, so an airline isn't
blamed for its airports. Spark reduces the flights to counts and sums per pair of names, which is
all that least squares needs.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .delay_model import model_flights

SHRINKAGE = 10.0  # weight of a squared effect against a squared error; keeps rare names near zero


def fitted_effects(flights: DataFrame) -> DataFrame:
    """Effects that fit ``flights`` (airline, origin, destination, hour, delay) best.

    Minimises the squared errors plus ``SHRINKAGE`` times the squared effects. Returns kind, name,
    flights and effect (minutes). The driver solves one equation per name, so names must be few:
    airlines, airports and hours are some thousands at most, however many flights there are.
    """
    kinds = ("airline", "origin", "destination", "hour")
    routes = flights.groupBy(*kinds).agg(F.count("*").alias("n"), F.sum("delay").alias("total"))
    names = [F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in kinds]
    pairs = F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in combinations_with_replacement(names, 2)])
    found = routes.select("n", "total", F.inline(pairs)).groupBy("a", "b").agg(F.sum("n"), F.sum("total")).collect()

    place = {a: k for k, a in enumerate((a for a, b, _, _ in found if a == b), 1)}
    matrix, sums = np.zeros((len(place) + 1,) * 2), np.zeros(len(place) + 1)
    for a, b, n, total in found:
        i, j = place[a], place[b]
        matrix[i, j] = matrix[j, i] = n
        if i == j:
            matrix[0, i] = matrix[i, 0] = n
            sums[i] = total
    base = [k for a, k in place.items() if a.kind == kinds[0]]  # every flight has one airline
    matrix[0, 0], sums[0] = matrix[0, base].sum(), sums[base].sum()
    counts = matrix[0].copy()
    matrix[np.arange(1, len(sums)), np.arange(1, len(sums))] += SHRINKAGE
    effects = np.linalg.solve(matrix, sums) if place else sums
    rows = [(a.kind, a.name, int(counts[k]), float(effects[k])) for a, k in place.items()]
    return flights.sparkSession.createDataFrame(rows, "kind string, name string, flights bigint, effect double")


def delay_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of arrival delay per airline, origin, destination and scheduled hour of flown flights."""
    flown = model_flights(spark, tables_dir).where("hour is not null")
    return fitted_effects(
        flown.select(
            F.col("AIRLINE").alias("airline"), "origin", "destination", F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour"),
            F.col("label").alias("delay"),
        )
    )
