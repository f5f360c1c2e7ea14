"""Choosing among the groupings of the arrival delay model."""

from __future__ import annotations

from timetidy.plans.delay_model import best_chain


def test_the_chain_with_the_least_error_is_chosen(spark):
    rows = [("A", hour, float(10 * hour)) for hour in (1, 2, 3) for _ in range(40)]
    flights = spark.createDataFrame(rows, "AIRLINE string, hour int, label double")
    airline, by_hour = (("AIRLINE",),), (("AIRLINE", "hour"), ("AIRLINE",))
    assert best_chain(flights, flights, (airline, by_hour)) == by_hour
    assert best_chain(flights, flights.where("hour = 2"), (airline, by_hour)) == airline  # the first of equals
