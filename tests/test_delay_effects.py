"""Delay effects against least squares over one equation per flight."""

from __future__ import annotations

import os

import numpy as np
import pytest

from timetidy.plans.delay_effects import delay_effects, fitted_effects
from timetidy.plans.delay_model import model_flights


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_effects_equal_least_squares_over_single_flights(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    flights = [r for r in model_flights(spark, tables).collect() if r.hour is not None]
    names = [(("airline", r.AIRLINE), ("origin", r.origin), ("destination", r.destination), ("hour", f"{r.hour:02d}")) for r in flights]
    place = {name: k for k, name in enumerate(sorted({n for four in names for n in four}, key=str), 1)}
    rows = np.zeros((len(flights) + len(place), len(place) + 1))
    rows[: len(flights), 0] = 1
    for i, four in enumerate(names):
        rows[i, [place[n] for n in four]] = 1
    rows[len(flights) :, 1:] = np.sqrt(10) * np.eye(len(place))
    want = np.linalg.lstsq(rows, np.array([r.label for r in flights] + [0.0] * len(place)), rcond=None)[0]
    found = {(r.kind, r.name): r for r in delay_effects(spark, tables).collect()}
    assert found.keys() == place.keys()
    assert all(abs(found[n].effect - want[k]) < 1e-6 for n, k in place.items())
    assert all(found[n].flights == sum(n in four for four in names) for n in list(place)[:20])


def test_an_airline_is_not_blamed_for_its_airport(spark):
    # Made-up flights: airport X costs an hour, and airline B flies from there more often.
    rows = [("A", "X", "Z", "09", 60.0)] * 100 + [("A", "Y", "Z", "09", 0.0)] * 900
    rows += [("B", "X", "Z", "09", 60.0)] * 900 + [("B", "Y", "Z", "09", 0.0)] * 100
    flights = spark.createDataFrame(rows, "airline string, origin string, destination string, hour string, delay double")
    effect = {(r.kind, r.name): r.effect for r in fitted_effects(flights).collect()}
    assert abs(effect["airline", "A"] - effect["airline", "B"]) < 2
    assert effect["origin", "X"] - effect["origin", "Y"] > 55
    assert fitted_effects(flights.limit(0)).count() == 0
