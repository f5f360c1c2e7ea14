"""The route network: reachability from the hub, by routes and by timetable, and connected groups of airports.

Edges are the distinct routes flown, at most one per pair of airports, so the iterative steps
work on a table bounded by the airport list, not by the flight rows. The edge table is
checkpointed once to the shared folder, so each round reuses it without rescanning flights
and lineage stays short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flights import latest_records, typed_flights, with_airport_codes
from ..sources.tables import ensure_checkpoint_dir, read_table
from .routes import TYPED_FROM


def _coded_routes(spark: SparkSession, tables_dir: str, flown_only: bool) -> DataFrame:
    fr = read_table(spark, tables_dir, "flight_records")
    if flown_only:
        fr = fr.where(F.col("CANCELLED") == "0")
    fr = fr.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    return with_airport_codes(fr, read_table(spark, tables_dir, "airports"), keep_unknown=False)


def route_reachability(spark: SparkSession, tables_dir: str, max_legs: int = 4) -> DataFrame:
    """Airports reachable from the busiest origin within ``max_legs`` flown legs, with the fewest legs."""
    ensure_checkpoint_dir(spark)
    rows = _coded_routes(spark, tables_dir, flown_only=True)
    per_route = rows.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    edges = per_route.select("origin", "destination")
    start = (
        per_route.groupBy("origin").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "origin").limit(1)
        .select(F.col("origin").alias("airport_code"), F.lit(0).alias("legs"))
    )
    reached = start
    frontier = start.select("airport_code")
    for legs in range(1, max_legs + 1):
        nxt = (
            frontier.join(edges, frontier["airport_code"] == edges["origin"])
            .select(F.col("destination").alias("airport_code")).distinct()
            .join(reached, "airport_code", "left_anti")
        )
        reached = reached.unionByName(nxt.select("airport_code", F.lit(legs).alias("legs"))).checkpoint()
        frontier = nxt
    return reached


def airport_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport in some route with the smallest airport code of its connected part.

    Minimum-label propagation: every round each airport takes the smallest label among itself
    and its neighbours, until a round changes nothing (at most the network's diameter rounds).
    """
    ensure_checkpoint_dir(spark)
    rows = _coded_routes(spark, tables_dir, flown_only=False).where(F.col("origin") != F.col("destination"))
    pairs = rows.select(F.col("origin").alias("a"), F.col("destination").alias("b")).distinct()
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.select(F.col("a").alias("airport_code")).distinct().withColumn("component", F.col("airport_code")).checkpoint()
    while True:
        offered = edges.join(labels, edges["a"] == labels["airport_code"]).select(
            F.col("b").alias("airport_code"), F.col("component").alias("offer")
        )
        best = offered.groupBy("airport_code").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "airport_code", "left").select(
            "airport_code", F.least("component", F.coalesce("offer", "component")).alias("component"),
            (F.col("offer") < F.col("component")).alias("_changed"),
        ).checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def earliest_arrivals(spark: SparkSession, tables_dir: str, change_minutes: int = 45) -> DataFrame:
    """How early each airport can be reached from the hub on each day by the timetable.

    Round by round journeys grow by one flight, and only airports that were reached earlier than
    before go on. A day has few of them, so each round joins the timetable with a small table; the
    first round to reach an airport at its earliest time gives the fewest flights.
    """
    ensure_checkpoint_dir(spark)
    flights = read_table(spark, tables_dir, "flight_records")
    typed = typed_flights(latest_records(flights, TYPED_FROM), read_table(spark, tables_dir, "airports"))
    legs = typed.where("scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL").select(
        F.to_date("scheduled_departure").alias("travel_date"), "origin", "destination", "scheduled_departure", "scheduled_arrival"
    ).checkpoint()
    hub = legs.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    if hub is None:
        return legs.select("travel_date", F.col("origin").alias("airport"), F.col("scheduled_arrival").alias("arrival"), F.lit(0).alias("flights"))
    onward = legs.where(F.col("destination") != hub["origin"])
    reached, taken = None, onward.where(F.col("origin") == hub["origin"])
    for n in count(1):
        offers = taken.groupBy("travel_date", F.col("destination").alias("airport")).agg(F.min("scheduled_arrival").alias("offer"))
        if reached is None:
            reached = offers.select("travel_date", "airport", F.col("offer").alias("arrival"), F.lit(1).alias("flights"), F.lit(True).alias("improved"))
        else:
            sooner = F.col("arrival").isNull() | (F.col("offer") < F.col("arrival"))
            better = F.coalesce(sooner & F.col("offer").isNotNull(), F.lit(False))
            reached = reached.join(offers, ["travel_date", "airport"], "full").select(
                "travel_date", "airport", F.when(better, F.col("offer")).otherwise(F.col("arrival")).alias("arrival"),
                F.when(better, F.lit(n)).otherwise(F.col("flights")).alias("flights"), better.alias("improved"),
            )
        reached = reached.checkpoint()
        fresh = reached.where("improved").select("travel_date", F.col("airport").alias("origin"), "arrival")
        if fresh.isEmpty():
            return reached.drop("improved")
        boards = F.col("scheduled_departure") >= F.timestamp_add("MINUTE", F.lit(change_minutes), F.col("arrival"))
        taken = onward.join(fresh, ["travel_date", "origin"]).where(boards)
