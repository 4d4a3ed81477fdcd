"""Fastest same-day journeys over a daily flight schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import hms_seconds
from quarry.session import checkpoint_once


def fastest_itineraries(flights: DataFrame, min_layover_minutes: int = 45) -> DataFrame:
    """Shortest time between each two airports, and the fewest flights that reach it.

    A journey is kept as ``(origin, airport, arrives, departed, flights)``. Of
    two journeys between the same airports, one that arrives no earlier, left no
    later and saves no flight can't be part of a better answer and is dropped.
    Each round adds one flight to the journeys found in the round before, until
    no new one survives. As every flight and layover takes time, a day bounds
    the rounds. Flights with a malformed time, or landing before they leave, are
    skipped.
    """
    legs = flights.select(
        F.col("source").alias("airport"), F.col("dest").alias("next_airport"),
        hms_seconds("local_departing_time").alias("leaves"), hms_seconds("local_arrival_time").alias("lands"),
    ).where(F.col("leaves") < F.col("lands")).distinct()
    legs = checkpoint_once(legs)

    # Later departures first, then fewer flights: the greatest "worth" is the best start.
    journeys = legs.select(
        F.col("airport").alias("origin"), F.col("next_airport").alias("airport"), F.col("lands").alias("arrives"),
        F.struct(F.col("leaves").alias("departed"), F.lit(-1).alias("minus_flights")).alias("worth"),
        F.lit(True).alias("fresh"),
    )
    while True:
        journeys = checkpoint_once(_undominated(journeys))
        fresh = journeys.where("fresh")
        if fresh.isEmpty():
            break
        longer = fresh.join(legs, "airport").where(
            (F.col("leaves") >= F.col("arrives") + min_layover_minutes * 60) & (F.col("next_airport") != F.col("origin"))
        ).select(
            "origin", F.col("next_airport").alias("airport"), F.col("lands").alias("arrives"),
            F.struct(F.col("worth.departed"), (F.col("worth.minus_flights") - 1).alias("minus_flights")).alias("worth"),
            F.lit(True).alias("fresh"),
        )
        journeys = journeys.withColumn("fresh", F.lit(False)).unionByName(longer)

    minutes = F.floor((F.col("arrives") - F.col("worth.departed")) / 60).cast("int")
    best = F.min(F.struct(minutes.alias("minutes"), (-F.col("worth.minus_flights")).alias("n_flights")))
    return (
        journeys.where(F.col("origin") != F.col("airport"))
        .groupBy("origin", F.col("airport").alias("destination")).agg(best.alias("best"))
        .select("origin", "destination", "best.minutes", "best.n_flights")
    )


def _undominated(journeys: DataFrame) -> DataFrame:
    """Journeys worth more than every one between the same airports that arrives no later."""
    # A journey found again counts as known.
    best = journeys.groupBy("origin", "airport", "arrives").agg(
        F.max(F.struct("worth", (~F.col("fresh")).alias("known"))).alias("best")
    ).select("origin", "airport", "arrives", "best.worth", (~F.col("best.known")).alias("fresh"))
    before = Window.partitionBy("origin", "airport").orderBy("arrives").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("worth").over(before)
    return best.withColumn("earlier", earlier).where(
        F.col("earlier").isNull() | (F.col("worth") > F.col("earlier"))
    ).drop("earlier")
