"""Travelling through the timetable that landed results show, whichever search they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions import payload as P
from farewatch.functions.timefuncs import instant_seconds, local_date_of, wall_time_epoch
from farewatch.operators.plan import ARRIVAL_CUTOFF, FIRST_DEPARTURE, MAX_TRANSFERS
from farewatch.session import LOCAL_TZ, checkpoint_root


def landed_rides(pages: DataFrame, first_departure=FIRST_DEPARTURE, cutoff=ARRIVAL_CUTOFF, tz: str = LOCAL_TZ) -> DataFrame:
    """The distinct train rides of all landed journeys that lie within one local travel day.

    ``travel_date`` is the local date of departure. Walks, rides without a station or a
    planned time, and rides that arrive before they depart are left out.
    """
    journeys = pages.where(F.col("error").isNull()).select(F.explode(P.page_journeys(F.col("body"))).alias("journey"))
    legs = journeys.select(F.explode(P.journey_legs(F.col("journey"))).alias("leg")).where(~P.is_walk(F.col("leg")))
    text = lambda path: P.vget(F.col("leg"), path, "string")
    rides = legs.select(
        text("$.origin.id").alias("origin"),
        text("$.destination.id").alias("destination"),
        instant_seconds(text("$.plannedDeparture")).alias("departure"),
        instant_seconds(text("$.plannedArrival")).alias("arrival"),
    )
    known = rides.where("origin is not null and destination is not null and arrival >= departure").distinct()
    dated = known.withColumn("travel_date", local_date_of("departure", tz))
    return dated.where(
        (F.col("departure") >= wall_time_epoch("travel_date", *first_departure, tz))
        & (F.col("arrival") < wall_time_epoch("travel_date", *cutoff, tz))
    )


def earliest_arrival(rides: DataFrame, source: str, max_transfers: int = MAX_TRANSFERS) -> DataFrame:
    """How early each station can be reached from ``source`` on each travel date, and with how few transfers.

    The search goes in rounds. Each lets every train depart that leaves a station after the
    earliest arrival there so far, and keeps one arrival per date and station; so a ride is
    joined with one row at most. The first round that gives the earliest arrival also
    tells the fewest transfers.
    """
    checkpoint_root(rides.sparkSession)
    rides = rides.select("travel_date", "origin", "destination", "departure", "arrival").checkpoint()
    start = rides.select("travel_date").distinct()
    reached = start.select("travel_date", F.lit(source).alias("station"), F.lit(None).cast("bigint").alias("arrival"), F.lit(-1).alias("n_transfers"))
    for transfers in range(max_transfers + 1):
        ready = reached.select("travel_date", F.col("station").alias("origin"), F.col("arrival").alias("ready"))
        caught = rides.join(ready, ["travel_date", "origin"]).where("ready is null or departure >= ready")
        arrived = caught.groupBy("travel_date", F.col("destination").alias("station")).agg(F.min("arrival").alias("arrival"))
        # A missing arrival, that of the source, comes before all others.
        best = F.min(F.struct("arrival", "n_transfers")).alias("best")
        found = reached.unionByName(arrived.withColumn("n_transfers", F.lit(transfers)))
        reached = found.groupBy("travel_date", "station").agg(best).select("travel_date", "station", "best.*").checkpoint()
    return reached.where(F.col("station") != source).select("travel_date", "station", "arrival", "n_transfers")
