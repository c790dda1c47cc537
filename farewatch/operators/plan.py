"""The search plan: which route and travel date each run searches, and the request windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.timefuncs import local_date_of, wall_time_epoch
from farewatch.session import LOCAL_TZ

# Lead offsets of a daily run: 1 day, then 23 more steps of 3 days (1, 4, ..., 70).
DAILY_OFFSETS = tuple(range(1, 71, 3))
DEBUG_ROUTE = 1
DEBUG_OFFSET = 60
FIRST_DEPARTURE = (8, 0)
ARRIVAL_CUTOFF = (20, 15)
MAX_TRANSFERS = 3


def search_calendar(
    routes: DataFrame,
    runs: DataFrame,
    offsets: Sequence[int] = DAILY_OFFSETS,
    debug_route: int = DEBUG_ROUTE,
    debug_offset: int = DEBUG_OFFSET,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """One row per run, route and travel date (local run date plus the offset).

    Daily runs search every route at every offset: the plan is routes x
    (daily runs x offsets) by definition. The run side (one row per day and
    offset) is the broadcast side of that product; debug runs need no join.
    """
    run_date = local_date_of(F.col("scrape_ts"), tz)
    daily = runs.where(~F.col("debug")).select(
        "scrape_ts", run_date.alias("run_date"),
        F.explode(F.array(*[F.lit(int(o)) for o in offsets])).alias("offset_days"),
    )
    planned = routes.select(F.col("id").alias("route")).join(F.broadcast(daily), how="cross")
    debug = runs.where(F.col("debug")).select(
        "scrape_ts", F.lit(debug_route).cast("bigint").alias("route"),
        run_date.alias("run_date"), F.lit(debug_offset).alias("offset_days"),
    )
    return planned.unionByName(debug).select(
        "scrape_ts", "route", F.col("offset_days").cast("int").alias("offset_days"),
        F.date_add("run_date", F.col("offset_days")).alias("travel_date"),
    )


def search_windows(
    calendar: DataFrame,
    routes: DataFrame,
    first_departure=FIRST_DEPARTURE,
    cutoff=ARRIVAL_CUTOFF,
    max_transfers: int = MAX_TRANSFERS,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Adds the local first departure and arrival cutoff (wall time held across DST) and request fields."""
    r = routes.select(F.col("id").alias("route"), F.col("origin").cast("string").alias("origin"),
                      F.col("destination").cast("string").alias("destination"))
    return calendar.join(r, "route", "left").select(
        "scrape_ts", "route", "travel_date",
        wall_time_epoch(F.col("travel_date"), *first_departure, tz=tz).alias("first_departure"),
        wall_time_epoch(F.col("travel_date"), *cutoff, tz=tz).alias("cutoff"),
        "origin", "destination", F.lit(max_transfers).alias("max_transfers"),
    )


def missed_searches(calendar: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned searches for which no page ever landed."""
    landed = pages.select("scrape_ts", "route", "travel_date")
    return calendar.select("scrape_ts", "route", "travel_date").join(
        landed, ["scrape_ts", "route", "travel_date"], "left_anti"
    )
