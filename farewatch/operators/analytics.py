"""Price analytics over stored offers and journeys.

Observations are offers joined to their stored journey (orphan offers drop
out); lead time is whole elapsed days, floored. Groupings by route rely on
partial aggregation, so a route holding a large share of the offers costs no
single oversized task. Per-journey windows are bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions import payload as P
from farewatch.functions.timefuncs import days_between, epoch_to_local, local_date_of, utc_date_of
from farewatch.session import LOCAL_TZ

REPORT_START = "2026-09-15 00:00:00"
REPORT_END = "2026-10-18 23:59:59"


def lower_median(col: str):
    """The middle value, the lower one of the two middles for an even count."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def local_bound(text: str, tz: str = LOCAL_TZ) -> int:
    """Epoch second of a local wall time given as 'YYYY-MM-DD HH:MM:SS'."""
    from datetime import datetime
    from zoneinfo import ZoneInfo

    return int(datetime.fromisoformat(text).replace(tzinfo=ZoneInfo(tz)).timestamp())


def observed(offers: DataFrame, journeys: DataFrame, priced_only: bool = True) -> DataFrame:
    """Offers of stored journeys with ``route`` and ``departure``."""
    o = offers.where(F.col("price").isNotNull()) if priced_only else offers
    j = journeys.select(F.col("id").alias("journey"), "route", "departure")
    return o.join(j, "journey", "inner")


def price_observations(
    offers: DataFrame,
    journeys: DataFrame,
    start: str | None = REPORT_START,
    end: str | None = REPORT_END,
    route_ids: Iterable[int] | None = None,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Priced offers of stored journeys observed between two local wall times, both inclusive.

    When ``offers`` carries ``obs_date`` the matching UTC date partitions are
    selected explicitly, since Catalyst cannot derive them from the epoch.
    """
    o = offers.where(F.col("price").isNotNull())
    if start is not None:
        lo = local_bound(start, tz)
        o = o.where(F.col("date") >= lo)
        if "obs_date" in o.columns:
            o = o.where(F.col("obs_date") >= utc_date_of(F.lit(lo)))
    if end is not None:
        hi = local_bound(end, tz)
        o = o.where(F.col("date") <= hi)
        if "obs_date" in o.columns:
            o = o.where(F.col("obs_date") <= utc_date_of(F.lit(hi)))
    j = journeys
    if route_ids is not None:
        j = j.where(F.col("route").isin([int(r) for r in route_ids]))
    j = j.select(F.col("id").alias("journey"), "route", F.col("departure").alias("journey_date"))
    return o.join(j, "journey", "inner").select(
        "route", "journey", F.col("date").alias("offer_date"), "price", "currency", "journey_date"
    )


def days_in_advance(obs: DataFrame) -> DataFrame:
    """Adds ``days_in_advance``: floor((journey_date - offer_date) / 86400)."""
    return obs.withColumn("days_in_advance", days_between("journey_date", "offer_date"))


def price_series(days: DataFrame) -> DataFrame:
    """Each journey's points by ascending lead time, ties by observation time; never merged."""
    w = Window.partitionBy("journey").orderBy("days_in_advance", "offer_date")
    return days.select(
        "route", "journey", (F.row_number().over(w) - 1).alias("point"),
        "days_in_advance", "offer_date", "price",
    )


def route_labels(routes: DataFrame, stations: DataFrame, route_ids: Iterable[int] | None = None) -> DataFrame:
    """Origin and destination names of routes whose two stations are stored."""
    r = routes if route_ids is None else routes.where(F.col("id").isin([int(i) for i in route_ids]))
    o = stations.select(F.col("id").alias("origin"), F.col("name").alias("origin_name"))
    d = stations.select(F.col("id").alias("destination"), F.col("name").alias("destination_name"))
    return r.join(o, "origin").join(d, "destination").select(
        F.col("id").alias("route"), "origin_name", "destination_name"
    )


def coverage_summary(obs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per route: offers, first and last UTC observation date, journeys, station names."""
    agg = obs.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_offers"),
        utc_date_of(F.min("offer_date")).alias("first_date"),
        utc_date_of(F.max("offer_date")).alias("last_date"),
        F.countDistinct("journey").alias("n_journeys"),
    )
    return agg.join(labels, "route", "left")


def price_summary(days: DataFrame) -> DataFrame:
    """Per route: journeys, observations, price and lead-time range; price range to 2 decimals."""
    return (
        days.groupBy("route")
        .agg(
            F.countDistinct("journey").alias("n_journeys"),
            F.count(F.lit(1)).alias("n_obs"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min("days_in_advance").alias("min_days"),
            F.max("days_in_advance").alias("max_days"),
        )
        .withColumn("price_range", F.format_string("%.2f - %.2f", "min_price", "max_price"))
    )


def lead_time_price_curve(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per route, currency and whole days before departure: count, mean, min, max, lower median."""
    obs = observed(offers, journeys).withColumn("days_in_advance", days_between("departure", "date"))
    return obs.groupBy("route", "currency", "days_in_advance").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        lower_median("price").alias("median_price"),
    )


def best_booking_day(curve: DataFrame, currency: str = "EUR", min_obs: int = 5) -> DataFrame:
    """Per route, the lead time with the lowest mean fare (ties: the larger lead time)."""
    g = curve.where((F.col("currency") == currency) & (F.col("n_obs") >= min_obs))
    return g.groupBy("route").agg(
        F.min_by(F.struct("days_in_advance", "avg_price"), F.struct("avg_price", -F.col("days_in_advance"))).alias("b"),
        (F.sum(F.col("avg_price") * F.col("n_obs")) / F.sum("n_obs")).alias("overall_avg_price"),
    ).select(
        "route",
        F.col("b.days_in_advance").alias("best_days"),
        F.col("b.avg_price").alias("best_avg_price"),
        "overall_avg_price",
    )


def cheapest_observation_per_journey(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Lowest price per journey, the first run that saw it, its lead time, and the latest price."""
    obs = observed(offers, journeys)
    agg = obs.groupBy("journey", "route", "departure").agg(
        F.min("price").alias("min_price"),
        F.min_by("date", F.struct("price", "date")).alias("first_date_at_min"),
        F.count(F.lit(1)).alias("n_obs"),
        F.max_by("price", "date").alias("last_price"),
    )
    return agg.select(
        "journey", "route", "min_price", "first_date_at_min",
        days_between("departure", "first_date_at_min").alias("days_at_min"),
        "n_obs", "last_price",
    )


def price_change_events(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Every price change between consecutive priced observations of a journey."""
    obs = observed(offers, journeys)
    w = Window.partitionBy("journey").orderBy("date")
    steps = obs.select(
        "journey", "route", F.lag("date").over(w).alias("prev_date"), "date",
        F.lag("price").over(w).alias("prev_price"), "price",
    )
    change = F.col("price") - F.col("prev_price")
    return steps.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        "journey", "route", "prev_date", "date", "prev_price", "price",
        change.alias("change"), F.try_divide(change, F.col("prev_price")).alias("pct"),
        F.when(change > 0, "up").otherwise("down").alias("direction"),
    )


def unpriced_transitions(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Offers without a price right after a priced one: a sold-out sign; ``regained`` if priced later."""
    obs = observed(offers, journeys, priced_only=False)
    w = Window.partitionBy("journey").orderBy("date")
    whole = Window.partitionBy("journey")
    marked = obs.select(
        "journey", "route", "date", "price", "departure",
        F.lag("price").over(w).alias("last_price"),
        F.max(F.when(F.col("price").isNotNull(), F.col("date"))).over(whole).alias("last_priced"),
    )
    return marked.where(F.col("price").isNull() & F.col("last_price").isNotNull()).select(
        "journey", "route", "date", "last_price",
        days_between("departure", "date").alias("days_in_advance"),
        F.coalesce(F.col("last_priced") > F.col("date"), F.lit(False)).alias("regained"),
    )


def vanished_journeys(offers: DataFrame, journeys: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Journeys no longer offered by a later run that still searched their route and local date.

    A run is known to have searched (route, local departure date) when it
    observed any journey there. The run that saw a journey last is one of them, so
    the next one is looked up with it and the join adds no rows.
    """
    obs = observed(offers, journeys, priced_only=False).withColumn(
        "dep_date", local_date_of(F.col("departure"), tz)
    )
    runs = obs.select("route", "dep_date", F.col("date").alias("run")).distinct()
    seen = obs.groupBy("journey", "route", "dep_date", "departure").agg(F.max("date").alias("last_seen"))
    following = F.lead("run").over(Window.partitionBy("route", "dep_date").orderBy("run"))
    after = runs.select("route", "dep_date", F.col("run").alias("last_seen"), following.alias("first_missing"))
    return seen.join(after, ["route", "dep_date", "last_seen"]).where(F.col("first_missing") < F.col("departure")).select(
        "journey", "route", "departure", "last_seen", "first_missing"
    )


def departure_hour_profile(offers: DataFrame, journeys: DataFrame, currency: str = "EUR", tz: str = LOCAL_TZ) -> DataFrame:
    """Mean fare by local departure weekday (1 = Monday) and hour, per route."""
    obs = observed(offers, journeys).where(F.col("currency") == currency)
    local = epoch_to_local(F.col("departure"), tz)
    return (
        obs.withColumn("weekday", (F.weekday(local) + 1).cast("int"))
        .withColumn("hour", F.hour(local).cast("int"))
        .groupBy("route", "weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.countDistinct("journey").alias("n_journeys"),
            F.avg("price").alias("avg_price"),
        )
    )


def route_duration_stats(journeys: DataFrame) -> DataFrame:
    """Shortest, lower-median and longest planned travel time per route, and journeys over twice the shortest."""
    d = journeys.select("route", ((F.col("arrival") - F.col("departure")) / 60.0).alias("duration_min"))
    agg = d.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_journeys"),
        F.min("duration_min").alias("min_duration_min"),
        lower_median("duration_min").alias("median_duration_min"),
        F.max("duration_min").alias("max_duration_min"),
    )
    over = (
        d.join(agg.select("route", "min_duration_min"), "route")
        .groupBy("route")
        .agg(F.sum((F.col("duration_min") > 2 * F.col("min_duration_min")).cast("long")).alias("n_over_double"))
    )
    return agg.join(over, "route")


def price_by_transfers(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Fares by number of rides in the stored payload, per route and currency. No payload reaches the join."""
    legs = P.journey_legs(F.try_parse_json(F.col("raw_response")))
    slim = offers.select("journey", "price", "currency", F.size(legs).alias("n_rides"))
    obs = observed(slim.where(F.col("n_rides").isNotNull()), journeys)
    return obs.groupBy("route", "currency", "n_rides").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def product_mix(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Share of offers with a parseable payload that use each train product, per route. No payload reaches the join."""
    products = F.coalesce(P.payload_products(F.col("raw_response")), F.array().cast("array<string>"))
    # Each offer also counts once under a null product, which gives the route's total in the same pass.
    slim = offers.where(F.try_parse_json(F.col("raw_response")).isNotNull()).select(
        "journey", F.array_append(products, F.lit(None).cast("string")).alias("products")
    )
    per = (
        observed(slim, journeys, priced_only=False)
        .select("route", F.explode("products").alias("product"))
        .groupBy("route", "product")
        .agg(F.count(F.lit(1)).alias("n_offers"))
    )
    total = F.max(F.when(F.col("product").isNull(), F.col("n_offers"))).over(Window.partitionBy("route"))
    return per.withColumn("n_total", total).where(F.col("product").isNotNull()).select(
        "route", "product", "n_offers", (F.col("n_offers") / F.col("n_total")).alias("share")
    )


def currency_mix(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Offers per route and currency; unpriced offers form the null-currency group."""
    obs = observed(offers, journeys, priced_only=False).withColumn(
        "currency", F.when(F.col("price").isNotNull(), F.col("currency"))
    )
    per = obs.groupBy("route", "currency").agg(F.count(F.lit(1)).alias("n_offers"))
    totals = per.groupBy("route").agg(F.sum("n_offers").alias("n_total"))
    return per.join(totals, "route").select(
        "route", "currency", "n_offers", (F.col("n_offers") / F.col("n_total")).alias("share")
    )


def offers_per_journey_histogram(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """How many journeys of a route were observed by n runs (n = 0 included)."""
    counts = offers.groupBy("journey").agg(F.count(F.lit(1)).alias("n"))
    j = journeys.select(F.col("id").alias("journey"), "route")
    per = j.join(counts, "journey", "left").select("route", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return per.groupBy("route", "n").agg(F.count(F.lit(1)).alias("n_journeys"))


def route_activity(routes: DataFrame, journeys: DataFrame, offers: DataFrame) -> DataFrame:
    """Per stored route: journeys, offers, priced offers, first and last observation."""
    jn = journeys.groupBy("route").agg(F.count(F.lit(1)).alias("n_journeys"))
    on = observed(offers, journeys, priced_only=False).groupBy("route").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count("price").alias("n_priced"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    r = routes.select(F.col("id").alias("route")).distinct()
    return r.join(jn, "route", "left").join(on, "route", "left").select(
        "route",
        F.coalesce("n_journeys", F.lit(0)).alias("n_journeys"),
        F.coalesce("n_offers", F.lit(0)).alias("n_offers"),
        F.coalesce("n_priced", F.lit(0)).alias("n_priced"),
        "first_date",
        "last_date",
    )


def approx_price_quantiles(offers: DataFrame, journeys: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per route and currency (observed values)."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return observed(offers, journeys).groupBy("route", "currency").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("route", "currency", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def offer_sample_by_route(offers: DataFrame, journeys: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each offer of a stored journey with probability ``fraction``.

    The draw is a hash of the seed and the offer id, so the same seed gives
    the same rows whatever the partitioning.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(scale))
    obs = observed(offers, journeys, priced_only=False)
    return obs.where(draw < int(round(fraction * scale))).select("id", "route", "date", "journey", "price", "currency")


def price_spread_by_run(offers: DataFrame, journeys: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per run, route, local travel date and currency: how far apart the offered fares were.

    ``spread`` is the dearest minus the cheapest priced offer; ``cheapest_departure``
    is the departure of the cheapest one (the earliest on ties).
    """
    obs = observed(offers, journeys).withColumn("travel_date", local_date_of(F.col("departure"), tz))
    return obs.groupBy(F.col("date").alias("scrape_ts"), "route", "travel_date", "currency").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.max("price") - F.min("price")).alias("spread"),
        F.min_by("departure", F.struct("price", "departure")).alias("cheapest_departure"),
    )


def route_price_ranking(offers: DataFrame, journeys: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local travel date and currency, routes ranked by their lower-median fare per planned travel hour.

    Rank 1 is the cheapest route per hour of travel; ties share a rank. The
    ranking window holds one row per route of a date.
    """
    j = journeys.select(F.col("id").alias("journey"), "route", "departure", "arrival")
    priced = offers.where(F.col("price").isNotNull()).join(j, "journey").where(F.col("arrival") > F.col("departure"))
    per_hour = priced.select(
        "route", "currency", local_date_of(F.col("departure"), tz).alias("travel_date"),
        (F.col("price") / ((F.col("arrival") - F.col("departure")) / 3600.0)).alias("fare_per_hour"),
    )
    med = per_hour.groupBy("travel_date", "currency", "route").agg(
        F.count(F.lit(1)).alias("n_obs"), lower_median("fare_per_hour").alias("median_fare_per_hour")
    )
    w = Window.partitionBy("travel_date", "currency").orderBy("median_fare_per_hour")
    return med.withColumn("rank", F.rank().over(w).cast("int"))
