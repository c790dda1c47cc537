"""Price reports over the stored offers and journeys of a table root."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.functions.payload import train_changes
from farewatch.operators import analytics as A
from farewatch.operators import connections as C
from farewatch.operators import fare_moves as M
from farewatch.operators import fare_states as FS
from farewatch.operators import normalize as N
from farewatch.operators.budget import search_budget_plan
from farewatch.operators.fare_levels import fare_level_shifts
from farewatch.operators.fare_summaries import FareSummaryStore, fare_windows
from farewatch.operators.history import new_fares
from farewatch.schemas import JOURNEY_KEY
from farewatch.session import LOCAL_TZ, checkpoint_root, pin_utc, scratch_path
from farewatch.sources.tables import read_table
from farewatch.streaming.monitors import latest_prices

REPORT_ROUTE = 1

LOG = logging.getLogger(__name__)


def _history(spark: SparkSession, root: str):
    pin_utc(spark)
    return read_table(spark, root, "offer_hist"), read_table(spark, root, "journey_hist")


def price_observations_job(spark: SparkSession, root: str, start=A.REPORT_START, end=A.REPORT_END,
                           route_ids: Iterable[int] | None = None) -> DataFrame:
    """Priced offers observed in the local report window, with their journey's departure."""
    offers, journeys = _history(spark, root)
    return A.price_observations(offers, journeys, start, end, route_ids)


def days_in_advance_job(spark: SparkSession, root: str) -> DataFrame:
    """Report observations with whole days before departure."""
    return A.days_in_advance(price_observations_job(spark, root)).select(
        "journey", "offer_date", "days_in_advance", "price"
    )


def price_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Each journey's (lead time, price) points, ascending."""
    return A.price_series(A.days_in_advance(price_observations_job(spark, root)))


def route_labels_job(spark: SparkSession, root: str, route_ids: Iterable[int] | None = None) -> DataFrame:
    """Origin and destination names per route."""
    pin_utc(spark)
    return A.route_labels(read_table(spark, root, "route_dim"), read_table(spark, root, "station_dim"), route_ids)


def coverage_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per route: offers, UTC date range, journeys and station names of the report window."""
    return A.coverage_summary(price_observations_job(spark, root), route_labels_job(spark, root))


def price_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per route: journeys, observations, price range and lead-time range of the report window."""
    return A.price_summary(A.days_in_advance(price_observations_job(spark, root)))


@dataclass
class PriceReport:
    """One route's price development: observations, per-journey series, coverage and summary."""

    observations: DataFrame
    series: DataFrame
    coverage: DataFrame
    summary: DataFrame

    def summary_lines(self) -> list[str]:
        """What a reader of the report is told; empty when there are no observations."""
        rows = self.summary.collect()
        cov = self.coverage.collect()
        if not rows:
            return []
        s, c = rows[0], cov[0]
        return [
            f"{c['origin_name']} - {c['destination_name']}: {s['n_obs']} prices of {s['n_journeys']} journeys, "
            f"seen {c['first_date']} to {c['last_date']}",
            f"Fares {s['price_range']}, booked {s['min_days']}-{s['max_days']} days ahead",
        ]


def price_report(offers: DataFrame, journeys: DataFrame, routes: DataFrame, stations: DataFrame,
                 route_id: int = REPORT_ROUTE, start: str = A.REPORT_START, end: str = A.REPORT_END,
                 tz: str = LOCAL_TZ) -> PriceReport:
    obs = A.days_in_advance(A.price_observations(offers, journeys, start, end, [route_id], tz))
    labels = A.route_labels(routes, stations, [route_id])
    return PriceReport(obs, A.price_series(obs), A.coverage_summary(obs, labels), A.price_summary(obs))


def price_development_report_job(spark: SparkSession, root: str, route_id: int = REPORT_ROUTE,
                                 start: str = A.REPORT_START, end: str = A.REPORT_END) -> DataFrame:
    """Each observation of one route's window with its lead time, route names and the summary figures.

    The coverage and summary lines are logged at level INFO.

    The summary is one row per route, here a single row, joined on the route.
    """
    offers, journeys = _history(spark, root)
    report = price_report(offers, journeys, read_table(spark, root, "route_dim"),
                          read_table(spark, root, "station_dim"), route_id, start, end)
    if LOG.isEnabledFor(logging.INFO):
        LOG.info("\n".join(report.summary_lines()) or "No prices were seen for this route in this window.")
    routes = read_table(spark, root, "route_dim").where(F.col("id") == route_id).select(
        F.col("id").alias("route"), "origin", "destination"
    )
    stations = read_table(spark, root, "station_dim")
    names = (
        routes.join(stations.select(F.col("id").alias("origin"), F.col("name").alias("origin_name")), "origin", "left")
        .join(stations.select(F.col("id").alias("destination"), F.col("name").alias("destination_name")), "destination", "left")
        .select("route", "origin_name", "destination_name")
    )
    summary = report.summary.select("route", "n_journeys", "n_obs", "min_price", "max_price", "min_days", "max_days")
    return (
        report.observations.join(names, "route", "inner")
        .join(summary, "route", "inner")
        .select("journey", F.col("offer_date").alias("date"), "days_in_advance", "price", "currency",
                "origin_name", "destination_name", "n_journeys", "n_obs", "min_price", "max_price",
                "min_days", "max_days")
    )


def lead_time_price_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Typical price per route, currency and days before departure."""
    return A.lead_time_price_curve(*_history(spark, root))


def best_booking_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Lead time with the lowest mean EUR fare per route."""
    return A.best_booking_day(lead_time_price_curve_job(spark, root))


def cheapest_observation_per_journey_job(spark: SparkSession, root: str) -> DataFrame:
    return A.cheapest_observation_per_journey(*_history(spark, root))


def price_change_events_job(spark: SparkSession, root: str) -> DataFrame:
    return A.price_change_events(*_history(spark, root))


def unpriced_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return A.unpriced_transitions(*_history(spark, root))


def vanished_journeys_job(spark: SparkSession, root: str) -> DataFrame:
    return A.vanished_journeys(*_history(spark, root))


def departure_hour_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return A.departure_hour_profile(*_history(spark, root))


def route_duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return A.route_duration_stats(read_table(spark, root, "journey_hist"))


def price_by_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return A.price_by_transfers(*_history(spark, root))


def product_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return A.product_mix(*_history(spark, root))


def currency_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return A.currency_mix(*_history(spark, root))


def offers_per_journey_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return A.offers_per_journey_histogram(*_history(spark, root))


def route_activity_job(spark: SparkSession, root: str) -> DataFrame:
    offers, journeys = _history(spark, root)
    return A.route_activity(read_table(spark, root, "route_dim"), journeys, offers)


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_price_quantiles(*_history(spark, root))


def offer_sample_by_route_job(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    offers, journeys = _history(spark, root)
    return A.offer_sample_by_route(offers, journeys, fraction, seed)


def fare_anomaly_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Priced observations with their group's median and MAD, and whether the price is unusual."""
    from farewatch.operators.models import fare_anomaly_flags

    return fare_anomaly_flags(*_history(spark, root))


def price_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each journey's predicted price at every lead day still ahead of its latest observation."""
    from farewatch.operators.models import price_forecast

    return price_forecast(*_history(spark, root))


def fare_curve_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Journeys grouped by the shape of their relative price-versus-lead-time curve."""
    from farewatch.operators.models import fare_curve_clusters

    assigned, _ = fare_curve_clusters(*_history(spark, root))
    return assigned


def price_spread_by_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Fare spread per run, route, local travel date and currency."""
    return A.price_spread_by_run(*_history(spark, root))


def route_price_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Routes ranked per local travel date by median fare per planned travel hour."""
    return A.route_price_ranking(*_history(spark, root))


def _stored_and_new_fares(spark: SparkSession, root: str, fields=("price", "currency")) -> tuple[DataFrame, DataFrame]:
    """Stored offers with their journey key, and those that the landed pages add. Nothing is written.

    Payloads are read only if ``changes``, the changes of trains, is among the ``fields``.
    """
    offers, journeys = _history(spark, root)
    keys = journeys.select(F.col("id").alias("journey"), *JOURNEY_KEY)
    changes = train_changes(F.col("raw_response"))
    stored = offers.withColumn("changes", changes).join(keys, "journey").select(*JOURNEY_KEY, "date", *fields)
    landed = N.project_offers(N.assess(read_table(spark, root, "search_pages"))).withColumn("changes", changes)
    return stored, new_fares(landed, stored, fields)


def _all_fares(spark: SparkSession, root: str, fields=("price", "currency")) -> DataFrame:
    stored, new = _stored_and_new_fares(spark, root, fields)
    return stored.unionByName(new)


def journey_price_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Per route and currency, a chained index of like-for-like fare changes from run to run."""
    return M.journey_price_index(_all_fares(spark, root))


def buy_or_wait_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Per route, currency and lead time, what waiting would have brought after each observed fare."""
    return M.buy_or_wait(_all_fares(spark, root))


def split_ticket_savings_job(spark: SparkSession, root: str) -> DataFrame:
    """Journeys whose latest fare is above that of two tickets by way of another station."""
    fares = latest_prices(_all_fares(spark, root)).withColumnRenamed("latest_price", "price")
    return M.split_tickets(fares, read_table(spark, root, "route_dim"))


def longer_ticket_savings_job(spark: SparkSession, root: str) -> DataFrame:
    """Journeys whose latest fare is above that of a ticket to a station further on, left early."""
    fares = _all_fares(spark, root, ("price", "currency", "changes"))
    return M.longer_tickets(fares, read_table(spark, root, "route_dim"))


def fare_level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a route's fares moved to another level for good."""
    return fare_level_shifts(_all_fares(spark, root))


def fare_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Each journey's fare as it stood at the daily search's lead times, as far as offers are known."""
    checkpoint_root(spark)
    fares = _all_fares(spark, root).checkpoint()
    return FS.fare_as_of(fares, fares.agg(F.max("date")).first()[0])


def sold_out_survival_job(spark: SparkSession, root: str) -> DataFrame:
    """Per route, the estimated share of journeys that still have a fare at each lead time."""
    return FS.sold_out_survival(_all_fares(spark, root))


def fare_summary_store_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Summarise stored fares and then the landed ones by day, and answer every week from the summaries."""
    summaries = FareSummaryStore(spark, folder or scratch_path(spark, "fare-summaries"))
    for batch_id, fares in enumerate(_stored_and_new_fares(spark, root)):
        summaries.add(fares, batch_id)
    return fare_windows(summaries.summaries())


def earliest_arrival_job(spark: SparkSession, root: str, route_id: int = REPORT_ROUTE) -> DataFrame:
    """How early every station can be reached from the origin of a route, changing between any landed trains."""
    pin_utc(spark)
    routes = read_table(spark, root, "route_dim").where(F.col("id") == route_id)
    source = routes.agg(F.min("origin")).first()[0]
    return C.earliest_arrival(C.landed_rides(read_table(spark, root, "search_pages")), source)


def search_budget_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """The searches that a daily run should make first, within the provider's request limit."""
    pages, routes = (read_table(spark, root, name) for name in ("search_pages", "route_dim"))
    return search_budget_plan(_all_fares(spark, root), pages, routes)
