"""Jobs on the station and route tables and the search plan."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.operators import landing as L
from farewatch.operators import normalize as N
from farewatch.operators import plan as PL
from farewatch.operators import routes as R
from farewatch.operators import stations as S
from farewatch.operators.station_names import similar_names
from farewatch.session import pin_utc, scratch_path
from farewatch.sources.tables import TableStore, read_table, scan_routes

LOG = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, name)


# Stations.

def missing_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """Wanted station names with no exact stored equal."""
    return S.missing_stations(_t(spark, root, "station_terms"), _t(spark, root, "station_dim"))


def resolve_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """Each wanted name with the provider's first stop candidate."""
    return S.resolve_stations(_t(spark, root, "station_terms"), _t(spark, root, "location_hits"))


def upsert_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """The station table after the upsert, or unchanged when a name would clash."""
    stations = _t(spark, root, "station_dim")
    resolved = S.resolved_missing(_t(spark, root, "station_terms"), _t(spark, root, "location_hits"), stations)
    table, _ = S.upsert_stations(stations, resolved)
    return table


def station_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations resolved for the bootstrap, with the search term where it differs.

    They are listed also if a name clash keeps all of them from being stored, so that the clash can be seen.
    """
    stations = _t(spark, root, "station_dim")
    resolved = S.resolved_missing(_t(spark, root, "station_terms"), _t(spark, root, "location_hits"), stations)
    return S.station_aliases(resolved)


def station_bootstrap_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Resolve missing names, upsert, write the new snapshot and return it.

    A clash leaves the stored table as it was. Running twice gives the same table.
    """
    store = TableStore(spark, store_root or scratch_path(spark, "station-store"))
    store.create("stations")
    if store.read("stations").limit(1).count() == 0:
        store.write("stations", _t(spark, root, "station_dim"))
    stations = store.read("stations")
    resolved = S.resolved_missing(_t(spark, root, "station_terms"), _t(spark, root, "location_hits"), stations)
    table, applied = S.upsert_stations(stations, resolved)
    if applied:
        store.write("stations", table)
        if LOG.isEnabledFor(logging.INFO):
            LOG.info("Stations saved: %s", "; ".join(
                r["name"] + (f" (searched as {r['search']})" if r["search"] != r["name"] else "")
                for r in resolved.select("search", "name").distinct().orderBy("name", "search").collect()
            ))
    return store.read("stations")


def station_name_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Wanted names that are not stored, with the stored stations of nearly equal name."""
    terms, stations = (_t(spark, root, name) for name in ("station_terms", "station_dim"))
    return similar_names(S.missing_stations(terms, stations), stations)


def station_renames_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored stations whose provider name changed."""
    return S.station_renames(_t(spark, root, "station_dim"), _t(spark, root, "location_hits"))


# Routes.

def _rules(spark: SparkSession, root: str) -> DataFrame:
    return R.rule_routes(_t(spark, root, "station_dim"), _t(spark, root, "pair_rules"), _t(spark, root, "hub_rules"))


def route_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return R.route_pairs(_t(spark, root, "station_dim"), _t(spark, root, "pair_rules"))


def route_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    return R.route_fanout(_t(spark, root, "station_dim"), _t(spark, root, "hub_rules"))


def insert_routes_job(spark: SparkSession, root: str) -> DataFrame:
    """New rule routes with ids and the number inserted."""
    return R.insert_routes(_t(spark, root, "route_dim"), _rules(spark, root))


def route_network_build_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Append new rule routes to the stored routes and return all routes with ``is_new``."""
    store = TableStore(spark, store_root or scratch_path(spark, "route-store"))
    store.create("routes")
    if store.read("routes").limit(1).count() == 0:
        store.write("routes", _t(spark, root, "route_dim"))
    before = store.read("routes")
    new = R.insert_routes(before, _rules(spark, root))
    store.write("routes", new.select("id", "origin", "destination"))
    if LOG.isEnabledFor(logging.INFO):
        LOG.info("Routes added: %d", new.count())
    new_ids = new.select("id", F.lit(True).alias("is_new"))
    return store.read("routes").join(new_ids, "id", "left").select(
        "id", "origin", "destination", F.coalesce("is_new", F.lit(False)).alias("is_new")
    )


def rule_route_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return R.rule_route_gaps(_rules(spark, root), _t(spark, root, "route_dim"))


def station_degree_job(spark: SparkSession, root: str) -> DataFrame:
    return R.station_degree(_t(spark, root, "station_dim"), _t(spark, root, "route_dim"))


def route_reachability_job(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Fewest hops from the origin of route 1 (or ``source``) to every reachable station."""
    routes = _t(spark, root, "route_dim")
    if source is None:
        first = routes.where(F.col("id") == 1).select("origin").first()
        if first is None:
            return spark.createDataFrame([], "station string, hops int")
        source = first[0]
    return R.route_reachability(routes, source)


def scan_routes_job(spark: SparkSession, root: str, route_ids: Iterable[int] | None = None) -> DataFrame:
    return scan_routes(_t(spark, root, "route_dim"), route_ids)


# Search plan.

def search_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return PL.search_calendar(_t(spark, root, "route_dim"), _t(spark, root, "scrape_runs"))


def search_windows_job(spark: SparkSession, root: str) -> DataFrame:
    routes = _t(spark, root, "route_dim")
    return PL.search_windows(PL.search_calendar(routes, _t(spark, root, "scrape_runs")), routes)


def missed_searches_job(spark: SparkSession, root: str) -> DataFrame:
    calendar = search_calendar_job(spark, root)
    return PL.missed_searches(calendar, _t(spark, root, "search_pages"))


def run_health_job(spark: SparkSession, root: str) -> DataFrame:
    runs = _t(spark, root, "scrape_runs")
    pages = _t(spark, root, "search_pages")
    calendar = PL.search_calendar(_t(spark, root, "route_dim"), runs)
    return L.run_health(runs, calendar, pages, N.assess(pages))
