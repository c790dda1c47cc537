"""Jobs over the landed result pages of a table root (``search_pages.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.operators import landing as L
from farewatch.operators import normalize as N
from farewatch.operators import payloads as P
from farewatch.schemas import ITEM_KEY
from farewatch.session import pin_utc
from farewatch.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "search_pages")


def _assessed(spark: SparkSession, root: str) -> DataFrame:
    return N.assess(_pages(spark, root))


def explode_journeys_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per journey of each landed page (first copy), failed pages as placeholders."""
    items = N.explode_journeys(_pages(spark, root))
    return items.select(*ITEM_KEY, "failed", F.to_json("journey").alias("journey_json"))


def journey_endpoints_job(spark: SparkSession, root: str) -> DataFrame:
    """Departure of the first leg and arrival of the last leg of every journey."""
    items = N.explode_journeys(_pages(spark, root)).where(~F.col("failed"))
    return N.journey_endpoints(items).select(*ITEM_KEY, "departure", "arrival", "n_legs")


def abort_on_invalid_job(spark: SparkSession, root: str) -> DataFrame:
    """Items before the first fatal item of their search."""
    return N.abort_on_invalid(_assessed(spark, root)).select(*ITEM_KEY)


def paging_stop_job(spark: SparkSession, root: str) -> DataFrame:
    """Items on pages up to the first page holding a late arrival."""
    return N.paging_stop(_assessed(spark, root)).select(*ITEM_KEY, "late")


def arrival_cutoff_job(spark: SparkSession, root: str) -> DataFrame:
    """Items arriving strictly before 20:15 local time on their travel date."""
    return N.arrival_cutoff(_assessed(spark, root)).select(*ITEM_KEY, "arrival", "cutoff")


def slim_legs_job(spark: SparkSession, root: str) -> DataFrame:
    """Ride legs of every journey, stations cut to their id."""
    return N.slim_legs(_assessed(spark, root)).select(*ITEM_KEY, "n_rides", "ride_station_ids")


def project_offers_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted journeys as offer candidates."""
    return N.project_offers(_assessed(spark, root))


def ingest_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed searches and rows without a departure."""
    return N.ingest_rejects(_assessed(spark, root))


def reject_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Reject counts by run, route, scope and reason."""
    return L.reject_breakdown(N.ingest_rejects(_assessed(spark, root)))


def duplicate_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages landed more than once."""
    return L.duplicate_pages(_pages(spark, root))


def late_landings_job(spark: SparkSession, root: str) -> DataFrame:
    """Searches that landed a day or more after their run started."""
    return L.late_landings(_pages(spark, root))


def search_page_depth_job(spark: SparkSession, root: str) -> DataFrame:
    """Searches by number of pages needed, per route."""
    pages = _pages(spark, root)
    return L.search_page_depth(pages, N.assess(pages))


def itinerary_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Journey keys whose accepted results have different itineraries."""
    return L.itinerary_conflicts(N.project_offers(_assessed(spark, root)))


def approx_distinct_journeys_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct journeys per route among accepted results."""
    return L.approx_distinct_journeys(N.project_offers(_assessed(spark, root)))


def payload_field_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the result pages with their types, and the runs in which they first and last appeared."""
    return P.payload_field_drift(_pages(spark, root))
