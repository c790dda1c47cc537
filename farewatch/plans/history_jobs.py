"""Jobs that maintain or check the stored journey and offer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.operators import history as H
from farewatch.operators import normalize as N
from farewatch.operators import payloads as P
from farewatch.operators.audit import check_constraints
from farewatch.plans.ingest import ingest_pages, stage_pages
from farewatch.schemas import ITEM_KEY, JOURNEY_KEY
from farewatch.session import pin_utc, scratch_path
from farewatch.sources.tables import TableStore, read_table, seed_store, write_table

DEBUG_ROUTES = [1]


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return N.project_offers(stage_pages(read_table(spark, root, "search_pages")))


def insert_journeys_job(spark: SparkSession, root: str) -> DataFrame:
    """Journeys the landed pages add to the stored history, with the first token seen."""
    new = H.insert_journeys(_candidates(spark, root), read_table(spark, root, "journey_hist"))
    return new.select(*JOURNEY_KEY, "token")


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """New journeys numbered above the stored maximum in first-seen order."""
    journeys = read_table(spark, root, "journey_hist")
    new = H.assign_journey_ids(H.insert_journeys(_candidates(spark, root), journeys), journeys)
    return new.select("id", *JOURNEY_KEY)


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    journeys = read_table(spark, root, "journey_hist")
    candidates = _candidates(spark, root)
    new = H.assign_journey_ids(H.insert_journeys(candidates, journeys), journeys)
    return H.resolve_journey_ids(candidates, journeys, new)


def resolve_journey_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted candidate with its stored or new journey id."""
    return _resolved(spark, root).select(*ITEM_KEY, "journey")


def insert_offers_job(spark: SparkSession, root: str) -> DataFrame:
    """Offers the landed pages add: first of a run wins, stored offers win."""
    new = H.insert_offers(_resolved(spark, root), read_table(spark, root, "offer_hist"))
    return new.select("journey", "date", "price", "currency")


def daily_fare_ingest_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Run the whole ingest of ``search_pages`` into a store seeded with the root's history.

    Returns the offers it added with their journey key and ``new_journey``.
    """
    pin_utc(spark)
    store = TableStore(spark, store_root or scratch_path(spark, "fare-store"))
    seed_store(spark, root, store)
    result = ingest_pages(read_table(spark, root, "search_pages"), store)
    return result.offers_added()


def debug_route_probe_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest of the debug runs alone, against empty stored tables: the probe's offers per run."""
    pin_utc(spark)
    runs = read_table(spark, root, "scrape_runs").where(F.col("debug")).select("scrape_ts")
    pages = read_table(spark, root, "search_pages").join(runs, "scrape_ts", "left_semi")
    pages = pages.where(F.col("route").isin(DEBUG_ROUTES))
    candidates = N.project_offers(N.assess(pages))
    firsts = candidates.groupBy(*JOURNEY_KEY, "scrape_ts").agg(
        F.min_by(F.struct("price", "currency"), F.struct(*ITEM_KEY)).alias("f")
    )
    return firsts.select(*JOURNEY_KEY, "scrape_ts", "f.price", "f.currency")


def replayed_search_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted results of re-landed searches of stored runs that the history lacks."""
    pin_utc(spark)
    offers = read_table(spark, root, "offer_hist")
    journeys = read_table(spark, root, "journey_hist")
    stored_runs = offers.select(F.col("date").alias("scrape_ts")).distinct()
    pages = read_table(spark, root, "search_pages").join(stored_runs, "scrape_ts", "left_semi")
    keys = N.project_offers(N.assess(pages)).select("scrape_ts", *JOURNEY_KEY).distinct()
    known = keys.join(journeys.select(F.col("id").alias("journey"), *JOURNEY_KEY), JOURNEY_KEY, "left")
    have = offers.select("journey", F.col("date").alias("scrape_ts"))
    return known.join(have, ["journey", "scrape_ts"], "left_anti").select(
        "scrape_ts", *JOURNEY_KEY, F.col("journey").isNotNull().alias("journey_known")
    )


def _stored(spark: SparkSession, root: str) -> dict:
    names = {"stations": "station_dim", "routes": "route_dim", "journeys": "journey_hist", "offers": "offer_hist"}
    return {k: read_table(spark, root, v) for k, v in names.items()}


def stored_history_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Every key, not-null and reference violation in the four stored tables."""
    pin_utc(spark)
    return check_constraints(_stored(spark, root))


def check_constraints_job(spark: SparkSession, root: str, tables=("stations", "routes", "journeys", "offers")) -> DataFrame:
    """The same rules applied to a chosen set of the stored tables."""
    pin_utc(spark)
    stored = _stored(spark, root)
    return check_constraints({k: v for k, v in stored.items() if k in tables})


def write_table_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the delivered offers into an empty offers table and read it back."""
    pin_utc(spark)
    store = TableStore(spark, store_root or scratch_path(spark, "offer-table"))
    store.create("offers")
    back = write_table(store, "offers", read_table(spark, root, "offer_hist"))
    return back.drop("obs_date")


def compact_offers(offers: DataFrame, folder: str) -> DataFrame:
    """Write ``offers`` below ``folder`` with each journey's itineraries kept once, and return the itineraries.

    ``offers`` there has the payloads without their legs, ``itineraries`` the legs. Both are
    read back, and an error is raised unless they give back every offer.
    """
    spark = offers.sparkSession
    split = P.split_itineraries(offers)
    P.itineraries(split).write.parquet(f"{folder}/itineraries")
    split.drop("legs").write.parquet(f"{folder}/offers")
    kept = spark.read.parquet(f"{folder}/itineraries")
    if P.content_sum(P.restore_offers(spark.read.parquet(f"{folder}/offers"), kept)) != P.content_sum(offers):
        raise RuntimeError(f"the tables below {folder} do not give back all offers")
    return kept


def offer_payload_compaction_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rewrite the stored offers so that each itinerary of a journey is kept once."""
    pin_utc(spark)
    kept = compact_offers(read_table(spark, root, "offer_hist"), folder or scratch_path(spark, "compact-offers"))
    return kept.select("journey", "first_date", "last_date", "n_offers", "legs")
