"""Health of the landing: copies, delays, paging depth, reject counts and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.schemas import JOURNEY_KEY, PAGE_KEY, SEARCH_KEY


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Pages landed more than once: copies, distinct landings, whether all copies are equal.

    Keys are counted first (small rows, combined map-side); only pages with
    copies are then read in full to compare contents exactly.
    """
    multi = pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*PAGE_KEY)
    content = F.struct("error", "body")
    return pages.join(multi, PAGE_KEY, "left_semi").groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("landed_at").alias("n_landings"),
        (F.min(content) == F.max(content)).alias("same_content"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def late_landings(pages: DataFrame, min_delay_h: int = 24) -> DataFrame:
    """Searches whose first page landed at least ``min_delay_h`` hours after the run started."""
    per = pages.groupBy(*SEARCH_KEY).agg(
        F.min("landed_at").alias("first_landed"), F.countDistinct("page_no").alias("n_pages")
    )
    delay = F.floor((F.unix_seconds("first_landed") - F.col("scrape_ts")) / 3600)
    return per.select(*SEARCH_KEY, delay.alias("delay_h"), "n_pages").where(F.col("delay_h") >= min_delay_h)


def search_page_depth(pages: DataFrame, assessed: DataFrame) -> DataFrame:
    """Per route: searches by number of pages needed (stop page + 1, else the landed pages)."""
    landed = pages.groupBy(*SEARCH_KEY).agg(F.countDistinct("page_no").alias("n_landed"))
    stops = assessed.groupBy(*SEARCH_KEY).agg(F.min("stop_page").alias("stop_page"))
    depth = F.coalesce(F.col("stop_page").cast("bigint") + 1, F.col("n_landed"))
    return (
        landed.join(stops, SEARCH_KEY, "left")
        .groupBy("route", depth.alias("depth"))
        .agg(F.count(F.lit(1)).alias("n_searches"))
    )


def reject_breakdown(rejects: DataFrame) -> DataFrame:
    """Reject counts by run, route, scope and reason."""
    return rejects.groupBy("scrape_ts", "route", "scope", "reason").agg(F.count(F.lit(1)).alias("n_rejects"))


def run_health(runs: DataFrame, calendar: DataFrame, pages: DataFrame, assessed: DataFrame) -> DataFrame:
    """Per run: searches planned and landed, distinct pages, failed searches, accepted journeys."""
    planned = calendar.groupBy("scrape_ts").agg(F.count(F.lit(1)).alias("n_planned"))
    landed = pages.groupBy("scrape_ts").agg(
        F.countDistinct("route", "travel_date").alias("n_landed"),
        F.countDistinct("route", "travel_date", "page_no").alias("n_pages"),
    )
    outcome = assessed.groupBy("scrape_ts").agg(
        F.countDistinct(F.when(F.col("is_first_fatal"), F.struct("route", "travel_date"))).alias("n_failed"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("n_accepted"),
    )
    zero = F.lit(0).cast("bigint")
    return runs.select("scrape_ts", "debug").join(planned, "scrape_ts", "left").join(landed, "scrape_ts", "left").join(
        outcome, "scrape_ts", "left"
    ).select(
        "scrape_ts", "debug",
        *[F.coalesce(c, zero).alias(c) for c in ["n_planned", "n_landed", "n_pages", "n_failed", "n_accepted"]],
    )


def itinerary_conflicts(candidates: DataFrame) -> DataFrame:
    """Journey keys whose accepted results carry different slimmed legs (merged into one journey)."""
    legs = F.to_json(F.try_variant_get(F.try_parse_json("raw_response"), "$.legs", "variant"))
    return (
        candidates.groupBy(*JOURNEY_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(F.coalesce(legs, F.lit(""))).alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )


def approx_distinct_journeys(candidates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (departure, arrival) per route."""
    return candidates.groupBy("route").agg(
        F.approx_count_distinct(F.xxhash64("departure", "arrival"), rsd).cast("bigint").alias("est_journeys")
    )
