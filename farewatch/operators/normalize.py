"""From landed result pages to accepted offer candidates and rejects.

A *search* is ``(scrape_ts, route, travel_date)``; its items are the journeys
of its pages in ``(page_no, pos)`` order. The real search loop pages until a
page holds a journey arriving at or after the local cutoff, and the first
fatal item ends it. Here that loop becomes per-search window aggregates, so
the whole step costs one shuffle of the pages on the search key: page-copy
deduplication (page key contains the search key) and every per-search rule
reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions import payload as P
from farewatch.functions.timefuncs import instant_seconds, wall_time_epoch
from farewatch.schemas import ITEM_KEY, PAGE_KEY, SEARCH_KEY
from farewatch.session import LOCAL_TZ

CUTOFF = (20, 15)
MESSAGE_LIMIT = 1800


def _search_window():
    return Window.partitionBy(*SEARCH_KEY)


def first_copies(pages: DataFrame) -> DataFrame:
    """One row per page key: the copy that landed first.

    Pages are hash-partitioned on the search key first; the page-key
    aggregate and all later per-search windows reuse that partitioning.
    Copies landed at the same instant are told apart by a content hash, so
    the pick is deterministic.
    """
    staged = pages.repartition(*SEARCH_KEY)
    pick = F.min_by(
        F.struct("error", "body", "landed_at"),
        F.struct("landed_at", F.xxhash64("error", "body")),
    )
    return staged.groupBy(*PAGE_KEY).agg(pick.alias("c")).select(*PAGE_KEY, "c.*")


def explode_journeys(pages: DataFrame) -> DataFrame:
    """One row per journey of a landed page, with its 0-based position.

    A page with an error, a null body, invalid JSON or no ``journeys`` array
    stays as one placeholder row (``failed`` true, ``pos`` null) so the search
    can be ended there. A page with an empty array gives no row.
    Columns: page key, ``pos``, ``failed``, ``error``, ``body_state``,
    ``journey`` (VARIANT).
    """
    pages = first_copies(pages)
    # Parse each body once; the separate projection keeps the parse from being repeated.
    parsed = pages.select(*PAGE_KEY, "error", "body", F.try_parse_json("body").alias("doc"))
    journeys = P.vget(F.col("doc"), "$.journeys", "array<variant>")
    shaped = parsed.select(
        *PAGE_KEY,
        "error",
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("doc").isNull(), F.lit("invalid_json"))
        .when(journeys.isNull(), F.lit("no_journeys"))
        .alias("body_state"),
        journeys.alias("journeys"),
    ).withColumn("failed", F.col("body_state").isNotNull())
    items = F.when(F.col("failed"), F.array(F.lit(None).cast("variant"))).otherwise(F.col("journeys"))
    return shaped.select(
        *PAGE_KEY, "error", "body_state", "failed", F.posexplode(items).alias("pos", "journey")
    ).withColumn("pos", F.when(F.col("failed"), F.lit(None)).otherwise(F.col("pos")).cast("int"))


def journey_endpoints(items: DataFrame) -> DataFrame:
    """Departure of the first leg and arrival of the last, before walks are removed.

    Adds ``legs``, ``n_legs``, ``departure``, ``arrival`` (floored epoch
    seconds, null when absent or unparseable) and ``final_arrival_text``.
    """
    legs = P.journey_legs(F.col("journey"))
    first_leg = F.try_element_at(legs, F.lit(1))
    last_leg = F.try_element_at(legs, F.lit(-1))
    final_text = P.vget(last_leg, "$.plannedArrival", "string")
    return items.select(
        "*",
        legs.alias("legs"),
        F.size(legs).alias("n_legs"),
        instant_seconds(P.vget(first_leg, "$.plannedDeparture", "string")).alias("departure"),
        instant_seconds(final_text).alias("arrival"),
        final_text.alias("final_arrival_text"),
    )


def _order_key() -> Column:
    # Failed placeholders have no position; they sort before any item of their page.
    return F.struct(F.col("page_no"), F.coalesce(F.col("pos"), F.lit(-1)).alias("pos"))


def assess(pages: DataFrame, cutoff=CUTOFF, tz: str = LOCAL_TZ) -> DataFrame:
    """Every item of every search with the flags of the paging loop.

    ``late``: not arriving (parsed) strictly before the cutoff on the travel
    date. ``stop_page``: lowest page holding a late item. ``fatal_reason``: a
    failed page, empty legs, a null final arrival, or an on-time journey with
    a ride leg missing a station. ``in_scope``: page at most the stop page.
    ``kept``: in scope, before the first in-scope fatal item, not late.
    ``accepted``: kept with a departure. ``first_fatal``: the in-scope fatal
    item that ends the search.
    """
    rows = journey_endpoints(explode_journeys(pages))
    cutoff_epoch = wall_time_epoch(F.col("travel_date"), cutoff[0], cutoff[1], tz)
    legs = F.col("legs")
    late = ~F.col("failed") & ~F.coalesce(F.col("arrival") < F.col("cutoff"), F.lit(False))
    fatal_reason = (
        F.when(F.col("failed"), F.lit("page_failed"))
        .when(F.coalesce(F.col("n_legs"), F.lit(0)) == 0, F.lit("empty_legs"))
        .when(F.col("final_arrival_text").isNull(), F.lit("null_arrival"))
        .when(~F.col("late") & F.exists(legs, P.ride_lacks_station), F.lit("missing_station"))
    )
    order = _order_key()
    fatal = F.col("fatal_reason").isNotNull()
    flagged = (
        rows.withColumn("cutoff", cutoff_epoch)
        .withColumn("late", late)
        .withColumn("fatal_reason", fatal_reason)
        .drop("legs")  # The windows sort whole searches; the legs are taken from the journey again after them.
        .withColumn("stop_page", F.min(F.when(F.col("late"), F.col("page_no"))).over(_search_window()))
        .withColumn("in_scope", F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page")))
        .withColumn("first_fatal_any", F.min(F.when(fatal, order)).over(_search_window()))
        .withColumn("first_fatal", F.min(F.when(fatal & F.col("in_scope"), order)).over(_search_window()))
    )
    before = F.col("first_fatal").isNull() | (order < F.col("first_fatal"))
    kept = F.col("in_scope") & before & ~F.col("failed") & ~F.col("late")
    return (
        flagged.withColumn("legs", P.journey_legs(F.col("journey")))
        .withColumn("before_any_fatal", F.col("first_fatal_any").isNull() | (order < F.col("first_fatal_any")))
        .withColumn("is_first_fatal", fatal & F.col("in_scope") & (order == F.col("first_fatal")))
        .withColumn("kept", kept)
        .withColumn("accepted", kept & F.col("departure").isNotNull())
    )


def abort_on_invalid(assessed: DataFrame) -> DataFrame:
    """Items before the first fatal item of their search; paging not applied."""
    return assessed.where(F.col("before_any_fatal") & ~F.col("failed"))


def paging_stop(assessed: DataFrame) -> DataFrame:
    """Non-failed items on pages up to and including the first page holding a late item."""
    return assessed.where(~F.col("failed") & F.col("in_scope"))


def arrival_cutoff(assessed: DataFrame) -> DataFrame:
    """Non-failed items arriving strictly before the cutoff (checked alone)."""
    return assessed.where(~F.col("failed") & ~F.col("late"))


def slim_legs(assessed: DataFrame) -> DataFrame:
    """Adds ``rides``: legs without walks, stations cut to ``{id}``; ``n_rides``; ``ride_station_ids``."""
    rides = P.ride_legs(F.col("legs"))
    return (
        assessed.where(~F.col("failed"))
        .withColumn("rides", rides)
        .withColumn("n_rides", F.size("rides"))
        .withColumn("ride_station_ids", P.ride_station_ids(F.col("rides")))
    )


def stage(assessed: DataFrame) -> DataFrame:
    """Flags plus offer fields of each item, without the parsed payload.

    Offer fields (``date``, ``price``, ``currency``, ``token``,
    ``raw_response``) are filled for accepted items only. This is the slim
    shape that downstream steps share and that is worth checkpointing.
    """
    j = F.col("journey")
    acc = F.col("accepted")
    rides = P.ride_legs(F.col("legs"))
    return assessed.select(
        *ITEM_KEY, "accepted", "kept", "failed", "is_first_fatal", "fatal_reason", "error", "body_state",
        "departure", "arrival",
        F.col("scrape_ts").alias("date"),
        F.when(acc, P.vget(j, "$.price.amount", "double")).alias("price"),
        F.when(acc, P.vget(j, "$.price.currency", "string")).alias("currency"),
        F.when(acc, P.vget(j, "$.refreshToken", "string")).alias("token"),
        F.when(acc, P.slim_journey_json(j, rides)).alias("raw_response"),
    )


def project_offers(assessed: DataFrame) -> DataFrame:
    """Accepted items shaped as offer candidates.

    ``date`` is the run stamp; ``price``/``currency`` come from ``price`` and
    are null when it is null or absent; ``token`` is the refresh token;
    ``raw_response`` is the slimmed journey as JSON. Takes the output of
    :func:`assess` or of :func:`stage`.
    """
    staged = assessed if "raw_response" in assessed.columns else stage(assessed.where("accepted"))
    return staged.where("accepted").select(
        *ITEM_KEY, "departure", "arrival", "date", "price", "currency", "token", "raw_response"
    )


_DESCRIPTIONS = {
    "empty_legs": "journey has no legs",
    "null_arrival": "final leg has no planned arrival",
    "missing_station": "ride leg without origin or destination",
    "bad_departure": "first leg has no parseable planned departure",
}
_PAGE_DESCRIPTIONS = {
    "no_body": "page has no body",
    "invalid_json": "page body is not valid JSON",
    "no_journeys": "page body has no journeys array",
}


def _described(col: Column, table: dict) -> Column:
    out = None
    for k, text in table.items():
        out = (F.when(col == k, F.lit(text)) if out is None else out.when(col == k, F.lit(text)))
    return out


def ingest_rejects(assessed: DataFrame) -> DataFrame:
    """The alert table: at most one failed search per search, plus rows without a departure.

    Takes the output of :func:`assess` or of :func:`stage`.
    """
    page_msg = F.coalesce(F.col("error"), _described(F.col("body_state"), _PAGE_DESCRIPTIONS))
    search_level = assessed.where("is_first_fatal").select(
        F.lit("search").alias("scope"),
        *ITEM_KEY,
        F.col("fatal_reason").alias("reason"),
        F.when(F.col("fatal_reason") == "page_failed", page_msg)
        .otherwise(_described(F.col("fatal_reason"), _DESCRIPTIONS))
        .alias("message"),
    )
    row_level = assessed.where(F.col("kept") & F.col("departure").isNull()).select(
        F.lit("row").alias("scope"),
        *ITEM_KEY,
        F.lit("bad_departure").alias("reason"),
        F.lit(_DESCRIPTIONS["bad_departure"]).alias("message"),
    )
    return search_level.unionByName(row_level).withColumn(
        "message", F.substring("message", 1, MESSAGE_LIMIT)
    )
