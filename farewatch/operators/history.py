"""Appending to the journey and offer history.

*First* means the lowest ``(scrape_ts, route, travel_date, page_no, pos)``,
the order in which the search loop met the items. Stored rows always beat
incoming ones. Ids grow above the current maximum and never change.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.schemas import ITEM_KEY, JOURNEY_KEY
from farewatch.session import checkpoint_root

_ORDER = "_first"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in a partition in its low 33 bits


def _first_order() -> Column:
    return F.struct(*[F.col(c) for c in ITEM_KEY])


def insert_journeys(candidates: DataFrame, journeys: DataFrame) -> DataFrame:
    """New journeys: one per ``(route, departure, arrival)`` absent from ``journeys``.

    The first candidate's token is kept; itineraries with equal times are one
    journey. Carries ``_first``, the first candidate's item key, for ids.
    """
    firsts = candidates.groupBy(*JOURNEY_KEY).agg(
        F.min_by(F.struct("token", _first_order().alias(_ORDER)), _first_order()).alias("f")
    )
    new = firsts.join(journeys.select(*JOURNEY_KEY), JOURNEY_KEY, "left_anti")
    return new.select(*JOURNEY_KEY, "f.token", F.col("f." + _ORDER).alias(_ORDER))


def max_id(existing: DataFrame, id_col: str = "id") -> int:
    """Largest stored id, 0 for an empty table (one scalar to the driver)."""
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(
    rows: DataFrame,
    order: Sequence[Column | str],
    start_after: int,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Give ``rows`` ids ``start_after + 1, + 2, ...`` without gaps, increasing in ``order``.

    ``order`` must be unique per row. Rows are range-partitioned and sorted on
    it, numbered within each partition and frozen by a checkpoint; each
    partition then adds the row count of the partitions before it. Only one
    count per partition meets in a single place, never the rows themselves.
    Without ``partitions``, their number follows the size of the rows.
    """
    checkpoint_root(rows.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        rows.repartitionByRange(*([partitions] if partitions else []), *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    sizes = dict(map(tuple, numbered.groupBy(part).count().collect()))
    # The last id before each partition, so that numbering needs no join however often the rows are read.
    before = list(accumulate((sizes.get(k, 0) for k in range(max(sizes, default=0))), initial=start_after))
    local = F.col("_rid") - F.shiftleft(part, _LOCAL_BITS)
    last = F.element_at(F.lit(before), part.cast("int") + 1)
    return numbered.withColumn(id_col, (last + local + 1).cast("bigint")).drop("_rid")


def assign_journey_ids(new_journeys: DataFrame, journeys: DataFrame, last_id: int | None = None) -> DataFrame:
    """New journeys numbered above the stored maximum in the order of their first candidate.

    ``last_id`` is that maximum; without it, the ids of ``journeys`` are scanned.
    """
    return assign_ids(new_journeys, [F.col(_ORDER)], max_id(journeys) if last_id is None else last_id)


def resolve_journey_ids(candidates: DataFrame, journeys: DataFrame, new_journeys: DataFrame) -> DataFrame:
    """Every candidate with the id of its stored or new journey (``journey``)."""
    known = journeys.select("id", *JOURNEY_KEY).unionByName(new_journeys.select("id", *JOURNEY_KEY))
    return candidates.join(known.withColumnRenamed("id", "journey"), JOURNEY_KEY, "inner")


def insert_offers(resolved: DataFrame, offers: DataFrame, dates: tuple | None = None) -> DataFrame:
    """New offers: the first candidate per ``(journey, date)`` absent from ``offers``.

    A first candidate without a price still wins over a later priced one, and
    an unchanged price is stored again for every run. When the stored offers
    carry ``obs_date`` and ``dates`` (first and last UTC date touched) is given, only
    the partitions between them are read for the anti-join.
    """
    firsts = resolved.groupBy("journey", "date").agg(
        F.min_by(
            F.struct(*JOURNEY_KEY, "price", "currency", "raw_response", _first_order().alias(_ORDER)),
            _first_order(),
        ).alias("f")
    )
    stored = offers
    if dates is not None and "obs_date" in offers.columns:
        stored = offers.where(F.col("obs_date").between(*map(F.lit, dates)))
    new = firsts.join(stored.select("journey", "date"), ["journey", "date"], "left_anti")
    return new.select("journey", "date", "f.*")


def new_fares(candidates: DataFrame, fares: DataFrame, fields: Sequence[str] = ("price", "currency")) -> DataFrame:
    """The fares that an ingest of ``candidates`` would add to ``fares`` (journey key, ``date``), without storing anything.

    By the same rules as :func:`insert_offers`, but told apart by the journey key, so that no ids are needed.
    """
    firsts = candidates.groupBy(*JOURNEY_KEY, F.col("scrape_ts").alias("date")).agg(
        F.min_by(F.struct(*fields), _first_order()).alias("f")
    )
    new = firsts.join(fares.select(*JOURNEY_KEY, "date"), [*JOURNEY_KEY, "date"], "left_anti")
    return new.select(*JOURNEY_KEY, "date", "f.*")


def assign_offer_ids(new_offers: DataFrame, offers: DataFrame, last_id: int | None = None) -> DataFrame:
    """New offers numbered like new journeys."""
    return assign_ids(new_offers, [F.col(_ORDER)], max_id(offers) if last_id is None else last_id)
