"""Navigation of landed result pages, held as VARIANT.

A page body is ``{"journeys": [...], "laterRef": ...}``; a journey has ``legs``,
``refreshToken`` and ``price``; a leg has planned times, ``walking``, ``origin``
and ``destination`` plus pass-through fields that must survive unchanged.
Parsing to VARIANT keeps every field and its JSON type, so slimming a journey
never drops data it was not asked to drop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewatch.functions.timefuncs import instant_seconds


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    """Typed field of a variant; null when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def is_missing(v: Column) -> Column:
    """True for an absent field or a JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def page_journeys(body: Column) -> Column:
    """The ``journeys`` array of a page body; null for a null, truncated or malformed body."""
    return vget(F.try_parse_json(body), "$.journeys", "array<variant>")


def journey_legs(journey: Column) -> Column:
    return vget(journey, "$.legs", "array<variant>")


def is_walk(leg: Column) -> Column:
    """A leg is a walk only when ``walking`` is true; absent or false means a ride."""
    return F.coalesce(vget(leg, "$.walking", "boolean"), F.lit(False))


def ride_lacks_station(leg: Column) -> Column:
    """A ride leg whose origin or destination is absent or null."""
    return ~is_walk(leg) & (is_missing(vget(leg, "$.origin")) | is_missing(vget(leg, "$.destination")))


def slim_leg(leg: Column) -> Column:
    """The leg with ``origin`` and ``destination`` cut down to ``{id}``; other fields unchanged."""
    fields = F.map_filter(
        F.try_variant_get(leg, "$", "map<string,variant>"),
        lambda k, _v: ~k.isin("origin", "destination"),
    )
    cut = F.create_map(
        F.lit("origin"),
        F.to_variant_object(F.struct(vget(leg, "$.origin.id").alias("id"))),
        F.lit("destination"),
        F.to_variant_object(F.struct(vget(leg, "$.destination.id").alias("id"))),
    )
    return F.map_concat(fields, cut)


def ride_legs(legs: Column) -> Column:
    """Rides only, in order, each slimmed: ARRAY<MAP<STRING, VARIANT>>."""
    return F.transform(F.filter(legs, lambda l: ~is_walk(l)), slim_leg)


def slim_journey_json(journey: Column, rides: Column) -> Column:
    """JSON of the journey with its legs replaced by the slimmed rides."""
    fields = F.map_filter(
        F.try_variant_get(journey, "$", "map<string,variant>"), lambda k, _v: k != "legs"
    )
    return F.to_json(F.map_concat(fields, F.create_map(F.lit("legs"), F.to_variant_object(rides))))


def ride_station_ids(rides: Column) -> Column:
    """Origin ids of the rides followed by the last ride's destination id."""
    origins = F.transform(rides, lambda m: vget(m["origin"], "$.id", "string"))
    last_dest = F.when(
        F.size(rides) > 0,
        F.array(vget(F.element_at(rides, -1)["destination"], "$.id", "string")),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(origins, last_dest)


def train_changes(raw_json: Column) -> Column:
    """``station, arrival`` of every leg of a stored payload but the last: where a traveller could leave early."""
    legs = journey_legs(F.try_parse_json(raw_json))
    before_last = F.slice(legs, 1, F.greatest(F.size(legs) - 1, F.lit(0)))
    return F.transform(
        before_last,
        lambda l: F.struct(
            vget(l, "$.destination.id", "string").alias("station"),
            instant_seconds(vget(l, "$.plannedArrival", "string")).alias("arrival"),
        ),
    )


def payload_products(raw_json: Column) -> Column:
    """Distinct non-null ``legs[].line.product`` values of a stored payload."""
    legs = journey_legs(F.try_parse_json(raw_json))
    products = F.transform(legs, lambda l: vget(l, "$.line.product", "string"))
    return F.array_distinct(F.filter(products, lambda p: p.isNotNull()))
