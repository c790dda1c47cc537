"""What the provider's JSON holds: the fields of landed pages, and offers stored without repeating their itinerary."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.functions.payload import journey_legs
from farewatch.schemas import PAGE_KEY

PAGES_AT_ONCE = 64  # pages whose fields are held in Python at a time


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _type_name(value: object) -> str:
    if value is None:
        return "null"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "number")


def field_types(body: str | None) -> list[tuple[str, str]]:
    """The distinct paths below the root of a JSON object, each with its types; empty for any other text."""
    try:
        root = json.loads(body or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    if not isinstance(root, dict):
        return []
    found, waiting = set(), list(root.items())
    while waiting:
        path, value = waiting.pop()
        found.add((path, _type_name(value)))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return [(path.encode("utf-8", "replace").decode(), kind) for path, kind in found]


def page_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each page, path and type, from the bodies of few pages at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            found = [(row, *field) for row, body in enumerate(part["body"]) for field in field_types(body.as_py())]
            rows, paths, types = zip(*found) if found else ((), (), ())
            keys = part.select(PAGE_KEY).take(pa.array(rows, pa.int32()))
            columns = [*keys.columns, pa.array(paths, pa.string()), pa.array(types, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*PAGE_KEY, "path", "type"])


def payload_field_drift(pages: DataFrame) -> DataFrame:
    """Every field of the result pages with its types, and the first and last run that sent it so.

    A path names the members from the root, with ``[]`` for array elements, such as
    ``journeys[].legs[].origin.id``. ``n_pages`` counts pages, not their copies. Failed
    pages and bodies that are no JSON object have no fields.
    """

    schema = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in PAGE_KEY)
    bodies = pages.where(F.col("error").isNull()).select(*PAGE_KEY, "body")
    found = bodies.mapInArrow(page_fields, f"{schema}, path string, type string")
    return found.groupBy("path", "type").agg(
        F.countDistinct(F.struct(*PAGE_KEY)).alias("n_pages"),
        F.min("scrape_ts").alias("first_run"),
        F.max("scrape_ts").alias("last_run"),
    )


def _members(payload: Column) -> Column:
    return F.try_variant_get(payload, "$", "map<string,variant>")


def split_itineraries(offers: DataFrame) -> DataFrame:
    """``offers`` with ``legs`` (JSON) and its digest ``itinerary`` taken out of ``raw_response``.

    Legs are equal if they are as parsed JSON: the members of objects are put in
    order. A payload that is null, no JSON or without a ``legs`` array stays as it is.
    """
    parsed = offers.withColumn("_payload", F.try_parse_json("raw_response"))
    parsed = parsed.withColumn("legs", F.to_json(F.to_variant_object(journey_legs(F.col("_payload")))))
    others = F.to_json(F.map_filter(_members(F.col("_payload")), lambda name, _: name != "legs"))
    return parsed.withColumn("itinerary", F.sha2("legs", 256)).withColumn(
        "raw_response", F.when(F.col("legs").isNull(), F.col("raw_response")).otherwise(others)
    ).drop("_payload")


def itineraries(split: DataFrame) -> DataFrame:
    """One row per journey and distinct itinerary, with the first and last date and the number of its offers."""
    return split.where(F.col("itinerary").isNotNull()).groupBy("journey", "itinerary").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_offers"),
        F.any_value("legs").alias("legs"),
    )


def restore_offers(slim: DataFrame, kept: DataFrame) -> DataFrame:
    """The offers as they were, from those without legs (``slim``) and the itineraries (``kept``)."""
    legs = kept.select(F.col("journey").alias("_journey"), F.col("itinerary").alias("_itinerary"), "legs")
    same = F.col("journey").eqNullSafe(F.col("_journey")) & (F.col("itinerary") == F.col("_itinerary"))
    whole = F.to_json(
        F.map_concat(_members(F.parse_json("raw_response")), F.create_map(F.lit("legs"), F.parse_json("legs")))
    )
    return slim.join(legs, same, "left").withColumn(
        "raw_response", F.when(F.col("itinerary").isNull(), F.col("raw_response")).otherwise(whole)
    ).drop("_journey", "_itinerary", "itinerary", "legs")


def content_sum(offers: DataFrame) -> tuple:
    """Row count and order-free checksum of all columns, with payloads compared as parsed JSON."""
    payload = F.coalesce(F.to_json(F.try_parse_json("raw_response")), F.col("raw_response"))
    # Nulls have a place of their own: a plain hash would skip them.
    values = [F.coalesce(c.cast("string"), F.lit("\0")) for c in (payload, *(F.col(n) for n in sorted(set(offers.columns) - {"raw_response"})))]
    return tuple(offers.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).first())
