"""Builders of small landed result pages for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from farewatch.schemas import SEARCH_PAGES


def leg(dep, arr, walking=None, origin="8000001", destination="8000002", **extra):
    out = {
        "origin": None if origin is None else {"type": "stop", "id": origin, "name": f"Station {origin}"},
        "destination": None if destination is None else {"type": "stop", "id": destination, "name": f"Station {destination}"},
        "plannedDeparture": dep,
        "plannedArrival": arr,
        "line": {"name": "RE 1", "product": "regional"},
        **extra,
    }
    if origin is None:
        del out["origin"]
    if walking is not None:
        out["walking"] = walking
    return out


def journey(legs, token, price=None, currency="EUR"):
    j = {"type": "journey", "legs": legs, "refreshToken": token}
    if price is not None:
        j["price"] = {"amount": price, "currency": currency, "hint": None}
    return j


def page_row(scrape_ts, route, travel_date, page_no, journeys=None, error=None, body=None, landed_offset_s=60):
    if body is None and error is None:
        body = json.dumps({"journeys": journeys or [], "laterRef": None})
    landed = dt.datetime.fromtimestamp(scrape_ts + landed_offset_s, dt.timezone.utc).replace(tzinfo=None)
    return (scrape_ts, route, dt.date.fromisoformat(travel_date), page_no, error, body, landed)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SEARCH_PAGES)
