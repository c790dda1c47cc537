"""Documented edge cases of the search loop, the clocks and the station and route rules."""

import json

from pyspark.sql import functions as F

from farewatch.functions.timefuncs import days_between, utc_date_of, wall_time_epoch
from farewatch.operators import analytics as A
from farewatch.operators import normalize as N
from farewatch.operators import plan as PL
from farewatch.operators import routes as R
from farewatch.operators import stations as S
from pages import journey, leg, page_row, pages_df

RUN = 1780542000  # 2026-06-04 05:00 Berlin
DAY = "2026-06-05"


def t(hhmm):
    return f"{DAY}T{hhmm}:00+02:00"


def ride(dep, arr):
    return [leg(t(dep), None if arr is None else t(arr))]


def paging_case_rows():
    r1 = [
        page_row(RUN, 1, DAY, 0, [
            journey(ride("08:10", "10:40"), "a", 39.99),
            journey(ride("08:10", "10:40"), "b", 19.99),
            journey(ride("09:00", "11:30"), "c", None),
        ]),
        page_row(RUN, 1, DAY, 1, [journey(ride("16:00", "20:15"), "d", 29.99), journey(ride("17:00", "20:14"), "e", 49.99)]),
        page_row(RUN, 1, DAY, 2, [journey(ride("17:30", "20:00"), "f", 9.99)]),
    ]
    r2 = [
        page_row(RUN, 2, DAY, 0, [
            journey(ride("08:30", "12:00"), "g", 59.99),
            journey(ride("09:30", None), "h", 24.99),
            journey(ride("10:30", "14:00"), "i", 14.99),
        ]),
    ]
    return r1 + r2


def test_wall_time_holds_across_dst(spark):
    df = spark.createDataFrame([("2026-03-28",), ("2026-03-31",), ("2026-10-24",), ("2026-10-27",)], "d string")
    got = [r[0] for r in df.select(wall_time_epoch(F.to_date("d"), 8, 0)).collect()]
    assert got == [1774681200, 1774936800, 1792821600, 1793084400]


def test_inclusive_bounds_floored_days_and_utc_dates(spark):
    offers = spark.createDataFrame(
        [(i, d, 1, 10.0, "EUR", None) for i, d in enumerate([1780523999, 1780524000, 1783288799, 1783288800])],
        "id bigint, date bigint, journey bigint, price double, currency string, raw_response string",
    )
    journeys = spark.createDataFrame([(1, 1, 1790000000, 1790003600, None)],
                                     "id bigint, route bigint, departure bigint, arrival bigint, token string")
    kept = A.price_observations(offers, journeys, "2026-06-04 00:00:00", "2026-07-05 23:59:59")
    assert sorted(r["offer_date"] for r in kept.collect()) == [1780524000, 1783288799]
    gaps = spark.createDataFrame([(-1,), (0,), (86399,), (86400,)], "g bigint")
    assert [r[0] for r in gaps.select(days_between(F.col("g"), F.lit(0))).collect()] == [-1, 0, 0, 1]
    assert str(spark.range(1).select(utc_date_of(F.lit(1780524000))).first()[0]) == "2026-06-03"


def test_legs_and_empty_pages(spark):
    rows = [
        # Walk at 08:00, then a ride at 08:10: departure from the walk, one leg kept.
        page_row(RUN, 3, DAY, 0, [journey([leg(t("08:00"), t("08:08"), walking=True), leg(t("08:10"), t("10:00"))], "w", 10.0)]),
        # Only walking legs: kept, with no legs.
        page_row(RUN, 4, DAY, 0, [journey([leg(t("08:00"), t("09:00"), walking=True)], "ww", 5.0)]),
        # An empty page neither ends nor fails the search.
        page_row(RUN, 5, DAY, 0, []),
        page_row(RUN, 5, DAY, 1, [journey(ride("09:00", "10:00"), "after-empty", 7.0)]),
        # Empty legs end the search.
        page_row(RUN, 6, DAY, 0, [journey(ride("08:00", "09:00"), "before", 1.0), journey([], "empty", 2.0),
                                  journey(ride("10:00", "11:00"), "after", 3.0)]),
        # A null departure rejects the row only.
        page_row(RUN, 7, DAY, 0, [journey([leg(None, t("09:00"))], "nodep", 1.0), journey(ride("10:00", "11:00"), "ok", 2.0)]),
        # A ride without origin on an on-time journey ends the search.
        page_row(RUN, 8, DAY, 0, [journey([leg(t("08:00"), t("09:00"), origin=None)], "noorigin", 1.0),
                                  journey(ride("10:00", "11:00"), "lost", 2.0)]),
    ]
    staged = N.stage(N.assess(pages_df(spark, rows)))
    cands = {r["token"]: r for r in N.project_offers(staged).collect()}
    assert set(cands) == {"w", "ww", "after-empty", "before", "ok"}
    assert cands["w"]["departure"] == 1780639200  # 08:00 local
    assert len(json.loads(cands["w"]["raw_response"])["legs"]) == 1
    assert json.loads(cands["w"]["raw_response"])["legs"][0]["origin"] == {"id": "8000001"}
    assert json.loads(cands["ww"]["raw_response"])["legs"] == []
    rejects = {(r["route"], r["scope"], r["reason"]) for r in N.ingest_rejects(staged).collect()}
    assert rejects == {(6, "search", "empty_legs"), (7, "row", "bad_departure"), (8, "search", "missing_station")}


def test_failed_and_truncated_pages(spark):
    rows = [
        page_row(RUN, 1, DAY, 0, [journey(ride("08:00", "09:00"), "p0", 1.0)]),
        page_row(RUN, 1, DAY, 1, error="HTTP 503 Service Unavailable\n    at fetch (made-up trace)"),
        page_row(RUN, 2, DAY, 0, body='{"journeys": [{"legs": ['),  # truncated body
    ]
    staged = N.stage(N.assess(pages_df(spark, rows)))
    assert [r["token"] for r in N.project_offers(staged).collect()] == ["p0"]
    rej = {(r["route"], r["reason"], r["message"][:8]) for r in N.ingest_rejects(staged).collect()}
    assert rej == {(1, "page_failed", "HTTP 503"), (2, "page_failed", "page bod")}


def test_station_rules(spark):
    stations = spark.createDataFrame([("1", "Alpha Hbf"), ("2", "Beta")], "id string, name string")
    terms = spark.createDataFrame([(1, "Alpha Hbf"), (2, "beta"), (3, "Nowhere"), (4, "Gamma")], "seq int, search string")
    hits = spark.createDataFrame(
        [("beta", 0, "poi", "9", "Beta Square"), ("beta", 1, "stop", "2", "Beta Hbf"),
         ("Nowhere", 0, "address", None, "Nowhere 1"), ("Gamma", 0, "stop", "3", "Gamma")],
        "search string, rank int, kind string, id string, name string",
    )
    resolved = S.resolved_missing(terms, hits, stations)
    assert sorted((r["seq"], r["id"]) for r in resolved.collect()) == [(2, "2"), (4, "3")]
    table, ok = S.upsert_stations(stations, resolved)
    assert ok and sorted(map(tuple, table.collect())) == [("1", "Alpha Hbf"), ("2", "Beta Hbf"), ("3", "Gamma")]
    clash = spark.createDataFrame([(5, "x", "4", "Alpha Hbf")], "seq int, search string, id string, name string")
    table, ok = S.upsert_stations(stations, clash)
    assert not ok and sorted(map(tuple, table.collect())) == [("1", "Alpha Hbf"), ("2", "Beta")]


def test_pair_and_hub_rules_give_each_route_once(spark):
    names = ["Ash", "Birch", "Cedar", "Dogwood", "Elm"]
    stations = spark.createDataFrame([(str(100 + i), n) for i, n in enumerate(names)], "id string, name string")
    pairs = spark.createDataFrame(
        [(1, "Cedar", "Ash"), (4, "Elm", "Ash")], "rule_no int, origin_name string, destination_name string"
    )
    # Ash reaches four stations, Elm two; Elm to Ash comes from both kinds of rule.
    hubs = spark.createDataFrame([(2, "Ash", []), (3, "Elm", ["Birch", "Cedar"])], "rule_no int, hub string, excluded array<string>")
    empty = spark.createDataFrame([], "id bigint, origin string, destination string")
    first = R.insert_routes(empty, R.rule_routes(stations, pairs, hubs))
    rows = first.collect()
    assert len(rows) == 7 and rows[0]["n_inserted"] == 7
    assert first.where("id = 1").select("origin", "destination").first() == ("102", "100")
    stored = first.select("id", "origin", "destination")
    assert R.insert_routes(stored, R.rule_routes(stations, pairs, hubs)).count() == 0
    runs = spark.createDataFrame([(RUN, False)], "scrape_ts bigint, debug boolean")
    assert PL.search_calendar(stored, runs).count() == 7 * 24


def test_reachability_follows_a_long_chain(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(12)], "origin string, destination string")
    assert sorted(r["hops"] for r in R.route_reachability(chain, "0").collect()) == list(range(13))


def test_price_change_from_zero_has_no_percentage(spark):
    from farewatch.operators import analytics as A

    journeys = spark.createDataFrame([(1, 1, RUN + 900000, RUN + 910000, None)], "id bigint, route bigint, departure bigint, arrival bigint, token string")
    offers = spark.createDataFrame(
        [(1, RUN, 1, 0.0, "EUR", None), (2, RUN + 86400, 1, 5.0, "EUR", None)],
        "id bigint, date bigint, journey bigint, price double, currency string, raw_response string",
    )
    assert [(r["change"], r["pct"]) for r in A.price_change_events(offers, journeys).collect()] == [(5.0, None)]


def test_json_landing_files_read_like_parquet(spark, tmp_path):
    from farewatch.sources.tables import read_search_pages

    pages = pages_df(spark, paging_case_rows())
    path = str(tmp_path / "landing-json")
    pages.write.json(path)
    back = read_search_pages(spark, path, fmt="json")
    assert back.schema == pages.schema
    got = sorted(map(tuple, N.project_offers(N.assess(back)).select("route", "token", "price").collect()))
    want = sorted(map(tuple, N.project_offers(N.assess(pages)).select("route", "token", "price").collect()))
    assert got == want and len(got) == 5  # b repeats a's journey key; it is merged at insert
