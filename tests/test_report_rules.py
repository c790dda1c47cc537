"""Report rules on small histories worked out by hand (all fares are made up)."""

import math
from pathlib import Path

import pytest

from farewatch.operators import analytics as A
from farewatch.operators import fare_moves as M
from farewatch.operators import stations as S
from farewatch.plans.report_jobs import price_report
from farewatch.schemas import JOURNEY_KEY

DAY = 86400
RUN = 1790132400  # 2026-09-23 05:00 Berlin
DEPARTURE = RUN + 10 * DAY + 3600
JOURNEYS = [(k, 1, DEPARTURE, DEPARTURE + 3600 * k, None) for k in (1, 2, 3)]
# (journey, day of the run, price): 1 loses its price for one run, 2 is not offered any more on day 2, 3 is seen once.
SEEN = [(1, 0, 10.0), (1, 1, None), (1, 2, 20.0), (2, 0, 10.0), (2, 1, 10.0), (3, 1, 99.0)]


@pytest.fixture(scope="module")
def journeys(spark):
    return spark.createDataFrame(JOURNEYS, "id bigint, route bigint, departure bigint, arrival bigint, token string")


@pytest.fixture(scope="module")
def offers(spark):
    rows = [(n, RUN + day * DAY, j, p, None if p is None else "EUR", None) for n, (j, day, p) in enumerate(SEEN)]
    return spark.createDataFrame(
        rows, "id bigint, date bigint, journey bigint, price double, currency string, raw_response string"
    )


@pytest.fixture(scope="module")
def fares(offers, journeys):
    return offers.join(journeys.selectExpr("id as journey", *JOURNEY_KEY), "journey")


def test_vanished_journeys_name_the_first_run_without_them(offers, journeys):
    rows = A.vanished_journeys(offers, journeys).collect()
    assert sorted((r.journey, r.last_seen, r.first_missing) for r in rows) == [
        (2, RUN + DAY, RUN + 2 * DAY), (3, RUN + DAY, RUN + 2 * DAY)
    ]


def test_lost_price_that_returns_is_marked(offers, journeys):
    rows = A.unpriced_transitions(offers, journeys).collect()
    assert [(r.journey, r.date, r.last_price, r.regained) for r in rows] == [(1, RUN + DAY, 10.0, True)]
    rows = A.unpriced_transitions(offers.where(f"date < {RUN + 2 * DAY}"), journeys).collect()
    assert [r.regained for r in rows] == [False]


def test_price_report_tells_coverage_and_summary(spark, offers, journeys):
    routes = spark.createDataFrame([(1, "a", "b")], "id bigint, origin string, destination string")
    stations = spark.createDataFrame([("a", "Ash"), ("b", "Birch")], "id string, name string")
    text = "\n".join(price_report(offers, journeys, routes, stations).summary_lines())
    for part in ("Ash", "Birch", "5 prices of 3 journeys", "2026-09-23 to 2026-09-25", "10.00", "99.00", "8-10 days"):
        assert part in text
    assert price_report(offers.limit(0), journeys, routes, stations).summary_lines() == []


def test_no_station_is_reported_saved_after_a_name_clash(spark):
    stations = spark.createDataFrame([("1", "Ash")], "id string, name string")
    clash = spark.createDataFrame([(1, "ash", "2", "Ash")], "seq int, search string, id string, name string")
    _, applied = S.upsert_stations(stations, clash)
    assert not applied and S.station_aliases(clash, applied).count() == 0
    assert [r.alias for r in S.station_aliases(clash, True).collect()] == ["ash"]


def test_price_index_follows_the_same_journeys(fares):
    rows = M.journey_price_index(fares).orderBy("date").collect()
    # Journey 1 doubles over two days; journey 2 stays equal on the first of them.
    assert [r.index_value for r in rows] == pytest.approx([100, 100 * 2**0.25, 100 * 2**0.75])
    assert [r.n_journeys for r in rows] == [0, 2, 1]
    single = M.journey_price_index(fares.where("journey <> 3")).orderBy("date").collect()
    assert [r.index_value for r in single] == pytest.approx([r.index_value for r in rows])


def test_waiting_is_judged_by_later_fares(fares):
    (row,) = M.buy_or_wait(fares).collect()
    assert (row.days_in_advance, row.n_obs, row.n_cheaper_later) == (10, 2, 0)
    assert math.isclose(row.avg_best_change, 0.5) and math.isclose(row.avg_last_change, 0.5)


def test_split_tickets_undercut_the_through_fare(spark):
    routes = spark.createDataFrame(
        [(1, "a", "b"), (2, "a", "h"), (3, "h", "b"), (4, "a", "g"), (5, "g", "b"), (1, "a", "b")],
        "id bigint, origin string, destination string",
    )
    late = DEPARTURE - DEPARTURE % DAY + 23 * 3600  # the journey runs past midnight
    fares = spark.createDataFrame(
        [
            (1, late, late + 9000, "EUR", 50.0),
            (2, late, late + 3000, "EUR", 10.1), (3, late + 3600, late + 9000, "EUR", 20.2),
            (3, late + 3599, late + 8000, "EUR", 1.0),  # one second too early to change
            (3, late + 3600, late + 8000, "CHF", 1.0),
            (4, late + 60, late + 3000, "EUR", 10.0), (5, late + 4000, late + 9000, "EUR", 20.3),
            (5, late + 4000, late + 9001, "EUR", 1.0),  # arrives too late
            (9, late, late + 9000, "EUR", 99.0),
        ],
        "route bigint, departure bigint, arrival bigint, currency string, price double",
    )
    rows = M.split_tickets(fares, routes).collect()
    assert [tuple(r) for r in rows] == [(1, late, late + 9000, "EUR", 50.0, 30.3, 19.7, "g", 2)]
