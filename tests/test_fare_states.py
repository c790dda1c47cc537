"""Fares at set moments, journeys on sale, summaries, connections, budgets and overdue searches (all rows are made up)."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from farewatch.operators import connections as C
from farewatch.operators import fare_states as FS
from farewatch.operators import fare_summaries as S
from farewatch.operators.budget import search_budget_plan
from farewatch.schemas import SEARCH_PAGES
from farewatch.sources.tables import TableStore
from farewatch.streaming import overdue
from pages import journey, leg, page_row, pages_df

DAY = 86400
RUN = 1790132400  # 2026-09-23 05:00 Berlin
DEPARTURE = RUN + 10 * DAY + 3600
FARES = "route bigint, departure bigint, arrival bigint, date bigint, price double, currency string"


def fares(spark, rows):
    """Rows of (journey, days before departure, price)."""
    return spark.createDataFrame(
        [(1, DEPARTURE, DEPARTURE + 3600 * j, DEPARTURE - int(d * DAY), p, None if p is None else "EUR") for j, d, p in rows], FARES
    )


def test_fare_as_of_takes_the_latest_offer_and_never_fills_gaps(spark):
    # Day 4 is met exactly; between days 8 and 4 there is an offer without a price.
    seen = fares(spark, [(1, 12, 30.0), (1, 8, None), (1, 4, 20.0), (1, 2, 15.0), (2, 3, 9.0)])
    found = FS.fare_as_of(seen, DEPARTURE - 2 * DAY).orderBy("arrival", "days_before").collect()
    assert [(r.arrival, r.days_before, r.price) for r in found] == [
        (DEPARTURE + 3600, 4, 20.0), (DEPARTURE + 3600, 7, None), (DEPARTURE + 3600, 10, 30.0)
    ]
    assert FS.fare_as_of(seen.limit(0), None).count() == 0


def test_survival_counts_journeys_of_unknown_end_as_long_as_they_were_seen(spark):
    rows = [
        (1, 10, 5.0), (1, 6, None), (1, 5, 7.0),  # lost on day 6, a later fare changes nothing
        (2, 10, 5.0), (2, 7, 5.0),  # last seen on day 7: not at risk on day 6
        (3, 10, 5.0), (3, 3, None),  # lost on day 3
        (4, 8, 5.0), (4, 2, 5.0),
        (5, 9, None),  # never had a fare
        (6, 4, None), (6, 2, 5.0),  # its fare came after the gap
    ]
    found = FS.sold_out_survival(fares(spark, rows)).orderBy(F.col("days_in_advance").desc()).collect()
    assert [(r.days_in_advance, r.n_at_risk, r.n_lost) for r in found] == [(6, 3, 1), (3, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([2 / 3, 1 / 3])


def test_windows_from_summaries_equal_the_offers_also_when_some_land_late(spark, tmp_path):
    rng = random.Random(3)
    rows = [(1, RUN, RUN, RUN + rng.randrange(20) * DAY, round(rng.lognormvariate(3, 1), 2), "EUR") for _ in range(30_000)]
    store = S.FareSummaryStore(spark, str(tmp_path / "summaries"))
    for batch in range(3):  # days mix freely between batches
        part = spark.createDataFrame(rows[batch::3], FARES)
        store.add(part, batch)
    store.add(part, 2)  # the last batch is repeated after a stop
    assert store.summaries().count() == 20
    found = S.fare_windows(store.summaries()).collect()
    assert len(found) == 20
    for row in found:
        last = (row.last_day - dt.date(2026, 9, 23)).days
        prices = sorted(r[4] for r in rows if last - 7 < (r[3] - RUN) // DAY <= last)
        assert (row.n_obs, row.min_price, row.max_price) == (len(prices), prices[0], prices[-1])
        for share, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [n for n, p in enumerate(prices, 1) if p == price]
            wanted = math.ceil(share * len(prices))
            assert ranks and ranks[0] - 0.01 * len(prices) <= wanted <= ranks[-1] + 0.01 * len(prices)


def test_earliest_arrival_equals_all_chains_of_rides(spark):
    rng = random.Random(4)
    day = dt.date(2026, 9, 24)
    clock = lambda minute: f"{day}T{minute // 60:02d}:{minute % 60:02d}:00+02:00"
    # The first two rides miss each other by a minute; others leave before 08:00 or arrive after 20:15.
    rides = [("A", "B", 480, 540), ("B", "Z", 539, 600), ("A", "C", 470, 500), ("A", "D", 1200, 1216)]
    rides += [(*rng.sample("ABCDEF", 2), t, t + rng.randint(0, 90)) for t in rng.choices(range(480, 1200), k=40)]
    legs = [leg(clock(t), clock(u), origin=a, destination=b) for a, b, t, u in rides]
    legs.append(leg(clock(480), clock(481), origin="A", destination="Y", walking=True))
    pages = pages_df(spark, [page_row(RUN, 1, str(day), 0, [journey(legs[:20], "t")]), page_row(RUN, 2, str(day), 0, [journey(legs[20:], "t")]),
                             page_row(RUN, 2, str(day), 1, error="timeout"), page_row(RUN, 3, str(day), 0, [journey(legs[:20], "t")])])
    usable = [r for r in rides if r[2] >= 480 and r[3] < 1215]
    best, trips = {}, [("A", 0)]
    for transfers in range(4):
        trips = {(b, u) for (at, since), (a, b, t, u) in itertools.product(trips, usable) if a == at and t >= since}
        for station, arrival in trips:
            best[station] = min(best.get(station, (arrival, transfers)), (arrival, transfers))
    best.pop("A", None)
    midnight = int(dt.datetime(2026, 9, 23, 22, tzinfo=dt.timezone.utc).timestamp())
    found = C.earliest_arrival(C.landed_rides(pages), "A").collect()
    assert {r.station: ((r.arrival - midnight) // 60, r.n_transfers) for r in found} == best and "Z" not in best
    assert C.earliest_arrival(C.landed_rides(pages.limit(0)), "A").count() == 0


def test_budget_takes_what_moves_most_for_each_request(spark):
    rows = [(route, DEPARTURE, DEPARTURE, DEPARTURE - d * DAY, p, "EUR") for route, d, p in
            [(1, 10, 10.0), (1, 7, 30.0), (1, 4, 29.0), (2, 10, 10.0), (2, 7, 20.0), (3, 10, 10.0), (3, 7, 99.0)]]
    pages = spark.createDataFrame([(RUN, r, dt.date(2026, 10, 3), n, None, None, None) for r, n in [(1, 0), (1, 1), (1, 2), (2, 0), (3, 0)]], SEARCH_PAGES)
    routes = spark.createDataFrame([(1,), (2,)], "id bigint")
    plan = lambda limit: [(r.route, r.offset_days, r.cost, r.total_cost) for r in search_budget_plan(spark.createDataFrame(rows, FARES), pages, routes, limit).orderBy("total_cost").collect()]
    assert plan(100) == [(2, 7, 1, 1), (1, 7, 3, 4), (1, 4, 3, 7)]
    assert plan(6) == [(2, 7, 1, 1), (1, 7, 3, 4)] and plan(0) == []


def test_an_overdue_search_raises_one_alert_also_across_a_repeated_batch(spark, tmp_path):
    routes = spark.createDataFrame([(1, "A", "B"), (2, "B", "A")], "id bigint, origin string, destination string")
    runs = spark.createDataFrame([(RUN, True), (RUN + DAY, True)], "scrape_ts bigint, debug boolean")
    travel = lambda run: str(dt.date(2026, 9, 23) + dt.timedelta(days=60 + run))
    landed = lambda run, after: page_row(RUN + run * DAY, 1, travel(run), 0, error="failed", landed_offset_s=after)
    path = str(tmp_path / "alerts")

    def alerts(batch_id, *rows):
        overdue.raise_alerts(pages_df(spark, rows), batch_id, path, routes, runs)
        return sorted(r.scrape_ts for r in overdue.alerts_table(spark, path).current().collect())

    assert alerts(0, landed(1, -60)) == []  # a minute before the first run's searches fall due
    assert alerts(1, landed(1, 60)) == [RUN]
    assert alerts(1, landed(1, 60)) == [RUN]  # repeated after a stop
    assert alerts(2, landed(0, DAY + 300), landed(1, DAY + 600)) == [RUN]  # too late: the alert stays; the second run landed in time
    assert alerts(3, landed(0, DAY - 300)) == []  # landed in time, but read late


def test_highest_ids_are_noted(spark, store_root):
    store = TableStore(spark, store_root)
    store.create("journeys")
    assert store.last_id("journeys") == 0
    for ids in ([5, 9], [7], []):
        store.write("journeys", spark.createDataFrame([(n, 1, 1, n, None) for n in ids], "id bigint, route bigint, departure bigint, arrival bigint, token string"))
    assert store.last_id("journeys") == 9
