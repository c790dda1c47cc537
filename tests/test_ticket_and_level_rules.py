"""Longer tickets, lasting fare levels and similar station names (all rows are made up)."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewatch.functions.payload import train_changes
from farewatch.operators import fare_levels as L
from farewatch.operators import fare_moves as M
from farewatch.operators import station_names as N

DAY = 86400
START = 1790132400  # 2026-09-23 05:00 Berlin


def test_longer_tickets_undercut_the_fare_they_pass_through(spark):
    routes = spark.createDataFrame([(1, "a", "b"), (2, "a", "c"), (3, "a", "d"), (4, "x", "c")], "id bigint, origin string, destination string")
    stop = lambda station, hours: (station, START + hours * 3600)
    rows = [
        (1, 0, 5, 1, 50.0, "EUR", []), (1, 0, 5, 2, 40.0, "EUR", None), (1, 0, 5, 3, None, None, []),  # the latest price is 40
        (2, 1, 9, 1, 30.0, "EUR", [stop("b", 4), stop("b", 5)]),  # passes b twice, counts once
        (3, 0, 9, 1, 30.0, "EUR", [stop("h", 2), stop("b", 5)]),
        (2, 0, 9, 1, 1.0, "EUR", [stop("b", 6)]),  # reaches b too late
        (2, -1, 9, 1, 1.0, "EUR", [stop("b", 4)]),  # leaves too early
        (2, 2, 9, 1, 1.0, "CHF", [stop("b", 4)]),
        (2, 3, 9, 1, 40.0, "EUR", [stop("b", 4)]),  # costs the same
        (4, 1, 9, 1, 1.0, "EUR", [stop("b", 4)]),
        (9, 1, 9, 1, 1.0, "EUR", [stop("b", 4)]),
    ]
    fares = spark.createDataFrame(
        [(r, START + d * 3600, START + a * 3600, *rest) for r, d, a, *rest in rows],
        "route bigint, departure bigint, arrival bigint, date bigint, price double, currency string, changes array<struct<station string, arrival bigint>>",
    )
    found = M.longer_tickets(fares, routes).where("route = 1").collect()
    assert [tuple(r) for r in found] == [(1, START, START + 5 * 3600, "EUR", 40.0, 30.0, 10.0, "c", 2)]


def test_changes_leave_out_the_last_leg(spark):
    leg = '{"destination": {"id": "%s"}, "plannedArrival": "1970-01-01T00:01:00Z"}'
    payloads = ['{"legs": [%s, %s]}' % (leg % "h", leg % "b"), '{"legs": [%s]}' % (leg % "b"), '{"legs": []}', "{}", "{", None]
    rows = spark.createDataFrame([(n, p) for n, p in enumerate(payloads)], "n int, p string").select("n", F.explode(train_changes(F.col("p"))).alias("c"))
    assert [(r.n, *r.c) for r in rows.collect()] == [(0, "h", 60)]


def test_levels_are_the_best_of_all_segmentations():
    rng = np.random.default_rng(5)
    for _ in range(20):
        values, weights = rng.normal(size=8) + np.repeat([0, rng.integers(3)], 4), rng.integers(1, 5, 8).astype(float)

        def cost(starts):
            parts = zip(starts, [*starts[1:], 8])
            return sum(1.5 + np.sum(weights[a:b] * (values[a:b] - np.average(values[a:b], weights=weights[a:b])) ** 2) for a, b in parts)

        every = [(0, *rest) for n in range(8) for rest in itertools.combinations(range(1, 8), n)]
        for least in (1, 3):
            allowed = [s for s in every if min(np.diff([*s, 8])) >= least]
            assert cost(L.level_starts(values, weights, 1.5, least)) == pytest.approx(min(map(cost, allowed)))
    assert L.level_starts(values[:2], weights[:2], 1.5, 3) == [0]


def test_lasting_shifts_are_found_and_noise_is_not(spark):
    rng = random.Random(6)
    rows = []
    for day in range(40):
        date = START + day * DAY
        for lead in (1, 10, 30):
            usual = 100 - lead  # fares rise towards departure
            rows += [(1, date + lead * DAY, date, usual * (1.2 if day >= 25 else 1) * rng.uniform(0.97, 1.03), "EUR") for _ in range(3)]
            rows += [(2, date + lead * DAY, date, usual * rng.uniform(0.97, 1.03), "EUR") for _ in range(3)]
            rows.append((3, date + lead * DAY, date, float(usual), "EUR"))
            rows.append((4, date + lead * DAY, date, usual * (1.5 if day == 20 else 1) * rng.uniform(0.97, 1.03), None))
    rows.append((5, START, START, 10.0, "EUR"))
    fares = spark.createDataFrame(rows, "route bigint, departure bigint, date bigint, price double, currency string")
    found = L.fare_level_shifts(fares).collect()
    assert [(r.route, str(r.first_day), r.n_days) for r in found] == [(1, "2026-10-18", 15)]
    assert found[0].change == pytest.approx(0.2, abs=0.02)
    assert L.fare_level_shifts(fares.limit(0)).count() == 0


def test_similar_names_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    base = ["Köln Hbf", "Koln", "Köln  hbf", "Frankfurt (Main) Hbf", "Frankfurt(Main)Hbf", "Frankfurt (Oder)", "Ulm", "U", " ", "", None]
    base += ["".join(rng.choices("abc ", k=rng.randint(1, 12))) for _ in range(150)]
    terms = spark.createDataFrame(list(enumerate(base + base[:3])), "seq int, search string")
    stations = spark.createDataFrame([(str(n), name) for n, name in enumerate(base)], "id string, name string")
    for least in (0.6, 0.7, 1.0):
        found = {(r.seq, r.id): r.similarity for r in N.similar_names(terms, stations, least).collect()}
        rows = spark.createDataFrame(list(enumerate(base)), "n int, name string").select("n", N.folded_name(F.col("name")).alias("f")).collect()
        folded = {r.n: r.f for r in rows if r.f}
        grams = {n: {f" {f} "[i : i + 3] for i in range(len(f))} for n, f in folded.items()}
        wanted = {}
        for (a, x), (b, y) in itertools.product(grams.items(), repeat=2):
            if (share := len(x & y) / len(x | y)) >= least - 1e-9:
                wanted |= {(seq, str(b)): share for seq in ([a, len(base) + a] if a < 3 else [a])}
        assert found == pytest.approx(wanted)
        assert (0, "1") in found and (0, "2") in found
