"""Approximate and sampled queries checked against exact brute-force versions."""

import math
import os
from collections import defaultdict, deque

from farewatch.operators import analytics as A
from farewatch.operators import landing as L
from farewatch.operators import normalize as N
from farewatch.operators import routes as R
from farewatch.sources.tables import read_table


def test_distinct_journeys_estimate_within_five_percent(spark, data_root):
    cands = N.project_offers(N.assess(read_table(spark, os.path.join(data_root, "sf0.1"), "search_pages")))
    exact = defaultdict(set)
    for r in cands.select("route", "departure", "arrival").collect():
        exact[r[0]].add((r[1], r[2]))
    est = {r["route"]: r["est_journeys"] for r in L.approx_distinct_journeys(cands).collect()}
    assert set(est) == set(exact)
    for route, keys in exact.items():
        assert abs(est[route] - len(keys)) <= 0.05 * len(keys)
        if len(keys) == 1:
            assert est[route] == 1


def test_price_quantiles_are_observed_values_near_the_exact_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    offers, journeys = read_table(spark, root, "offer_hist"), read_table(spark, root, "journey_hist")
    prices = defaultdict(list)
    for r in A.observed(offers, journeys).select("route", "currency", "price").collect():
        prices[(r[0], r[1])].append(r[2])
    for r in A.approx_price_quantiles(offers, journeys).collect():
        values = sorted(prices[(r["route"], r["currency"])])
        n = len(values)
        assert r["n"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_offer_sample_is_reproducible_and_sized(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    offers, journeys = read_table(spark, root, "offer_hist"), read_table(spark, root, "journey_hist")
    a = sorted(r["id"] for r in A.offer_sample_by_route(offers, journeys, 0.01, 7).collect())
    b = sorted(r["id"] for r in A.offer_sample_by_route(offers.repartition(3), journeys, 0.01, 7).collect())
    assert a == b
    per_route = defaultdict(int)
    for r in A.observed(offers, journeys, priced_only=False).select("route").collect():
        per_route[r[0]] += 1
    got = defaultdict(int)
    for r in A.offer_sample_by_route(offers, journeys, 0.01, 7).collect():
        got[r["route"]] += 1
    for route, n in per_route.items():
        assert abs(got[route] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_reachability_matches_breadth_first_search(spark, data_root):
    routes = read_table(spark, os.path.join(data_root, "sf0.01"), "route_dim")
    edges = defaultdict(set)
    rows = routes.collect()
    for r in rows:
        edges[r["origin"]].add(r["destination"])
    source = next(r["origin"] for r in rows if r["id"] == 1)
    hops, todo = {source: 0}, deque([source])
    while todo:
        s = todo.popleft()
        for n in edges[s]:
            if n not in hops:
                hops[n] = hops[s] + 1
                todo.append(n)
    got = {r["station"]: r["hops"] for r in R.route_reachability(routes, source).collect()}
    assert got == hops


def test_itinerary_conflicts_match_brute_force(spark, data_root):
    import json

    cands = N.project_offers(N.assess(read_table(spark, os.path.join(data_root, "sf0.01"), "search_pages")))
    groups = defaultdict(list)
    for r in cands.collect():
        legs = json.loads(r["raw_response"]).get("legs")
        groups[(r["route"], r["departure"], r["arrival"])].append(json.dumps(legs, sort_keys=True))
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(set(v)) > 1}
    got = {(r["route"], r["departure"], r["arrival"]): (r["n_rows"], r["n_variants"])
           for r in L.itinerary_conflicts(cands).collect()}
    assert got == want and want
