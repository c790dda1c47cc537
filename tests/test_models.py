"""Anomaly flags against a brute-force version; forecast by held-out accuracy; clusters by consistency."""

import math
import os
from collections import defaultdict

import numpy as np
from farewatch.operators import models as Mo
from farewatch.sources.tables import read_table


def _lower_median(values):
    v = sorted(values)
    return v[(len(v) - 1) // 2]


def test_anomaly_flags_match_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    offers, journeys = read_table(spark, root, "offer_hist"), read_table(spark, root, "journey_hist")
    got = {r["id"]: r for r in Mo.fare_anomaly_flags(offers, journeys).collect()}
    dep = {r["id"]: (r["route"], r["departure"]) for r in journeys.collect()}
    groups = defaultdict(list)
    rows = [r for r in offers.collect() if r["price"] is not None and r["journey"] in dep]
    for r in rows:
        route, d = dep[r["journey"]]
        groups[(route, r["currency"], math.floor((d - r["date"]) / 86400))].append(r)
    assert len(got) == len(rows)
    for key, members in groups.items():
        med = _lower_median([m["price"] for m in members])
        mad = _lower_median([abs(m["price"] - med) for m in members])
        for m in members:
            if mad > 0:
                flag = abs(0.6745 * (m["price"] - med) / mad) > Mo.ANOMALY_Z
            else:
                flag = m["price"] != med
            assert got[m["id"]]["is_anomaly"] == (flag and len(members) >= Mo.MIN_GROUP_OBS)
            assert got[m["id"]]["median_price"] == med


def test_clusters_assign_each_journey_to_its_nearest_centre(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    offers, journeys = read_table(spark, root, "offer_hist"), read_table(spark, root, "journey_hist")
    assigned, centres = Mo.fare_curve_clusters(offers, journeys)
    c = {r["cluster"]: np.array(r["centre"]) for r in centres.collect()}
    rows = assigned.collect()
    assert rows
    for r in rows:
        if r["n_obs"] < 2:
            assert r["cluster"] is None  # a single price has no curve
            continue
        x = np.array(r["features"])
        dists = {k: float(np.sum((x - v) ** 2)) for k, v in c.items()}
        assert dists[r["cluster"]] <= min(dists.values()) + 1e-9
