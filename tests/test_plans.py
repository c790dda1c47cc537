"""Physical plans: no Python in the hot path, one shuffle of the pages, pruned offer partitions."""

import os
import re

import pytest
from pyspark.sql import functions as F

from farewatch.operators import analytics as A
from farewatch.operators import normalize as N
from farewatch.sources.tables import TableStore, read_table, seed_store


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_normalisation_shuffles_pages_once_and_runs_no_python(spark, data_root, static_plans):
    pages = read_table(spark, os.path.join(data_root, "sf0.01"), "search_pages")
    text = plan_text(N.project_offers(N.assess(pages)))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython", text)
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", text)
    assert len(exchanges) == 1
    kind, cols = exchanges[0]
    assert kind == "hashpartitioning" and cols.startswith("scrape_ts") and "page_no" not in cols


def test_searches_are_sorted_without_a_second_copy_of_their_legs(spark, data_root, static_plans):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "search_pages")
    waiting, sorted_rows = [N.project_offers(N.assess(pages))._jdf.queryExecution().executedPlan()], []
    while waiting:
        node = waiting.pop()
        if node.nodeName() == "Window":
            sorted_rows.append(node.output().toString())
        waiting += [node.children().apply(k) for k in range(node.children().size())]
    assert sorted_rows
    assert all("journey#" in columns and not re.search(r"\blegs#", columns) for columns in sorted_rows)


def test_offer_scan_prunes_partitions_and_payload(spark, data_root, store_root, static_plans):
    root = os.path.join(data_root, "sf0.01")
    store = TableStore(spark, store_root)
    seed_store(spark, root, store, ["journeys", "offers"])
    obs = A.price_observations(store.read("offers"), store.read("journeys"), "2026-09-16 00:00:00", "2026-09-17 23:59:59")
    scan = next(line for line in plan_text(obs).splitlines() if "FileScan parquet [date" in line)
    assert re.search(r"PartitionFilters: \[[^]]*obs_date#\d+ >= 2026-09-15", scan)
    assert re.search(r"obs_date#\d+ <= 2026-09-17", scan)
    assert "raw_response" not in scan.split("ReadSchema:")[1]


FACT_JOBS = [
    ("landing_jobs", "project_offers_job"), ("landing_jobs", "ingest_rejects_job"),
    ("landing_jobs", "duplicate_pages_job"), ("landing_jobs", "search_page_depth_job"),
    ("landing_jobs", "itinerary_conflicts_job"), ("network_jobs", "run_health_job"),
    ("network_jobs", "missed_searches_job"), ("report_jobs", "lead_time_price_curve_job"),
    ("report_jobs", "price_series_job"), ("report_jobs", "vanished_journeys_job"),
    ("report_jobs", "unpriced_transitions_job"), ("report_jobs", "route_duration_stats_job"),
    ("report_jobs", "product_mix_job"), ("report_jobs", "currency_mix_job"),
    ("report_jobs", "fare_anomaly_flags_job"), ("report_jobs", "route_price_ranking_job"),
    ("report_jobs", "price_spread_by_run_job"), ("report_jobs", "cheapest_observation_per_journey_job"),
]


@pytest.mark.parametrize("module,job", FACT_JOBS)
def test_no_single_partition_exchange_over_fact_rows(spark, data_root, static_plans, module, job):
    import importlib

    fn = getattr(importlib.import_module(f"farewatch.plans.{module}"), job)
    text = plan_text(fn(spark, os.path.join(data_root, "sf0.01")))
    assert "SinglePartition" not in text
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython", text)


def test_numbered_rows_are_read_again_without_a_join(spark):
    from farewatch.operators.history import assign_ids

    rows = assign_ids(spark.range(100).select((F.col("id") * 7 % 100).alias("n")), ["n"], 5, partitions=4)
    assert sorted(map(tuple, rows.select("n", "id").collect())) == [(n, n + 6) for n in range(100)]
    assert "Join" not in plan_text(rows)
    assert assign_ids(spark.range(0), ["id"], 5, "number").count() == 0
