"""The route network: directed station pairs from explicit pairs and hub fan-out rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.operators.history import assign_ids, max_id
from farewatch.session import checkpoint_root


def route_pairs(stations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Named origin-destination pairs as station ids; unknown names give no row, self-loops stay."""
    o = stations.select(F.col("name").alias("origin_name"), F.col("id").alias("origin"))
    d = stations.select(F.col("name").alias("destination_name"), F.col("id").alias("destination"))
    return pairs.join(o, "origin_name").join(d, "destination_name").select("rule_no", "origin", "destination")


def route_fanout(stations: DataFrame, hub_rules: DataFrame) -> DataFrame:
    """Each hub to every other stored station, except those its rule excludes by name.

    The output is hubs x stations by definition. The hub side is one row per
    rule, so the condition join runs as a broadcast nested loop when the
    planner's size estimate allows it.
    """
    hubs = hub_rules.join(stations.select(F.col("name").alias("hub"), F.col("id").alias("origin")), "hub").select(
        "rule_no", "origin", "excluded"
    )
    s = stations.select(F.col("id").alias("destination"), F.col("name").alias("dest_name"))
    cond = (F.col("destination") != F.col("origin")) & ~F.array_contains(F.col("excluded"), F.col("dest_name"))
    return hubs.join(s, cond, "inner").select("rule_no", "origin", "destination")


def rule_routes(stations: DataFrame, pairs: DataFrame, hub_rules: DataFrame) -> DataFrame:
    """All rule outputs, each pair once with its lowest rule number."""
    both = route_pairs(stations, pairs).unionByName(route_fanout(stations, hub_rules))
    return both.groupBy("origin", "destination").agg(F.min("rule_no").alias("rule_no"))


def insert_routes(routes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rule pairs not yet stored, numbered above the stored maximum in (rule_no, origin, destination) order.

    ``n_inserted`` (the number of new routes) is on every row.
    """
    new = candidates.join(routes.select("origin", "destination"), ["origin", "destination"], "left_anti")
    numbered = assign_ids(new, ["rule_no", "origin", "destination"], max_id(routes))
    n = numbered.count()
    return numbered.select("id", "origin", "destination", "rule_no", F.lit(n).cast("bigint").alias("n_inserted"))


def rule_route_gaps(rules: DataFrame, routes: DataFrame) -> DataFrame:
    """Pairs given by the rules but not stored ('missing'), and stored but not given ('extra')."""
    r = routes.select("origin", "destination", F.col("id").alias("route_id"))
    both = rules.join(r, ["origin", "destination"], "full_outer")
    return both.where(F.col("rule_no").isNull() | F.col("route_id").isNull()).select(
        "origin", "destination",
        F.when(F.col("route_id").isNull(), "missing").otherwise("extra").alias("side"),
        F.when(F.col("route_id").isNull(), F.col("rule_no")).alias("rule_no"),
        "route_id",
    )


def station_degree(stations: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes leaving and entering each station, for stored stations and route endpoints."""
    out_deg = routes.groupBy(F.col("origin").alias("id")).agg(F.count(F.lit(1)).alias("n_out"))
    in_deg = routes.groupBy(F.col("destination").alias("id")).agg(F.count(F.lit(1)).alias("n_in"))
    s = stations.select("id", "name", F.lit(True).alias("stored"))
    ids = s.select("id").unionByName(out_deg.select("id")).unionByName(in_deg.select("id")).distinct()
    return ids.join(s, "id", "left").join(out_deg, "id", "left").join(in_deg, "id", "left").select(
        "id", "name",
        F.coalesce("n_out", F.lit(0)).cast("bigint").alias("n_out"),
        F.coalesce("n_in", F.lit(0)).cast("bigint").alias("n_in"),
        F.coalesce("stored", F.lit(False)).alias("stored"),
    )


def route_reachability(routes: DataFrame, source: str) -> DataFrame:
    """Fewest direct routes from ``source`` to each reachable station (breadth-first).

    One join of the frontier with the edges per hop; each hop's result is
    checkpointed so lineage stays short. The loop runs once per hop, not per row.
    """
    edges = routes.select(F.col("origin").alias("station"), F.col("destination").alias("next")).distinct()
    spark = routes.sparkSession
    checkpoint_root(spark)
    reached = spark.createDataFrame([(source, 0)], "station string, hops int")
    frontier = reached
    hop = 0
    while True:
        hop += 1
        step = frontier.join(edges, "station").select(F.col("next").alias("station")).distinct()
        fresh = step.join(reached, "station", "left_anti").withColumn("hops", F.lit(hop)).checkpoint()
        if fresh.limit(1).count() == 0:
            break
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh
    return reached
