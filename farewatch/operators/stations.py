"""The station dimension: which wanted names are missing, how they resolve, and the upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_stations(terms: DataFrame, stations: DataFrame) -> DataFrame:
    """Wanted names with no exact (case-, space- and Unicode-form-sensitive) stored equal."""
    return terms.join(stations.select(F.col("name").alias("search")), "search", "left_anti").select("seq", "search")


def stop_candidates(hits: DataFrame) -> DataFrame:
    """Per search text, the best stop: lowest rank, then lowest id; never an address or POI."""
    stops = hits.where((F.col("kind") == "stop") & F.col("id").isNotNull())
    return stops.groupBy("search").agg(
        F.min_by(F.struct("id", "name"), F.struct("rank", "id")).alias("c")
    ).select("search", F.col("c.id").alias("id"), F.col("c.name").alias("name"))


def resolve_stations(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Each term (by ``seq``) with its first stop candidate; terms without one drop out."""
    return terms.join(stop_candidates(hits), "search", "inner").select("seq", "search", "id", "name")


def resolved_missing(terms: DataFrame, hits: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolutions of the terms that are not yet stored under their exact name."""
    return resolve_stations(missing_stations(terms, stations), hits)


def upsert_plan(stations: DataFrame, resolved: DataFrame) -> DataFrame:
    """The station table after inserting new ids and renaming known ones.

    Per id the resolution with the highest ``seq`` wins. Also returns the
    names that would be held by more than one id.
    """
    latest = resolved.groupBy("id").agg(F.max_by("name", "seq").alias("new_name"))
    merged = stations.join(latest, "id", "full_outer").select(
        "id", F.coalesce("new_name", "name").alias("name")
    )
    clashes = merged.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return merged, clashes


def upsert_stations(stations: DataFrame, resolved: DataFrame) -> tuple[DataFrame, bool]:
    """All or nothing: the merged table, or the stored one unchanged when a name clashes.

    Returns the table and whether the batch was applied; the decision is one
    scalar brought to the driver.
    """
    merged, clashes = upsert_plan(stations, resolved)
    ok = clashes.limit(1).count() == 0
    return (merged if ok else stations.select("id", "name")), ok


def station_aliases(resolved: DataFrame, applied: bool = True) -> DataFrame:
    """Saved stations with the search term only where it differs from the canonical name."""
    rows = resolved if applied else resolved.limit(0)
    n = rows.count()
    return rows.select(
        "seq", "id", "name",
        F.when(F.col("search") != F.col("name"), F.col("search")).alias("alias"),
        F.lit(n).cast("bigint").alias("n_saved"),
    )


def station_renames(stations: DataFrame, hits: DataFrame) -> DataFrame:
    """Stored stations whose provider stop name now differs exactly from the stored one."""
    provider = hits.where((F.col("kind") == "stop") & F.col("id").isNotNull()).select(
        "id", F.col("name").alias("provider_name")
    ).distinct()
    return stations.select("id", F.col("name").alias("stored_name")).join(provider, "id").where(
        F.col("stored_name") != F.col("provider_name")
    )
