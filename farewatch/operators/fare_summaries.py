"""Daily fare summaries that can be merged, so that any window of days is answered from them alone.

A summary holds the number of fares, their lowest and highest price, and a quantile
sketch of a few kilobytes. It belongs to a route, a currency and a local day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewatch.functions.timefuncs import local_date_of
from farewatch.streaming.keyed_table import KeyedTable

KEY = ["route", "currency", "day"]
SCHEMA = (
    StructType().add("route", "long").add("currency", "string").add("day", "date")
    .add("n_obs", "long").add("min_price", "double").add("max_price", "double").add("prices", "binary")
)
# Ranks of a sketch of this size are off by less than half a percent of all prices.
SKETCH_SIZE = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def summarise(fares: DataFrame) -> DataFrame:
    """One summary per route, currency and local day of ``fares`` (``route, currency, date, price``)."""
    usable = fares.where(F.col("price").isNotNull() & F.col("currency").isNotNull())
    return usable.groupBy("route", "currency", local_date_of("date").alias("day")).agg(
        F.count("price").alias("n_obs"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("prices"),
    )


def merge(summaries: DataFrame, *key: str) -> DataFrame:
    """Summaries of the same ``key`` made one."""
    return summaries.groupBy(*key).agg(
        F.sum("n_obs").alias("n_obs"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).alias("prices"),
    )


class FareSummaryStore:
    """Summaries below one folder. New fares change those of their own days, and no earlier fare is read again."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, KEY, SCHEMA)

    def add(self, fares: DataFrame, batch_id: int) -> None:
        """Add fares that were not added before. Repeating the last batch changes nothing."""
        new = summarise(fares).checkpoint()
        earlier = self.table.current(before=batch_id).join(new.select(*KEY), KEY, "left_semi")
        self.table.write(merge(new.unionByName(earlier), *KEY), batch_id)

    def summaries(self) -> DataFrame:
        return self.table.current()


def fare_windows(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Prices of the ``days`` days that end with each summarised day, per route and currency.

    ``p10``, ``p50`` and ``p90`` are observed prices; the range and the number of fares are exact.
    """
    last_days = F.sequence(F.col("day"), F.date_add("day", days - 1))
    spread = summaries.withColumn("last_day", F.explode(last_days)).drop("day")
    ends = summaries.select("route", "currency", F.col("day").alias("last_day"))
    key = ["route", "currency", "last_day"]
    merged = merge(spread.join(ends, key, "left_semi"), *key)
    quantiles = (F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items())
    return merged.select(*key, "n_obs", "min_price", "max_price", *quantiles)
