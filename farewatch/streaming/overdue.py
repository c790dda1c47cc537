"""Alerts on planned searches that did not land in time, raised while pages land.

The stream's clock is the latest landing so far. When it passes the moment at which
the searches of a run are due, those without a landing up to then raise an alert.
First landings are kept by the day on which their search is due, so a batch reads
only the plans and landings that fall due with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farewatch.functions.timefuncs import SECONDS_PER_DAY, utc_date_of
from farewatch.operators.plan import search_calendar
from farewatch.schemas import SEARCH_KEY
from farewatch.session import checkpoint_root
from farewatch.sources.tables import empty_table, table_exists
from farewatch.streaming.ingest_stream import page_stream
from farewatch.streaming.keyed_table import KeyedTable



def _alert_fields() -> StructType:
    return StructType().add("scrape_ts", "long").add("route", "long").add("travel_date", "date").add("due", "long")


ALERTS = _alert_fields()
LANDINGS = _alert_fields().add("landed_us", "long").add("batch", "long").add("due_day", "date")
CLOCK = StructType().add("clock_us", "long").add("batch", "long")


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/alerts", SEARCH_KEY, ALERTS)


def _earlier(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """What the batches before this one recorded; an interrupted attempt of the same batch does not count."""
    if not table_exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < batch_id)


def raise_alerts(
    batch: DataFrame, batch_id: int, path: str, routes: DataFrame, runs: DataFrame, grace_s: int = SECONDS_PER_DAY
) -> None:
    """Record the landings of ``batch``, move the clock, and alert on the searches that have fallen due without a landing.

    An alert is withdrawn if a page that landed in time is read only after it was raised.
    """
    spark = batch.sparkSession
    due = (F.col("scrape_ts") + grace_s).alias("due")
    due_us = F.col("due") * 1_000_000
    landed = batch.groupBy(*SEARCH_KEY).agg(F.min(F.unix_micros("landed_at")).alias("landed_us"), F.max(F.unix_micros("landed_at")).alias("last_us"))
    landed = landed.select("*", due, utc_date_of(F.col("scrape_ts") + grace_s).alias("due_day")).checkpoint()
    before = _earlier(spark, f"{path}/clock", CLOCK, batch_id).agg(F.max("clock_us")).first()[0]
    latest = landed.agg(F.max("last_us")).first()[0]
    if latest is None:
        return
    clock = latest if before is None else max(before, latest)

    passed = (due_us < clock) & (due_us >= (before if before is not None else F.lit(-(1 << 62))))
    due_runs = runs.where(F.col("scrape_ts").isNotNull()).select("*", due).where(passed).drop("due")
    planned = search_calendar(routes, due_runs).select(*SEARCH_KEY, due)
    first_day, last_day = due_runs.agg(F.min(utc_date_of(F.col("scrape_ts") + grace_s)), F.max(utc_date_of(F.col("scrape_ts") + grace_s))).first()
    known = _earlier(spark, f"{path}/landings", LANDINGS, batch_id).where(F.col("due_day").between(F.lit(first_day), F.lit(last_day)))
    in_time = known.select(*SEARCH_KEY, "due", "landed_us").unionByName(landed.select(*SEARCH_KEY, "due", "landed_us")).where(F.col("landed_us") <= due_us)
    overdue = planned.distinct().join(in_time.select(*SEARCH_KEY), SEARCH_KEY, "left_anti").withColumn("_live", F.lit(True))
    withdrawn = landed.where((F.col("landed_us") <= due_us) & (due_us < F.lit(before))).select(*SEARCH_KEY, "due", F.lit(False).alias("_live"))

    alerts_table(spark, path).write(overdue.unionByName(withdrawn), batch_id)
    landed.select(*SEARCH_KEY, "due", "landed_us", "due_day").write.mode("overwrite").partitionBy("due_day").parquet(f"{path}/landings/batch={batch_id}")
    spark.range(1).select(F.lit(clock).alias("clock_us")).write.mode("overwrite").parquet(f"{path}/clock/batch={batch_id}")


def start_overdue_searches(
    spark: SparkSession, landing: str, out: str, checkpoint: str, routes: DataFrame, runs: DataFrame,
    fmt: str = "parquet", max_files_per_trigger: int | None = None, available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch landing pages for the planned searches of ``runs`` over ``routes``; read the alerts from :func:`alerts_table`."""
    checkpoint_root(spark)

    def run(batch: DataFrame, batch_id: int) -> None:
        raise_alerts(batch, batch_id, out, routes, runs)

    pages = page_stream(spark, landing, fmt, max_files_per_trigger, max_bytes_per_trigger).select(*SEARCH_KEY, "landed_at")
    writer = pages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
