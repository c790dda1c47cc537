"""Choosing the searches of a daily run under the provider's request limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.timefuncs import local_date_of
from farewatch.operators.plan import DAILY_OFFSETS
from farewatch.schemas import JOURNEY_KEY, SEARCH_KEY

MAX_REQUESTS = 1008


def search_budget_plan(
    fares: DataFrame, pages: DataFrame, routes: DataFrame, max_requests: int = MAX_REQUESTS, offsets: Sequence[int] = DAILY_OFFSETS
) -> DataFrame:
    """The routes and lead offsets to search first, by how much their fares move for each request.

    ``score`` is the mean change in cents between neighbouring fares of a journey (``route,
    departure, arrival, date, price, currency``), seen at that offset, divided by ``cost``,
    the mean number of pages of the route's searches. ``total_cost`` adds up the costs in
    the order of the scores, up to ``max_requests``. Every search takes a request at least,
    so no more than ``max_requests`` candidates ever meet to be added up.
    """
    usable = fares.where(F.col("price").isNotNull() & F.col("currency").isNotNull())
    before = Window.partitionBy(*JOURNEY_KEY, "currency").orderBy("date", "price")
    cents = F.round(F.col("price") * 100).cast("long")
    moves = (
        usable.withColumn("change", F.abs(cents - F.lag(cents).over(before)))
        .where("change is not null")
        .select("route", F.date_diff(local_date_of("departure"), local_date_of("date")).alias("offset_days"), "change")
        .where(F.col("offset_days").isin(list(offsets)))
        .groupBy("route", "offset_days")
        .agg(F.sum("change").alias("cents"), F.count(F.lit(1)).alias("n"))
    )
    searches = pages.groupBy(*SEARCH_KEY).agg(F.count_distinct("page_no").alias("pages"))
    costs = searches.groupBy("route").agg(F.ceil(F.avg("pages")).cast("long").alias("cost"))
    known = routes.select(F.col("id").alias("route")).distinct()
    scored = moves.join(costs, "route").join(known, "route", "left_semi")
    scored = scored.withColumn("score", F.col("cents") / (F.col("n") * F.col("cost")))
    order = [F.col("score").desc(), "route", "offset_days"]
    first = scored.orderBy(*order).limit(max_requests)
    total = F.sum("cost").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return first.select("route", "offset_days", "cost", "score", total.alias("total_cost")).where(F.col("total_cost") <= max_requests)
