"""What was known of a journey's fare at set moments, and how long journeys stay on sale.

Fares have the columns ``route, departure, arrival, date, price, currency``; an offer
without a price counts too. A journey is ``(route, departure, arrival)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.timefuncs import SECONDS_PER_DAY, days_between
from farewatch.operators.plan import DAILY_OFFSETS
from farewatch.schemas import JOURNEY_KEY


def fare_as_of(fares: DataFrame, known_until: int | None, days_before: Sequence[int] = DAILY_OFFSETS) -> DataFrame:
    """Each journey's fare as it stood ``days_before`` whole days before departure.

    An offer is valid from its date until the journey's next one, so each looks up the
    moments it covers itself and nothing is joined. A moment without an earlier offer,
    or after ``known_until``, has no row; an offer without price is valid like any other.
    Of several offers of one date, the dearest counts, and one without price the least.
    """
    order = Window.partitionBy(*JOURNEY_KEY).orderBy("date", F.col("price").asc_nulls_first(), "currency")
    spans = fares.withColumn("until", F.lead("date").over(order))

    def valid(days):
        moment = F.col("departure") - days * SECONDS_PER_DAY
        next_offer = F.col("until").isNull() | (moment < F.col("until"))
        return (moment >= F.col("date")) & next_offer & (moment <= F.lit(known_until))

    moments = F.filter(F.array(*(F.lit(d) for d in days_before)), valid)
    return spans.select(
        *JOURNEY_KEY, F.explode(moments).alias("days_before"), F.col("date").alias("offer_date"), "price", "currency"
    )


def sold_out_survival(fares: DataFrame) -> DataFrame:
    """Per route, the share of journeys that still have a fare at each lead time (a Kaplan-Meier estimate).

    A journey enters with its first priced offer and is lost on the first later day with an
    unpriced one. One that is never lost counts as long as it was observed, and no longer:
    it makes neither a loss nor a survivor afterwards. One row for each route and
    ``days_in_advance`` with a loss.
    """
    day = days_between("departure", "date")
    journeys = (
        fares.withColumn("day", day)
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.max(F.when(F.col("price").isNotNull(), F.col("day"))).alias("entry"),
            F.min("day").alias("last"),
            # No more values than days between the first offer and departure.
            F.collect_set(F.when(F.col("price").isNull(), F.col("day"))).alias("unpriced"),
        )
        .where("entry is not null")
        .withColumn("lost", F.array_max(F.filter("unpriced", lambda d: d < F.col("entry"))))
    )
    steps = F.array(
        F.struct(F.col("entry").alias("day"), F.lit(1).alias("open"), F.lit(0).alias("lost")),
        F.struct(F.coalesce("lost", "last").alias("day"), F.lit(-1).alias("open"), F.col("lost").isNotNull().cast("int").alias("lost")),
    )
    days = (
        journeys.select("route", F.explode(steps).alias("step"))
        .groupBy("route", F.col("step.day").alias("days_in_advance"))
        .agg(F.sum("step.open").alias("open"), F.sum("step.lost").alias("n_lost"))
    )
    countdown = Window.partitionBy("route").orderBy(F.col("days_in_advance").desc())
    at_risk = F.sum("open").over(countdown.rowsBetween(Window.unboundedPreceding, -1))
    losses = days.withColumn("n_at_risk", at_risk).where("n_lost > 0")
    return losses.select(
        "route", "days_in_advance", "n_at_risk", "n_lost",
        F.product(1 - F.col("n_lost") / F.col("n_at_risk")).over(countdown).alias("survival"),
    )
