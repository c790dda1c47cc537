"""How fares compare: a price index of the same journeys between runs, whether waiting paid, split and longer tickets.

The first two take fares with the columns ``route, departure, arrival, currency, date,
price``. A journey is ``(route, departure, arrival)``. Fares without currency or
without a price above 0 do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.timefuncs import SECONDS_PER_DAY, days_between
from farewatch.schemas import JOURNEY_KEY


def _usable(fares: DataFrame) -> DataFrame:
    return fares.where((F.col("price") > 0) & F.col("currency").isNotNull())


def journey_price_index(fares: DataFrame) -> DataFrame:
    """Per route, currency and run: an index of like-for-like price changes, 100 at the first run.

    Two neighbouring fares of one journey make a step, whose logarithmic change is
    spread evenly over the time between them. Between two runs the index follows
    the mean rate of the steps that span both (``n_journeys``), and stays where
    there are none. So a journey that is seen only once moves nothing.
    """
    per_run = _usable(fares).groupBy(*JOURNEY_KEY, "currency", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("price")).alias("logs")
    )
    before = Window.partitionBy(*JOURNEY_KEY, "currency").orderBy("date")
    last = F.lag(F.struct("date", "n", "logs")).over(before)
    steps = per_run.withColumn("last", last).select(
        "route", "currency", "date", F.col("last.date").alias("since"),
        # Fares repeated for one run pair up with each fare of the run before.
        F.coalesce(F.col("n") * F.col("last.n"), F.lit(0)).alias("pairs"),
        F.coalesce(
            (F.col("logs") * F.col("last.n") - F.col("last.logs") * F.col("n")) / (F.col("date") - F.col("last.date")), F.lit(0.0)
        ).alias("rate"),
    )
    # A step counts for the runs after its start up to its end, so running sums of starts and ends give the open steps.
    starts = F.struct(F.col("since").alias("date"), F.col("pairs"), F.col("rate"))
    ends = F.struct(F.col("date"), (-F.col("pairs")).alias("pairs"), (-F.col("rate")).alias("rate"))
    changes = (
        steps.select("route", "currency", F.explode(F.array(starts, ends)).alias("c"))
        .where("c.date is not null")
        .groupBy("route", "currency", "c.date")
        .agg(F.sum("c.pairs").alias("pairs"), F.sum("c.rate").alias("rate"))
    )
    runs = Window.partitionBy("route", "currency").orderBy("date")
    earlier = runs.rowsBetween(Window.unboundedPreceding, -1)
    open_steps = changes.select(
        "route", "currency", "date",
        F.coalesce(F.sum("pairs").over(earlier), F.lit(0)).alias("n_journeys"),
        F.sum("rate").over(earlier).alias("rates"),
        (F.col("date") - F.lag("date").over(runs)).alias("seconds"),
    )
    growth = F.when(F.col("n_journeys") > 0, F.col("seconds") * F.col("rates") / F.col("n_journeys")).otherwise(0.0)
    return open_steps.select(
        "route", "currency", "date", (100 * F.exp(F.sum(growth).over(runs))).alias("index_value"), "n_journeys"
    )


def buy_or_wait(fares: DataFrame) -> DataFrame:
    """Per route, currency and whole days before departure: what waiting would have brought after each observed fare.

    Only fares with a later one of the same journey and currency count.
    ``avg_best_change`` compares a fare with the lowest later one,
    ``avg_last_change`` with the last one; below 0, waiting paid.
    """
    later = (
        Window.partitionBy(*JOURNEY_KEY, "currency").orderBy(F.col("date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = (
        _usable(fares)
        .withColumn("best", F.min("price").over(later))
        .withColumn("last", F.max(F.struct("date", "price")).over(later)["price"])
        .where(F.col("best").isNotNull())
        .withColumn("days_in_advance", days_between("departure", "date"))
    )
    return seen.groupBy("route", "currency", "days_in_advance").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col("best") < F.col("price")).alias("n_cheaper_later"),
        F.avg(F.col("best") / F.col("price") - 1).alias("avg_best_change"),
        F.avg(F.col("last") / F.col("price") - 1).alias("avg_last_change"),
    )


def split_tickets(fares: DataFrame, routes: DataFrame, min_change_s: int = 600) -> DataFrame:
    """Fares that two tickets by way of another station undercut, with the cheapest such split.

    ``fares`` has one ``price`` per journey, ``routes`` the stations of each route. The
    first ticket starts no earlier than the through journey, the second ends no
    later, with at least ``min_change_s`` seconds between them, all in one currency.
    Candidates meet by route, currency and UTC day of departure, so only journeys
    that could connect are compared. Sums are rounded to cents.
    """
    ends = routes.select(F.col("id").alias("route"), "origin", "destination")
    first_leg = ends.toDF("first_route", "origin", "via")
    second_leg = ends.toDF("second_route", "via", "destination")
    ways = (
        ends.join(first_leg, "origin").join(second_leg, ["via", "destination"])
        .where((F.col("via") != F.col("origin")) & (F.col("via") != F.col("destination")))
        .select("route", "first_route", "second_route", "via")
        .distinct()
    )
    usable = F.col("currency").isNotNull() & F.col("price").isNotNull() & (F.col("arrival") >= F.col("departure"))
    known = fares.where(usable).select(*JOURNEY_KEY, "currency", "price")
    day = lambda second: F.floor(F.col(second) / SECONDS_PER_DAY)

    def ticket(name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in (*JOURNEY_KEY, "price")]
        return known.select(*columns, "currency", day("departure").alias("day"))

    days = lambda start: F.explode(F.sequence(day(start), day("arrival")))
    through = known.join(ways, "route").withColumn("day", days("departure"))
    begun = (
        through.join(ticket("first"), ["first_route", "currency", "day"])
        .where((F.col("first_departure") >= F.col("departure")) & (F.col("first_arrival") + min_change_s <= F.col("arrival")))
        .withColumn("ready", F.col("first_arrival") + min_change_s)
    )
    splits = (
        begun.withColumn("day", days("ready"))
        .join(ticket("second"), ["second_route", "currency", "day"])
        .where((F.col("second_departure") >= F.col("ready")) & (F.col("second_arrival") <= F.col("arrival")))
        .withColumn("split_price", F.round(F.col("first_price") + F.col("second_price"), 2))
        .where(F.col("split_price") < F.col("price"))
    )
    best = splits.groupBy(*JOURNEY_KEY, "currency", "price").agg(
        F.min(F.struct("split_price", "via")).alias("best"), F.count(F.lit(1)).alias("n_splits")
    )
    return best.select(
        *JOURNEY_KEY, "currency", "price", "best.split_price",
        F.round(F.col("price") - F.col("best.split_price"), 2).alias("saving"), "best.via", "n_splits",
    )


def longer_tickets(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Latest fares that a ticket to a station further on undercuts, if it is left early at the wanted one.

    ``fares`` holds every observed fare with its ``changes`` (see ``payload.train_changes``);
    the latest with a price counts. The longer ticket starts at the same station, no
    earlier than the journey, and has a change of trains at the journey's destination no
    later than its arrival. Tickets and journeys meet by both stations, currency and UTC
    day of departure. Trains that arrive before they depart are left out.
    """
    latest = fares.where("price is not null").groupBy(*JOURNEY_KEY).agg(
        F.max_by(F.struct("price", "currency", "changes"), "date").alias("fare")
    )
    ends = routes.select(F.col("id").alias("route"), "origin", "destination").distinct()
    known = latest.select(*JOURNEY_KEY, "fare.*").where("currency is not null and arrival >= departure").join(ends, "route")
    day = lambda second: F.floor(F.col(second) / SECONDS_PER_DAY)
    longer = (
        known.select(
            F.struct(*JOURNEY_KEY).alias("longer"), F.col("departure").alias("longer_departure"), day("departure").alias("day"),
            "origin", "currency", F.col("price").alias("longer_price"), F.col("destination").alias("longer_to"), F.inline("changes"),
        )
        .withColumnsRenamed({"station": "destination", "arrival": "left_at"})
        .where((F.col("destination") != F.col("longer_to")) & (F.col("left_at") >= F.col("longer_departure")))
    )
    wanted = known.drop("changes").withColumn("day", F.explode(F.sequence(day("departure"), day("arrival"))))
    saving = F.round(F.col("price") - F.col("longer_price"), 2)
    cheaper = wanted.join(longer, ["origin", "destination", "currency", "day"]).where(
        (F.col("longer_departure") >= F.col("departure")) & (F.col("left_at") <= F.col("arrival")) & (saving > 0)
    )
    # A ticket may change twice at the same station, but counts once.
    best = cheaper.groupBy(*JOURNEY_KEY, "currency", "price").agg(
        F.min(F.struct("longer_price", "longer_to")).alias("best"), F.countDistinct("longer").alias("n_longer")
    )
    return best.select(*JOURNEY_KEY, "currency", "price", "best.longer_price", saving.alias("saving"), "best.longer_to", "n_longer")
