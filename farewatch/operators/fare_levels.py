"""Lasting changes of a route's fare level, told apart from daily noise and from the rise towards departure."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.timefuncs import days_between, utc_date_of


def level_starts(values: np.ndarray, weights: np.ndarray, penalty: float, min_length: int = 1) -> list[int]:
    """Where each level of the best segmentation starts, the first at 0.

    The best segmentation has the least sum of weighted squared distances from each level's
    mean plus ``penalty`` for each level, none shorter than ``min_length``. For every end, the best last start is chosen
    given the best cost up to it; of equal ones the earliest, which makes fewer levels.
    """
    sums = [np.concatenate([[0.0], np.cumsum(weights * values**power)]) for power in range(3)]
    best, starts = np.full(len(values) + 1, np.inf), np.zeros(len(values) + 1, int)
    best[0] = 0
    for end in range(min_length, len(values) + 1):
        until = end - min_length + 1
        weight, total, squares = (s[end] - s[:until] for s in sums)
        cost = best[:until] + np.maximum(squares - total**2 / weight, 0.0) + penalty
        starts[end] = np.argmin(cost)
        best[end] = cost[starts[end]]
    found, end = [], len(values)
    while end:
        end = int(starts[end])
        found.append(end)
    return found[::-1]


def _shifts(days: pd.DataFrame, strictness: float, min_days: int) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    level, weight = days["level"].to_numpy(), days["n"].to_numpy(float)
    # Steps between neighbouring days tell the noise: a lasting shift is in one of them only.
    steps = np.diff(level) ** 2 / (1 / weight[1:] + 1 / weight[:-1])
    noise = max(float(np.median(steps)) / 0.455 if len(steps) else 0.0, 1e-6)  # 0.455: median of a squared normal value
    starts = level_starts(level, weight, strictness * noise * np.log(max(len(level), 2)), min_days)
    means = [np.average(level[a:b], weights=weight[a:b]) for a, b in zip(starts, [*starts[1:], len(level)])]
    return pd.DataFrame({
        "route": days["route"].iloc[0], "currency": days["currency"].iloc[0], "first_day": days["day"].iloc[starts[1:]].to_numpy(),
        "change": np.expm1(np.diff(means)), "n_days": np.diff([*starts[1:], len(level)]),
    })


def fare_level_shifts(fares: DataFrame, strictness: float = 4.0, min_days: int = 5) -> DataFrame:
    """Per route and currency, the UTC days on which fares moved to another level, and by what share.

    A fare (``route, departure, date, price, currency``) is compared with the usual one of its
    route, currency and lead time, so a day with many late bookings is no dear day. One
    mean per day goes into the search for levels. A level lasts ``min_days`` days with fares or
    more (``n_days``), so a cheap weekend is none. Higher ``strictness`` finds fewer shifts. Fares without currency or without a price
    above 0 do not count.
    """
    group = ["route", "currency"]
    daily = (
        fares.where("price > 0 and currency is not null")
        .groupBy(*group, utc_date_of("date").alias("day"), days_between("departure", "date").alias("lead"))
        .agg(F.sum(F.log("price")).alias("logs"), F.count(F.lit(1)).alias("n"))
    )
    usual = daily.groupBy(*group, "lead").agg((F.sum("logs") / F.sum("n")).alias("usual"))
    days = (
        daily.join(usual, [*group, "lead"])
        .groupBy(*group, "day")
        .agg((F.sum(F.col("logs") - F.col("n") * F.col("usual")) / F.sum("n")).alias("level"), F.sum("n").alias("n"))
    )
    schema = "route bigint, currency string, first_day date, change double, n_days bigint"
    return days.groupBy(*group).applyInPandas(lambda part: _shifts(part, strictness, min_days), schema)
