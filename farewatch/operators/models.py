"""Learned views of the fare history: unusual prices, fare-curve forecasts and curve shapes.

All three work on *relative* prices (an observation divided by its journey's
mean price), so journeys of different price levels share one curve. Curves
are small aggregates (route x currency x lead day); per-journey work is
bounded by the number of runs that observed a journey.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.timefuncs import days_between
from farewatch.operators.analytics import lower_median, observed
from farewatch.session import checkpoint_root

# Robust z-score above which a price is flagged (modified z-score of Iglewicz and Hoaglin).
ANOMALY_Z = 3.5
MIN_GROUP_OBS = 5
LEAD_BUCKET_DAYS = 7
LEAD_BUCKETS = 11  # 0-6, 7-13, ..., 63-69, 70 and more


def priced_observations(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Priced offers of stored journeys with lead time and price relative to the journey's mean in its currency."""
    obs = observed(offers, journeys).withColumn("days_in_advance", days_between("departure", "date"))
    mean = F.avg("price").over(Window.partitionBy("journey", "currency"))
    return obs.withColumn("rel_price", F.col("price") / mean)


def fare_anomaly_flags(offers: DataFrame, journeys: DataFrame, z: float = ANOMALY_Z, min_obs: int = MIN_GROUP_OBS) -> DataFrame:
    """Each priced observation with the median and MAD of its (route, currency, lead day) group.

    ``robust_z`` = 0.6745 (price - median) / MAD; flagged when |robust_z| > ``z``
    in groups of at least ``min_obs`` observations. A group whose MAD is 0
    flags only prices that differ from its median.
    """
    checkpoint_root(offers.sparkSession)
    # Both statistics and the result read these rows; the checkpoints join them once.
    obs = observed(offers, journeys).withColumn("days_in_advance", days_between("departure", "date")).checkpoint()
    g = ["route", "currency", "days_in_advance"]

    def back(left: DataFrame, right: DataFrame) -> DataFrame:
        # Null-safe on every group column, so offers without a currency keep their group.
        cond = [left[c].eqNullSafe(right[c]) for c in g]
        return left.join(right, cond).drop(*[right[c] for c in g])

    med = obs.groupBy(*g).agg(lower_median("price").alias("median_price"), F.count(F.lit(1)).alias("n_group"))
    dev = back(obs, med).withColumn("abs_dev", F.abs(F.col("price") - F.col("median_price"))).checkpoint()
    mad = dev.groupBy(*g).agg(lower_median("abs_dev").alias("mad"))
    scored = back(dev, mad).withColumn(
        "robust_z",
        F.when(F.col("mad") > 0, 0.6745 * (F.col("price") - F.col("median_price")) / F.col("mad")),
    )
    flag = (F.col("n_group") >= min_obs) & F.when(
        F.col("mad") > 0, F.abs(F.col("robust_z")) > z
    ).otherwise(F.col("abs_dev") > 0)
    return scored.select(
        "id", "journey", "route", "date", "days_in_advance", "price", "currency",
        "median_price", "mad", "n_group", "robust_z", flag.alias("is_anomaly"),
    )


def lead_bucket(days_col):
    """Weekly lead-time bucket: 0 for 0-6 days, ..., the last bucket for 70 days and more."""
    return F.least(F.floor(days_col / LEAD_BUCKET_DAYS), F.lit(LEAD_BUCKETS - 1)).cast("int")


def fare_changes(obs: DataFrame, min_obs: int = 3) -> DataFrame:
    """Typical price change between weekly lead buckets, learned within journeys.

    Consecutive priced observations of one journey give log(price / previous
    price) for a (from bucket, to bucket) move; the approximate median per currency
    and move is kept where at least ``min_obs`` moves were seen. Comparing a
    journey with itself keeps its price level out of the estimate.
    """
    w = Window.partitionBy("journey", "currency").orderBy("date")
    moves = (
        obs.withColumn("prev_price", F.lag("price").over(w))
        .withColumn("prev_days", F.lag("days_in_advance").over(w))
        .where((F.col("prev_price") > 0) & (F.col("price") > 0) & (F.col("prev_days") >= 0) & (F.col("days_in_advance") >= 0))
        .select(
            "currency",
            lead_bucket(F.col("prev_days")).alias("from_bucket"),
            lead_bucket(F.col("days_in_advance")).alias("bucket"),
            F.log(F.col("price") / F.col("prev_price")).alias("log_change"),
        )
    )
    return moves.groupBy("currency", "from_bucket", "bucket").agg(
        F.percentile_approx("log_change", 0.5).alias("log_change"), F.count(F.lit(1)).alias("n_moves")
    ).where(F.col("n_moves") >= min_obs)


def price_forecast(offers: DataFrame, journeys: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Predicted price of each journey at every lead day between its latest observation and departure.

    From the latest priced observation (lead ``from_days``, price
    ``last_price``): predicted(d) = last_price * exp(typical log change from
    the bucket of ``from_days`` to the bucket of d); the last price itself
    where no such move has been learned. ``changes`` defaults to changes
    learned from the same offers.
    """
    obs = priced_observations(offers, journeys)
    changes = changes if changes is not None else fare_changes(obs)
    latest = obs.groupBy("journey", "route", "currency").agg(
        F.max_by(F.struct("date", "days_in_advance", "price"), "date").alias("l")
    ).select("journey", "route", "currency", F.col("l.date").alias("from_date"),
             F.col("l.days_in_advance").alias("from_days"), F.col("l.price").alias("last_price"))
    ahead = (
        latest.where(F.col("from_days") > 0)
        .withColumn("from_bucket", lead_bucket(F.col("from_days")))
        .withColumn("days_in_advance", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("from_days") - 1)))
        .withColumn("bucket", lead_bucket(F.col("days_in_advance")))
        .join(changes.select("currency", "from_bucket", "bucket", "log_change"), ["currency", "from_bucket", "bucket"], "left")
    )
    return ahead.select(
        "journey", "route", "currency", "from_date", "from_days", "last_price", "days_in_advance",
        (F.col("last_price") * F.exp(F.coalesce(F.col("log_change"), F.lit(0.0)))).alias("predicted_price"),
    )


def curve_features(offers: DataFrame, journeys: DataFrame, min_points: int = 2) -> DataFrame:
    """Per journey: mean relative price in each lead bucket (1.0 where a bucket is unobserved)."""
    obs = priced_observations(offers, journeys).where(F.col("days_in_advance") >= 0).withColumn(
        "bucket", lead_bucket(F.col("days_in_advance"))
    )
    per = obs.groupBy("journey", "route", "bucket").agg(F.avg("rel_price").alias("rel"), F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("journey", "route").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "rel"))).alias("m"), F.sum("n").alias("n_obs")
    ).where(F.col("n_obs") >= min_points)
    features = F.array(*[F.coalesce(F.col("m")[i], F.lit(1.0)) for i in range(LEAD_BUCKETS)])
    return agg.select("journey", "route", "n_obs", features.alias("features"))


def fare_curve_clusters(offers: DataFrame, journeys: DataFrame, k: int = 4, seed: int = 1):
    """KMeans clusters of journeys by curve shape; returns (assignments, cluster centres)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    feats = curve_features(offers, journeys).withColumn("fv", array_to_vector("features")).cache()
    spark = feats.sparkSession
    if feats.limit(1).count() == 0:
        empty = spark.createDataFrame(
            [], "journey bigint, route bigint, cluster int, n_obs bigint, features array<double>, late_vs_early double"
        )
        return empty, spark.createDataFrame([], "cluster int, centre array<double>")
    model = KMeans(k=k, seed=seed, featuresCol="fv", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats).select(
        "journey", "route", F.col("cluster").cast("int").alias("cluster"), "n_obs",
        vector_to_array("fv").alias("features"),
    )
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    late = F.col("features")[0]
    early = F.aggregate(F.slice("features", 5, LEAD_BUCKETS - 4), F.lit(0.0), lambda a, x: a + x) / (LEAD_BUCKETS - 4)
    # One price has no shape: such journeys are listed without a cluster.
    single = curve_features(offers, journeys, min_points=1).where("n_obs < 2").select(
        "journey", "route", F.lit(None).cast("int").alias("cluster"), "n_obs", "features"
    )
    return assigned.unionByName(single).withColumn("late_vs_early", late / early), centres
