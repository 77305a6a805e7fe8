"""Fitted models over the trips: per-vendor fare lines, duration and tip models,
demand forecasts and pickup hotspots.

Fits run on Spark: least squares as grouped sums, the models through
``pyspark.ml`` (distributed gradient steps and Lloyd iterations over
partitions). Held-out rows are chosen by a hash of ``trip_id``, so every
delivery of one trip falls on the same side of the split and nothing leaks
from training into scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.timeparts import duration_minutes, hour_of_day, hours_between
from farelane.operators.lookup import with_zone

# Standard metered rate in RatecodeID.
STANDARD_RATE = 1

# One in HOLDOUT_BUCKETS trips (by hash of trip_id) is held out for scoring.
HOLDOUT_BUCKETS = 5

# Trips kept for the duration model: metered minutes and miles in these bounds.
DURATION_RANGE = (1.0, 240.0)
DISTANCE_RANGE = (0.0, 100.0)

# Weeks of history averaged per hour of the week by the demand forecast.
FORECAST_HISTORY_WEEKS = 4
HOURS_PER_WEEK = 168

# Hotspots found by the clustering.
HOTSPOTS = 8


def held_out(key: str = "trip_id", buckets: int = HOLDOUT_BUCKETS) -> Column:
    """True for the scoring side of a deterministic split on ``key``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) == 0


def fare_per_mile_fit_by_vendor(trips: DataFrame) -> DataFrame:
    """Ordinary least squares ``fare = intercept + slope * miles`` per vendor.

    Standard-rate rows with positive miles and fare. One grouped pass with
    Spark's regression aggregates, which update means and co-moments online
    (numerically stable, mergeable across tasks). Vendors need two different
    distances; ``r2`` is NULL when all fares are equal.
    """
    t = trips.where(
        (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0) & (F.col("RatecodeID") == STANDARD_RATE)
    )
    y, x = F.col("fare_amount"), F.col("trip_distance")
    fit = t.groupBy(F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("_r2"),
        (F.min(x) < F.max(x)).alias("_x_varies"),
        (F.min(y) < F.max(y)).alias("_y_varies"),
    )
    return fit.where("_x_varies").select(
        "vendor_id", "n", "intercept", "slope", F.when(F.col("_y_varies"), F.col("_r2")).alias("r2")
    )


def duration_rows(trips: DataFrame) -> DataFrame:
    """Every trip with its features and the label ``duration_minutes``; missing zones and miles count as 0."""
    d = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    t = trips.select(
        "trip_id",
        F.coalesce("PULocationID", F.lit(0)).alias("pickup_zone"),
        F.coalesce("DOLocationID", F.lit(0)).alias("dropoff_zone"),
        hour_of_day("tpep_pickup_datetime").alias("hour"),
        F.coalesce("trip_distance", F.lit(0.0)).alias("trip_distance"),
        d.alias("duration_minutes"),
    )
    return t


def duration_training_rows(trips: DataFrame) -> DataFrame:
    """The rows of ``duration_rows`` that the duration model is fitted on: plausible minutes and miles."""
    lo, hi = DURATION_RANGE
    return duration_rows(trips).where(
        (F.col("pickup_zone") > 0)
        & (F.col("dropoff_zone") > 0)
        & F.col("duration_minutes").between(lo, hi)
        & (F.col("trip_distance") > DISTANCE_RANGE[0])
        & (F.col("trip_distance") <= DISTANCE_RANGE[1])
    )


def trip_duration_model(trips: DataFrame) -> DataFrame:
    """Fit minutes on pickup zone, drop-off zone, hour and miles; score held-out trips.

    Zones and hour are one-hot encoded; miles enter linearly and as a square
    root (short trips are slow per mile). Returns all held-out rows with
    ``predicted_minutes``; only the training rows are limited to plausible trips.
    """
    root = F.sqrt(F.greatest("trip_distance", F.lit(0.0)))
    train = duration_training_rows(trips).withColumn("sqrt_distance", root).where(~held_out())
    test = duration_rows(trips).withColumn("sqrt_distance", root).where(held_out())
    encoder = OneHotEncoder(
        inputCols=["pickup_zone", "dropoff_zone", "hour"],
        outputCols=["pickup_vec", "dropoff_vec", "hour_vec"],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["pickup_vec", "dropoff_vec", "hour_vec", "trip_distance", "sqrt_distance"], outputCol="features"
    )
    model = LinearRegression(featuresCol="features", labelCol="duration_minutes", regParam=0.01, maxIter=50)
    fitted = Pipeline(stages=[encoder, assembler, model]).fit(train)
    scored = fitted.transform(test)
    return scored.select(
        "trip_id", "pickup_zone", "dropoff_zone", "hour", "trip_distance", "duration_minutes",
        F.col("prediction").alias("predicted_minutes"),
    )


def tip_training_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Card-paid trips with a positive fare and a known pickup zone, labelled by tip > 0."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    t = with_zone(card, zones, "PULocationID", "pu", ["Borough"])
    return t.select(
        "trip_id",
        F.coalesce(F.col("pu_borough"), F.lit("(none)")).alias("borough"),
        hour_of_day("tpep_pickup_datetime").alias("hour"),
        F.coalesce("trip_distance", F.lit(0.0)).alias("trip_distance"),
        "fare_amount",
        F.coalesce("passenger_count", F.lit(0)).cast("double").alias("passengers"),
        (F.col("tip_amount") > 0).cast("double").alias("label"),
    )


def tip_given_classifier(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Logistic regression of tip given on borough, hour, miles, fare and passengers.

    Returns the held-out rows with the tip probability and the predicted label.
    """
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import vector_to_array

    rows = tip_training_rows(trips, zones)
    train = rows.where(~held_out())
    test = rows.where(held_out())
    stages = [
        StringIndexer(inputCol="borough", outputCol="borough_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["borough_ix", "hour"], outputCols=["borough_vec", "hour_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["trip_distance", "fare_amount", "passengers"], outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["borough_vec", "hour_vec", "numeric_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    scored = Pipeline(stages=stages).fit(train).transform(test)
    return scored.select(
        "trip_id",
        "borough",
        "hour",
        "fare_amount",
        F.col("label").cast("int").alias("tipped"),
        vector_to_array("probability")[1].alias("tip_probability"),
        F.col("prediction").cast("int").alias("predicted_tipped"),
    )


def _hour_floor(ts: Column) -> Column:
    """A wall-clock timestamp truncated to its hour, staying timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def zone_hour_demand_forecast(
    trips: DataFrame, zones: DataFrame, weeks: int = FORECAST_HISTORY_WEEKS
) -> DataFrame:
    """Hourly pickups per zone for the week after the data, from its recent history.

    Seasonal mean: the forecast for an hour is the zone's mean pickups at the
    same hour of the week over the last ``weeks`` weeks before the data's
    last pickup hour. Every zone gets all 168 forecast hours (zero where it
    had no pickups); the grid is generated per zone with ``explode``.
    """
    last = trips.select(_hour_floor(F.max("tpep_pickup_datetime"))).scalar()
    start = last - F.make_interval(days=F.lit(7 * weeks)) + F.expr("INTERVAL 1 HOUR")
    hour_ts = _hour_floor(F.col("tpep_pickup_datetime"))
    recent = trips.where(F.col("PULocationID").isNotNull()).select(
        F.col("PULocationID").alias("location_id"), hour_ts.alias("h")
    ).where((F.col("h") >= start) & (F.col("h") <= last))
    # Hours after the last data hour, 1..168, identify the hour of the week.
    offset = hours_between("h", last).cast("int")
    ahead = (HOURS_PER_WEEK - F.pmod(offset, F.lit(HOURS_PER_WEEK))).cast("int")
    history = recent.groupBy("location_id", ahead.alias("ahead")).agg((F.count(F.lit(1)) / weeks).alias("mean"))
    grid = zones.select(F.col("LocationID").alias("location_id")).distinct().select(
        "location_id", F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_WEEK))).alias("ahead")
    )
    out = grid.join(history, ["location_id", "ahead"], "left")
    return out.select(
        "location_id",
        (last + F.make_interval(hours=F.col("ahead"))).alias("forecast_hour"),
        F.coalesce("mean", F.lit(0.0)).alias("predicted_trips"),
    )


def pickup_hotspot_clusters(pickups: DataFrame, k: int = HOTSPOTS, seed: int = 1) -> DataFrame:
    """K-means hotspots of pickup positions (``lon, lat``): centre and size of each.

    ``pyspark.ml`` k-means runs Lloyd iterations as distributed aggregates;
    cluster sizes are a grouped count of the assignments.
    """
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pickups)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, featuresCol="features").fit(features)
    sizes = model.transform(features).groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    # The k centres (k rows, fixed by the parameter) come from the fitted model.
    centre_rows = pickups.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_lon double, centre_lat double",
    )
    return centre_rows.join(sizes, "cluster", "left").select(
        "cluster", "centre_lon", "centre_lat", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups")
    ).orderBy("cluster")
