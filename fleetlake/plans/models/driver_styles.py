"""Cluster drivers into driving styles using speed and acceleration features."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.numeric import is_finite
from fleetlake.functions.rules import is_harsh_brake, is_moving
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.stations import join_stations
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

NUM_STYLES = 4
MIN_DRIVER_EVENTS = 30
FEATURE_COLUMNS = ("speed_ratio", "over_share", "brake_share", "mean_abs_acceleration")

_DRIVERS_PER_TASK = 200_000
_SEED = 1

# A standard deviation this small is floating-point error in a constant feature.
_MIN_STDDEV = 1e-12


def compute_driver_features(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for drivers with enough moving events under a known limit."""
    valid_events = events.filter(
        F.col("driver_id").isNotNull() & is_moving() & is_finite("acceleration_ms2")
    )
    deduplicated = deduplicate_events(
        valid_events, "driver_id", "next_station", "speed_kmh", "acceleration_ms2"
    )
    speed = F.col("speed_kmh")
    limit = F.col("max_speed")
    return (
        join_stations(deduplicated, stations.filter(limit > 0), "max_speed")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("events"),
            F.avg(speed / limit).alias("speed_ratio"),
            F.avg((speed > limit).cast("int")).alias("over_share"),
            F.avg(is_harsh_brake().cast("int")).alias("brake_share"),
            F.avg(F.abs("acceleration_ms2")).alias("mean_abs_acceleration"),
        )
        .filter(F.col("events") >= MIN_DRIVER_EVENTS)
        .drop("events")
    )


def cluster_styles(features: DataFrame, num_styles: int = NUM_STYLES) -> DataFrame:
    """Run k-means on the standardised features and add ``style_no``, where 1 is the slowest."""
    features = materialize(features)
    driver_count = features.count()
    if driver_count <= 1:
        return features.withColumn("style_no", F.lit(1))
    # Seeded initialisation samples per partition, so partitioning and order must be deterministic.
    training_data = (
        features.repartition(math.ceil(driver_count / _DRIVERS_PER_TASK), "driver_id")
        .sortWithinPartitions("driver_id")
        .withColumn("features", _standardised_feature_vector(features))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=num_styles, seed=_SEED, maxIter=300, solver="row").fit(
        training_data
    )
    centroids = model.clusterCenters()
    sizes = model.summary.clusterSizes
    clusters_by_speed = sorted(
        (cluster for cluster in range(len(centroids)) if sizes[cluster]),
        key=lambda cluster: tuple(centroids[cluster]),
    )
    style_no = F.array_position(F.lit(clusters_by_speed), F.col("prediction")).cast(
        "int"
    )
    return model.transform(training_data).select(
        *features.columns, style_no.alias("style_no")
    )


def driver_style_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Cluster drivers into four driving styles for targeted coaching."""
    data = Dataset(spark, location)
    return cluster_styles(compute_driver_features(data.events, data.stations))


def _standardised_feature_vector(features: DataFrame) -> Column:
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    z_scores = [
        (
            F.round((F.col(name) - mean) / stddev, 9)
            if stddev > _MIN_STDDEV
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    ]
    return array_to_vector(F.array(*z_scores))
