"""Segment members by age, condition count, utilisation and cost."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from claimlake.learning.features import feature_vector, log_scaled
from claimlake.session import materialize

FEATURES = ("age", "illness", "hospital_use", "physician_use", "cost")


def segment_members(
    member_years: DataFrame, num_segments: int = 6, seed: int = 2008
) -> DataFrame:
    """Cluster member years with a non-null age using k-means on standardised features.

    Segments are numbered from 0 in ascending order of cost. ``centre_distance`` is the Euclidean distance to the mean
    of the segment's members.
    """
    members = member_years.filter(col("age").isNotNull()).select(
        "patient_id",
        "year",
        "age",
        col("condition_count").alias("illness"),
        log_scaled("inpatient_count").alias("hospital_use"),
        log_scaled("carrier_count").alias("physician_use"),
        log_scaled("total_payment").alias("cost"),
    )
    members = materialize(members, "segment-features")
    if members.isEmpty():
        return _with_centroid_distances(
            members.withColumn("segment_id", lit(0).cast("long"))
        )

    scaled_df = _standardise_features(members).withColumn(
        "features", feature_vector(FEATURES)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(scaled_df)
    costs = [centroid[FEATURES.index("cost")] for centroid in model.clusterCenters()]
    clusters_by_cost = lit(sorted(range(len(costs)), key=costs.__getitem__))
    segment_id = array_position(clusters_by_cost, col("prediction")) - 1
    return _with_centroid_distances(
        model.transform(scaled_df).withColumn("segment_id", segment_id)
    )


def _standardise_features(members: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features are set to 0."""

    def stddev_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), stddev_pop(name))

    stats = members.agg(
        *(struct(avg(name), stddev_or_null(name)).alias(name) for name in FEATURES)
    ).first()
    return members.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in stats.asDict().items()
        }
    )


def _with_centroid_distances(clustered_df: DataFrame) -> DataFrame:
    centroids = clustered_df.groupBy("segment_id").agg(
        *(avg(name).alias(f"centre_{name}") for name in FEATURES)
    )
    distance = sqrt(sum((col(name) - col(f"centre_{name}")) ** 2 for name in FEATURES))
    # Safe to broadcast: there is only one centroid per segment.
    joined_df = clustered_df.join(broadcast(centroids), "segment_id", "left")
    return joined_df.select(
        "patient_id", "year", "segment_id", distance.alias("centre_distance")
    )
