"""Cluster devices by the structural features of their designs."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.functions.arrays import length_of
from netsieve.models.roles import count_by_type
from netsieve.operators import skew
from netsieve.session import materialize

_SEED = 7


def cluster_device_profiles(designs: DataFrame, max_profiles: int) -> DataFrame:
    """Assign each host a ``profile`` (cluster) and compute its ``distance`` from the centroid.

    Each profile is named after its first host. Many devices have identical features, so k-means
    runs on the distinct feature vectors, weighted by host count.
    """
    counts = [*count_by_type(), length_of(F.col("ospf.no_passives"))]
    hosts = designs.select("host", F.array(*counts).alias("shape"))
    vectors = materialize(
        hosts.groupBy("shape")
        .agg(F.count("*").alias("weight"), F.min("host").alias("first_host"))
        .withColumn("point", F.transform("shape", F.log1p))
    )
    clustered = _with_cluster(vectors, max_profiles)
    means = [
        F.sum(F.col("point")[axis] * F.col("weight")) / F.sum("weight")
        for axis in range(len(counts))
    ]
    centroids = clustered.groupBy("cluster").agg(
        F.min("first_host").alias("profile"), F.array(*means).alias("mean")
    )
    squared_diffs = F.zip_with("point", "mean", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    assignments = clustered.join(F.broadcast(centroids), "cluster").select(
        "shape", "profile", distance.alias("distance")
    )
    return skew.join_lookup(hosts, assignments, ["shape"]).drop("shape")


def _with_cluster(vectors: DataFrame, k: int) -> DataFrame:
    n_vectors = vectors.count()
    if n_vectors <= k or k == 1:
        return vectors.withColumn("cluster", F.col("first_host") if k > 1 else F.lit(0))
    # Seeded initialization depends on row order, so partition and sort deterministically.
    ordered = (
        vectors.repartition(n_vectors // skew.ROWS_PER_TASK + 1, "shape")
        .sortWithinPartitions("shape")
        .withColumn("features", array_to_vector("point"))
    )
    kmeans = KMeans(k=k, seed=_SEED, weightCol="weight", predictionCol="cluster")
    return kmeans.fit(ordered).transform(ordered)
