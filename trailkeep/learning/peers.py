"""Cluster users into peer groups by their mix of statement types.

k-means with a small k often converges to a poor local optimum. Spark therefore fits several times
as many clusters as there are groups, and their centroids are then merged using Ward's method.
"""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.operators.joins import join_by_key
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.operators.versions import deduplicate_by_id
from trailkeep.session import generate_scratch_path, materialize, materialize_measuring
from trailkeep.sources.capture import LogReader, open_logs

_CLUSTERS_PER_GROUP = 8

# Run k-means until no centroid moves further than this, with no iteration limit.
_TOLERANCE = 1e-3
_UNLIMITED_ITERATIONS = 2**31 - 1


def assign_peer_groups(
    queries: DataFrame, num_groups: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's `peer_group` and the `distance` of their profile from the group mean.

    A profile is a sparse vector with one dimension per statement type, containing the fraction of
    the user's statements of that type. Only the types that the user ran are stored.
    """
    counts = materialize(
        deduplicate_by_id(queries, "query_id", "user_name", "query_type")
        .dropna()
        .groupBy("user_name", "query_type")
        .agg(F.count("*").alias("statements"))
    )
    return _with_distances(counts, _cluster_users(counts, num_groups, seed))


def _cluster_users(counts: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Return each user's number of `queries` and assigned `peer_group`."""
    query_types = counts.select("query_type").distinct()
    numbered = with_running_aggregates(
        query_types, [], ["query_type"], axis=RunningAggregate(F.sum, F.lit(1))
    )
    type_indices, num_features = materialize_measuring(numbered, F.count("*"))
    entry = F.struct((F.col("axis") - 1).cast("int").alias("axis"), "statements")
    profile = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(num_features).alias("size"),
        F.col("entries.axis").alias("indices"),
        F.transform("entries.statements", lambda count: count / F.col("queries")).alias(
            "values"
        ),
    )
    users = (
        join_by_key(counts, type_indices, ["query_type"])
        .groupBy("user_name")
        .agg(F.sum("statements"), F.sort_array(F.collect_list(entry)))
        .toDF("user_name", "queries", "entries")
    )
    # The struct matches Spark's sparse vector layout, so the files can be read as either type.
    spark = counts.sparkSession
    scratch_path = generate_scratch_path(counts.sparkSession, "step")
    users.select("user_name", "queries", profile.alias("profile")).write.parquet(
        scratch_path
    )
    vectors = spark.read.schema(StructType().add("profile", VectorUDT())).parquet(
        scratch_path
    )
    group = (
        _nearest_centroid(_fit_centroids(vectors, num_groups, seed))
        if num_features
        else F.lit(0)
    )
    return spark.read.parquet(scratch_path).select(
        "user_name", "queries", group.alias("peer_group")
    )


def _fit_centroids(vectors: DataFrame, num_groups: int, seed: int) -> list[np.ndarray]:
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        featuresCol="profile",
        k=num_groups * _CLUSTERS_PER_GROUP,
        seed=seed,
        solver="row",
    )
    model = kmeans.setTol(_TOLERANCE).setMaxIter(_UNLIMITED_ITERATIONS).fit(vectors)
    all_clusters = zip(model.summary.clusterSizes, model.clusterCenters(), strict=False)
    clusters = [(size, centroid) for size, centroid in all_clusters if size]

    def ward_merge_cost(pair: tuple[int, int]) -> float:
        (size, centroid), (other_size, other_centroid) = (
            clusters[index] for index in pair
        )
        return (
            size
            * other_size
            / (size + other_size)
            * np.sum((centroid - other_centroid) ** 2)
        )

    while len(clusters) > num_groups:
        i, j = min(combinations(range(len(clusters)), 2), key=ward_merge_cost)
        sizes, centroids = zip(clusters[i], clusters.pop(j), strict=True)
        clusters[i] = sum(sizes), np.average(centroids, axis=0, weights=sizes)
    return [centroid for _, centroid in clusters]


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    """Return the index of the centroid nearest to a user's `profile`."""

    def relative_distance(centroid: np.ndarray) -> Column:
        """Return the squared distance minus the profile's squared norm, common to all centroids."""
        products = F.zip_with(
            "profile.indices",
            "profile.values",
            lambda index, share: F.lit(centroid)[index] * share,
        )
        dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return float(centroid @ centroid) - 2 * dot_product

    distances = F.array(*map(relative_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _with_distances(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the Euclidean distance to the group mean. A type never run adds its squared mean."""
    shares = join_by_key(counts, assignments, ["user_name"])
    shares = shares.withColumn("share", F.col("statements") / F.col("queries"))
    group_sizes = assignments.groupBy("peer_group").agg(F.count("*").alias("users"))
    share_sums = shares.groupBy("peer_group", "query_type").agg(
        F.sum("share").alias("sum")
    )
    group_means = join_by_key(share_sums, group_sizes, ["peer_group"]).select(
        "peer_group", "query_type", (F.col("sum") / F.col("users")).alias("mean")
    )
    share, mean = F.col("share"), F.col("mean")
    group_stats = group_means.groupBy("peer_group").agg(
        F.count("*").alias("types"), F.sum(mean**2).alias("norm")
    )
    user_stats = (
        join_by_key(shares, group_means, ["peer_group", "query_type"])
        .groupBy("user_name", "queries", "peer_group")
        .agg(
            F.count("*").alias("own_types"),
            F.sum(mean**2).alias("own_norm"),
            F.sum((share - mean) ** 2).alias("in_own_types"),
        )
    )
    missing_types_term = F.when(
        F.col("own_types") < F.col("types"), F.col("norm") - F.col("own_norm")
    )
    distance = F.sqrt(
        F.col("in_own_types") + F.greatest(missing_types_term, F.lit(0.0))
    )
    return join_by_key(user_stats, group_stats, ["peer_group"]).select(
        "user_name", "queries", "peer_group", distance.alias("distance")
    )


def user_peer_groups(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Cluster all users into at most five peer groups. A large distance indicates an outlier."""
    return assign_peer_groups(open_logs(spark, data).history("query_history"))
