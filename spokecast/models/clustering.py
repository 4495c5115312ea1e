"""Deterministic k-means clustering of station profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokecast.functions.columns import aliased_exprs
from spokecast.models.partitioning import arrange_for_fitting
from spokecast.sources.workspace import materialize, materialize_with_metrics


def cluster_profiles(
    stations: DataFrame,
    num_clusters: int,
    seed: int,
    max_passes: int = 300,
    starts: int = 10,
) -> DataFrame:
    """Cluster rows by their ``profile`` array and add the cluster ``label``.

    K-means iterates until no assignment changes. A run that does not converge within ``max_passes``, or
    leaves a cluster empty, is retried with the next seed. Raises ``RuntimeError`` if all ``starts`` attempts fail.
    """
    stations = materialize(stations)
    profiles = stations.groupBy("profile").agg(*aliased_exprs(weight="count(*)"))
    profiles, metrics = materialize_with_metrics(profiles, profiles="count(*)")
    num_clusters = min(num_clusters, metrics["profiles"])
    if num_clusters < 2:
        return stations.withColumn("label", lit(0))
    features = array_to_vector("profile")
    train_df = arrange_for_fitting(
        profiles, ["profile"], metrics["profiles"]
    ).withColumn("features", features)
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="label",
        tol=0.0,
        maxIter=max_passes,
    )
    for attempt in range(starts):
        model = kmeans.setSeed(seed + attempt).fit(train_df)
        if (
            model.summary.numIter < max_passes
            and sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ):
            return model.transform(stations.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"{num_clusters} clusters did not settle in {starts} starts of {max_passes} passes"
    )
