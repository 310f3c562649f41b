"""Cluster users by engagement type: coding, pull requests, discussion or following."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import EVENT_TYPE_GROUPS, by_person, has_event_type
from forgepulse.functions.aggregates import share_if
from forgepulse.plans.lineage import materialize, materialize_with_metrics

_SHARE_FEATURES = {
    f"{group}_share": types for group, types in EVENT_TYPE_GROUPS.items()
}


def cluster_people(
    events: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Compute each user's share of events per type group and assign a ``persona`` cluster.

    K-means runs on the distinct feature vectors, weighted by user count, since there are far fewer
    of them than users. It can converge to a poor local optimum, so the best of ``num_runs`` fits is
    used. Personas are numbered in centroid order, starting with the lowest push share.
    """
    user_features = materialize(
        events.filter(by_person())
        .groupBy("username")
        .agg(
            *(
                share_if(has_event_type(*types)).alias(feature)
                for feature, types in _SHARE_FEATURES.items()
            )
        )
    )
    points, metrics = materialize_with_metrics(
        user_features.groupBy(*_SHARE_FEATURES).count(), mixes=F.count("*")
    )
    if metrics["mixes"] > num_clusters:
        centroids = _fit_centroids(points, num_clusters, num_runs)
    else:
        centroids = [list(row) for row in points.select(*_SHARE_FEATURES).collect()]
    return user_features.withColumn(
        "persona", _nearest_centroid(sorted(centroids)) if centroids else F.lit(0)
    )


def user_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five engagement personas."""
    return cluster_people(Dataset(spark, data_dir).kept())


def _fit_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    training_data = points.withColumn(
        "features", array_to_vector(F.array(*_SHARE_FEATURES))
    )
    k_means = KMeans(k=num_clusters, weightCol="count", tol=0.005)
    models = [k_means.setSeed(seed).fit(training_data) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_SHARE_FEATURES, centroid)
        )

    distances = [
        F.expr(
            f"struct({squared_distance_sql(centroid)} AS distance, {cluster_id} AS number)"
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["number"]
