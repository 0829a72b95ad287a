"""Clustering of series by weekday profile, so that sparse series can share a model."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt, when

from shelfcast.functions.arrays import array_subtract, dot
from shelfcast.layout import SHOP_ITEM, WEEK, Layout
from shelfcast.operators.facts import sparsify
from shelfcast.sources.workspace import materialize

# Once no centroid moves more than this, no series is closer to another centroid by twice this value.
_CONVERGENCE_TOLERANCE = 5e-7
_MAX_ITERATIONS = 500
_MAX_INITIALIZATIONS = 20


def compute_weekday_shares(sales: DataFrame, layout: Layout = SHOP_ITEM) -> DataFrame:
    """Compute total `units` and their Monday-to-Sunday shares for each series with sales."""
    value = col(layout.value)
    weekday = F.weekday(layout.time)
    weekday_totals = [
        F.sum(when(weekday == day, value).otherwise(0)) for day in range(WEEK)
    ]
    shares = array([units / F.sum(value) for units in weekday_totals])
    return (
        sparsify(sales.dropna(), layout)
        .groupBy(*layout.keys)
        .agg(F.sum(value).alias("units"), shares.alias("weekday_shares"))
    )


def cluster_by_weekday_profile(
    shares: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means `cluster_id` and each series' `distance` from its cluster centroid.

    No cluster is empty. With fewer distinct profiles than `num_clusters`, each gets its own cluster.
    """
    points = materialize(shares).withColumn("_point", array_to_vector("weekday_shares"))
    num_clusters = (
        points.select("weekday_shares").distinct().limit(num_clusters).count()
    )
    if num_clusters > 1:
        assigned = _fit_kmeans(points, num_clusters, seed).transform(points)
    else:
        assigned = points.withColumn("cluster_id", lit(0))
    centroid = array([avg(col("weekday_shares")[day]) for day in range(WEEK)])
    centroids = assigned.groupBy("cluster_id").agg(centroid.alias("_mean"))
    offset = array_subtract("weekday_shares", "_mean")
    return assigned.join(broadcast(centroids), "cluster_id").select(
        *shares.columns, "cluster_id", sqrt(dot(offset, offset)).alias("distance")
    )


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means on distinct points weighted by count, retrying if any cluster is empty."""
    weighted = materialize(points.groupBy("_point").agg(count("*").alias("_weight")))
    kmeans = KMeans(
        featuresCol="_point",
        weightCol="_weight",
        predictionCol="cluster_id",
        k=num_clusters,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    for attempt_seed in range(seed, seed + _MAX_INITIALIZATIONS):
        model = kmeans.setSeed(attempt_seed).fit(weighted)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
        kmeans.setInitMode("random")
    raise RuntimeError(
        f"{_MAX_INITIALIZATIONS} starts of k-means all left a cluster empty"
    )
