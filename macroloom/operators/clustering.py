"""k-means with deterministic initialization.

MLlib's random initialization depends on how the rows are partitioned. This implementation starts
from equal-sized groups ordered by level (the vector sum), so the clusters depend only on the data.
No step increases the sum of squares, so the result is never worse than that initial grouping.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from macroloom.functions.literals import nested_literal
from macroloom.operators.ranking import number_rows

MAX_PASSES = 500
_BANDS_PER_CLUSTER = 100
# Distances to a centroid within this tolerance are just floating-point summation error.
_DISTANCE_TOLERANCE = 1e-12

type Centres = dict[int, list[float]]


def k_means(
    points: DataFrame,
    id_column: str,
    vector_column: str,
    dimensions: int,
    k: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to the cluster's centroid.

    ``vector_column`` has ``dimensions`` elements. Each iteration is one aggregation to at most ``k``
    rows. Iteration stops when the fraction of points closer to another centroid than to their own
    is at most ``tolerance``. Empty clusters are reseeded from the farthest outliers.
    """
    ranked_df = number_rows(
        points.withColumn("_level", _array_sum(vector_column)), ["_level", id_column]
    )
    point_count = ranked_df.count()
    mean = array(*(avg(get(vector_column, i)) for i in range(dimensions))).alias("mean")
    reassigned_count = count_if(col("nearest.cluster") != col("label")).alias("moved")
    farthest = F.max(struct("nearest.distance", vector_column)).alias("farthest")
    band = floor((col("place") - 1) * k * _BANDS_PER_CLUSTER / max(point_count, 1))

    centroids = _fit_coarse_centroids(
        ranked_df.groupBy(band).agg(mean, count("*")).collect()
    )
    labels, seeds = lit(-1), {}
    for _ in range(MAX_PASSES):
        nearest = array_min(_distances(vector_column, centroids | seeds))
        assignments = ranked_df.select(
            vector_column, nearest.alias("nearest"), labels.alias("label")
        )
        clusters = (
            assignments.groupBy("nearest.cluster")
            .agg(mean, reassigned_count, farthest)
            .collect()
        )
        if not seeds and sum(row.moved for row in clusters) <= tolerance * point_count:
            break
        labels = nearest["cluster"]
        centroids = {row.cluster: row.mean for row in clusters}
        seeds = _seed_empty_clusters(clusters, k)
    else:
        raise RuntimeError(f"the clusters did not settle in {MAX_PASSES} passes")

    # Renumber clusters consecutively to remove gaps left by empty clusters.
    cluster_no = (
        array_position(nested_literal(sorted(centroids), "array<int>"), labels) - 1
    )
    distance = get(_distances(vector_column, centroids), "cluster_no")["distance"]
    return ranked_df.withColumn("cluster_no", cluster_no.cast("int")).select(
        *points.columns, "cluster_no", distance.alias("distance")
    )


def _fit_coarse_centroids(bands: list[Row]) -> Centres:
    """Warm-start with weighted k-means on a fixed number of level bands, saving most iterations."""
    if not bands:
        return {}
    band_ids, means, sizes = (np.array(column) for column in zip(*sorted(bands)))
    labels = band_ids // _BANDS_PER_CLUSTER
    for _ in range(MAX_PASSES):
        weights = (labels == np.unique(labels)[:, None]) * sizes
        centroids = weights @ means / weights.sum(axis=1, keepdims=True)
        previous_labels = labels
        labels = np.linalg.norm(means[:, None] - centroids, axis=2).argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
    return dict(enumerate(centroids.tolist()))


def _seed_empty_clusters(clusters: list[Row], k: int) -> Centres:
    empty_ids = sorted(set(range(k)) - {row.cluster for row in clusters})
    outliers = sorted((row.farthest for row in clusters), reverse=True)
    return dict(
        zip(
            empty_ids,
            (point for distance, point in outliers if distance > _DISTANCE_TOLERANCE),
        )
    )


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _distances(vector_column: str, centroids: Centres) -> Column:
    """Return a ``distance`` and ``cluster`` struct for each centroid, ordered by cluster."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with(
            vector_column, centroid["at"], lambda a, b: (a - b) * (a - b)
        )
        return struct(
            sqrt(_array_sum(squared_diffs)).alias("distance"),
            centroid["no"].alias("cluster"),
        )

    centroid_records = [
        {"no": cluster_id, "at": centroids[cluster_id]}
        for cluster_id in sorted(centroids)
    ]
    return transform(
        nested_literal(centroid_records, "array<struct<no: int, at: array<double>>>"),
        distance_to,
    )
