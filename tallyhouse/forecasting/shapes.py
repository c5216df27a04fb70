"""Cluster series by their seasonal shape (normalised monthly sales profile)."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tallyhouse.forecasting.series import MIN_SEASONAL_MONTHS, fill_gaps
from tallyhouse.functions.dates import MONTHS_PER_YEAR
from tallyhouse.functions.numbers import ratio
from tallyhouse.session import materialized

Centroids = list[list[float]]
SAME_SHAPE_DISTANCE = 1e-9


def compute_seasonal_shapes(totals: DataFrame) -> DataFrame:
    """Compute ``shape`` and ``peak_month`` for series with two observed years and positive sales.

    A shape holds each calendar month's mean divided by the series' overall monthly mean.
    """
    monthly_stats = (
        fill_gaps(totals, "total")
        .filter(col("n_obs") >= MIN_SEASONAL_MONTHS)
        .groupBy("series", F.month("ds").alias("month"))
        .agg((F.sum("total") * 100).alias("cents"), count("*").alias("count"))
        .withColumn("mean", ratio(col("cents"), col("count")))
    )
    series_stats = monthly_stats.groupBy("series").agg(
        sort_array(collect_list(struct("month", "mean")))["mean"].alias("means"),
        ratio(F.sum("cents"), F.sum("count")).alias("overall"),
    )
    return series_stats.filter(col("overall") > 0).select(
        "series",
        array_position("means", array_max("means")).cast("int").alias("peak_month"),
        transform("means", lambda mean: mean / col("overall")).alias("shape"),
    )


def cluster_shapes(
    shapes: DataFrame,
    n_clusters: int = 6,
    min_stable_fraction: float = 0.98,
    max_iter: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return each series' ``cluster`` and ``distance``, and each cluster's mean.

    Lloyd's algorithm is initialised by grouping series by peak month, so it needs no random seed
    and never ends worse than that grouping. Each iteration is one aggregation that returns a row
    per cluster. It converges once ``min_stable_fraction`` of the series keep their assignment.
    """
    shapes = materialized(shapes)
    centroids, means = _run_kmeans(shapes, n_clusters, min_stable_fraction, max_iter)
    assignments = shapes.withColumn("cluster", _nearest_centroid(centroids))
    distance = sqrt(_squared_distance(_centroids_to_column(means)[col("cluster")]))
    return (
        assignments.select(
            "series", "peak_month", "cluster", distance.alias("distance")
        ),
        _summarise_clusters(assignments),
    )


def _run_kmeans(
    shapes: DataFrame, n_clusters: int, min_stable_fraction: float, max_iter: int
) -> tuple[Centroids, Centroids]:
    """Return the centroids that define the final clusters, and the means of those clusters."""
    peak_bucket = floor((col("peak_month") - 1) * n_clusters / MONTHS_PER_YEAR)
    summaries = sorted(
        _summarise_clusters(shapes.withColumn("cluster", peak_bucket)).collect()
    )
    min_stable_count = min_stable_fraction * sum(row["size"] for row in summaries)
    centroids: Centroids = []
    for _ in range(max_iter):
        means = [row["shape"] for row in summaries]
        all_nonempty = len(means) == len(centroids)
        seeds = _find_farthest_shape(shapes, means) if len(means) < n_clusters else []
        is_stable = (_nearest_centroid(centroids) == col("cluster")) & lit(
            all_nonempty and not seeds
        )

        reassigned = shapes.withColumn(
            "cluster", _nearest_centroid(means + seeds)
        ).withColumn("stays", is_stable)
        summaries = sorted(
            _summarise_clusters(reassigned, count_if("stays").alias("stayed")).collect()
        )
        if sum(row["stayed"] for row in summaries) >= min_stable_count:
            return centroids, means
        centroids = means + seeds
    raise ArithmeticError(f"the clusters did not settle within {max_iter} passes")


def _summarise_clusters(assignments: DataFrame, *aggregates: Column) -> DataFrame:
    mean = array(*(avg(col("shape")[month]) for month in range(MONTHS_PER_YEAR)))
    size = count("*").alias("size")
    return assignments.groupBy("cluster").agg(size, mean.alias("shape"), *aggregates)


def _find_farthest_shape(shapes: DataFrame, centroids: Centroids) -> Centroids:
    """Return the shape farthest from any centroid as a seed; empty if all match a centroid."""
    min_sq_distance = array_min(_squared_distances(centroids))
    candidates = shapes.filter(min_sq_distance > SAME_SHAPE_DISTANCE**2)
    return [
        row["shape"]
        for row in candidates.orderBy(min_sq_distance.desc(), "series").take(1)
    ]


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed = transform(
        _squared_distances(centroids), lambda d, i: struct(d, i.alias("index"))
    )
    return array_min(indexed)["index"]


def _squared_distances(centroids: Centroids) -> Column:
    return transform(_centroids_to_column(centroids), _squared_distance)


def _squared_distance(centre: Column) -> Column:
    diffs = zip_with("shape", centre, lambda a, b: a - b)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _centroids_to_column(centroids: Centroids) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
