"""Clustering jobs over the point and centroid tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import density, neighbours
from tessera.operators import kmeans as km
from tessera.operators.cluster_count import compare_cluster_counts
from tessera.plans import inputs
from tessera.sources.tables import read_table
from tessera.sources.text import accepted
from tessera.state import new_state_dir


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points").select("point_id", "x", "y")


def _centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "centroids").select("cid", "x", "y")


def _five_rounds(spark: SparkSession, tables_dir: str, state_dir: str | None):
    return km.kmeans(spark, _points(spark, tables_dir), _centroids(spark, tables_dir),
                     state_dir or new_state_dir(spark, "kmeans"), rounds=5)


def kmeans(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Centroids after five Lloyd rounds from the given ones; empty clusters vanish."""
    final, _ = _five_rounds(spark, tables_dir, state_dir)
    return final.select("cid", "x", "y", "n_points")


def kmeans_cost_by_round(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Centroids in play and sum of squared distances for each of the five rounds."""
    _, rounds = _five_rounds(spark, tables_dir, state_dir)
    return rounds


def kmeans_assignments(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each point's nearest centroid among those the five rounds return."""
    final, _ = _five_rounds(spark, tables_dir, state_dir)
    return km.nearest_centroid(_points(spark, tables_dir), final)


def kmeans_until_converged(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lloyd rounds until no point changes cluster (at most 100 rounds)."""
    final, _ = km.kmeans(spark, _points(spark, tables_dir), _centroids(spark, tables_dir),
                         state_dir or new_state_dir(spark, "kmeans_converged"),
                         until_stable=True, max_rounds=100)
    return final.select("cid", "x", "y", "n_points", F.col("rounds").cast("int"))


def kmeans_one_round(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One assignment and update step from the given centroids."""
    final, _ = km.kmeans(spark, _points(spark, tables_dir), _centroids(spark, tables_dir),
                         state_dir or new_state_dir(spark, "kmeans_one_round"), rounds=1)
    return final.select("cid", "x", "y", "n_points")


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's closest given centroid, ties to the lowest cid."""
    return km.nearest_centroid(_points(spark, tables_dir), _centroids(spark, tables_dir))


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per centroid, its number of points and their ids in ascending order."""
    assigned = nearest_centroid(spark, tables_dir)
    return assigned.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sort_array(F.collect_list("point_id")).alias("point_ids"),
    )


def centroid_distance_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point with all centroids and their distances, nearest first."""
    return km.centroid_distances(_points(spark, tables_dir), _centroids(spark, tables_dir))


def kmeans_random_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means with 100 clusters seeded by k-means|| from the points, run to convergence."""
    return km.random_init_kmeans(_points(spark, tables_dir), k=100)


def kmeans_from_text(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                     files: inputs.Files = None) -> DataFrame:
    """Five Lloyd rounds over the points of the raw files; lines that do not parse are left out."""
    points = accepted(inputs.parsed_points(spark, tables_dir, files), "x", "y").withColumn("point_id", F.lit(0).cast("bigint"))
    final, _ = km.kmeans(spark, points, _centroids(spark, tables_dir),
                         state_dir or new_state_dir(spark, "kmeans_from_text"), rounds=5)
    return final.select("cid", "x", "y", "n_points")


def kmeans_choose_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and silhouette of k-means with 10, 20, … 100 clusters."""
    return compare_cluster_counts(spark, _points(spark, tables_dir), _centroids(spark, tables_dir),
                                  list(range(10, 101, 10)))


def density_clusters(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Clusters of any shape: points with ten others within 0.3005 form their cores, stray points have none."""
    return density.density_clusters(spark, _points(spark, tables_dir), state_dir or new_state_dir(spark, "density"),
                                    radius=0.3005, min_points=10)


def nearest_neighbours(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The ten nearest other points of every point, to find outliers, near copies and dense regions."""
    return neighbours.nearest_neighbours(spark, _points(spark, tables_dir), state_dir or new_state_dir(spark, "neighbours"), k=10)
