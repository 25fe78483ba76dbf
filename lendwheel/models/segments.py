"""K-means risk segmentation of applicants by credit score, LTV and DTI.

A single random initialisation can converge to a poor local optimum that depends on how the data is
partitioned. Spark therefore first aggregates all rows into a grid of bounded size, on which many
initialisations can be tried cheaply. The best is then refined on the full data until convergence.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendwheel.functions.columns import clamp, first_match
from lendwheel.models.scaling import compute_column_stats, linear_predictor
from lendwheel.operators.loan_book import RISK_PROFILE_COLUMNS, has_plausible_profile

_SCALED_FEATURES = tuple(f"standard_{feature}" for feature in RISK_PROFILE_COLUMNS)
# Cells are 0.25 standard deviations wide near the mean and wider in the tails; at most 48 per axis.
_CELLS_PER_STDDEV = 4
_MAX_GRID_INDEX = 24
_NUM_INITIALIZATIONS = 12
_MAX_STEPS = 100
# Clustering has converged once at most this fraction of rows would be reassigned to another cluster.
_REASSIGNMENT_TOLERANCE = 0.01


def segment_borrowers(
    applications: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each plausible application a ``segment``, numbered by ascending mean credit score.

    Produces fewer than ``num_segments`` segments only if there are fewer distinct risk profiles.
    """
    valid_df = applications.filter(has_plausible_profile()).select(
        "application_id", *RISK_PROFILE_COLUMNS
    )
    stats = compute_column_stats(valid_df, RISK_PROFILE_COLUMNS)
    scaled_df = valid_df.withColumns(
        {
            scaled_name: stats[name].standardise(F.col(name))
            for scaled_name, name in zip(_SCALED_FEATURES, RISK_PROFILE_COLUMNS)
        }
    )
    cells = _collect_grid_cells(scaled_df)
    if not cells:
        return valid_df.withColumn("segment", F.lit(None).cast("int"))

    centroids, clusters = _refine_centroids(
        scaled_df, _initialize_centroids(cells, num_segments, seed), num_segments
    )
    clusters_by_score = sorted(clusters, key=lambda cluster: cluster.means)
    segment_id = first_match(
        (F.col("group") == cluster.group, rank)
        for rank, cluster in enumerate(clusters_by_score, start=1)
    )
    clustered_df = scaled_df.withColumn("group", _nearest_centroid_index(centroids))
    return clustered_df.select(*valid_df.columns, segment_id.alias("segment"))


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return the application count and feature means for each segment."""
    means = (F.avg(name).alias(f"avg_{name}") for name in RISK_PROFILE_COLUMNS)
    profiles = segmented_df.groupBy("segment").agg(
        F.count("*").alias("applications"), *means
    )
    return profiles.orderBy("segment")


def _aggregate_features(agg_func: Callable[[str], Column], name: str) -> Column:
    return F.array(*map(agg_func, _SCALED_FEATURES)).alias(name)


def _collect_grid_cells(scaled_df: DataFrame) -> list[Row]:
    """Collect the row count and feature means of each non-empty grid cell in deterministic order."""
    cell_indices = (
        clamp(
            F.floor(F.asinh(feature) * _CELLS_PER_STDDEV),
            -_MAX_GRID_INDEX,
            _MAX_GRID_INDEX - 1,
        )
        for feature in _SCALED_FEATURES
    )
    cells = scaled_df.groupBy(*cell_indices).agg(
        F.count("*").alias("size"), _aggregate_features(F.avg, "means")
    )
    return sorted(cells.collect())


def _initialize_centroids(cells: list[Row], num_segments: int, seed: int) -> np.ndarray:
    """Return the centroids with the lowest squared error across several k-means++ runs on the grid."""
    means = np.array([cell.means for cell in cells])
    sizes = np.array([cell.size for cell in cells])
    if len(cells) <= num_segments:
        return means
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [((means - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, len(_SCALED_FEATURES)))
        sampling_weights = sizes
        for _ in range(num_segments):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = sizes * squared_distances(centroids).min(axis=0)
        for _ in range(_MAX_STEPS):
            assignments = (
                means @ centroids.T - (centroids**2).sum(axis=1) / 2
            ).argmax(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * sizes
            previous_centroids = centroids
            centroids = (
                member_weights @ means / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(previous_centroids, centroids):
                break
        return centroids

    candidates = (run_kmeans() for _ in range(_NUM_INITIALIZATIONS))
    return min(
        candidates,
        key=lambda centroids: sizes @ squared_distances(centroids).min(axis=0),
    )


def _refine_centroids(
    scaled_df: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm on the full data until the reassignment rate is within tolerance."""
    clusters = _groups(scaled_df, centroids, centroids)
    for _ in range(_MAX_STEPS):
        means = np.array([cluster.means for cluster in clusters])
        widths = np.array(
            [np.subtract(cluster.highs, cluster.lows) for cluster in clusters]
        )
        if len(clusters) < num_segments and widths.any():
            centroids = _split_widest_cluster(means, widths)
            clusters = _groups(scaled_df, centroids, centroids)
            continue
        new_clusters = _groups(
            scaled_df, means, centroids[[cluster.group for cluster in clusters]]
        )
        reassignment_rate = sum(cluster.moved for cluster in new_clusters) / sum(
            cluster.size for cluster in new_clusters
        )
        if reassignment_rate <= _REASSIGNMENT_TOLERANCE:
            return centroids, clusters
        centroids, clusters = means, new_clusters
    raise ArithmeticError(f"the segments have not settled after {_MAX_STEPS} steps")


def _groups(
    scaled_df: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> list[Row]:
    """Collect each non-empty cluster's size, newly assigned row count and feature mean, min and max."""
    return sorted(
        scaled_df.withColumns(
            {
                "group": _nearest_centroid_index(centroids),
                "former": _nearest_centroid_index(previous_centroids),
            }
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("group") != F.col("former")).alias("moved"),
            _aggregate_features(F.avg, "means"),
            _aggregate_features(F.min, "lows"),
            _aggregate_features(F.max, "highs"),
        )
        .collect()
    )


def _split_widest_cluster(means: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Replace the widest cluster's centroid with two, offset to either side of its mean."""
    cluster_index, axis = np.unravel_index(widths.argmax(), widths.shape)
    offset = np.eye(len(_SCALED_FEATURES))[axis] * widths.max() / 4
    return np.vstack(
        [
            np.delete(means, cluster_index, axis=0),
            means[cluster_index] - offset,
            means[cluster_index] + offset,
        ]
    )


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    """Return the nearest centroid's index. The point's squared norm cancels out of the comparison."""
    features = [F.col(name) for name in _SCALED_FEATURES]
    scores = F.array(
        *(
            linear_predictor(-centroid @ centroid / 2, centroid, features)
            for centroid in centroids
        )
    )
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
