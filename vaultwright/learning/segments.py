"""Client segmentation by active transaction count and typical transaction size.

The k-means result depends only on the client data, not on its partitioning: centroids are initialized from a
fixed-size histogram, and all sums use exact decimal arithmetic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    hypot,
    isnotnull,
    lit,
    ln,
    log1p,
    struct,
)

from vaultwright.functions.values import is_delete, to_safe_amount
from vaultwright.operators.changes import get_last_changes
from vaultwright.plans.transactions import TRANSACTIONS
from vaultwright.sources.tables import materialize

FEATURES = ("activity", "typical_size")

# Decimal addition is exact, so means don't depend on the order in which rows are aggregated.
EXACT_DECIMAL_TYPE = "decimal(28, 16)"

# Number of histogram bins along the feature with the widest range, and number of k-means restarts on the histogram.
HISTOGRAM_BINS = 128
NUM_INITIALIZATIONS = 8
SEED = 7

# A fit converges only when no centroid moves by more than this fraction of the bin width.
TOLERANCE = 0.02


def client_profiles(cdc_df: DataFrame) -> DataFrame:
    """Compute each client's log count of active (non-deleted) transactions and their mean log size."""
    active_df = get_last_changes(cdc_df, TRANSACTIONS, "id").where(
        ~is_delete("operation") & isnotnull("client_id")
    )
    log_amount = log1p(F.abs(to_safe_amount("amount"))).cast(EXACT_DECIMAL_TYPE)
    return active_df.groupBy("client_id").agg(
        ln(count("*")).alias("activity"),
        avg(log_amount).cast("double").alias("typical_size"),
    )


def segment_clients(cdc_df: DataFrame, num_segments: int) -> DataFrame:
    """Return each client's profile and k-means ``segment_no``, with segments numbered by ascending activity."""
    max_range = greatest(*(F.max(feature) - F.min(feature) for feature in FEATURES))
    profiles = materialize(client_profiles(cdc_df), "client_profiles", extent=max_range)
    if not profiles.measures["extent"]:
        return profiles.rows.withColumn("segment_no", lit(0))

    bin_width = profiles.measures["extent"] / HISTOGRAM_BINS
    centroids = _init_centroids(profiles.rows, bin_width, num_segments)
    prev_centroids = np.inf
    while np.abs(centroids - prev_centroids).max() > TOLERANCE * bin_width:
        centroids, prev_centroids = (
            _update_centroids(profiles.rows, centroids),
            centroids,
        )
    return profiles.rows.withColumn(
        "segment_no",
        _nearest_centroid(_centroid_distances(np.unique(centroids, axis=0))),
    )


def _init_centroids(
    profiles_df: DataFrame, bin_width: float, num_segments: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ fits on histogram bins weighted by client count."""
    bins_df = profiles_df.groupBy(
        *(floor(col(feature) / bin_width) for feature in FEATURES)
    ).agg(*_feature_means(), count("*"))
    histogram = np.array(sorted(bins_df.collect()), float)
    points = histogram[:, len(FEATURES) : -1]
    weights = histogram[:, -1]
    rng = np.random.default_rng(SEED)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        centroids = np.empty((0, len(FEATURES)))
        sampling_weights = weights
        for _ in range(num_segments):
            sampling_weights = sampling_weights if sampling_weights.any() else weights
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        prev_centroids = np.inf
        while np.abs(centroids - prev_centroids).max() > TOLERANCE * bin_width:
            prev_centroids = centroids.copy()
            labels = squared_distances(centroids).argmin(axis=1)
            for segment in np.unique(labels):
                centroids[segment] = np.average(
                    points, axis=0, weights=weights * (labels == segment)
                )
        return centroids

    return min(
        (fit() for _ in range(NUM_INITIALIZATIONS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _update_centroids(profiles_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. One empty cluster, if any, is reseeded at the client farthest from its centroid."""
    distances = _centroid_distances(centroids)
    farthest_point = F.max(struct(array_min(distances), *FEATURES))
    cluster_stats = (
        profiles_df.groupBy(_nearest_centroid(distances))
        .agg(*_feature_means(), farthest_point)
        .collect()
    )
    new_centroids = centroids.copy()
    for segment, *mean, _ in cluster_stats:
        new_centroids[segment] = mean
    max_distance, *outlier = max(row[-1] for row in cluster_stats)
    empty_clusters = sorted(
        set(range(len(centroids))) - {row[0] for row in cluster_stats}
    )
    if empty_clusters and not np.isclose(max_distance, 0):
        new_centroids[empty_clusters[0]] = outlier
    return new_centroids


def _feature_means() -> list[Column]:
    return [
        avg(col(feature).cast(EXACT_DECIMAL_TYPE)).cast("double")
        for feature in FEATURES
    ]


def _centroid_distances(centroids: np.ndarray) -> Column:
    return array(
        *(
            hypot(col(FEATURES[0]) - x, col(FEATURES[1]) - y)
            for x, y in centroids.tolist()
        )
    )


def _nearest_centroid(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")
