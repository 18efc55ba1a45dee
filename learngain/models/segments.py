"""Segment players by pre-test accuracy, post-test accuracy and mean rating using k-means.

MLlib's k-means uses a single initialisation that depends on how rows are partitioned. This module picks
the best of many initialisations on a fixed-size grid that summarises all players, then refines the
centroids with a few iterations of Lloyd's algorithm over the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.schemas import POST, PRE
from learngain.settings import DEFAULTS, Settings

_FEATURE_COLUMNS = ("knew", "knows", "attitude")
_GRID_STEPS = 16
_N_STARTS = 24
_MAX_PASSES = 100

# Iteration stops once at most this fraction of players is reassigned to another segment.
_REASSIGNMENT_TOLERANCE = 0.005

# Means are rounded to this many digits so that summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 12
_DISTANCE_TOLERANCE = 1e-22


def learner_segments(
    responses: DataFrame, settings: Settings = DEFAULTS, n_segments: int = 4
) -> DataFrame:
    """Return each player's pre- and post-test accuracy, mean rating scaled to 0..1, and ``segment``.

    Players missing any of the three features are excluded. If there are fewer distinct points than
    segments, each point gets its own segment.
    """
    points = materialise(_build_player_features(responses, settings))
    centroids = _init_centroids(points, n_segments)
    segment = (
        _find_nearest_centroid(_refine_centroids(points, centroids, n_segments))[
            "segment"
        ]
        if len(centroids)
        else F.lit(0)
    )
    return points.withColumn("segment", segment)


def _build_player_features(responses: DataFrame, settings: Settings) -> DataFrame:
    scores = [point.score for point in settings.rating_scale]
    return (
        responses.filter("player IS NOT NULL")
        .groupBy("player")
        .agg(
            F.expr(f"avg(int(is_correct)) FILTER (WHERE timepoint = '{PRE}') AS knew"),
            F.expr(
                f"avg(int(is_correct)) FILTER (WHERE timepoint = '{POST}') AS knows"
            ),
            F.try_divide(
                F.avg("likert_score") - min(scores), F.lit(max(scores) - min(scores))
            ).alias("attitude"),
        )
        .dropna()
    )


def _init_centroids(points: DataFrame, n_segments: int) -> np.ndarray:
    """Choose initial centroids by binning the points into a grid and clustering its non-empty cells (at most 17**3)."""
    ranges = points.agg(
        *[F.array(F.min(feature), F.max(feature)) for feature in _FEATURE_COLUMNS]
    ).first()
    if ranges[0][0] is None:
        return np.empty((0, len(_FEATURE_COLUMNS)))
    cell = F.array(
        *[
            F.floor((F.col(feature) - low) / (high - low or 1) * _GRID_STEPS)
            for feature, (low, high) in zip(_FEATURE_COLUMNS, ranges, strict=True)
        ]
    )
    cells = sorted(
        points.groupBy(cell.alias("cell"))
        .agg(F.count("*").alias("n"), _mean_point())
        .collect()
    )
    means = np.round([row.mean for row in cells], _ROUNDING_DIGITS)
    weights = np.array([row.n for row in cells], dtype=float)

    rng = np.random.default_rng(0)
    runs = [_cluster_cells(means, weights, n_segments, rng) for _ in range(_N_STARTS)]
    _, best_centroids = min(runs, key=lambda run: run[0])
    return best_centroids[np.argsort(best_centroids.sum(axis=1), kind="stable")]


def _cluster_cells(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the cost and at most ``k`` centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(means[:, None] - centroids).sum(axis=2)

    centroids, sampling_weights = means[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(means, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_PASSES):
        labels = squared_distances(centroids).argmin(axis=1)
        membership = weights * (labels == np.unique(labels)[:, None])
        prev_centroids, centroids = centroids, membership @ means / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm over all players, seeding any missing segment at the point farthest from its centroid."""
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        segments = _summarise_segments(points, centroids, prev_centroids)
        # The centroids are the means of the previous segments, so few reassignments imply those had converged.
        if sum(row.n_moved for row in segments) <= _REASSIGNMENT_TOLERANCE * sum(
            row.n for row in segments
        ):
            return prev_centroids
        means = np.round([row.mean for row in segments], _ROUNDING_DIGITS)
        distance, farthest_point = max(row.farthest for row in segments)
        if len(means) < n_segments and distance > _DISTANCE_TOLERANCE:
            prev_centroids = None
            centroids = np.vstack([means, farthest_point])
        elif len(means) < len(centroids):
            prev_centroids, centroids = None, means
        else:
            prev_centroids, centroids = centroids, means
    raise RuntimeError(f"The segments did not settle in {_MAX_PASSES} passes.")


def _summarise_segments(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> list[Row]:
    """Return the size, mean, farthest point and number of newly assigned players for each non-empty segment."""
    prev_segment = (
        F.lit(-1)
        if prev_centroids is None
        else _find_nearest_centroid(prev_centroids)["segment"]
    )
    return sorted(
        points.select(
            *_FEATURE_COLUMNS,
            prev_segment.alias("former"),
            F.inline(F.array(_find_nearest_centroid(centroids))),
        )
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(segment != former) AS n_moved"),
            F.max(F.struct("distance", F.array(*_FEATURE_COLUMNS))).alias("farthest"),
            _mean_point(),
        )
        .collect()
    )


def _mean_point() -> Column:
    return F.array(*[F.avg(feature) for feature in _FEATURE_COLUMNS]).alias("mean")


def _find_nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``segment``."""
    distances = [
        " + ".join(
            f"pow({feature} - {coord!r}D, 2)"
            for feature, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    ]
    candidates = [
        f"struct({distance} AS distance, {segment} AS segment)"
        for segment, distance in enumerate(distances)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")
