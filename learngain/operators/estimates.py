"""Approximate metrics from mergeable sketches, which keep the shuffle size fixed regardless of input size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.operators.responses import filter_responses
from learngain.operators.scores import PERCENTILE_COLUMNS
from learngain.operators.words import explode_words
from learngain.settings import DEFAULTS, Settings

# A theta sketch of 2**14 hashes is exact up to that many players, with a standard error of 0.8 percent above that.
_LOG_SKETCH_SIZE = 14

# The quantile sketch's relative rank error is at most the reciprocal of this value.
_QUANTILE_ACCURACY = 10_000

# Scores are bucketed by 2**8 - 1 cut points, which gives an error of 0.2 percentile points.
_SEARCH_DEPTH = 8
_N_CUT_POINTS = 2**_SEARCH_DEPTH - 1

# Per-partition word sketches are first merged into this many groups, so that no single task merges them all.
_SKETCH_BRANCHES = 512


def approx_participant_counts(responses: DataFrame) -> DataFrame:
    """Estimate distinct player counts by session and export month, with subtotals labelled 'all'.

    Subtotals merge the sketches of the finest-grained groups. An estimate depends only on the set of players,
    not on row order or duplicates. ``responses`` must include ``exported_at``.
    """
    month = F.date_format(F.col("exported_at").cast("date"), "yyyy-MM").alias("month")
    # Hash the name first because the sketch ignores empty strings.
    player_sketch = F.theta_sketch_agg(F.xxhash64("player"), _LOG_SKETCH_SIZE).alias(
        "players"
    )
    return (
        responses.filter("player IS NOT NULL")
        .groupBy("session", month)
        .agg(F.expr("count(*) AS n_responses"), player_sketch)
        .cube("session", "month")
        .agg(
            F.expr("sum(n_responses) AS n_responses"),
            F.theta_sketch_estimate(
                F.theta_union_agg("players", _LOG_SKETCH_SIZE)
            ).alias("n_players"),
        )
        .fillna("all", ["session", "month"])
    )


def approx_percentile_ranks(enrolments: DataFrame) -> DataFrame:
    """Estimate each enrolment's percentile ranks to within 0.25 points, without a sort or a join."""
    scores = materialise(
        enrolments.select("player", "session", "final_score_pre", "final_score_post")
    )
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / _N_CUT_POINTS}D' for i in range(_N_CUT_POINTS))})"
    )
    sketches = [
        F.struct(
            F.count(f"final_score_{timepoint}").alias("n_scores"),
            F.percentile_approx(
                f"final_score_{timepoint}", probabilities, _QUANTILE_ACCURACY
            ).alias("cuts"),
        ).alias(timepoint)
        for timepoint in PERCENTILE_COLUMNS
    ]
    return scores.withColumn("sketch", scores.agg(F.struct(*sketches)).scalar()).select(
        *scores.columns,
        *[
            _estimate_percentile_rank(
                F.col(f"sketch.{timepoint}"), F.col(f"final_score_{timepoint}")
            ).alias(column)
            for timepoint, column in PERCENTILE_COLUMNS.items()
        ],
    )


def _estimate_percentile_rank(sketch: Column, score: Column) -> Column:
    """Estimate the percentile rank of ``score``. Ties get the average rank: (count below + count at or below + 1) / 2."""
    n_below = _bisect_cut_points(sketch["cuts"], lambda cut: cut < score)
    n_at_or_below = _bisect_cut_points(sketch["cuts"], lambda cut: cut <= score)
    rank_fraction = (n_below + n_at_or_below) / (2 * _N_CUT_POINTS) + F.try_divide(
        F.lit(0.5), sketch["n_scores"]
    )
    return F.when(score.isNotNull(), F.least(rank_fraction, F.lit(1.0)) * 100)


def _bisect_cut_points(cuts: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading cut points that satisfy ``predicate``, using binary search."""
    strides = F.lit([2**depth for depth in reversed(range(_SEARCH_DEPTH))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda n, stride: F.when(
            predicate(F.try_element_at(cuts, n + stride)), n + stride
        ).otherwise(n),
    )


def approx_answer_time_quantiles(responses: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 answer times for knowledge answers, per topic and timepoint."""
    quantiles = F.percentile_approx("sec", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        filter_responses(responses, kind="knowledge")
        .selectExpr(
            "topic",
            "timepoint",
            "CASE WHEN answer_time_sec >= 0 THEN answer_time_sec END AS sec",
        )
        .groupBy("topic", "timepoint")
        .agg(F.expr("count(sec) AS n_answers"), quantiles.alias("sec"))
        .filter("n_answers > 0")
        .selectExpr(
            "topic",
            "timepoint",
            "n_answers",
            "sec[0] AS p50_sec",
            "sec[1] AS p90_sec",
            "sec[2] AS p99_sec",
        )
    )


def approx_frequent_words(
    responses: DataFrame,
    settings: Settings = DEFAULTS,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Return every feedback word with a share of at least ``min_share``, and none below ``min_share - max_error``.

    A frequent-items sketch avoids counting the full vocabulary. It is sized for an error below half of
    ``max_error``, and the inclusion threshold is the midpoint of the tolerance interval.
    """
    share_threshold = min_share - max_error / 2
    n_candidates = math.ceil(1 / (min_share - max_error))
    n_tracked = max(math.ceil(10 / max_error), n_candidates)
    return (
        explode_words(responses, "open_text", settings)
        .withColumn("branch", F.spark_partition_id() % _SKETCH_BRANCHES)
        .groupBy("branch")
        .agg(
            F.expr("count(*) AS n_words"),
            F.expr(f"approx_top_k_accumulate(word, {n_tracked}) AS sketch"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(n_words) AS n_words"),
            F.expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
        )
        .selectExpr(
            "n_words", f"approx_top_k_estimate(sketch, {n_candidates}) AS candidates"
        )
        .select("n_words", F.inline("candidates"))
        .filter(F.col("count") >= F.col("n_words") * share_threshold)
        .selectExpr("item AS word", "count AS est_count")
    )
