"""Per-player changes in confidence and role clarity, pooled across sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.functions.numbers import exact, percent_of_rows, round2, rounded_percent
from learngain.functions.text import contains_any
from learngain.operators.grouping import pivot_by_timepoint
from learngain.operators.responses import lower_question, filter_responses
from learngain.settings import DEFAULTS, Settings


def aggregate_player_ratings(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the ``players`` table used by other operators. All unnamed players share one row.

    For each timepoint it has columns for the mean ``confidence`` rating, the mean ``role`` rating and
    ``role_counts``, a histogram of the role statement ratings in ascending score order.
    """
    confidence_keywords = [
        keyword
        for group in settings.confidence_groups
        for keyword in group.search_terms
    ]
    scores = sorted({point.score for point in settings.rating_scale})
    lowered = F.col("lowered_question")
    rating = F.col("likert_score")

    def build_aggregates(condition: Column) -> dict[str, Column]:
        role_rating = F.when(condition, F.col("role_rating"))
        return {
            "confidence": F.avg(F.when(condition, F.col("confidence_rating"))),
            "role": F.avg(role_rating),
            "role_counts": F.array(
                *[F.count_if(role_rating == score) for score in scores]
            ).cast("array<bigint>"),
        }

    matched_ratings = F.struct(
        F.when(contains_any(lowered, confidence_keywords), rating).alias(
            "confidence_rating"
        ),
        F.when(contains_any(lowered, settings.role_keywords), rating).alias(
            "role_rating"
        ),
    )
    # The inline generator blocks filter pushdown, which would evaluate the keyword search twice.
    return (
        filter_responses(responses, kind="rating")
        .transform(lower_question)
        .select("player", "timepoint", F.inline(F.array(matched_ratings)))
        .filter("confidence_rating IS NOT NULL OR role_rating IS NOT NULL")
        .groupBy("player")
        .agg(*pivot_by_timepoint(build_aggregates))
    )


def compute_confidence_attainment(
    players: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Return one row with the percentage of players whose mean post-test confidence meets the ``benchmark`` target."""
    target = benchmark.select("target").scalar()
    return (
        players.dropna(subset=["player", "confidence_post"])
        .select((F.col("confidence_post") >= target).alias("meets_target"))
        .agg(
            F.expr("count(*) AS n_players"),
            percent_of_rows(F.col("meets_target")).alias("pct_meeting_target"),
        )
        .select(target.alias("target"), "n_players", "pct_meeting_target")
    )


def compute_confidence_change(players: DataFrame) -> DataFrame:
    """Return one row with the mean change in confidence among players who rated it at both timepoints."""
    return players.dropna(subset=["player", "confidence_pre", "confidence_post"]).agg(
        F.expr("count(*) AS n_players"),
        round2(F.expr("avg(confidence_post - confidence_pre)")).alias("avg_change"),
    )


def role_rating_improved(players: DataFrame) -> DataFrame:
    """Return one row with the percentage of within-player (pre, post) role rating pairs that improved.

    Pairs are counted from the two histograms without being enumerated. If a shared nickname makes a count
    overflow a bigint, that count is null but the percentage is still correct.
    """
    pre_counts = F.col("role_counts_pre")
    post_counts = F.col("role_counts_post")

    def sum_array(counts: Column) -> Column:
        return F.aggregate(counts, exact(F.lit(0)), lambda acc, count: acc + count)

    improved_counts = F.transform(
        post_counts,
        lambda count, n_lower_scores: count
        * sum_array(F.slice(pre_counts, 1, n_lower_scores)),
    )
    return players.agg(
        F.sum(sum_array(pre_counts) * sum_array(post_counts)).alias("pairs"),
        F.sum(sum_array(improved_counts)).alias("improved"),
    ).select(
        F.expr("try_cast(coalesce(pairs, 0) AS BIGINT) AS n_pairs"),
        F.expr("try_cast(coalesce(improved, 0) AS BIGINT) AS n_improved"),
        rounded_percent(F.expr("double(improved)"), F.expr("double(pairs)")).alias(
            "pct_improved"
        ),
    )


def compute_role_improvement_rate(players: DataFrame) -> DataFrame:
    """Return one row with the percentage of players with pre and post role clarity ratings whose mean improved."""
    return (
        players.dropna(subset=["player", "role_pre", "role_post"])
        .selectExpr(
            "count(*) AS n_players", "count_if(role_post > role_pre) AS n_improved"
        )
        .withColumn("pct_improved", rounded_percent("n_improved", "n_players"))
    )
