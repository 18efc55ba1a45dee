"""Comparisons across sessions and staff cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import LookupTable
from learngain.distributed.ranking import get_top_n_rows
from learngain.functions.numbers import percent_of_rows, round2, has_multiple_values
from learngain.operators.grouping import first_non_null, alias_columns, per_enrolment
from learngain.operators.scores import (
    final_score,
    headline_aggregates,
    knowledge_wide,
    with_outcomes,
)
from learngain.schemas import ATTEMPT_KEY
from learngain.settings import DEFAULTS, Settings

COHORT_COLUMNS = ("role", "team", "experience")


def session_scorecard(enrolments: DataFrame) -> DataFrame:
    """Compute headline metrics per session, with counts of players who took only the pre-test or post-test."""
    n_enrolments, *metrics = alias_columns(headline_aggregates())
    return enrolments.groupBy("session").agg(
        n_enrolments,
        F.expr("count_if(total_questions_post IS NULL) AS n_pre_only"),
        F.expr("count_if(total_questions_pre IS NULL) AS n_post_only"),
        *metrics,
    )


def target_score_sweep(
    enrolments: DataFrame, targets: Sequence[int] = range(1000, 12001, 1000)
) -> DataFrame:
    """Compute the percentage of each session's enrolments meeting each target, before and after training."""
    return (
        enrolments.withColumn("target", F.explode(F.lit(list(targets))))
        .groupBy("session", "target")
        .agg(
            F.expr("count(*) AS n_enrolments"),
            percent_of_rows(F.expr("final_score_pre >= target")).alias("pct_before"),
            percent_of_rows(F.expr("final_score_post >= target")).alias("pct_after"),
        )
    )


def paired_gain_statistics(enrolments: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, Cohen's d and t statistic of paired score changes per session."""
    mean = F.avg("score_change")
    stddev = F.stddev_samp("score_change")
    return (
        enrolments.filter("score_change IS NOT NULL")
        .groupBy("session")
        .agg(
            F.expr("count(*) AS n_pairs"),
            mean.alias("mean_change"),
            stddev.alias("sd_change"),
            F.when(
                has_multiple_values("score_change"), F.try_divide(mean, stddev)
            ).alias("effect_size"),
        )
        .withColumn("t_statistic", F.expr("effect_size * sqrt(n_pairs)"))
    )


def normalised_gain(enrolments: DataFrame) -> DataFrame:
    """Compute each session's gain as a fraction of its possible gain, so easy and hard sessions are comparable.

    ``class_gain`` is Hake's gain of the mean percentages. ``mean_change`` averages each player's normalised
    change (Marx and Cummings), which measures a loss relative to the pre-test score and is undefined for a
    player who stays at 0 or at 100 percent.
    """
    before = F.col("pct_correct_pre")
    after = F.col("pct_correct_post")
    normalised_change = F.try_divide(
        after - before, F.when(after > before, 100 - before).otherwise(before)
    )
    return (
        enrolments.dropna(subset=["pct_correct_pre", "pct_correct_post"])
        .groupBy("session")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(before).alias("pct_correct_before"),
            F.avg(after).alias("pct_correct_after"),
            F.try_divide(F.avg(after - before), F.avg(100 - before)).alias(
                "class_gain"
            ),
            F.avg(F.when(F.least(before, after) < 100, normalised_change)).alias(
                "mean_change"
            ),
        )
    )


def dropout_bias(enrolments: DataFrame) -> DataFrame:
    """Estimate how much of each session's reported improvement is due to different players taking each test.

    Reported improvement is a difference of unpaired means; paired improvement uses only players with both scores.
    """
    return (
        enrolments.groupBy("session")
        .agg(
            F.expr("count(score_change) AS n_stayed"),
            F.expr("count(final_score_pre) - count(score_change) AS n_left"),
            F.expr(
                "avg(final_score_pre) FILTER (WHERE score_change IS NOT NULL) AS avg_before_stayed"
            ),
            F.expr(
                "avg(final_score_pre) FILTER (WHERE score_change IS NULL) AS avg_before_left"
            ),
            F.expr(
                "avg(final_score_post) - avg(final_score_pre) AS reported_improvement"
            ),
            F.expr("avg(score_change) AS paired_improvement"),
        )
        .withColumn("bias", F.expr("reported_improvement - paired_improvement"))
    )


def session_leaderboard(enrolments: DataFrame, max_rank: int = 10) -> DataFrame:
    """Rank each session's top post-test scores and gains. Ties share a rank and leave a gap, as in SQL ``RANK``.

    Ranks are computed on distinct point values and joined back, because any number of players can tie.
    """
    board_key = ["session", "board"]
    entries = materialise(
        enrolments.selectExpr(
            "session",
            "player",
            "stack(2, 'score', final_score_post, 'gain', score_change) AS (board, points)",
        ).filter("points IS NOT NULL")
    )
    top_points = get_top_n_rows(
        entries.groupBy(*board_key, "points").count(),
        max_rank,
        [F.negative("points")],
        per=board_key,
    )
    n_ahead = F.sum("count").over(
        Window.partitionBy(*board_key).orderBy("position")
    ) - F.col("count")
    ranks = top_points.select(
        *board_key, "points", (n_ahead + 1).alias("place")
    ).filter(F.col("place") <= max_rank)
    ranked_entries = LookupTable.of(ranks).join_onto(
        entries, [*board_key, "points"], spread_by=["player"]
    )
    return ranked_entries.selectExpr(
        *board_key, "player", "int(place) AS place", "points"
    )


def cohort_breakdown(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute headline metrics for each combination of role, team and experience, with all subtotals.

    Each enrolment is assigned its first non-null role, team and experience. ``pooled`` is the grouping ID, a
    bitmask of the rolled-up columns: 4 for role, 2 for team and 1 for experience.
    """
    # Selecting the first string forces a sort, so pre-aggregate each sheet's rows to reduce the input.
    pre_aggregated = responses.groupBy(
        *ATTEMPT_KEY, "source_file", *COHORT_COLUMNS
    ).agg(
        F.expr("min(source_row) AS source_row"),
        F.expr("max(total_score) AS total_score"),
    )
    cohort_exprs = [
        F.coalesce(first_non_null(F.col(name)), F.lit("(unknown)")).alias(name)
        for name in COHORT_COLUMNS
    ]
    enrolments = with_outcomes(
        per_enrolment(pre_aggregated, final_score, *cohort_exprs), settings
    )
    metric_columns = [
        "n_enrolments",
        "avg_before",
        "avg_after",
        "pct_improved",
        "pct_target_after",
    ]
    return (
        enrolments.cube(*COHORT_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("pooled"),
            *alias_columns(headline_aggregates()),
        )
        .fillna("(all)", list(COHORT_COLUMNS))
        .select("pooled", *COHORT_COLUMNS, *metric_columns)
    )


def learner_progression(responses: DataFrame) -> DataFrame:
    """Number each player's sessions chronologically and compare each pre-test with the previous post-test.

    ``responses`` must include the ``exported_at`` column.
    """
    player_window = Window.partitionBy("player").orderBy("started_at", "session")
    started_on = F.col("started_at").cast("date")
    return knowledge_wide(responses, F.min("exported_at").alias("started_at")).select(
        "player",
        "session",
        F.row_number().over(player_window).alias("step"),
        started_on.alias("started_on"),
        F.lag("session").over(player_window).alias("previous_session"),
        F.datediff(started_on, F.lag(started_on).over(player_window)).alias(
            "days_since"
        ),
        round2(
            F.col("pct_correct_pre") - F.lag("pct_correct_post").over(player_window)
        ).alias("carry_over"),
    )
