"""Quiz scores per attempt and enrolment, and the headline metrics derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import LookupTable
from learngain.distributed.ranking import add_running_totals
from learngain.functions.numbers import percent_of_rows, round2, rounded_percent
from learngain.operators.grouping import alias_columns, per_attempt, per_enrolment
from learngain.schemas import ENROLMENT_KEY, POST, PRE
from learngain.settings import DEFAULTS, Settings

SCORE_MEASURES = (
    "final_score",
    "total_questions",
    "num_correct",
    "pct_correct",
    "avg_answer_time_sec",
)
PERCENTILE_COLUMNS = {PRE: "percentile_before", POST: "percentile_after"}
HEADLINE_INPUT_COLUMNS = (
    "final_score_pre",
    "final_score_post",
    "improved_flag",
    "meets_target_before",
    "meets_target_after",
)
WIDE_SUMMARY_COLUMNS = (
    *ENROLMENT_KEY,
    *[
        f"{measure}_{timepoint}"
        for measure in sorted(SCORE_MEASURES)
        for timepoint in (POST, PRE)
    ],
    "score_change",
    "improved_flag",
    *PERCENTILE_COLUMNS.values(),
    "meets_target_before",
    "meets_target_after",
)


def final_score(row_filter: Column) -> dict[str, Column]:
    """Build the final score aggregate: the maximum running total in the export, including rating rows."""
    return {"final_score": F.max(F.when(row_filter, F.col("total_score")))}


def score_measures(row_filter: Column) -> dict[str, Column]:
    """Build the aggregate expressions for all attempt summary measures."""
    # Use sum rather than count so an attempt with no knowledge answers gets 0 and a missing attempt gets null.
    n_questions = F.sum(F.when(row_filter, F.expr("int(is_correct IS NOT NULL)")))
    n_correct = F.sum(F.when(row_filter, F.expr("int(is_correct IS TRUE)")))
    return {
        **final_score(row_filter),
        "total_questions": n_questions,
        "num_correct": n_correct,
        "pct_correct": rounded_percent(n_correct, n_questions),
        "avg_answer_time_sec": F.avg(F.when(row_filter, F.col("answer_time_sec"))),
    }


def knowledge_summary(responses: DataFrame) -> DataFrame:
    """Compute each attempt's final score, question count, number and percentage correct, and mean answer time."""
    return per_attempt(responses, score_measures)


def knowledge_wide(responses: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Pivot the :func:`knowledge_summary` measures to one row per enrolment, with nulls for a missing attempt."""
    return per_enrolment(responses, score_measures, *extra_aggregates)


def get_attempts_at_timepoint(enrolments: DataFrame, timepoint: str) -> DataFrame:
    """Select the :func:`knowledge_summary` rows for one timepoint from enrolments, without re-aggregating."""
    return enrolments.filter(F.isnotnull(f"total_questions_{timepoint}")).select(
        *ENROLMENT_KEY,
        F.lit(timepoint).alias("timepoint"),
        *[F.expr(f"{measure}_{timepoint} AS {measure}") for measure in SCORE_MEASURES],
    )


def score_change(enrolments: DataFrame) -> DataFrame:
    """Add the change in final score and ``improved_flag``. The flag is 0 if either score is null."""
    change = F.expr("final_score_post - final_score_pre")
    return enrolments.withColumns(
        {"score_change": change, "improved_flag": _flag(change > 0)}
    )


def target_flags(enrolments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag whether each final score meets the target. The flag is 0 if the score is null."""
    return enrolments.withColumns(
        {
            "meets_target_before": _flag(
                F.col("final_score_pre") >= settings.target_score
            ),
            "meets_target_after": _flag(
                F.col("final_score_post") >= settings.target_score
            ),
        }
    )


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def with_outcomes(enrolments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the columns derived from the final scores by :func:`score_change` and :func:`target_flags`."""
    return enrolments.transform(score_change).transform(target_flags, settings)


def enrolment_scores(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the ``enrolments`` table used by other operators: pre and post measures, score change and flags."""
    return with_outcomes(knowledge_wide(responses), settings)


def percentile_rank(enrolments: DataFrame) -> DataFrame:
    """Add each final score's exact percentile across all sessions, using the average rank for ties.

    Only the distinct scores are ranked. ``enrolments`` is read twice, so pass a materialised table.
    """
    histogram = (
        enrolments.selectExpr(
            "stack(2, final_score_pre, 1, 0, final_score_post, 0, 1) AS (score, pre, post)"
        )
        .filter("score IS NOT NULL")
        .groupBy("score")
        .agg(*[F.sum(timepoint).alias(timepoint) for timepoint in PERCENTILE_COLUMNS])
    )
    percentiles = {
        column: rounded_percent(
            F.expr(f"{timepoint}_running - ({timepoint} - 1) / 2"), f"{timepoint}_total"
        )
        for timepoint, column in PERCENTILE_COLUMNS.items()
    }
    ranked = add_running_totals(histogram, list(PERCENTILE_COLUMNS), order_by=["score"])
    percentile_lookup = LookupTable.of(
        ranked.select("score", *alias_columns(percentiles))
    )

    result = enrolments
    for timepoint, column in PERCENTILE_COLUMNS.items():
        score_column = f"final_score_{timepoint}"
        timepoint_lookup = percentile_lookup.select(
            F.col("score").alias(score_column), column
        )
        result = timepoint_lookup.join_onto(
            result, [score_column], spread_by=ENROLMENT_KEY, how="left"
        )
    return result.select(*enrolments.columns, *percentiles)


def wide_summary(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each enrolment's pre and post results with score change, percentiles and target flags."""
    return percentile_rank(materialise(enrolment_scores(responses, settings))).select(
        *WIDE_SUMMARY_COLUMNS
    )


def headline_aggregates() -> dict[str, Column]:
    """Build the headline aggregates for any group of enrolments. Improvement is a difference of unpaired means."""
    avg_before = F.avg("final_score_pre")
    avg_after = F.avg("final_score_post")
    return {
        "n_enrolments": F.count("*"),
        "avg_before": round2(avg_before),
        "avg_after": round2(avg_after),
        "avg_improvement": round2(avg_after - avg_before),
        "pct_improved": percent_of_rows(F.expr("improved_flag = 1")),
        "pct_target_before": percent_of_rows(F.expr("meets_target_before = 1")),
        "pct_target_after": percent_of_rows(F.expr("meets_target_after = 1")),
    }


def programme_metrics(enrolments: DataFrame) -> DataFrame:
    """Aggregate all enrolments into a single row of headline metrics."""
    return enrolments.agg(*alias_columns(headline_aggregates()))


def score_kpis(enrolments: DataFrame) -> DataFrame:
    """Return one row with the mean pre and post scores, their difference, and the percentage who improved."""
    return programme_metrics(enrolments).select(
        "avg_before", "avg_after", "avg_improvement", "pct_improved"
    )


def target_attainment(enrolments: DataFrame) -> DataFrame:
    """Return one row with the percentage of enrolments meeting the target score before and after training."""
    return programme_metrics(enrolments).selectExpr(
        "n_enrolments",
        "pct_target_before AS pct_before",
        "pct_target_after AS pct_after",
    )
