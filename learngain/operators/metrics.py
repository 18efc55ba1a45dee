"""Long-format table of programme-level metrics for the dashboard.

Dashboards look up metrics by name, so the names below must match exactly. They contain non-breaking
hyphens (U+2011), en dashes (U+2013) and a narrow no-break space (U+202F).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.concurrency import run_concurrently
from learngain.operators import attitudes, difficulty, proficiency, ratings, scores
from learngain.operators.tally import question_tally
from learngain.settings import DEFAULTS, Settings

_SCORE_LABELS = {
    "avg_before": "Average knowledge score before training",
    "avg_after": "Average knowledge score after training",
    "avg_improvement": "Average percentage\u2011point improvement",
    "pct_improved": "Percentage of participants whose scores improved",
}
_TARGET_LABELS = {
    "pct_target_before": "Percentage of participants meeting target proficiency before training",
    "pct_target_after": "Percentage of participants meeting target proficiency after training",
}
_TOPIC_LABELS = {
    "pct_correct_before": "Knowledge percentage correct – %s before training",
    "pct_correct_after": "Knowledge percentage correct – %s after training",
    "improvement": "Knowledge improvement – %s",
}
_RATING_LABELS = {
    "avg_before": "Average %s before training",
    "avg_after": "Average %s after training",
    "pct_increase": "Percent increase in average %s",
    "pct_agree_before": "Percent of participants rating %s as Agree or Strongly Agree before training",
    "pct_agree_after": "Percent of participants rating %s as Agree or Strongly Agree after training",
}
_CONFIDENCE_LABELS = {
    "target": "Target confidence score after training",
    "pct_meeting_target": "Percent of participants meeting the confidence target after training",
}
_LOWEST_QUESTION_LABELS = {"pct_correct": "Lowest\u2011scoring question – '%s'"}
_DIFFICULTY_LABELS = {"pct_correct": "Domain difficulty – %s"}
_EXTREME_DOMAIN_LABELS = {"pct_correct": "%s domain – %s"}
_EXTREME_QUESTION_LABELS = {
    "quoted_question": "%s knowledge question – session %s (%s)"
}
_ROLE_METRIC_NAMES = {
    "pct_improved": "Percent of participants whose role clarity rating improved"
}
_CONFIDENCE_CHANGE_METRIC_NAMES = {
    "avg_change": "Average confidence change (after – before)"
}
_PLANNED_CHANGE_METRIC_NAMES = {
    "pct_planned": "Percent of participants who identified at least one planned change"
}
_PROFICIENCY_METRIC_NAMES = {
    "pct_meeting_target": "Percent of participants meeting target (%s\u202f%%) in domain %s"
}


class MetricSummaries(NamedTuple):
    """Response aggregates required by the metrics table, each computed once."""

    enrolments: DataFrame
    tally: DataFrame
    players: DataFrame
    proficiency: DataFrame
    planned_changes: DataFrame


class _MetricSection(NamedTuple):
    """Metrics from one table. ``names`` maps columns to name templates, formatted with the ``subject`` expressions.

    Rows are sorted by the string expressions ``rank_texts``, then by the integer expression ``rank``.
    """

    table: DataFrame
    names: Mapping[str, str]
    subject: Sequence[str] = ()
    rank_texts: Sequence[str] = ()
    rank: str = "0"


def compute_summaries(
    responses: DataFrame,
    settings: Settings = DEFAULTS,
    enrolments: DataFrame | None = None,
) -> MetricSummaries:
    """Eagerly materialise the summaries in parallel. Each reads only the columns it needs.

    Pass a wider ``enrolments`` DataFrame to retain enrolment columns beyond the scores.
    """
    if enrolments is None:
        enrolments = scores.enrolment_scores(responses, settings).select(
            *scores.HEADLINE_INPUT_COLUMNS
        )
    return MetricSummaries(
        *run_concurrently(
            responses.sparkSession,
            lambda: materialise(enrolments),
            lambda: materialise(question_tally(responses, settings)),
            lambda: materialise(
                attitudes.aggregate_player_ratings(responses, settings)
            ),
            lambda: materialise(proficiency.domain_proficiency(responses, settings)),
            lambda: materialise(ratings.planned_change_rate(responses, settings)),
        )
    )


def metrics_summary(
    summaries: MetricSummaries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per metric: ``section``, ``position``, ``metric`` and either ``value`` or ``value_text``."""
    section_dfs = [
        _unpivot_section(section_number, section)
        for section_number, section in enumerate(
            _build_sections(summaries, settings), start=1
        )
    ]
    position = F.row_number().over(
        Window.partitionBy("section").orderBy("rank_texts", "rank", "pos")
    )
    return reduce(DataFrame.unionByName, section_dfs).select(
        "section", position.alias("position"), "col.*"
    )


def _build_sections(
    summaries: MetricSummaries, settings: Settings
) -> list[_MetricSection]:
    tally = summaries.tally
    players = summaries.players
    headline_metrics = scores.programme_metrics(summaries.enrolments)
    group_ratings = ratings.likert_metrics(tally, settings)
    has_confidence_questions = ratings.assign_groups(
        tally, settings.confidence_groups
    ).exists()
    attainment = attitudes.compute_confidence_attainment(
        players, ratings.confidence_target(tally, settings)
    )
    extreme_questions = difficulty.find_hardest_and_easiest_questions(tally).withColumn(
        "quoted_question", F.format_string('"%s" (%.2f%%)', "question", "pct_correct")
    )
    return [
        _MetricSection(headline_metrics, _SCORE_LABELS),
        _MetricSection(headline_metrics, _TARGET_LABELS),
        _MetricSection(
            difficulty.compute_topic_improvement(tally),
            _TOPIC_LABELS,
            ["topic"],
            rank_texts=["topic"],
        ),
        _build_rating_section(group_ratings, settings, closing=False),
        _MetricSection(attainment.filter(has_confidence_questions), _CONFIDENCE_LABELS),
        _MetricSection(
            difficulty.find_lowest_scoring_questions(tally, settings),
            _LOWEST_QUESTION_LABELS,
            ["question"],
            rank="position",
        ),
        _MetricSection(
            difficulty.rank_domains_by_difficulty(tally),
            _DIFFICULTY_LABELS,
            ["topic"],
            rank="position",
        ),
        _MetricSection(
            difficulty.find_hardest_and_easiest_domains(tally, settings),
            _EXTREME_DOMAIN_LABELS,
            ["initcap(kind)", "topic"],
            rank=f"position + if(kind = 'easiest', {settings.n_extreme_domains}, 0)",
        ),
        _MetricSection(
            extreme_questions,
            _EXTREME_QUESTION_LABELS,
            ["initcap(kind)", "session", "timepoint"],
            rank_texts=["session", "timepoint"],
            rank="if(kind = 'hardest', 1, 2)",
        ),
        _MetricSection(attitudes.role_rating_improved(players), _ROLE_METRIC_NAMES),
        _MetricSection(
            attitudes.compute_confidence_change(players).filter(
                has_confidence_questions
            ),
            _CONFIDENCE_CHANGE_METRIC_NAMES,
        ),
        _MetricSection(
            summaries.planned_changes.filter("n_rows > 0"), _PLANNED_CHANGE_METRIC_NAMES
        ),
        _build_rating_section(group_ratings, settings, closing=True),
        _MetricSection(
            summaries.proficiency,
            _PROFICIENCY_METRIC_NAMES,
            [f"'{settings.proficiency_pct:g}'", "topic"],
            rank_texts=["topic"],
        ),
    ]


def _build_rating_section(
    group_ratings: DataFrame, settings: Settings, closing: bool
) -> _MetricSection:
    group_ids = [
        group.group_id for group in settings.keyword_groups if group.closing == closing
    ]
    group_position = F.array_position(
        F.lit(group_ids).cast("array<string>"), F.col("group_id")
    )
    return _MetricSection(
        group_ratings.withColumn("place", group_position).filter("place > 0"),
        _RATING_LABELS,
        ["label"],
        rank="place",
    )


def _unpivot_section(section_number: int, section: _MetricSection) -> DataFrame:
    """Unpivot a section to one row per metric, with the struct ``col`` and its index ``pos`` in the source row."""
    is_string = {
        column: data_type == "string" for column, data_type in section.table.dtypes
    }
    metric_structs = [
        F.struct(
            F.format_string(name_template, *map(F.expr, section.subject)).alias(
                "metric"
            ),
            F.expr(f"double({'NULL' if is_string[column] else column}) AS value"),
            F.expr(f"string({column if is_string[column] else 'NULL'}) AS value_text"),
        )
        for column, name_template in section.names.items()
    ]
    return section.table.select(
        F.expr(f"{section_number} AS section"),
        F.expr(f"int({section.rank}) AS rank"),
        F.expr(
            f"CAST(array({', '.join(section.rank_texts)}) AS ARRAY<STRING>) AS rank_texts"
        ),
        F.posexplode(F.array(*metric_structs)),
    )
