"""Queries that compare sessions, cohorts and players across the programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.models import attainment, bootstrap, segments
from learngain.operators import sessions
from learngain.queries.inputs import (
    load_dated_responses,
    load_enrolments,
    load_responses,
)


def session_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarise attendance, dropout, scores, improvement and proficiency per session."""
    return sessions.session_scorecard(load_enrolments(spark, data_folder))


def target_score_sweep(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each session's proficiency rates for target scores from 1000 to 12000 points."""
    return sessions.target_score_sweep(load_enrolments(spark, data_folder))


def cohort_breakdown(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate KPIs by role, team and experience, including all subtotals."""
    return sessions.cohort_breakdown(load_responses(spark, data_folder))


def paired_gain_statistics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the paired mean change, effect size and t-statistic per session."""
    return sessions.paired_gain_statistics(load_enrolments(spark, data_folder))


def bootstrap_gain_interval(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each session's mean gain."""
    return bootstrap.bootstrap_gain_interval(load_enrolments(spark, data_folder))


def session_leaderboard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ten highest-scoring and ten most improved players in each session."""
    return sessions.session_leaderboard(load_enrolments(spark, data_folder))


def learner_progression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Track each player's progression and knowledge retention across sessions."""
    return sessions.learner_progression(load_dated_responses(spark, data_folder))


def learner_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster players into four segments by pre-training knowledge, post-training knowledge and mean rating."""
    return segments.learner_segments(load_responses(spark, data_folder))


def predict_target_attainment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each held-out enrolment's probability of reaching the target from the pre-training quiz."""
    return attainment.predict_target_attainment(load_enrolments(spark, data_folder))


def normalised_gain(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each session's learning gain as a share of the maximum possible gain."""
    return sessions.normalised_gain(load_enrolments(spark, data_folder))


def dropout_bias(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure how much of each session's reported improvement is due to different players taking each test."""
    return sessions.dropout_bias(load_enrolments(spark, data_folder))
