"""Fast approximate queries for very large programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.operators import estimates
from learngain.queries.inputs import (
    load_dated_responses,
    load_enrolments,
    load_responses,
)


def approx_participant_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate distinct player counts by session, by month and overall."""
    return estimates.approx_participant_counts(load_dated_responses(spark, data_folder))


def approx_percentile_ranks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each enrolment's programme-wide percentile rank before and after training."""
    return estimates.approx_percentile_ranks(load_enrolments(spark, data_folder))


def approx_answer_time_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate answer time quantiles per topic and timepoint."""
    return estimates.approx_answer_time_quantiles(load_responses(spark, data_folder))


def approx_frequent_words(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate which words account for at least 0.5% of all feedback words."""
    return estimates.approx_frequent_words(load_responses(spark, data_folder))
