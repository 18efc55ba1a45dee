"""Queries on players' free-text feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.models import themes
from learngain.operators import words
from learngain.queries.inputs import load_responses


def word_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the occurrences of each word in the feedback."""
    return words.word_counts(load_responses(spark, data_folder))


def distinctive_session_words(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ten most distinctive feedback words for each session."""
    return words.distinctive_session_words(load_responses(spark, data_folder))


def feedback_themes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract recurring feedback themes and each session's share of comments per theme."""
    return themes.feedback_themes(load_responses(spark, data_folder))
