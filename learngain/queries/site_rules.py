"""Queries that use site-specific topic rules, rating scales, keyword groups and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.operators import difficulty, ratings, words
from learngain.operators.tally import question_tally
from learngain.queries.inputs import load_quiz_and_survey_responses, load_responses
from learngain.sources import site_settings
from learngain.sources.tables import read_table


def custom_topic_improvement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the improvement in percent correct for each site-defined topic."""
    settings = site_settings.with_topic_rules(
        read_table(spark, data_folder, "topic_rules")
    )
    return difficulty.compute_topic_improvement(
        question_tally(load_responses(spark, data_folder), settings)
    )


def custom_likert_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute Likert metrics from quiz and survey exports using the site's rating scale and keyword groups."""
    settings = site_settings.with_rating_scale(
        read_table(spark, data_folder, "rating_scale")
    )
    settings = site_settings.with_keyword_groups(
        read_table(spark, data_folder, "keyword_groups"), settings
    )
    tally = question_tally(
        load_quiz_and_survey_responses(spark, data_folder, settings), settings
    )
    return ratings.likert_metrics(tally, settings).selectExpr(
        "group_id AS group_name", "n_before", "n_after", *ratings.RATING_METRICS
    )


def custom_top_words(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the twenty most frequent words per free-text field, excluding the site's stop words."""
    settings = site_settings.with_stop_words(
        read_table(spark, data_folder, "stop_words")
    )
    return words.top_words_by_field(
        load_quiz_and_survey_responses(spark, data_folder), settings
    )
