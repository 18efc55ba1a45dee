"""Queries for the response table and its individual normalisation steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.operators import audits, responses
from learngain.queries.inputs import (
    load_quiz_and_survey_responses,
    load_responses,
    load_sheet_rows,
)
from learngain.schemas import ROW_KEY


def tag_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract the session and timepoint from each file name."""
    return audits.extract_export_metadata(load_sheet_rows(spark, data_folder))


def score_answers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each sheet row as correct, incorrect or a Likert rating."""
    scored = responses.score_answers(load_sheet_rows(spark, data_folder))
    return scored.select(*ROW_KEY, "is_correct", "likert_score")


def parse_numbers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each sheet row's question number, points, running total and answer time into numeric columns."""
    parsed = responses.question_number(
        responses.coerce_numeric(load_sheet_rows(spark, data_folder))
    )
    return parsed.select(*ROW_KEY, "question_number", *responses.NUMERIC_COLUMNS)


def classify_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign a knowledge topic to each sheet row."""
    return responses.classify_topic(load_sheet_rows(spark, data_folder)).select(
        *ROW_KEY, "topic"
    )


def normalise_responses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the typed response table used by all reports."""
    return load_responses(spark, data_folder)


def union_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Union the quiz and survey exports into one response table."""
    return load_quiz_and_survey_responses(spark, data_folder)
