"""Loaders for the input tables shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.operators.responses import normalise_responses, union_exports
from learngain.operators.scores import enrolment_scores
from learngain.operators.tally import question_tally
from learngain.settings import DEFAULTS, Settings
from learngain.sources.tables import read_table


def load_sheet_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the decoded rows of all quiz exports."""
    return read_table(spark, data_folder, "sheet_rows")


def load_export_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the table of files in the drop folder."""
    return read_table(spark, data_folder, "export_files")


def load_responses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the normalised quiz responses."""
    return normalise_responses(load_sheet_rows(spark, data_folder))


def load_dated_responses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the normalised quiz responses, keeping each sheet row's ``exported_at``."""
    return normalise_responses(
        load_sheet_rows(spark, data_folder), keep=["exported_at"]
    )


def load_quiz_and_survey_responses(
    spark: SparkSession, data_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the union of quiz and survey responses, each tagged with its ``origin``."""
    exports = {
        "quiz": load_sheet_rows(spark, data_folder),
        "survey": read_table(spark, data_folder, "survey_rows"),
    }
    return normalise_responses(union_exports(exports), settings, keep=["origin"])


def load_enrolments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load each enrolment's pre- and post-training scores."""
    return enrolment_scores(load_responses(spark, data_folder))


def load_tally(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the quiz responses and aggregate them into the question tally."""
    return question_tally(load_responses(spark, data_folder))
