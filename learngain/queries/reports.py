"""Queries that generate the dashboard reports, together or individually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.distributed.checkpoints import materialise, new_scratch_path
from learngain.operators.catalog import build_question_catalog
from learngain.operators.history import build_dashboard_history
from learngain.operators.metrics import metrics_summary, compute_summaries
from learngain.operators.participants import enrolment_profiles, participant_wide
from learngain.operators.scores import knowledge_wide, wide_summary
from learngain.operators.words import top_words
from learngain.plans import ingest, reports
from learngain.queries.inputs import load_export_files, load_responses, load_sheet_rows
from learngain.schemas import POST, PRE
from learngain.sinks.files import write_table
from learngain.sources.tables import read_table


def _create_report_writer(spark: SparkSession) -> reports.ReportWriter:
    return reports.ReportWriter(new_scratch_path(spark, "reports"))


def assessment_report_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write all seven reports from the workbooks and return each report's row count and control total."""
    return reports.report_from_workbooks(
        load_export_files(spark, data_folder), new_scratch_path(spark, "reports")
    )


def report_from_sheet_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write all seven reports from decoded sheet rows and return each report's row count and control total."""
    return reports.report_from_sheet_rows(
        load_sheet_rows(spark, data_folder), new_scratch_path(spark, "reports")
    )


def question_list_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the numbered list of all question texts."""
    return _create_report_writer(spark).write_question_list(
        build_question_catalog(load_responses(spark, data_folder))
    )


def pre_post_summary_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the pre- and post-training attempt summaries and return their union."""
    writer = _create_report_writer(spark)
    enrolments = materialise(knowledge_wide(load_responses(spark, data_folder)))
    return writer.write_attempts(enrolments, PRE).union(
        writer.write_attempts(enrolments, POST)
    )


def wide_summary_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return each enrolment's results in wide format, with score change, percentiles and target flags."""
    summary = wide_summary(load_responses(spark, data_folder))
    return _create_report_writer(spark).write_player_table(summary, "wide_summary")


def participant_summary_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return each enrolment's scores, mean ratings and free-text answers in wide format."""
    summary = participant_wide(enrolment_profiles(load_responses(spark, data_folder)))
    return _create_report_writer(spark).write_player_table(
        summary, "participant_summary"
    )


def metrics_summary_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the ordered table of all programme-level metrics."""
    metrics = materialise(
        metrics_summary(compute_summaries(load_responses(spark, data_folder)))
    )
    _create_report_writer(spark).write_metrics(metrics)
    return metrics


def top_words_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the twenty most frequent feedback words."""
    words = materialise(top_words(load_responses(spark, data_folder)))
    _create_report_writer(spark).write_top_words(words)
    return words


def pseudonymised_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return a copy of the responses with pseudonyms in place of player names."""
    return ingest.write_shared_responses(
        load_responses(spark, data_folder), new_scratch_path(spark, "share")
    )


def player_report_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the four player reports, each globally sorted, and return each record's position."""
    return reports.write_indexed_player_reports(
        load_responses(spark, data_folder), new_scratch_path(spark, "reports")
    )


def backfill_dashboard_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return a point-in-time dashboard snapshot for each month end."""
    history = build_dashboard_history(
        load_sheet_rows(spark, data_folder),
        read_table(spark, data_folder, "reexport_rows"),
    )
    return write_table(history, new_scratch_path(spark, "history"))
