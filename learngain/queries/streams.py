"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import new_scratch_path
from learngain.operators.responses import score_answers
from learngain.operators.tally import count_responses
from learngain.plans.ingest import WorkbookStore
from learngain.plans.reexports import SheetStore
from learngain.schemas import (
    DELIVERED_ROWS_SCHEMA,
    EXPORT_FILES_SCHEMA,
    SHEET_ROWS_SCHEMA,
)
from learngain.sources.tables import stream_table
from learngain.streaming import ingest, summaries


def _stream_sheet_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    return stream_table(spark, data_folder, "sheet_rows", SHEET_ROWS_SCHEMA)


def stream_workbook_ingest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest workbooks as they arrive and return counts of the stored responses per session and timepoint."""
    store = WorkbookStore(spark, new_scratch_path(spark, "workbooks"))
    ingest.stream_workbooks(
        stream_table(spark, data_folder, "export_files", EXPORT_FILES_SCHEMA), store
    ).awaitTermination()
    return (
        count_responses(store.responses(), "session", "timepoint", "source_file")
        .groupBy("session", "timepoint")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_answers").alias("n_knowledge"),
            F.sum("n_correct").alias("n_correct"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )


def stream_reexport_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the latest delivery of each file as rows arrive and return counts of the stored rows per file."""
    store = SheetStore(spark, new_scratch_path(spark, "sheets"))
    ingest.stream_reexports(
        stream_table(spark, data_folder, "reexport_rows", DELIVERED_ROWS_SCHEMA), store
    ).awaitTermination()
    return count_responses(
        score_answers(store.read()), "source_file", "delivery_id"
    ).selectExpr(
        "source_file", "delivery_id", "n_responses AS n_rows", "n_correct", "n_ratings"
    )


def stream_attempt_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally update and return the score summary for each attempt."""
    rows = _stream_sheet_rows(spark, data_folder)
    return summaries.live_attempt_summary(
        rows, new_scratch_path(spark, "attempts")
    ).catch_up()


def stream_score_change(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally update and return the score change for each enrolment."""
    rows = _stream_sheet_rows(spark, data_folder)
    return summaries.live_score_change(
        rows, new_scratch_path(spark, "score-changes")
    ).catch_up()


def stream_likert_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally update and return the Likert metrics for each test and keyword group."""
    rows = _stream_sheet_rows(spark, data_folder)
    return summaries.live_likert_metrics(
        rows, new_scratch_path(spark, "ratings")
    ).catch_up()


def stream_weekly_topic_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally update and return weekly accuracy per topic, including late-arriving exports."""
    rows = _stream_sheet_rows(spark, data_folder)
    return summaries.live_weekly_topic_accuracy(
        rows, new_scratch_path(spark, "weeks")
    ).catch_up()
