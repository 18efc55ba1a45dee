"""Data quality and privacy checks for exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.operators import audits, privacy, repairs, transitions, variants
from learngain.queries.inputs import (
    load_dated_responses,
    load_export_files,
    load_responses,
    load_sheet_rows,
)
from learngain.sources.workbooks import decode_workbooks, sheet_headers


def header_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report missing, duplicate and unknown headers for each readable workbook."""
    return audits.audit_headers(
        sheet_headers(decode_workbooks(load_export_files(spark, data_folder)))
    )


def export_quality_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile each file for cells that the reports would drop or score as incorrect."""
    return audits.profile_export_quality(load_sheet_rows(spark, data_folder))


def running_total_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find answers whose running total is inconsistent with the points awarded."""
    return audits.running_total_audit(load_responses(spark, data_folder))


def duplicate_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find duplicate exports saved under different file names."""
    return audits.duplicate_exports(load_sheet_rows(spark, data_folder))


def latest_answers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the latest answer per attempt and question, deduplicating pasted, copied and retaken answers."""
    return transitions.latest_answers(load_dated_responses(spark, data_folder))


def off_scale_answers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find poll answers that do not match the rating scale."""
    return audits.off_scale_answers(load_responses(spark, data_folder))


def player_name_variants(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find player names with multiple spelling variants."""
    return variants.player_name_variants(load_responses(spark, data_folder))


def similar_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find pairs of near-duplicate questions that differ only by a typo."""
    return variants.similar_questions(load_responses(spark, data_folder))


def question_variant_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each question's canonical wording and the pooled accuracy of its variants."""
    return variants.question_variant_clusters(load_responses(spark, data_folder))


def pseudonym_collisions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the players whose pseudonyms would collide at several pseudonym lengths."""
    return privacy.pseudonym_collisions(load_responses(spark, data_folder))


def answer_key_conflicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find exports that disagree with the majority on whether an answer is correct."""
    return audits.find_answer_key_conflicts(load_responses(spark, data_folder))


def straight_lined_polls(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarise straight-lining (the same rating for every statement) and its effect on the mean, per test."""
    return audits.summarise_straight_lining(load_responses(spark, data_folder))


def cleaning_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure how the KPIs change after dropping duplicate files and merging name variants."""
    return repairs.cleaning_impact(load_sheet_rows(spark, data_folder))


def unpaired_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find classes missing a pre- or post-training export, and misnamed files that are possible matches."""
    return audits.find_unpaired_exports(load_sheet_rows(spark, data_folder))
