"""Queries on player knowledge: scores and accuracy by topic and question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.operators import difficulty, proficiency, scores
from learngain.queries.inputs import load_enrolments, load_responses, load_tally


def score_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute mean pre- and post-training scores, the gain and the improvement rate."""
    return scores.score_kpis(load_enrolments(spark, data_folder))


def target_attainment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of enrolments that reach the target score before and after training."""
    return scores.target_attainment(load_enrolments(spark, data_folder))


def topic_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute percent correct per topic and timepoint."""
    return difficulty.topic_accuracy(load_tally(spark, data_folder))


def topic_improvement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the improvement in percent correct per topic."""
    return difficulty.compute_topic_improvement(load_tally(spark, data_folder))


def question_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute percent correct per question across all tests."""
    return difficulty.compute_question_accuracy(load_tally(spark, data_folder))


def question_accuracy_by_test(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute percent correct per question, session and timepoint."""
    return difficulty.compute_question_accuracy_by_test(load_tally(spark, data_folder))


def lowest_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five lowest-scoring questions across the programme."""
    return difficulty.find_lowest_scoring_questions(load_tally(spark, data_folder))


def domain_difficulty(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank topics from hardest to easiest."""
    return difficulty.rank_domains_by_difficulty(load_tally(spark, data_folder))


def extreme_domains(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the three hardest and three easiest topics."""
    return difficulty.find_hardest_and_easiest_domains(load_tally(spark, data_folder))


def extreme_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the hardest and easiest question in each test."""
    return difficulty.find_hardest_and_easiest_questions(load_tally(spark, data_folder))


def session_knowledge_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each session's five lowest-scoring quiz questions after training."""
    return difficulty.find_session_knowledge_gaps(load_tally(spark, data_folder))


def domain_proficiency(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of players with at least 80% correct, per topic."""
    return proficiency.domain_proficiency(load_responses(spark, data_folder))


def remediation_list(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the topics where each player scores below 80% after training, weakest first."""
    return proficiency.remediation_list(load_responses(spark, data_folder))
