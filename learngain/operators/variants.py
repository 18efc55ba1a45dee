"""Detection of spelling variants that split a player's or question's results across several keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.components import connected_components
from learngain.distributed.edit_distance import find_similar_pairs
from learngain.distributed.lookup import LookupTable
from learngain.functions.numbers import rounded_percent
from learngain.functions.text import name_key
from learngain.operators.catalog import get_distinct_questions
from learngain.operators.tally import count_responses


def _most_frequent_spelling(column: str) -> Column:
    """Build an aggregate that selects the spelling with the most responses, breaking ties in ascending order."""
    return F.min_by(column, F.struct(F.negative("n_responses"), column))


def player_name_variants(responses: DataFrame) -> DataFrame:
    """Find player names that differ only in case or whitespace, and map each to the most frequent spelling."""
    spellings = materialise(
        count_responses(responses.filter("player IS NOT NULL"), "player").select(
            "player", name_key("player").alias("name_key"), "n_responses"
        )
    )
    ambiguous_names = (
        spellings.filter("name_key != ''")
        .groupBy("name_key")
        .agg(
            _most_frequent_spelling("player").alias("main_spelling"),
            F.expr("count(*) AS n_spellings"),
        )
        .filter("n_spellings > 1")
    )
    variants = LookupTable.of(ambiguous_names).join_onto(
        spellings, ["name_key"], spread_by=["player"]
    )
    return variants.select("player", "name_key", "main_spelling", "n_responses")


def similar_questions(df: DataFrame) -> DataFrame:
    """Find all pairs of lower-cased questions with an edit distance of 1 or 2."""
    return find_similar_pairs(
        get_distinct_questions(df).selectExpr("lower(question) AS text").distinct()
    )


def question_variant_clusters(responses: DataFrame) -> DataFrame:
    """Map each question to the most frequent wording in its connected component of similar questions.

    ``pct_correct`` is computed over the knowledge answers of all variants in the cluster.
    """
    questions = materialise(
        count_responses(
            responses.filter("question IS NOT NULL"), "question"
        ).selectExpr(
            "question",
            "lower(question) AS node",
            "n_responses",
            "n_answers",
            "n_correct",
        )
    )
    clustered = materialise(
        connected_components(
            questions, similar_questions(questions).select("text_a", "text_b")
        )
    )
    cluster_stats = clustered.groupBy("component").agg(
        _most_frequent_spelling("question").alias("main_question"),
        F.expr("count(*) AS n_variants"),
        rounded_percent(F.sum("n_correct"), F.sum("n_answers")).alias("pct_correct"),
    )
    enriched = LookupTable.of(cluster_stats).join_onto(
        clustered, ["component"], spread_by=["question"]
    )
    return enriched.select("question", "main_question", "n_variants", "pct_correct")
