"""Survey metrics by keyword group, with all ratings weighted equally."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.functions.numbers import round2, rounded_percent
from learngain.functions.text import contains_any, has_content
from learngain.operators.responses import (
    lower_question,
    filter_by_keywords,
    filter_responses,
)
from learngain.operators.tally import pivot_counts_by_timepoint, sum_counts
from learngain.schemas import POST
from learngain.settings import DEFAULTS, KeywordGroup, Settings

RATING_METRICS = (
    "avg_before",
    "avg_after",
    "pct_increase",
    "pct_agree_before",
    "pct_agree_after",
)


def _matching_groups(groups: Iterable[KeywordGroup]) -> Column:
    lowered_question = F.col("lowered_question")
    candidates = [
        F.when(contains_any(lowered_question, group.search_terms), group.group_id)
        for group in groups
    ]
    return F.array_compact(F.array(*candidates).cast("array<string>"))


def in_any_group(groups: Iterable[KeywordGroup]) -> Column:
    """Check whether a row's question matches at least one keyword group."""
    terms = [term for group in groups for term in group.search_terms]
    # A single-element array lowercases the question once for all terms, even if Spark pushes the predicate down.
    return F.exists(
        F.array(F.lower("question")),
        lambda lowered_question: contains_any(lowered_question, terms),
    )


def assign_groups(rows: DataFrame, groups: Iterable[KeywordGroup]) -> DataFrame:
    """Explode each row into one row per keyword group that its question matches, adding ``group_id``."""
    return lower_question(rows).select(
        *rows.columns, F.explode(_matching_groups(groups)).alias("group_id")
    )


def match_keyword_groups(tally: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the questions matching each keyword group, with response and rating counts."""
    matched = assign_groups(sum_counts(tally, "question"), settings.keyword_groups)
    return matched.select("group_id", "question", "n_responses", "n_ratings")


def unmatched_survey_questions(
    tally: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rated questions that match no keyword group and are therefore excluded from reports."""
    return (
        tally.filter("question IS NOT NULL AND n_ratings > 0")
        .groupBy("question")
        .agg(
            F.expr("sum(n_ratings) AS n_ratings"),
            F.expr("count(DISTINCT session) AS n_sessions"),
            F.expr("sum(rating_sum) / sum(n_ratings) AS avg_rating"),
        )
        .transform(lower_question)
        .withColumn(
            "group_id", F.explode_outer(_matching_groups(settings.keyword_groups))
        )
        .filter("group_id IS NULL")
        .drop("lowered_question", "group_id")
    )


def likert_metrics(tally: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute pre/post rating counts, means and agreement rates per keyword group, plus the mean's percent increase.

    Groups that match no question are omitted. Groups that match only unrated responses have null metrics.
    """
    labels = F.create_map(
        *[
            F.lit(part)
            for group in settings.keyword_groups
            for part in (group.group_id, group.label)
        ]
    )
    avg_before = F.try_divide("rating_sum_pre", "n_ratings_pre")
    avg_after = F.try_divide("rating_sum_post", "n_ratings_post")
    return pivot_counts_by_timepoint(
        assign_groups(tally, settings.keyword_groups), "group_id"
    ).select(
        "group_id",
        F.try_element_at(labels.cast("map<string,string>"), "group_id").alias("label"),
        F.expr("coalesce(n_ratings_pre, 0) AS n_before"),
        F.expr("coalesce(n_ratings_post, 0) AS n_after"),
        round2(avg_before).alias("avg_before"),
        round2(avg_after).alias("avg_after"),
        rounded_percent(avg_after - avg_before, avg_before).alias("pct_increase"),
        rounded_percent("n_agree_pre", "n_ratings_pre").alias("pct_agree_before"),
        rounded_percent("n_agree_post", "n_ratings_post").alias("pct_agree_after"),
    )


def aggregate_keyword_groups(
    tally: DataFrame, groups: Iterable[KeywordGroup]
) -> DataFrame:
    """Sum the groups' post-training counts into one row. A response is counted once per matching group."""
    return sum_counts(assign_groups(filter_responses(tally, timepoint=POST), groups))


def confidence_target(tally: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the pooled post-training mean confidence rating and that mean rounded up as the target."""
    mean = F.try_divide("rating_sum", "n_ratings")
    step = float(settings.confidence_step)
    return aggregate_keyword_groups(tally, settings.confidence_groups).select(
        F.expr("coalesce(n_ratings, 0) AS n_ratings"),
        mean.alias("avg_rating"),
        (F.ceil(mean / step) * step).alias("target"),
    )


def planned_change_rate(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the percentage of non-null post-training planned changes that are not just whitespace."""
    planned_changes = filter_responses(responses, timepoint=POST).filter(
        "planned_change IS NOT NULL"
    )
    return (
        filter_by_keywords(planned_changes, settings.planned_change_keywords)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.count_if(has_content(F.col("planned_change"))).alias("n_planned"),
        )
        .withColumn("pct_planned", rounded_percent("n_planned", "n_rows"))
    )
