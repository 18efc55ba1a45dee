"""Test error-prone scoring and reporting rules with one minimal case each. All rows are synthetic."""

from dataclasses import replace

import pytest

from learngain.operators import (
    attitudes,
    catalog,
    difficulty,
    proficiency,
    ratings,
    scores,
)
from learngain.operators.metrics import metrics_summary, compute_summaries
from learngain.operators.responses import (
    filter_by_keywords,
    normalise_responses,
    filter_responses,
)
from learngain.operators.tally import question_tally
from learngain.schemas import RESPONSES_SCHEMA
from learngain.settings import DEFAULTS, KeywordGroup, ScalePoint, TopicRule
from tests.support import (
    POST_FILE,
    PRE_FILE,
    column,
    responses,
    collect_sorted_rows,
    table,
)


def test_answer_text_classifies_response_as_knowledge_or_rating(spark):
    responses_df = responses(
        spark,
        [
            {"outcome": "CORRECT"},
            {"outcome": "Correct "},
            {"outcome": None},
            {"outcome": "Correct", "has_outcome": False},
            {"outcome": "Correct", "answer": "strongly AGREE"},
            {"outcome": "Correct", "answer": "Agree "},
            {"outcome": "Incorrect", "answer": "Neutral"},
        ],
    )
    assert column(responses_df, "is_correct") == [
        True,
        False,
        False,
        None,
        None,
        True,
        False,
    ]
    assert column(responses_df, "likert_score") == [
        None,
        None,
        None,
        None,
        4,
        None,
        None,
    ]


def test_missing_columns_become_typed_nulls(spark):
    result_df = normalise_responses(
        table(spark, source_file=[PRE_FILE], source_row=[2], player=[7], colour=["red"])
    )
    assert result_df.schema.simpleString() == RESPONSES_SCHEMA.simpleString()
    assert result_df.select("player", "topic", "is_correct", "total_score").first() == (
        "7",
        "Other",
        None,
        None,
    )


def test_filters_responses_by_kind_timepoint_and_keyword(spark):
    pre_rows = [{"question": "My ROLE", "answer": "Agree"}, {"question": "Why?"}]
    responses_df = responses(
        spark, [*pre_rows, {"source_file": POST_FILE, "answer": "Agree"}]
    )
    assert column(filter_responses(responses_df, kind="knowledge"), "source_row") == [3]
    assert column(
        filter_responses(responses_df, kind="rating", timepoint="post"), "source_row"
    ) == [4]
    assert column(filter_by_keywords(responses_df, ["Role", "when"]), "source_row") == [
        2
    ]
    assert column(filter_by_keywords(responses_df, []), "source_row") == [2, 3]


def test_knowledge_summary_counts_zero_for_rating_only_attempts_and_drops_null_players(
    spark,
):
    ann_answers = [
        {"player": "ann", "outcome": "Correct" if i == 0 else None} for i in range(32)
    ]
    summary_df = scores.knowledge_summary(
        responses(spark, [*ann_answers, {"player": "bob", "answer": "Agree"}, {}])
    )
    assert collect_sorted_rows(
        summary_df.select("player", "total_questions", "num_correct", "pct_correct")
    ) == [
        ("ann", 32, 1, 3.12),
        ("bob", 0, 0, None),
    ]


def test_percentiles_use_average_rank_for_ties_and_null_for_missing_timepoint(spark):
    totals = ["10", "20", "20", "30", None]
    wide_df = scores.wide_summary(
        responses(
            spark, [{"player": f"p{n}", "total_score": t} for n, t in enumerate(totals)]
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            wide_df.select("player", "percentile_before", "percentile_after")
        )
    ] == [(percentile, None) for percentile in (25, 62.5, 62.5, 100, None)]


@pytest.mark.parametrize(
    ("threshold", "n_right", "n_answers"), [(80, 4, 5), (57, 57, 100)]
)
def test_proficiency_threshold_is_inclusive(spark, threshold, n_right, n_answers):
    answers = [
        {"player": "ann", "outcome": "Correct" if i < n_right else None}
        for i in range(n_answers)
    ]
    result_df = proficiency.domain_proficiency(
        responses(spark, answers), replace(DEFAULTS, proficiency_pct=threshold)
    )
    assert result_df.first().pct_meeting_target == 100


@pytest.mark.parametrize(("n_strong", "target"), [(0, 3.0), (1, 3.5)])
def test_confidence_target_rounds_up(spark, n_strong, target):
    answers = ["Agree"] * 99 + ["Strongly Agree"] * n_strong
    ratings_df = responses(
        spark,
        [
            {"source_file": POST_FILE, "question": "I map security", "answer": a}
            for a in answers
        ],
    )
    assert (
        ratings.confidence_target(question_tally(ratings_df)).first().target == target
    )


def test_confidence_group_without_keywords_matches_all_statements(spark):
    settings = replace(
        DEFAULTS,
        keyword_groups=(KeywordGroup("all", "confidence", (), confidence=True),),
    )
    ratings_df = responses(
        spark,
        [
            {
                "source_file": POST_FILE,
                "player": "ann",
                "question": "Any",
                "answer": "Agree",
            }
        ],
    )
    assert (
        ratings.confidence_target(question_tally(ratings_df), settings).first().target
        == 3
    )
    assert (
        attitudes.aggregate_player_ratings(ratings_df, settings).first().confidence_post
        == 3
    )


def test_hardest_and_easiest_ties_resolve_to_first_sorted_question(spark):
    tally_df = question_tally(
        responses(spark, [{"question": question} for question in ("a", "B", "c")])
    )
    extremes_df = difficulty.find_hardest_and_easiest_questions(tally_df).select(
        "kind", "question"
    )
    assert collect_sorted_rows(extremes_df) == [("easiest", "B"), ("hardest", "B")]


def test_improved_pair_percentage_does_not_overflow_bigint(spark):
    large_count = 10**10
    players_df = table(
        spark,
        role_counts_pre=[[large_count, 0, 0, large_count]],
        role_counts_post=[[large_count, large_count, 0, 0]],
    )
    assert collect_sorted_rows(attitudes.role_rating_improved(players_df)) == [
        (None, None, 25)
    ]


def test_ordinals_over_three_digits_are_not_truncated(spark, as_if_large):
    entries = collect_sorted_rows(
        catalog.build_question_catalog(
            table(spark, question=[f"q{i:04d}" for i in range(1, 1235)])
        )
    )
    assert entries == [(i, f"q{i:04d}", f"{i:03d}: q{i:04d}") for i in range(1, 1235)]


def test_custom_settings_propagate_to_metrics_summary(spark):
    settings = replace(
        DEFAULTS,
        session_pattern="course-([a-z]+)",
        topic_rules=(TopicRule("FIRE", "Safety"),),
        rating_scale=(ScalePoint("no", 0, False), ScalePoint("yes", 10, True)),
        keyword_groups=(KeywordGroup("calm", "calmness", ("calm",), confidence=True),),
        target_score=5,
        proficiency_pct=62.5,
        confidence_step=4,
    )
    post_fields = {"source_file": "course-abc_post.xlsx", "player": "ann"}
    rows = [
        {**post_fields, "question": "Fire?", "outcome": "Correct", "total_score": "5"},
        {**post_fields, "question": "I am calm", "answer": "Yes"},
    ]
    metrics = metrics_summary(
        compute_summaries(responses(spark, rows, settings), settings), settings
    ).collect()
    assert {row.metric: row.value_text or row.value for row in metrics}.items() >= {
        "Percentage of participants meeting target proficiency after training": 100,
        "Average calmness after training": 10,
        "Target confidence score after training": 12,
        "Hardest knowledge question – session abc (post)": '"Fire?" (100.00%)',
        "Percent of participants meeting target (62.5\u202f%) in domain Safety": 100,
    }.items()
