"""Check the worked example's metrics against hand-calculated values."""

import pytest

from learngain.operators import (
    attitudes,
    difficulty,
    participants,
    proficiency,
    ratings,
    scores,
    words,
)
from learngain.operators.tally import question_tally
from tests.support import responses, collect_sorted_rows
from tests.worked_example import QUESTIONS, example_records

FIPS = "FIPS\u2011199"


@pytest.fixture(scope="module")
def example(spark):
    return responses(spark, example_records())


@pytest.fixture(scope="module")
def tally(example):
    return question_tally(example)


def test_wide_summary(example):
    assert collect_sorted_rows(
        scores.wide_summary(example).drop("session", "session_name")
    ) == [
        ("ann", 2, 4, 7000, 1000, 2, 1, 100, 50, 2, 2, 6000, 1, 50, 100, 0, 1),
        ("bob", 4, 4, 5000, 6000, 1, 2, 50, 100, 2, 2, -1000, 0, 100, 66.67, 1, 0),
        (
            "cy",
            None,
            20,
            None,
            1000,
            None,
            0,
            None,
            0,
            None,
            1,
            None,
            0,
            50,
            None,
            0,
            0,
        ),
        (
            "dee",
            5.5,
            None,
            0,
            None,
            0,
            None,
            0,
            None,
            1,
            None,
            None,
            0,
            None,
            33.33,
            0,
            0,
        ),
    ]


def test_score_kpis_include_players_who_missed_a_test(example):
    enrolments_df = scores.enrolment_scores(example)
    assert collect_sorted_rows(scores.score_kpis(enrolments_df)) == [
        (2666.67, 4000, 1333.33, 25)
    ]
    assert collect_sorted_rows(scores.target_attainment(enrolments_df)) == [(4, 25, 25)]


def test_rating_only_topics_are_kept_with_null_metrics(tally):
    assert collect_sorted_rows(difficulty.compute_topic_improvement(tally)) == [
        (FIPS, 50, 50, 0),
        ("Other", None, None, None),
        ("RMF Roles", 66.67, 66.67, 0),
        ("System Description", None, None, None),
    ]


def test_likert_statement_counts_in_every_matching_group(tally):
    assert collect_sorted_rows(
        ratings.likert_metrics(tally).select("group_id", *ratings.RATING_METRICS)
    ) == [
        ("confidence_1", 2, 4, 100, 0, 100),
        ("confidence_2", None, 2.67, None, None, 33.33),
        ("confidence_3", 2, 4, 100, 0, 100),
        ("role_clarity", 2.5, 2.8, 12, 50, 60),
    ]


def test_rating_counts_per_group_in_benchmark_but_once_in_player_metrics(
    example, tally
):
    benchmark_df = ratings.confidence_target(tally)
    player_ratings_df = attitudes.aggregate_player_ratings(example)
    assert collect_sorted_rows(benchmark_df) == [(5, 3.2, 3.5)]
    assert collect_sorted_rows(
        attitudes.compute_confidence_attainment(player_ratings_df, benchmark_df)
    ) == [(3.5, 3, 33.33)]
    assert collect_sorted_rows(
        attitudes.compute_confidence_change(player_ratings_df)
    ) == [(1, 1.0)]


def test_role_clarity_by_pairs_and_by_players(example):
    player_ratings_df = attitudes.aggregate_player_ratings(example)
    assert collect_sorted_rows(attitudes.role_rating_improved(player_ratings_df)) == [
        (4, 1, 25)
    ]
    assert collect_sorted_rows(
        attitudes.compute_role_improvement_rate(player_ratings_df)
    ) == [(2, 1, 50)]


def test_question_and_domain_difficulty_rankings(tally):
    assert collect_sorted_rows(difficulty.find_lowest_scoring_questions(tally)) == [
        (1, QUESTIONS["fips"], 50),
        (2, QUESTIONS["roles"], 66.67),
    ]
    assert collect_sorted_rows(difficulty.find_hardest_and_easiest_domains(tally)) == [
        (kind, *entry)
        for kind in ("easiest", "hardest")
        for entry in [(1, FIPS, 50), (2, "RMF Roles", 66.67)]
    ]
    assert collect_sorted_rows(
        difficulty.find_hardest_and_easiest_questions(tally)
    ) == [
        ("01", timepoint, *entry)
        for timepoint in ("post", "pre")
        for entry in [
            ("easiest", QUESTIONS["roles"], 66.67),
            ("hardest", QUESTIONS["fips"], 50),
        ]
    ]


def test_domain_proficiency(example):
    assert collect_sorted_rows(proficiency.domain_proficiency(example)) == [
        (FIPS, 2, 0.5, 0),
        ("RMF Roles", 4, 0.5, 50),
    ]


def test_participant_profile_for_single_attempt(example):
    profile = (
        participants.participant_profile(example)
        .filter("player = 'ann' AND timepoint = 'post'")
        .first()
    )
    assert profile[4:] == (
        7000,
        2.5,
        3.0,
        None,
        None,
        None,
        None,
        None,
        "The labs were great, très great!",
    )


def test_top_words(example):
    expected = [
        (1, "great", 2),
        (2, "labs", 2),
        (3, "handson", 1),
        (4, "more", 1),
        (5, "très", 1),
    ]
    assert collect_sorted_rows(words.top_words(example)) == expected
