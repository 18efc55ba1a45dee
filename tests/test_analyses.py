"""Test the analyses outside the standard reports against hand-computed results. All rows are synthetic."""

from datetime import datetime

import pytest

from learngain.operators import audits, items, ratings, repairs, sessions
from learngain.operators.history import build_dashboard_history
from learngain.schemas import DELIVERED_ROWS_SCHEMA
from tests.support import (
    POST_FILE,
    PRE_FILE,
    assert_same_rows,
    make_df,
    responses,
    collect_sorted_rows,
    make_sheet_row,
    sheet_rows,
    table,
)


def make_answers(player, marks, **overrides):
    """Build a player's answer records for questions q0, q1, etc. Each 1 in ``marks`` is a correct answer."""
    outcomes = ["Correct" if mark == "1" else "Incorrect" for mark in marks]
    return [
        {"player": player, "question": f"q{n}", "outcome": outcome, **overrides}
        for n, outcome in enumerate(outcomes)
    ]


def test_item_discrimination_and_reliability_match_hand_computed_values(spark):
    df = responses(
        spark,
        [
            row
            for marks in ("111", "110", "100", "000")
            for row in make_answers(marks, marks)
        ],
    )
    # Item vs. rest scores: (1110, 2100), (1100, 2110), (1000, 2210). Total variance 1.25; item variances sum to 0.625.
    expected = [
        ("q0", 4, (3 / 11) ** 0.5),
        ("q1", 4, 0.5**0.5),
        ("q2", 4, (3 / 11) ** 0.5),
    ]
    assert_same_rows(items.item_discrimination(df).collect(), expected)
    assert_same_rows(items.quiz_reliability(df).collect(), [(PRE_FILE, 4, 3, 0.75)])


def test_flags_biased_question_only_with_sufficient_sample_size(spark):
    cohorts = {
        "expert": "1" * 30 + "0" * 10,
        "novice": "1" * 10 + "0" * 30,
        "visitor": "000",
    }
    rows = [
        row
        for cohort, marks in cohorts.items()
        for i, mark in enumerate(marks)
        for row in make_answers(f"{cohort}{i}", mark + "10", experience=cohort)
    ]
    fairness_rows = items.question_fairness(responses(spark, rows)).collect()
    (flagged,) = [row for row in fairness_rows if row.works_against]
    chi_square = (40 * 40 / 83 - 10 - 0.5) ** 2 / (40 * 43 * 40 * 43 / 83**2 / 82)
    assert flagged[:5] == (
        "q0",
        "novice",
        40,
        pytest.approx(10 * 13 / (30 * 30)),
        pytest.approx(chi_square),
    )
    assert [
        row.odds_ratio for row in fairness_rows if row[:2] == ("q0", "visitor")
    ] == [0]


def test_flags_miskeyed_export_but_not_inconsistency_within_one_file(spark):
    marks_by_folder = {
        "a": ["11", "11", "01"],
        "b": ["11", "10"],
        "miskeyed": ["0", "0"],
    }
    rows = [
        row
        for folder, player_marks in marks_by_folder.items()
        for marks in player_marks
        for row in make_answers(
            "ann", marks, answer="Low", source_file=f"{folder}/{PRE_FILE}"
        )
    ]
    conflicts_df = audits.find_answer_key_conflicts(responses(spark, rows))
    assert collect_sorted_rows(conflicts_df) == [
        ("q0", "Low", f"miskeyed/{PRE_FILE}", False, 2, 1, 2)
    ]


def test_straight_lining_requires_five_identical_ratings(spark):
    answers = {
        "ann": ["Strongly Agree"] * 5,
        "bob": ["Disagree"] * 4 + ["Agree"],
        "cy": ["Agree"] * 4,
    }
    df = responses(
        spark,
        [
            {"player": player, "answer": answer}
            for player in answers
            for answer in answers[player]
        ],
    )
    assert_same_rows(
        audits.summarise_straight_lining(df).collect(), [("01", "pre", 2, 1, 3.1, 2.2)]
    )


def test_normalises_gains_by_max_possible_gain_and_losses_by_pre_score(spark):
    pre_scores = [20.0, 80.0, 100.0, 50.0]
    post_scores = [80.0, 60.0, 100.0, None]
    enrolments_df = table(
        spark,
        session=["01"] * 4,
        pct_correct_pre=pre_scores,
        pct_correct_post=post_scores,
    )
    assert_same_rows(
        sessions.normalised_gain(enrolments_df).collect(),
        [("01", 3, 200 / 3, 80.0, 0.4, 0.25)],
    )


def test_low_scoring_dropout_inflates_reported_improvement(spark):
    scores = {
        "final_score_pre": [500.0, 100.0],
        "final_score_post": [600.0, None],
        "score_change": [100.0, None],
    }
    enrolments_df = table(spark, session=["01"] * 2, **scores)
    assert collect_sorted_rows(sessions.dropout_bias(enrolments_df)) == [
        ("01", 1, 1, 500, 100, 300, 100, 200)
    ]


def test_cleaning_drops_duplicate_file_and_merges_player_name_variants(spark):
    pre_rows = [
        make_sheet_row(
            2, player="Ann", total_score="10", source_file=f"{folder}/{PRE_FILE}"
        )
        for folder in "ab"
    ]
    post_row = make_sheet_row(2, player="ann ", total_score="30", source_file=POST_FILE)
    impact_df = repairs.cleaning_impact(
        make_df(spark, [*pre_rows, post_row], DELIVERED_ROWS_SCHEMA)
    )
    metrics_df = impact_df.select("stage", "n_answers", "n_enrolments", "pct_improved")
    assert collect_sorted_rows(metrics_df) == [
        ("as_exported", 3, 2, 0),
        ("cleaned", 2, 1, 100),
    ]


def test_planned_change_rate_counts_only_matching_post_training_questions(spark):
    base = {"source_file": POST_FILE, "question": "I will IMPROVE"}
    rows = [
        {**base, "planned_change": text} for text in ("Audit", "Train", " \t", None)
    ]
    rows += [
        {**base, "planned_change": "x", **overrides}
        for overrides in ({"source_file": PRE_FILE}, {"question": "Why?"})
    ]
    assert collect_sorted_rows(ratings.planned_change_rate(responses(spark, rows))) == [
        (3, 2, 66.67)
    ]


def test_unpaired_exports_are_reported_with_misnamed_files(spark):
    names = [
        "a/rmf01_pre",
        "a/rmf01_post_prepare",
        "a/rmf1_post",
        "a/rmf02_pre",
        "a/rmf02_post",
        "rmf01_post",
        "b/x",
    ]
    df = sheet_rows(
        spark,
        [
            {"source_file": name, "player": player}
            for name in names
            for player in ("ann", None)
        ],
    )
    expected = [
        ("", "01", "pre", 1, 1, 0, None),
        ("a", "01", "post", 2, 1, 2, "a/rmf01_post_prepare"),
    ]
    assert collect_sorted_rows(audits.find_unpaired_exports(df)) == expected


def test_history_restates_corrected_score_and_ignores_stale_delivery(spark):
    def make_delivery_row(delivery_id, exported_month, landed_month, total_score):
        timestamps = {
            "exported_at": datetime(2025, exported_month, 9),
            "landed_at": datetime(2025, landed_month, 9),
        }
        return make_sheet_row(
            2,
            delivery_id=delivery_id,
            player="ann",
            total_score=total_score,
            **timestamps,
        )

    originals_df = sheet_rows(
        spark,
        [
            {"player": "ann", "total_score": "100"},
            {"player": "bob", "total_score": "300"},
        ],
    )
    deliveries_df = make_df(
        spark,
        [make_delivery_row(1, 5, 5, "7000"), make_delivery_row(2, 4, 8, "1")],
        DELIVERED_ROWS_SCHEMA,
    )
    history_df = build_dashboard_history(originals_df, deliveries_df).select(
        "month", "n_enrolments", "avg_before", "n_restated"
    )
    assert collect_sorted_rows(history_df) == [
        ("2025-03", 2, 200, 0),
        ("2025-05", 1, 7000, 2),
        ("2025-08", 1, 7000, 0),
    ]
