"""Test the query plan properties that determine performance at scale."""

import re

import pytest

from learngain.queries import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_folder, capsys):
    def explain(name):
        QUERIES[name](spark, small_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, flags=re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("normalise_responses", 0),
        ("latest_answers", 1),
        ("running_total_audit", 1),
        ("word_counts", 1),
        ("score_kpis", 2),
        ("likert_metrics", 2),
        ("role_rating_improved", 2),
        ("question_transitions", 2),
        ("quiz_reliability", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_udfs_or_windows(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, n_shuffles)
    assert not re.search("Join|Cartesian|Python|Arrow|Window", plan)


def test_scan_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<source_file:string,player:string,total_score:string>"
        in plan_of("score_kpis")
    )


def test_null_comment_filter_is_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(open_text)]" in plan_of("word_counts")


def test_each_file_name_is_parsed_once(plan_of):
    assert plan_of("confidence_target").count("regexp_extract") == 1


@pytest.mark.parametrize(
    ("name", "keyword"),
    [("unmatched_survey_questions", "useful"), ("topic_accuracy", "fips")],
)
def test_keyword_matching_runs_after_aggregation(plan_of, name, keyword):
    plan = plan_of(name)
    assert plan.index(keyword) > plan.index(") Exchange")


def test_top_words_per_field_are_limited_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("custom_top_words"))
