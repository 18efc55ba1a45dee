"""Check each exact query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from learngain.queries import all_queries, sql
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()

# These use a different code path when a lookup is too large to broadcast or a group spans multiple ranges.
SIZE_DEPENDENT_QUERIES = [
    "answer_time_profile",
    "cleaning_impact",
    "distractor_analysis",
    "duplicate_exports",
    "expire_personal_data",
    "item_discrimination",
    "off_scale_answers",
    "player_name_variants",
    "question_fairness",
    "question_list_report",
    "question_variant_clusters",
    "refresh_attempt_summary",
    "session_leaderboard",
    "wide_summary_report",
]


def compare(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    expected_columns, expected_rows = run_sql(folder, sql.build_statement(name))
    assert result_df.columns == expected_columns, name
    assert_same_rows(result_df.collect(), expected_rows)


@pytest.fixture(
    scope="module", params=["small_folder", "awkward_folder", "empty_folder"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, spark, folder, name) for name in query_names}


def test_large_data_code_paths_match_reference_sql(spark, awkward_folder, as_if_large):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda name: compare(spark, awkward_folder, name),
                SIZE_DEPENDENT_QUERIES,
            )
        )
