"""Test that approximate results stay within their documented error bounds."""

from itertools import pairwise

import numpy as np
import pytest

from learngain.operators import estimates
from learngain.queries import approximations, sql
from tests.support import run_sql

RESPONSES_SQL = f"({sql.build_statement('normalise_responses')})"


@pytest.fixture(params=["medium_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_participant_counts(spark, folder):
    _, exact = run_sql(
        folder,
        f"""
        SELECT coalesce(session, 'all'), coalesce(month, 'all'), count(*), count(DISTINCT player)
        FROM {RESPONSES_SQL}
        NATURAL JOIN (SELECT source_file, source_row, strftime(exported_at, '%Y-%m') AS month FROM sheet_rows)
        WHERE player IS NOT NULL
        GROUP BY CUBE (session, month)
        HAVING count(*) > 0
        """,
    )
    estimated = approximations.approx_participant_counts(spark, folder).collect()
    for estimate, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate.n_players == pytest.approx(expected[3], rel=0.03, abs=1)


def test_participant_counts_at_high_cardinality(spark):
    columns = (
        "string(id DIV 2) AS player",
        "'01' AS session",
        "TIMESTAMP_NTZ '2025-03-03' AS exported_at",
    )
    estimated = estimates.approx_participant_counts(
        spark.range(200_000).selectExpr(*columns)
    ).collect()
    assert [row.n_players for row in estimated] == [
        pytest.approx(100_000, rel=0.03)
    ] * 4


def test_percentile_ranks(spark, folder):
    columns = "player, session, final_score_pre, final_score_post, percentile_before, percentile_after"
    _, exact = run_sql(
        folder, f"SELECT {columns} FROM ({sql.build_statement('wide_summary_report')})"
    )
    estimated = approximations.approx_percentile_ranks(spark, folder).collect()
    for estimate, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimate[:4] == expected[:4]
        assert estimate[4:] == pytest.approx(expected[4:], abs=0.25)
    ranked = sorted(
        {(row.final_score_pre, row.percentile_before) for row in estimated}
        - {(None, None)}
    )
    assert all(low[0] < high[0] and low[1] <= high[1] for low, high in pairwise(ranked))


def test_answer_time_quantiles(spark, folder):
    timed_answers_sql = (
        f"{RESPONSES_SQL} WHERE is_correct IS NOT NULL AND answer_time_sec >= 0"
    )
    _, exact = run_sql(
        folder,
        f"SELECT topic, timepoint, list(answer_time_sec) FROM {timed_answers_sql} GROUP BY ALL",
    )
    estimated = approximations.approx_answer_time_quantiles(spark, folder).collect()
    for estimate, (topic, timepoint, times) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert estimate[:3] == (topic, timepoint, len(times))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in times
            assert (
                np.less(times, value).mean() - 0.001
                <= quantile
                <= np.less_equal(times, value).mean() + 0.001
            )


def assert_word_counts_within_bounds(estimated, exact):
    total = sum(exact.values())
    assert {
        word for word, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for word, estimate in estimated.items():
        assert exact[word] >= 0.004 * total
        assert abs(estimate - exact[word]) <= 0.001 * total


def test_frequent_words(spark, folder):
    exact = dict(run_sql(folder, sql.build_statement("word_counts"))[1])
    assert_word_counts_within_bounds(
        dict(approximations.approx_frequent_words(spark, folder).collect()), exact
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 200 = 0 THEN 'justenough' WHEN id % 260 = 1 THEN 'toofew' ELSE concat('w', id) END"
    comments_df = spark.range(400_000, numPartitions=16).selectExpr(
        f"{word_expr} AS open_text"
    )
    estimated = dict(estimates.approx_frequent_words(comments_df).collect())
    assert estimated == {"justenough": pytest.approx(2000, abs=400)}
