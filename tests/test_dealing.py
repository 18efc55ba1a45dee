"""Aggregations with roughly one group per row must bound the number of rows in each task."""

import re

import pytest

from learngain.distributed import dealing
from learngain.operators import audits, transitions
from learngain.operators.responses import normalise_responses
from learngain.settings import KeywordGroup, Settings
from tests.support import POST_FILE, PRE_FILE, collect_sorted_rows, sheet_rows


@pytest.mark.parametrize(
    "operator",
    [
        audits.running_total_audit,
        transitions.latest_answers,
        transitions.question_transitions,
        transitions.rating_shift_matrix,
    ],
)
def test_repartitions_by_row_count_before_aggregating_or_sorting(
    spark, monkeypatch, capsys, operator
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 5)
    df = sheet_rows(spark, [{"player": f"p{i}", "question": "q"} for i in range(100)])
    operator(normalise_responses(df, keep=["exported_at"])).explain()
    first_shuffle, scan_stage = (
        capsys.readouterr().out.rpartition("Exchange")[2].split("\n", 1)
    )
    assert not re.search("Aggregate|Sort", scan_stage)
    assert ", 20)" in first_shuffle


def test_hot_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    df = spark.range(1280).selectExpr("'q' AS question", "id AS player")
    partitioned_df = dealing.repartition_by_row_count(
        df, ["question"], split_by="player"
    ).selectExpr("spark_partition_id() AS task")
    sizes = [size for _, size in partitioned_df.groupBy("task").count().collect()]
    assert sum(sizes) == 1280
    assert max(sizes) < 400


def test_partition_size_is_bounded_for_millions_of_rows(spark):
    df = spark.range(4_000_000).selectExpr("id % 5000 AS question", "id AS player")
    partitioned_df = dealing.repartition_by_row_count(
        df, ["question"], split_by="player"
    ).selectExpr("spark_partition_id() AS task")
    sizes = [size for _, size in partitioned_df.groupBy("task").count().collect()]
    assert sum(sizes) == 4_000_000
    assert max(sizes) < 320_000


@pytest.mark.parametrize(("n_splits", "n_tasks"), [(4, 200), (250, 300)])
def test_partition_count_is_capped_for_large_splits_to_avoid_buffering(
    spark, monkeypatch, capsys, n_splits, n_tasks
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    df = spark.range(3000, numPartitions=n_splits).selectExpr(
        "id AS question", "id AS player"
    )
    dealing.repartition_by_row_count(df, ["question"], split_by="player").explain()
    assert f", {n_tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_keys_that_fit_in_one_partition_are_not_split(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 40)
    df = spark.range(2560).selectExpr("id % 256 AS question", "id AS player")
    partitioned_df = dealing.repartition_by_row_count(
        df, ["question"], split_by="player"
    ).selectExpr("question", "spark_partition_id()")
    assert partitioned_df.distinct().count() == 256


def test_keyword_filter_runs_before_first_shuffle(spark, tmp_path, capsys):
    sheet_rows(spark, [{"player": "p", "question": "q"}]).write.parquet(
        str(tmp_path / "rows")
    )
    df = normalise_responses(
        spark.read.parquet(str(tmp_path / "rows")), keep=["exported_at"]
    )
    transitions.rating_shift_matrix(
        df, Settings(keyword_groups=(KeywordGroup("g", "g", ("calm",)),))
    ).explain()
    assert re.search("Filter .*calm", capsys.readouterr().out.rpartition("Exchange")[2])


@pytest.mark.parametrize(
    ("keywords", "expected"),
    [
        ({}, []),
        ({"calm": ("CALM",)}, [("calm", 2, 3, 1, 100.0)]),
        (
            {"all": (), "calm": ("calm", "feel c")},
            [("all", 2, 3, 2, 100.0), ("calm", 2, 3, 1, 100.0)],
        ),
    ],
)
def test_only_latest_ratings_are_paired_once_per_keyword_group(
    spark, keywords, expected
):
    answers = [(PRE_FILE, "Disagree"), (POST_FILE, "Agree"), (POST_FILE, "Neutral")]
    records = [
        {"player": player, "question": question, "source_file": file, "answer": answer}
        for player, n_answers in [("rated", 2), ("retracted", 3)]
        for question in ["I feel Calm", "I feel ready"]
        for file, answer in answers[:n_answers]
    ]
    df = normalise_responses(sheet_rows(spark, records), keep=["exported_at"])
    groups = tuple(KeywordGroup(name, name, terms) for name, terms in keywords.items())
    assert (
        collect_sorted_rows(
            transitions.rating_shift_matrix(df, Settings(keyword_groups=groups))
        )
        == expected
    )
