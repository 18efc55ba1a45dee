"""Tests for the data stored and joined in each theme model iteration. All feedback comments are synthetic."""

import random

import pytest

from learngain.distributed import checkpoints
from learngain.models import themes
from tests.support import responses, collect_sorted_rows, table


def test_each_iteration_stores_one_row_per_comment(spark, monkeypatch):
    original_improve, row_counts = themes._improve, []

    def improve_spy(*args):
        result_df = original_improve(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(themes, "_improve", improve_spy)
    texts = [
        "cold room",
        "noisy room",
        "cold noisy",
        "slow pace",
        "rushed pace",
        "rushed slow",
    ]
    themes_df = themes.feedback_themes(
        responses(spark, [{"open_text": text} for text in texts]), n_themes=2
    )
    assert sum(row.n_comments for row in themes_df.collect()) == len(texts)
    assert set(row_counts) == {len(texts)}


@pytest.mark.parametrize("limit", [-1, 500, 2**20])
def test_keeps_all_recurring_words_regardless_of_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(themes, "broadcast_limit", lambda _: limit)
    rng = random.Random(0)
    vocabulary = [f"w{index}" for index in range(12)]
    recurring_words = [
        sorted(vocabulary),
        *(sorted(rng.sample(vocabulary, 6)) for _ in range(29)),
    ]
    words = [
        [*tokens, f"only{comment_id}"]
        for comment_id, tokens in enumerate(recurring_words)
    ]
    comments_df = checkpoints.materialise(
        table(spark, comment=list(range(30)), n=[1] * 30, words=words)
    )
    assert collect_sorted_rows(themes._WordOccurrences(comments_df, 4).texts) == [
        (comment_id, 1, tokens) for comment_id, tokens in enumerate(recurring_words)
    ]
