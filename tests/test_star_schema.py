"""Tests for star schema loads, including failure recovery and idempotency. All rows are synthetic."""

import pytest

from learngain.plans.star_schema import StarSchema
from tests.stops import Stopped, stop_before_writing
from tests.support import POST_FILE, responses, collect_sorted_rows


def test_incremental_loads_preserve_surrogate_keys_and_are_idempotent(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    star_schema.load(
        responses(
            spark, [{"player": "zoe", "question": "RMF roles?"}, {"player": "bob"}, {}]
        ),
        1,
    )
    second_batch_df = responses(
        spark,
        [
            {"source_file": POST_FILE, "player": name, "question": "A?"}
            for name in ("zoe", "ann")
        ],
    )
    with stop_before_writing("facts"), pytest.raises(Stopped):
        star_schema.load(second_batch_df, 2)
    assert collect_sorted_rows(star_schema.dimension("player")) == [
        (1, "bob"),
        (2, "zoe"),
    ]

    for _ in range(2):
        star_schema.load(second_batch_df, 2)
    assert collect_sorted_rows(
        star_schema.joined().select(
            "load_run", "player_key", "player", "question_key", "topic"
        )
    ) == [
        (1, 0, None, 0, "Other"),
        (1, 1, "bob", 0, "Other"),
        (1, 2, "zoe", 1, "RMF Roles"),
        (2, 2, "zoe", 2, "Other"),
        (2, 3, "ann", 2, "Other"),
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        star_schema.load(second_batch_df, 4)
