"""Tests for loading and validating site settings."""

import pytest

from learngain.settings import Construct, Header, KeywordGroup, ScalePoint, Settings
from learngain.sources import site_settings
from tests.support import write_settings_file


def test_read_settings_parses_typed_entries_and_rejects_unknown_keys(tmp_path):
    group = {
        "group_id": "venue",
        "label": "the venue",
        "keywords": ["room"],
        "closing": True,
    }
    settings = site_settings.read_settings(
        write_settings_file(tmp_path, keyword_groups=[group])
    )
    assert settings.keyword_groups == (
        KeywordGroup("venue", "the venue", ("room",), closing=True),
    )
    with pytest.raises(ValueError, match="target_scor"):
        site_settings.read_settings(write_settings_file(tmp_path, target_scor=1))


def test_rejects_oversized_settings_table(spark):
    with pytest.raises(ValueError, match="rows"):
        site_settings.with_stop_words(
            spark.range(site_settings.MAX_RULES + 1).selectExpr("string(id) AS word")
        )


def test_deduplicates_settings_rows(spark):
    duplicates_df = spark.range(site_settings.MAX_RULES + 1).selectExpr("'the' AS word")
    assert site_settings.with_stop_words(duplicates_df).stop_words == ("the",)


@pytest.mark.parametrize(
    "mistake",
    [
        {"rating_scale": (ScalePoint("yes", 1, True), ScalePoint("yes", 2, True))},
        {"headers": (Header("Player", "nickname"),)},
        {"constructs": (Construct("role clarity", ("role",)),)},
        {"confidence_step": 0},
    ],
)
def test_rejects_invalid_settings_on_construction(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)
