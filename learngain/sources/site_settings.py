"""Load site-specific settings from manually maintained tables or a JSON file."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import fields, replace
from itertools import groupby
from pathlib import Path

from pyspark.sql import DataFrame, Row

from learngain.settings import (
    DEFAULTS,
    Construct,
    Header,
    KeywordGroup,
    ScalePoint,
    Settings,
    TopicRule,
)

# Rules are embedded in the query plan. A larger table is assumed to be a data table passed in by mistake.
MAX_RULES = 10_000

_ENTRY_TYPES = {
    "headers": Header,
    "topic_rules": TopicRule,
    "rating_scale": ScalePoint,
    "keyword_groups": KeywordGroup,
    "constructs": Construct,
}


def _collect_rules(df: DataFrame, *columns: str) -> list[Row]:
    """Collect the distinct rows of a settings table, sorted by the given columns."""
    rows = df.select(*columns).distinct().take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"The settings table with columns {', '.join(columns)} has over {MAX_RULES} distinct rows."
        )
    return sorted(rows)


def with_topic_rules(df: DataFrame, settings: Settings = DEFAULTS) -> Settings:
    """Replace the topic rules with rows of ``rule_id``, ``keyword`` and ``topic``; lower IDs take priority."""
    rules = _collect_rules(df, "rule_id", "keyword", "topic")
    return replace(
        settings,
        topic_rules=tuple(TopicRule(rule.keyword, rule.topic) for rule in rules),
    )


def with_rating_scale(df: DataFrame, settings: Settings = DEFAULTS) -> Settings:
    """Replace the rating scale with rows of ``answer_text``, ``score`` and ``agrees``."""
    points = _collect_rules(df, "answer_text", "score", "agrees")
    return replace(settings, rating_scale=tuple(ScalePoint(*point) for point in points))


def with_keyword_groups(df: DataFrame, settings: Settings = DEFAULTS) -> Settings:
    """Replace the keyword groups with rows of ``group_name`` and ``keyword``."""
    rows_by_group = groupby(
        _collect_rules(df, "group_name", "keyword"), key=lambda row: row.group_name
    )
    groups = [
        KeywordGroup(name, name, tuple(row.keyword for row in rows))
        for name, rows in rows_by_group
    ]
    return replace(settings, keyword_groups=tuple(groups))


def with_stop_words(df: DataFrame, settings: Settings = DEFAULTS) -> Settings:
    """Replace the stop words with the values of the ``word`` column."""
    return replace(
        settings, stop_words=tuple(row.word for row in _collect_rules(df, "word"))
    )


def read_settings(path: str, settings: Settings = DEFAULTS) -> Settings:
    """Apply overrides from a local JSON file whose keys match the fields of :class:`Settings` and its entries."""
    overrides = json.loads(
        Path(path).read_text(encoding="utf-8"), object_pairs_hook=_lists_to_tuples
    )
    unknown_keys = sorted(overrides.keys() - {field.name for field in fields(Settings)})
    if unknown_keys:
        raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}.")
    for name in overrides.keys() & _ENTRY_TYPES.keys():
        overrides[name] = tuple(
            _ENTRY_TYPES[name](**entry) for entry in overrides[name]
        )
    return replace(settings, **overrides)


def _lists_to_tuples(pairs: Iterable[tuple[str, object]]) -> dict[str, object]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in pairs
    }
