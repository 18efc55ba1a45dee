"""Transformations from raw string-typed sheet rows to the typed response table. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.functions.file_names import (
    extract_base_name,
    extract_session,
    extract_timepoint,
)
from learngain.functions.numbers import first_integer, parse_number
from learngain.functions.text import contains_any, map_first_keyword
from learngain.operators.privacy import pseudonymise
from learngain.schemas import CELL_COLUMNS, RESPONSES_SCHEMA, ROW_KEY
from learngain.settings import DEFAULTS, Settings

NUMERIC_COLUMNS = ("score_points", "total_score", "answer_time_sec")

_INDICATOR_COLUMN_BY_KIND = {"knowledge": "is_correct", "rating": "likert_score"}


def conform_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform rows of any export layout to the standard string columns, filling missing columns with null.

    Other columns are dropped unless named in ``keep``.
    """
    input_columns = set(rows.columns)
    has_outcome_expr = (
        "has_outcome"
        if "has_outcome" in input_columns
        else f"{'outcome' in input_columns} AS has_outcome"
    )
    cell_exprs = [
        f"CAST({name if name in input_columns else 'NULL'} AS STRING) AS {name}"
        for name in CELL_COLUMNS
    ]
    return rows.selectExpr(*keep, *ROW_KEY, has_outcome_expr, *cell_exprs)


def union_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union exports with different schemas, recording each export's key in an ``origin`` column."""
    conformed_dfs = [
        conform_rows(rows).withColumn("origin", F.lit(origin))
        for origin, rows in exports.items()
    ]
    return reduce(DataFrame.unionByName, conformed_dfs)


def tag_exports(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse ``session``, ``timepoint`` and ``session_name`` from the file name; set ``accepted`` if all are found."""
    base_name = F.col("_base_name")
    tags = F.struct(
        extract_session(base_name, settings.session_pattern).alias("session"),
        extract_timepoint(base_name).alias("timepoint"),
    )
    # Catalyst inlines a plain column's expression into every filter on it, which would parse each name
    # several times. Using a generator prevents this inlining.
    tagged = rows.withColumn("_base_name", extract_base_name("source_file")).select(
        *rows.columns, F.inline(F.array(tags))
    )
    return tagged.withColumns(
        {
            "session_name": F.concat(F.lit(settings.session_label), "session"),
            "accepted": F.expr("session IS NOT NULL AND timepoint IS NOT NULL"),
        }
    )


def flag_correct(rows: DataFrame) -> DataFrame:
    """Add ``is_correct``, which is false for a blank outcome and null if the sheet has no outcome column."""
    return rows.withColumn(
        "is_correct",
        F.expr("CASE WHEN has_outcome THEN lower(outcome) <=> 'correct' END"),
    )


def score_likert(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``likert_score`` for answers on the rating scale. Matching is case-insensitive but does not trim."""
    scale = F.create_map(
        *[
            F.lit(part)
            for point in settings.rating_scale
            for part in (point.answer, point.score)
        ]
    )
    return rows.withColumn(
        "likert_score",
        F.try_element_at(scale.cast("map<string,int>"), F.lower("answer")),
    )


def mask_likert(rows: DataFrame) -> DataFrame:
    """Null out ``is_correct`` for ratings, which exports mark as correct or incorrect like any other answer."""
    return rows.withColumn(
        "is_correct", F.expr("CASE WHEN likert_score IS NULL THEN is_correct END")
    )


def score_answers(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score each response as correct, incorrect or a rating, based on the answer rather than the question."""
    return (
        rows.transform(flag_correct)
        .transform(score_likert, settings)
        .transform(mask_likert)
    )


def is_agreement(settings: Settings = DEFAULTS) -> Column:
    """Check whether a response's answer indicates agreement on the rating scale."""
    return F.lower("answer").isin(
        [point.answer for point in settings.rating_scale if point.agrees]
    )


def coerce_numeric(
    rows: DataFrame, columns: Iterable[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Parse string columns as doubles; anything that is not a plain number becomes null."""
    return rows.withColumns({name: parse_number(F.col(name)) for name in columns})


def question_number(rows: DataFrame) -> DataFrame:
    """Add ``question_number``, the first number in the question's label: 'Q3 of 10' gives 3."""
    return rows.withColumn("question_number", first_integer(F.col("question_label")))


def lower_question(rows: DataFrame) -> DataFrame:
    """Add ``lowered_question`` so that multiple keyword checks can reuse one lowercase conversion."""
    return rows.withColumn("lowered_question", F.lower("question"))


def classify_topic(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Set ``topic`` from the first rule whose keyword is in the question, falling back to the default topic."""
    topic = map_first_keyword(
        F.col("lowered_question"), settings.topic_rules, settings.default_topic
    )
    return lower_question(rows).withColumn("topic", topic).drop("lowered_question")


def project_responses(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns named in ``keep``, followed by those of the response schema."""
    return rows.selectExpr(*keep, *RESPONSES_SCHEMA.names)


def normalise_responses(
    rows: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the response table from a batch or streaming DataFrame of sheet rows.

    Rows are dropped if their file name has no session or no timepoint. Blank rows, duplicates and
    rows with a null player are retained. ``keep`` lists additional input columns to pass through.
    """
    responses = (
        conform_rows(rows, keep)
        .transform(tag_exports, settings)
        .filter("accepted")
        .transform(score_answers, settings)
        .transform(coerce_numeric)
        .transform(question_number)
        .transform(classify_topic, settings)
        .transform(project_responses, keep)
    )
    return pseudonymise(responses, settings) if settings.hide_players else responses


def filter_by_keywords(rows: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep rows whose question contains any keyword, ignoring case. An empty list matches every non-null question."""
    return rows.filter(contains_any(F.lower("question"), keywords or [""]))


def filter_responses(
    rows: DataFrame,
    kind: Literal["knowledge", "rating"] | None = None,
    timepoint: str | None = None,
) -> DataFrame:
    """Filter responses by kind, timepoint or both."""
    if kind is not None:
        rows = rows.filter(F.isnotnull(_INDICATOR_COLUMN_BY_KIND[kind]))
    if timepoint is not None:
        rows = rows.filter(F.col("timepoint") == timepoint)
    return rows
