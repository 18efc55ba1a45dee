"""Helpers for aggregating measures per attempt or per enrolment, pivoted by timepoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.schemas import ATTEMPT_KEY, ENROLMENT_KEY, POST, PRE, ROW_KEY

# Takes a filter condition and returns named aggregate expressions over the matching rows of each group.
Measures = Callable[[Column], dict[str, Column]]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def pivot_by_timepoint(measures: Measures) -> list[Column]:
    """Return each measure as ``<name>_post`` and ``<name>_pre``. Unlike ``pivot``, this needs only one shuffle."""
    aggs_by_timepoint = {
        timepoint: measures(F.col("timepoint") == timepoint)
        for timepoint in (POST, PRE)
    }
    return [
        aggs[name].alias(f"{name}_{timepoint}")
        for name in aggs_by_timepoint[PRE]
        for timepoint, aggs in aggs_by_timepoint.items()
    ]


def per_attempt(responses: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate measures per attempt, excluding responses with a null player."""
    return (
        responses.filter("player IS NOT NULL")
        .groupBy(*ATTEMPT_KEY)
        .agg(*alias_columns(measures(F.lit(True))))
    )


def per_enrolment(
    responses: DataFrame, measures: Measures, *overall_aggs: Column
) -> DataFrame:
    """Aggregate measures per enrolment, pivoted by timepoint, followed by any aggregates over both timepoints."""
    return (
        responses.filter("player IS NOT NULL")
        .groupBy(*ENROLMENT_KEY)
        .agg(*pivot_by_timepoint(measures), *overall_aggs)
    )


def first_non_null(column: Column) -> Column:
    """Return an aggregate expression for the first non-null value, ordered by file and row."""
    return F.min_by(column, F.when(column.isNotNull(), F.struct(*ROW_KEY)))
