"""Reporting job that builds the seven dashboard reports from quiz exports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from learngain.distributed.checkpoints import materialise
from learngain.distributed.concurrency import run_concurrently
from learngain.distributed.ranking import add_running_totals
from learngain.operators.audits import extract_export_metadata
from learngain.operators.catalog import build_question_catalog
from learngain.operators.metrics import metrics_summary, compute_summaries
from learngain.operators.participants import (
    PROFILE_TEXT_COLUMNS,
    enrolment_profiles,
    participant_wide,
)
from learngain.operators.ratings import assign_groups
from learngain.operators.responses import normalise_responses
from learngain.operators.scores import (
    WIDE_SUMMARY_COLUMNS,
    get_attempts_at_timepoint,
    percentile_rank,
    with_outcomes,
)
from learngain.operators.words import top_words
from learngain.plans.ingest import ingest_workbooks, write_rejects
from learngain.schemas import ENROLMENT_KEY, POST, PRE, REQUIRED_COLUMNS, ROW_KEY
from learngain.settings import DEFAULTS, Settings
from learngain.sinks.files import write_csv, write_question_list
from learngain.sources.tables import require_columns
from learngain.sources.xlsx import BAD_NAME

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportWriter:
    """Writes reports with the file names, headers and sort order that dashboards expect.

    Each write method returns the data it wrote.
    """

    path: str
    settings: Settings = DEFAULTS

    def write_question_list(self, catalog: DataFrame) -> DataFrame:
        """Write the numbered list of questions."""
        return write_question_list(
            materialise(catalog), f"{self.path}/question_list.txt"
        )

    def write_attempts(self, enrolments: DataFrame, timepoint: str) -> DataFrame:
        """Write the attempt summary for the given timepoint (pre- or post-training)."""
        return self.write_player_table(
            get_attempts_at_timepoint(enrolments, timepoint), f"{timepoint}_summary"
        )

    def write_player_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a report that scales with player count, sorting each part file by player and session."""
        export_headers = {
            header.column: header.text for header in self.settings.headers
        }
        headers = {"player": export_headers.get("player", "player")} | {
            f"{column}_{timepoint}": f"{export_headers.get(column, column)}_{timepoint}"
            for column in PROFILE_TEXT_COLUMNS
            for timepoint in (PRE, POST)
        }
        partitioned = (
            materialise(df).repartitionByRange(*ENROLMENT_KEY)
            if self.settings.sort_across_files
            else df
        )
        return write_csv(
            partitioned.sortWithinPartitions(*ENROLMENT_KEY),
            self._prefixed(name),
            headers,
        )

    def write_metrics(self, metrics: DataFrame) -> DataFrame:
        """Write the metrics table as a single file; its size depends only on the settings and sessions."""
        ordered = metrics.repartition(1).sortWithinPartitions("section", "position")
        formatted = ordered.selectExpr(
            "metric", "coalesce(value_text, string(value)) AS value"
        )
        return write_csv(
            formatted,
            self._prefixed("metrics_summary"),
            {"metric": "Metric", "value": "Value"},
        )

    def write_top_words(self, words: DataFrame) -> DataFrame:
        """Write the small table of most frequent words as a single file."""
        ordered = words.repartition(1).sortWithinPartitions("position")
        return write_csv(
            ordered.select("word", "count"), f"{self.path}/open_text_top_words.csv"
        )

    def _prefixed(self, name: str) -> str:
        return f"{self.path}/{self.settings.report_prefix}{name}.csv"


class _Report(NamedTuple):
    name: str
    control_column: str
    write: Callable[[], DataFrame]

    def write_and_total(self) -> DataFrame:
        return self.write().selectExpr(
            f"'{self.name}' AS report",
            "count(*) AS n_rows",
            f"coalesce(sum(try_cast({self.control_column} AS DOUBLE)), 0D) AS control_total",
        )


def write_reports(
    responses: DataFrame, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite all seven reports and return each one's ``n_rows`` and ``control_total``, read back from the output."""
    writer = ReportWriter(output_folder, settings)
    summaries = compute_summaries(
        responses,
        settings,
        with_outcomes(enrolment_profiles(responses, settings), settings),
    )
    enrolments = summaries.enrolments

    def write_wide_summary() -> DataFrame:
        return writer.write_player_table(
            percentile_rank(enrolments).select(*WIDE_SUMMARY_COLUMNS), "wide_summary"
        )

    def write_participant_summary() -> DataFrame:
        return writer.write_player_table(
            participant_wide(enrolments, settings), "participant_summary"
        )

    reports = [
        _Report(
            "question_list",
            "ordinal",
            lambda: writer.write_question_list(build_question_catalog(summaries.tally)),
        ),
        _Report(
            "pre_summary", "final_score", lambda: writer.write_attempts(enrolments, PRE)
        ),
        _Report(
            "post_summary",
            "final_score",
            lambda: writer.write_attempts(enrolments, POST),
        ),
        _Report("wide_summary", "score_change", write_wide_summary),
        _Report(
            "participant_summary",
            _participant_control_column(settings),
            write_participant_summary,
        ),
        _Report(
            "metrics_summary",
            "value",
            lambda: writer.write_metrics(metrics_summary(summaries, settings)),
        ),
        _Report(
            "top_words",
            "count",
            lambda: writer.write_top_words(top_words(responses, settings)),
        ),
    ]
    *totals, _ = run_concurrently(
        responses.sparkSession,
        *[report.write_and_total for report in reports],
        lambda: _warn_of_unmatched_groups(summaries.tally, settings),
    )
    return reduce(DataFrame.union, totals)


def write_indexed_player_reports(
    responses: DataFrame, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the four player reports, each globally sorted, and return every written record's ``position``."""
    writer = ReportWriter(output_folder, replace(settings, sort_across_files=True))
    enrolments = materialise(
        with_outcomes(enrolment_profiles(responses, settings), settings)
    )
    tables = {
        "pre_summary": get_attempts_at_timepoint(enrolments, PRE),
        "post_summary": get_attempts_at_timepoint(enrolments, POST),
        "wide_summary": percentile_rank(enrolments).select(*WIDE_SUMMARY_COLUMNS),
        "participant_summary": participant_wide(enrolments, settings),
    }

    def write_and_index_report(name: str) -> DataFrame:
        # Each file is read sequentially by a single task, so the IDs follow record order within the file.
        position_exprs = [
            "input_file_name() AS file",
            "monotonically_increasing_id() AS record",
        ]
        written = writer.write_player_table(tables[name], name)
        return written.selectExpr(
            f"'{name}' AS report", "player", "session", *position_exprs, "1 AS n"
        )

    records = run_concurrently(
        responses.sparkSession,
        *[partial(write_and_index_report, name) for name in tables],
    )
    numbered = add_running_totals(
        reduce(DataFrame.union, records),
        ["n"],
        order_by=["file", "record"],
        per=["report"],
    )
    return numbered.selectExpr("report", "n_running AS position", "player", "session")


def _warn_of_unmatched_groups(tally: DataFrame, settings: Settings) -> None:
    """Log a warning for each keyword group that matches no question.

    These groups have no rows in the metrics table. The usual cause is a reworded poll statement.
    """
    (matched_group_ids,) = (
        assign_groups(tally, settings.keyword_groups)
        .selectExpr("collect_set(group_id)")
        .first()
    )
    for group in settings.keyword_groups:
        if group.group_id not in matched_group_ids:
            _log.warning(
                "No question matches the keyword group %s: %s",
                group.group_id,
                ", ".join(group.keywords),
            )


def _participant_control_column(settings: Settings) -> str:
    has_confidence = any(
        construct.name == "confidence" for construct in settings.constructs
    )
    return "confidence_post" if has_confidence else "final_score_post"


def report_from_workbooks(
    files: DataFrame, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest a file table's workbooks into ``responses`` and ``rejects``, then run :func:`write_reports`."""
    return write_reports(
        ingest_workbooks(files, output_folder, settings), output_folder, settings
    )


def report_from_sheet_rows(
    sheet_rows: DataFrame, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record decoded files with invalid names in ``rejects`` and run :func:`write_reports` on the rest.

    Raises ``ValueError`` if a required column is missing.
    """
    require_columns(sheet_rows, [*ROW_KEY, *REQUIRED_COLUMNS])
    rejects = (
        extract_export_metadata(sheet_rows, settings)
        .filter("NOT accepted")
        .selectExpr("source_file", f"'{BAD_NAME}' AS reason")
    )
    _, totals = run_concurrently(
        sheet_rows.sparkSession,
        lambda: write_rejects(rejects, f"{output_folder}/rejects"),
        lambda: write_reports(
            normalise_responses(sheet_rows, settings), output_folder, settings
        ),
    )
    return totals
