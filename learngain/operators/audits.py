"""Data quality checks for export problems that would otherwise silently affect the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.dealing import PARTITION_KEY, repartition_by_row_count
from learngain.distributed.lookup import LookupTable
from learngain.functions.file_names import extract_base_name
from learngain.functions.numbers import parse_number, has_multiple_values
from learngain.operators.grouping import per_attempt
from learngain.operators.responses import score_answers, filter_responses, tag_exports
from learngain.operators.tally import count_responses, poll_questions
from learngain.schemas import CELL_COLUMNS, POST, PRE, REQUIRED_COLUMNS
from learngain.settings import DEFAULTS, Settings

_INVALID_NUMBER_COUNT_COLUMNS = {
    "score_points": "n_bad_points",
    "total_score": "n_bad_total",
    "answer_time_sec": "n_bad_time",
}


def extract_export_metadata(
    rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each file's session and timepoint as parsed from its name, whether it is accepted, and its row count."""
    files = rows.groupBy("source_file").agg(F.expr("count(*) AS n_rows"))
    return tag_exports(files, settings).select(
        "source_file", "session", "session_name", "timepoint", "accepted", "n_rows"
    )


def find_unpaired_exports(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find classes, keyed by folder and session, that lack one timepoint, and files that may be the missing export.

    A suspect file is in the same folder with the same session or none. Its name is invalid or contains both timepoints.
    """
    file_name = extract_base_name("source_file")
    accepted = F.col("accepted")
    suspect_file = F.when(
        ~accepted | file_name.contains(PRE) & file_name.contains(POST),
        F.col("source_file"),
    )
    groups = materialise(
        tag_exports(rows.select("source_file", "player").distinct(), settings)
        .groupBy(
            F.regexp_extract("source_file", r"(?s)\A(.*)/", 1).alias("folder"),
            "session",
        )
        .agg(
            *[
                F.expr(f"any(timepoint <=> '{timepoint}') AS has_{timepoint}")
                for timepoint in (PRE, POST)
            ],
            F.expr("count(DISTINCT source_file) FILTER (WHERE accepted) AS n_files"),
            F.expr("count(DISTINCT player) FILTER (WHERE accepted) AS n_players"),
            F.count_distinct(suspect_file).alias("n_suspects"),
            F.min(suspect_file).alias("first_suspect"),
        )
    )
    sessionless = groups.filter("session IS NULL").selectExpr(
        "folder", "n_suspects AS n_more", "first_suspect AS other"
    )
    return (
        groups.filter("session IS NOT NULL AND has_pre != has_post")
        .join(sessionless.hint("merge"), "folder", "left")
        .selectExpr(
            "folder",
            "session",
            f"if(has_pre, '{POST}', '{PRE}') AS missing",
            "n_files",
            "n_players",
            "n_suspects + coalesce(n_more, 0) AS n_suspects",
            "least(first_suspect, other) AS first_suspect",
        )
    )


def audit_headers(sheet_headers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report each file's missing, duplicate and unknown headers, given its first row as the array ``headers``."""
    known = [header.text for header in settings.headers]
    required = [
        header.text for header in settings.headers if header.column in REQUIRED_COLUMNS
    ]
    header = F.col("header")
    occurrences = F.size("headers") - F.size(F.array_remove("headers", header))
    finding = (
        F.when(~header.isin(known), "unknown")
        .when(occurrences > 1, "repeated")
        .when((occurrences == 0) & header.isin(required), "missing_required")
        .when(occurrences == 0, "missing_optional")
    )
    return (
        sheet_headers.withColumn(
            "header", F.explode(F.array_union("headers", F.lit(known)))
        )
        .select("source_file", "header", finding.alias("finding"))
        .filter("finding IS NOT NULL")
    )


def profile_export_quality(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the cells in each file that the reports would drop or treat as an incorrect answer."""
    invalid_number_counts = [
        (F.count(column) - F.count(parse_number(F.col(column)))).alias(name)
        for column, name in _INVALID_NUMBER_COUNT_COLUMNS.items()
    ]
    return (
        score_answers(rows, settings)
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(player IS NULL) AS n_no_player"),
            F.expr("count_if(question IS NULL) AS n_no_question"),
            *invalid_number_counts,
            F.expr(
                "count_if(NOT is_correct AND lower(outcome) IS DISTINCT FROM 'incorrect') AS n_odd_outcome"
            ),
            F.expr(
                "count_if(is_correct IS NULL AND likert_score IS NULL) AS n_unscored"
            ),
        )
    )


def running_total_audit(responses: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Find answers whose running total differs from their points plus the player's total at the previous question.

    Only the first of any duplicate answers is checked. Each answer is keyed by both its own question number
    and the previous one, so a single aggregation deduplicates answers and pairs consecutive ones, without a
    window over all of a player's rows.
    """

    def first_value_sql(column: str, role: str) -> str:
        return f"min_by({column}, source_row) FILTER (WHERE filed_as = '{role}')"

    return (
        repartition_by_row_count(
            responses.filter("player IS NOT NULL"), ["source_file"], split_by="player"
        )
        .selectExpr(
            PARTITION_KEY,
            "source_file",
            "source_row",
            "player",
            "score_points",
            "total_score",
            "stack(2, 'judged', question_number - 1, 'previous', question_number) AS (filed_as, previous_number)",
        )
        .dropna(subset=["previous_number", "score_points", "total_score"])
        .groupBy("source_file", "player", "previous_number", PARTITION_KEY)
        .agg(
            F.expr(first_value_sql("source_row", "judged")).alias("source_row"),
            F.expr(first_value_sql("score_points", "judged")).alias("score_points"),
            F.expr(first_value_sql("total_score", "judged")).alias("total_score"),
            F.expr(first_value_sql("total_score", "previous")).alias("previous_total"),
        )
        .selectExpr(
            "source_file",
            "source_row",
            "player",
            "try_add(previous_number, 1) AS question_number",
            "total_score",
            "score_points + if(previous_number = 0, 0, previous_total) AS expected_total",
        )
        .filter(F.expr("abs(total_score - expected_total)") > tolerance)
    )


def duplicate_exports(rows: DataFrame) -> DataFrame:
    """Find files with identical rows and return each with the first path in its duplicate group.

    Files are compared by row count and a 128-bit fingerprint computed by XOR-ing row hashes, which avoids
    shuffling cell values and comparing files pairwise.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        "source_row",
        "has_outcome",
        *CELL_COLUMNS,
        *[F.isnull(column) for column in CELL_COLUMNS],
    ]
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), *hash_inputs)).alias(f"hash_{seed}")
        for seed in range(2)
    ]
    files = materialise(
        rows.groupBy("source_file").agg(F.expr("count(*) AS n_rows"), *fingerprint)
    )

    join_keys = files.drop("source_file").columns
    groups = files.groupBy(*join_keys).agg(
        F.expr("min(source_file) AS first_file"), F.expr("count(*) AS n_copies")
    )
    duplicates = LookupTable.of(groups.filter("n_copies > 1")).join_onto(
        files, join_keys, spread_by=["source_file"]
    )
    return duplicates.select("source_file", "first_file", "n_copies", "n_rows")


def off_scale_answers(responses: DataFrame) -> DataFrame:
    """Find poll answers that are not on the rating scale and count how many are scored as knowledge answers."""
    answer_text = F.expr(
        "CASE WHEN likert_score IS NULL THEN coalesce(lower(answer), '(blank)') END AS answer_text"
    )
    counts = materialise(
        count_responses(
            responses.filter("question IS NOT NULL"), "question", answer_text
        )
    )
    return (
        LookupTable.of(poll_questions(counts))
        .join_onto(
            counts.filter("answer_text IS NOT NULL"),
            ["question"],
            spread_by=["answer_text"],
        )
        .groupBy("answer_text")
        .agg(
            F.expr("sum(n_responses) AS n_responses"),
            F.expr("count(*) AS n_questions"),
            F.expr("sum(n_correct) AS n_counted_right"),
            F.expr("sum(n_answers - n_correct) AS n_counted_wrong"),
        )
    )


def find_answer_key_conflicts(responses: DataFrame) -> DataFrame:
    """Find exports that mark an answer differently from the majority, which suggests an incorrect answer key.

    A file's answer key is the majority outcome of its rows with that answer. Each minority file is returned with that
    key, ``marked_right``, and the number of files that agree and disagree with it. On a tie, both sides are returned.
    Poll statements have no answer key, and blank or unrecognised outcomes do not indicate one, so both are excluded.
    """
    join_keys = ["question", "answer"]
    marked = responses.filter("question IS NOT NULL").withColumn(
        "is_correct",
        F.expr(
            "CASE WHEN lower(outcome) IN ('correct', 'incorrect') THEN is_correct END"
        ),
    )
    counts = materialise(count_responses(marked, *join_keys, "source_file"))
    answer_keys = counts.filter(
        "answer IS NOT NULL AND 2 * n_correct != n_answers"
    ).selectExpr(
        *join_keys,
        "source_file",
        "2 * n_correct > n_answers AS marked_right",
        "n_answers",
    )
    conflicts = (
        answer_keys.groupBy(*join_keys)
        .agg(
            F.expr("count_if(marked_right) AS n_right"),
            F.expr("count_if(NOT marked_right) AS n_wrong"),
        )
        .filter("n_right > 0 AND n_wrong > 0")
    )
    quiz_conflicts = LookupTable.of(poll_questions(counts)).join_onto(
        conflicts, ["question"], ["answer"], "left_anti"
    )
    return (
        LookupTable.of(quiz_conflicts)
        .join_onto(answer_keys, join_keys, spread_by=["source_file"])
        .selectExpr(
            *answer_keys.columns,
            "if(marked_right, n_right, n_wrong) AS n_files_alike",
            "if(marked_right, n_wrong, n_right) AS n_files_unlike",
        )
        .filter("n_files_alike <= n_files_unlike")
    )


def summarise_straight_lining(responses: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Count the attempts per test that gave every statement the same rating, and compute the mean rating without them.

    Only attempts with at least ``min_ratings`` ratings are included.
    """

    def build_aggregates(condition: Column) -> dict[str, Column]:
        rating = F.when(condition, F.col("likert_score"))
        return {
            "n": F.count(rating),
            "points": F.sum(rating),
            "varied": has_multiple_values(rating),
        }

    return (
        per_attempt(filter_responses(responses, kind="rating"), build_aggregates)
        .filter(F.col("n") >= min_ratings)
        .groupBy("session", "timepoint")
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("count_if(NOT varied) AS n_straight_lined"),
            F.expr("sum(points) / sum(n) AS avg_rating"),
            F.expr(
                "sum(points) FILTER (WHERE varied) / sum(n) FILTER (WHERE varied) AS avg_rating_of_others"
            ),
        )
    )
