"""Schemas and grouping keys of the tables shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRE, POST = "pre", "post"

ROW_KEY = ("source_file", "source_row")
ENROLMENT_KEY = ("player", "session", "session_name")
ATTEMPT_KEY = (*ENROLMENT_KEY, "timepoint")

CELL_COLUMNS = (
    "player",
    "role",
    "team",
    "experience",
    "question_label",
    "question",
    "answer",
    "outcome",
    "score_points",
    "total_score",
    "answer_time_sec",
    "intended_application",
    "open_text",
    "planned_change",
)
REQUIRED_COLUMNS = ("player", "question", "total_score", "answer_time_sec")
FREE_TEXT_COLUMNS = ("open_text", "intended_application", "planned_change")

# Spark options for RFC 4180. By default Spark escapes with backslashes, trims fields, and drops a NUL next to a quote.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DECODED_ROWS_SCHEMA = build_schema(
    source_file=StringType(),
    source_row=LongType(),
    has_outcome=BooleanType(),
    **dict.fromkeys(CELL_COLUMNS, StringType()),
)
SHEET_ROWS_SCHEMA = StructType(
    [
        *DECODED_ROWS_SCHEMA,
        *build_schema(exported_at=TimestampNTZType(), landed_at=TimestampNTZType()),
    ]
)
DELIVERED_ROWS_SCHEMA = StructType(
    [*build_schema(delivery_id=LongType()), *SHEET_ROWS_SCHEMA]
)

EXPORT_FILES_SCHEMA = build_schema(
    source_file=StringType(),
    modified_at=TimestampNTZType(),
    size_bytes=LongType(),
    file_bytes=BinaryType(),
)
REJECTS_SCHEMA = build_schema(source_file=StringType(), reason=StringType())

RESPONSES_SCHEMA = build_schema(
    source_file=StringType(),
    source_row=LongType(),
    player=StringType(),
    role=StringType(),
    team=StringType(),
    experience=StringType(),
    session=StringType(),
    session_name=StringType(),
    timepoint=StringType(),
    question_number=LongType(),
    topic=StringType(),
    question=StringType(),
    outcome=StringType(),
    is_correct=BooleanType(),
    score_points=DoubleType(),
    total_score=DoubleType(),
    answer_time_sec=DoubleType(),
    answer=StringType(),
    likert_score=IntegerType(),
    intended_application=StringType(),
    open_text=StringType(),
    planned_change=StringType(),
)

ATTEMPT_SUMMARY_SCHEMA = build_schema(
    **dict.fromkeys(ATTEMPT_KEY, StringType()),
    final_score=DoubleType(),
    total_questions=LongType(),
    num_correct=LongType(),
    pct_correct=DoubleType(),
    avg_answer_time_sec=DoubleType(),
)
