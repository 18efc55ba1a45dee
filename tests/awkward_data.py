"""A small edge-case dataset with frequent nulls, ties, duplicates and unusual text.

All names, answers and comments, including the malformed ones, are synthetic.
"""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from learngain.schemas import (
    DELIVERED_ROWS_SCHEMA,
    EXPORT_FILES_SCHEMA,
    SHEET_ROWS_SCHEMA,
)
from tests.support import BASE_TIMESTAMP
from tests.workbooks import make_file_record

_SHEET_ROWS_ARROW_SCHEMA = to_arrow_schema(SHEET_ROWS_SCHEMA)
_SURVEY_COLUMNS = "source_file source_row question answer team planned_change open_text exported_at landed_at".split()
SCHEMAS = {
    "sheet_rows": _SHEET_ROWS_ARROW_SCHEMA,
    "reexport_rows": to_arrow_schema(DELIVERED_ROWS_SCHEMA),
    "export_files": to_arrow_schema(EXPORT_FILES_SCHEMA),
    "survey_rows": pa.schema(
        [*map(_SHEET_ROWS_ARROW_SCHEMA.field, _SURVEY_COLUMNS), ("player", pa.int64())]
    ),
    "topic_rules": pa.schema(
        {"rule_id": pa.int64(), "keyword": pa.string(), "topic": pa.string()}
    ),
    "rating_scale": pa.schema(
        {"answer_text": pa.string(), "score": pa.int32(), "agrees": pa.bool_()}
    ),
    "keyword_groups": pa.schema({"group_name": pa.string(), "keyword": pa.string()}),
    "stop_words": pa.schema({"word": pa.string()}),
}

FILE_NAMES = [
    "a/RMF01_Pre_Kahoot.xlsx",
    "prep/RMF01_Post_Kahoot.xlsx",
    "b/rmf01 PRETEST kahoot.XLSX",
    "Z/RMF01_Post_Kahoot.xlsx",
    "rmf99/RMF02_Post_Prepare_Kahoot.xlsx",
    "é/rmf rmf1 RMF023_post_Kahoot.xlsx",
    "RMF03_Post_Kahoot.xlsx",
    "RMF04_Pre_Kahoot.xlsx",
    "pre/RMF05_Kahoot.xlsx",
    "rmf06/RMF6_Pre_Kahoot.xlsx",
]
PLAYERS = [
    *["Guest"] * 12,
    *[
        None,
        "",
        " ",
        "ann lee",
        "Ann  Lee",
        " ann\u00a0lee\t",
        "ÉVA",
        "éva",
        "007",
        "7",
        "null",
        "#1",
        "🦊",
        "ｚ",
    ],
    *[
        'say "hi", Bo',
        "back\\slash\\",
        "two\nlines",
        "carriage\rreturn",
        "both\r\nkinds",
        "cy",
        "dee",
        "eli",
    ],
]
QUIZ_QUESTIONS = [
    *[
        None,
        "",
        "\r",
        "Which RMF roles accept risk?",
        "which rmf roles accept risk?",
        "Which RMF roles acept risk",
    ],
    *[
        "Does FIPS 199 set security categorization?",
        "What is FIPS 199?",
        "What is FIPS  199 ?",
        "What is FIPS-199?",
    ],
    *[
        "Who owns the System Description?",
        "Read this.\n\n002: Then answer",
        "🦊 or ｚ?",
        "ｚ or 🦊?",
        "100% of C++ (a_b)",
    ],
]
POLL_STATEMENTS = [
    *[
        "I understand my role.",
        "I know my RESPONSIBILITIES.",
        "I can map security controls to a system description.",
    ],
    *[
        "I can detail/describe the key RMF roles.",
        "I know NIST 800\u201153.",
        "I know NIST 800-53.",
        "Lunch was fine.",
    ],
    *[
        "It will improve my work.",
        "Useful; I would recommend it.",
        "I learned something new.",
        "I have confidence.",
    ],
]
QUIZ_ANSWERS = [None, "", "A", "a", "B", "B ", 'C, or "D"', "Agree"]
POLL_ANSWERS = [
    *["Strongly Disagree", "disagree", "AGREE", "Agree", "Strongly agree"] * 3,
    *[None, "(Blank)", "Neutral", "Agree ", "D'ACCORD"],
]
OUTCOMES = [*["Correct", "CORRECT", "Incorrect"] * 4, None, "", "Correct ", "Timeout"]
NUMBERS = [
    *[
        "0",
        "0.5",
        "1",
        "500",
        "1000",
        "1e3",
        " 950 ",
        "+800",
        "7.",
        ".75",
        "-50",
        "\t2.5E0\n",
    ]
    * 2,
    *[
        None,
        "",
        "-",
        ".",
        "1,250",
        "1_000",
        "12d",
        "5f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        "٣",
        "5\u00a0",
    ],
]
LABELS = [
    *["1", "2 Quiz", "Q3 of 19", "Poll 04"] * 3,
    "0",
    "Bonus",
    None,
    "9223372036854775807",
    "9" * 20,
]
COMMENTS = [
    *[None] * 24,
    *[
        "",
        " \u00a0\t\n",
        "\x1f",
        "!!!",
        "The hands-on labs were GREAT, très great!",
        "more\x1clabs\u2028please_2",
    ],
    *[
        'He said "no", C:\\temp\r\nthen left',
        "cafe\u0301 ½ 演習 👍",
        "ÉNORME merci\u0085merci",
    ],
]


def generate_edge_case_tables(seed=0):
    """Generate the records of every table, keyed by table name."""
    rng = random.Random(seed)
    rows = [
        row
        for name in FILE_NAMES
        for row in _generate_sheet(rng, name, rng.choice([40, 150, 400]))
    ]
    rows += _generate_sheet(rng, "RMF07_Pre_Kahoot.xlsx", 1)
    original_rows = [row for row in rows if row["source_file"] == FILE_NAMES[0]]
    for name in ("a/RMF01_Pre_Kahoot (1).xlsx", "copy.xlsx"):
        rows += [{**row, "source_file": name} for row in original_rows]
    rows += [
        {**row, "source_file": "near copy.xlsx", "player": row["player"] or None}
        for row in original_rows
    ]

    deliveries = [
        {**row, "delivery_id": delivery_id}
        for delivery_id in range(-2, 14)
        for row in _generate_sheet(
            rng, rng.choice([*FILE_NAMES[:6], "RMF08_Pre_Kahoot.xlsx"]), 30
        )
    ]
    surveys = [
        row for name in FILE_NAMES[::3] for row in _generate_sheet(rng, name, 60)
    ]
    topic_rules = [
        (30, "fips", "Impact"),
        (10, "FIPS 199", "Standard"),
        (20, "c++ (a_", "Code"),
        (40, "wh_t", "None"),
    ]
    scale = [
        ("disagree", -1, False),
        ("agree", 1, True),
        ("agree ", 1, False),
        ("d'accord", 1, True),
        ("A", 0, True),
    ]
    groups = [
        ("roles", "ROLE"),
        ("roles", "role"),
        ("roles", "rmf"),
        ("all", ""),
        ("none", "r.le"),
        ("quiz", "100%"),
    ]
    invalid_file_names = ["kahoot/a.xls", "~$kahoot.xls", "kahoot.csv"]
    return {
        "sheet_rows": rows,
        "reexport_rows": deliveries + rng.sample(deliveries, 50),
        "export_files": [
            make_file_record(name, b"") for name in FILE_NAMES + invalid_file_names
        ],
        "survey_rows": [
            {**row, "player": rng.choice([None, 7, 4_000_000_001])} for row in surveys
        ],
        "topic_rules": _to_records("topic_rules", topic_rules),
        "rating_scale": _to_records("rating_scale", scale),
        "keyword_groups": _to_records("keyword_groups", groups * 2),
        "stop_words": [
            {"word": word} for word in ("GREAT", "great", "hands-on", "très")
        ],
    }


def write_tables(folder, tables):
    """Write each table to ``folder`` as Parquet in shuffled row order. Missing tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = tables.get(name, [])
        shuffled = random.Random(0).sample(records, len(records))
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_records(table_name, rows):
    return [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]


def _generate_sheet(rng, file_name, n_rows):
    export_day = BASE_TIMESTAMP + timedelta(days=rng.choice([-1, 0, 0, 6, 40]))
    return [
        _generate_row(rng, file_name, row_number, export_day)
        for row_number in range(2, n_rows + 2)
    ]


def _generate_row(rng, file_name, row_number, export_day):
    is_poll = rng.random() < 0.45
    exported_at = export_day + timedelta(hours=rng.choice([0, 0, 0, 15]))
    return {
        "source_file": file_name,
        "source_row": row_number,
        "has_outcome": "RMF04" not in file_name,
        "player": rng.choice(PLAYERS),
        "role": rng.choice([None, "Analyst", "analyst", "(all)"]),
        "team": rng.choice([None, None, "", "R&D"]),
        "experience": rng.choice([*[None] * 8, "(unknown)", "1-3 years"]),
        "question_label": rng.choice(LABELS),
        "question": rng.choice(POLL_STATEMENTS if is_poll else QUIZ_QUESTIONS),
        "answer": rng.choice(POLL_ANSWERS if is_poll else QUIZ_ANSWERS),
        "outcome": rng.choice(OUTCOMES),
        "score_points": rng.choice(NUMBERS),
        "total_score": rng.choice([*NUMBERS, "5999.5", "6000"]),
        "answer_time_sec": rng.choice(NUMBERS),
        "intended_application": rng.choice(COMMENTS),
        "open_text": rng.choice([*COMMENTS, f"word{row_number % 30}", file_name]),
        "planned_change": rng.choice(COMMENTS),
        "exported_at": exported_at,
        "landed_at": exported_at
        + timedelta(hours=24, microseconds=rng.choice([-1, 0, 1])),
    }
