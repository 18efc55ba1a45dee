"""Test column expressions on edge cases where Spark's default behaviour would give the wrong result."""

import hashlib
import math
import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learngain.functions import file_names, numbers, text
from learngain.settings import DEFAULTS
from tests.support import table


def evaluate(spark, column_fn, inputs):
    return [
        row[0]
        for row in table(spark, x=list(inputs)).select(column_fn(F.col("x"))).collect()
    ]


def assert_maps(spark, column_fn, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected), strict=True))
        == expected
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid = {
        " 950 ": 950,
        "+800": 800,
        "1e3": 1000,
        ".75": 0.75,
        "7.": 7,
        "-2.5E-1\n": -0.25,
        "1.7e308": 1.7e308,
    }
    invalid = [
        "1,250",
        "1_000",
        "12d",
        "5f",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "0x1p3",
        "",
        ".",
        "5\u0085",
        None,
    ]
    assert_maps(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_number_matches_grammar_on_all_short_strings(spark):
    cells = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("019.e-+ dxp", repeat=length)
    ]
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *")
    expected = [
        float(cell) if grammar.fullmatch(cell) and math.isfinite(float(cell)) else None
        for cell in cells
    ]
    assert evaluate(spark, numbers.parse_number, cells) == expected


def test_parse_number_rejects_long_invalid_input_without_backtracking(spark):
    assert evaluate(spark, numbers.parse_number, ["1" * 1_000_000 + "x"]) == [None]


def test_first_integer(spark):
    assert_maps(
        spark,
        numbers.first_integer,
        {"Q3 of 10": 3, "007": 7, "-2.5": 2, "Bonus": None, "9" * 19: None},
    )


def test_rounding_matches_numpy_on_ties(spark):
    values = [step / 1000 for step in range(-2005, 4005, 10)] + [1 / 32 * 100]
    assert evaluate(spark, numbers.round2, values) == np.round(values, 2).tolist()


def test_rounding_never_returns_negative_zero(spark):
    assert math.copysign(1, evaluate(spark, numbers.round2, [-0.001])[0]) == 1


def test_correlation_with_constant_column_is_null(spark):
    df = table(spark, x=[0.1, 0.1, 0.1], y=[1.0, 2.0, 4.0])
    assert df.agg(numbers.correlation("x", "y")).first()[0] is None


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=0x24F)
            | st.sampled_from("\u0301\u2003\u2028½演👍")
        ),
        min_size=40,
    )
)
def test_split_words_matches_python_tokenisation(spark, texts):
    assert evaluate(spark, text.split_words, texts) == [
        re.sub(r"[^\w\s]", "", item.lower()).split() for item in texts
    ]


def test_lowercasing_follows_context_sensitive_unicode_rules(spark):
    assert evaluate(spark, text.split_words, ["ΟΔΟΣ İSTANBUL"]) == [
        ["οδος", "istanbul"]
    ]


def test_keywords_are_literal_and_null_matches_nothing(spark):
    expected = {
        "c++ (x)": True,
        "100%": True,
        "1000": False,
        "abc": False,
        "it's \\": True,
        None: False,
    }
    assert_maps(
        spark,
        lambda x: text.contains_any(x, ["C++ (", "100%", "a.c", "'s \\"]),
        expected,
    )
    assert_maps(spark, lambda x: text.contains_any(x, []), {"anything": False})


def test_pseudonyms_are_sha256_prefixes_of_the_exact_name(spark):
    expected = {
        name: hashlib.sha256(name.encode()).hexdigest()[:10]
        for name in ["ann", "Ann", " ann", "é🦊", ""]
    }
    assert_maps(spark, lambda x: text.pseudonym(x, 10), expected | {None: None})


def test_is_export_matches_only_export_file_names(spark):
    exports = ["sub/rmf02_POST_KAHOOT.XLSX", "kahoot.xls", "~$folder/a~$kahoot.xlsx"]
    non_exports = [
        "a/~$RMF01_Pre_Kahoot.xlsx",
        "kahoot/RMF01_Pre.xlsx",
        "kahoot.csv",
        "kahoot.xlsx.bak",
        "kahoot.xlsx\n",
    ]
    expected = dict.fromkeys(exports, True) | dict.fromkeys(non_exports, False)
    assert_maps(
        spark,
        lambda x: file_names.is_export(
            file_names.extract_base_name(x), DEFAULTS.file_token
        ),
        expected,
    )


def test_session_and_timepoint_are_extracted_from_base_name(spark):
    def extract_session_and_timepoint(path):
        name = file_names.extract_base_name(path)
        return F.array(
            file_names.extract_session(name, DEFAULTS.session_pattern),
            file_names.extract_timepoint(name),
        )

    expected = {
        "prep/rmf99/RMF01_Post.xlsx": ["01", "post"],
        "RMF01_Post_Prepare.xlsx": ["01", "pre"],
        "rmf1 RMF123_Pre.xlsx": ["12", "pre"],
        "RMF1_Pre.xlsx": [None, "pre"],
        "post/RMF01.xlsx": ["01", None],
    }
    assert_maps(spark, extract_session_and_timepoint, expected)
