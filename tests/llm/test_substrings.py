"""Test substring deduplication against a brute-force index of all word n-grams."""

import random
from itertools import product

import pytest

from learngain.llm import queries
from learngain.llm.substrings import (
    remove_duplicate_spans,
    build_difference_cover,
    deduplicate_substrings,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_unique_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, run_sql


def brute_force_deduplicate(rows, window):
    tokenized = [(doc_id, words_of(text)) for doc_id, text in rows]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for _, words in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_ngrams in zip(tokenized, ngrams, strict=True):
        for ngram in doc_ngrams if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for (doc_id, words), doc_ngrams in zip(tokenized, ngrams, strict=True):
        starts = [
            i
            for i, ngram in enumerate(doc_ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, window=13, period=None, n_partitions=3):
    result = remove_duplicate_spans(
        documents(spark, rows, n_partitions), window, period
    ).collect()
    removed = [
        [i for span in row.removed_spans for i in range(*span)] for row in result
    ]
    assert [row.n_removed for row in result] == list(map(len, removed))
    actual = [
        (row.doc_id, row.n_words, positions, words_of(row.text))
        for row, positions in zip(result, removed, strict=True)
    ]
    assert_same_rows(actual, brute_force_deduplicate(rows, window))


@pytest.mark.parametrize("period", [1, 2, 7, 13, 25, 64])
def test_difference_cover_generates_every_residue(period):
    cover = build_difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * period**0.5


def test_finds_window_length_match_at_every_offset_pair(spark):
    rows = []
    for *offsets, length in product(range(7), range(7), (12, 13)):
        passage = generate_unique_text(f"{offsets} {length}", length)
        for offset in offsets:
            rows.append(
                (len(rows), " ".join(generate_unique_text(len(rows), offset) + passage))
            )
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize(
    "window, period, n_partitions", [(13, None, 1), (13, 13, 5), (9, 3, 4), (1, 1, 2)]
)
def test_handles_overlapping_repeats_and_duplicate_ids(
    spark, window, period, n_partitions
):
    rng = random.Random(window)
    ids = [None, *range(-5, 40)]
    rows = [
        (rng.choice(ids), " ".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(70)
    ]
    assert_matches_brute_force(spark, rows + rows[:10], window, period, n_partitions)


def test_handles_edge_case_rows_long_text_and_high_frequency_passage(
    spark, as_if_large
):
    common = " ".join(generate_unique_text("common", 60))
    long_words = generate_unique_text("long", 400_000)
    rows = [
        (doc_id, f"{doc_id} {common if doc_id % 3 else 'alone'} end{doc_id}")
        for doc_id in range(10, 160)
    ]
    rows += [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (None, common),
        (3, " ".join(long_words[-13:])),
        (4, " ".join(long_words)),
    ]
    rows += [(5, "é 🦊 x " * 7), (6, "é\x0b🦊 x\r\n" * 8), (7, "é 🦊 x " * 7)]
    assert_matches_brute_force(spark, rows)


def test_preserves_remaining_text_and_other_columns(spark):
    passage = " ".join(generate_unique_text(0, 13))
    rows = [
        (1, passage),
        (2, f"  Before\n\n{passage}\tafter  it\n"),
        (3, passage),
        (4, None),
        (5, " "),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    result = deduplicate_substrings(df)
    assert result.dtypes == df.dtypes
    expected = [(1, passage), (2, "  Before\n\nafter  it\n"), (4, None), (5, " ")]
    assert_same_rows(
        result.collect(), [(*row, None, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_map_in_arrow_emits_far_fewer_rows_than_input_words(spark, monkeypatch):
    dataframe_cls, outputs = type(spark.range(0)), []
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(*args):
        outputs.append(map_in_arrow(*args))
        return outputs[-1]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, " ".join(generate_unique_text(doc_id % 4, 2000)))
            for doc_id in range(6)
        ],
    )
    assert max(output.count() for output in outputs) < 100


def test_small_bucket_size_does_not_change_removed_spans(spark, monkeypatch):
    monkeypatch.setattr("learngain.llm.substrings._TEXT_BYTES_PER_BUCKET", 100)
    rng = random.Random(0)
    assert_matches_brute_force(
        spark,
        [(doc_id, " ".join(rng.choices("ab", k=80))) for doc_id in range(-20, 20)],
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference_sql(spark, medium_folder):
    columns, expected = run_sql(medium_folder, queries.REPEATED_PASSAGES_SQL)
    result = queries.repeated_passages(spark, medium_folder)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
