"""Test the rule ensemble for lasso optimality, recovery of a known rule and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from learngain.distributed.checkpoints import materialise
from learngain.llm import queries
from learngain.llm.quality import (
    QualityModel,
    QualitySettings,
    fit_quality_model,
    text_statistics,
)
from learngain.llm.rule_fit import Condition, fit_rules, fit_lasso_logistic
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_unique_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = (rng.random((60, 2000)) < 0.4).astype(np.float32)
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(2 * design[1] - 3 * design[0]))
    ).astype(float)
    weights = fit_lasso_logistic(design, labels, np.full(60, 25.0))
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - labels)
    assert weights[0] > 2 and weights[1] < -1 and np.count_nonzero(weights) < 10
    assert np.abs(gradient).max() <= 25.3
    assert gradient[weights != 0] == pytest.approx(
        -25 * np.sign(weights[weights != 0]), abs=0.3
    )


def test_known_conjunction_is_recovered_as_top_rule():
    rng = np.random.default_rng(1)
    sample = {name: rng.random(3000) for name in "abcd"}
    weights = fit_rules(
        sample,
        ((sample["a"] > 0.5) & (sample["b"] <= 0.3)).astype(float),
        30,
        2,
        penalty=3,
    )
    top_rule = sorted(max(weights, key=weights.get))
    assert top_rule == [
        ("a", True, pytest.approx(0.5, abs=0.01)),
        ("b", False, pytest.approx(0.3, abs=0.01)),
    ]
    assert len(weights) <= 10


def test_text_statistics_match_hand_computed_values(spark):
    statistics = (
        documents(spark, [(1, "Go on 42!\n\nGo on 42!\n$, x.")])
        .withColumns(text_statistics())
        .first()
    )
    expected = [
        8,
        26 / 8,
        8 / 3,
        np.log(6) / np.log(9),
        2 / 3,
        3 / 8,
        2 / 26,
        4 / 26,
        1 / 8,
        2 / 8,
        2 / 8,
    ]
    assert [statistics[name] for name in text_statistics()] == pytest.approx(expected)


def test_scores_edge_case_rows_without_python_udfs_or_redundant_statistics(spark):
    rule = Condition("n_words", True, 2.0), Condition("digit_share", False, 0.0)
    model = QualityModel({(): -1.0, rule: 3.0})
    good = [(1, "a b c"), (1, "a b c"), (None, "a b c d")]
    bad = [(2, None), (3, ""), (4, "a b"), (5, "a " * 500_000 + "7")]
    corpus = materialise(with_conflicting_columns(documents(spark, good + bad)))
    expected_scores = [
        (row[0], 1 / (1 + np.exp(-2 if row in good else 1))) for row in good + bad
    ]
    assert_same_rows(
        model.score(corpus).select("doc_id", "score").collect(), expected_scores
    )

    filtered_df = model.keep_good(corpus, 0.7)
    assert_same_rows(
        filtered_df.collect(), [(*row, None, *CONFLICTING_COLUMN_NAMES) for row in good]
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count(r"\p{N}") == 1
        and r"\p{Lu}" not in plan
        and "Python" not in plan
        and "InArrow" not in plan
    )


def test_fit_ignores_invalid_labels_and_is_independent_of_partitioning(spark):
    rows = [
        (
            doc_id,
            ("!!! " if doc_id % 3 == 0 else " ").join(generate_unique_text(doc_id, 30)),
        )
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] * 2 + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    corpora = documents(spark, rows, 1), with_conflicting_columns(
        documents(spark, rows[::-1] + [(None, None)] + rows, 5)
    )
    model_a, model_b = (
        fit_quality_model(corpus, labels_df, QualitySettings(sample_size=90))
        for corpus in corpora
    )
    assert model_a == model_b
    assert {row.doc_id for row in model_a.keep_good(corpora[0], 0.7).collect()} == {
        n for n in range(300) if n % 3
    }


@pytest.mark.parametrize("n_documents, score", [(0, 0.5), (8, 0.9)])
def test_score_falls_back_to_smoothed_prior_without_both_classes(
    spark, n_documents, score
):
    corpus = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(n_documents)]
    )
    model = fit_quality_model(corpus, table(spark, doc_id=range(8), quality=[1] * 8))
    assert model.score(corpus).count() == n_documents
    assert model.score(documents(spark, [(1, None)])).first().score == pytest.approx(
        score
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_folder, tmp_path
):
    labels = dict(read_parquet_rows(medium_folder, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, medium_folder).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)

    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_folder}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)).collect(), scored)
