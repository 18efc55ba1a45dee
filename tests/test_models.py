"""Test models against brute-force references, known ground truth and held-out data. All generated rows are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from learngain.models import attainment, bootstrap, rasch, segments, themes, topics
from learngain.operators.scores import enrolment_scores
from learngain.queries import all_queries
from learngain.queries.inputs import load_enrolments, load_responses
from tests.support import POST_FILE, responses, collect_sorted_rows, table


@pytest.mark.parametrize(
    "name",
    [
        "ability_difficulty_fit",
        "bootstrap_gain_interval",
        "feedback_themes",
        "learner_segments",
        "predict_target_attainment",
        "suggest_question_topics",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, name):
    assert all_queries()[name](spark, empty_folder).collect() == []


def newton_fit(answers):
    """Fit the L2-regularised Rasch model using full Newton steps on a dense design matrix."""
    param_keys = sorted(
        {(row.timepoint, row.player) for row in answers}
        | {("question", row.question) for row in answers}
    )
    design = np.zeros((len(answers), len(param_keys)))
    for design_row, row in zip(design, answers, strict=True):
        (
            design_row[param_keys.index((row.timepoint, row.player))],
            design_row[param_keys.index(("question", row.question))],
        ) = (1, -1)
    labels, params = np.array([row.is_correct for row in answers]), np.zeros(
        len(param_keys)
    )
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ params))
        hessian = design.T * (p * (1 - p)) @ design + np.eye(len(param_keys))
        params += np.linalg.solve(hessian, design.T @ (labels - p) - params)
    return [
        (*key, n, odds)
        for key, n, odds in zip(
            param_keys, abs(design).sum(axis=0), np.exp(params), strict=True
        )
    ]


def assert_fit_is_optimal(responses_df):
    answers = responses_df.dropna(subset=["player", "question", "is_correct"]).collect()
    for fitted, expected in zip(
        collect_sorted_rows(rasch.ability_difficulty_fit(responses_df)),
        newton_fit(answers),
        strict=True,
    ):
        assert fitted == (*expected[:3], pytest.approx(expected[3], rel=0.01))


def test_rasch_fit_converges_to_optimum(spark, awkward_folder):
    assert_fit_is_optimal(load_responses(spark, awkward_folder))


def test_rasch_fit_handles_player_skew_and_disconnected_group(spark, as_if_large):
    skewed_rows = [
        {
            "player": "Guest",
            "question": f"q{n}",
            "outcome": "Correct" if n % 3 else None,
        }
        for n in range(30)
    ]
    disconnected_rows = [
        {"player": f"p{n}", "question": "own question", "outcome": "Correct"}
        for n in range(8)
    ]
    assert_fit_is_optimal(responses(spark, skewed_rows + disconnected_rows))


def test_rasch_fit_repartitions_before_aggregating(spark, monkeypatch, capsys):
    monkeypatch.setattr("learngain.distributed.dealing.ROWS_PER_TASK", 2)
    materialised_dfs = []
    monkeypatch.setattr(
        rasch, "materialise", lambda df: materialised_dfs.append(df) or df
    )
    monkeypatch.setattr(
        rasch, "_fit", lambda _, params_df: params_df.selectExpr("id", "0D AS value")
    )
    rasch.ability_difficulty_fit(
        responses(spark, [{"player": f"p{n}", "question": "q"} for n in range(40)])
    )
    materialised_dfs[0].explain()
    first_shuffle, scan_stage = (
        capsys.readouterr().out.rpartition("Exchange")[2].split("\n", 1)
    )
    assert "Aggregate" not in scan_stage
    assert ", 20)" in first_shuffle


@pytest.mark.parametrize("values_per_shard", [4096, 7])
def test_bootstrap_intervals_match_naive_resampling(
    spark, monkeypatch, values_per_shard
):
    monkeypatch.setattr(bootstrap, "VALUES_PER_SHARD", values_per_shard)
    rng = np.random.default_rng(3)
    score_changes = {
        "skewed": rng.exponential(1000, 60).round(),
        "outlier": np.array([0.0] * 9 + [1000.0]),
        "equal": np.full(12, 250.0),
        "too few": np.arange(9.0),
    }
    enrolments_df = table(
        spark,
        session=[name for name, values in score_changes.items() for _ in values]
        + ["too few"],
        score_change=[*np.concatenate(list(score_changes.values())), None],
    )
    intervals = collect_sorted_rows(bootstrap.bootstrap_gain_interval(enrolments_df))
    assert intervals == collect_sorted_rows(
        bootstrap.bootstrap_gain_interval(enrolments_df.repartition(5))
    )
    assert [row[0] for row in intervals] == ["equal", "outlier", "skewed"]
    for session, n_pairs, mean, *bounds in intervals:
        values = score_changes[session]
        means = rng.choice(values, (100_000, len(values))).mean(axis=1)
        standard_error = values.std(ddof=1) / len(values) ** 0.5
        assert (n_pairs, mean) == (len(values), pytest.approx(values.mean()))
        assert bounds == pytest.approx(
            np.percentile(means, [2.5, 97.5]), abs=0.2 * standard_error
        )


def min_clustering_cost(points, k=4):
    rng, costs = np.random.default_rng(0), []
    for _ in range(50):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(40):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_segments_are_near_optimal_converged_and_deterministic(spark, request, folder):
    responses_df = load_responses(spark, request.getfixturevalue(folder))
    players = collect_sorted_rows(segments.learner_segments(responses_df))
    assert players == collect_sorted_rows(
        segments.learner_segments(responses_df.repartition(7))
    )

    points = np.array([row[1:4] for row in players])
    labels = np.array([row[4] for row in players])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.square(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(4)]
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[range(len(points)), labels].sum() <= 1.03 * min_clustering_cost(
        points
    )


@pytest.mark.parametrize(
    ("n_right", "n_segments"),
    [([5, 5, 5], 1), ([0, 5, 5, 100], 3), ([0, 98, 99, 100, 100], 4)],
)
def test_few_or_close_points_produce_no_empty_segments(spark, n_right, n_segments):
    rows = [
        {"player": f"p{player}", **fields}
        for player, n_correct in enumerate(n_right)
        for fields in [
            *[{"outcome": "Correct" if i < n_correct else None} for i in range(100)],
            {"source_file": POST_FILE},
            {"answer": "Agree"},
        ]
    ]
    players = segments.learner_segments(responses(spark, rows)).collect()
    assert [row[1:4] for row in sorted(players)] == [
        (n_correct / 100, 0, 2 / 3) for n_correct in n_right
    ]
    assert {row.segment for row in players} == set(range(n_segments))
    assert len({(row.knew, row.segment) for row in players}) == n_segments


def test_segmentation_raises_if_not_converged(spark, small_folder, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.learner_segments(load_responses(spark, small_folder))


def roc_auc(scores, labels):
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def test_attainment_predictions_beat_baselines_on_held_out_players(
    spark, medium_folder
):
    enrolments_df = load_enrolments(spark, medium_folder)
    predictions = {
        (row.player, row.session): row
        for row in attainment.predict_target_attainment(enrolments_df).collect()
    }
    paired = {
        (row.player, row.session): row
        for row in enrolments_df.filter("score_change IS NOT NULL").collect()
    }
    train_base_rate = np.mean(
        [
            row.meets_target_after
            for key, row in paired.items()
            if key not in predictions
        ]
    )
    labels, probabilities, pre_scores = np.array(
        [
            (row.met_target, row.probability, paired[key].final_score_pre)
            for key, row in predictions.items()
        ]
    ).T

    assert 0.2 < len(predictions) / len(paired) < 0.3
    assert (
        np.square(probabilities - labels).mean()
        < 0.9 * np.square(train_base_rate - labels).mean()
    )
    assert roc_auc(probabilities, labels) > roc_auc(pre_scores, labels) - 0.01


def test_attainment_does_not_leak_held_out_labels(spark):
    # Of these names, only 'hal' hashes into the 25% holdout set.
    post_scores = {"ann": "100", "bob": "200", "hal": "9000"}
    rows = [{"player": player, "total_score": "50"} for player in post_scores]
    rows += [
        {"player": player, "total_score": score, "source_file": POST_FILE}
        for player, score in post_scores.items()
    ]
    predictions_df = attainment.predict_target_attainment(
        enrolment_scores(responses(spark, rows))
    )
    assert collect_sorted_rows(predictions_df) == [("hal", "01", 1, 0.25)]


@pytest.mark.parametrize(
    ("starts", "lowest", "highest"),
    [((50, 50, 50), 0.5, 0.5), ((0, 1e300, 9000), 0.5, 1)],
)
def test_attainment_handles_constant_and_extreme_scores(spark, starts, lowest, highest):
    post_scores = {"ann": "100", "bob": "7000", "hal": "9000"}
    rows = [
        {"player": player, "total_score": str(pre_score)}
        for player, pre_score in zip(post_scores, starts, strict=True)
    ]
    rows += [
        {"player": player, "total_score": score, "source_file": POST_FILE}
        for player, score in post_scores.items()
    ]
    (prediction,) = attainment.predict_target_attainment(
        enrolment_scores(responses(spark, rows))
    ).collect()
    assert lowest <= prediction.probability <= highest


def test_suggested_topics_match_rules_on_held_out_questions(spark, medium_folder):
    suggestions = topics.suggest_question_topics(
        load_responses(spark, medium_folder)
    ).collect()
    held_out = [row for row in suggestions if row.rule_topic != "Other"]
    assert len(held_out) >= 50
    assert np.mean([row.suggested_topic == row.rule_topic for row in held_out]) > 0.85
    assert all(
        row.suggested_topic != "Other" and 0.25 <= row.probability <= 1
        for row in suggestions
    )


def test_suggested_topic_is_null_without_labelled_questions(spark):
    assert collect_sorted_rows(
        topics.suggest_question_topics(table(spark, question=["Why?"]))
    ) == [("Why?", "Other", None, None)]


def test_single_known_topic_is_always_suggested(spark):
    questions_df = table(
        spark, question=["", "Why?", *[f"FIPS 199{'?' * n}" for n in range(8)]]
    )
    assert {
        row[2:] for row in topics.suggest_question_topics(questions_df).collect()
    } == {("FIPS\u2011199", 1.0)}


def test_recovers_ground_truth_themes_and_shares(spark):
    rng = random.Random(0)
    words_by_theme = {
        "room": ["room", "cold", "chairs", "noisy"],
        "pace": ["pace", "rushed", "breaks", "slow"],
        "labs": ["labs", "sandbox", "practical", "exercises"],
    }
    themes_by_session = {
        "01": ["room"] * 60 + ["pace"] * 20,
        "02": ["labs"] * 50 + ["pace"] * 10,
    }
    rows = [
        {
            "source_file": f"rmf{session}_post",
            "player": f"p{i}",
            "open_text": f"Honestly, the {' '.join(rng.sample(words_by_theme[theme], 3))}!",
        }
        for session, comment_themes in themes_by_session.items()
        for i, theme in enumerate(comment_themes)
    ]
    responses_df = responses(
        spark, [*rows, *rows[:1] * 100, {"open_text": "?!"}, {"open_text": "unheard"}]
    )
    theme_rows = collect_sorted_rows(
        themes.feedback_themes(responses_df, n_themes=3, n_top_words=4)
    )
    assert theme_rows == collect_sorted_rows(
        themes.feedback_themes(responses_df.repartition(5), n_themes=3, n_top_words=4)
    )

    theme_by_words = {
        frozenset(words): theme for theme, words in words_by_theme.items()
    }
    theme_by_words[frozenset([themes.UNASSIGNED])] = None
    themes_by_session["01"] += [None, None]
    assert len(theme_rows) == 7
    for session, _, top_words, n_comments, share in theme_rows:
        expected = Counter(themes_by_session[session])[
            theme_by_words[frozenset(top_words.split(", "))]
        ]
        assert (n_comments, share) == (
            expected,
            pytest.approx(expected / len(themes_by_session[session]), abs=0.01),
        )


def test_assigns_themes_to_small_foreign_language_session_despite_large_vocabulary(
    spark,
):
    common_texts = [
        " ".join(f"word{10 * i + j}" for j in range(10)) for i in range(600)
    ]
    rows = [
        {"source_file": f"{room}/rmf01_post", "open_text": text}
        for text in common_texts
        for room in "abc"
    ]
    french_texts = [
        "salle froide",
        "salle bruyante",
        "rythme lent",
        "rythme rapide",
        "merci",
    ]
    rows += [{"source_file": "rmf02_post", "open_text": text} for text in french_texts]
    theme_rows = themes.feedback_themes(responses(spark, rows)).collect()
    for session, n_comments, n_unassigned in (("01", 1800, 0), ("02", 5, 1)):
        session_rows = [row for row in theme_rows if row.session == session]
        assert sum(row.n_comments for row in session_rows) == n_comments
        assert (
            sum(row.n_comments for row in session_rows if row.theme is None)
            == n_unassigned
        )
        assert sum(row.share for row in session_rows) == pytest.approx(1, abs=1e-5)
