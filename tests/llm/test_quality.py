"""The co-trained quality classifier generalises to held-out labels."""

import numpy as np
import pytest

from shopgrade.llm import quality
from shopgrade.llm.quality import CoTraining, co_train, document_views, score_quality
from shopgrade.llm.queries import read_table
from shopgrade.sources.workspace import materialize
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

ONE_ROUND = CoTraining(rounds=1)


def make_labels_df(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    return with_conflicting_columns(labels_df.coalesce(1))


def generate_low_quality_text(seed):
    return " ".join([f"{generate_text(seed, 1).upper()}!!!"] * 40)


def test_held_out_accuracy_and_calibration(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.01", name) for name in ("documents", "labels")
    )
    scores_df = score_quality(docs_df, labels_df.where("doc_id % 2 = 0"))
    assert scores_df.count() == docs_df.count()
    held_out = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert held_out.keep[held_out.quality == 1].mean() > 0.97
    assert held_out.keep[held_out.quality == 0].mean() < 0.1
    assert np.mean((held_out.score - held_out.quality) ** 2) < 0.02


def test_pseudo_labels_per_view_respect_growth_limit(spark):
    texts = [
        generate_low_quality_text(i) if i % 2 else generate_text(i, 40)
        for i in range(100)
    ]
    views_df = materialize(document_views(documents(spark, texts)))
    labels_df = make_labels_df(spark, [(i, 1 - i % 2) for i in range(30)])
    model = co_train(
        views_df, labels_df, CoTraining(max_labelled=16, rounds=2, growth=10)
    )
    assert model.pseudo_labels == {"content": 20, "metadata": 20}


def test_pseudo_label_selection_breaks_ties_by_lowest_id(spark):
    rows = [(i, 5.0 if i % 2 else -5.0) for i in reversed(range(20))] + [
        (50, 6.0),
        (-1, 1.0),
    ]
    margins_df = spark.createDataFrame(rows, "doc_id long, content double")
    pseudo_labels_df = quality._select_pseudo_labels(
        margins_df, "content", 0.5, CoTraining(growth=4)
    )
    assert dict(pseudo_labels_df.collect()) == {50: 1, 1: 1, 0: 0, 2: 0}


def fit_logistic_regression(features, labels, prior):
    """Fit L2-regularised logistic regression with Nesterov momentum; return a log-odds function."""

    def add_intercept(rows):
        return np.column_stack([rows, np.ones(len(rows))])

    design, weights, lookahead = add_intercept(features), prior, prior
    lipschitz = 1 + np.linalg.norm(design, 2) ** 2 / 4
    for _ in range(2_000):
        gradient = (
            design.T @ (1 / (1 + np.exp(-design @ lookahead)) - labels)
            + lookahead
            - prior
        )
        weights, prev_weights = lookahead - gradient / lipschitz, weights
        lookahead = weights + (lipschitz**0.5 - 1) / (lipschitz**0.5 + 1) * (
            weights - prev_weights
        )
    return lambda rows: add_intercept(rows) @ weights


def run_reference_co_training(views, labels, rounds):
    """Return calibrated scores from a NumPy reference implementation of co-training.

    In each round, each view pseudo-labels up to five of its most confident documents per class
    for the other view. Assumes the labelled classes are balanced.
    """
    sorted_ids = sorted(labels, key=lambda doc_id: (labels[doc_id], doc_id))
    held_out, unlabelled = sorted_ids[3::4], set(range(len(views[0]))) - set(labels)
    train_sets = [
        {doc_id: labels[doc_id] for doc_id in labels if doc_id not in held_out}
        for _ in views
    ]

    def compute_margins(view, train_set):
        return fit_logistic_regression(
            view[[*train_set]], [*train_set.values()], np.zeros(view.shape[1] + 1)
        )(view)

    for _ in range(rounds):
        for margin, other_train_set in zip(
            [*map(compute_margins, views, train_sets)], train_sets[::-1], strict=True
        ):
            for label, confidence in enumerate([-margin, margin]):
                ranked = sorted(
                    (-confidence[doc_id], doc_id)
                    for doc_id in unlabelled
                    if confidence[doc_id] >= np.log(9)
                )
                other_train_set.update({doc_id: label for _, doc_id in ranked[:5]})
        unlabelled = unlabelled.difference(*train_sets)
    held_out_labels = [labels[doc_id] for doc_id in held_out]
    raw_margins = (
        margin[:, None] for margin in map(compute_margins, views, train_sets)
    )
    calibrated = np.column_stack(
        [
            fit_logistic_regression(m[held_out], held_out_labels, np.array([1.0, 0]))(m)
            for m in raw_margins
        ]
    )
    return 1 / (
        1
        + np.exp(
            -fit_logistic_regression(
                calibrated[held_out], held_out_labels, np.array([0.5, 0.5, 0])
            )(calibrated)
        )
    )


def test_scores_match_reference_and_beat_supervised_baseline_with_few_labels(spark):
    docs_df = documents(
        spark,
        [
            (
                generate_low_quality_text(i) * (1 + i)
                if i % 2
                else generate_text(i, 20 + i)
            )
            for i in range(100)
        ],
    )
    rows = document_views(docs_df).sort("doc_id").collect()
    views = [
        np.array([np.frombuffer(row[i], np.float16) for row in rows], float)
        for i in (2, 3)
    ]
    true_labels = 1 - np.arange(100) % 2
    seed_labels = dict(enumerate(true_labels[:8].tolist()))
    scores_df = score_quality(
        docs_df,
        make_labels_df(spark, seed_labels.items()),
        CoTraining(rounds=2, growth=10),
    )
    scores = np.array([row.score for row in scores_df.sort("doc_id").collect()])
    assert scores == pytest.approx(
        run_reference_co_training(views, seed_labels, rounds=2), abs=1e-3
    )
    baseline_scores = run_reference_co_training(views, seed_labels, rounds=0)
    assert np.mean((scores - true_labels) ** 2) < 0.8 * np.mean(
        (baseline_scores - true_labels) ** 2
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        generate_low_quality_text(i) if i % 2 else generate_text(i, 40 + 30 * i)
        for i in range(20)
    ]
    rows += [
        None,
        "",
        " \n",
        {"doc_id": None, "text": generate_low_quality_text(1), "n_chars": -5},
    ]
    rows += [{"doc_id": 50, "text": generate_text(50, 60)}] * 2 + [
        {"doc_id": 51, "text": generate_low_quality_text(2) * 4000}
    ]
    labels = [(i, 1 - i % 2) for i in range(20)] + [
        (0, 1),
        (1, 1),
        (50, None),
        (None, 0),
        (99, 1),
    ]
    scores = score_quality(
        documents(spark, rows), make_labels_df(spark, labels), ONE_ROUND
    ).collect()
    assert len(scores) == len(rows)
    assert {row.score for row in scores if row.doc_id in (20, 21, 22)} == {0}
    assert sorted(row.doc_id for row in scores if row.keep) == [
        *range(0, 20, 2),
        50,
        50,
    ]


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_scores_are_neutral_without_labels(spark, texts):
    scores_df = score_quality(
        documents(spark, texts), make_labels_df(spark, []), ONE_ROUND
    )
    assert [row.score for row in scores_df.collect()] == [0.5] * len(texts)
