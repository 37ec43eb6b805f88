"""A document quality classifier trained by co-training on two feature views.

One view is the text content, the other the page metadata and layout. Each has a logistic
regression classifier. In every round, each classifier pseudo-labels its most confident predictions
across the corpus, and those are added to the other's training set (Blum and Mitchell, "Combining
Labeled and Unlabeled Data with Co-Training", 1998). Held-out labels are then used to calibrate
the two views and fit their blending weights.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.llm.batches import flatten
from shopgrade.llm.frames import broadcast_if_small, scratch
from shopgrade.llm.quality_views import VIEWS, describe
from shopgrade.session import run_concurrently
from shopgrade.sources.workspace import materialize

_L2_PENALTY = 1.0
_CALIBRATION_FOLDS = 4


class CoTraining(NamedTuple):
    """Co-training hyperparameters.

    Fitting holds up to ``max_labelled`` labelled rows plus the pseudo-labelled rows in memory. In
    each of the ``rounds``, each view pseudo-labels at most ``growth`` documents, stratified by the
    label distribution, and only those with a predicted probability of at least ``confidence``.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    growth: int = 400
    confidence: float = 0.9
    seed: int = 0


class QualityModel(NamedTuple):
    """Calibrated log-odds weights for each view, and the weights that blend the views."""

    views: dict[str, np.ndarray]
    blend: np.ndarray
    pseudo_labels: dict[str, int]


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``keep`` per row.

    Scores are the probability of good quality, and ``keep`` is true when ``score`` is at least 0.5.
    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
    ``doc_id`` and a ``quality`` of 0 or 1. Other columns are ignored.

    Every row is scored, even with a duplicate or null id. A null or blank text scores 0, and null
    metadata is treated as a regular value. Null and conflicting labels are ignored. Without labels,
    every non-blank text scores 0.5, and empty input returns no rows. Long texts are never
    truncated. Confidence ties during pseudo-labelling are broken by the lower id.
    """
    with scratch() as store:
        views = store(document_views(docs))
        model = co_train(views, labels, settings)
        schema = (
            "doc_id long, content_score double, metadata_score double, score double"
        )
        scores = views.mapInArrow(partial(_predict_scores, model), schema)
        return materialize(scores.withColumn("keep", F.col("score") >= 0.5))


def document_views(docs: DataFrame) -> DataFrame:
    """Compute the content and metadata feature vectors for each document."""
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        "lang",
        "source",
        "try_cast(n_chars AS long) AS n_chars",
    )
    schema = "doc_id long, blank boolean, content binary, metadata binary"
    return input_df.mapInArrow(describe, schema)


def co_train(views: DataFrame, labels: DataFrame, settings: CoTraining) -> QualityModel:
    """Train a model on materialized ``document_views``, which each round reads once."""
    views = views.filter("NOT blank AND doc_id IS NOT NULL")
    with scratch() as store:
        valid_labels = store(
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg(F.col("quality").cast("int")).alias("label"))
            .filter("label IN (0, 1)")
            .join(views, "doc_id", "left_semi")
        )
        sample = valid_labels.orderBy(
            F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"
        )
        labelled = _collect_labelled_views(
            views, store(sample.limit(settings.max_labelled))
        ).sort_by("label")
        held_out = (
            np.arange(len(labelled)) % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
        )
        training_sets = dict.fromkeys(VIEWS, labelled.filter(~held_out))
        weights = {view: _fit_view(training_sets[view], view) for view in VIEWS}

        unlabelled = views.join(broadcast_if_small(valid_labels), "doc_id", "left_anti")
        positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
        for _ in range(settings.rounds):
            schema = "doc_id long, content double, metadata double"
            margins = store(
                unlabelled.mapInArrow(partial(_predict_margins, weights), schema)
            )
            pseudo_labels = [
                _select_pseudo_labels(margins, source_view, positive_rate, settings)
                for source_view in VIEWS
            ]
            pseudo_labels = run_concurrently(
                partial(store, labels_df) for labels_df in pseudo_labels
            )
            new_examples = run_concurrently(
                partial(_collect_labelled_views, views, labels_df)
                for labels_df in pseudo_labels
            )
            if not any(map(len, new_examples)):
                break
            for target_view, labels_df, examples in zip(
                reversed(VIEWS), pseudo_labels, new_examples, strict=True
            ):
                training_sets[target_view] = pa.concat_tables(
                    [training_sets[target_view], examples]
                )
                weights[target_view] = _fit_view(
                    training_sets[target_view], target_view
                )
                unlabelled = unlabelled.join(
                    broadcast_if_small(labels_df), "doc_id", "left_anti"
                )
    pseudo_label_counts = {
        view: len(training_sets[view]) - int((~held_out).sum()) for view in VIEWS
    }
    return QualityModel(
        *_calibrate_views(weights, labelled.filter(held_out)), pseudo_label_counts
    )


def _select_pseudo_labels(
    margins: DataFrame, view: str, positive_rate: float, settings: CoTraining
) -> DataFrame:
    """Return the ``doc_id`` and pseudo-``label`` of a view's most confident predictions."""
    min_margin = float(np.log(settings.confidence / (1 - settings.confidence)))
    positives, negatives = (
        margins.filter(margin >= min_margin)
        .orderBy(margin.desc(), "doc_id")
        .limit(max(1, round(settings.growth * class_fraction)))
        .select("doc_id", F.lit(label).alias("label"))
        for margin, class_fraction, label in (
            (F.col(view), positive_rate, 1.0),
            (-F.col(view), 1 - positive_rate, 0.0),
        )
    )
    return positives.union(negatives)


def _collect_labelled_views(views: DataFrame, chosen: DataFrame) -> pa.Table:
    """Collect the views of a bounded set of labelled documents, deduplicated and sorted by id."""
    grouped = views.join(broadcast_if_small(chosen), "doc_id").groupBy("doc_id")
    deduplicated = grouped.agg(F.max(F.struct("label", *VIEWS)).alias("row")).select(
        "doc_id", "row.*"
    )
    return deduplicated.toArrow().sort_by("doc_id")


def _calibrate_views(
    weights: dict[str, np.ndarray], holdout: pa.Table
) -> tuple[dict, np.ndarray]:
    """Platt-scale each view, then fit the blending weights.

    With few rows, the priors keep the result close to a simple average of the raw log-odds.
    """
    labels = holdout["label"].to_numpy()
    calibrated = {}
    for view, raw_weights in weights.items():
        margin = _log_odds(raw_weights, _features(holdout, view))
        slope, intercept = _fit_logistic_regression(
            margin[:, None], labels, prior=np.array([1.0, 0.0])
        )
        calibrated[view] = np.append(
            slope * raw_weights[:-1], slope * raw_weights[-1] + intercept
        )
    margins = np.column_stack(
        [_log_odds(calibrated[view], _features(holdout, view)) for view in VIEWS]
    )
    return calibrated, _fit_logistic_regression(
        margins, labels, prior=np.array([0.5, 0.5, 0.0])
    )


def _fit_view(examples: pa.Table, view: str) -> np.ndarray:
    return _fit_logistic_regression(
        _features(examples, view),
        examples["label"].to_numpy(),
        np.zeros(VIEWS[view] + 1),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards ``prior``.

    The last weight is the intercept.
    """
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
        return log_losses.sum() + _L2_PENALTY / 2 * ((weights - prior) ** 2).sum()

    weights = prior
    while True:
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) + _L2_PENALTY * (weights - prior)
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _L2_PENALTY * np.eye(len(prior)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if gradient @ step < 1e-4:
            return weights


def _features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    float16_values = flatten(rows[view])[0].view(np.float16)
    return float16_values.reshape(len(rows), VIEWS[view]).astype(float)


def _log_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    # Sum row by row so that a document's result does not depend on the batch it is in.
    return (features * weights[:-1]).sum(axis=1) + weights[-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _predict_margins(
    weights: dict[str, np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins = {
            view: _log_odds(weights[view], _features(batch, view)) for view in VIEWS
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | margins)


def _predict_scores(
    model: QualityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins = {
            f"{v}_score": _log_odds(model.views[v], _features(batch, v)) for v in VIEWS
        }
        margins["score"] = _log_odds(
            model.blend, np.column_stack(list(margins.values()))
        )
        has_text = ~batch["blank"].to_numpy(zero_copy_only=False)
        scores = {name: _sigmoid(margin) * has_text for name, margin in margins.items()}
        yield pa.record_batch({"doc_id": batch["doc_id"]} | scores)
