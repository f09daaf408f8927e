"""Score document quality with a two-layer neural network over random-indexing embeddings.

Word embeddings are fitted on the full corpus. The network is trained on a bounded sample of
labelled documents and calibrated by temperature scaling on out-of-fold predictions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.fitting import minimise, sigmoid
from daybook.llm.labelled import sample_labelled_documents
from daybook.llm.random_indexing import (
    VECTOR_SIZE,
    NUM_HASH_BUCKETS,
    embed_documents,
    fit_word_embeddings,
)

_HIDDEN_SIZE = 16
_NUM_FIRST_LAYER_WEIGHTS = (VECTOR_SIZE + 1) * _HIDDEN_SIZE
_NUM_WEIGHTS = _NUM_FIRST_LAYER_WEIGHTS + _HIDDEN_SIZE + 1
_WEIGHT_DECAY = 0.5
_MIN_STD = 0.05
_NUM_FOLDS = 3
_TEMPERATURE_GRID = np.geomspace(0.2, 20, 200)


@dataclass(frozen=True)
class QualityModel:
    """Word embeddings, feature mean and standard deviation, network weights and temperature."""

    meanings: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 for a text with no words."""
        vectors = embed_documents(texts, self.meanings)
        _, logits = _forward(self.weights, (vectors - self.centre) / self.spread)
        return np.where(vectors.any(axis=1), sigmoid(logits / self.temperature), 0.0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    word_slots: int = NUM_HASH_BUCKETS,
) -> QualityModel:
    """Train on at most ``max_documents`` of the ``doc_id, label`` (0 or 1) rows in ``labels``.

    Features come only from the text. If either class is missing, the model predicts the smoothed
    positive rate. Words are hashed into ``word_slots`` buckets; more buckets reduce collisions
    but use more memory.
    """
    embeddings = fit_word_embeddings(docs, word_slots)

    @F.arrow_udf("array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(embed_documents(texts, embeddings)), pa.list_(pa.float64())
        )

    sample = sample_labelled_documents(
        docs, labels.where(F.col("label").isin(0, 1)), max_documents
    )
    table = sample.select("doc_id", "label", embed("text").alias("vector")).toArrow()
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    targets = table["label"].to_numpy().astype(np.float32)
    if len(set(targets)) < 2:
        bias_only = np.zeros(_NUM_WEIGHTS)
        bias_only[-1] = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
        return QualityModel(
            embeddings, np.zeros(VECTOR_SIZE), np.ones(VECTOR_SIZE), bias_only, 1.0
        )
    vectors = np.vstack(table["vector"].to_numpy())
    mean = vectors.mean(axis=0)
    std = np.maximum(vectors.std(axis=0), _MIN_STD)
    inputs = ((vectors - mean) / std).astype(np.float32)
    weights = _train(inputs, targets)
    temperature = _fit_temperature(inputs, targets)
    return QualityModel(embeddings, mean, std, weights, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 when ``score >= 0.5``.

    Texts are never truncated, and identical texts get the same score. Null, empty and blank texts
    score 0. Empty input produces empty output. Existing ``score`` and ``predicted`` columns are
    overwritten; all other columns pass through, including nulls. Does not shuffle.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts).round(12))

    # Mark the UDF nondeterministic so that filter pushdown does not score every text twice.
    scored = docs.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and logits. The last row of each layer holds its bias."""
    layer1 = weights[:_NUM_FIRST_LAYER_WEIGHTS].reshape(-1, _HIDDEN_SIZE)
    layer2 = weights[_NUM_FIRST_LAYER_WEIGHTS:]
    hidden = np.maximum(inputs @ layer1[:-1] + layer1[-1], 0)
    return hidden, hidden @ layer2[:-1] + layer2[-1]


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float((np.logaddexp(0, logits) - targets * logits).sum())


def _train(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        hidden, logits = _forward(weights, inputs)
        errors = sigmoid(logits) - targets
        hidden_grad = np.outer(errors, weights[_NUM_FIRST_LAYER_WEIGHTS:-1]) * (
            hidden > 0
        )
        grads = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            errors @ hidden,
            errors.sum(),
        )
        gradient = (
            np.concatenate([np.ravel(grad) for grad in grads]) + _WEIGHT_DECAY * weights
        )
        loss = _log_loss(logits, targets) + _WEIGHT_DECAY / 2 * weights @ weights
        return loss / len(targets), gradient / len(targets)

    initial_weights = (
        np.random.default_rng(0)
        .normal(0, VECTOR_SIZE**-0.5, _NUM_WEIGHTS)
        .astype(np.float32)
    )
    return minimise(objective, initial_weights, rate=0.01, tolerance=5e-4)


def _fit_temperature(inputs: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature minimising out-of-fold log loss, with Platt (1999) label smoothing."""
    folds = np.arange(len(targets)) % _NUM_FOLDS
    logits = np.zeros(len(targets))
    for fold in np.unique(folds):
        weights = _train(inputs[folds != fold], targets[folds != fold])
        logits[folds == fold] = _forward(weights, inputs[folds == fold])[1]
    num_pos = targets.sum()
    num_neg = len(targets) - targets.sum()
    smoothed = np.where(targets == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    return float(min(_TEMPERATURE_GRID, key=lambda t: _log_loss(logits / t, smoothed)))
