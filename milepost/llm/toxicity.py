"""Toxicity scoring with a classifier chain (Read et al., "Classifier chains for multi-label classification").

Each category has a logistic regression over hashed text features and the probabilities of the preceding categories, so
a rare category can benefit from a correlated common one. Training uses out-of-fold probabilities; otherwise downstream
classifiers would overfit to probabilities that are less reliable on unseen text.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.frames import wrap_row, unwrap_row
from milepost.llm.linear import (
    SamplingConfig,
    SparseRows,
    count_hashed_features,
    collect_labelled_sample,
    minimize,
    sigmoid,
)
from milepost.llm.workers import to_list_array, map_texts

NUM_FOLDS = 4
L2_PENALTY = 0.1
MAX_ITERATIONS = 60
# Only a few words signal toxicity, so each classifier uses just the features most associated with its category.
# Features are scaled by their significance, which shrinks the weights of those selected by chance.
FEATURES_PER_CLASSIFIER = 1_500
_HALF_TRUSTED_EVIDENCE = 30


@dataclass(frozen=True)
class CategoryClassifier:
    """Model for one category, with ``weights`` for hashed ``features`` and ``chain_weights`` for upstream outputs."""

    category: str
    bias: float
    chain_weights: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(
        self, counts: SparseRows, upstream_probs: np.ndarray
    ) -> np.ndarray:
        """Predict the category's probability for each text, given one probability column per upstream classifier."""
        scores = _log_scale_counts(counts.restricted_to(self.features)).times(
            self.weights
        )
        return sigmoid(self.bias + upstream_probs @ self.chain_weights + scores) * (
            counts.sizes > 0
        )


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain whose ``links`` are the per-category classifiers in prediction order."""

    links: tuple[CategoryClassifier, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityChain":
        """Load a saved chain."""
        classifiers = (
            CategoryClassifier(
                row.category,
                row.bias,
                np.array(row.chain_weights),
                np.int32(row.features),
                np.array(row.weights),
            )
            for row in spark.read.parquet(path)
            .orderBy(F.size("chain_weights"))
            .collect()
        )
        return cls(tuple(classifiers))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain as a new Parquet table with one row per classifier."""
        spark.createDataFrame(
            pa.Table.from_pylist([asdict(clf) for clf in self.links])
        ).write.parquet(path)

    def probabilities(self, counts: SparseRows) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        probs = np.zeros((len(counts.sizes), len(self.links)))
        for i, clf in enumerate(self.links):
            probs[:, i] = clf.probabilities(counts, probs[:, :i])
        return probs


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sampling: SamplingConfig = SamplingConfig(),
    num_folds: int = NUM_FOLDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityChain:
    """Fit a classifier chain in the order of ``categories``, which are 0/1 or boolean columns of ``labels``.

    Training uses a sample bounded by ``sampling``. A null label excludes the document from that category only. Null
    ids and texts without words are ignored, duplicate rows count once, and conflicting labels are all used. A category
    with no positive examples always predicts probability 0.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    counts, targets = collect_labelled_sample(
        docs, labels, categories, sampling, id_column, text_column
    )
    return fit_chain(counts, dict(zip(categories, targets.T)), num_folds)


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``<category>_probability`` and ``is_<category>`` (probability >= ``threshold``) for each category.

    Each text is scored in full and independently, without a shuffle, so duplicate rows get the same score. Benign words
    do not dilute toxic ones, regardless of text length. Null or blank text has probability 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            chain.probabilities(count_hashed_features(texts)).ravel(),
            [len(chain.links)] * len(texts),
        )

    output_columns = {}
    for i, clf in enumerate(chain.links):
        output_columns[f"{clf.category}_probability"] = F.col("scores")[i]
        output_columns[f"is_{clf.category}"] = F.col("scores")[i] >= threshold
    scores = map_texts(
        docs.sparkSession, score_batch, "array<double>", F.col(text_column)
    )
    return unwrap_row(wrap_row(docs, scores=scores), output_columns)


def fit_chain(
    counts: SparseRows, targets: dict[str, np.ndarray], num_folds: int = NUM_FOLDS
) -> ToxicityChain:
    """Fit one classifier per category, each using the out-of-fold probabilities of its upstream classifiers."""
    # Derive the fold from the text so that duplicates cannot leak between training and holdout folds.
    fold_ids = counts.row_sums(counts.columns) % num_folds
    oof_probs = np.zeros((len(counts.sizes), len(targets)))
    classifiers = []
    for i, (category, labels) in enumerate(targets.items()):
        upstream_probs = oof_probs[:, :i]
        classifiers.append(
            _fit_category_classifier(category, counts, upstream_probs, labels)
        )
        if i + 1 < len(targets):
            for is_holdout in (fold_ids == fold for fold in range(num_folds)):
                clf = _fit_category_classifier(
                    category,
                    counts,
                    upstream_probs,
                    np.where(is_holdout, np.nan, labels),
                )
                oof_probs[is_holdout, i] = clf.probabilities(counts, upstream_probs)[
                    is_holdout
                ]
    return ToxicityChain(tuple(classifiers))


def _fit_category_classifier(
    category: str, counts: SparseRows, upstream_probs: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Fit an L2-regularized logistic regression on the examples whose label is not NaN."""
    is_labelled = ~np.isnan(labels)
    is_positive = labels > 0
    if not is_positive.any():
        return CategoryClassifier(
            category,
            -np.inf,
            np.zeros(upstream_probs.shape[1]),
            np.zeros(0, np.int32),
            np.zeros(0),
        )
    features, scales = _select_features(counts, is_labelled, is_positive)
    log_counts = _log_scale_counts(counts.restricted_to(features))
    dense = np.column_stack([np.ones(len(labels)), upstream_probs])
    num_dense = dense.shape[1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = dense @ params[:num_dense] + log_counts.times(
            scales * params[num_dense:]
        )
        loss = (np.logaddexp(0, logits) - is_positive * logits) @ is_labelled
        errors = (sigmoid(logits) - is_positive) * is_labelled
        gradient = np.concatenate(
            [
                errors @ dense,
                scales * log_counts.transposed_times(errors, len(features)),
            ]
        )
        return loss + L2_PENALTY / 2 * (params @ params), gradient + L2_PENALTY * params

    coefs = minimize(objective, np.zeros(num_dense + len(features)), MAX_ITERATIONS)
    return CategoryClassifier(
        category,
        float(coefs[0]),
        coefs[1:num_dense],
        features,
        scales * coefs[num_dense:],
    )


def _select_features(
    counts: SparseRows, is_labelled: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with positive labels by a G-test, and a scale factor up to 1 for each."""
    features, hits = np.unique(
        counts.columns[np.repeat(is_positive, counts.sizes)], return_counts=True
    )
    labelled_features = np.sort(counts.columns[np.repeat(is_labelled, counts.sizes)])
    doc_freq = labelled_features.searchsorted(
        features, "right"
    ) - labelled_features.searchsorted(features)
    expected = doc_freq * is_positive.sum() / (is_labelled.sum() + 1)
    misses = doc_freq - hits
    g_stat = 2 * (
        hits * np.log(hits / expected)
        + misses * np.log(np.maximum(misses, 1) / (doc_freq - expected))
    )
    overrepresented = np.flatnonzero(hits > expected)
    selected = overrepresented[
        np.argsort(-g_stat[overrepresented], kind="stable")[:FEATURES_PER_CLASSIFIER]
    ]
    return features[selected], g_stat[selected] ** 2 / (
        g_stat[selected] ** 2 + _HALF_TRUSTED_EVIDENCE**2
    )


def _log_scale_counts(counts: SparseRows) -> SparseRows:
    return replace(counts, values=np.log2(1 + counts.values))
