"""Quality scoring by ordinal cumulative-link regression (McCullagh, "Regression models for ordinal data", 1980).

A single weight vector over hashed features scores each text, and ordered thresholds map the scores to grades:
``P(grade above the k-th) = sigmoid(score - threshold k)``. Every rating therefore informs every grade, and the
cumulative probabilities are always monotonic in the grade.
"""

from dataclasses import dataclass, replace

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
from milepost.llm.workers import map_texts

L2_PENALTY = 0.02
MAX_ITERATIONS = 60


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, ``thresholds`` between them and ``weights`` for hashed ``features``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model from Parquet."""
        table = spark.read.parquet(path).toArrow()
        return cls(
            **{name: table[name][0].values.to_numpy() for name in table.column_names}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        spark.createDataFrame(
            pa.table({name: [values] for name, values in vars(self).items()})
        ).write.parquet(path)

    def tails(self, counts: SparseRows) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each text and each grade ``g``."""
        scores = (
            _normalize_counts(counts).restricted_to(self.features).times(self.weights)
        )
        tail_probs = (
            sigmoid(scores[:, None] - self.thresholds) * (counts.sizes > 0)[:, None]
        )
        return np.column_stack([np.ones(len(scores)), tail_probs])


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    penalty: float = L2_PENALTY,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> QualityModel:
    """Fit a model on a sample, bounded by ``sampling``, of the documents that have a numeric grade in ``ratings``.

    The model uses the grades present in the sample, and ``penalty`` is the L2 regularisation strength. Null ids, null
    grades and texts without words are ignored. Duplicate rows count once; conflicting ratings are separate examples.
    """
    counts, labels = collect_labelled_sample(
        docs, ratings, [grade_column], sampling, id_column, text_column
    )
    return fit_cumulative_link(counts, labels[:, 0], penalty)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``expected_grade``, the ``tail_probability`` of at least ``min_grade``, and a ``keep`` flag.

    Each text is scored independently and in full, without a shuffle, so duplicate rows get the same result. Null or
    blank texts get the lowest grade with probability 1. A model fitted on no ratings returns null for both values and
    keeps every row.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        tail_probs = model.tails(count_hashed_features(texts))
        expected_grades = tail_probs @ np.diff(model.grades, prepend=0)
        min_grade_probs = tail_probs[:, model.grades >= min_grade].max(
            axis=1, initial=0
        )
        return pa.StructArray.from_arrays(
            [expected_grades, min_grade_probs], ["expected", "tail"]
        )

    result_type = "struct<expected double, tail double>"
    prediction = map_texts(
        docs.sparkSession, score_batch, result_type, F.col(text_column)
    )
    output_columns = {
        "expected_grade": F.col("graded.expected"),
        "tail_probability": F.col("graded.tail"),
        "keep": F.coalesce(F.col("graded.tail") >= min_probability, F.lit(True)),
    }
    return unwrap_row(
        wrap_row(
            docs,
            graded=prediction if len(model.grades) else F.lit(None).cast(result_type),
        ),
        output_columns,
    )


def fit_cumulative_link(
    counts: SparseRows, labels: np.ndarray, penalty: float = L2_PENALTY
) -> QualityModel:
    """Fit the model by penalised maximum likelihood, dropping features that occur in only one example."""
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))
    features, doc_frequencies = np.unique(counts.columns, return_counts=True)
    features = features[doc_frequencies > 1]
    inputs = _normalize_counts(counts).restricted_to(features)
    num_thresholds = len(grades) - 1

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        # Fit the gaps in log space to keep the thresholds ordered.
        return np.cumsum([params[0], *np.exp(params[1:num_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        bounds = np.array([-np.inf, *compute_thresholds(params), np.inf])
        scores = inputs.times(weights)
        lower = bounds[levels] - scores
        upper = bounds[levels + 1] - scores
        # Express sigmoid(upper) - sigmoid(lower) as a product of three factors to avoid catastrophic cancellation.
        gap = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap))
        grad_lower = sigmoid(lower) + (1 / gap - 1)
        grad_upper = -sigmoid(-upper) - (1 / gap - 1)
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.exp(params[1:num_thresholds]),
        ]
        grad_weights = penalty * weights - inputs.transposed_times(
            grad_lower + grad_upper, len(weights)
        )
        return loss + penalty / 2 * (weights @ weights), np.concatenate(
            [grad_threshold_params, grad_weights]
        )

    fitted_params = minimize(
        objective, np.zeros(num_thresholds + len(features)), MAX_ITERATIONS
    )
    return QualityModel(
        grades,
        compute_thresholds(fitted_params),
        features,
        fitted_params[num_thresholds:],
    )


def _normalize_counts(counts: SparseRows) -> SparseRows:
    """Take the square root of each feature's relative frequency, giving texts unit L2 norm regardless of length."""
    totals = np.repeat(counts.row_sums(counts.values).astype(np.float32), counts.sizes)
    return replace(counts, values=np.sqrt(counts.values / totals))
