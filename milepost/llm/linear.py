"""Shared utilities for linear text classifiers: feature hashing, bounded training samples and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.words import WordBatch
from milepost.llm.workers import to_list_array, map_texts
from milepost.sources.workspace import scratch_space

NUM_FEATURES = 1 << 22

_PUNCTUATION = punctuation.encode()
_STEM_BYTES = 5
# A word shape keeps punctuation and maps other characters to their character class: "Oct-24" becomes "Aaa-00".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)
_REPETITION_FEATURE = 0


@dataclass(frozen=True)
class SparseRows:
    """A row-major sparse matrix, with ``columns`` and ``values`` per entry and each row's entry count in ``sizes``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which holds one value per stored entry, by row."""
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            entry_values, (np.cumsum(self.sizes) - self.sizes)[is_nonempty], dtype=float
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return self.row_sums(weights[self.columns] * self.values)

    def transposed_times(self, row_values: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by ``row_values``, returning a vector of length ``num_columns``."""
        products = np.zeros(num_columns)
        np.add.at(
            products, self.columns, np.repeat(row_values, self.sizes) * self.values
        )
        return products

    def restricted_to(self, features: np.ndarray) -> "SparseRows":
        """Select the columns in ``features``, reindexed from 0 in the given order."""
        index_map = np.full(NUM_FEATURES, -1, np.int32)
        index_map[features] = np.arange(len(features))
        columns = index_map[self.columns]
        is_selected = columns >= 0
        return SparseRows(
            self.row_sums(is_selected).astype(np.int64),
            columns[is_selected],
            self.values[is_selected],
        )


def count_hashed_features(texts: pa.Array) -> SparseRows:
    """Return the hashed feature counts for each text.

    Each word contributes three features: its lowercased form without surrounding punctuation, its stem and its shape.
    One additional feature counts words that repeat the previous word.
    """
    words = WordBatch(texts)
    tokens = words.hashes(lambda word: word.strip(_PUNCTUATION).lower())
    stems = words.hashes(
        lambda word: b"stem " + word.strip(_PUNCTUATION)[:_STEM_BYTES].lower()
    )
    shapes = words.hashes(lambda word: b"shape " + word.translate(_WORD_SHAPE_TABLE))
    row_offsets = words.owners * NUM_FEATURES
    repeats = (
        row_offsets[1:][
            (tokens[1:] == tokens[:-1]) & (row_offsets[1:] == row_offsets[:-1])
        ]
        + _REPETITION_FEATURE
    )
    flat_indices = [
        row_offsets + (hashes % NUM_FEATURES).astype(np.int64)
        for hashes in (tokens, stems, shapes)
    ]
    entries, counts = np.unique(
        np.concatenate([*flat_indices, repeats]), return_counts=True
    )
    sizes = np.bincount(entries // NUM_FEATURES, minlength=len(texts))
    return SparseRows(
        sizes, (entries % NUM_FEATURES).astype(np.int32), counts.astype(np.float32)
    )


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits and seed for the sample of labelled documents used to fit a classifier.

    The sample has at most ``max_documents`` documents and ``max_entries`` feature counts in total, at 8 bytes each.
    """

    max_documents: int = 10_000
    max_entries: int = 4_000_000
    seed: int = 0


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    target_columns: Sequence[str],
    sampling: SamplingConfig,
    id_column: str,
    text_column: str,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's feature counts and a label matrix with one column per target and NaN for missing labels.

    Labels with no matching document or no values are dropped, as are documents without words. Duplicate rows count
    once, while conflicting labels become separate examples. Ids are sampled and broadcast to avoid shuffling text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    values = F.array(
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(float("nan")))
            for name in target_columns
        )
    )
    valid_labels = labels.select(
        F.col(id_column).alias("id"), values.alias("targets")
    ).filter("NOT isnan(array_min(targets))")
    # Both sides are deduplicated within each task first, so a frequent id does not skew the join.
    matched_labels = valid_labels.distinct().join(texts.select("id").distinct(), "id")
    hashed_labels = matched_labels.withColumn(
        "draw", F.xxhash64(F.lit(sampling.seed), "id")
    )
    sampled_labels = hashed_labels.orderBy("draw", "targets").limit(
        sampling.max_documents
    )

    counts = map_texts(
        spark,
        _counts_as_lists,
        "struct<columns array<int>, values array<float>>",
        F.col("text"),
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").select(
        F.xxhash64("draw", "targets", "text").alias("order"),
        "targets",
        counts.alias("counts"),
    )
    with scratch_space(spark) as scratch:
        deduplicated = examples.selectExpr(
            "order", "targets", "counts.*"
        ).dropDuplicates(["order"])
        table = scratch.table(
            deduplicated.withColumn("size", F.size("columns"))
        ).filter("size > 0")
        sizes = (
            table.select("order", "size")
            .orderBy("order")
            .limit(sampling.max_documents)
            .toArrow()
        )
        keys_within_budget = sizes["order"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= sampling.max_entries
        ]
        is_sampled = (
            F.col("order") <= int(keys_within_budget[-1])
            if len(keys_within_budget)
            else F.lit(False)
        )
        sample = table.filter(is_sampled).toArrow().sort_by("order")
    columns, values, targets = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("columns", "values", "targets")
    )
    return SparseRows(sample["size"].to_numpy(), columns, values), targets.reshape(
        -1, len(target_columns)
    )


def _counts_as_lists(texts: pa.Array) -> pa.Array:
    counts = count_hashed_features(texts)
    list_arrays = [
        to_list_array(entries, counts.sizes)
        for entries in (counts.columns, counts.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth objective, which returns its value and gradient, in at most ``max_iter`` L-BFGS iterations."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_compute_lbfgs_direction(gradient, history)
        while not (trial := objective(x + step))[0] <= value + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        has_converged = value - trial[0] <= 1e-7 * abs(value)
        x, (value, gradient) = x + step, trial
        if has_converged:
            break
    return x


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
