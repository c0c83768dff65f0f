"""Confusion matrices, classification metrics and a rule-based baseline for model evaluation."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.missing import finite_or_null
from milepost.learning.examples import is_holdout, filter_labelled
from milepost.learning.model import PROBABILITY_COLUMNS
from milepost.operators.shapes import create_literal_df
from milepost.schema import SEVERITIES

SCORE_SCHEMA = (
    f"severity int, support bigint, {', '.join(f'predicted_{level} bigint' for level in SEVERITIES)}, "
    "precision double, recall double, f1 double, accuracy double, macro_f1 double"
)
SLICE_COLUMNS = (
    "state",
    "weather_condition",
    "sunrise_sunset",
    "hour",
    "traffic_signal",
)


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


@dataclass(frozen=True)
class Confusion:
    """Confusion matrix of actual versus predicted severity, with 16 cells regardless of data size.

    Metrics return 0 when their denominator is 0.
    """

    counts: Counter[tuple[int, int]]

    @classmethod
    def of(cls, scored_df: DataFrame) -> "Confusion":
        """Count the examples of a table with a ``severity`` and a ``predicted_severity``."""
        cells = (
            filter_labelled(scored_df)
            .groupBy("severity", "predicted_severity")
            .count()
            .collect()
        )
        return cls(
            Counter({(actual, predicted): count for actual, predicted, count in cells})
        )

    def support(self, level: int) -> int:
        """Return the number of examples whose actual severity is ``level``."""
        return sum(self.counts[level, predicted] for predicted in SEVERITIES)

    def called(self, level: int) -> int:
        """Return the number of examples whose predicted severity is ``level``."""
        return sum(self.counts[actual, level] for actual in SEVERITIES)

    def precision(self, level: int) -> float:
        """Return the fraction of predictions of this severity that are correct."""
        return _safe_divide(self.counts[level, level], self.called(level))

    def recall(self, level: int) -> float:
        """Return the fraction of examples with this severity that are predicted correctly."""
        return _safe_divide(self.counts[level, level], self.support(level))

    def f1(self, level: int) -> float:
        """Return the harmonic mean of precision and recall."""
        return _safe_divide(
            2 * self.counts[level, level], self.support(level) + self.called(level)
        )

    @property
    def accuracy(self) -> float:
        """The fraction of correct predictions."""
        return _safe_divide(
            sum(self.counts[level, level] for level in SEVERITIES), self.counts.total()
        )

    @property
    def macro_f1(self) -> float:
        """The mean F1 of the four classes. Unlike Spark's weighted F1, it exposes models that ignore rare classes."""
        return sum(map(self.f1, SEVERITIES)) / len(SEVERITIES)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per severity with its confusion matrix counts, per-class metrics and overall metrics."""
        rows = [
            (
                level,
                self.support(level),
                *(self.counts[level, predicted] for predicted in SEVERITIES),
                self.precision(level),
                self.recall(level),
                self.f1(level),
                self.accuracy,
                self.macro_f1,
            )
            for level in SEVERITIES
        ]
        return create_literal_df(spark, rows, SCORE_SCHEMA)


def compute_distance_baseline_confusion(master_df: DataFrame) -> Confusion:
    """Compute the holdout confusion matrix of a baseline that predicts the majority training class per one-mile bin.

    Bins without training examples fall back to the overall majority class; ties go to the lowest severity.
    Training and holdout examples are counted in one aggregation, which avoids joining predictions back to the rows.
    """
    # Doubles beyond 2**53 are already integers, and floor() would saturate.
    mile_bin = F.expr(
        f"if(abs(distance_mi) < {2**53}, double(floor(distance_mi)), {finite_or_null('distance_mi')})"
    )
    train_counts = [
        F.count_if(~is_holdout() & (F.col("severity") == level)) for level in SEVERITIES
    ]
    holdout_counts = [
        F.count_if(is_holdout() & (F.col("severity") == level)) for level in SEVERITIES
    ]
    bins_df = (
        filter_labelled(master_df)
        .groupBy(mile_bin)
        .agg(
            F.array(*train_counts).alias("trained"),
            F.array(*holdout_counts).alias("held_out"),
        )
    )

    prediction = F.expr(
        "if(array_max(trained) > 0, array_position(trained, array_max(trained)), NULL) AS answer"
    )
    cells = (
        bins_df.select(prediction, F.posexplode(F.arrays_zip("trained", "held_out")))
        .groupBy("answer", (F.col("pos") + 1).alias("severity"))
        .agg(
            F.sum("col.trained").alias("trained"),
            F.sum("col.held_out").alias("held_out"),
        )
        .collect()
    )
    majority_class = max(
        SEVERITIES,
        key=lambda level: sum(cell.trained for cell in cells if cell.severity == level),
    )
    counts: Counter[tuple[int, int]] = Counter()
    for cell in cells:
        counts[cell.severity, cell.answer or majority_class] += cell.held_out
    return Confusion(counts)


def compute_slice_metrics(
    scored_df: DataFrame, features: Sequence[str] = SLICE_COLUMNS
) -> DataFrame:
    """Compute model accuracy, baseline accuracy and under- and overprediction counts for each feature value."""
    severity_columns = ["severity", "predicted_severity", "baseline_severity"]
    cast_df = filter_labelled(scored_df).select(
        *severity_columns, *(F.col(name).cast("string") for name in features)
    )
    slices = cast_df.unpivot(
        severity_columns, list(features), "feature", "value"
    ).groupBy("feature", "value")
    return slices.agg(
        F.count("*").alias("examples"),
        F.expr("count_if(predicted_severity = severity) / count(*) AS accuracy"),
        F.expr(
            "count_if(baseline_severity = severity) / count(*) AS baseline_accuracy"
        ),
        F.expr("count_if(predicted_severity < severity) AS underrated"),
        F.expr("count_if(predicted_severity > severity) AS overrated"),
    )


def compute_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the observed frequency of each severity per bin of its predicted probability.

    The model is well calibrated where ``observed_share`` is close to ``mean_probability``.
    """
    per_class_df = filter_labelled(scored_df).selectExpr(
        "severity AS actual", f"posexplode(array({', '.join(PROBABILITY_COLUMNS)}))"
    )
    bin_index = F.least(F.floor(F.col("col") * num_bins), F.lit(num_bins - 1))
    return per_class_df.groupBy(
        (F.col("pos") + 1).alias("severity"),
        (bin_index / num_bins).alias("probability_from"),
    ).agg(
        F.count("*").alias("examples"),
        F.avg("col").alias("mean_probability"),
        F.expr("count_if(actual = pos + 1) / count(*) AS observed_share"),
    )


def evaluate_alert_thresholds(
    scored_df: DataFrame, level: int = max(SEVERITIES), steps: int = 50
) -> DataFrame:
    """Compute alert counts, precision and recall at each probability ``threshold`` for one severity.

    Examples are pre-aggregated into probability bins, so the cumulative sums only run over ``steps`` rows.
    """
    step = F.least(
        F.floor(F.col(PROBABILITY_COLUMNS[SEVERITIES.index(level)]) * steps),
        F.lit(steps - 1),
    )
    counts_df = (
        filter_labelled(scored_df)
        .groupBy(step.alias("step"))
        .agg(F.count("*"), F.count_if(F.col("severity") == level))
    )
    all_steps_df = scored_df.sparkSession.range(0, steps, numPartitions=1).selectExpr(
        "id", "0L", "0L"
    )
    per_step_df = (
        counts_df.union(all_steps_df)
        .toDF("step", "examples", "hits")
        .groupBy("step")
        .sum("examples", "hits")
    )

    descending_window = Window.orderBy(F.desc("step"))
    cumulative_df = per_step_df.toDF("step", "examples", "hits").select(
        (F.col("step") / steps).alias("threshold"),
        F.sum("examples").over(descending_window).alias("alerts"),
        F.sum("hits").over(descending_window).alias("caught"),
        F.sum("hits")
        .over(descending_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("missed"),
    )
    return cumulative_df.fillna({"missed": 0}).selectExpr(
        "*",
        "try_divide(caught, alerts) AS precision",
        "try_divide(caught, caught + missed) AS recall",
    )
