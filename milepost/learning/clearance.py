"""Predict incident clearance time, giving both a typical and a conservative estimate.

A regression tree groups incidents into leaves of similar duration. It is fitted on log duration to limit the
effect of outliers, such as incidents left open for months. Each leaf predicts percentiles of its training
durations, so the percentiles never cross and are calibrated per leaf rather than only on average.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.names import quoted
from milepost.learning.examples import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from milepost.learning.model import MAX_FIT_ROWS
from milepost.learning.preparation import CategoryMeans, bounded_sample, vector_stages
from milepost.sources.tables import write_table
from milepost.sources.workspace import new_scratch_path, scratch_space

PERCENTS = (50, 90)

_NUMERIC_COLUMNS = ("severity", *NUMERIC_FEATURES)
_CATEGORICAL_COLUMNS = (*CATEGORICAL_FEATURES, "city", "county")
_MAX_DEPTH = 8
_MIN_LEAF_EXAMPLES = 300


@dataclass(frozen=True)
class ClearanceModel:
    """A regression tree, its preprocessing stages and a percentile lookup table keyed by leaf ``prediction``."""

    categories: CategoryMeans
    pipeline: PipelineModel
    percentiles: DataFrame

    def score(self, master_df: DataFrame) -> DataFrame:
        """Add ``p<percent>_min`` columns to master rows, including rows with null features or unseen values."""
        predictions_df = self.pipeline.transform(self.categories.attach(master_df))
        # A broadcast inner join is safe: there are at most 2 ** _MAX_DEPTH leaves, and each has training examples.
        scored_df = predictions_df.join(F.broadcast(self.percentiles), "prediction")
        return scored_df.selectExpr(
            *map(quoted, master_df.columns), *self.percentiles.columns[1:]
        )


def train_clearance_model(
    examples: DataFrame,
    percents: Sequence[int] = PERCENTS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> ClearanceModel | None:
    """Train on master rows, which must have positive durations. Return None if the input is empty.

    The tree is fitted on a sample capped at roughly ``max_fit_rows``. Category means and percentiles use all rows.
    """
    spark = examples.sparkSession
    with scratch_space(spark) as scratch:
        staged_df = scratch.table(
            examples.selectExpr(
                *_NUMERIC_COLUMNS,
                *_CATEGORICAL_COLUMNS,
                "duration_min",
                "ln(duration_min) AS label",
            )
        )
        row_count, global_mean = staged_df.agg(F.count("*"), F.avg("label")).first()
        if not row_count:
            return None
        category_means = CategoryMeans.fit(
            staged_df, _CATEGORICAL_COLUMNS, "label", global_mean
        )
        stages = vector_stages(_NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS, global_mean)
        sample_df = PipelineModel(stages).transform(
            category_means.attach(bounded_sample(staged_df, row_count, max_fit_rows))
        )
        tree = DecisionTreeRegressor(
            maxDepth=_MAX_DEPTH, minInstancesPerNode=_MIN_LEAF_EXAMPLES, seed=1
        ).fit(sample_df)

        pipeline = PipelineModel([*stages, tree])
        percentile_agg = F.percentile_approx(
            "duration_min", [percent / 100 for percent in percents]
        ).alias("minutes")
        leaves_df = (
            pipeline.transform(category_means.attach(staged_df))
            .groupBy("prediction")
            .agg(percentile_agg)
        )
        percentile_exprs = [
            f"minutes[{index}] AS p{percent}_min"
            for index, percent in enumerate(percents)
        ]
        percentiles_df = write_table(
            leaves_df.selectExpr("prediction", *percentile_exprs),
            new_scratch_path(spark, "percentiles"),
        )
    return ClearanceModel(category_means, pipeline, percentiles_df)
