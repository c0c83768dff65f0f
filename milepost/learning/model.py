"""The severity model: target encoding and a Spark ML pipeline, saved and applied together."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.names import quoted
from milepost.learning.examples import FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES
from milepost.learning.preparation import CategoryMeans, bounded_sample, vector_stages
from milepost.operators.cleaning import drop_incomplete
from milepost.operators.features import finish_master
from milepost.operators.shapes import create_literal_df
from milepost.schema import SEVERITIES
from milepost.sources.workspace import ScratchSpace, cached, scratch_space

PROBABILITY_COLUMNS = tuple(f"probability_{level}" for level in SEVERITIES)
# Approximate cap on the random sample used to fit a classifier. Counts, category means,
# scoring and evaluation use every row.
MAX_FIT_ROWS = 2_000_000

_VECTOR_ORDER = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(SEVERITIES)}}


@dataclass(frozen=True)
class SeverityModel:
    """A fitted pipeline. If trained on fewer than two classes, it has no classifier and predicts the baseline."""

    categories: CategoryMeans
    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "SeverityModel":
        """Load a saved model."""
        category_means = CategoryMeans.load(
            SparkSession.active(), f"{path}/categories", CATEGORICAL_FEATURES
        )
        return cls(category_means, PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its feature preprocessing. An existing model is never overwritten."""
        self.pipeline.save(path)
        self.categories.table.write.parquet(f"{path}/categories")

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions to a batch or streaming DataFrame that has the feature columns.

        ``predicted_severity`` is the most probable class, with ties going to the lowest, and
        ``baseline_severity`` is the majority class in the training data.
        """
        return _select_predictions(self._classify(df), df.columns)

    def score_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Like ``score``, for rows already encoded by ``prepare`` on this model's training set."""
        return _select_predictions(
            (
                self._classifier.transform(prepared_df)
                if self._classifier
                else prepared_df
            ),
            ["severity"],
        )

    def score_records(self, raw_df: DataFrame) -> DataFrame:
        """Score every complete raw record, including duplicates, imputing and deriving features as in training."""
        return self.score(finish_master(drop_incomplete(raw_df)))

    def importances(self, examples: DataFrame) -> DataFrame:
        """Return each feature's normalized importance and rank.

        Tree models use impurity-based importance. Other models use permutation importance on ``examples``:
        the change in predicted probabilities when a feature's value is replaced with that of another row.
        """
        if self._classifier is None:
            raw_scores = [0.0] * len(_VECTOR_ORDER)
        elif hasattr(self._classifier, "featureImportances"):
            raw_scores = self._classifier.featureImportances.toArray().tolist()
        else:
            raw_scores = self._effects_of_swapping(examples)
        normalized_scores = [score / (sum(raw_scores) or 1) for score in raw_scores]
        ranked = sorted(
            zip(_VECTOR_ORDER, normalized_scores), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        return create_literal_df(
            examples.sparkSession,
            rows,
            "feature string, importance double, importance_rank int",
        )

    @property
    def _classifier(self) -> Transformer | None:
        last_stage = self.pipeline.stages[-1]
        return None if isinstance(last_stage, SQLTransformer) else last_stage

    def _classify(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(self.categories.attach(df))

    def _effects_of_swapping(self, examples: DataFrame) -> list[float]:
        features = vector_to_array(F.col("features"))
        probabilities = vector_to_array(F.col("probability"))
        scored_df = (
            self._classify(examples)
            .select(features, probabilities, F.spark_partition_id())
            .toDF("own", "odds", "lot")
        )
        donor_features = F.lag("own").over(
            Window.partitionBy("lot").orderBy(F.xxhash64("own"))
        )
        swaps_df = scored_df.withColumn("donor", donor_features).selectExpr(
            "own", "odds", "posexplode(donor) AS (place, other)"
        )
        permuted_features = array_to_vector(
            F.expr("transform(own, (value, index) -> if(index = place, other, value))")
        )
        rescored_df = self._classifier.transform(
            swaps_df.filter("other != own[place]").withColumn(
                "features", permuted_features
            )
        )
        max_delta = F.array_max(
            F.zip_with(
                "odds", probabilities, lambda before, after: F.abs(after - before)
            )
        )
        delta_by_index = dict(
            rescored_df.groupBy("place")
            .agg(F.sum(F.nanvl(max_delta, F.lit(0.0))))
            .collect()
        )
        return [delta_by_index.get(index, 0.0) for index in range(len(_VECTOR_ORDER))]


def _select_predictions(
    classified_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    if "probability" in classified_df.columns:
        probabilities = vector_to_array(F.col("probability"))
    else:
        probabilities = F.array(
            *(F.expr(f"double(baseline_severity = {level})") for level in SEVERITIES)
        )
    return classified_df.withColumn("odds", probabilities).selectExpr(
        *map(quoted, passthrough_columns),
        "int(array_position(odds, array_max(odds))) AS predicted_severity",
        *(f"odds[{index}] AS {name}" for index, name in enumerate(PROBABILITY_COLUMNS)),
        "baseline_severity",
    )


def materialize_examples(
    examples: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, dict[int, int]]:
    """Write severities and features to a scratch table and return it with the row count of each non-empty class."""
    class_filters = (F.col("severity") == level for level in SEVERITIES)
    staged_df, counts = scratch.table_with_counts(
        examples.selectExpr("severity", *FEATURES), *class_filters
    )
    return staged_df, {
        level: count for level, count in zip(SEVERITIES, counts) if count
    }


def get_majority_class(class_counts: dict[int, int]) -> int:
    """Return the most frequent severity, with ties going to the lowest."""
    return min(SEVERITIES, key=lambda level: (-class_counts.get(level, 0), level))


class TrainingSet:
    """Training examples that are counted and encoded once, then reused across classifiers."""

    def __init__(
        self,
        examples: DataFrame,
        scratch: ScratchSpace,
        max_fit_rows: int = MAX_FIT_ROWS,
    ) -> None:
        staged_df, self.class_sizes = materialize_examples(examples, scratch)
        self.commonest = get_majority_class(self.class_sizes)
        global_mean = sum(
            level * count for level, count in self.class_sizes.items()
        ) / max(self.size, 1)
        self._categories = CategoryMeans.fit(
            staged_df, CATEGORICAL_FEATURES, "severity", global_mean
        )

        baseline = SQLTransformer(
            statement=f"SELECT *, {self.commonest} AS baseline_severity FROM __THIS__"
        )
        self._stages: list[Transformer] = [baseline]
        if len(self.class_sizes) > 1:
            self._stages += vector_stages(
                NUMERIC_FEATURES, CATEGORICAL_FEATURES, global_mean
            )
        self.prepared = self.prepare(bounded_sample(staged_df, self.size, max_fit_rows))

    def prepare(self, examples: DataFrame) -> DataFrame:
        """Encode examples as classifier input: ``severity``, ``baseline_severity`` and, if present, ``features``."""
        prepared_df = PipelineModel(self._stages).transform(
            self._categories.attach(examples)
        )
        return prepared_df.select(
            prepared_df.colRegex("`severity|baseline_severity|features`")
        )

    @property
    def size(self) -> int:
        """The number of examples."""
        return sum(self.class_sizes.values())

    def fit(self, classifier: Estimator, balanced: bool = False) -> SeverityModel:
        """Train a classifier. If ``balanced`` is true, weight examples by inverse class frequency."""
        if len(self.class_sizes) < 2:
            return SeverityModel(self._categories, PipelineModel(self._stages))
        train_df = self.prepared.select(
            "*", F.expr("double(severity - 1)").alias("label", metadata=_LABEL_METADATA)
        )
        if balanced:
            mean_class_size = self.size / len(self.class_sizes)
            class_weights = F.lit(
                [
                    mean_class_size / self.class_sizes.get(level, 1)
                    for level in SEVERITIES
                ]
            )
            train_df = train_df.withColumn(
                "weight", F.element_at(class_weights, F.col("severity"))
            )
            classifier = classifier.copy({classifier.weightCol: "weight"})
        return SeverityModel(
            self._categories, PipelineModel([*self._stages, classifier.fit(train_df)])
        )


@contextmanager
def training_set(
    examples: DataFrame, max_fit_rows: int = MAX_FIT_ROWS
) -> Iterator[TrainingSet]:
    """Yield a temporary ``TrainingSet``, caching its vectors because fitting makes several passes over them."""
    with scratch_space(examples.sparkSession) as scratch:
        train_set = TrainingSet(examples, scratch, max_fit_rows)
        with cached(train_set.prepared):
            yield train_set


def default_classifier(balanced: bool = False) -> Estimator:
    """Return a decision tree, which matches a random forest's accuracy on incident data at a fraction of the cost.

    If ``balanced`` is true, return a small forest instead to avoid overfitting heavily weighted rare examples.
    """
    if balanced:
        return RandomForestClassifier(
            numTrees=12,
            maxDepth=7,
            minInstancesPerNode=20,
            featureSubsetStrategy="0.6",
            seed=1,
        )
    return DecisionTreeClassifier(maxDepth=7, minInstancesPerNode=50, seed=1)


def train(
    examples: DataFrame,
    classifier: Estimator | None = None,
    balanced: bool = False,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> SeverityModel:
    """Train on examples with severities 1 to 4, fitting the classifier on up to roughly ``max_fit_rows`` rows."""
    with training_set(examples, max_fit_rows) as train_set:
        return train_set.fit(classifier or default_classifier(balanced), balanced)
