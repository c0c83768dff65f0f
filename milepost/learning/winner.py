"""Save the best model from a search with its evaluation tables, and build a report from the saved tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.learning.evaluation import Confusion
from milepost.learning.model import SeverityModel
from milepost.learning.search import SearchResult
from milepost.schema import SEVERITIES


def save_best_model(
    result: SearchResult, holdout_df: DataFrame, model_dir: str
) -> None:
    """Save the most accurate model and its ``leaderboard``, ``confusion`` and ``importances`` tables to ``model_dir``.

    The confusion matrix and feature importances are computed with the reloaded model on the search's holdout set.
    """
    spark = holdout_df.sparkSession
    result.finished[0].model.save(model_dir)
    model = SeverityModel.load(model_dir)
    builders = {
        "leaderboard": lambda: result.leaderboard(spark),
        "confusion": lambda: Confusion.of(model.score(holdout_df)).table(spark),
        "importances": lambda: model.importances(holdout_df),
    }
    map_concurrently(
        spark,
        lambda name: builders[name]().coalesce(1).write.parquet(f"{model_dir}/{name}"),
        builders,
    )


def read_best_model_report(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return a saved model's confusion counts per severity and importance per feature, each with overall metrics."""
    ranking = (
        spark.read.parquet(f"{model_dir}/leaderboard").orderBy("model_rank").collect()
    )
    confusion, importances = (
        spark.read.parquet(f"{model_dir}/{name}")
        for name in ("confusion", "importances")
    )
    predicted_columns = [f"predicted_{level}" for level in SEVERITIES]
    classes = confusion.selectExpr(
        "'class' AS section", "string(severity) AS item", "support", *predicted_columns
    )
    features = importances.selectExpr(
        "'feature' AS section", "feature AS item", "importance", "importance_rank"
    )
    return classes.unionByName(features, allowMissingColumns=True).withColumns(
        {
            "winner": F.lit(ranking[0].candidate),
            "candidates": F.lit(len(ranking)),
            "accuracy": F.lit(ranking[0].accuracy).cast("double"),
            "macro_f1": F.lit(ranking[0].macro_f1).cast("double"),
            "runner_up_accuracy": F.lit(
                ranking[1].accuracy if ranking[1:] else None
            ).cast("double"),
        }
    )
