"""Train and evaluate severity and clearance time models on the incident history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.learning import drift
from milepost.learning.clearance import PERCENTS, train_clearance_model
from milepost.learning.encoding import compute_feature_stats, write_vectors
from milepost.learning.evaluation import (
    Confusion,
    evaluate_alert_thresholds,
    compute_calibration,
    compute_distance_baseline_confusion,
    compute_slice_metrics,
)
from milepost.learning.examples import (
    FEATURES,
    compute_class_balance,
    is_holdout,
    filter_labelled,
    split_by_day,
)
from milepost.learning.model import PROBABILITY_COLUMNS, SeverityModel, train
from milepost.learning.search import SECONDS_OVERALL, SECONDS_PER_CANDIDATE, search
from milepost.learning.winner import save_best_model, read_best_model_report
from milepost.operators.features import build_master
from milepost.plans.common import (
    WITH_MASTER,
    build_cleaning_ctes,
    read_deliveries,
    read_master,
)
from milepost.sources.run_log import job_name
from milepost.sources.tables import write_table
from milepost.sources.workspace import new_scratch_path


def _score_holdout(master_df: DataFrame, balanced: bool = False) -> DataFrame:
    train_df, holdout_df = split_by_day(master_df)
    return train(train_df, balanced=balanced).score(holdout_df)


def train_and_save_model(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Train on all labelled history, save the model under ``output_dir`` and return its directory."""
    model_dir = f"{output_dir}/models/{job_name('history')}"
    train(filter_labelled(read_master(spark, data_dir))).save(model_dir)
    return model_dir


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity class distribution and the class weights that correct for the imbalance."""
    return compute_class_balance(read_master(spark, data_dir, "severity"))


CLASS_DISTRIBUTION_SQL = f"""{WITH_MASTER},
classes AS (SELECT severity, count(*) AS row_count, severity BETWEEN 1 AND 4 AS graded FROM master GROUP BY ALL)
SELECT severity, row_count, row_count / sum(row_count) OVER () AS share,
    CASE WHEN graded THEN sum(row_count) OVER alike / row_count / count(*) OVER alike END AS class_weight
FROM classes WINDOW alike AS (PARTITION BY graded)"""


def feature_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a label and a one-hot vector per example, and return the feature and statistics for each vector index."""
    output_dir = output_dir or new_scratch_path(spark, "encoding")
    write_vectors(filter_labelled(read_master(spark, data_dir)), output_dir)
    return compute_feature_stats(spark, output_dir)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for the distance-only severity baseline, which a useful model must beat."""
    return compute_distance_baseline_confusion(
        read_master(spark, data_dir, "severity", "start_time", "distance_mi")
    ).table(spark)


BASELINE_METRICS_SQL = f"""{WITH_MASTER},
examples AS (
    SELECT severity, CASE WHEN isfinite(distance_mi) THEN floor(distance_mi) END AS mile,
        day(start_time) IN (5, 10, 15, 20, 25, 30) AS held_out
    FROM master WHERE severity BETWEEN 1 AND 4
),
by_mile AS (
    SELECT mile, severity AS answer FROM examples WHERE NOT held_out GROUP BY mile, severity
    QUALIFY row_number() OVER (PARTITION BY mile ORDER BY count(*) DESC, severity) = 1
),
overall AS (SELECT severity FROM examples WHERE NOT held_out GROUP BY ALL ORDER BY count(*) DESC, severity LIMIT 1),
scored AS (
    SELECT severity AS actual, coalesce(answer, (SELECT * FROM overall), 1) AS answer
    FROM examples LEFT JOIN by_mile ON examples.mile IS NOT DISTINCT FROM by_mile.mile WHERE held_out
),
classes AS (
    SELECT range::INT AS severity, count(actual) AS support,
        count(*) FILTER (answer = 1) AS predicted_1, count(*) FILTER (answer = 2) AS predicted_2,
        count(*) FILTER (answer = 3) AS predicted_3, count(*) FILTER (answer = 4) AS predicted_4,
        coalesce((SELECT avg((actual = answer)::INT) FROM scored WHERE answer = range), 0) AS precision,
        coalesce(avg((actual = answer)::INT), 0) AS recall
    FROM range(1, 5) LEFT JOIN scored ON actual = range GROUP BY range
),
rated AS (SELECT *, if(recall > 0, 2 * precision * recall / (precision + recall), 0) AS f1 FROM classes)
SELECT *, (SELECT coalesce(avg((actual = answer)::INT), 0) FROM scored) AS accuracy, avg(f1) OVER () AS macro_f1
FROM rated"""


def severity_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seconds_per_candidate: float = SECONDS_PER_CANDIDATE,
    seconds_overall: float = SECONDS_OVERALL,
) -> DataFrame:
    """Evaluate ten classifiers within the time limits, save the most accurate and return the leaderboard."""
    train_df, holdout_df = split_by_day(read_master(spark, data_dir))
    result = search(
        train_df,
        holdout_df,
        seconds_per_candidate=seconds_per_candidate,
        seconds_overall=seconds_overall,
    )
    if result.finished:
        result.finished[0].model.save(
            f"{output_dir or new_scratch_path(spark, 'search')}/models/{job_name('search')}"
        )
    return result.leaderboard(spark)


def best_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search for the best model and save it with its evaluation artifacts.

    Return its correct predictions per class and its feature ranking. The result is empty if the training set
    has fewer than two classes or the holdout set is empty.
    """
    train_df, holdout_df = split_by_day(read_master(spark, data_dir))
    result = search(train_df, holdout_df)
    if not result.finished:
        raise TimeoutError("no candidate finished within the time limits")
    model_dir = (
        f"{output_dir or new_scratch_path(spark, 'search')}/models/{job_name('search')}"
    )
    save_best_model(result, holdout_df, model_dir)
    report_df = read_best_model_report(spark, model_dir)
    return (
        report_df
        if result.train_classes > 1 and result.holdout_rows
        else report_df.limit(0)
    )


def severity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted severity of each holdout incident, for error analysis."""
    output_columns = (
        "start_time",
        "start_lat",
        "start_lng",
        "distance_mi",
        "severity",
        "predicted_severity",
    )
    return _score_holdout(read_master(spark, data_dir)).select(*output_columns)


def severity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix and metrics for a model trained for overall accuracy."""
    return Confusion.of(_score_holdout(read_master(spark, data_dir))).table(spark)


def balanced_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for a class-balanced model, which trades some accuracy for recall on rare severities."""
    return Confusion.of(
        _score_holdout(read_master(spark, data_dir), balanced=True)
    ).table(spark)


def severity_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout accuracy by state, weather, daylight, hour and traffic signal, to find the weakest slices."""
    return compute_slice_metrics(_score_holdout(read_master(spark, data_dir)))


def severity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration: the observed frequency of each severity in ten equal-width predicted probability bins."""
    return compute_calibration(_score_holdout(read_master(spark, data_dir)))


def severe_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alert thresholds for the predicted probability of severity 4 on the holdout set."""
    return evaluate_alert_thresholds(_score_holdout(read_master(spark, data_dir)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 29 features by importance in a model trained on all labelled examples."""
    labelled_df = filter_labelled(read_master(spark, data_dir))
    return train(labelled_df).importances(labelled_df)


def score_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the history, save and reload the model, and write a prediction for each complete delivered record."""
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    model = SeverityModel.load(train_and_save_model(spark, data_dir, output_dir))
    scored_df = model.score_records(read_deliveries(spark, data_dir))
    output_columns = (
        "record_no",
        "id",
        "severity",
        "predicted_severity",
        *PROBABILITY_COLUMNS,
    )
    return write_table(
        scored_df.select(*output_columns), f"{output_dir}/scored_deliveries"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the deliveries and the same season in the history, to signal when to retrain."""
    return drift.compute_feature_drift(
        read_master(spark, data_dir), build_master(read_deliveries(spark, data_dir))
    )


_BINS_SQL = ", ".join(
    (
        f"if(isfinite({name}), floor({name} / {width}) + 0, NULL)::VARCHAR"
        if width
        else f"{name}::VARCHAR"
    )
    for name, width in zip(FEATURES, map(drift.BIN_WIDTHS.get, FEATURES))
)
FEATURE_DRIFT_SQL = f"""
WITH pooled AS (
    (WITH {build_cleaning_ctes("incidents")} SELECT *, false AS recent FROM master)
    UNION ALL (WITH {build_cleaning_ctes("incident_deliveries")} SELECT *, true FROM master)
),
weighted AS (
    SELECT *, if(recent, 0, count(*) FILTER (recent) OVER season / count(*) FILTER (NOT recent) OVER season) AS weight
    FROM pooled WINDOW season AS (PARTITION BY month)
),
long AS (SELECT recent, weight, unnest({list(FEATURES)}) AS feature, unnest([{_BINS_SQL}]) AS bin FROM weighted),
bins AS (
    SELECT feature, count(*) FILTER (NOT recent) AS before, count(*) FILTER (recent) AS after,
        sum(weight) / nullif(sum(sum(weight)) OVER (PARTITION BY feature), 0) AS expected_share,
        sum(count(*) FILTER (weight > 0)) OVER (PARTITION BY feature)::BIGINT AS history_rows,
        sum(after) OVER (PARTITION BY feature)::BIGINT AS recent_rows
    FROM long GROUP BY feature, bin
)
SELECT feature, history_rows, recent_rows, sum(abs(after / nullif(recent_rows, 0) - expected_share)) / 2 AS shift,
    if(history_rows > 0, sum(if(before = 0, after, 0)) / nullif(recent_rows, 0), NULL) AS unseen_share
FROM bins GROUP BY feature, history_rows, recent_rows"""


def clearance_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout incident's actual clearance time with the predicted median and 90th percentile."""
    labelled_df = read_master(spark, data_dir).filter("duration_min > 0")
    model = train_clearance_model(labelled_df.filter(~is_holdout()))
    holdout_df = labelled_df.filter(is_holdout())
    prediction_columns = [f"p{percent}_min" for percent in PERCENTS]
    scored_df = (
        model.score(holdout_df)
        if model
        else holdout_df.selectExpr(
            "*", *(f"double(NULL) {name}" for name in prediction_columns)
        )
    )
    return scored_df.select(
        "start_time",
        "start_lat",
        "start_lng",
        "severity",
        "duration_min",
        *prediction_columns,
    )
