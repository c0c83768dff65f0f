"""Tests for feature encoding and for severity model training, selection, evaluation and scoring."""

import time
from collections import Counter

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import functions as F

from milepost.jobs.training import run_training
from milepost.learning.drift import compute_feature_drift
from milepost.learning.encoding import (
    compute_feature_stats,
    read_feature_index,
    read_vectors,
    write_vectors,
)
from milepost.learning.evaluation import (
    Confusion,
    evaluate_alert_thresholds,
    compute_calibration,
    compute_slice_metrics,
)
from milepost.learning.examples import FEATURES, is_holdout, split_by_day
from milepost.learning.model import PROBABILITY_COLUMNS, SeverityModel, train
from milepost.learning.search import search, time_limit
from milepost.plans import models
from milepost.plans.common import read_deliveries, read_master
from milepost.plans.streams import stream_severity_scoring
from milepost.schema import DELIVERY_SCHEMA
from milepost.sources.replay import write_stream_input
from milepost.sources.run_log import SUCCESS, read_runs
from milepost.streaming.feeds import predictions_writer, read_predictions
from milepost.streaming.runner import drain, read_file_stream
from tests.builders import (
    INF,
    NAN,
    BASE_TIME,
    make_delivery_record,
    deliveries,
    make_distinct_reports,
    master,
    write_reports_csv,
    make_report,
    table,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return split_by_day(read_master(spark, odd_dir))


@pytest.fixture(scope="module")
def model(examples):
    return train(examples[0])


def make_separable_reports(rows_per_class):
    """Return reports whose severity is fully determined by distance."""
    return make_distinct_reports(
        rows_per_class, severity=1, distance_mi=0.0
    ) + make_distinct_reports(rows_per_class, severity=4, distance_mi=5.0)


def test_feature_vectors_decode_to_input_values(spark, tmp_path):
    edge_case = make_report(
        severity=4,
        state=None,
        wind_direction="",
        distance_mi=NAN,
        temperature_f=INF,
        bump=True,
        stop=None,
    )
    master_df = master(spark, [make_report(), make_report(state="aa"), edge_case])
    write_vectors(master_df, str(tmp_path))
    feature_index = read_feature_index(spark, str(tmp_path)).collect()
    feature_by_position = {
        row.position: (row.source_column, row.category) for row in feature_index
    }
    assert sorted(feature_by_position) == list(range(25 + 3 + 2 + 1 + 1))

    vector = read_vectors(spark, str(tmp_path)).filter("label = 4").first().features
    decoded = {
        feature_by_position[position]: value
        for position, value in enumerate(vector.toArray())
    }
    assert [decoded["state", category] for category in (None, "AA", "aa")] == [1, 0, 0]
    assert decoded["wind_direction", ""] == 1
    numeric_columns = (
        "distance_mi",
        "temperature_f",
        "bump",
        "stop",
        "start_lng",
        "hour",
    )
    assert [decoded[name, None] for name in numeric_columns] == [0, 0, 1, 0, -100, 12]

    statistics = {
        row[:2]: row[3:]
        for row in compute_feature_stats(spark, str(tmp_path)).collect()
    }
    assert statistics["distance_mi", None] == (
        2,
        pytest.approx(0.5 / 3),
    ) and statistics["stop", None] == (0, 0)


def test_metrics_are_computed_from_confusion_matrix(spark):
    metrics_df = Confusion(Counter({(2, 2): 6, (2, 4): 2, (4, 4): 1, (4, 2): 1})).table(
        spark
    )
    expected = [
        (1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.7, 0.3),
        (2, 8, 0, 6, 0, 2, 6 / 7, 0.75, 0.8, 0.7, 0.3),
        (3, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.7, 0.3),
        (4, 2, 0, 1, 0, 1, 1 / 3, 0.5, 0.4, 0.7, 0.3),
    ]
    assert_same_rows(metrics_df, expected)


def test_model_beats_majority_class_baseline_on_holdout(examples, model):
    confusion = Confusion.of(model.score(examples[1]))
    assert confusion.counts.total() == examples[1].count()
    assert confusion.accuracy > confusion.support(2) / confusion.counts.total() + 0.01


def test_balanced_model_recalls_minority_classes(spark, sample_dir):
    recalls = [
        row.recall
        for row in models.balanced_severity_model(spark, sample_dir).collect()
    ]
    assert sum(recalls) / 4 >= 0.45 and recalls[3] >= 0.3


def test_every_holdout_incident_gets_a_prediction(spark, odd_dir, examples):
    predictions_df = models.severity_predictions(spark, odd_dir)
    assert_same_rows(
        predictions_df.drop("predicted_severity"),
        examples[1].select(predictions_df.columns[:-1]),
    )
    assert {row.predicted_severity for row in predictions_df.collect()} <= {1, 2, 3, 4}


def test_feature_importance_ranks_distance_first_and_is_zero_for_constants(
    spark, examples, model
):
    importances = model.importances(examples[1]).collect()
    assert sorted(row.feature for row in importances) == sorted(FEATURES)
    assert importances[0].feature == "distance_mi" and sum(
        row.importance for row in importances
    ) == pytest.approx(1)
    master_df = master(spark, make_separable_reports(50))
    for classifier in (DecisionTreeClassifier(), LogisticRegression(maxIter=5)):
        assert train(master_df, classifier).importances(master_df).filter(
            "importance > 0"
        ).collect() == [("distance_mi", 1.0, 1)]


def test_saved_model_distinguishes_high_cardinality_categories_in_streaming(
    spark, tmp_path
):
    wind_directions = ["W", "WNW", None, "", *(f"wind {i}" for i in range(10_000))]
    records = [
        make_delivery_record(0, n, wind_direction=direction, severity=1 + n % 2 * 3)
        for n, direction in enumerate(wind_directions)
    ]
    train(master(spark, records)).save(f"{tmp_path}/model")
    write_stream_input(
        deliveries(
            spark, [*records, make_delivery_record(0, -1, wind_direction="unseen")]
        ),
        f"{tmp_path}/arrivals",
    )
    stream_df = read_file_stream(spark, f"{tmp_path}/arrivals", DELIVERY_SCHEMA)
    drain(spark, predictions_writer(stream_df, f"{tmp_path}/out", f"{tmp_path}/model"))
    predictions_df = read_predictions(spark, f"{tmp_path}/out")
    counts_df = predictions_df.selectExpr(
        "count(*)", "count_if(severity = predicted_severity)"
    )
    assert counts_df.first() == (len(wind_directions) + 1, len(wind_directions))


def test_severity_models_meet_recall_and_accuracy_targets_on_large_sample(
    spark, large_sample_dir
):
    recalls = [
        row.recall
        for row in models.balanced_severity_model(spark, large_sample_dir).collect()
    ]
    assert sum(recalls) / 4 >= 0.5 and recalls[3] >= 0.5
    labelled_df = models.score_deliveries(spark, large_sample_dir).filter(
        "severity BETWEEN 1 AND 4"
    )
    assert (
        labelled_df.filter("severity = predicted_severity").count()
        > labelled_df.filter("severity = 2").count()
    )


def test_clearance_time_quantiles_have_expected_holdout_coverage(
    spark, large_sample_dir
):
    durations_df = read_master(
        spark, large_sample_dir, "start_time", "duration_min"
    ).filter("duration_min > 0")
    (median,) = durations_df.filter(~is_holdout()).agg(F.median("duration_min")).first()
    metrics_df = models.clearance_time_model(spark, large_sample_dir).selectExpr(
        "count_if(p50_min > 0 AND p50_min <= p90_min) AS answered",
        "avg(int(duration_min <= p50_min)) AS half",
        "avg(int(duration_min <= p90_min)) AS most",
        f"avg(abs(duration_min - {median})) - avg(abs(duration_min - p50_min)) AS minutes_gained",
    )
    valid_count, p50_coverage, p90_coverage, mae_improvement = metrics_df.first()
    assert valid_count == durations_df.filter(is_holdout()).count()
    assert (
        0.45 <= p50_coverage <= 0.55
        and 0.85 <= p90_coverage <= 0.95
        and mae_improvement > 0
    )


def test_best_model_report_matches_leaderboard_metrics(spark, sample_dir, tmp_path):
    rows = models.best_model_report(spark, sample_dir, str(tmp_path)).collect()
    class_rows = {row.item: row for row in rows if row.section == "class"}
    correct_count = sum(
        row[f"predicted_{severity}"] for severity, row in class_rows.items()
    )
    assert len(rows) == 33 and correct_count > class_rows["2"].support
    assert (
        rows[0].accuracy
        == correct_count / sum(row.support for row in class_rows.values())
        >= rows[0].runner_up_accuracy
    )
    assert next(row.importance_rank for row in rows if row.item == "distance_mi") <= 3


def test_reloaded_model_gives_same_predictions_without_labels(
    spark, odd_dir, model, tmp_path
):
    def collect_predictions(severity_model, df):
        return (
            severity_model.score_records(df)
            .select("record_no", "predicted_severity", *PROBABILITY_COLUMNS)
            .collect()
        )

    model.save(str(tmp_path / "model"))
    deliveries_df = read_deliveries(spark, odd_dir)
    unlabelled_df = deliveries_df.withColumn("severity", F.lit(None).cast("int"))
    reloaded_predictions = collect_predictions(
        SeverityModel.load(str(tmp_path / "model")), unlabelled_df
    )
    assert_same_rows(reloaded_predictions, collect_predictions(model, deliveries_df))
    for _, predicted, *probs in reloaded_predictions:
        assert (
            min(probs) >= 0
            and sum(probs) == pytest.approx(1)
            and predicted == probs.index(max(probs)) + 1
        )


def test_model_trained_on_single_class_predicts_that_class(spark):
    master_df = master(spark, make_distinct_reports(3, severity=3))
    assert train(master_df).score(master_df).select(
        "predicted_severity", *PROBABILITY_COLUMNS
    ).first() == (3, 0, 0, 1, 0)


def test_stream_and_batch_predictions_agree(spark, sample_dir):
    scored_df = models.score_deliveries(spark, sample_dir)
    count_exprs = (
        "count(*)",
        "count_if(severity = predicted_severity)",
        "count_if(severity = 2)",
    )
    batch_counts = scored_df.selectExpr(*count_exprs).first()
    per_delivery_df = stream_severity_scoring(spark, sample_dir, waves=3)
    assert (
        per_delivery_df.groupBy()
        .sum("scored_rows", "correct_rows", "baseline_correct_rows")
        .first()
        == batch_counts
    )


def test_search_ranks_ten_candidates_and_saves_best_model(
    spark, odd_dir, examples, tmp_path
):
    leaderboard = models.severity_model_search(spark, odd_dir, str(tmp_path)).collect()
    accuracies = [row.accuracy for row in leaderboard]
    assert [row.model_rank for row in leaderboard] == list(
        range(1, 11)
    ) and accuracies == sorted(accuracies, reverse=True)
    assert (leaderboard[0].train_rows, leaderboard[0].holdout_rows) == (
        examples[0].count(),
        examples[1].count(),
    )
    (model_dir,) = (tmp_path / "models").iterdir()
    assert (
        Confusion.of(SeverityModel.load(str(model_dir)).score(examples[1])).accuracy
        == accuracies[0]
    )


def test_timed_out_candidate_ranks_last(spark):
    class HangingClassifier(LogisticRegression):
        def _fit(self, dataset):
            while True:
                dataset.count()

    master_df = master(spark, make_separable_reports(30))
    result = search(
        master_df,
        master_df,
        {"endless": HangingClassifier(), "tree": DecisionTreeClassifier()},
        seconds_per_candidate=15,
    )
    assert [(trial.candidate, trial.accuracy) for trial in result.trials] == [
        ("tree", 1.0),
        ("endless", None),
    ]
    assert not search(master_df, master_df, seconds_overall=0).finished


def test_overall_timeout_includes_data_preparation(spark):
    template_row = master(spark, [make_report()]).first().asDict()
    slow_df = spark.range(10**13, numPartitions=10**4).filter("xxhash64(id) = 0")
    examples_df = slow_df.withColumns(
        {name: F.lit(template_row[name]) for name in ("severity", *FEATURES)}
    )
    start_time = time.monotonic()
    assert (
        not search(examples_df, examples_df, seconds_overall=1).finished
        and time.monotonic() - start_time < 30
    )


def test_max_fit_rows_limits_only_fitting(spark):
    class RowCountingClassifier(DecisionTreeClassifier):
        def _fit(self, dataset):
            fit_row_counts.append(dataset.count())
            return super()._fit(dataset)

    fit_row_counts = []
    master_df = master(spark, make_separable_reports(500))
    result = search(
        master_df, master_df, {"tree": RowCountingClassifier()}, max_fit_rows=100
    )
    assert 60 < fit_row_counts[0] < 140 and (
        result.train_rows,
        result.holdout_rows,
    ) == (1_000, 1_000)
    assert result.finished[0].accuracy == 1


def test_time_limit_cancels_running_job(spark):
    start_time = time.monotonic()
    with pytest.raises(TimeoutError), time_limit(spark, 1):
        spark.range(10**13, numPartitions=10**4).selectExpr(
            "max(xxhash64(id))"
        ).collect()
    assert time.monotonic() - start_time < 30


def test_training_job_saves_model_to_path_in_run_log(spark, tmp_path):
    write_reports_csv(
        tmp_path / "landing/a.csv",
        make_separable_reports(600) + [make_report(severity=None)],
    )
    result = run_training(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert (result.status, result.ml_ready_rows, result.labelled_rows) == (
        SUCCESS,
        1_201,
        1_200,
    )
    assert 180 <= result.holdout_rows <= 300 and result.candidates == 10
    assert result.accuracy == 1 > result.baseline_accuracy

    saved_model = SeverityModel.load(
        read_runs(spark, str(tmp_path / "out")).first().details["model_dir"]
    )
    assert (
        saved_model.score_records(table(spark, [make_report(distance_mi=6.0)]))
        .first()
        .predicted_severity
        == 4
    )


def make_scored_df(spark, probs_and_severities):
    columns = [*PROBABILITY_COLUMNS, "severity"]
    records = [
        dict(zip(columns, [0.0, 1 - prob, 0.0, prob, severity]))
        for prob, severity in probs_and_severities
    ]
    return table(
        spark,
        records,
        ", ".join(
            ["severity int", *(f"{name} double" for name in PROBABILITY_COLUMNS)]
        ),
    )


def test_slice_metrics_count_errors_by_value_and_direction(spark):
    master_df = master(
        spark,
        [make_report(severity=severity) for severity in (1, 2, 3, None)]
        + [make_report(severity=4, state=None)],
    )
    scored_df = master_df.selectExpr(
        "*", "3 AS predicted_severity", "4 AS baseline_severity"
    )
    expected_by_state = [
        ("state", "AA", 3, 1 / 3, 0.0, 0, 2),
        ("state", None, 1, 0.0, 1.0, 1, 0),
    ]
    assert_same_rows(
        compute_slice_metrics(scored_df, ["state", "hour"]),
        [*expected_by_state, ("hour", "12", 4, 0.25, 0.25, 1, 2)],
    )


def test_calibration_compares_probabilities_with_outcomes(spark):
    scored_df = make_scored_df(
        spark, [(0.25, 2), (0.25, 2), (0.25, 4), (1.0, 4), (0.5, None)]
    )
    assert_same_rows(
        compute_calibration(scored_df).filter("severity = 4"),
        [(4, 0.2, 3, 0.25, 1 / 3), (4, 0.9, 1, 1.0, 1.0)],
    )


def test_higher_alert_threshold_trades_recall_for_precision(spark):
    scored_df = make_scored_df(
        spark, [(0.1, 2), (0.25, 4), (0.3, 2), (0.6, 4), (0.9, None)]
    )
    expected = [
        (0.0, 4, 2, 0, 0.5, 1.0),
        (0.25, 3, 2, 0, 2 / 3, 1.0),
        (0.5, 1, 1, 1, 1.0, 0.5),
        (0.75, 0, 0, 2, None, 0.0),
    ]
    assert_same_rows(evaluate_alert_thresholds(scored_df, steps=4), expected)


def test_drift_is_fraction_of_rows_that_changed_bins(spark):
    history_df = master(spark, make_distinct_reports(8))
    recent_df = master(
        spark,
        make_distinct_reports(3, temperature_f=79.0)
        + [make_report(state="BB", temperature_f=80.0)],
    )
    drift_df = compute_feature_drift(history_df, recent_df).filter("shift > 0")
    assert_same_rows(
        drift_df, [("state", 8, 4, 0.25, 0.25), ("temperature_f", 8, 4, 0.25, 0.25)]
    )


def test_seasonal_variation_is_not_reported_as_drift(spark):
    summer = make_report(temperature_f=90.0)
    winter = make_report(start_time=BASE_TIME.replace(month=1), temperature_f=20.0)
    recent = make_report(start_time=BASE_TIME.replace(year=2027), temperature_f=91.0)
    drift_df = compute_feature_drift(
        master(spark, [summer, winter]), master(spark, [recent])
    )
    assert drift_df.drop("feature").distinct().collect() == [(1, 1, 0, 0)]
