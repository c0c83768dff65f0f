"""Tests for the quality and toxicity classifiers on held-out documents. The abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.linear import (
    SamplingConfig,
    count_hashed_features,
    collect_labelled_sample,
    minimize,
)
from milepost.llm.quality import (
    QualityModel,
    fit_cumulative_link,
    fit_quality,
    score_quality,
)
from milepost.llm.toxicity import ToxicityChain, fit_chain, fit_toxicity, score_toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_df,
    has_clashing_columns,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

GRADES = (1, 2, 4, 5)
RATING_SCHEMA = "doc_id bigint, grade int"
CATEGORY_SCHEMA = "doc_id bigint, insult int, threat int, severe boolean"


def make_graded_text(seed, grade):
    """Generate text for a quality grade, replacing more words with symbols at lower grades."""
    rng = random.Random(seed)
    noise_rate = {1: 0.7, 2: 0.35, 4: 0.1, 5: 0}[grade]
    return " ".join(
        "$$$" if rng.random() < noise_rate else word
        for word in generate_text(seed, 120).split()
    )


def make_abusive_text(doc_id):
    return " ".join(
        [
            generate_text(doc_id, 60),
            "Blockhead!" * (doc_id % 3 == 0),
            "or-else" * (doc_id % 4 == 0),
        ]
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = make_df(
        spark,
        [
            (doc_id, make_graded_text(doc_id, GRADES[doc_id % 4]))
            for doc_id in range(400)
        ],
    )
    return fit_quality(
        docs,
        make_df(
            spark,
            [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)],
            RATING_SCHEMA,
        ),
    )


@pytest.fixture(scope="module")
def chain(spark):
    labels = [
        (n, int(n % 3 == 0), None if n % 7 == 0 else int(n % 4 == 0), n % 12 == 0)
        for n in range(480)
    ]
    docs = make_df(
        spark, [(doc_id, make_abusive_text(doc_id)) for doc_id in range(480)]
    )
    return fit_toxicity(
        docs, make_df(spark, labels, CATEGORY_SCHEMA), ["insult", "threat", "severe"]
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 900])
    solution = minimize(
        lambda x: (1 + scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3), 60
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-2)


def test_sampling_respects_limits_and_ignores_duplicates(spark):
    docs = make_df(
        spark,
        [
            *((doc_id, generate_text(doc_id, 20)) for doc_id in range(60)),
            (60, None),
            (None, "no id"),
        ]
        * 2,
    )
    ratings = make_df(
        spark,
        [*((doc_id, doc_id) for doc_id in range(10, 99)), (0, None), (None, 1)] * 2,
        RATING_SCHEMA,
    )

    def collect_sample(df, **limits):
        counts, labels = collect_labelled_sample(
            df, ratings, ["grade"], SamplingConfig(**limits), "doc_id", "text"
        )
        return labels[:, 0].tolist(), len(counts.values)

    assert sorted(collect_sample(docs)[0]) == list(range(10, 60))
    sampled, _ = collect_sample(docs, max_documents=20)
    assert (
        19 <= len(sampled) <= 20
        and collect_sample(docs.repartition(5), max_documents=20)[0] == sampled
    )
    assert 400 < collect_sample(docs, max_entries=500)[1] <= 500


def test_thresholds_match_grade_distribution_with_uninformative_features():
    counts = count_hashed_features(pa.array(["same words"] * 100))
    model = fit_cumulative_link(counts, np.repeat([0.0, 1, 2, 3], [10, 20, 30, 40]))
    assert model.tails(counts)[0] == pytest.approx([1, 0.9, 0.7, 0.4], abs=0.01)


def test_quality_model_predicts_held_out_grades(spark, quality_model):
    assert (
        quality_model.grades.tolist() == list(GRADES)
        and (np.diff(quality_model.thresholds) > 0).all()
    )
    rows = [
        (grade, make_graded_text(1_000 + i, grade))
        for i, grade in enumerate(GRADES * 50)
    ]
    docs = make_df(spark, rows, "grade int, text string")
    predictions = score_quality(docs, quality_model, min_grade=3).collect()
    assert np.mean([abs(row.expected_grade - row.grade) for row in predictions]) < 0.2
    assert np.mean([row.keep == (row.grade >= 3) for row in predictions]) >= 0.97


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    rows = [
        (1, None),
        (2, " \n"),
        (None, generate_text(1, 99)),
        (None, generate_text(1, 99)),
        (3, generate_text(2, 9_999) + " $$$" * 600_000),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "keep")
    result_df = score_quality(docs, quality_model, min_grade=2)
    actual = result_df.collect()
    assert [row.keep for row in actual] == [False, False, True, True, False] and actual[
        2
    ] == actual[3]
    assert (actual[0].expected_grade, actual[0].tail_probability) == (1, 0) and all(
        map(has_clashing_columns, actual)
    )
    assert score_quality(
        docs.limit(0), quality_model, 2
    ).isEmpty() and "Exchange" not in get_physical_plan(result_df)

    for ratings, expected in [([], (None, None, True)), ([(3, 4)], (4, 1, True))]:
        scored_df = score_quality(
            docs.limit(3),
            fit_quality(docs, make_df(spark, ratings, RATING_SCHEMA)),
            min_grade=2,
        )
        assert set(
            scored_df.select("expected_grade", "tail_probability", "keep").collect()
        ) == {expected}


def test_toxicity_chain_predicts_held_out_categories(spark, chain):
    scored_df = score_toxicity(
        make_df(
            spark, [(doc_id, make_abusive_text(doc_id)) for doc_id in range(480, 720)]
        ),
        chain,
    )
    for row in scored_df.collect():
        assert (row.is_insult, row.is_threat, row.is_severe) == tuple(
            row.doc_id % divisor == 0 for divisor in (3, 4, 12)
        )
    assert (chain.links[2].chain_weights > 0).all()


def test_chain_does_not_rely_on_overfitted_upstream_predictions(monkeypatch):
    monkeypatch.setattr("milepost.llm.toxicity._HALF_TRUSTED_EVIDENCE", 0)
    counts = count_hashed_features(
        pa.array([" ".join(f"{doc_id}x{i}" for i in range(5)) for doc_id in range(200)])
    )
    random_labels = np.random.default_rng(0).integers(0, 2, 200).astype(float)
    model = fit_chain(counts, {"first": random_labels, "second": random_labels})
    assert ((model.probabilities(counts)[:, 0] > 0.5) == random_labels).all()
    assert model.links[1].chain_weights[0] < 0.1


def test_toxicity_scoring_handles_edge_cases(spark, chain):
    long_text = generate_text(0, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "blockhead"),
        (None, "blockhead"),
        (3, long_text),
        (4, f"{long_text} blockhead blockhead"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "is_insult")
    actual = score_toxicity(docs, chain).collect()
    assert [row.is_insult for row in actual] == [False, False, True, True, False, True]
    assert actual[0].insult_probability == 0 and all(map(has_clashing_columns, actual))
    assert score_toxicity(docs.limit(0), chain).isEmpty()

    untrained_chain = fit_toxicity(
        docs, make_df(spark, [], CATEGORY_SCHEMA), ["insult", "threat"]
    )
    assert {
        row.threat_probability
        for row in score_toxicity(docs.limit(4), untrained_chain).collect()
    } == {0}


def test_reloaded_models_produce_same_scores(spark, quality_model, chain, tmp_path):
    docs = make_df(spark, [(doc_id, make_abusive_text(doc_id)) for doc_id in range(12)])
    quality_model.save(spark, f"{tmp_path}/quality")
    chain.save(spark, f"{tmp_path}/chain")
    loaded = QualityModel.load(spark, f"{tmp_path}/quality"), ToxicityChain.load(
        spark, f"{tmp_path}/chain"
    )
    assert_same_rows(
        score_quality(docs, loaded[0], 3), score_quality(docs, quality_model, 3)
    )
    assert_same_rows(score_toxicity(docs, loaded[1]), score_toxicity(docs, chain))


def test_classifiers_meet_accuracy_targets_on_held_out_sample(spark, large_sample_dir):
    docs, labels = (
        queries.read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 != 0")
    test_labels = labels.filter("doc_id % 4 = 0")
    scored_df = score_toxicity(
        queries.grade_documents(docs, train_labels),
        fit_toxicity(docs, train_labels, ["toxic"]),
    )
    metrics_df = scored_df.join(test_labels, "doc_id").agg(
        F.expr("avg(int(keep)) FILTER (WHERE quality = 1 AND toxic = 0) AS clean_kept"),
        F.expr("avg(int(keep)) FILTER (WHERE quality = 0) AS junk_kept"),
        F.expr("avg(int(is_toxic)) FILTER (WHERE toxic = 1) AS caught"),
        F.expr("avg(int(is_toxic)) FILTER (WHERE toxic = 0) AS wronged"),
    )
    clean_retention, low_quality_retention, recall, false_positive_rate = (
        metrics_df.first()
    )
    assert (
        clean_retention >= 0.995
        and low_quality_retention <= 0.05
        and recall >= 0.9
        and false_positive_rate <= 0.005
    )
