"""Tests for language identification against reference n-gram profiles and on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.language import count_ngrams, detect_language, learn_profiles
from tests.builders import settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    make_df,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ne ti mo su ra",
    "bb": "sch ung ei ver ö ne",
    "cc": "да ни ко ст ра ое",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    profiles_df = learn_profiles(
        make_df(
            spark,
            [*rows, (None, "aa"), ("123", "digits"), ("xyz " * 999, None)],
            LABELLED_SCHEMA,
        ),
        100,
    )
    return make_df(spark, profiles_df.collect(), "lang string, gram int, rank int")


@pytest.mark.parametrize(
    "text", ["", "a", "ab", "Banana bandana, BANANA!", "Ölöl 42x\nдада_да"]
)
def test_counts_ngrams_of_padded_words(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in range(1, 6)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    assert sorted(count_ngrams(text)[1]) == sorted(ngram_counts.values())


def reference_top_ngrams(text, size):
    return [
        gram
        for _, gram in sorted(
            (-count, gram) for gram, count in zip(*map(list, count_ngrams(text)))
        )[:size]
    ]


def test_profile_ranks_ngrams_by_corpus_frequency(profiles):
    corpus = " ".join(generate_text(seed, 80, SYLLABLES["bb"]) for seed in range(20))
    assert [
        row.gram for row in profiles.filter("lang = 'bb'").orderBy("rank").collect()
    ] == reference_top_ngrams(corpus, 100)
    assert {row.lang for row in profiles.collect()} == set(SYLLABLES)


def test_large_profile_ranking_is_independent_of_partitioning(spark):
    text = generate_text(0, 20_000, " ".join(SYLLABLES.values()))
    with settings(spark, MANY_PARTITIONS_CONF):
        profile_rows = (
            learn_profiles(make_df(spark, [(text, "mixed")], LABELLED_SCHEMA), 1_200)
            .orderBy("rank")
            .collect()
        )
    assert [(row.rank, row.gram) for row in profile_rows] == list(
        enumerate(reference_top_ngrams(text, 1_200))
    )
    assert len(profile_rows) == 1_200


def test_score_is_derived_from_out_of_place_distance(spark, profiles):
    ranks = {(row.lang, row.gram): row.rank for row in profiles.collect()}
    texts = [
        generate_text(size, size, syllables)
        for syllables in SYLLABLES.values()
        for size in (1, 5, 300)
    ] + ["xyz"]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_ngrams = reference_top_ngrams(text, 60)
        distance, lang = min(
            (
                sum(
                    abs(ranks.get((lang, gram), rank + 100) - rank)
                    for rank, gram in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang in SYLLABLES
        )
        expected.append((doc_id, text, lang, 1 - distance / (100 * len(doc_ngrams))))
    assert_same_rows(
        detect_language(make_df(spark, enumerate(texts)), profiles, 60), expected
    )


def test_language_detection_handles_edge_cases(spark, profiles):
    mixed_language_text = f"{generate_text(0, 20_000, SYLLABLES['aa'])} {generate_text(0, 400_000, SYLLABLES['cc'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301²"),
        (None, "Verschung"),
        (None, "Verschung"),
        (4, mixed_language_text),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "lang", "score")
    actual = detect_language(docs, profiles).collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "bb", "bb", "cc"]
    assert actual[0].score == 0 and all(map(has_clashing_columns, actual))

    empty_profiles = learn_profiles(make_df(spark, [], LABELLED_SCHEMA))
    assert {
        row.lang_pred for row in detect_language(docs, empty_profiles).collect()
    } == {"und"}
    assert detect_language(docs.limit(0), profiles).isEmpty()


def test_detects_language_of_held_out_documents(spark, sample_dir):
    ground_truth_df = queries.read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.expr("avg(int(lang_pred = lang))")
    ).first()
    assert 200 < count < 300 and accuracy >= 0.98
