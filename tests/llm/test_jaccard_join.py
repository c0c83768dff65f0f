"""Tests for near-duplicate components against a brute-force pairwise comparison of shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from milepost.llm import jaccard_join, queries
from milepost.llm.frames import stored
from milepost.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_matches,
)
from tests.builders import settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    make_df,
    has_clashing_columns,
    generate_text,
    reference_shingles,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_equivalence_classes(docs, similarity):
    shingle_sets = {
        doc_id: reference_shingles(text, similarity.shingle_words)
        for doc_id, text in docs
    }
    threshold = Fraction(str(similarity.threshold))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(seed, count):
    """Generate documents through successive small word edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, i), rng.choice([1, 4, 9, 30, 80])).split()
        for i in range(15)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 3)] = generate_text(
                rng.random(), rng.randint(0, 3)
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(-5_000, 5_000), count), map(" ".join, texts)))


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of candidate pairs verified in each pass of the join."""
    counts = []
    original_verify = jaccard_join._GroupedPrefixJoin._verified

    def count_and_verify(join, pairs):
        counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._GroupedPrefixJoin, "_verified", count_and_verify)
    return counts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(0.5, 2),
        SimilarityConfig(0.9, 1),
        SimilarityConfig(1, 3),
    ],
)
def test_components_match_brute_force_reference(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_PROBES_PER_LOT", 3)
    docs = generate_near_duplicates(similarity.threshold, 500)
    expected = reference_equivalence_classes(docs, similarity)
    assert 15 < len({row[2] for row in expected}) < 450
    assert_same_rows(
        find_jaccard_components(make_df(spark, docs), similarity), expected
    )


def test_exhaustive_join_finds_all_matches_without_hub_pairs(spark, monkeypatch):
    empty_pairs_df = make_df(spark, [], "a bigint, b bigint")
    monkeypatch.setattr(
        jaccard_join._GroupedPrefixJoin, "_pairs_with_hubs", lambda join: empty_pairs_df
    )
    docs = generate_near_duplicates("no hubs", 500)
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(
            find_jaccard_components(make_df(spark, docs)),
            reference_equivalence_classes(docs, SimilarityConfig()),
        )


def test_pairs_match_brute_force_reference_over_distinct_shingle_sets(spark):
    docs = generate_near_duplicates("links", 400)
    shingle_sets = {
        doc_id: frozenset(reference_shingles(text, 2)) for doc_id, text in docs
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    expected = [
        (a, b, float(jaccard))
        for a, b in combinations(sorted(canonical_ids.values()), 2)
        if (
            jaccard := Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
        )
        >= Fraction(1, 2)
    ]
    pairs, members = find_jaccard_matches(
        make_df(spark, docs), SimilarityConfig(0.5, 2)
    )
    assert len(expected) > 30
    assert_same_rows(pairs, expected)
    assert_same_rows(
        members,
        [
            (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_matching_handles_edge_case_rows_and_empty_input(spark):
    base_text = "a b c d e f g h"
    docs = [
        (5, base_text),
        (5, base_text),
        (6, base_text.upper()),
        (None, f"{base_text} i"),
        (7, None),
        (8, ""),
    ]
    pairs, members = find_jaccard_matches(
        with_conflicting_columns(make_df(spark, docs), "jaccard")
    )
    assert pairs.collect() == [(5, None, 0.8)]
    assert_same_rows(
        members,
        [(5, 4, 5), (5, 4, 5), (6, 4, 5), (None, 5, None), (7, 0, 7), (8, 0, 8)],
    )
    assert all(df.isEmpty() for df in find_jaccard_matches(make_df(spark, [])))


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.NEAR_DUPLICATE_CLASSES_SQL).fetchall()
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_large_clusters_need_few_comparisons_per_document(spark, verified_pairs):
    original = generate_text("original", 200).split()
    passage = generate_text("passage", 85)
    near_duplicates = [
        " ".join([*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]])
        for n in range(1_500)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(n, 15, 'xa yo zu qui wex bli fro gna')}"
        for n in range(1_500)
    ]
    components_df = find_jaccard_components(
        make_df(
            spark,
            enumerate(
                near_duplicates + near_duplicates[:1] * 1_500 + overlapping_texts
            ),
        )
    )
    sizes = dict(components_df.groupBy("component_id").count().collect())
    assert (
        sizes.pop(0) == 3_000 and len(sizes) == 1_500 and sum(verified_pairs) < 15_000
    )


def test_components_handle_ties_nulls_case_and_long_texts(spark):
    base_text = "a b c d e f g h"
    long_text = generate_text("long", 150_000)
    docs = [
        (5, base_text),
        (4, f"{base_text} i"),
        (6, "É x"),
        (7, "é\tX\n"),
        (None, "é x"),
    ]
    docs += [(8, None), (9, " "), (None, "lone")]
    docs += [
        (10, long_text),
        (11, f"{long_text} more"),
        (12, f"{long_text} {generate_text('tail', 40_000)}"),
        (5, base_text),
        (5, "other text"),
    ]
    expected = [(5, 4), (4, 4), (6, 6), (7, 7), (None, 7), (8, 8), (9, 9), (None, None)]
    expected += [(10, 10), (11, 10), (12, 12), (5, 4), (5, 5)]
    assert_same_rows(
        find_jaccard_components(with_conflicting_columns(make_df(spark, docs))).drop(
            "n_shingles"
        ),
        expected,
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 100)
    docs = [
        (2, f"{text} end"),
        (1, text),
        (1, text),
        (1, "another"),
        (3, None),
        (4, None),
        (None, "lone"),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, docs), "copy", "size")
    ).collect()
    assert_same_rows([row[:2] for row in actual], docs[2:])
    assert all(map(has_clashing_columns, actual))


def test_empty_input_returns_no_components(spark):
    assert find_jaccard_components(make_df(spark, [])).isEmpty()


def test_drops_duplicate_rows_before_shuffling_text(spark):
    docs = stored(
        make_df(
            spark, [(1, "one and the same row")] * 50, "doc_id bigint, text string"
        ),
        "repeats",
    )
    deduplicated_df = drop_near_duplicates(docs)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.index("Join")
        < plan.index("Exchange hashpartitioning")
        < plan.index("row_number(), 1, Partial")
    )
    assert deduplicated_df.collect() == [(1, "one and the same row")]
