"""Tests for source mixing against a reference that allocates blocks one at a time."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_sources,
    extract_mixed_texts,
    allocate_sainte_lague,
)
from milepost.llm.words import word_count
from tests import builders
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    make_df,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
    write_tables,
)

SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = {"web": 1, "books": 5, None: 2, "code": 40}
RECIPE = MixConfig(block_tokens=50, shards=5)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["web"] * 12 + ["books"] * 3 + [None, None, "code", "unwanted"]
    return make_df(
        spark,
        [(doc_id, rng.choice(sources), rng.randrange(200)) for doc_id in range(600)],
        SIZE_SCHEMA,
    )


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(docs, WEIGHTS, RECIPE).collect()


def reference_apportionment(votes, limits, seats):
    """Return the index of the party that wins each successive seat under capped Sainte-Lague apportionment."""
    seat_counts, winners = [0] * len(votes), []
    for _ in range(seats):
        eligible = [
            party for party, limit in enumerate(limits) if seat_counts[party] < limit
        ]
        winners.append(
            max(
                eligible,
                key=lambda party: Fraction(votes[party]) / (2 * seat_counts[party] + 1),
            )
        )
        seat_counts[winners[-1]] += 1
    return winners


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 25)), min_size=1, max_size=7),
    st.integers(0, 80),
)
def test_sainte_lague_matches_highest_quotient_reference(parties, seats):
    votes, limits = zip(*parties)
    seats = min(seats, sum(limits))
    expected = np.bincount(
        np.array(reference_apportionment(votes, limits, seats), int),
        minlength=len(votes),
    )
    assert (
        allocate_sainte_lague(np.array(votes, float), np.array(limits), seats).tolist()
        == expected.tolist()
    )


def test_excess_over_cap_is_redistributed():
    shares = allocate_capped_shares(
        100, np.array([5.0, 3, 1, 1, 0]), np.array([10, 40, 99, 99, 99])
    )
    assert shares.tolist() == [10, 40, 25, 25, 0]
    assert allocate_capped_shares(
        100, np.array([1.0, 0]), np.array([30, 99])
    ).tolist() == [30, 0]


def test_sampled_tokens_match_source_targets_within_block_tolerance(mixed):
    sampled_tokens = Counter()
    targets = {row.source: (row.target, row.source_size) for row in mixed}
    for row in mixed:
        sampled_tokens[row.source] += row.taken
        positions = [
            (span.epoch, span.start + offset)
            for span in row.spans
            for offset in range(span.length)
        ]
        assert row.taken == len(set(positions)) and all(
            epoch < 3 and 0 <= position < row.size for epoch, position in positions
        )
    assert targets["unwanted"][0] == 0 and targets["code"][0] == 3 * targets["code"][1]
    assert sum(target for target, _ in targets.values()) == pytest.approx(
        sum(row.size for row in mixed)
    )
    assert all(
        abs(sampled_tokens[source] - target) <= 1.5 * RECIPE.block_tokens
        for source, (target, _) in targets.items()
    )


def test_blocks_are_full_and_shards_match_quotas(mixed):
    blocks = defaultdict(list)
    for row in mixed:
        for span in row.spans:
            blocks[span.shard, row.source, span.seat] += range(
                span.offset, span.offset + span.length
            )
    assert all(
        sorted(positions) == list(range(RECIPE.block_tokens))
        for positions in blocks.values()
    )

    sources = list({row.source: row for row in mixed if row.target}.values())
    limits = [3 * row.source_size // RECIPE.block_tokens for row in sources]
    block_sources = reference_apportionment(
        [row.target for row in sources], limits, len(blocks)
    )
    boundaries = [
        len(blocks) * shard // RECIPE.shards for shard in range(RECIPE.shards + 1)
    ]
    shards = enumerate(
        block_sources[start:end] for start, end in zip(boundaries, boundaries[1:])
    )
    quotas = Counter(
        (shard, sources[index].source)
        for shard, source_indices in shards
        for index in source_indices
    )
    assert Counter(block[:2] for block in blocks) == quotas


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, mixed):
    with builders.settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(mix_sources(docs.repartition(7), WEIGHTS, RECIPE), mixed)
    reseeded = mix_sources(
        docs, WEIGHTS, MixConfig(block_tokens=50, shards=5, seed=1)
    ).collect()
    assert {row.doc_id: row.taken for row in reseeded} != {
        row.doc_id: row.taken for row in mixed
    }


def test_extracted_texts_match_sampled_spans(spark):
    texts = [
        (0, "a", generate_text(0, 120_000)),
        (1, "a", None),
        (2, "b", f" {generate_text(2, 40)}\n\nend"),
        (3, "b", ""),
    ]
    sized_df = make_df(
        spark, texts, "doc_id bigint, source string, text string"
    ).withColumn("size", word_count("text"))
    mixed_df = mix_sources(
        sized_df, {"a": 1, "b": 1}, MixConfig(volume=0.5, block_tokens=41)
    )
    spans = {row.doc_id: row.spans for row in mixed_df.collect()}
    actual = extract_mixed_texts(mixed_df).collect()

    assert sorted((row.doc_id, row.epoch) for row in actual) == [
        (0, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    for row in actual:
        words = split_on_whitespace(texts[row.doc_id][2])
        segments = [
            words[span.start : span.start + span.length]
            for span in spans[row.doc_id]
            if span.epoch == row.epoch
        ]
        assert split_on_whitespace(row.text) == [
            word for segment in segments for word in segment
        ]
        assert row.doc_id == 0 or row.text == texts[2][2]


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, None, 10),
        (None, None, 10),
        (1, "a", None),
        (2, "a", -4),
        (3, "b", 20),
        (3, "b", 20),
    ]
    df = with_conflicting_columns(make_df(spark, rows, SIZE_SCHEMA), "taken", "seats")
    actual = mix_sources(df, {None: 1, "a": 1}, MixConfig(block_tokens=1)).collect()
    expected = (
        [(None, 20, 60.0, 30)] * 2
        + [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
        + [(3, 40, 0.0, 0)] * 2
    )
    assert_same_rows(
        [(row.doc_id, row.source_size, row.target, row.taken) for row in actual],
        expected,
    )
    assert (
        all(map(has_clashing_columns, actual))
        and mix_sources(df.limit(0), WEIGHTS).isEmpty()
    )


def test_source_mix_assigns_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    word_counts = {"é": 3_000, None: 4_000, "Z": 100, "a": 3_000, "b": 200}
    rows = [
        (doc_id, generate_text(0, count), None, source, None)
        for doc_id, (source, count) in enumerate(word_counts.items())
    ]
    actual = queries.source_mix(
        spark, write_tables(spark, tmp_path, documents=rows)
    ).collect()
    expected = {
        "Z": 300,
        "a": 9_400 * 2 / 9,
        "b": 600,
        "é": 9_400 * 5 / 9,
        None: 9_400 * 2 / 9,
    }
    assert {row.source: row.target for row in actual} == pytest.approx(expected)
