"""Tests for tokenization and sequence packing against whole-text tokenization and sequential best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import queries
from milepost.llm.packing import assemble_sequences, pack, plan_slots
from milepost.llm.tokenization import ID_TYPE, tokenize_into_chunks
from tests import builders
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    make_df,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from ``(sequence, offset, length)`` tuples, asserting no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_best_fit_reference(lengths):
    placements = [
        (
            slots.first_sequence + sequence,
            slots.first_offset + position * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 24)
        for sequence, position in (
            divmod(rank, slots.per_sequence)
            for rank in range(slots.end_rank - slots.first_rank)
        )
    ]
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, 24)


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = {
        length: random.Random(length).randrange(2 * 10**9) for length in range(1, 1_025)
    }
    assert len(plan_slots(histogram, 1_024)) < 10_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_whole_text_token_ids(spark, name):
    rng = random.Random(0)
    whitespace = " \n" * 3 + "\t\r\x0b\x1c\x85\xa0\u2028\u3000"
    symbols = ".,'!_ªµ×é漢😀\u0301"
    fragments = [
        *whitespace,
        *symbols,
        "'s",
        "'ll",
        "word",
        "It",
        "42",
        "<|endoftext|>",
    ]
    texts = [None, "", generate_text(0, 50_000)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(4_000)
    ]
    actual_ids = defaultdict(list)
    for row in sorted(
        tokenize_into_chunks(
            make_df(spark, enumerate(texts)), get_tokenizer_path(name), 2, 16
        ).collect()
    ):
        assert row.start == len(actual_ids[row.doc_id]) and (
            row.length == 16 if row.piece else 1 <= row.length <= 16
        )
        actual_ids[row.doc_id] += np.frombuffer(row.ids, ID_TYPE).tolist()
    assert list(actual_ids.values()) == reference_token_ids(
        get_tokenizer_path(name), texts
    )


def test_layout_is_independent_of_partitioning(spark):
    lengths = [
        64 if i % 3 == 0 else random.Random(i).randint(1, 64) for i in range(1_500)
    ]
    chunks_df = make_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    packed = pack(chunks_df, 64).collect()
    assert get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed
    ) == reference_best_fit(lengths, 64)
    with builders.settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(pack(chunks_df.repartition(7), 64), packed)


def test_sequences_include_duplicate_and_null_rows(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, generate_text(1, 9)), (None, "no id"), (2, None)] * 3),
        "piece",
        "length",
    )
    chunks_df = with_conflicting_columns(
        tokenize_into_chunks(docs, get_tokenizer_path(), 2, 8), "offset"
    )
    packed_df = pack(chunks_df, 8)
    assert all(map(has_clashing_columns, packed_df.collect()))

    unpacked = []
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 32
        end_offsets = np.cumsum(sequence.lengths) * 4
        unpacked += [
            (bytes(sequence.ids[start:end]),)
            for start, end in zip([0, *end_offsets], end_offsets)
        ]
    assert_same_rows(unpacked, [(bytes(row.ids),) for row in chunks_df.collect()])


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(make_df(spark, [(1, 0, 3), (2, 0, length)], PIECE_SCHEMA), 8)


def test_handles_empty_input(spark):
    assert pack(
        tokenize_into_chunks(make_df(spark, []), get_tokenizer_path(), 2, 8), 8
    ).isEmpty()


def test_sample_corpus_packs_with_high_utilization(spark, sample_dir):
    docs = sorted(queries.read_corpus_table(spark, sample_dir, "documents").collect())
    token_ids = dict(
        zip(
            (doc.doc_id for doc in docs),
            reference_token_ids(get_tokenizer_path(), [doc.text for doc in docs]),
        )
    )
    layout = queries.packing_layout(spark, sample_dir).collect()
    for row in layout:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in layout
    )
    assert max(sequence_lengths) <= 1_024 and sum(map(len, token_ids.values())) == sum(
        sequence_lengths
    ) > 0.99 * 1_024 * len(sequence_lengths)
