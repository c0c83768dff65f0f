"""Tests for threshold-scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from milepost.llm.sketches import (
    to_hex_string,
    containment,
    estimate_group_containment,
    merge_sketches,
    merge_groups,
    estimate_jaccard,
    with_sketch,
)
from tests.llm.corpora import (
    make_df,
    has_clashing_columns,
    get_physical_plan,
    generate_text,
    reference_shingles,
    with_conflicting_columns,
)


def sketch_pairs(spark, pairs, **options):
    df = make_df(spark, pairs, "a string, b string")
    for name in df.columns:
        df = with_sketch(df, text_column=name, sketch_column=name, **options)
    return df


def test_full_fraction_keeps_every_distinct_shingle(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a b c d e",
        "A b\tc\nd\x0be f",
        "É é\xa0x " * 9,
        "x " * 50,
        generate_text(0, 300),
    ]
    actual = with_sketch(make_df(spark, enumerate(texts)), fraction=1).collect()
    assert [len(row.sketch) for row in actual] == [
        len(reference_shingles(text)) for text in texts
    ]


def test_sketch_keeps_hashes_below_threshold(spark):
    docs = make_df(spark, [(1, generate_text(1, 4_000))])
    all_hashes, sketch = (
        with_sketch(docs, fraction).first().sketch for fraction in (1, 1 / 8)
    )
    assert (
        sketch
        == [hash_value for hash_value in sorted(all_hashes) if hash_value < 2**60]
        and 420 < len(sketch) < 580
    )


def test_containment_detects_excerpt_in_long_document(spark):
    page = generate_text("page", 1_000)
    book = generate_text("book", 600_000)
    half_page = " ".join(page.split()[:500])
    pairs_df = sketch_pairs(
        spark,
        [
            (page, f"{book} {page}"),
            (page, f"{book} {half_page}"),
            (page, generate_text("other", 5_000)),
        ],
    )
    a, b = F.col("a"), F.col("b")
    full_match, partial_match, no_match = pairs_df.select(
        containment(a, b), estimate_jaccard(a, b)
    ).collect()
    assert full_match[0] == 1 and full_match[1] < 0.01
    assert partial_match[0] == pytest.approx(0.5, abs=0.12) and no_match == (0, 0)


def test_empty_sketches_match_only_empty_sketches(spark):
    pairs_df = sketch_pairs(
        spark, [(None, ""), (None, "a b"), ("a b", None), ("A  b", "a b")], fraction=1
    )
    a, b = F.col("a"), F.col("b")
    actual = pairs_df.select(
        containment(a, b), estimate_jaccard(a, b), to_hex_string(a) == to_hex_string(b)
    ).collect()
    assert actual == [(1, 1, True), (0, 0, False), (0, 0, False), (1, 1, True)]


def test_short_texts_match_only_their_duplicates(spark):
    pairs = [
        (f"note {i}", other)
        for i in range(100)
        for other in (f"Note  {i}", f"memo {i}", "")
    ]
    actual = (
        sketch_pairs(spark, pairs)
        .select(estimate_jaccard(F.col("a"), F.col("b")))
        .collect()
    )
    assert [similarity for (similarity,) in actual] == [1, 0, 0] * 100


def test_short_sketches_are_unbiased_and_merge_exactly(spark):
    # Each text has four shingles, and two of the six distinct shingles in a pair are shared.
    word_lists = [[f"w{i}-{position}" for position in range(10)] for i in range(2_000)]
    pairs_df = sketch_pairs(
        spark, [(" ".join(words[:8]), " ".join(words[2:])) for words in word_lists]
    )
    a, b = F.col("a"), F.col("b")
    assert pairs_df.agg(F.avg(estimate_jaccard(a, b))).first()[0] == pytest.approx(
        2 / 6, abs=0.04
    )
    expected_df = with_sketch(
        make_df(spark, enumerate(map(" ".join, word_lists)))
    ).select("sketch")
    assert pairs_df.select(merge_sketches(a, b)).collect() == expected_df.collect()


def test_merged_sketches_equal_full_text_sketch(spark):
    words = generate_text(2, 900).split()
    halves_df = sketch_pairs(spark, [(" ".join(words[:504]), " ".join(words[500:]))])
    full_sketch = with_sketch(make_df(spark, [(1, " ".join(words))])).first().sketch
    assert (
        halves_df.select(merge_sketches(F.col("a"), F.col("b"))).first()[0]
        == full_sketch
    )


def test_group_containment_detects_text_split_across_documents(spark):
    words = generate_text(3, 800).split()
    parts = [
        ("web", " ".join(words[:404])),
        ("web", " ".join(words[400:])),
        (None, " ".join(words[:404])),
        ("x", None),
    ]
    merged_df = merge_groups(
        with_sketch(make_df(spark, parts * 2, "source string, text string")), "source"
    )
    query_df = with_sketch(make_df(spark, [(7, " ".join(words))] * 2))
    containment_by_group = {
        row.group: row.containment
        for row in estimate_group_containment(query_df, merged_df).collect()
    }
    assert containment_by_group == {"web": 1, None: pytest.approx(0.5, abs=0.15)}


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(None, generate_text(4, 99))] * 2), "sketch"
    )
    first, second = with_sketch(docs).collect()
    assert first == second and has_clashing_columns(first) and len(first.sketch) > 3
    assert with_sketch(
        docs.limit(0)
    ).collect() == [] and "Exchange" not in get_physical_plan(with_sketch(docs))


def test_invalid_utf8_does_not_fail_task(spark):
    # Synthetic input that is deliberately invalid UTF-8.
    assert (
        len(
            with_sketch(spark.sql("SELECT string(x'61ff2062') AS text"), fraction=1)
            .first()
            .sketch
        )
        == 1
    )
