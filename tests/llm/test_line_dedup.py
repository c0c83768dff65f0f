"""Tests for line deduplication against a brute-force reference that compares each line with every earlier one."""

import random

import pytest

from milepost.llm.line_dedup import dedup_lines
from milepost.sources.workspace import ScratchSpace
from tests.builders import settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    make_df,
    has_clashing_columns,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "Subscribe to our newsletter"
# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
AGGRESSIVE_SKEW_JOIN_CONF = MANY_PARTITIONS_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def is_within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not (left and right and max_edits):
        return max(len(left), len(right)) <= max_edits
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in [(1, 1), (1, 0), (0, 1)]
    )


def reference_line_dedup(docs, max_edits, min_chars):
    def is_duplicate(line, earlier):
        return is_within_edit_distance(
            line, earlier, max_edits if min(len(line), len(earlier)) >= min_chars else 0
        )

    seen, results = [], []
    for doc_id, text in sorted(docs):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_duplicate(line, earlier) for earlier in seen
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def generate_mutated_corpus(seed, max_base_length):
    """Generate documents whose lines are a few random edits away from shared base lines over a small alphabet."""
    rng, alphabet = random.Random(seed), "ab é😀"
    base_lines = [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_base_length)))
        for _ in range(40)
    ]

    def generate_mutated_line():
        line = rng.choice(base_lines)
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", *alphabet])
                + line[position + rng.randint(0, 1) :]
            )
        return line

    return [
        (doc_id, "\n".join(generate_mutated_line() for _ in range(6)))
        for doc_id in rng.sample(range(-99, 99), 70)
    ]


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "longest"),
    [(0, 0, 20), (1, 0, 10), (1, 8, 120), (2, 4, 24), (3, 6, 14)],
)
def test_dedup_lines_matches_brute_force_reference(
    spark, max_edits, min_chars, longest
):
    docs = generate_mutated_corpus(max_edits, longest)
    expected = reference_line_dedup(docs, max_edits, min_chars)
    assert 20 < sum(row[3] for row in expected) < 380
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(
            dedup_lines(make_df(spark, docs), max_edits, min_chars), expected
        )


def test_transposition_counts_as_two_edits_despite_shared_deletion_variant(spark):
    docs = [
        (1, f"{BOILERPLATE_LINE} ab"),
        (2, f"{BOILERPLATE_LINE} ba"),
        (3, f"{BOILERPLATE_LINE} bc"),
    ]
    assert_same_rows(
        dedup_lines(make_df(spark, docs)).select("doc_id", "n_removed"),
        [(1, 0), (2, 0), (3, 1)],
    )


def test_handles_nulls_blank_lines_and_duplicate_rows(spark):
    docs = [
        (None, f"{BOILERPLATE_LINE}!\nown"),
        (2, f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\n \r"),
        (3, None),
        (4, ""),
        (5, BOILERPLATE_LINE),
        (6, "Yes\nYet\nYes"),
    ]
    expected = [
        (None, "own", 2, 1),
        (2, f"{BOILERPLATE_LINE}\n\n \r", 4, 1),
        (3, None, 0, 0),
        (4, "", 1, 0),
        (5, "", 1, 1),
        (6, "Yes\nYet", 3, 1),
    ]
    assert_same_rows(dedup_lines(make_df(spark, docs * 2)), expected * 2)


def test_shared_line_is_kept_once_across_documents_with_same_id(spark):
    actual = dedup_lines(
        make_df(spark, [(1, f"a\n{BOILERPLATE_LINE}"), (1, f"b\n{BOILERPLATE_LINE}")])
    ).collect()
    assert sorted(row.n_removed for row in actual) == [0, 1]


def test_long_lines_and_documents_are_compared_without_truncation(spark):
    long_line = generate_text(0, 60_000)
    multiline_text = "\n".join(generate_text(i, 9) for i in range(20_000))
    docs = [
        (1, long_line),
        (2, f"{long_line[:-99]}#{long_line[-99:]}"),
        (3, f"{long_line[:-99]}###{long_line[-99:]}"),
        (4, f"{multiline_text}\n{multiline_text}."),
    ]
    actual_df = dedup_lines(make_df(spark, docs)).select("doc_id", "n_removed")
    assert_same_rows(actual_df, [(1, 0), (2, 1), (3, 0), (4, 20_000)])


def test_large_near_duplicate_cluster_avoids_pairwise_join(spark):
    # A pairwise join of these lines would produce 200 million rows.
    docs = [(i, f"{BOILERPLATE_LINE} {chr(0x4E00 + i)}") for i in range(20_000)]
    assert dedup_lines(make_df(spark, docs)).filter("n_removed = 0").select(
        "doc_id"
    ).collect() == [(0,)]


def test_templated_lines_use_skew_join_and_duplicate_rows_are_compared_once(
    spark, monkeypatch
):
    steps, original_table = {}, ScratchSpace.table

    def table_spy(scratch, df):
        steps.setdefault(df.columns[-1], (len(df.collect()), get_physical_plan(df)))
        return original_table(scratch, df)

    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    template_expr = f"concat('{BOILERPLATE_LINE} and to all our other offers, dear ', md5(string(id)))"
    text_expr = f"CASE WHEN id % 3 = 0 THEN '{BOILERPLATE_LINE}' WHEN id = 1 THEN '{BOILERPLATE_LINE}!' ELSE {template_expr} END AS text"
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        deduped_df = dedup_lines(
            spark.range(0, 3_000, numPartitions=4).selectExpr(
                "if(id % 3 = 0, 0, id) AS doc_id", text_expr
            )
        )
        assert deduped_df.filter("n_removed > 0").select("doc_id").collect() == [(1,)]
    (_, search_plan), (candidate_line_count, _) = steps["numbers"], steps["part"]
    assert "skew=true" in search_plan and candidate_line_count == 2_001


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}s")]), "n_removed"
    )
    (row,) = dedup_lines(docs).collect()
    assert has_clashing_columns(row) and (row.text, row.n_removed) == (
        BOILERPLATE_LINE,
        1,
    )
    assert dedup_lines(docs.limit(0)).isEmpty()
