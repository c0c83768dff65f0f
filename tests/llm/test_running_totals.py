"""Tests that running totals match a single sorted pass, even with skewed keys, and that hot keys span multiple tasks."""

from collections import Counter

from pyspark.sql import functions as F

from milepost.llm import frames
from milepost.llm.frames import RunningTotals
from milepost.llm.mixing import mix_sources
from milepost.llm.packing import pack
from tests.builders import settings
from tests.llm.corpora import MANY_PARTITIONS_CONF, make_df


def test_skewed_sort_keys_preserve_order_and_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(frames, "TIED_ROWS", 20)
    uniform_rows = [
        (group, i * 2**54, 1 + i % 7) for group in ("a", None) for i in range(-400, 400)
    ]
    skewed_rows = [("a", 5, 3)] * 1_500 + [("a", 9, 2)] * 300 + [(None, 5, 1)] * 300
    rows = (
        uniform_rows
        + skewed_rows
        + [("a", sort_key, 4) for sort_key in (4, 6, 6, 8, 10)]
    )
    expected, totals = Counter(), Counter()
    for group, sort_key, weight in sorted(rows, key=lambda row: row[1]):
        expected[group, sort_key, totals[group]] += 1
        totals[group] += weight

    with settings(spark, MANY_PARTITIONS_CONF):
        running_totals = RunningTotals(
            make_df(spark, rows, "group string, draw bigint, weight bigint")
        )
        actual = (
            running_totals.per_row()
            .select("group", "draw", "before", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert Counter(row[:3] for row in actual) == expected
    assert dict(running_totals.per_group().collect()) == totals
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 5


def test_splitting_duplicate_rows_across_tasks_preserves_packing_and_mixing(
    spark, monkeypatch
):
    rows = [(i, 0, "ab"[i % 2], 1 + i % 9) for i in range(200)] + [
        (None, 0, "a", 5)
    ] * 400
    docs = make_df(
        spark, rows, "doc_id bigint, piece int, source string, length bigint"
    )

    def collect_results():
        mixed_df = mix_sources(docs, {"a": 1, "b": 1}, size_column="length").withColumn(
            "spans", F.to_json("spans")
        )
        return Counter(pack(docs, 16).collect()), Counter(mixed_df.collect())

    baseline = collect_results()
    monkeypatch.setattr(frames, "TIED_ROWS", 20)
    assert collect_results() == baseline
