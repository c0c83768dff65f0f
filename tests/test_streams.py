"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from milepost.cli import main
from milepost.jobs.publish import read_dataset, read_summaries
from milepost.operators.summaries import SUMMARIES, union_summaries
from milepost.plans.common import COMPLETE_SQL, KEPT_SQL
from milepost.plans.streams import stream_bounded_dedup
from milepost.schema import DELIVERY_SCHEMA, STORAGE_EVENT_SCHEMA
from milepost.sources.csv_datasets import write_csv
from milepost.sources.replay import write_stream_input
from milepost.streaming import feeds, triggers
from milepost.streaming.runner import drain, read_file_stream
from tests.builders import (
    NAN,
    BASE_TIME,
    get_data_file_mtimes,
    make_delivery_record,
    deliveries,
    make_distinct_reports,
    master,
    table,
)
from tests.comparison import assert_same_rows, run_sql

RECORDS = [
    *(
        make_delivery_record(n % 3, n) | row
        for n, row in enumerate(make_distinct_reports(22))
    ),
    *(
        make_delivery_record(400, 30 + n, visibility_mi=miles)
        for n, miles in enumerate([None, NAN, 0.0, -0.0])
    ),
    make_delivery_record(400, 40, id="late copy"),
    make_delivery_record(1, 41, start_time=BASE_TIME.replace(microsecond=1)),
    make_delivery_record(
        2, 42, start_time=datetime(2001, 1, 1), state=None, severity=None
    ),
    make_delivery_record(2, 43, end_time=None),
]
INPUT_BATCHES = [RECORDS[1::2], RECORDS[::2], RECORDS[:4]]


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def feed(spark, tmp_path, out):
    """Return a helper that writes input records, then runs a job from its checkpoint on all available data."""

    def run(job, records, schema=DELIVERY_SCHEMA):
        if records:
            write_stream_input(
                table(spark, records, schema).coalesce(1), str(tmp_path / "arrivals")
            )
        return drain(
            spark, job(read_file_stream(spark, str(tmp_path / "arrivals"), schema), out)
        )

    return run


def delete_last_commit(out):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's write and its commit."""
    last_commit = max(
        Path(out, "checkpoint", "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def feed_with_crashes(feed, job, out):
    for batch in INPUT_BATCHES:
        feed(job, batch)
        delete_last_commit(out)
    feed(job, [])


def test_master_rows_are_appended_exactly_once(spark, feed, out):
    feed_with_crashes(feed, feeds.master_writer, out)
    assert_same_rows(feeds.read_master(spark, out), master(spark, RECORDS))

    mtimes_before = get_data_file_mtimes(f"{out}/master")
    feed(feeds.master_writer, [])
    assert get_data_file_mtimes(f"{out}/master") == mtimes_before


def test_hot_key_is_deduplicated_before_shuffle(spark, feed, out):
    query = feed(
        feeds.master_writer,
        [make_delivery_record(0, 1)] * 30_000
        + [make_delivery_record(0, 2, city="Elm")],
    )
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_same_rows(
        feeds.read_master(spark, out).select("city"), [("Oakford",), ("Elm",)]
    )


def test_summary_thresholds_apply_across_micro_batches(spark, feed, out):
    feed_with_crashes(feed, feeds.summaries_writer, out)
    master_df = master(spark, RECORDS)
    assert_same_rows(
        read_summaries(spark, out),
        union_summaries({summary.name: summary.of(master_df) for summary in SUMMARIES}),
    )
    assert read_dataset(spark, out, "weather_impact").count() == 1


def test_late_records_update_counts_for_their_event_date(spark, feed, out):
    feed_with_crashes(feed, feeds.daily_counts_writer, out)
    expected = [
        (BASE_TIME.date(), "AA", 26, 2.0, 2021),
        (datetime(2001, 1, 1).date(), None, 1, None, 2001),
    ]
    assert_same_rows(feeds.daily_counts_table(spark, out).read(), expected)


def test_feed_health_counts_duplicate_records_but_not_replayed_batches(
    spark, feed, out
):
    feed_with_crashes(feed, feeds.feed_health_writer, out)
    totals_df = (
        feeds.feed_health_table(spark, out)
        .read()
        .groupBy()
        .sum("received_rows", "incomplete_rows")
    )
    assert totals_df.first() == (sum(map(len, INPUT_BATCHES)), 1)


def test_dedup_state_expires_after_one_week(spark, feed, out):
    duplicate_before_expiry = make_delivery_record(0, 3) | {
        "delivered_at": datetime(2023, 4, 7, 23, 59, 59, 999_999)
    }
    feed(
        feeds.hotspots_writer,
        [
            make_delivery_record(0, 1),
            make_delivery_record(0, 2, state="BB", start_time=datetime(1999, 1, 1)),
        ],
    )
    feed(feeds.hotspots_writer, [duplicate_before_expiry])
    feed(feeds.hotspots_writer, [duplicate_before_expiry])
    feed(feeds.hotspots_writer, [make_delivery_record(30, 4, state="CC")])

    assert_same_rows(
        read_dataset(spark, out, "state_hotspots"), [("AA", 1), ("BB", 1), ("CC", 1)]
    )
    assert feeds.hotspot_dedup_state(spark, out).before(4).count() == 1


def test_dedup_keeps_late_first_occurrences_and_is_idempotent_on_replay(
    spark, feed, out
):
    for day, state in [(400, "AA"), (0, "BB"), (1, "BB"), (401, "CC")]:
        feed(
            feeds.hotspots_writer,
            [
                make_delivery_record(day, day, state=state),
                make_delivery_record(day, -day, state=None),
            ],
        )
        delete_last_commit(out)
    feed(feeds.hotspots_writer, [])
    assert_same_rows(
        read_dataset(spark, out, "state_hotspots"),
        [("AA", 1), ("BB", 1), ("CC", 1), (None, 1)],
    )


def test_dedup_handles_pre_epoch_delivery_timestamps(spark, feed, out):
    feed(
        feeds.hotspots_writer,
        [make_delivery_record(0, 1) | {"delivered_at": datetime(1969, 1, 1)}] * 2,
    )
    assert_same_rows(read_dataset(spark, out, "state_hotspots"), [("AA", 1)])


def test_each_landing_put_event_creates_one_run_request(spark, feed, out):
    event_specs = [
        ("PUT", "raw_data/a"),
        ("PUT", "raw_data/a"),
        ("COPY", "raw_data/a"),
        ("PUT", "processed_data/a"),
    ]
    events = [
        {
            "event_id": event_id,
            "event_time": BASE_TIME,
            "event_name": name,
            "object_key": key,
        }
        for event_id, (name, key) in enumerate(event_specs)
    ]
    feed(triggers.requests_writer, events[1:], STORAGE_EVENT_SCHEMA)
    delete_last_commit(out)
    feed(triggers.requests_writer, events, STORAGE_EVENT_SCHEMA)
    assert_same_rows(
        triggers.read_requests(spark, out).select("event_id"), [(0,), (1,)]
    )


def test_csv_stream_uses_declared_schema_and_fails_on_header_mismatch(
    spark, tmp_path, out
):
    input_dir = tmp_path / "arrivals"
    write_csv(deliveries(spark, RECORDS).coalesce(2), str(input_dir))
    command = [
        "stream",
        "master",
        str(input_dir),
        out,
        "--format",
        "csv",
        "--files-per-batch",
        "1",
    ]
    main(command)
    assert_same_rows(feeds.read_master(spark, out), master(spark, RECORDS))

    swapped_header_csv = (
        next(input_dir.glob("*.csv")).read_text().replace("city,county", "county,city")
    )
    (input_dir / "swapped.csv").write_text(swapped_header_csv)
    with pytest.raises(StreamingQueryException):
        main(command)


def test_bounded_dedup_overcounts_by_at_most_late_duplicates(spark, odd_dir):
    bounds_sql = f"""
    WITH copies AS (
        SELECT state, delivered_at - min(delivered_at) OVER (PARTITION BY {KEPT_SQL}) >= INTERVAL 7 DAYS AS late,
            row_number() OVER (PARTITION BY {KEPT_SQL}) = 1 AS counted
        FROM incident_deliveries WHERE {COMPLETE_SQL}
    )
    SELECT state, count(*) FILTER (counted), count(*) FILTER (late) FROM copies GROUP BY state"""
    counts_by_state = dict(stream_bounded_dedup(spark, odd_dir, waves=5).collect())
    for state, distinct_count, late_duplicate_count in run_sql(bounds_sql, odd_dir):
        assert (
            distinct_count
            <= counts_by_state.pop(state)
            <= distinct_count + late_duplicate_count
        )
    assert not counts_by_state
