"""End-to-end tests for automated jobs, from landing files to published datasets and run status."""

import csv
import gzip
import os
import threading
from contextlib import contextmanager
from dataclasses import astuple
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from milepost.cli import main
from milepost.jobs.batch import run_batch
from milepost.jobs.publish import (
    DATASET_SCHEMAS,
    MASTER,
    ML_READY,
    get_dataset_stats,
    publish,
    read_dataset,
)
from milepost.jobs.training import run_training
from milepost.sources.landing import list_files
from milepost.sources.run_log import FAILED, RUNNING, SUCCESS, read_runs, recorded_run
from milepost.streaming.refresh import LandingWatcher
from tests.builders import (
    HEADER,
    BASE_TIME,
    csv_line,
    get_data_file_mtimes,
    make_distinct_reports,
    write_reports_csv,
    make_report,
    table,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_run_statuses(spark, out):
    return [run.status for run in reversed(read_runs(spark, out).collect())]


def read_published_cities(spark, out):
    return sorted(row.city for row in read_dataset(spark, out, MASTER).collect())


def test_batch_run_accounts_for_all_rows_and_is_idempotent(spark, landing, out, capsys):
    write_reports_csv(
        landing / "a.csv",
        [
            *make_distinct_reports(12),
            make_report(end_time=None),
            make_report(severity="two"),
        ],
    )
    write_reports_csv(landing / "b.csv", make_distinct_reports(3))

    assert astuple(run_batch(spark, str(landing), out)) == (1, 3, 1, 12)
    stdout = capsys.readouterr().out
    for expected_text in (
        "Raw incidents: 16 rows",
        "Master data: 12 rows",
        "is_rush_hour",
        "top_cities_by_count",
        "Wednesday",
    ):
        assert expected_text in stdout
    initial_stats = get_dataset_stats(spark, out).collect()
    assert [row.row_count for row in initial_stats] == [12, 12, 1, 1, 0, 1, 1]

    main(["batch", str(landing), out])
    assert get_dataset_stats(spark, out).collect() == initial_stats
    assert read_run_statuses(spark, out) == [SUCCESS, SUCCESS]
    assert read_runs(spark, out).first().details["clean_rows"] == "12"


def test_failed_read_is_logged_with_error_message(spark, tmp_path, out):
    with pytest.raises(PySparkException):
        run_batch(spark, str(tmp_path / "nowhere"), out)
    (run,) = read_runs(spark, out).collect()
    assert run.status == FAILED and "nowhere" in run.error


def test_run_status_is_running_until_completion(spark, out):
    with recorded_run(spark, "job", out):
        assert read_run_statuses(spark, out) == [RUNNING]
    assert read_run_statuses(spark, out) == [SUCCESS]


def test_run_result_is_logged_even_if_status_write_fails(spark, tmp_path, out, caplog):
    (tmp_path / "a file").touch()
    with caplog.at_level("INFO", logger="milepost.runs"):
        with recorded_run(spark, "job", out) as run:
            run.details["clean_rows"] = 7
        with pytest.raises(Exception, match="a file"), recorded_run(
            spark, "job", str(tmp_path / "a file")
        ):
            pass
    success_log, failure_log = (
        record for record in caplog.records if record.name == "milepost.runs"
    )
    assert (
        success_log.message == f"{run.job_name} SUCCESS in {out}: {{'clean_rows': 7}}"
    )
    assert failure_log.levelname == "ERROR" and FAILED in failure_log.message


def test_interrupted_publish_is_marked_failed_and_recovers_on_rerun(
    spark, tmp_path, out
):
    def interrupt(written):
        raise KeyboardInterrupt

    publish(table(spark, make_distinct_reports(30, city="Old")), out)
    new_df = table(spark, make_distinct_reports(11, city="New"))
    with pytest.raises(KeyboardInterrupt):
        publish(new_df, out, on_written=interrupt)
    publish(new_df, out)
    publish(new_df, str(tmp_path / "fresh"))

    assert read_run_statuses(spark, out) == [SUCCESS, FAILED, SUCCESS]
    for name in DATASET_SCHEMAS:
        assert_same_rows(
            read_dataset(spark, out, name),
            read_dataset(spark, str(tmp_path / "fresh"), name),
        )


def test_only_large_datasets_are_gzipped_and_content_is_unchanged(spark, out):
    def read_part_files(name):
        return [
            Path(out, name, file).read_bytes()
            for file in sorted(get_data_file_mtimes(f"{out}/{name}"))
        ]

    raw_df = table(
        spark,
        make_distinct_reports(200, city='Oak,\n"old" é')
        + make_distinct_reports(2, city=""),
    )
    publish(raw_df, out, compressed=False)
    uncompressed = {name: read_part_files(name) for name in DATASET_SCHEMAS}
    cities = read_published_cities(spark, out)
    publish(raw_df, out)

    for name in (MASTER, ML_READY):
        uncompressed_parts = uncompressed.pop(name)
        assert list(map(gzip.decompress, read_part_files(name))) == uncompressed_parts
        assert 3 * sum(map(len, read_part_files(name))) < sum(
            map(len, uncompressed_parts)
        )
    assert {name: read_part_files(name) for name in uncompressed} == uncompressed
    assert read_published_cities(spark, out) == cities


def test_watcher_detects_added_replaced_and_removed_files(spark, landing, out):
    def refresh():
        LandingWatcher(spark, str(landing), out).refresh()
        return read_published_cities(spark, out)

    write_reports_csv(
        landing / "a.csv", [make_report(city="Ash"), make_report(city="Both")]
    )
    write_reports_csv(landing / "b.csv", [make_report(city="Both")])
    assert refresh() == ["Ash", "Both"]

    mtimes_before = get_data_file_mtimes(out)
    assert refresh() == ["Ash", "Both"] and get_data_file_mtimes(out) == mtimes_before

    write_reports_csv(landing / "a.csv", [make_report(city="Replacement")])
    write_reports_csv(landing / "c@20230402000000_1.csv", [make_report(city="Newer")])
    assert refresh() == ["Both", "Newer", "Replacement"]

    (landing / "b.csv").unlink()
    write_reports_csv(
        landing / "a.csv",
        [make_report(city="Unreadable")],
        header=HEADER.replace(",", ";"),
    )
    write_reports_csv(landing / "c@20230401000000_2.csv", [make_report(city="Older")])
    assert refresh() == ["Newer"]
    assert read_run_statuses(spark, out) == [SUCCESS] * 3


def assert_matches_batch_run(spark, landing, out):
    batch_out = f"{out}-batch"
    run_batch(spark, str(landing), batch_out)
    for name in DATASET_SCHEMAS:
        assert_same_rows(
            read_dataset(spark, out, name), read_dataset(spark, batch_out, name)
        )


@contextmanager
def unreadable(*files):
    """Temporarily corrupt the files, preserving their sizes and timestamps."""

    def overwrite_files(contents):
        for file, content in zip(files, contents):
            file_stat = file.stat()
            file.write_bytes(content)
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    original_contents = [file.read_bytes() for file in files]
    overwrite_files(b"x" * len(content) for content in original_contents)
    yield
    overwrite_files(original_contents)


def test_refresh_processes_only_new_files_and_affected_partitions(spark, landing, out):
    january_reports = [
        make_report(start_time=BASE_TIME.replace(month=1, second=second))
        for second in range(9)
    ]
    gzip_file = landing / "a.csv.gz"
    gzip_file.write_bytes(
        gzip.compress(
            "\n".join(
                [HEADER, *map(csv_line, january_reports + make_distinct_reports(8))]
            ).encode()
        )
    )
    LandingWatcher(spark, str(landing), out).refresh()
    mtimes_before = get_data_file_mtimes(f"{out}/{MASTER}/period=202101")

    write_reports_csv(
        landing / "b.csv",
        [
            *make_distinct_reports(12),
            make_report(visibility_mi=None),
            make_report(end_time=None),
        ]
        * 2,
    )
    (january_state_file,) = Path(out, "watcher/records/period=202101").glob("*.parquet")
    with unreadable(gzip_file, january_state_file):
        LandingWatcher(spark, str(landing), out).refresh()
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{out}/{MASTER}/period=202101") == mtimes_before
    )
    assert_matches_batch_run(spark, landing, out)

    gzip_file.unlink()
    LandingWatcher(spark, str(landing), out).refresh()
    assert_matches_batch_run(spark, landing, out)


def test_superseded_file_is_skipped_until_newer_version_is_deleted(spark, landing, out):
    unversioned_file = landing / "a é%.csv.gz"
    versioned_file = landing / "a é%@20230402000000_1.csv"
    unversioned_file.write_bytes(
        gzip.compress(f"{HEADER}\n{csv_line(make_report(city='Old'))}".encode())
    )
    write_reports_csv(versioned_file, [make_report(city="New")])
    with unreadable(unversioned_file):
        LandingWatcher(spark, str(landing), out).refresh()
        run_batch(spark, str(landing), out)
    assert read_published_cities(spark, out) == ["New"]
    versioned_file.unlink()
    LandingWatcher(spark, str(landing), out).refresh()
    assert read_published_cities(spark, out) == ["Old"]


def test_files_ignored_by_spark_are_listed_in_run_details(spark, landing, out):
    def get_skipped_files():
        paths = read_runs(spark, out).first().details["not_read"].split(", ")
        return [path.rpartition("/landing/")[2] for path in paths]

    write_reports_csv(landing / "a.csv", [make_report()])
    (landing / "_SUCCESS").touch()
    LandingWatcher(spark, str(landing), out).refresh()
    write_reports_csv(landing / "_export.csv", [make_report(city="Ash")])
    write_reports_csv(landing / "deep/er/.b.csv", [make_report(city="Elm")])
    LandingWatcher(spark, str(landing), out).refresh()
    assert get_skipped_files() == ["_export.csv", "deep/er/.b.csv"]
    run_batch(spark, str(landing), out)
    assert get_skipped_files() == ["_export.csv", "deep/er/.b.csv"]


def test_watcher_recovers_from_crash_during_first_write(spark, landing, out):
    Path(out, "watcher/notices/_temporary/0").mkdir(parents=True)
    for city in ("Ash", "Elm"):
        write_reports_csv(landing / f"{city}.csv", [make_report(city=city)])
        LandingWatcher(spark, str(landing), out).refresh()
    assert read_published_cities(spark, out) == ["Ash", "Elm"] and read_run_statuses(
        spark, out
    ) == [SUCCESS, SUCCESS]


def fail(*args):
    raise OSError("disk full")


@pytest.mark.parametrize(
    "step", ["jobs.monthly_publish.write_summaries", "streaming.refresh.drain"]
)
def test_partial_refresh_failure_is_logged_and_retry_adds_no_duplicates(
    spark, landing, out, monkeypatch, step
):
    watcher = LandingWatcher(spark, str(landing), out)
    write_reports_csv(landing / "a.csv", [make_report(city="Ash")])
    watcher.refresh()
    write_reports_csv(landing / "b.csv", [make_report(city="Elm")])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(f"milepost.{step}", fail)
        watcher.refresh()
    watcher.refresh()
    assert read_published_cities(spark, out) == ["Ash", "Elm"]
    assert read_run_statuses(spark, out) == [SUCCESS, FAILED, SUCCESS]


def test_unchanged_redelivered_file_skips_parsing_and_partition_rebuild(
    spark, landing, out, monkeypatch
):
    watcher = LandingWatcher(spark, str(landing), out)
    reports = [make_report(city="Ash"), make_report(wind_chill_f="cold")]
    write_reports_csv(landing / "a.csv", reports)
    watcher.refresh()
    mtimes_before = get_data_file_mtimes(f"{out}/{MASTER}")

    write_reports_csv(landing / "a@20230402000000_1.csv", reports)
    monkeypatch.setattr("milepost.jobs.ingest.parse_laid_out", fail)
    watcher.refresh()
    assert (
        read_published_cities(spark, out) == ["Ash"]
        and get_data_file_mtimes(f"{out}/{MASTER}") == mtimes_before
    )
    rejected_row = (
        f"file:{landing}/a@20230402000000_1.csv",
        3,
        "value",
        "wind_chill_f",
        csv_line(reports[1]),
    )
    assert spark.read.parquet(f"{out}/watcher/rejected/poll=2").collect() == [
        rejected_row
    ]
    assert read_run_statuses(spark, out) == [SUCCESS, SUCCESS]


def test_file_overwritten_after_failed_refresh_leaves_no_stale_rows(
    spark, landing, out, monkeypatch
):
    watcher = LandingWatcher(spark, str(landing), out)
    write_reports_csv(
        landing / "a.csv",
        [make_report(city="Mistaken", start_time=BASE_TIME.replace(month=1))],
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr("milepost.jobs.monthly_publish.write_summaries", fail)
        watcher.refresh()
    write_reports_csv(landing / "a.csv", [make_report(city="Ash")])
    watcher.refresh()
    assert read_published_cities(spark, out) == ["Ash"]


def test_records_stored_without_digest_are_still_published(
    spark, landing, out, monkeypatch
):
    watcher = LandingWatcher(spark, str(landing), out)
    write_reports_csv(landing / "a.csv", [make_report(city="Ash")])
    file_version_df = list_files(spark, str(landing)).selectExpr(
        "file", "1 AS poll", f"{BASE_TIME:%Y%m} AS period"
    )
    file_version_df.write.parquet(f"{out}/watcher/contents")
    table(spark, [make_report(city="Ash")]).crossJoin(file_version_df).write.parquet(
        f"{out}/watcher/records", partitionBy="period"
    )
    with monkeypatch.context() as patch:
        patch.setattr(watcher, "_take_in", lambda *args: None)
        watcher.refresh()
    write_reports_csv(landing / "b.csv", [make_report(city="Elm")])
    watcher.refresh()
    assert read_published_cities(spark, out) == ["Ash", "Elm"]


def test_watcher_keeps_polling_after_storage_error(spark, landing, out):
    class StorageRepairEvent(threading.Event):
        def wait(self, seconds):
            return Path(out).unlink() if Path(out).is_file() else self.set()

    Path(out).touch()
    write_reports_csv(landing / "a.csv", [make_report(city="Ash")])
    LandingWatcher(spark, str(landing), out).watch(stop=StorageRepairEvent())
    assert read_published_cities(spark, out) == ["Ash"]


def test_watcher_retries_failed_refresh(spark, landing, out, monkeypatch):
    stop_event = threading.Event()

    def stop_and_fail(*args):
        stop_event.set()
        fail()

    write_reports_csv(landing / "a.csv", [make_report(city="Ash")])
    with monkeypatch.context() as patch:
        patch.setattr(
            "milepost.jobs.monthly_publish.MonthlyDatasets.replace", stop_and_fail
        )
        LandingWatcher(spark, str(landing), out).watch(poll_seconds=0, stop=stop_event)
    main(["watch", str(landing), out])
    assert read_published_cities(spark, out) == ["Ash"]
    assert read_run_statuses(spark, out) == [FAILED, SUCCESS]


def test_watcher_logs_failed_run_when_directory_listing_fails(spark, tmp_path, out):
    with pytest.raises(PySparkException):
        LandingWatcher(spark, str(tmp_path / "nowhere"), out).refresh()
    assert read_run_statuses(spark, out) == [FAILED]


def test_training_on_single_class_logs_failed_run(spark, landing, out):
    write_reports_csv(
        landing / "a.csv",
        make_distinct_reports(25) + make_distinct_reports(2, severity=None),
    )
    result = run_training(spark, str(landing), out)
    assert astuple(result) == (FAILED, 27, 25, None, None, None, None, None)
    assert "1 classes" in read_runs(spark, out).first().error


def test_clean_command_preserves_extra_source_columns(spark, landing, tmp_path, out):
    lines = [
        f"{HEADER},Lanes Shut",
        *(f"{csv_line(make_report(humidity_perc=50))},{lanes}" for lanes in (1, 1, 2)),
    ]
    (landing / "export.csv").write_text("\n".join(lines))
    main(["clean", str(landing / "export.csv"), out])

    files = [
        tmp_path / "out" / MASTER / name
        for name in get_data_file_mtimes(f"{out}/{MASTER}")
    ]
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    actual = sorted(
        (row["Lanes Shut"], row["humidity_perc"], row["hour"]) for row in rows
    )
    assert actual == [("1", "50.0", "12"), ("2", "50.0", "12")] and len(rows[0]) == 39


def test_dashboard_sql_and_status_commands_read_published_data(
    spark, tmp_path, out, capsys
):
    publish(
        table(
            spark,
            make_distinct_reports(2, city="") + make_distinct_reports(3, city=None),
        ),
        out,
    )
    main(["dashboard", out, str(tmp_path / "dashboard")])
    cities_df = spark.read.parquet(str(tmp_path / "dashboard" / "city_inefficiency"))
    assert_same_rows(cities_df, [("", "AA", 30.0, 2), (None, "AA", 30.0, 3)])

    main(
        [
            "sql",
            out,
            "SELECT count(*) * :times AS answer FROM master_clean",
            "--parameters",
            '{"times": 111}',
        ]
    )
    main(["status", out])
    stdout = capsys.readouterr().out
    assert "555" in stdout and SUCCESS in stdout


def test_plan_command_saves_result_as_parquet(spark, sample_dir, out):
    main(["plan", "monthly_trend", sample_dir, "--save", out])
    assert spark.read.parquet(out).count() == 12
