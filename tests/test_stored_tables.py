"""Tests for incremental table updates: merging new records and upserting corrections by id."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from milepost.cli import main
from milepost.jobs.corrections import (
    Warehouse,
    to_initial_reports,
    report_table,
    upsert_reports,
)
from milepost.jobs.master_table import (
    master_table,
    merge_deliveries,
    init_incremental_master,
)
from milepost.operators.summaries import SLOWEST_CITIES
from milepost.schema import DELIVERY_SCHEMA, RAW_SCHEMA
from milepost.sources.partitioned import PartitionedTable
from tests.builders import (
    NAN,
    make_arrow_table,
    get_data_file_mtimes,
    make_delivery_record,
    deliveries,
    make_distinct_reports,
    master,
    make_report,
    table,
)
from tests.comparison import assert_same_rows

JANUARY, FEBRUARY, MARCH = (datetime(2020, month, 5) for month in (1, 2, 3))


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    target_table = master_table(spark, str(tmp_path))
    target_table.overwrite(
        master(spark, [make_report(start_time=JANUARY), make_report(start_time=MARCH)])
    )
    new_df = master(spark, [make_report(start_time=MARCH, visibility_mi=None)])
    target_table.overwrite(new_df)
    assert_same_rows(target_table.read(), new_df)
    assert [name.rpartition("/")[0] for name in get_data_file_mtimes(tmp_path)] == [
        "year=2020/month=3"
    ]


def test_merge_deduplicates_on_values_before_imputation(spark, tmp_path):
    path = str(tmp_path)
    history = [make_report(visibility_mi=None)]
    records = [
        make_delivery_record(0, 1, id="copy of the history", visibility_mi=None),
        make_delivery_record(0, 2, visibility_mi=0.0),
        make_delivery_record(0, 3, visibility_mi=0.0),
        make_delivery_record(1, 4, visibility_mi=0.0),
        make_delivery_record(1, 5, visibility_mi=NAN),
        make_delivery_record(1, 6, start_lat=NAN),
    ]
    init_incremental_master(table(spark, history), path)
    mtimes_before = get_data_file_mtimes(path)
    merge_stats_df = merge_deliveries(deliveries(spark, records), path).drop(
        "delivered_at"
    )
    assert_same_rows(merge_stats_df, [(3, 0, 2, 1, 2), (3, 1, 1, 1, 3)])
    assert mtimes_before.items() <= get_data_file_mtimes(path).items()

    rerun_stats_df = merge_deliveries(deliveries(spark, records), path)
    assert_same_rows(
        rerun_stats_df.select("inserted_rows", "master_rows"), [(0, 3), (0, 3)]
    )
    assert_same_rows(master_table(spark, path).read(), master(spark, history + records))


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_keeps_latest_record_regardless_of_delivery_order(
    spark, tmp_path, order
):
    records_by_day = [
        [
            make_delivery_record(0, 9, id="old", city="First"),
            make_delivery_record(0, 8, id="new", city="First"),
        ],
        [
            make_delivery_record(1, 1, id="old", city="Second"),
            make_delivery_record(1, 2, id="old", city=None),
            make_delivery_record(1, 3, id="new"),
        ],
    ]
    history = [
        make_report(id="old", start_time=JANUARY),
        make_report(id="old", start_time=None),
        *[make_report(id="other")] * 2,
    ]
    target_table = report_table(spark, str(tmp_path))
    target_table.overwrite(to_initial_reports(table(spark, history)))
    for day in order:
        upsert_reports(target_table, deliveries(spark, records_by_day[day]))
    expected = [
        ("old", None, "updated"),
        ("new", "Oakford", "inserted"),
        *[("other", "Oakford", "kept")] * 2,
    ]
    assert_same_rows(target_table.read().select("id", "city", "change"), expected)


class TestWarehouse:
    # Oakford starts just above the summary's count threshold and Elm just below it; the corrections reverse this.
    oakford, elm = make_distinct_reports(11), [
        row | {"id": f"E{row['id']}"} for row in make_distinct_reports(10, city="Elm")
    ]
    twins = [
        make_report(id=report_id, start_time=FEBRUARY, city="Twin")
        for report_id in ("twin 1", "twin 2")
    ]
    untouched = make_report(id="untouched", start_time=MARCH, city="Fir")
    history = [
        *oakford,
        *elm,
        *twins,
        untouched,
        make_report(id="moved", start_time=JANUARY, city="Fir"),
    ]
    records = [
        make_delivery_record(0, 1, id="R-0", end_time=None),
        make_delivery_record(0, 2, id="moved", start_time=FEBRUARY, city="Elm"),
        make_delivery_record(0, 3, id="twin 1", start_time=None),
    ]
    corrected = [*oakford[1:], *elm, twins[1], untouched, *records]

    def assert_corrected(self, spark, warehouse):
        expected_df = master(spark, self.corrected)
        assert_same_rows(warehouse.master.read(), expected_df)
        assert_same_rows(warehouse.cities.read(), SLOWEST_CITIES.of(expected_df))
        assert [row.city for row in warehouse.cities.read().collect()] == ["Elm"]

    def test_correction_rewrites_only_affected_partitions_and_rerun_is_noop(
        self, spark, tmp_path
    ):
        warehouse = Warehouse(spark, str(tmp_path))
        march_partition = tmp_path / "master/year=2020/month=3"
        warehouse.load(table(spark, self.history))
        mtimes_before = get_data_file_mtimes(march_partition)
        assert warehouse.correct(deliveries(spark, self.records)) == {
            (0, 0),
            (2020, 1),
            (2020, 2),
            (2021, 6),
        }
        assert get_data_file_mtimes(march_partition) == mtimes_before
        assert warehouse.correct(deliveries(spark, self.records)) == set()
        self.assert_corrected(spark, warehouse)

    def test_partially_failed_correction_completes_on_retry(
        self, spark, tmp_path, monkeypatch
    ):
        pq.write_table(make_arrow_table(self.history, RAW_SCHEMA), tmp_path / "history")
        pq.write_table(
            make_arrow_table(self.records, DELIVERY_SCHEMA), tmp_path / "deliveries"
        )
        command = ["correct", str(tmp_path / "deliveries"), str(tmp_path / "warehouse")]
        replace_partitions = PartitionedTable.replace_partitions

        def fail_on_summary_write(target_table, partitions, df):
            if target_table.path.endswith("summary"):
                raise OSError("disk full")
            replace_partitions(target_table, partitions, df)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(PartitionedTable, "replace_partitions", fail_on_summary_write)
            main([*command, "--history", str(tmp_path / "history")])
        main(command)
        self.assert_corrected(spark, Warehouse(spark, str(tmp_path / "warehouse")))
