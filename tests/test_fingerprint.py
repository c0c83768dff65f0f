"""Tests that comparing incident fingerprints is equivalent to comparing the retained column values."""

from itertools import permutations

from milepost.operators.cleaning import drop_copies, kept_values
from milepost.operators.features import build_master, build_master_columns
from milepost.operators.fingerprint import FINGERPRINT_COLUMNS, with_fingerprint
from milepost.plans.common import read_incidents
from milepost.schema import FIELDS
from tests.builders import NAN, make_report, table
from tests.comparison import assert_same_rows
from tests.odd_tables import EDGE_CASE_VALUES


def collect_fingerprints(spark, reports):
    return set(
        with_fingerprint(table(spark, reports)).select(*FINGERPRINT_COLUMNS).collect()
    )


def test_both_hashes_change_when_any_retained_value_changes(spark):
    reports = [
        make_report(**{field.name: value})
        for field in FIELDS
        for value in [None, *EDGE_CASE_VALUES[field.type]]
    ]
    distinct_count = drop_copies(kept_values(table(spark, reports))).count()
    first_hashes, second_hashes = map(set, zip(*collect_fingerprints(spark, reports)))
    assert (
        len(first_hashes) == len(second_hashes) == distinct_count > 250
        and not first_hashes & second_hashes
    )


def test_fingerprint_changes_when_value_moves_to_adjacent_null_column(spark):
    values_by_columns = {
        ("city", "county", "state"): ("AA", "", None),
        ("temperature_f", "humidity_perc", "pressure_in"): (1.0, NAN, None),
        ("amenity", "bump", "crossing"): (True, False, None),
    }
    reports = [
        make_report(**dict(zip(columns, perm)))
        for columns, values in values_by_columns.items()
        for perm in permutations(values)
    ]
    assert len(collect_fingerprints(spark, reports)) == len(reports)


def test_fingerprint_ignores_dropped_columns_and_sign_of_zero_and_nan(spark):
    duplicates = [
        make_report(distance_mi=0.0, pressure_in=NAN),
        make_report(distance_mi=-0.0, pressure_in=-NAN, id="R-2"),
    ]
    assert len(collect_fingerprints(spark, duplicates)) == 1


def test_build_master_columns_matches_projection_of_full_master(spark, odd_dir):
    raw_df = read_incidents(spark, odd_dir)
    columns = ["weather_condition", "visibility_mi", "is_weekend"]
    assert_same_rows(
        build_master_columns(raw_df, columns), build_master(raw_df).select(columns)
    )
