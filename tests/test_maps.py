"""Tests for the risk map's grid cells, zone clustering and point sampling."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from milepost.functions.geo import has_valid_coordinates
from milepost.operators import maps
from milepost.operators.zones import cluster_risk_zones
from milepost.plans.common import read_master
from milepost.plans.maps import hotspot_centres, map_point_sample
from tests.builders import INF, make_distinct_reports, master, make_report
from tests.comparison import assert_same_rows


def test_risk_grid_floors_cell_indices_and_drops_invalid_coordinates(spark):
    coordinates = [(-0.1, 0.1), (90.0, -180.0), (90.1, 0.0), (0.0, INF)]
    master_df = master(
        spark, [make_report(start_lat=lat, start_lng=lng) for lat, lng in coordinates]
    )
    assert_same_rows(
        maps.risk_grid(master_df).select("lat_cell", "lng_cell"), [(-1, 0), (360, -720)]
    )


def test_dense_cells_connect_diagonally_but_not_through_sparse_cells(spark):
    cell_counts = {(0, 1): 3, (1, 0): 3, (2, 1): 4, (2, 2): 2, (2, 3): 3}
    report_groups = [
        make_distinct_reports(count, start_lat=lat + 0.5, start_lng=lng + 0.5)
        for (lat, lng), count in cell_counts.items()
    ]
    regions_df = maps.find_dense_regions(
        master(spark, sum(report_groups, [])), cells_per_degree=1
    )
    connected_cells = [
        (0, 1, 3, 0, 1, 3, 10),
        (1, 0, 3, 0, 1, 3, 10),
        (2, 1, 4, 0, 1, 3, 10),
    ]
    assert_same_rows(regions_df, [*connected_cells, (2, 3, 3, 2, 3, 1, 3)])


def assert_zones_fit(zones, incidents_df):
    """Check each zone's count and centroid against its nearest incidents. Return the within-cluster sum of squares."""
    centres = [(zone.centre_lat, zone.centre_lng) for zone in zones]
    assert centres == sorted(centres) and [zone.centre_no for zone in zones] == list(
        range(1, len(zones) + 1)
    )
    points_by_centre = defaultdict(list)
    for point in (
        incidents_df.filter(has_valid_coordinates())
        .select("start_lat", "start_lng")
        .collect()
    ):
        points_by_centre[
            min(centres, key=lambda centre: math.dist(centre, point))
        ].append(point)
    for zone, centre in zip(zones, centres):
        assert zone.total_accidents == len(points_by_centre[centre]) > 0
        assert (
            math.dist(centre, [fmean(axis) for axis in zip(*points_by_centre[centre])])
            <= 0.05
        )
    return sum(
        math.dist(centre, point) ** 2
        for centre, points in points_by_centre.items()
        for point in points
    )


def test_twenty_zones_explain_most_of_the_variance(spark, odd_dir):
    master_df = read_master(spark, odd_dir)
    zones = hotspot_centres(spark, odd_dir).collect()
    (total_sum_of_squares,) = (
        master_df.filter(has_valid_coordinates())
        .selectExpr("count(*) * (var_pop(start_lat) + var_pop(start_lng))")
        .first()
    )
    assert len(zones) == 20
    assert assert_zones_fit(zones, master_df) <= total_sum_of_squares / 5


@pytest.mark.parametrize(("positions", "expected"), [(1, 1), (3, 3), (9, 5)])
def test_nearby_points_get_separate_zones_up_to_zone_limit(spark, positions, expected):
    report_groups = [
        make_distinct_reports(2, start_lat=40 + i * 1e-6) for i in range(positions)
    ]
    master_df = master(spark, sum(report_groups, []))
    zones = cluster_risk_zones(master_df, zones=5).collect()
    assert len(zones) == expected
    assert_zones_fit(zones, master_df)


def test_stratified_sample_is_representative_and_weights_sum_to_population(
    spark, odd_dir
):
    columns = ("severity", "start_time", "start_lat", "start_lng", "state")
    population = (
        read_master(spark, odd_dir)
        .filter(has_valid_coordinates())
        .select(*columns)
        .collect()
    )
    sample = map_point_sample(spark, odd_dir).collect()
    assert not Counter(row[:-1] for row in sample) - Counter(map(tuple, population))
    assert {row.severity for row in sample} == {1, 2, 3, 4}

    for severity in range(1, 5):
        sample_rows, population_rows = (
            [row for row in rows if row.severity == severity]
            for rows in (sample, population)
        )
        assert len(sample_rows) == min(1_000, len(population_rows))
        assert sum(row.weight for row in sample_rows) == pytest.approx(
            len(population_rows)
        )
        for key_fn in (lambda row: row.state, lambda row: row.start_time.year):
            sample_counts, population_counts = Counter(
                map(key_fn, sample_rows)
            ), Counter(map(key_fn, population_rows))
            assert all(
                abs(
                    sample_counts[key] / len(sample_rows) - count / len(population_rows)
                )
                < 0.08
                for key, count in population_counts.items()
            )
