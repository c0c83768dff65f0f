"""Tests for cross-source report matching and clustering, checked against a brute-force pairwise reference."""

import math
import random
from datetime import timedelta
from itertools import combinations

import pytest

from milepost.operators.components import connected_components
from milepost.operators.matching import find_matching_pairs, cluster_reports
from milepost.operators.proximity import MatchTolerance
from tests.builders import NAN, BASE_TIME, make_report, table
from tests.comparison import assert_same_rows


def great_circle_miles(left, right):
    def to_unit_vector(row):
        lat = math.radians(row["start_lat"])
        lng = math.radians(row["start_lng"])
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 3958.8
        * math.asin(min(1, math.dist(to_unit_vector(left), to_unit_vector(right)) / 2))
    )


def reference_pairs(reports):
    gap_by_pair = {}
    for left, right in combinations(reports, 2):
        seconds = abs(left["start_time"] - right["start_time"]).total_seconds()
        is_candidate = left["id"] != right["id"] and left["source"] != right["source"]
        if is_candidate and seconds <= 600 and great_circle_miles(left, right) <= 0.1:
            pair = tuple(sorted([left["id"], right["id"]]))
            gap_by_pair[pair] = min(seconds, gap_by_pair.get(pair, seconds))
    return gap_by_pair


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def reference_clusters(reports):
    return [
        (report_id, min(component), len(component))
        for report_id, component in reference_components(
            reference_pairs(reports)
        ).items()
    ]


def generate_scattered_reports(
    seed, count, lat, lng, lat_span, lng_span, hours, sources="abc"
):
    rng = random.Random(seed)
    return [
        make_report(
            id=f"R-{seed}-{rng.randrange(count * 4)}",
            source=rng.choice(sources),
            start_time=BASE_TIME + timedelta(hours=rng.uniform(0, hours)),
            start_lat=lat - rng.uniform(0, lat_span),
            start_lng=(lng + rng.uniform(0, lng_span) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def test_finds_all_matches_inland_across_date_line_and_near_pole(spark):
    inland = generate_scattered_reports(1, 300, 40, -100, 0.01, 0.01, hours=2)
    date_line = generate_scattered_reports(
        2, 100, 0.002, 179.998, 0.004, 0.004, hours=2
    )
    pole = generate_scattered_reports(3, 100, 90, 0, 0.002, 360, hours=2)
    reports = inland + date_line + pole + inland[:50]
    expected = reference_pairs(reports)
    assert len(expected) > 300
    assert_same_rows(
        find_matching_pairs(table(spark, reports)),
        [(*pair, gap) for pair, gap in expected.items()],
    )
    assert_same_rows(
        cluster_reports(table(spark, reports)), reference_clusters(reports)
    )


def test_tolerance_is_inclusive_and_null_source_or_invalid_coordinates_never_match(
    spark,
):
    boundary_time = BASE_TIME + timedelta(seconds=600)
    reports = [
        make_report(id="first", source="a"),
        make_report(id="in time", source="b", start_time=boundary_time),
        make_report(
            id="too late",
            source="b",
            start_time=boundary_time + timedelta(microseconds=1),
        ),
        make_report(id="no source", source=None),
        make_report(id="no place", source="c", start_lat=NAN),
        make_report(id="off the map", source="c", start_lng=260.0),
    ]
    assert find_matching_pairs(table(spark, reports)).collect() == [
        ("first", "in time", 600.0)
    ]
    assert find_matching_pairs(
        table(spark, reports), MatchTolerance(seconds=599)
    ).isEmpty()


@pytest.mark.parametrize("crowd_size", [0, 2])
def test_pruning_dense_groups_preserves_connectivity(spark, crowd_size):
    # Each group has a single source. Groups are spaced so that often only their outermost reports match.
    dense_groups = [
        generate_scattered_reports(
            10 + n,
            12,
            40 + n * 0.0019,
            -100,
            0.0007,
            0.0002,
            hours=0.15,
            sources="ab"[n % 2],
        )
        for n in range(25)
    ]
    reports = [
        row for group in dense_groups for row in group
    ] + generate_scattered_reports(4, 100, 41, -100, 0.003, 0.003, hours=1)
    assert_same_rows(
        cluster_reports(table(spark, reports), crowd_size=crowd_size),
        reference_clusters(reports),
    )


def test_report_burst_forms_one_cluster_without_enumerating_pairs(spark):
    # Enumerating all matching pairs in this burst would produce over 300 million rows.
    burst_df = spark.range(32_000).selectExpr(
        "format_string('R-%05d', id) AS id",
        "string(id % 3) AS source",
        f"TIMESTAMP_NTZ '{BASE_TIME}' + make_dt_interval(0, 0, 0, id / 100) AS start_time",
        "40D AS start_lat",
        "-100D AS start_lng",
    )
    clusters_df = (
        cluster_reports(burst_df).groupBy("cluster_id", "cluster_size").count()
    )
    assert clusters_df.collect() == [("R-00000", 32_000, 32_000)]


def make_dense_reports_df(spark, count, source, lat, seconds="id / 1000"):
    return spark.range(count).selectExpr(
        "format_string('R-%06d', id) AS id",
        f"string({source}) AS source",
        f"TIMESTAMP_NTZ '{BASE_TIME}' + make_dt_interval(0, 0, 0, {seconds}) AS start_time",
        f"double({lat}) AS start_lat",
        "-100 + id % 97 * 1e-7 AS start_lng",
    )


def test_dense_groups_just_outside_tolerance_are_not_paired(spark):
    # Cross joining the halves of either table would produce over 2 billion pairs. In the first, they are 0.11 miles apart.
    distance_gap_df = make_dense_reports_df(
        spark, 100_000, source="id % 2", lat="40 + id % 2 * 0.0016"
    )
    time_gap_df = make_dense_reports_df(
        spark, 100_000, source="id % 2", lat="40", seconds="id % 2 * 600.2 + id / 1e6"
    )
    assert (
        find_matching_pairs(distance_gap_df).isEmpty()
        and cluster_reports(time_gap_df).isEmpty()
    )


def test_dense_group_with_unique_source_per_report_forms_one_cluster(spark):
    clusters_df = cluster_reports(
        make_dense_reports_df(spark, 50_000, source="id", lat="40 + id % 89 * 2e-5")
    )
    assert clusters_df.select("cluster_id", "cluster_size").distinct().collect() == [
        ("R-000000", 50_000)
    ]


def test_bisecting_dense_groups_preserves_all_matches(spark):
    colocated_reports = [
        make_report(id=f"P-{i}", source=str(i), start_lat=40.001) for i in range(12)
    ]
    reports = (
        generate_scattered_reports(5, 150, 40, -100, 0.004, 0.004, hours=0.5)
        + colocated_reports
    )
    expected = [(*pair, gap) for pair, gap in reference_pairs(reports).items()]
    assert_same_rows(find_matching_pairs(table(spark, reports), crowd_size=4), expected)


@pytest.mark.parametrize("task_edges", [0, 200, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_edges):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(500)]
    star = [(1_000, node) for node in range(1_001, 1_200)]
    edges = (
        chain
        + star
        + [
            (rng.randrange(2_000, 2_400), rng.randrange(2_400, 2_800))
            for _ in range(300)
        ]
    )
    edges_df = table(
        spark,
        [{"a": a, "b": b} for a, b in [*edges, (1, 0), (5_000, 5_000)]],
        "a int, b int",
    )
    labels = dict(connected_components(edges_df, task_edges).collect())

    expected_components = reference_components(edges)
    assert labels.keys() == expected_components.keys()
    assert all(
        labels[node] in component for node, component in expected_components.items()
    )
    assert len(set(labels.values())) == len(set(expected_components.values()))
