"""Geospatial datasets for the risk map, computed from the incident history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.geo import POSITION_COLUMNS
from milepost.operators import maps
from milepost.operators.zones import cluster_risk_zones
from milepost.plans.common import (
    ON_MAP_SQL,
    WITH_MASTER,
    build_cleaning_ctes,
    read_incidents,
    read_master,
)


def geo_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by severity in quarter-degree grid cells, since there are too many points to render."""
    return maps.risk_grid(read_master(spark, data_dir, *POSITION_COLUMNS, "severity"))


GEO_RISK_GRID_SQL = f"""{WITH_MASTER}
SELECT floor(start_lat * 4)::INT AS lat_cell, floor(start_lng * 4)::INT AS lng_cell, count(*) AS total_accidents,
    count(*) FILTER (severity = 1) AS severity_1, count(*) FILTER (severity = 2) AS severity_2,
    count(*) FILTER (severity = 3) AS severity_3, count(*) FILTER (severity = 4) AS severity_4,
    avg(severity) AS avg_severity
FROM master WHERE {ON_MAP_SQL} GROUP BY ALL"""


def geo_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grid cells at nine zoom levels, halving the width each level from one degree to a street block."""
    return maps.build_zoom_pyramid(
        read_master(spark, data_dir, *POSITION_COLUMNS, "severity")
    )


GEO_ZOOM_LEVELS_SQL = f"""{WITH_MASTER}
SELECT zoom, floor(start_lat * 2 ** zoom)::INT AS lat_cell, floor(start_lng * 2 ** zoom)::INT AS lng_cell,
    count(*) AS total_accidents, avg(severity) AS avg_severity
FROM (SELECT *, unnest(range(9))::INT AS zoom FROM master WHERE {ON_MAP_SQL}) GROUP BY ALL"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent dense cells into connected regions, regardless of city and state borders."""
    return maps.find_dense_regions(read_master(spark, data_dir, *POSITION_COLUMNS))


HOTSPOT_REGIONS_SQL = f"""WITH RECURSIVE {build_cleaning_ctes("incidents")},
dense AS (
    SELECT floor(start_lat * 32)::INT AS lat_cell, floor(start_lng * 32)::INT AS lng_cell, count(*) AS total_accidents
    FROM master WHERE {ON_MAP_SQL} GROUP BY ALL HAVING count(*) >= 3
),
numbered AS (SELECT *, row_number() OVER (ORDER BY lat_cell, lng_cell) AS cell FROM dense),
touching AS (
    SELECT a.cell AS a, b.cell AS b FROM numbered a JOIN numbered b
    ON b.lat_cell BETWEEN a.lat_cell - 1 AND a.lat_cell + 1 AND b.lng_cell BETWEEN a.lng_cell - 1 AND a.lng_cell + 1
),
reached(cell, other) AS (
    SELECT cell, cell FROM numbered UNION SELECT cell, b FROM reached JOIN touching ON other = a
),
regions AS (
    SELECT reached.cell, arg_min(lat_cell, other) AS region_lat_cell, arg_min(lng_cell, other) AS region_lng_cell,
        count(*) AS region_cells, sum(total_accidents)::BIGINT AS region_accidents
    FROM reached JOIN numbered ON other = numbered.cell GROUP BY ALL
)
SELECT * EXCLUDE (cell) FROM numbered JOIN regions USING (cell)"""


def hotspot_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents into 20 zones and return each zone's centroid, incident count and mean severity."""
    return cluster_risk_zones(
        read_master(spark, data_dir, *POSITION_COLUMNS, "severity")
    )


def approx_frequent_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street-block grid cells that each contain more than 0.01% of all incidents."""
    return maps.find_frequent_cells(read_master(spark, data_dir, *POSITION_COLUMNS))


APPROX_FREQUENT_SPOTS_SQL = f"""{WITH_MASTER}
SELECT floor(start_lat * 256)::INT AS lat_cell, floor(start_lng * 256)::INT AS lng_cell, count(*) AS count_estimate
FROM master WHERE {ON_MAP_SQL} GROUP BY lat_cell, lng_cell QUALIFY count(*) > sum(count(*)) OVER () / 10000"""


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 points per severity to keep rare classes visible, with weights that sum to the true counts."""
    return maps.sample_by_severity(read_incidents(spark, data_dir))
