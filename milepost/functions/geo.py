"""Geospatial expressions for coordinates, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MI = 3958.8
POSITION_COLUMNS = ("start_lat", "start_lng")
CELL_COLUMNS = ("lat_cell", "lng_cell")


def has_valid_coordinates() -> Column:
    """Return true if the incident's latitude and longitude are in range. NaN and infinite values are invalid."""
    return F.expr("start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180")


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``lat_cell`` and ``lng_cell`` columns for the square grid cell containing the incident."""
    return {
        "lat_cell": F.expr(f"int(floor(start_lat * {cells_per_degree}))"),
        "lng_cell": F.expr(f"int(floor(start_lng * {cells_per_degree}))"),
    }


def haversine_miles(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the great-circle (haversine) distance in miles between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlng = F.sin(F.radians(lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlng
        * sin_half_dlng
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_MI)


def to_cartesian_miles(lat_col: str, lng_col: str) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in miles.

    Two points never differ on any axis by more than their great-circle distance, so a grid over
    these axes finds neighbours without special cases for the poles or the antimeridian.
    """
    lat_rad = F.radians(lat_col)
    lng_rad = F.radians(lng_col)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_MI
    return (
        xy_radius * F.cos(lng_rad),
        xy_radius * F.sin(lng_rad),
        F.sin(lat_rad) * EARTH_RADIUS_MI,
    )
