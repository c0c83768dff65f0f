"""Tables for the risk map: grids, hotspots and sampled points. Rows with invalid coordinates are excluded."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.geo import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    has_valid_coordinates,
    grid_cell_columns,
)
from milepost.operators.cleaning import drop_incomplete
from milepost.operators.components import connected_components
from milepost.operators.fingerprint import FINGERPRINT_COLUMNS, with_fingerprint
from milepost.operators.shapes import with_group_totals
from milepost.operators.tallies import (
    merge_partial_aggregates,
    mean_severity,
    partial_agg_exprs,
    compute_partial_aggregates,
    volume,
)
from milepost.schema import SEVERITIES
from milepost.sources.workspace import checkpoint_to_shared_dir


def _in_cells(master: DataFrame, cells_per_degree: int) -> DataFrame:
    return master.filter(has_valid_coordinates()).withColumns(
        grid_cell_columns(cells_per_degree)
    )


def risk_grid(master: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Compute total and per-severity incident counts and mean severity for each non-empty grid cell."""
    severity_counts = {
        f"severity_{level}": F.count_if(F.col("severity") == level)
        for level in SEVERITIES
    }
    by_cell = _in_cells(master, cells_per_degree).groupBy(*CELL_COLUMNS)
    cell_stats = by_cell.agg(
        *partial_agg_exprs(master),
        *(count.alias(name) for name, count in severity_counts.items()),
    )
    return cell_stats.select(*CELL_COLUMNS, volume(), *severity_counts, mean_severity())


def build_zoom_pyramid(master: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Compute incident count and mean severity per cell and zoom level; zoom ``z`` has ``2**z`` cells per degree.

    Incidents are aggregated once, at the finest zoom. Right-shifting a cell index gives its parent
    exactly, even for negative indices, so coarser zoom levels roll up those partial aggregates.
    """
    partials = compute_partial_aggregates(_in_cells(master, 2**max_zoom), *CELL_COLUMNS)
    zoom_partials = partials.withColumn(
        "zoom", F.expr(f"explode(sequence(0, {max_zoom}))")
    ).withColumns(
        {
            name: F.expr(f"shiftright({name}, {max_zoom} - zoom)")
            for name in CELL_COLUMNS
        }
    )
    return merge_partial_aggregates(zoom_partials, "zoom", *CELL_COLUMNS).select(
        "zoom", *CELL_COLUMNS, volume(), mean_severity()
    )


def find_frequent_cells(
    master: DataFrame, support_denominator: int = 10_000, cells_per_degree: int = 256
) -> DataFrame:
    """Return the cells that contain more than ``1 / support_denominator`` of all incidents.

    The counts are exact. A frequent-items sketch would need a second pass to confirm its candidates,
    which costs more than shuffling partial counts keyed by two ints.
    """
    cell_stats = compute_partial_aggregates(
        _in_cells(master, cells_per_degree), *CELL_COLUMNS
    )
    total_incidents = cell_stats.agg(F.sum("incidents")).scalar()
    return cell_stats.filter(
        F.col("incidents") * support_denominator > total_incidents
    ).select(*CELL_COLUMNS, volume("count_estimate"))


def find_dense_regions(
    master: DataFrame, cells_per_degree: int = 32, min_incidents: int = 3
) -> DataFrame:
    """Label each dense cell with its region, a connected component of dense cells adjacent by edge or corner."""
    cell_stats = compute_partial_aggregates(
        _in_cells(master, cells_per_degree), *CELL_COLUMNS
    )
    dense_cells = cell_stats.filter(F.col("incidents") >= min_incidents).select(
        *CELL_COLUMNS, volume()
    )

    # Consecutive cells in a grid row form a run, identified by its westernmost cell; runs are the graph nodes.
    # A grid row has at most 360 * cells_per_degree + 1 cells, regardless of the incident count.
    row_window = Window.partitionBy("lat_cell").orderBy("lng_cell")
    is_run_start = ~F.lag("lng_cell").over(row_window).eqNullSafe(F.col("lng_cell") - 1)
    run_start = F.max(F.when(is_run_start, F.col("lng_cell"))).over(row_window)
    run_cells = checkpoint_to_shared_dir(
        dense_cells.withColumn(
            "node", F.struct("lat_cell", run_start.alias("lng_cell"))
        )
    )

    north_neighbours = run_cells.selectExpr(
        "lat_cell + 1 AS lat_cell",
        "explode(sequence(lng_cell - 1, lng_cell + 1)) AS lng_cell",
        "node AS a",
    )
    edges = north_neighbours.join(run_cells, list(CELL_COLUMNS)).selectExpr(
        "a", "node AS b"
    )
    labelled = run_cells.join(connected_components(edges), "node", "left")
    regions = with_group_totals(
        labelled.withColumn("component", F.coalesce("component", "node")),
        "component",
        F.min("node").alias("first"),
        F.count("*").alias("region_cells"),
        F.sum("total_accidents").alias("region_accidents"),
    )
    region_key_exprs = [f"first.{name} AS region_{name}" for name in CELL_COLUMNS]
    return regions.selectExpr(
        *CELL_COLUMNS,
        "total_accidents",
        *region_key_exprs,
        "region_cells",
        "region_accidents",
    )


def sample_by_severity(
    raw: DataFrame, sample_size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of exactly ``sample_size`` incidents per severity, or all if there are fewer.

    ``weight`` is the number of incidents that a sampled row represents. Rows with the lowest random keys are
    selected. The keys are hashed fingerprints, so they are stable across duplicate reports and task retries.
    Keys above a threshold are filtered out before the shuffle (Meng, "Scalable simple random sampling
    and stratified sampling", ICML 2013); the probability that too few rows remain is below 1e-20.
    """
    output_columns = ("severity", "start_time", *POSITION_COLUMNS, "state")
    eligible = with_fingerprint(
        drop_incomplete(raw).filter(
            has_valid_coordinates() & F.col("severity").isin(*SEVERITIES)
        )
    )
    random_key = F.xxhash64(F.lit(seed), *FINGERPRINT_COLUMNS) * 2.0**-64 + 0.5
    points = (
        eligible.select(*FINGERPRINT_COLUMNS, *output_columns)
        .distinct()
        .withColumn("lot", random_key)
    )
    # At most one row per severity, so it is safe to broadcast.
    stratum_sizes = points.groupBy("severity").count()

    margin = -math.log(1e-20)
    expected_count = (
        sample_size + margin + math.sqrt(margin**2 + 2 * margin * sample_size)
    )
    candidates = points.join(F.broadcast(stratum_sizes), "severity").filter(
        F.col("lot") <= expected_count / F.col("count")
    )
    rank = F.row_number().over(Window.partitionBy("severity").orderBy("lot"))
    sampled = candidates.withColumn("place", rank).filter(F.col("place") <= sample_size)
    weight = F.greatest(F.col("count") / sample_size, F.lit(1.0)).alias("weight")
    return sampled.select(*output_columns, weight)
