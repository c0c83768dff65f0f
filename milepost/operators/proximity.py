"""Spatiotemporal proximity join between sightings from different sources.

Each sighting is indexed in one cell of a space-time grid and probes every cell within the match tolerance. In a
sparse cell, probe rows are compared directly with indexed rows. In a dense cell, probes too far from the bounding
box of the indexed rows are pruned, and the box is recursively bisected along every axis for the remaining probes.
This limits the indexed rows per join key, and dense clusters just outside each other's tolerance produce no pairs.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import to_fractional_seconds
from milepost.functions.geo import EARTH_RADIUS_MI, to_cartesian_miles, haversine_miles
from milepost.operators.components import connected_components
from milepost.sources.workspace import ScratchSpace

# A box with more indexed rows than this is considered dense.
SKEW_THRESHOLD = 32
# The match graph is contracted in parallel down to this many edges, which a single task can process in 100 MB.
MAX_EDGES_PER_TASK = 250_000

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "t")
# Side length of a grid cell, in multiples of the tolerance. Larger cells mean fewer copies of each sighting
# in the shuffle (about five here) but more candidate pairs to compare.
_CELL_SIDE = 4
# Coordinate rounding errors are well within these margins, which keep bounding box checks conservative.
_MARGIN_MILES, _MARGIN_SECONDS = 1e-9, 1e-4
# After this many splits, all indexed rows in a box are within tolerance of each other.
_SPLITS_BEFORE_COMPACTION = 3


@dataclass(frozen=True)
class MatchTolerance:
    """Maximum start time difference and distance for two reports to match as one incident, both inclusive."""

    seconds: int = 600
    miles: float = 0.1

    def spans(self, deltas: dict[str, str], surely: bool) -> Column:
        """Check whether per-axis SQL deltas are within tolerance: definitely if ``surely``, otherwise possibly."""
        sign = -1 if surely else 1
        chord = (
            2
            * EARTH_RADIUS_MI
            * math.sin(min(self.miles / (2 * EARTH_RADIUS_MI), math.pi / 2))
        )
        distance = F.expr(
            f"sqrt({' + '.join(f'pow({deltas[axis]}, 2)' for axis in _SPATIAL_AXES)})"
        )
        return (distance <= chord + sign * _MARGIN_MILES) & (
            F.expr(deltas["t"]) <= self.seconds + sign * _MARGIN_SECONDS
        )


class ProximitySearch:
    """Find matches in the ``sighting`` column, a struct of ``source``, ``start_time`` and coordinates."""

    def __init__(
        self, tolerance: MatchTolerance, crowd_size: int, scratch: ScratchSpace
    ) -> None:
        self._tolerance = tolerance
        self._crowd_size = max(crowd_size, 1)
        self._scratch = scratch

    def all_matches(self, sightings: DataFrame) -> DataFrame:
        """Return each matching ``(one, other)`` pair exactly once."""
        return self._descend(sightings, links_suffice=False)[0]

    def linking_matches(self, sightings: DataFrame) -> DataFrame:
        """Return ``(one, other)`` edges with the same clusters as ``all_matches``, without enumerating dense pairs.

        The first pass stops once boxes fit within the tolerance. If any probes are unresolved, a second pass runs
        with no depth limit, but only where it could merge separate components from the first pass.
        """
        initial_edges, is_complete = self._descend(
            sightings, links_suffice=True, halvings=_SPLITS_BEFORE_COMPACTION
        )
        if is_complete:
            return initial_edges
        components = connected_components(
            initial_edges.toDF("a", "b"), MAX_EDGES_PER_TASK
        ).toDF("sighting", "component")
        labelled = self._scratch.table(sightings.join(components, "sighting", "left"))
        return self._descend(labelled, links_suffice=True)[0].union(components)

    def _descend(
        self, sightings: DataFrame, links_suffice: bool, halvings: int = -1
    ) -> tuple[DataFrame, bool]:
        """Return the edges found within ``halvings`` splits (unlimited by default) and whether the search finished."""
        materialize, edge_dfs = self._scratch.table, []
        if "component" not in sightings.columns:
            sightings = sightings.withColumn("component", F.lit(None).cast("int"))
        indexed, probes = self._in_cells(sightings)
        for depth in count():
            dense_boxes = (
                indexed.groupBy("box").count().filter(F.col("count") > self._crowd_size)
            )
            dense_boxes, dense_count = self._scratch.counted_table(dense_boxes)
            edge_dfs.append(
                materialize(
                    self._measured(probes, indexed.join(dense_boxes, "box", "anti"))
                )
            )
            if not dense_count:
                break
            bounds = materialize(
                _compute_box_bounds(indexed.join(dense_boxes, "box", "semi"))
            )
            is_resolved = (self._covers() & F.lit(links_suffice)).alias("is_settled")
            candidates, (resolved_count, pending_count) = (
                self._scratch.table_with_counts(
                    self._admitted(probes, bounds).select(*probes.columns, is_resolved),
                    F.col("is_settled"),
                    ~F.col("is_settled"),
                )
            )
            if resolved_count:
                edge_dfs.append(
                    materialize(
                        _link_to_representatives(
                            candidates.filter("is_settled"), indexed, bounds
                        )
                    )
                )
            if not pending_count:
                break
            if depth == halvings:
                return reduce(DataFrame.union, edge_dfs), False
            pending = (
                candidates.filter("NOT is_settled")
                .drop("is_settled")
                .withColumnRenamed("box", "parent")
            )
            indexed = materialize(
                _split_dense_boxes(indexed, bounds, depth).join(
                    pending.select("parent").distinct(), "parent"
                )
            )
            probes = pending.join(
                materialize(indexed.select("parent", "box").distinct()), "parent"
            ).drop("parent")
        return reduce(DataFrame.union, edge_dfs), True

    def _in_cells(self, sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return indexed rows and probe rows keyed by grid cell. A hash collision only produces a larger box."""
        coordinates = to_cartesian_miles("sighting.start_lat", "sighting.start_lng")
        points = sightings.withColumns(
            dict(
                zip(_AXES, [*coordinates, to_fractional_seconds("sighting.start_time")])
            )
        )
        radius = dict.fromkeys(_SPATIAL_AXES, self._tolerance.miles + 1e-6) | {
            "t": self._tolerance.seconds + 1
        }

        def cell_index(axis: str, offset: int = 0) -> Column:
            return F.floor((F.col(axis) / radius[axis] + offset) / _CELL_SIDE)

        probes = points
        for axis in _AXES:
            probes = probes.withColumn(
                f"cell_{axis}",
                F.explode(F.sequence(cell_index(axis, -1), cell_index(axis, 1))),
            )
        probe_key = F.xxhash64(*(f"cell_{axis}" for axis in _AXES)).alias("box")
        return points.withColumn(
            "box", F.xxhash64(*map(cell_index, _AXES))
        ), probes.select(*points.columns, probe_key)

    def _admitted(self, probes: DataFrame, bounds: DataFrame) -> DataFrame:
        """Keep probes whose box may contain a match from another component and a source that sorts later."""
        min_deltas = {
            axis: f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)"
            for axis in _AXES
        }
        is_candidate = "sighting.source < delegate.source AND (component = sole_component) IS NOT TRUE"
        return (
            probes.join(bounds, "box")
            .filter(is_candidate)
            .filter(self._tolerance.spans(min_deltas, surely=False))
        )

    def _covers(self) -> Column:
        """Check whether a probe and all indexed rows in its box are within tolerance of each other."""
        max_deltas = {
            axis: f"greatest(high_{axis} - {axis}, {axis} - low_{axis})"
            for axis in _AXES
        }
        widths = {axis: f"high_{axis} - low_{axis}" for axis in _AXES}
        return self._tolerance.spans(max_deltas, surely=True) & self._tolerance.spans(
            widths, surely=True
        )

    def _measured(self, probes: DataFrame, indexed: DataFrame) -> DataFrame:
        """Join probes to indexed rows by box and keep the pairs that pass the exact time and distance checks."""
        others = indexed.selectExpr(
            "box", "sighting AS other", "component AS other_component"
        )
        candidates = probes.selectExpr("box", "sighting AS one", "component").join(
            others, "box"
        )
        miles = haversine_miles(
            *map(
                F.col,
                (
                    "one.start_lat",
                    "one.start_lng",
                    "other.start_lat",
                    "other.start_lng",
                ),
            )
        )
        eligible = candidates.filter(
            "one.source < other.source AND (component = other_component) IS NOT TRUE"
        )
        matches = eligible.filter(
            (time_diff_seconds() <= self._tolerance.seconds)
            & (miles <= self._tolerance.miles)
        )
        return matches.select("one", "other")


def time_diff_seconds() -> Column:
    """Return the exact absolute difference between the start times of ``one`` and ``other``, in seconds."""
    return F.expr("abs(cast(one.start_time - other.start_time AS decimal(18, 6)))")


def _compute_box_bounds(indexed: DataFrame) -> DataFrame:
    """Compute each box's bounds, a representative (``delegate``) from its last source, and its component if unique."""
    has_single_component = (
        "count(component) = count(*) AND min(component) = max(component)"
    )
    return indexed.groupBy("box").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        F.max("sighting").alias("delegate"),
        F.expr(f"if({has_single_component}, min(component), NULL) AS sole_component"),
    )


def _link_to_representatives(
    resolved: DataFrame, indexed: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Build edges connecting each resolved probe, and the indexed rows in its box, to the box's representative.

    These rows are all within tolerance and span at least two sources, so pairwise matching would also connect them.
    Each sighting links to just one of its boxes, and that box to the others, so most rows share the box-to-box edges.
    """
    matched_rows = indexed.join(resolved.select("box").distinct(), "box")
    members = resolved.select("box", "sighting").union(
        matched_rows.select("box", "sighting")
    )
    assignments = members.groupBy("sighting").agg(
        F.min("box").alias("home"), F.collect_set("box").alias("boxes")
    )
    box_edges = (
        assignments.select("home", F.explode("boxes").alias("box"))
        .distinct()
        .join(bounds, "box")
    )
    edges = (
        assignments.select("home", "sighting")
        .union(box_edges.select("home", "delegate"))
        .toDF("box", "one")
    )
    return edges.join(bounds, "box").selectExpr("one", "delegate AS other")


def _split_dense_boxes(indexed: DataFrame, bounds: DataFrame, depth: int) -> DataFrame:
    """Reassign the rows of dense boxes to child boxes. A single-point box is salted with a hash instead."""
    sides = ", ".join(f"{axis} - low_{axis} > high_{axis} - {axis}" for axis in _AXES)
    is_point = " AND ".join(f"low_{axis} = high_{axis}" for axis in _AXES)
    child_box = f"xxhash64(box, {sides}, if({is_point}, xxhash64({depth}, sighting) & 15, 0)) AS box"
    return indexed.join(bounds, "box").selectExpr(
        "sighting", "component", *_AXES, "box AS parent", child_box
    )
