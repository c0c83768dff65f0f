"""Match reports of the same incident across sources by proximity in time and location.

Matching runs on *observations* (the ``sighting`` column): distinct combinations of source, start time and
position. Duplicate reports are therefore matched only once. Ids are joined back afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import has_valid_coordinates
from milepost.operators.components import connected_components
from milepost.operators.proximity import (
    SKEW_THRESHOLD,
    MAX_EDGES_PER_TASK,
    ProximitySearch,
    MatchTolerance,
    time_diff_seconds,
)
from milepost.operators.shapes import with_group_totals
from milepost.sources.workspace import (
    ScratchSpace,
    checkpoint_to_shared_dir,
    scratch_space,
)

_OBSERVATION_COLUMNS = ("source", "start_time", "start_lat", "start_lng")


def find_matching_pairs(
    raw: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    crowd_size: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return every pair of ids with matching reports, lower id first, and their minimum time difference."""
    reports = _filter_matchable_reports(raw)
    with scratch_space(raw.sparkSession) as scratch:
        matches = ProximitySearch(tolerance, crowd_size, scratch).all_matches(
            scratch.table(_get_distinct_observations(reports))
        )
        members = _members(reports, matches, scratch)
        id_pairs = matches.join(members.toDF("one", "one_id"), "one").join(
            members.toDF("other", "other_id"), "other"
        )
        return checkpoint_to_shared_dir(
            id_pairs.filter("one_id != other_id")
            .groupBy(
                F.least("one_id", "other_id").alias("id_a"),
                F.greatest("one_id", "other_id").alias("id_b"),
            )
            .agg(F.min(time_diff_seconds()).cast("double").alias("seconds_apart"))
        )


def cluster_reports(
    raw: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    crowd_size: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Cluster matching ids transitively and return each matched id with its cluster's lowest id and size.

    All ids of two matching observations belong to one cluster, so it is enough to link each id to its
    observation's representative id and the representatives to each other. Id pairs are never enumerated.
    """
    reports = _filter_matchable_reports(raw)
    with scratch_space(raw.sparkSession) as scratch:
        matches = ProximitySearch(tolerance, crowd_size, scratch).linking_matches(
            scratch.table(_get_distinct_observations(reports))
        )
        members = _members(reports, matches, scratch)
        representatives = scratch.table(
            members.groupBy("sighting").agg(F.min("id").alias("delegate"))
        )
        member_edges = members.join(representatives, "sighting").select(
            "id", "delegate"
        )
        match_edges = matches.join(representatives.toDF("one", "a"), "one").join(
            representatives.toDF("other", "b"), "other"
        )
        labels = connected_components(
            match_edges.select("a", "b").union(member_edges), MAX_EDGES_PER_TASK
        ).toDF("id", "component")
    agg_exprs = F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    return with_group_totals(labels, "component", *agg_exprs).drop("component")


def _filter_matchable_reports(raw: DataFrame) -> DataFrame:
    return raw.filter("source IS NOT NULL AND start_time IS NOT NULL").filter(
        has_valid_coordinates()
    )


def _get_distinct_observations(reports: DataFrame) -> DataFrame:
    return (
        reports.select(*_OBSERVATION_COLUMNS)
        .distinct()
        .select(F.struct(*_OBSERVATION_COLUMNS).alias("sighting"))
    )


def _members(
    reports: DataFrame, matches: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct ``(sighting, id)`` pairs of the matched observations.

    The join is materialized before deduplication. Otherwise Spark would run both in one stage and
    could not split the skewed partition of an observation shared by many reports.
    """
    matched = matches.selectExpr("explode(array(one, other)) AS sighting")
    members = reports.select(
        F.struct(*_OBSERVATION_COLUMNS).alias("sighting"), "id"
    ).join(matched, "sighting", "semi")
    return scratch.table(scratch.table(members).distinct())
