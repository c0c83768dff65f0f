"""The five published summaries of the master data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.tallies import (
    PARTIAL_AGG_INPUT_COLUMNS,
    merge_partial_aggregates,
    mean_duration,
    mean_severity,
    partial_agg_exprs,
    compute_partial_aggregates,
    volume,
)
from milepost.schema import COLUMN_TYPES


@dataclass(frozen=True)
class Summary:
    """A summary table definition: grouping keys, measures by column name, row count threshold and sort order."""

    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, Callable[[str], Column]]
    more_than: int = 0
    highest_first: str | None = None

    @property
    def schema(self) -> str:
        """The output schema as a DDL string."""
        keys = [f"{key} {COLUMN_TYPES[key]}" for key in self.keys]
        measures = [
            f"{name} {'bigint' if measure is volume else 'double'}"
            for name, measure in self.measures.items()
        ]
        return ", ".join(keys + measures)

    @property
    def reads(self) -> tuple[str, ...]:
        """The master columns that the summary needs."""
        means_by_column = {"severity": mean_severity, "duration_min": mean_duration}
        return (
            *self.keys,
            *(
                column
                for column, mean in means_by_column.items()
                if self.column_of(mean)
            ),
        )

    @property
    def order(self) -> list[Column]:
        """The sort order, with the grouping keys as tiebreakers for deterministic output."""
        ranking = [F.desc_nulls_last(self.highest_first)] if self.highest_first else []
        return ranking + [F.asc_nulls_last(key) for key in self.keys]

    def column_of(self, measure: Callable[[str], Column]) -> str | None:
        """Return the output column name for ``measure``, or None if this summary does not include it."""
        return next(
            (name for name, candidate in self.measures.items() if candidate is measure),
            None,
        )

    def of(self, master: DataFrame) -> DataFrame:
        """Compute the unsorted summary from the master data."""
        return self._present(compute_partial_aggregates(master, *self.keys))

    def of_shared(self, shared_aggregates: DataFrame) -> DataFrame:
        """Compute the unsorted summary from the output of ``compute_shared_aggregates``."""
        by_place = set(self.keys) <= set(_PLACE_KEYS)
        return self.of_tallies(shared_aggregates.filter(F.col("by_place") == by_place))

    def of_tallies(self, partials: DataFrame) -> DataFrame:
        """Compute the unsorted summary from partial aggregates grouped by at least this summary's keys."""
        return self._present(merge_partial_aggregates(partials, *self.keys))

    def _present(self, aggregated: DataFrame) -> DataFrame:
        measure_columns = [measure(name) for name, measure in self.measures.items()]
        return aggregated.filter(F.col("incidents") > self.more_than).select(
            *self.keys, *measure_columns
        )


STATE_HOTSPOTS = Summary(
    "state_hotspots", keys=("state",), measures={"count": volume}, highest_first="count"
)
RUSH_HOUR_IMPACT = Summary(
    "rush_hour_impact",
    keys=("is_rush_hour",),
    measures={"total_accidents": volume, "avg_severity": mean_severity},
)
WEATHER_IMPACT = Summary(
    "weather_impact",
    keys=("weather_condition",),
    measures={"avg_severity": mean_severity, "total_accidents": volume},
    more_than=20,
    highest_first="avg_severity",
)
TRAFFIC_SIGNALS = Summary(
    "traffic_signals_analysis",
    keys=("traffic_signal",),
    measures={
        "accident_count": volume,
        "avg_severity": mean_severity,
        "avg_clearance_time": mean_duration,
    },
)
SLOWEST_CITIES = Summary(
    "slowest_cities_to_clear",
    keys=("city", "state"),
    measures={"avg_duration_min": mean_duration, "total_accidents": volume},
    more_than=10,
    highest_first="avg_duration_min",
)
SUMMARIES = (
    STATE_HOTSPOTS,
    RUSH_HOUR_IMPACT,
    WEATHER_IMPACT,
    TRAFFIC_SIGNALS,
    SLOWEST_CITIES,
)

_PLACE_KEYS = ("city", "state")
_CONDITION_KEYS = ("weather_condition", "is_rush_hour", "traffic_signal")
SUMMARIZED_COLUMNS = (*_PLACE_KEYS, *_CONDITION_KEYS, *PARTIAL_AGG_INPUT_COLUMNS)


def compute_shared_aggregates(master: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial aggregates for all five summaries in one pass over a batch or streaming DataFrame.

    Uses two grouping sets, by place and by conditions. Both have low cardinality, so most aggregation is
    map-side. Their cross product would lose that benefit, and a set per summary would copy rows five times.
    Any ``extra_keys`` are added to both grouping sets.
    """
    grouping_sets = [(*extra_keys, *keys) for keys in (_PLACE_KEYS, _CONDITION_KEYS)]
    grouped = master.groupingSets(
        grouping_sets, *extra_keys, *_PLACE_KEYS, *_CONDITION_KEYS
    )
    return grouped.agg(
        (F.grouping("city") == 0).alias("by_place"), *partial_agg_exprs(master)
    )


def union_summaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five summaries, keyed by name, into one long-format table with nulls for missing measures."""

    def to_long_format(summary: Summary) -> DataFrame:
        first_key, *other_keys = summary.keys
        return tables[summary.name].selectExpr(
            f"'{summary.name}' AS summary",
            f"string({first_key}) AS group_value",
            f"string({other_keys[0] if other_keys else 'NULL'}) AS group_state",
            f"{summary.column_of(volume)} AS total_accidents",
            f"double({summary.column_of(mean_severity) or 'NULL'}) AS avg_severity",
            f"double({summary.column_of(mean_duration) or 'NULL'}) AS avg_duration_min",
        )

    return reduce(DataFrame.union, map(to_long_format, SUMMARIES))
