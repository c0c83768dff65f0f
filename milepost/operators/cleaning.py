"""Clean raw reports: standardize columns, deduplicate, drop incomplete rows and impute missing weather values.

The order matters. The report id is dropped before deduplication, so reports that differ only in a
dropped column count once. Imputation runs last, so a missing value and a measured zero stay separate rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from milepost.functions.missing import is_missing
from milepost.functions.names import quoted
from milepost.operators.fingerprint import deduplicate_by_fingerprint, with_fingerprint
from milepost.schema import (
    DROPPED_COLUMNS,
    FIELDS,
    KEPT_COLUMNS,
    REQUIRED_COLUMNS,
    ROAD_FLAGS,
    WEATHER_DEFAULTS,
)

_NAME_BY_HEADER = {field.header.lower(): field.name for field in FIELDS}


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Rename CSV headers to standard column names and drop unneeded columns; unknown columns pass through."""
    names = [_NAME_BY_HEADER.get(column.lower(), column) for column in raw.columns]
    return raw.toDF(*names).drop(*DROPPED_COLUMNS)


def kept_values(raw: DataFrame) -> DataFrame:
    """Select the 31 kept columns from a DataFrame with standardized column names."""
    return raw.selectExpr(*KEPT_COLUMNS)


def drop_copies(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows. Null equals null, NaN equals NaN and strings are compared exactly.

    The shuffle key is the whole row, so a high-volume city causes no skew, and map-side deduplication
    shuffles a repeated row only once per task. Spark uses eight bytes per field, so the road flags
    are packed into a single int, two bits each, for the shuffle.
    """
    dtypes = dict(rows.dtypes)
    bit_offsets = {
        flag: 2 * index
        for index, flag in enumerate(ROAD_FLAGS)
        if dtypes.get(flag) == "boolean"
    }
    pack_expr = " | ".join(
        [
            "0",
            *(
                f"shiftleft(coalesce(int({flag}), 2), {offset})"
                for flag, offset in bit_offsets.items()
            ),
        ]
    )
    unpack_exprs = {
        flag: f"if(_flags & {2 << offset} = 0, _flags & {1 << offset} != 0, NULL) AS {flag}"
        for flag, offset in bit_offsets.items()
    }
    other_exprs = {name: quoted(name) for name in dtypes if name not in bit_offsets}
    deduplicated = rows.selectExpr(
        *other_exprs.values(), f"{pack_expr} AS _flags"
    ).distinct()
    return deduplicated.selectExpr(
        *((other_exprs | unpack_exprs)[name] for name in dtypes)
    )


def drop_incomplete(
    rows: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in any required column."""
    return rows.filter(~is_missing(*required))


def fill_gaps(
    rows: DataFrame, defaults: Mapping[str, float | str] = WEATHER_DEFAULTS
) -> DataFrame:
    """Fill null and NaN values with defaults. Empty strings are preserved, and absent columns are skipped."""
    existing_columns = set(rows.columns)
    fill_values = {
        name: default for name, default in defaults.items() if name in existing_columns
    }
    return rows.fillna(fill_values) if fill_values else rows


def deduplicate_incidents(raw: DataFrame) -> DataFrame:
    """Return the kept columns of distinct, complete incidents, without imputing missing weather values."""
    return raw.transform(kept_values).transform(drop_incomplete).transform(drop_copies)


def select_unimputed_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of ``deduplicate_incidents`` without shuffling the others."""
    return deduplicate_by_fingerprint(with_fingerprint(drop_incomplete(raw)), columns)


def clean(rows: DataFrame) -> DataFrame:
    """Clean rows with standardized columns. Extra columns are preserved and included in the deduplication key."""
    return rows.transform(drop_incomplete).transform(drop_copies).transform(fill_gaps)
