"""A 128-bit hash of an incident's 31 kept columns.

Reports are duplicates if all their kept columns are equal. Jobs that need only a few of those columns, or
must track every incident, shuffle or store this fingerprint instead of the rest. The probability of any
collision among a trillion distinct incidents is about 1e-15. The hash does not protect against forged records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.schema import KEPT_COLUMNS, ROAD_FLAGS

FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")
FINGERPRINT_SCHEMA = ", ".join(f"{name} bigint" for name in FINGERPRINT_COLUMNS)


def with_fingerprint(raw: DataFrame) -> DataFrame:
    """Fingerprint unimputed reports so that they can be deduplicated after columns are imputed or dropped.

    As in ``groupBy``, NaN equals NaN and -0.0 equals 0.0. Spark's hash skips nulls, so moving a value to
    an adjacent null column would not change it. A null bitmask with one bit per column prevents this.
    The road flags are packed into the same bitmask.
    """
    conditions = [*(f"{name} IS NULL" for name in KEPT_COLUMNS), *ROAD_FLAGS]
    bitmask = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
    value_columns = ", ".join(name for name in KEPT_COLUMNS if name not in ROAD_FLAGS)
    hash_exprs = [
        f"xxhash64({seed}, _bits, {value_columns}) AS {name}"
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
    return raw.selectExpr("*", f"{bitmask} AS _bits").selectExpr(
        "* EXCEPT (_bits)", *hash_exprs
    )


def deduplicate_by_fingerprint(
    fingerprinted: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate rows by fingerprint and return ``columns``, which must be determined by the kept columns.

    Shuffling by fingerprint avoids skew from high-volume cities, and each task deduplicates map-side first.
    """
    return (
        fingerprinted.selectExpr(*FINGERPRINT_COLUMNS, *columns)
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )
