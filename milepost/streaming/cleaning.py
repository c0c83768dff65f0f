"""Clean and deduplicate a stream of raw records. State stores a 16-byte fingerprint per incident, not its values."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.cleaning import drop_incomplete
from milepost.operators.features import build_fingerprinted_master
from milepost.operators.fingerprint import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    with_fingerprint,
)
from milepost.schema import MASTER_COLUMNS
from milepost.sources.workspace import ScratchSpace

DEDUP_STATE_SCHEMA = f"{FINGERPRINT_SCHEMA}, passed_at timestamp_ntz"


def deduplicate_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most duplicates within each partition, by non-null integer keys, without a shuffle or state.

    Unlike its batch counterpart, streaming ``dropDuplicates`` shuffles every row, so a heavily repeated record
    skews a single task. This step reduces it to one occurrence per Arrow batch of thousands of rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                np.column_stack([batch[key].to_numpy() for key in keys]),
                axis=0,
                return_index=True,
            )
            yield batch.take(np.sort(first_indices))

    return df.mapInArrow(deduplicate_batches, df.schema)


def build_master_stream(
    records: DataFrame, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    """Build a deduplicated stream of master rows, projecting to ``columns`` before the shuffle.

    There is no watermark, so late records are never dropped and duplicates are detected however far apart they arrive.
    """
    fingerprinted_df = build_fingerprinted_master(records).selectExpr(
        *FINGERPRINT_COLUMNS, *columns
    )
    return (
        deduplicate_within_partitions(fingerprinted_df, FINGERPRINT_COLUMNS)
        .dropDuplicates(list(FINGERPRINT_COLUMNS))
        .drop(*FINGERPRINT_COLUMNS)
    )


def deduplicate_against_state(
    deliveries: DataFrame,
    state_df: DataFrame,
    columns: Sequence[str],
    ttl_hours: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a batch's complete records against ``state_df``. Return their ``columns`` and the updated state.

    The TTL only controls state eviction: an entry expires if it was delivered ``ttl_hours`` or more before the
    batch's latest record. A first occurrence is therefore emitted however late it arrives. With in-order
    deliveries, a duplicate can be emitted only after the TTL; with out-of-order deliveries, it may be sooner.
    """
    grouped = with_fingerprint(drop_incomplete(deliveries)).groupBy(
        *FINGERPRINT_COLUMNS, *columns
    )
    time_aggs = F.min("delivered_at").alias("passed_at"), F.max("delivered_at").alias(
        "last_at"
    )
    batch_df = scratch.table(grouped.agg(*time_aggs))
    new_records_df = scratch.table(
        batch_df.join(state_df, list(FINGERPRINT_COLUMNS), "anti")
    )
    age = batch_df.agg(F.max("last_at")).scalar() - F.col("passed_at")
    is_expired = (age >= F.make_dt_interval(hours=F.lit(ttl_hours))).eqNullSafe(True)
    return new_records_df.select(*columns), state_df.union(
        new_records_df.select(*state_df.columns)
    ).filter(~is_expired)
