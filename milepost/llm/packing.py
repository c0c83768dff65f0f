"""Best-fit packing of pieces into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can assign them in bulk (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021). The plan is as good as packing the whole corpus piece
by piece, and its size depends only on the sequence length. Each piece maps to a slot by its rank in its length group.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import RunningTotals, wrap_row, unwrap_row, stored


class SlotRange(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned ``per_sequence`` at a time to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan for ``histogram[length]`` pieces of each length.

    Identically packed sequences are tracked as a single run. Each length adds at most three runs and each run holds
    fewer than sqrt(2 * capacity) distinct lengths, which bounds the plan size. A few rows per length is typical.
    """
    plan: list[SlotRange] = []
    runs: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, run_start, run_size = runs.pop(best_fit_index)
            else:
                free_space = capacity
                run_start = next_sequence
                run_size = -(-remaining // (capacity // length))
                next_sequence += run_size
            per_sequence = min(free_space // length, remaining)
            num_filled = min(run_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_filled * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank = plan[-1].end_rank
            insort(runs, (free_space - per_sequence * length, run_start, num_filled))
            if num_filled < run_size:
                insort(
                    runs, (free_space, run_start + num_filled, run_size - num_filled)
                )
    return plan


def pack(
    pieces: DataFrame,
    capacity: int,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    seed: int = 0,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within it, both zero-based with no gaps.

    Pieces of equal length are ranked by a seeded hash of ``key_columns``, so results are deterministic. Every row gets
    its own slot. Keys may be null or duplicated, but rows with equal keys and lengths may swap slots between runs.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. The other columns are materialised and
    shuffled once.
    """
    spark = pieces.sparkSession
    key = F.struct(*key_columns)
    rows = stored(
        wrap_row(pieces, key=key, group=F.col("length").cast("bigint")), "pieces"
    )
    hashed = rows.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "key"), "weight": F.lit(1)}
    )
    running_totals = RunningTotals(hashed, is_cheap_to_read=True)
    histogram = dict(running_totals.per_group().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")

    schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [slot_range._asdict() for slot_range in plan_slots(histogram, capacity)], schema
    )
    join_condition = F.expr(
        "group = length AND before >= first_rank AND before < end_rank"
    )
    with_plan = running_totals.per_row("key").join(
        F.broadcast(spark.createDataFrame(plan)), join_condition
    )
    output_columns = {
        "sequence_id": F.expr(
            "first_sequence + (before - first_rank) div per_sequence"
        ),
        "offset": F.expr(
            "first_offset + (before - first_rank) % per_sequence * length"
        ),
    }
    return unwrap_row(with_plan, output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths`` for the attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )
