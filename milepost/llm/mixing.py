"""Mixing sources to target weights by Sainte-Lague apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, repeated for each epoch and split into blocks. Every block
of the mix is an apportionment seat, allocated in turn to the source with the highest ``target / (2 * seats won + 1)``.
Seats are assigned to shards in that order, so each shard has an integer quota per source and any prefix of the shards
is itself a proportional mix. A source fills its seats with full epochs, then a seeded sample of next-epoch blocks.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import RunningTotals, wrap_row, unwrap_row
from milepost.llm.words import WORD_PATTERN

type Weights = Mapping[str | None, float]

# Limit on sources * shards, since the plan is built on the driver and broadcast.
MAX_QUOTAS = 4_000_000

_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "shard_ends": pa.list_(pa.int64()),
    }
    | dict.fromkeys(
        ["seats", "whole_epochs", "whole_blocks", "spare_blocks", "stride", "shift"],
        pa.int64(),
    )
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus token count, using each token at most ``max_epochs`` times."""

    volume: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 128
    shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.max_epochs, self.block_tokens, self.shards) < 1:
            raise ValueError(
                "volume must not be negative, and epochs, block tokens and shards must be at least 1"
            )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, the tokens ``taken`` (including repeats) and their ``spans``.

    Each span selects ``length`` tokens from ``start`` in an ``epoch`` and places them at an ``offset`` in the block
    assigned to a ``seat`` of the source in a ``shard``. Each source ends up within about one block of its target.

    ``weights`` may be a callable, which receives the sources in code point order with null last. Null is treated as a
    regular source. Sources without a weight and documents with a null or non-positive size contribute nothing. Each
    row is a separate document. Results are deterministic, except that rows with the same source, id and size may swap
    spans. ``docs`` is scanned twice.
    """
    size = F.greatest(F.col(size_column).cast("bigint"), F.lit(0))
    rows = wrap_row(
        docs,
        id=F.col(id_column),
        group=F.col(source_column).cast("string"),
        weight=size,
    )
    running_totals = RunningTotals(
        rows.withColumn("draw", F.xxhash64(F.lit(config.seed), "id", "weight"))
    )
    sizes = dict(
        running_totals.per_group().limit(MAX_QUOTAS // config.shards + 1).collect()
    )
    if len(sizes) * config.shards > MAX_QUOTAS:
        raise ValueError(
            f"sources times shards exceed {MAX_QUOTAS:,}; group the sources or use fewer shards"
        )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights

    plan = docs.sparkSession.createDataFrame(
        _build_mix_plan({source: sizes[source] for source in sources}, weights, config)
    )
    with_plan = running_totals.per_row("id", "weight").join(
        F.broadcast(plan), F.expr("group <=> source")
    )
    output_columns = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": _count_span_tokens("spans"),
        "spans": F.col("spans"),
    }
    return unwrap_row(
        with_plan.withColumn("spans", _compute_spans(config)), output_columns
    )


def extract_mixed_texts(
    mixed: DataFrame, text_column: str = "text", size_column: str = "size"
) -> DataFrame:
    """Extract the text selected by a word-level mix, with one row per contributing document and ``epoch``.

    Fully selected texts are unchanged. Other texts keep only the selected words, each with its trailing whitespace.
    """
    rows = wrap_row(mixed, spans=F.col("spans")).withColumn(
        "row", F.col("row").dropFields("spans")
    )
    epoch_rows = rows.withColumn("epoch", F.explode(F.array_distinct("spans.epoch")))
    epoch_rows = epoch_rows.withColumn(
        "spans", F.expr("filter(spans, span -> span.epoch = epoch)")
    )
    text = F.col("row")[text_column]
    is_fully_selected = _count_span_tokens("spans") == F.col("row")[size_column]

    def join_selected_words(words: Column) -> Column:
        slices = F.transform(
            "spans", lambda span: F.slice(words, span["start"] + 1, span["length"])
        )
        return F.array_join(F.flatten(slices), "")

    # Wrap the words in a single-element array so the text is split once rather than once per span.
    excerpt = F.transform(
        F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN + r"\s*"), 0)),
        join_selected_words,
    )[0]
    return unwrap_row(
        epoch_rows,
        {
            text_column: F.when(is_fully_selected, text).otherwise(excerpt),
            "epoch": F.col("epoch"),
        },
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap by weight while capacity remains."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        shares = np.where(
            is_capped,
            caps,
            (total - caps[is_capped].sum()) * weights / (uncapped_weight or 1),
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def allocate_sainte_lague(
    weights: np.ndarray, limits: np.ndarray, num_seats: int
) -> np.ndarray:
    """Allocate seats to sources by highest quotient, up to each source's limit. Ties go to the earlier source.

    Allocating seats one at a time is equivalent to rounding ``weights * scale`` at a scale found by bisection.
    """

    def allocate_at_scale(scale: float) -> np.ndarray:
        return np.minimum(np.floor(weights * scale + 0.5), limits).astype(np.int64)

    low = 0.0
    high = np.max((limits[weights > 0] + 1) / weights[weights > 0], initial=0)
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high)
            if allocate_at_scale(middle).sum() <= num_seats
            else (low, middle)
        )
    allocation = allocate_at_scale(low * (1 - 1e-13))
    upper_bounds = allocate_at_scale(high * (1 + 1e-13))
    # Floating-point rounding is unreliable for the last seats, which may be tied, so compare their quotients exactly.
    candidates = sorted(
        ((2 * seat + 1) / Fraction(weights[source]), source)
        for source in np.flatnonzero(upper_bounds > allocation)
        for seat in range(allocation[source], upper_bounds[source])
    )
    for _, source in candidates[: num_seats - allocation.sum()]:
        allocation[source] += 1
    return allocation


def _build_mix_plan(
    sizes: Mapping[str | None, int], weights: Weights, config: MixConfig
) -> pa.Table:
    """Build one row per source with its target, cumulative seat count per shard and block sampling parameters."""
    source_weights = np.array([weights.get(source, 0) for source in sizes], float)
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    caps = np.array(list(sizes.values()), np.int64) * config.max_epochs
    targets = allocate_capped_shares(
        config.volume * sum(sizes.values()), source_weights, caps
    )
    limits = np.where(targets > 0, caps // config.block_tokens, 0)
    num_seats = min(round(targets.sum() / config.block_tokens), int(limits.sum()))
    allocations = [
        allocate_sainte_lague(targets, limits, num_seats * (shard + 1) // config.shards)
        for shard in range(config.shards)
    ]
    rows = [
        {
            "source": source,
            "source_size": size,
            "target": target,
            "shard_ends": shard_ends,
            "seats": shard_ends[-1],
        }
        | _choose_blocks(
            size,
            shard_ends[-1],
            config.block_tokens,
            random.Random(f"{config.seed} {source!r}"),
        )
        for (source, size), target, shard_ends in zip(
            sizes.items(), targets.tolist(), np.transpose(allocations).tolist()
        )
    ]
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def _choose_blocks(
    source_size: int, num_seats: int, block_tokens: int, rng: random.Random
) -> dict[str, int]:
    """Count blocks starting in full epochs and spare blocks in the next epoch, and pick a permutation of the spares."""
    epochs = num_seats * block_tokens // max(source_size, 1)
    whole_blocks = -(-epochs * source_size // block_tokens)
    spare_blocks = max((epochs + 1) * source_size // block_tokens - whole_blocks, 1)
    # A stride coprime to the spare block count visits each block once; its upper bound prevents 64-bit overflow.
    stride = rng.randint(1, min(spare_blocks, 2**62 // spare_blocks))
    while math.gcd(stride, spare_blocks) > 1:
        stride -= 1
    shift = rng.randrange(spare_blocks)
    return {
        "whole_epochs": epochs,
        "whole_blocks": whole_blocks,
        "spare_blocks": spare_blocks,
        "stride": stride,
        "shift": shift,
    }


def _compute_spans(config: MixConfig) -> Column:
    """Compute the spans where selected blocks overlap a document of ``weight`` tokens at token offset ``before``."""
    block_tokens = config.block_tokens
    doc_size = F.col("weight")
    whole_blocks = F.col("whole_blocks")
    spare_blocks = F.col("spare_blocks")
    binary_search_steps = F.lit(
        [1 << bit for bit in reversed(range(config.shards.bit_length()))]
    )

    def find_shard(seat: Column) -> Column:
        def advance(shard: Column, step: Column) -> Column:
            return F.when(
                F.get("shard_ends", shard + step - 1) <= seat, shard + step
            ).otherwise(shard)

        return F.aggregate(binary_search_steps, F.lit(0), advance)

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = epoch * F.col("source_size") + F.col("before")

        def build_block_span(block: Column) -> Column:
            permuted_seat = (
                whole_blocks
                + ((block - whole_blocks) * F.col("stride") + F.col("shift"))
                % spare_blocks
            )
            seat = F.when(
                block.between(whole_blocks, whole_blocks + spare_blocks - 1),
                permuted_seat,
            ).otherwise(block)
            start = F.greatest(doc_start, block * block_tokens)
            end = F.least(doc_start + doc_size, (block + 1) * block_tokens)
            return F.struct(
                epoch.cast("int").alias("epoch"),
                (start - doc_start).alias("start"),
                (end - start).alias("length"),
                find_shard(seat).alias("shard"),
                seat.alias("seat"),
                (start - block * block_tokens).alias("offset"),
            )

        block_bounds = (
            F.call_function("div", token, F.lit(block_tokens))
            for token in (doc_start, doc_start + doc_size - 1)
        )
        return F.transform(F.sequence(*block_bounds), build_block_span)

    overlaps = F.flatten(
        F.transform(F.expr("sequence(0, whole_epochs)"), build_epoch_spans)
    )
    return F.filter(
        overlaps, lambda span: (span["seat"] < F.col("seats")) & (span["length"] > 0)
    )


def _count_span_tokens(spans_column: str) -> Column:
    return F.expr(
        f"aggregate({spans_column}, 0L, (tokens, span) -> tokens + span.length)"
    )
