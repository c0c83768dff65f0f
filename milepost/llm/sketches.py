"""Document fingerprints as FracMinHash sketches: all shingle hashes below a fixed fraction of the hash range.

A given shingle is either kept in every document or dropped from all, so a sketch is a consistent sample that grows with
the text. Unlike a fixed-size sketch, it can detect that a page is contained in a book, and the sketch of a union is the
union of the sketches (Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022).
Sketches are comparable only if they were built with the same fraction and shingle width.

A very short text may have no hash below the threshold. To keep such texts distinguishable, each falls back to its
minimum hash, shifted below zero to separate it from sampled hashes. Two texts share a minimum hash with probability
equal to their Jaccard similarity, so the Jaccard estimate stays unbiased at any length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.words import SHINGLE_WORDS, sample_lowest_hashes, build_shingle_sets
from milepost.llm.workers import to_list_array, map_texts

SAMPLE_FRACTION = 1 / 8


def with_sketch(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    text_column: str = "text",
    sketch_column: str = "sketch",
) -> DataFrame:
    """Add a sketch column with the sorted hashes sampled from each full text. Requires no shuffle.

    The sketch depends only on the text, so duplicate rows and identical texts get identical sketches. Null or blank
    text gets an empty sketch. A text with fewer than about ``1 / fraction`` shingles may have only a fallback hash.
    Long texts are never truncated.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")

    def compute_sketches(texts: pa.Array) -> pa.Array:
        samples = [
            _sample_hashes(shingles, fraction)
            for shingles in build_shingle_sets(texts, shingle_words)
        ]
        return to_list_array(
            np.concatenate(samples), [len(hashes) for hashes in samples]
        )

    return docs.withColumn(
        sketch_column,
        map_texts(
            docs.sparkSession, compute_sketches, "array<bigint>", F.col(text_column)
        ),
    )


def _sample_hashes(shingles: np.ndarray, fraction: float) -> np.ndarray:
    sample = sample_lowest_hashes(shingles, fraction)
    return sample if len(sample) else shingles[:1] + np.iinfo(np.int64).min


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles that also occur in the reference.

    An empty sketch carries no information, so it is treated as contained only in another empty sketch. A fallback hash
    can match only another short text's fallback hash, so finding short texts in long ones needs a larger fraction.
    """
    intersection_size = F.array_size(F.array_intersect(query, reference))
    return F.coalesce(
        F.try_divide(intersection_size, F.array_size(query)),
        (F.array_size(reference) == 0).cast("double"),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. Equal sketches score 1, even if empty."""
    union_size = F.array_size(F.array_union(left, right))
    return F.when(left == right, 1.0).otherwise(
        (F.array_size(left) + F.array_size(right)) / union_size - 1
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the union of two sketches, keeping the smaller fallback hash only if there are no sampled hashes."""
    union = F.sort_array(F.array_union(left, right))
    return F.when(F.array_max(union) >= 0, F.filter(union, lambda x: x >= 0)).otherwise(
        F.slice(union, 1, 1)
    )


def to_hex_string(sketch: Column) -> Column:
    """Serialize a sketch as space-separated hex values, for formats that do not support arrays."""
    return F.array_join(F.transform(sketch, F.hex), " ")


def merge_groups(
    sketches: DataFrame, group_column: str, sketch_column: str = "sketch"
) -> DataFrame:
    """Merge document sketches by ``group``, returning one row per ``hash`` because the sketch grows with the group.

    Fallback hashes are retained so that duplicates of a group's short documents still match.
    """
    return sketches.select(
        F.col(group_column).alias("group"), F.explode(sketch_column).alias("hash")
    ).distinct()


def estimate_group_containment(
    sketches: DataFrame,
    group_sketches: DataFrame,
    id_column: str = "doc_id",
    sketch_column: str = "sketch",
) -> DataFrame:
    """Estimate each document's ``containment`` in every ``group`` from ``merge_groups`` that shares a hash with it.

    Useful, for example, to measure how much of a test item appears in a source. Rows with the same id count as one
    document.
    """
    hashes = sketches.select(
        F.struct(F.col(id_column).alias("id")).alias("document"),
        F.explode(sketch_column),
    )
    hashes = hashes.toDF("document", "hash").distinct()
    sizes = hashes.groupBy("document").agg(F.count("*").alias("size"))
    overlaps = (
        hashes.join(group_sketches, "hash")
        .groupBy("document", "group")
        .count()
        .join(sizes, "document")
    )
    return overlaps.select(
        F.col("document.id").alias(id_column),
        "group",
        F.expr("count / size AS containment"),
    )
