"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the most frequent character n-grams of a language or document in descending order of frequency. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.frames import wrap_row, unwrap_row
from milepost.llm.workers import map_texts, prepare_workers, sanitize_text, iter_slices

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
PROFILE_SIZE = 1_000
DOCUMENT_PROFILE_SIZE = 400
# Limit on the total rows across all profiles, since they are shipped to every executor.
MAX_PROFILE_ROWS = 4_000_000

_BLANK = 1
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


def learn_profiles(
    docs: DataFrame,
    profile_size: int = PROFILE_SIZE,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return a persistable table of the top ``gram`` hashes for each ``lang``, with their zero-based ``rank``.

    Every row with a language is counted in full, including duplicates. Frequency ties are broken by hash.
    Counts are pre-aggregated in each task and shuffled by n-gram, so a dominant language does not cause skew. N-grams
    are first ranked within hash buckets, and only the top entries of each bucket reach the final per-language ranking.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        F.col(lang_column).cast("string").alias("lang"),
        sanitize_text(F.col(text_column)).alias("text"),
    )
    counts = labelled.filter("lang IS NOT NULL").mapInArrow(
        count_partition_ngrams, "lang string, gram int, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_ngrams = totals.withColumn(
        "lot", F.pmod(F.hash("lang", "gram"), F.lit(num_buckets))
    )
    for partition_columns in (["lang", "lot"], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(F.desc("count"), "gram")
        )
        top_ngrams = top_ngrams.withColumn("place", rank).filter(
            F.col("place") <= profile_size
        )
    return top_ngrams.selectExpr("lang", "gram", "place - 1 AS rank")


def detect_language(
    docs: DataFrame,
    profiles: DataFrame,
    document_profile_size: int = DOCUMENT_PROFILE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add the nearest language as ``lang_pred`` and a ``score`` of 1 - distance / maximum possible distance.

    Each document n-gram contributes the difference between its two ranks, or the full profile length if the language
    lacks it. Ties go to the first language in code point order. Predictions depend only on the full text, so duplicate
    rows get the same result. Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles``
    is empty.
    """
    table = (
        profiles.select("lang", "gram", "rank")
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError(f"the profiles have more than {MAX_PROFILE_ROWS:,} rows")
    languages = sorted(table["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    profile_ngrams = table["gram"].to_numpy()
    ranks = table["rank"].to_numpy()
    penalty = max(int(ranks.max(initial=0)) + 1, document_profile_size)

    def predict_language(text: str) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        # Packing count and hash into one sort key is several times faster than a stable sort by count.
        doc_ngrams = np.sort((-counts << 32) + ngrams)[:document_profile_size].astype(
            np.int32
        )
        starts = profile_ngrams.searchsorted(doc_ngrams)
        ends = profile_ngrams.searchsorted(doc_ngrams, "right")
        doc_ranks = np.repeat(np.arange(len(doc_ngrams)), ends - starts)
        matches = (
            np.arange(len(doc_ranks)) + (ends - np.cumsum(ends - starts))[doc_ranks]
        )
        similarities = np.bincount(
            lang_indices[matches],
            penalty - np.abs(ranks[matches] - doc_ranks),
            len(languages),
        )
        distances = penalty * len(doc_ngrams) - similarities
        return languages[distances.argmin()], 1 - distances.min() / (
            penalty * len(doc_ngrams)
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(predict_language, texts.to_pylist()),
            pa.struct({"lang": pa.string(), "score": pa.float64()}),
        )

    prediction = map_texts(
        docs.sparkSession,
        predict_batch,
        "struct<lang string, score double>",
        F.col(text_column),
    )
    return unwrap_row(
        wrap_row(docs, found=prediction),
        {"lang_pred": F.col("found.lang"), "score": F.col("found.score")},
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of a text and their counts.

    N-grams are extracted from lowercased runs of letters, padded with a blank on each side.
    """
    code_points = _get_case_fold_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    is_letter = code_points != _BLANK
    hashes = code_points[:-1] * _ODD_MULTIPLIER + code_points[1:]
    hashes_by_length = [code_points[is_letter], hashes[is_letter[:-1] | is_letter[1:]]]
    is_within_word = np.ones(len(hashes), bool)
    for length in range(3, MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1] * _ODD_MULTIPLIER + code_points[length - 1 :]
        is_within_word = is_within_word[:-1] & is_letter[length - 2 : -1]
        hashes_by_length.append(hashes[is_within_word])
    return np.unique(
        np.concatenate(hashes_by_length).view(np.int32), return_counts=True
    )


@cache
def _get_case_fold_table() -> np.ndarray:
    """Return a code point lookup table that lowercases letters and marks and maps everything else to ``_BLANK``."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _BLANK
        for char in characters
    )
    return np.fromiter(folded, np.uint32)
