"""64-bit hashing of words and word shingles. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


class WordBatch:
    """Flattened words from a batch of texts. ``owners`` holds the index of each word's source text."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        indices = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
        self._vocabulary: list[bytes] = (
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        self._indices = indices[is_word]
        self.owners = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def hashes(self, transform: Callable[[bytes], bytes] | None = None) -> np.ndarray:
        """Hash every word, applying ``transform`` first if given. Each distinct word is processed once."""
        terms = (
            self._vocabulary if transform is None else map(transform, self._vocabulary)
        )
        return np.fromiter(
            map(xxh3_64_intdigest, terms), np.uint64, len(self._vocabulary)
        )[self._indices]


def build_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return each text's distinct ASCII-lowercased shingles of ``width`` words as sorted non-negative hashes.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = WordBatch(pc.ascii_lower(texts))
    # Zero-pad after each text to keep shingles from crossing text boundaries and to complete those of short texts.
    padded = np.zeros(len(words.owners) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.owners)) + words.owners * width] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ (hashes >> 29) ^ padded[offset : offset - width]
        ) * _ODD_MULTIPLIER
    hashes = (hashes >> 1).view(np.int64)

    starts = np.cumsum(words.counts + width) - (words.counts + width)
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_hashes(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def sample_lowest_hashes(shingles: np.ndarray, fraction: float) -> np.ndarray:
    """Return the hashes of a sorted shingle set that fall in the lowest ``fraction`` of the hash range."""
    return (
        shingles
        if fraction >= 1
        else shingles[: shingles.searchsorted(int(fraction * 2**63))]
    )


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]
