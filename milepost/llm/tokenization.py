"""Tokenize documents into chunks that fit in a training sequence.

A plain byte-level BPE tokenizer splits text into words before applying merges, and spends nearly all its time on
repeated words. Texts are therefore pre-tokenized at guaranteed split points, and each distinct segment is encoded once.
The token ids are identical to those from encoding the full text. All other tokenizers receive full texts.
"""

import json
from functools import lru_cache
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.workers import to_list_array, map_texts

# Token ids are serialized as little-endian uint32; decode them with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

_CHUNK_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# UTF-8 byte classes. Classes >= _LETTER are guaranteed to start a non-whitespace character.
_OTHER, _SPACE, _NEWLINE, _LETTER, _MARK, _FOREIGN = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \n")] = _SPACE, _NEWLINE
_BYTE_CLASSES[list(ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((digits + punctuation).encode())] = _MARK
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _FOREIGN


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk: document id, zero-based ``piece`` index, ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and followed by ``eos_token_id``, so null or empty text yields a single one-token
    chunk. Only documents longer than ``max_tokens`` are split, and only the first chunk can be partial. Each input row
    is a separate document regardless of its id; other columns are dropped. ``tokenizer_path`` must point to a
    ``tokenizers`` file that every executor can read.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    eos_bytes = _to_bytes([eos_token_id])
    itemsize = ID_TYPE.itemsize

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        chunks, chunk_counts = [], []
        for text_ids in _load_encoder(tokenizer_path).encode(texts).to_pylist():
            ids = text_ids + eos_bytes
            ends = range(len(ids) // itemsize, 0, -max_tokens)[::-1]
            for chunk_index, (start, stop) in enumerate(zip([0, *ends], ends)):
                chunks.append(
                    (
                        chunk_index,
                        start,
                        stop - start,
                        ids[start * itemsize : stop * itemsize],
                    )
                )
            chunk_counts.append(len(ends))
        return to_list_array(pa.array(chunks, _CHUNK_TYPE), chunk_counts)

    result_type = "array<struct<piece int, start bigint, length bigint, ids binary>>"
    return docs.select(
        id_column,
        F.inline_outer(
            map_texts(
                docs.sparkSession, tokenize_batch, result_type, F.col(text_column)
            )
        ),
    )


class _Encoder:
    """Tokenizer wrapper with a tiktoken fast path for Latin-script words when the tokenizer is plain byte-level BPE."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._merges = tokenizer, None
        if ranks := _extract_byte_level_vocab(tokenizer):
            self._merges = tiktoken.Encoding(
                "words", pat_str=r"[^\n]+", mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts that contain a special token are not split into segments."""
        if self._merges is None:
            return self._encode_whole(texts)
        has_special_token = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            has_special_token |= pc.match_substring(texts, token.content).to_numpy(
                zero_copy_only=False
            )
        segments = _pretokenize(texts, has_special_token)
        distinct = segments.flatten().dictionary_encode()

        is_word = pc.match_substring_regex(
            distinct.dictionary, _LATIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = distinct.dictionary.filter(is_word)
        non_words = distinct.dictionary.filter(~is_word)
        ids = pa.concat_arrays(
            [self._encode_words(words), self._encode_whole(non_words)]
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                segments.offsets, ids.take(indices).take(distinct.indices)
            ),
            b"",
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [_to_bytes(encoding.ids) for encoding in encodings], pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call, then recover the word boundaries from the token byte lengths."""
        ids = self._merges.encode_to_numpy(
            pc.binary_join(to_list_array(words, [len(words)]), "\n")[0].as_py()
        )
        ends = np.cumsum(self._token_bytes[ids]).searchsorted(
            np.cumsum(pc.binary_length(words)), "right"
        )
        offsets = np.concatenate([[0], ends * ID_TYPE.itemsize]).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(words),
            [None, *map(pa.py_buffer, (offsets, _to_bytes(ids)))],
        )


def _extract_byte_level_vocab(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids if the tokenizer is byte-level BPE and its ids work as merge ranks; else return None.

    Ids work as ranks if they follow the merge order and each token's bytes encode back to that token.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        config["normalizer"]
        or not is_byte_level
        or model["type"] != "BPE"
        or model["dropout"]
    ):
        return None
    byte_ids = {
        token: token_id for token, token_id in model["vocab"].items() if len(token) == 1
    }
    merged = {
        "".join(pair): model["vocab"].get("".join(pair)) for pair in model["merges"]
    }
    if any(
        [t.id for t in tokenizer.model.tokenize(token)] != [token_id]
        for token, token_id in merged.items()
    ):
        return None
    if (
        len(byte_ids) != 256
        or len(merged) != len(model["merges"])
        or list(merged.values()) != sorted(merged.values())
    ):
        return None
    # Printable bytes map to themselves; the rest map, in order, to code points starting at U+0100.
    non_printable = [byte for byte in range(256) if chr(byte) not in byte_ids]
    byte_decoder = dict(enumerate(non_printable, start=256))
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in (byte_ids | merged).items()
    }


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_path: str) -> _Encoder:
    return _Encoder(Tokenizer.from_file(tokenizer_path))


def _pretokenize(texts: pa.Array, skip_split: np.ndarray) -> pa.ListArray:
    """Split texts before a word's leading whitespace, after a newline, and between a letter and a digit or symbol."""
    sizes = pc.binary_length(texts).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    content = pc.binary_join(to_list_array(texts.cast(pa.binary()), [len(texts)]), b"")[
        0
    ].as_buffer()
    byte_classes = np.pad(_BYTE_CLASSES[np.frombuffer(content, np.uint8)], 1)
    previous = byte_classes[:-2]
    current = byte_classes[1:-1]
    following = byte_classes[2:]

    is_start = ((current == _SPACE) | (current == _NEWLINE)) & (following >= _LETTER)
    is_start |= ((previous == _NEWLINE) & (current >= _LETTER)) | (
        (previous == _LETTER) & (current == _MARK)
    )
    is_start &= np.repeat(~skip_split, sizes)
    # Do not split at the last byte of a text, because its lookahead byte belongs to the next text.
    is_start[offsets[1:][sizes > 0] - 1] = False
    is_start[offsets[:-1][sizes > 0]] = True

    starts = np.append(np.flatnonzero(is_start), len(current)).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), content
    )
    return to_list_array(segments, np.diff(starts.searchsorted(offsets)))


def _to_bytes(ids: list[int] | np.ndarray) -> bytes:
    return np.asarray(ids, ID_TYPE).tobytes()
