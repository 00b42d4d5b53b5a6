"""Byte-level text utilities: Arrow batching and vectorised word tokenisation and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from shopfloor.llm.arrays import GOLDEN_GAMMA, chunk_slices, mix64, concat_ranges

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# A task's intermediate arrays are tens of times larger than its input text.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap, where nothing else bounds a task's memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(
        regexp_count(column, lit(f"{NON_WHITESPACE_PATTERN}+")), lit(0)
    ).cast("long")


def text_chunks(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any text."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for chunk in text_chunks(batch["text"], target_bytes):
            yield batch[chunk]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` given in elements, not bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII alphanumeric or part of a non-ASCII character."""
    return (
        ((data | np.uint8(32)) - np.uint8(97) < 26)
        | (data - np.uint8(48) < 10)
        | (data > 127)
    )


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte spans. ASCII letters are lowercased."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, drop_punctuation: bool = False
    ) -> Words:
        """Split texts on whitespace and, optionally, on ASCII punctuation."""
        data, offsets = flatten_bytes(texts)
        data = data | ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = is_word_byte(data) if drop_punctuation else ~is_space(data)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (uint64_view[starts] << excess_bits)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            ),
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, so that IDs are equal exactly when the bytes are equal."""
        offsets = np.append(
            np.column_stack((self.starts, self.starts + self.lengths)), len(self.data)
        )
        words = binary_array(self.data, offsets).take(2 * np.arange(len(self.starts)))
        return words.dictionary_encode().indices.to_numpy()
