"""Power-of-two sequence packing (Pouransari et al., "Dataset decomposition", 2024).

Each document is split into as many full-length sequences as possible, and the remainder is split by
the binary decomposition of its length. Sequences are bucketed by length. Batches drawn from one
bucket need no padding and no attention masks, since no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shopfloor.llm.arrays import lengths_to_offsets, segment_ids
from shopfloor.llm.texts import binary_array, limit_arrow_batch_size, text_bytes
from shopfloor.llm.tokens import Encoder, read_tokenizer_json
from shopfloor.sources.scratch import new_folder
from shopfloor.sources.tables import save

# Larger encoding batches have a higher proportion of repeated words.
ENCODING_BATCH_BYTES = 20 << 20

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def pack_documents(
    documents: DataFrame,
    folder: str | None = None,
    max_length: int = 1024,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the token sequences to a new folder, partitioned by ``length``, and return them.

    Each row is one sequence: ``sequence_id``, ``doc_id``, ``start`` (its offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32 token ids). Each document ends with
    ``eos_token_id``. Tasks write directly to the partitions, so there is no shuffle. Sequence ids
    are unique but not consecutive. Without ``folder``, the files last until the application exits.

    A null or empty text produces only the EOS token. Every row is packed independently, including
    duplicates and rows with a null id. Other columns are ignored. Empty input gives no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        read_tokenizer_json(spark, tokenizer_path)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        for table in _coalesce_batches(batches):
            doc_ids = table["doc_id"].combine_chunks()
            for chunk, token_ids, counts in encoder.encode(table["text"]):
                ids_with_eos = np.insert(token_ids, np.cumsum(counts), eos_token_id)
                yield _build_sequence_batch(
                    doc_ids[chunk], ids_with_eos, counts + 1, max_length
                )

    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sequences = texts.mapInArrow(pack, _SEQUENCE_SCHEMA).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )
    folder = folder or new_folder(spark, "sequences", until_exit=True)
    return save(sequences, folder, "length", options=_WRITE_OPTIONS)


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sequence lengths, longest first, and their document indices."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    return np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel()), segment_ids(
        counts.sum(axis=1)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= ENCODING_BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_sequence_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    lengths, doc_indices = decompose_lengths(doc_lengths, max_length)
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": binary_array(token_ids, offsets),
        }
    )
