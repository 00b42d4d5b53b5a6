"""Batch tokenization that produces the same token IDs as the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shopfloor.llm.arrays import lengths_to_offsets, concat_ranges
from shopfloor.llm.texts import binary_array, flatten_bytes, is_word_byte, text_chunks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTES_PER_CALL = 4096


def read_tokenizer_json(spark: SparkSession, path: str | None = None) -> str:
    """Read tokenizer JSON from a Spark-readable path, or the default file in ``$TOKENIZER_DIR``."""
    if path is not None:
        return spark.read.text(path, wholetext=True).first()[0]
    default_path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
    with open(default_path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Batch encoder that tokenizes each distinct word only once.

    This is several times faster than encoding each text, and is exact for byte-level tokenizers,
    whose tokens never cross the split points used here. Texts are encoded unsplit if they contain
    a special token or the tokenizer is of another type.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pre_tokenizer = (
            json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        )
        self._by_words = (
            self._tokenizer.normalizer is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's slice, concatenated token IDs and token count per text."""
        chunks = text_chunks(texts)
        words, text_offsets = zip(*(self._cut(texts[chunk]) for chunk in chunks))
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        chunk_ends = np.cumsum([len(chunk_words) for chunk_words in words])
        del words
        pa.default_memory_pool().release_unused()
        ids, counts = self._encode_each(dict_encoded.dictionary)
        starts = lengths_to_offsets(counts)
        for chunk, offsets, word_ids in zip(
            chunks, text_offsets, np.split(dict_encoded.indices.to_numpy(), chunk_ends)
        ):
            lengths = counts[word_ids]
            yield chunk, ids[concat_ranges(starts[word_ids], lengths)], np.diff(
                lengths_to_offsets(lengths)[offsets]
            )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable segments and each text's offsets into them."""
        data, offsets = flatten_bytes(texts)
        splits = np.zeros(len(data) + 1, bool)
        if self._by_words:
            in_word = is_word_byte(data)
            non_space = data > 32
            for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
                non_space &= data != lead_byte
            splits[1:-1] = in_word[:-1] & (data[:-1] < 128) & ~in_word[1:]
            splits[:-2] |= (data[:-1] == 32) & non_space[1:]
            for token in self._tokenizer.get_added_tokens_decoder().values():
                for text_idx in np.flatnonzero(
                    pc.match_substring(texts, token.content)
                ):
                    splits[offsets[text_idx] : offsets[text_idx + 1]] = False
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        return binary_array(data, splits), np.searchsorted(splits, offsets)

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, "<u4")]
        counts = np.zeros(len(words), np.int64)
        for chunk in text_chunks(words, _BYTES_PER_CALL):
            inputs = [
                word.decode(errors="replace") for word in words[chunk].to_pylist()
            ]
            encoded = self._tokenizer.encode(
                inputs, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            counts[chunk] = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(inputs)
            )
        return np.concatenate(ids), counts
