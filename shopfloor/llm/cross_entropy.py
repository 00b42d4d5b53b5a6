"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models share the same order, smoothing, vocabulary and size. The target model is trained
on the target documents. The background model is trained on the full corpus, with counts scaled down
to the target's size. A lower loss under the target model means that a document resembles the target
more than the corpus, not just that it is easy to predict.

The corpus is stored as dictionary-encoded blocks that are never shuffled. A first aggregation pass
builds the vocabulary, and a second fetches both models' counts for each block's n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from shopfloor.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from shopfloor.llm.buckets import BucketedTable, get_shuffle_partitions
from shopfloor.llm.tallies import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    RelayRouter,
    answers,
    plan_fanouts,
    pack,
    decode_responses,
    requests,
    unpack,
)
from shopfloor.llm.texts import (
    BATCH_BYTES,
    Words,
    limit_arrow_batch_size,
    slice_batches,
    text_bytes,
)
from shopfloor.sources.scratch import materialize, new_folder

TOKENS_PER_SHARD = 2_000_000
# At this fan-out, one hop supports 8 billion tokens and two hops support 33 trillion.
MAX_FANOUT = 4096

# The boundary token ends every document and also pads the context before its first word.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3

_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, words binary, numbers binary"
_SCORE_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


def score_documents(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior: float = 200.0,
    block_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Score each document (``doc_id``, ``text``) against those whose ``doc_id`` is in ``target``.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits
    per token, and their difference as ``score``. Lower scores are more similar to the target.

    Text is split on ASCII whitespace, and A to Z are lowercased. The vocabulary contains words that
    occur at least ``min_count`` times in the target; all others map to one unknown token. Each
    order is interpolated with the next lower order using ``prior`` pseudo-counts, and unigrams use
    add-one smoothing. Scoring is leave-one-out: a document's own n-grams are excluded from the
    counts. Its duplicates still count and bias it toward the background, so deduplicate first.

    ``block_bytes`` sets the amount of text per block, and ``max_fan`` caps the number of requests
    that a block or relay sends. Neither affects the scores.

    Null or blank text is scored as a single end token. Duplicate rows are separate documents, and a
    row with a null id is never in the target. Other columns are ignored. An empty target produces
    an empty vocabulary, and empty input produces empty output.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")
    blocks = _store_blocks(documents, block_bytes)
    target_positions = _locate_target_documents(blocks, target)
    n_documents, n_tokens = zip(_sizes(target_positions), _sizes(blocks))
    n_shards = max(
        get_shuffle_partitions(documents.sparkSession), n_tokens[1] // TOKENS_PER_SHARD
    )
    fanouts = plan_fanouts(n_shards, max_fan)

    vocabulary, n_words, id_limit = _build_vocabulary(
        blocks, target_positions, fanouts, min_count
    )
    models = _ModelParams(
        order, prior, fanouts[0], n_words + 2, id_limit | 1, n_documents, n_tokens
    )

    def aggregate_counts(shard_requests: pa.Table) -> pa.Table:
        return answers(shard_requests, lambda _, totals: totals)

    side_inputs = target_positions.unionByName(vocabulary, allowMissingColumns=True)
    router = RelayRouter(
        _cogroup_blocks(blocks, side_inputs, models.requests, REQUEST_SCHEMA), fanouts
    )
    counts = materialize(
        router.arrived.groupBy("shard").applyInArrow(aggregate_counts, RESPONSE_SCHEMA)
    )
    counts = router.pass_back(counts, width=2)
    side_inputs = side_inputs.unionByName(
        counts.withColumn("kind", lit("counts")), allowMissingColumns=True
    )
    losses = _cogroup_blocks(blocks, side_inputs, models.losses, _SCORE_SCHEMA)
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


class _Block:
    """A stored block and its cogrouped side inputs: target positions, word ids and counts."""

    def __init__(self, stored: pa.Table, side_inputs: pa.Table):
        self.number = stored["block"][0].as_py()
        self.doc_ids = stored["doc_ids"][0].values
        self.lengths = stored["lengths"][0].values.to_numpy()
        self.words = unpack(stored["words"][0])
        self.numbers = unpack(stored["numbers"][0])
        self.in_target = np.zeros(len(self.lengths), bool)
        self.in_target[pc.list_flatten(side_inputs["positions"]).to_numpy()] = True
        self._sent = side_inputs

    def answers(self, kind: str) -> pa.Table:
        return self._sent.filter(pc.field("kind") == kind)


@dataclass(frozen=True)
class _ModelParams:
    """Parameters shared by both models. Tuple fields are ordered (target, background)."""

    order: int
    prior: float
    fan: int
    vocabulary_size: int
    radix: int
    n_documents: tuple[int, int]
    n_tokens: tuple[int, int]

    def requests(self, block: _Block) -> pa.Table:
        """Build requests containing a block's local n-gram counts for all orders."""
        keys, key_indices = self._grams(block)
        counts = _count_frequencies(
            key_indices, np.repeat(block.in_target, block.lengths + 1), len(keys)
        )
        return requests(block.number, keys, counts, self.fan)

    def losses(self, block: _Block) -> pa.Table:
        """Compute the mean loss of each document in a block under both models."""
        keys, key_indices = self._grams(block)
        totals = decode_responses(block.answers("counts"), keys, self.fan, 2)
        doc_lengths = block.lengths + 1
        in_target = block.in_target
        doc_indices = segment_ids(doc_lengths)
        doc_starts = lengths_to_offsets(doc_lengths)[:-1]
        doc_counts_by_order = [
            _occurrence_counts(doc_indices * len(keys) + ngrams)
            for ngrams in key_indices
        ]

        scores = {
            "doc_id": block.doc_ids,
            "in_target": in_target,
            "n_tokens": doc_lengths,
        }
        scales = 1, self.n_tokens[0] / self.n_tokens[1]
        for model, (name, in_training) in enumerate(
            (("target", in_target), ("background", doc_lengths > 0))
        ):
            probs = 1 / self.vocabulary_size
            prior = self.vocabulary_size
            scale = scales[model]
            context_counts = (self.n_tokens[model] - in_training * doc_lengths)[
                doc_indices
            ]
            for ngrams, doc_counts in zip(key_indices, doc_counts_by_order):
                counts = totals[ngrams, model] - in_training[doc_indices] * doc_counts
                probs = (scale * counts + prior * probs) / (
                    scale * context_counts + prior
                )
                # The next order's context is the n-gram that ends one token earlier.
                context_counts = np.roll(counts, 1)
                prior = self.prior
                context_counts[doc_starts] = self.n_documents[model] - in_training
            scores[f"{name}_loss"] = (
                np.add.reduceat(-np.log2(probs), doc_starts) / doc_lengths
            )
        return pa.table(scores)

    def _grams(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct n-gram keys and indices into them by order and end token.

        A key encodes its word ids as base-``radix`` digits. The encoding is exact if it fits in
        64 bits, and acts as a hash on overflow.
        """
        word_ids = decode_responses(
            block.answers("ids"), block.words, self.fan, 1
        ).ravel()
        tokens = np.insert(word_ids[block.numbers], np.cumsum(block.lengths), _BOUNDARY)
        keys = [tokens]
        positions = concat_ranges(0, block.lengths + 1)
        for lag in range(1, self.order):
            lagged_tokens = np.where(positions >= lag, np.roll(tokens, lag), _BOUNDARY)
            keys.append(keys[-1] * self.radix + lagged_tokens)
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        return unique_keys, key_indices.reshape(self.order, -1)


def _store_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Store documents as dictionary-encoded blocks: distinct word hashes and an index per word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            words = Words.of(batch["text"])
            hashes, word_indices = np.unique(
                words.hashes().view(np.int64), return_inverse=True
            )
            offsets = pa.array([0, len(batch)], pa.int32())
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(offsets, batch["doc_id"]),
                    "lengths": pa.ListArray.from_arrays(offsets, words.per_text),
                    "words": [pack(hashes)],
                    "numbers": [pack(word_indices)],
                }
            )

    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    blocks = texts.mapInArrow(encode, _BLOCK_SCHEMA)
    folder = new_folder(spark, "blocks", until_exit=True)
    table = BucketedTable(spark, folder, f"block long, {_BLOCK_SCHEMA}")
    table.append(
        blocks.withColumn("block", monotonically_increasing_id()), gather=False
    )
    return table.read()


def _locate_target_documents(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``positions`` and ``lengths`` of target documents in each block that has any."""
    documents = blocks.select("block", posexplode(arrays_zip("doc_ids", "lengths")))
    target_docs = documents.join(
        target.select("doc_id"), expr("col.doc_ids = doc_id"), "left_semi"
    )
    target_positions = target_docs.groupBy("block").agg(
        collect_list("pos").alias("positions"),
        collect_list("col.lengths").alias("lengths"),
    )
    return materialize(target_positions)


def _sizes(blocks: DataFrame) -> tuple[int, int]:
    """Return the document count and token count."""
    lengths = blocks.select(explode("lengths").alias("words"))
    n_documents, n_tokens = lengths.agg(count("*"), F.sum(col("words") + 1)).first()
    return n_documents, n_tokens or 0


def _cogroup_blocks(
    blocks: DataFrame,
    side_inputs: DataFrame,
    func: Callable[[_Block], pa.Table],
    schema: str,
) -> DataFrame:
    def process_block(stored: pa.Table, block_inputs: pa.Table) -> pa.Table:
        return func(_Block(stored, block_inputs))

    return (
        blocks.groupBy("block")
        .cogroup(side_inputs.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _build_vocabulary(
    blocks: DataFrame, target_positions: DataFrame, fanouts: list[int], min_count: int
) -> tuple[DataFrame, int, int]:
    """Return per-block word id responses, the vocabulary word count and an upper bound on ids."""
    n_shards = math.prod(fanouts)

    def build_requests(block: _Block) -> pa.Table:
        target_word_indices = block.numbers[np.repeat(block.in_target, block.lengths)]
        counts = np.bincount(target_word_indices, minlength=len(block.words))
        return requests(block.number, block.words, counts, fanouts[0])

    def build_responses(shard: tuple[pa.Scalar], shard_requests: pa.Table) -> pa.Table:
        n_shard_words = 0

        def assign_ids(_: np.ndarray, totals: np.ndarray) -> np.ndarray:
            nonlocal n_shard_words
            in_vocabulary = totals[:, 0] >= min_count
            n_shard_words = in_vocabulary.sum()
            ids = (
                _FIRST_WORD
                + (np.cumsum(in_vocabulary) - 1) * n_shards
                + shard[0].as_py()
            )
            return np.where(in_vocabulary, ids, _UNKNOWN)

        responses = answers(shard_requests, assign_ids)
        return responses.append_column(
            "shard_words", pa.array(np.full(len(responses), n_shard_words))
        )

    router = RelayRouter(
        _cogroup_blocks(blocks, target_positions, build_requests, REQUEST_SCHEMA),
        fanouts,
    )
    by_shard = router.arrived.groupBy("shard")
    responses = materialize(
        by_shard.applyInArrow(build_responses, f"{RESPONSE_SCHEMA}, shard_words long")
    )
    shard_sizes = responses.groupBy("shard").agg(F.max("shard_words").alias("words"))
    n_words, max_shard_words = (
        n or 0 for n in shard_sizes.agg(F.sum("words"), F.max("words")).first()
    )
    word_ids = router.pass_back(responses.drop("shard_words"), width=1)
    return (
        word_ids.withColumn("kind", lit("ids")),
        n_words,
        _FIRST_WORD + max_shard_words * n_shards,
    )


def _count_frequencies(
    key_indices: np.ndarray, in_target: np.ndarray, n_keys: int
) -> np.ndarray:
    """Count each key's occurrences over the target tokens and over all tokens."""
    subsets = key_indices[..., in_target], key_indices
    return np.column_stack(
        [np.bincount(subset.ravel(), minlength=n_keys) for subset in subsets]
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
