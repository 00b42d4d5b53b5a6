"""Near-duplicate detection with SetSketch: LSH banding, likelihood filtering, exact verification.

1. Sketch each text's shingles, and merge texts with identical shingle sets into one node.
2. Bucket together nodes whose registers match across an entire band.
3. Within each bucket, use the joint likelihood of two sketches to prune pairs that can't be similar
   enough. The connected components that remain are *candidate clusters*, and every true link lies
   inside one.
4. Within each cluster, compare the full sets exactly.

Each text is shuffled to its cluster once, regardless of its number of bands or candidate pairs.
Buckets and clusters are processed in tiles, with no size limit.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shopfloor.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    segment_ids,
    concat_ranges,
)
from shopfloor.llm.linking import (
    assign_node_ids,
    connected_components,
    find_representatives,
    local_components,
)
from shopfloor.llm.setsketch import JointLikelihood, band_keys, sketch
from shopfloor.llm.shingles import exact_sets, hashed_sets
from shopfloor.llm.texts import (
    Words,
    binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    slice_batches,
    text_bytes,
)
from shopfloor.llm.tiles import link_within_groups
from shopfloor.operators.joins import salted_join
from shopfloor.operators.ranking import top_per_group
from shopfloor.sources.scratch import materialize, temporary_table

BLOCK_DOCUMENTS = 500
# A block of texts has fewer documents if they average more shingles than this.
_SHINGLES_PER_DOCUMENT = 1000
# Limits the size of the broadcast used to prefilter texts for verification.
_ID_SLOTS = 1 << 22
_PAIRS_PER_BATCH = 20_000
_COLUMNS_PER_BATCH = 4096

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_digest binary, registers binary"
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    **options: float,
) -> DataFrame:
    """Label near-duplicate groups. See ``group_near_duplicates`` for options and edge cases.

    Returns for each input row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept``, which is true if the two ids are equal (null-safe).
    """
    doc_id = col("document.doc_id")
    component = col("leader.doc_id")
    return group_near_duplicates(documents, shingle_words, threshold, **options).select(
        doc_id,
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep one full row per group. ``options`` are passed to ``group_near_duplicates``."""
    keep_keys = (
        group_near_duplicates(documents, **options)
        .where("document = leader")
        .select("document")
    )
    rows = documents.where(isnotnull("doc_id"))
    rows = rows.select(
        struct(*_document_key()).alias("document"), struct("*").alias("row")
    )
    deduplicated = top_per_group(
        rows.join(keep_keys, "document", "left_semi"), ["document"], ["document"], 1
    )
    return deduplicated.select("row.*").unionByName(documents.where(isnull("doc_id")))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    band_width: int = 6,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns for each input row its ``document`` (a struct of ``doc_id`` and ``text_hash``), its
    ``n_shingles`` and its ``leader`` (the smallest document in its connected component). Words are
    split on ASCII whitespace, and A to Z are lowercased.

    There are no false positives. A pair exactly at the threshold is missed with a probability of
    about ``miss_rate``, which determines the number of bands; more similar pairs are missed far
    less often. Wider bands give larger sketches but fewer random collisions, which is worthwhile
    on very large corpora.

    Null and blank texts have no shingles and are never linked, nor are rows with a null id.
    Duplicate rows get the same result. Rows that only share an id are each compared by their own
    text, and the id doesn't link them. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit_arrow_batch_size(documents.sparkSession)
    num_bands = bands_needed(threshold, band_width, miss_rate)
    texts = documents.select(*_document_key(), text_bytes().alias("text"))
    sketch_fn = partial(
        _sketch_texts, shingle_words=shingle_words, registers=num_bands * band_width
    )
    sketches = materialize(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA))

    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    nodes = sketches.where(is_linkable).groupBy("set_digest", "n_shingles")
    document = struct("doc_id", "text_hash")
    registers = F.min("registers").alias("registers")
    nodes = assign_node_ids(
        nodes.agg(F.min(document).alias("first"), count("*").alias("copies"), registers)
    )

    buckets = _find_candidate_buckets(nodes, num_bands)
    node_sketches = nodes.select(
        "node", "n_shingles", "registers", lit(1).alias("weight")
    )
    with temporary_table(buckets.join(node_sketches, "node")) as members:
        candidate_fn = partial(
            _find_candidate_links, threshold=threshold, miss_rate=miss_rate
        )
        clusters = connected_components(
            link_within_groups(members, block_documents, candidate_fn)
        )
        node_stats = members.select("node", "n_shingles", "centrality").distinct()
        clusters = materialize(clusters.join(node_stats, "node"))
    with temporary_table(_join_member_texts(clusters, nodes, texts)) as members:
        verify_fn = partial(
            _find_exact_links, shingle_words=shingle_words, threshold=threshold
        )
        links = link_within_groups(
            members, block_documents * _SHINGLES_PER_DOCUMENT, verify_fn
        )

    representatives = nodes.join(find_representatives(nodes, links), "node", "left")
    representatives = representatives.where("copies > 1 OR leader < first").select(
        "set_digest", "copies", coalesce("leader", "first").alias("leader")
    )
    joined = salted_join(
        sketches.where(is_linkable),
        materialize(representatives),
        "set_digest",
        "copies",
        "doc_id",
        "left",
    )
    joined = joined.unionByName(sketches.where(~is_linkable), allowMissingColumns=True)
    return joined.select(
        document.alias("document"),
        "n_shingles",
        coalesce("leader", document).alias("leader"),
    )


def bands_needed(threshold: float, band_width: int, miss_rate: float) -> int:
    """Return the number of bands for a false negative rate of ``miss_rate`` at the threshold."""
    band_miss_rate = max(1 - threshold**band_width, miss_rate)
    return math.ceil(math.log(miss_rate) / math.log(band_miss_rate))


def _document_key() -> tuple[Column, Column]:
    """Return a row's id and a text hash that distinguishes different texts with the same id."""
    return col("doc_id").cast("long").alias("doc_id"), xxhash64(text_bytes()).alias(
        "text_hash"
    )


def _find_candidate_buckets(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Return the members of each bucket with more than one node, shuffling only keys and ids.

    A node's ``centrality`` is the total size of its buckets, which is higher for an original
    document than for its edited copies.
    """

    def hash_bands(registers: pa.Array) -> pa.Array:
        hashes = (
            band_keys(_decode_sketches(registers), num_bands).ravel().view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(hashes) + 1, num_bands, np.int32), hashes
        )

    bucket_key = explode_outer(arrow_udf(hash_bands, "array<long>")("registers"))
    banded = nodes.select("node", bucket_key.alias("group"))
    with temporary_table(banded) as banded:
        shared_buckets = materialize(banded.groupBy("group").count().where("count > 1"))
        centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
        return materialize(
            banded.join(shared_buckets, "group").select("group", "node", centrality)
        )


def _join_member_texts(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join cluster members to their texts, prefiltering by id hash to reduce the shuffle."""
    weight = greatest("n_shingles", lit(_SHINGLES_PER_DOCUMENT)).alias("weight")
    members = clusters.select(
        col("component").alias("group"), "node", "centrality", weight
    )
    members = materialize(members.join(nodes.select("node", "first.*"), "node"))
    slot = pmod(xxhash64("doc_id"), _ID_SLOTS).alias("slot")
    member_slots = broadcast(members.select(slot).distinct())
    prefiltered = (
        texts.select("*", slot).join(member_slots, "slot", "left_semi").drop("slot")
    )
    join_keys = ["doc_id", "text_hash"]
    return (
        prefiltered.join(members, join_keys).dropDuplicates(join_keys).drop(*join_keys)
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int, registers: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, sizes = hashed_sets(Words.of(batch["text"]), shingle_words)
        sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        sketches = sketch(shingles, sizes, registers).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "set_digest": [
                    hashlib.sha256(members).digest()[:16] for members in sets
                ],
                "registers": binary_array(
                    sketches, np.arange(len(batch) + 1) * registers
                ),
            }
        )


def _decode_sketches(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(registers)[0].reshape(len(registers), -1)


def _find_candidate_links(
    rows: pa.Table, bounds: np.ndarray, threshold: float, miss_rate: float
) -> np.ndarray:
    """Link the rows in each tile whose sketches may meet the similarity threshold."""
    sketches = _decode_sketches(rows["registers"])
    sizes = rows["n_shingles"].to_numpy()
    indices = np.arange(len(rows))
    pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - indices - 1
    roots = indices.copy()
    for chunk in chunk_slices(pair_counts, _PAIRS_PER_BATCH):
        row_ids = indices[chunk]
        counts = pair_counts[chunk]
        pairs = np.stack(
            (np.repeat(row_ids, counts), concat_ranges(row_ids + 1, counts))
        )
        src, dst = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        likelihood = JointLikelihood(
            sketches[src], sketches[dst], sizes[src], sizes[dst]
        )
        is_candidate = likelihood.may_reach(threshold, miss_rate)
        if is_candidate.any():
            merged, new_roots = local_components(
                roots[src[is_candidate]], roots[dst[is_candidate]]
            )
            roots[merged] = new_roots
            roots = roots[roots]
    return np.stack((indices, roots))


def _find_exact_links(
    rows: pa.Table, bounds: np.ndarray, shingle_words: int, threshold: float
) -> np.ndarray:
    """Link the rows in each tile that meet the Jaccard threshold, in exact integer arithmetic."""
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    links = []
    for start, end in zip(bounds, bounds[1:]):
        shingles, sizes = exact_sets(Words.of(rows["text"][start:end]), shingle_words)
        intersection = _intersection_sizes(shingles, sizes)
        union = sizes[:, None] + sizes - intersection
        linked = np.triu(
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator, 1
        )
        links.append(start + np.stack(local_components(*np.nonzero(linked))))
    return np.hstack(links)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_ids = segment_ids(sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, is_shared.sum() - start)
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
