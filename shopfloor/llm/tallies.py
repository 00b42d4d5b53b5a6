"""Aggregate key counts across the corpus and return them to the text blocks that use them.

Each block sends its distinct keys and their counts to the shards that own them. A shard sums the
counts and responds to each block in request order, so responses do not need to include keys.
Requests and responses are packed arrays. A block sends each key only once, however frequent it is,
and no global key table is ever broadcast or truncated.

The numbers of blocks and shards both grow with the corpus. In an all-to-all exchange, requests
would shrink to single keys, and the shard owning a hot key would get a request from every block.
Requests are therefore routed through a butterfly network of *relays* (Zhao and Canny, "Kylix",
2014). Each relay merges requests from a bounded number of senders and partitions the sums among
the same number of receivers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from shopfloor.llm.arrays import mix64
from shopfloor.sources.scratch import materialize

REQUEST_SCHEMA = "block long, shard long, keys binary, counts binary"
RESPONSE_SCHEMA = "block long, shard long, answer binary"


def plan_fanouts(num_shards: int, max_fan: int) -> list[int]:
    """Return the per-hop fan-outs that reach at least ``num_shards`` shards in the fewest hops."""
    if max_fan < 2:
        raise ValueError("a hop must split the keys at least in two")
    num_hops = next(
        num_hops for num_hops in count(1) if max_fan**num_hops >= num_shards
    )
    return num_hops * [
        next(fanout for fanout in count(1) if fanout**num_hops >= num_shards)
    ]


class RelayRouter:
    """Routes requests from blocks to shards and responses back. A single hop uses no relays.

    ``requests_df`` holds the blocks' requests to ``fanouts[0]`` receivers, and ``arrived`` holds
    the requests that reach the shards. The number of shards is the product of the fan-outs.
    """

    def __init__(self, requests_df: DataFrame, fanouts: Sequence[int]):
        self._hops = []
        for hop, fanout in enumerate(fanouts[1:], 1):
            relay_id = pmod(xxhash64("block"), lit(math.prod(fanouts[hop:])))
            relay_requests_df = materialize(requests_df.withColumn("relay", relay_id))
            self._hops.append((relay_requests_df, fanout))
            requests_df = _forward_requests(relay_requests_df, fanout)
        self.arrived = requests_df

    def pass_back(self, responses_df: DataFrame, width: int) -> DataFrame:
        """Route materialized shard responses (``width`` values per key) back to the blocks."""
        for relay_requests_df, fanout in reversed(self._hops):
            responses_df = materialize(
                _relay_responses(relay_requests_df, responses_df, fanout, width)
            )
        return responses_df


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers after a byte shuffle that groups bytes of equal significance."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decode the output of ``pack`` into a flat integer array."""
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a block's requests from its sorted, distinct keys and one row of counts per key."""
    order, shard_ids = _sort_by_shard(keys, num_shards)
    target_shards, starts = np.unique(shard_ids, return_index=True)
    indices_by_shard = np.split(order, starts)[1:]
    deltas = [np.diff(keys[idx] // num_shards, prepend=0) for idx in indices_by_shard]
    return pa.table(
        {
            "block": np.full(len(target_shards), block_id),
            "shard": target_shards,
            "keys": pa.array(map(pack, deltas), pa.binary()),
            "counts": pa.array(
                [pack(counts[idx].T) for idx in indices_by_shard], pa.binary()
            ),
        }
    )


def answers(
    request_table: pa.Table, response_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.Table:
    """Build a shard's responses. ``response_fn`` maps keys and summed counts to one row per key."""
    keys, totals, indices_by_request = _merge_requests(request_table)
    values = response_fn(keys, totals)
    packed = pa.array([pack(values[idx].T) for idx in indices_by_request], pa.binary())
    return request_table.select(["block", "shard"]).append_column("answer", packed)


def decode_responses(
    response_table: pa.Table, keys: np.ndarray, num_shards: int, width: int
) -> np.ndarray:
    """Decode the responses to a block into one row of ``width`` values per requested key."""
    values = np.empty((len(keys), width), np.int64)
    if len(keys):
        values_by_shard = [
            unpack(packed).reshape(width, -1)
            for packed in response_table.sort_by("shard")["answer"]
        ]
        values[_sort_by_shard(keys, num_shards)[0]] = np.hstack(values_by_shard).T
    return values


def _merge_requests(
    request_table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into them."""
    keys = [np.cumsum(unpack(packed)) for packed in request_table["keys"]]
    counts = [
        unpack(packed).reshape(-1, len(request_keys))
        for packed, request_keys in zip(request_table["counts"], keys)
    ]
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.column_stack(
        [np.bincount(inverse, column) for column in np.hstack(counts)]
    )
    indices_by_request = np.split(
        inverse, np.cumsum([len(request_keys) for request_keys in keys])
    )[:-1]
    return distinct_keys, totals.astype(np.int64), indices_by_request


def _forward_requests(relay_requests_df: DataFrame, fanout: int) -> DataFrame:
    """Merge each relay's requests and forward them as if the relay were a block.

    Each receiver's shard ID is the relay's shard ID with one base-``fanout`` digit appended.
    """

    def merge_and_forward(
        group_key: tuple[pa.Scalar, pa.Scalar], request_table: pa.Table
    ) -> pa.Table:
        relay_id, shard_id = (part.as_py() for part in group_key)
        keys, totals, _ = _merge_requests(request_table)
        outgoing = requests(relay_id, keys, totals, fanout)
        return outgoing.set_column(
            1, "shard", pa.array(shard_id * fanout + outgoing["shard"].to_numpy())
        )

    return relay_requests_df.groupBy("relay", "shard").applyInArrow(
        merge_and_forward, REQUEST_SCHEMA
    )


def _relay_responses(
    relay_requests_df: DataFrame, responses_df: DataFrame, fanout: int, width: int
) -> DataFrame:
    """Respond to each relay's incoming requests using the responses to those it forwarded."""

    def build_responses(request_table: pa.Table, response_table: pa.Table) -> pa.Table:
        return answers(
            request_table,
            lambda keys, _: decode_responses(response_table, keys, fanout, width),
        )

    with_sender_df = responses_df.withColumn("sender", expr(f"shard div {fanout}"))
    cogrouped = relay_requests_df.groupBy("relay", "shard").cogroup(
        with_sender_df.groupBy("block", "sender")
    )
    return cogrouped.applyInArrow(build_responses, RESPONSE_SCHEMA)


def _sort_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by shard, and the shard IDs in that order.

    Keys with equal quotients by ``num_shards`` map to different shards, so only quotients are sent.
    """
    quotients, remainders = np.divmod(keys, num_shards)
    rotations = (mix64(quotients.view(np.uint64)) >> np.uint64(2)).view(np.int64)
    shard_ids = ((remainders + rotations) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order].astype(np.int64)
