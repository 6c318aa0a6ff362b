"""Route packed entries from corpus blocks to the shards that own their hashes, and return one bit per entry.

The numbers of blocks and shards both grow with the corpus, so all-to-all messages would shrink to single entries. To
avoid this, each sender's fan-out is capped. When there are more shards than the cap, relays merge the messages of that
many senders and repartition them by the next digit of the shard ID, as in a butterfly network.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import sizes_to_offsets, pack_binary, unpack_binary

_HEADER_SCHEMA = "block long, shard long, entries long"
ENVELOPE_SCHEMA = f"{_HEADER_SCHEMA}, route binary"
RESPONSE_SCHEMA = f"{_HEADER_SCHEMA}, bits binary"

ShardHandler = Callable[[pa.Table], np.ndarray]


@dataclass(frozen=True)
class ShardRouter:
    """Routes entries to `count` equal hash ranges, with at most `fan_out` destinations per sender at each hop."""

    count: int
    fan_out: int

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2.")

    def messages(
        self, block_id: int, sorted_hashes: np.ndarray, **payloads: np.ndarray
    ) -> pa.Table:
        """Build a block's input rows for `ask`, one per destination.

        Each row has the `ENVELOPE_SCHEMA` columns plus that destination's slice of each payload array, packed as binary.
        """
        shard_ids = (sorted_hashes >> np.uint64(32)) * np.uint64(
            self.count
        ) >> np.uint64(32)
        return _build_messages(
            block_id, shard_ids.astype(np.uint32), self._first_span(), payloads
        )

    def ask(self, messages: DataFrame, handler: ShardHandler) -> DataFrame:
        """Run `handler` on each shard to compute one bit per entry, in `concat_received` order.

        Returns `RESPONSE_SCHEMA` rows addressed to the sending blocks.
        """
        return self._ask(messages, handler, self._first_span())

    def _first_span(self) -> int:
        """Return the number of shards covered by each first-hop destination."""
        span = 1
        while span * self.fan_out < self.count:
            span *= self.fan_out
        return span

    def _ask(self, messages: DataFrame, handler: ShardHandler, span: int) -> DataFrame:
        if span == 1:
            return messages.groupBy("shard").applyInArrow(
                lambda parts: _build_response(parts, handler(parts)), RESPONSE_SCHEMA
            )
        fan_out = self.fan_out
        payload_cols = messages.drop("block", "shard", "entries", "route").columns

        def sort_for_routing(parts: pa.Table) -> tuple[pa.Table, np.ndarray]:
            parts = parts.sort_by("block")
            return parts, np.argsort(
                concat_received(parts, "route", np.uint32), kind="stable"
            )

        def forward_messages(parts: pa.Table) -> pa.Table:
            parts, order = sort_for_routing(parts)
            payloads = {
                name: concat_received(parts, name, np.uint8).reshape(len(order), -1)[
                    order
                ]
                for name in payload_cols
            }
            shard_ids = concat_received(parts, "route", np.uint32)[order]
            return _build_messages(
                parts["relay"][0].as_py(), shard_ids, span // fan_out, payloads
            )

        def relay_responses(parts: pa.Table, responses: pa.Table) -> pa.Table:
            parts, order = sort_for_routing(parts)
            bits = np.empty(len(order), bool)
            bits[order] = unpack_response_bits(responses)
            return _build_response(parts, bits)

        messages_by_relay = messages.withColumn(
            "relay", F.expr(f"block DIV {fan_out}")
        ).groupBy("relay", "shard")
        responses = self._ask(
            messages_by_relay.applyInArrow(forward_messages, messages.schema),
            handler,
            span // fan_out,
        )
        responses_by_relay = responses.withColumn(
            "via", F.expr(f"shard DIV {fan_out}")
        ).groupBy("block", "via")
        return messages_by_relay.cogroup(responses_by_relay).applyInArrow(
            relay_responses, RESPONSE_SCHEMA
        )


def concat_received(parts: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Concatenate the packed `column` values that a shard received from all senders into one array of `dtype`."""
    return unpack_binary(parts[column].combine_chunks())[0].view(dtype)


def unpack_response_bits(responses: pa.Table) -> np.ndarray:
    """Unpack one sender's responses into a boolean array, in the order of the hashes it sent."""
    rows = responses.sort_by("shard").to_pylist()
    bits = [
        np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["entries"])
        for row in rows
    ]
    return np.concatenate([np.empty(0, np.uint8), *bits]).view(bool)


def _build_messages(
    sender_id: int, shard_ids: np.ndarray, span: int, payloads: Mapping[str, np.ndarray]
) -> pa.Table:
    destinations, entry_counts = np.unique(
        shard_ids.astype(np.int64) // span, return_counts=True
    )
    offsets = sizes_to_offsets(entry_counts)
    route = (
        pack_binary(shard_ids, offsets)
        if span > 1
        else pa.nulls(len(destinations), pa.binary())
    )
    envelope = {
        "block": np.full(len(destinations), sender_id),
        "shard": destinations,
        "entries": entry_counts,
        "route": route,
    }
    return pa.table(
        envelope
        | {name: pack_binary(values, offsets) for name, values in payloads.items()}
    )


def _build_response(parts: pa.Table, bits: np.ndarray) -> pa.Table:
    packed = [
        np.packbits(sender_bits).tobytes()
        for sender_bits in np.split(
            bits, sizes_to_offsets(parts["entries"].to_numpy())[1:-1]
        )
    ]
    return parts.select(["block", "shard", "entries"]).append_column(
        "bits", pa.array(packed, pa.binary())
    )
