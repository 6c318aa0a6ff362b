"""A count-min sketch (Cormode and Muthukrishnan 2005) over all blocks of a corpus, sharded by hash range.

Distinguishing unique items from duplicates takes a few counters per item, so the sketch grows with the corpus and is
too large to collect or broadcast. Instead, each block sends every shard the matching slice of its local sketch in
sparse form. The shard merges the slices and responds with one bit per entry.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmlink.llm.blocks import DocumentBlock, BlockedCorpus
from firmlink.llm.routing import (
    ENVELOPE_SCHEMA,
    ShardRouter,
    unpack_response_bits,
    concat_received,
)

ITEMS_PER_SHARD = 1 << 21

# One odd multiplier for each row of counters.
_ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_COUNTERS_PER_ENTRY = 4
_MIN_REPEAT_COUNT = 2


def estimate_repeats(
    blocks: BlockedCorpus,
    hash_block: Callable[[DocumentBlock], np.ndarray],
    router: ShardRouter,
) -> DataFrame:
    """Return per-block responses flagging the 64-bit hashes that may be duplicated in the corpus; see `may_repeat`."""

    def sketch_block(block: DocumentBlock) -> pa.Table:
        hashes, counts = np.unique(hash_block(block), return_counts=True)
        capped_counts = np.minimum(counts, _MIN_REPEAT_COUNT).astype(np.uint8)
        return router.messages(
            block.number, hashes, codes=hashes.astype(np.uint32), counts=capped_counts
        )

    def merge_shard(messages: pa.Table) -> np.ndarray:
        return (
            estimate_counts(
                concat_received(messages, "codes", np.uint32),
                concat_received(messages, "counts", np.uint8),
            )
            >= _MIN_REPEAT_COUNT
        )

    return router.ask(
        blocks.apply(sketch_block, f"{ENVELOPE_SCHEMA}, codes binary, counts binary"),
        merge_shard,
    )


def may_repeat(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return a mask of a block's hashes that may be duplicated in the corpus, with no false negatives."""
    distinct_hashes, _ = np.unique(hashes, return_counts=True)
    bitmap = np.zeros(
        1 << (_COUNTERS_PER_ENTRY * 2 * len(distinct_hashes)).bit_length(), bool
    )
    bitmap[
        distinct_hashes[unpack_response_bits(responses)].view(np.int64)
        & len(bitmap) - 1
    ] = True
    return bitmap[hashes.view(np.int64) & len(bitmap) - 1]


def estimate_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add all counts to one sketch and return each key's minimum counter, which never underestimates its count."""
    width_bits = min((_COUNTERS_PER_ENTRY * len(keys)).bit_length(), 32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = (keys * multiplier >> np.uint32(32 - width_bits)).astype(np.intp)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, counts.astype(np.uint32))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates
