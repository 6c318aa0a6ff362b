"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter for exact matching."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm import count_min
from firmlink.llm.arrays import (
    coverage_mask,
    hash_spans,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from firmlink.llm.blocks import BLOCK_BYTES, DocumentBlock, BlockedCorpus
from firmlink.llm.routing import (
    ENVELOPE_SCHEMA,
    ShardRouter,
    unpack_response_bits,
    concat_received,
)
from firmlink.llm.texts import Words, split_words

_BYTES_PER_WORD = 5
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _WindowGroups:
    """Windows grouped by digest: the distinct digests, the minimum `doc_id` per digest, and each window's group index."""

    digests: np.ndarray
    first_ids: np.ndarray
    of_window: np.ndarray


@dataclass(frozen=True)
class _CandidateWindows:
    """A block's candidate duplicate windows, identified by start word and `doc_id`, and the send order of their groups."""

    words: Words
    starts: np.ndarray
    doc_ids: np.ndarray
    groups: _WindowGroups
    sent: np.ndarray


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = 13,
    block_bytes: int = BLOCK_BYTES,
    shard_windows: int = count_min.ITEMS_PER_SHARD,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every word in a window of `window_words` words that also appears in a document with a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `text` (the remaining words joined by single spaces), `n_words` and
    `n_removed`. Words are split on ASCII whitespace and compared without normalization.

    The first pass builds a count-min sketch of each block's windows; the merged sketch gives an upper bound on each
    window's frequency. The second pass groups only the candidate duplicates by the 128-bit digest of their words to
    find the first document containing each. Blocks deduplicate their windows before sending them, so frequent passages
    do not cause skew. `block_bytes` and `shard_windows` bound per-task memory, although an oversized text is still
    loaded in full, and `fan_out` bounds the number of messages a task sends. None of them affects the result.

    Null or empty text has no words, and text shorter than one window is retained. Rows with the same `doc_id` are not
    deduplicated against each other, and neither are repeats within one text. A null `doc_id` sorts last. Other columns
    are ignored, and empty input gives empty output.
    """
    blocks = BlockedCorpus(documents, block_bytes)
    router = ShardRouter(
        blocks.total_bytes // (_BYTES_PER_WORD * shard_windows) + 1, fan_out
    )

    def hash_windows(block: DocumentBlock) -> np.ndarray:
        return split_words(block.texts).window_hashes(window_words)

    def build_candidate_messages(block: DocumentBlock, estimates: pa.Table) -> pa.Table:
        candidates = _find_candidates(block, estimates, window_words)
        digests = candidates.groups.digests[candidates.sent]
        first_ids = candidates.groups.first_ids[candidates.sent]
        return router.messages(
            block.number, digests[:, 0], digests=digests, ids=first_ids
        )

    def deduplicate_block(block: DocumentBlock, responses: pa.Table) -> pa.Table:
        candidates = _find_candidates(
            block, responses.filter(pc.invert(responses["is_exact"])), window_words
        )
        has_earlier_match = np.empty(len(candidates.sent), bool)
        has_earlier_match[candidates.sent] = unpack_response_bits(
            responses.filter(responses["is_exact"])
        )
        starts = candidates.starts[
            has_earlier_match[candidates.groups.of_window]
            | _is_later_occurrence(candidates.doc_ids, candidates.groups)
        ]
        return _remove_words(
            block,
            candidates.words,
            coverage_mask(starts, starts + window_words, len(candidates.words)),
        )

    estimates = count_min.estimate_repeats(blocks, hash_windows, router).withColumn(
        "is_exact", F.lit(False)
    )
    candidate_messages = blocks.apply_with(
        estimates,
        build_candidate_messages,
        f"{ENVELOPE_SCHEMA}, digests binary, ids binary",
    )
    exact_responses = router.ask(candidate_messages, _flag_exact_repeats)
    responses = estimates.union(exact_responses.withColumn("is_exact", F.lit(True)))
    return blocks.apply_with(
        responses,
        deduplicate_block,
        "doc_id long, text string, n_words long, n_removed long",
    )


def _find_candidates(
    block: DocumentBlock, estimates: pa.Table, window_words: int
) -> _CandidateWindows:
    words = split_words(block.texts)
    is_candidate = count_min.may_repeat(words.window_hashes(window_words), estimates)
    row_indices, starts = (
        column[is_candidate] for column in words.windows(window_words)
    )
    spans = words.starts[starts], words.starts[starts + window_words]
    digests = b"".join(hash_spans(xxhash.xxh3_128_digest, words.data.tobytes(), *spans))
    doc_ids = block.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[row_indices]
    groups = _group_by_digest(np.frombuffer(digests, np.uint64), doc_ids)
    return _CandidateWindows(
        words, starts, doc_ids, groups, np.argsort(groups.digests[:, 0], kind="stable")
    )


def _group_by_digest(digest_halves: np.ndarray, doc_ids: np.ndarray) -> _WindowGroups:
    encoded = pack_binary(
        digest_halves, np.arange(0, len(digest_halves) + 1, 2)
    ).dictionary_encode()
    first_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    group_indices = encoded.indices.to_numpy()
    np.minimum.at(first_ids, group_indices, doc_ids)
    return _WindowGroups(
        unpack_binary(encoded.dictionary)[0].view(np.uint64).reshape(-1, 2),
        first_ids,
        group_indices,
    )


def _is_later_occurrence(doc_ids: np.ndarray, groups: _WindowGroups) -> np.ndarray:
    return doc_ids > groups.first_ids[groups.of_window]


def _flag_exact_repeats(parts: pa.Table) -> np.ndarray:
    doc_ids = concat_received(parts, "ids", np.int64)
    groups = _group_by_digest(concat_received(parts, "digests", np.uint64), doc_ids)
    return _is_later_occurrence(doc_ids, groups)


def _remove_words(
    block: DocumentBlock, words: Words, is_removed: np.ndarray
) -> pa.Table:
    retained_offsets = sizes_to_offsets(~is_removed)[words.offsets]
    data, starts = unpack_binary(
        pack_binary(words.data, words.starts).filter(~is_removed)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": pc.binary_slice(
                pack_binary(data, starts[retained_offsets]), 0, -1
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
        }
    )
