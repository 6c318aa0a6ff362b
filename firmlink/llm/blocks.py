"""Partition a corpus into blocks of whole documents that are stable across passes.

One pass can refer to a byte or window by its offset within a block, and a later pass can resolve that offset. The text
is shuffled, but never exploded into one row per window.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.scratch import store

BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class DocumentBlock:
    """The documents in one block, sorted by id and text for a deterministic order."""

    number: int
    doc_ids: pa.Array
    texts: pa.Array


class BlockedCorpus:
    """The `doc_id` and `text` of all documents, hash-partitioned into blocks of about `block_bytes`."""

    def __init__(self, documents: DataFrame, block_bytes: int):
        self.spark = documents.sparkSession
        rows = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
        row_hash = F.xxhash64("doc_id", "text")
        hash_stats = rows.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("bytes"), F.count("*").alias("copies")
        )
        self.total_bytes, max_duplicate_bytes = hash_stats.selectExpr(
            "nvl(sum(bytes), 0)", "max(IF(copies > 1, bytes, 0))"
        ).first()
        num_blocks = F.lit(self.total_bytes // block_bytes + 1)
        if (max_duplicate_bytes or 0) <= block_bytes:
            self._rows = rows.withColumn("block", F.pmod(row_hash, num_blocks))
        else:
            # Duplicate rows differ only by position, which is nondeterministic until the result is materialized.
            self._rows = store(
                rows.withColumn(
                    "block",
                    F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_blocks),
                )
            )

    def apply(
        self, func: Callable[[DocumentBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block."""
        return self._rows.groupBy("block").applyInArrow(
            lambda key, rows: func(_to_block(key, rows)), schema
        )

    def apply_with(
        self,
        side_input: DataFrame,
        func: Callable[[DocumentBlock, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `side_input` on `block`, and apply `func` to each block and its matching rows."""
        cogrouped = self._rows.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, rows, side_rows: func(_to_block(key, rows), side_rows), schema
        )


def _to_block(key: tuple[pa.Scalar], rows: pa.Table) -> DocumentBlock:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return DocumentBlock(
        key[0].as_py(), rows["doc_id"].combine_chunks(), rows["text"].combine_chunks()
    )
