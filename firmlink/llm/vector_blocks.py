"""Store integer vectors in Hilbert-ordered Parquet blocks, each with a zone map that bounds its scores."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import pack_binary, unpack_binary
from firmlink.scratch import store

ZONE_MAP_COLUMNS = ("low", "high", "first_label", "last_label")
_BLOCK_SCHEMA = "ids binary, labels binary, vectors binary, low binary, high binary, first_label long, last_label long"
_CURVE_BITS = 6
_MAX_BLOCK_RANGES = 64


@dataclass(frozen=True)
class VectorSpace:
    """The dimensionality of the vectors and the value range (`lowest` to `highest`) of their components."""

    dimensions: int
    lowest: int
    highest: int

    @property
    def reach(self) -> int:
        """The maximum absolute value of a component."""
        return max(-self.lowest, self.highest)

    @property
    def score_limit(self) -> int:
        """An upper bound on the absolute value of any inner product, score bound or partial sum."""
        return self.dimensions * self.reach**2

    @property
    def component_type(self) -> np.dtype:
        """The smallest dtype that can represent every component."""
        return np.min_scalar_type(-self.reach - 1)

    def packed(
        self, vectors: np.ndarray, offsets: np.ndarray | None = None
    ) -> pa.Array:
        """Serialize each vector, or each group of vectors delimited by `offsets`, as one binary value."""
        return pack_binary(
            vectors.astype(self.component_type),
            np.arange(len(vectors) + 1) if offsets is None else offsets,
        )

    def unpacked(self, values: pa.Array) -> np.ndarray:
        """Deserialize binary values into vectors. Uses float64, which multiplies fastest, if exact, and int64 otherwise."""
        vectors = (
            unpack_binary(values)[0]
            .view(self.component_type)
            .reshape(-1, self.dimensions)
        )
        return vectors.astype(np.float64 if self.score_limit < 2**53 else np.int64)

    def curve_places(self, vectors: np.ndarray) -> pa.Array:
        """Return binary sort keys that order the vectors by the Hilbert index of their grid cells."""
        cells = ((vectors - self.lowest) << _CURVE_BITS) // (
            self.highest - self.lowest + 1
        )
        return pack_binary(
            hilbert_index(cells, _CURVE_BITS), np.arange(len(vectors) + 1)
        )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, as big-endian bytes (Skilling 2004)."""
    axes = cells.T.astype(np.uint8, order="C")
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


def score_bounds(
    anchors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum inner product of each anchor with any point in each bounding box."""
    positive = np.maximum(anchors, 0).T
    negative = np.minimum(anchors, 0).T
    return (low @ positive + high @ negative).astype(np.int64), (
        high @ positive + low @ negative
    ).astype(np.int64)


def write_blocks(
    df: DataFrame, sort_columns: Sequence[str], space: VectorSpace, block_rows: int
) -> DataFrame:
    """Sort rows (`vec_id`, `label`, packed `vector`) and write one row per `block`, including its `ZONE_MAP_COLUMNS`.

    Block ids are increasing but not consecutive. Ties are broken by id, so duplicate vectors also spread across blocks
    and tasks.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = np.arange(0, len(batch), block_rows)
            offsets = np.append(starts, len(batch))
            labels = batch["label"].to_numpy()
            vectors = space.unpacked(batch["vector"])
            yield pa.record_batch(
                {
                    "ids": pack_binary(batch["vec_id"].to_numpy(), offsets),
                    "labels": pack_binary(labels, offsets),
                    "vectors": space.packed(vectors, offsets),
                    "low": space.packed(np.minimum.reduceat(vectors, starts)),
                    "high": space.packed(np.maximum.reduceat(vectors, starts)),
                    "first_label": np.minimum.reduceat(labels, starts),
                    "last_label": np.maximum.reduceat(labels, starts),
                }
            )

    sorted_df = df.repartitionByRange(*sort_columns, "vec_id").sortWithinPartitions(
        *sort_columns, "vec_id"
    )
    blocks = sorted_df.select("vec_id", "label", "vector").mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )
    return store(blocks.withColumn("block", F.monotonically_increasing_id()))


def block_range_filter(blocks: DataFrame) -> str:
    """Build a SQL predicate of a few id ranges that cover every `block` in the stored table `blocks`.

    The predicate is pushed down to Parquet, which uses min/max statistics to skip files and row groups outside the ranges.
    """
    width = blocks.selectExpr(
        f"nvl(max(block), 0) DIV {_MAX_BLOCK_RANGES} + 1"
    ).scalar()
    bins = blocks.select("block", width.alias("width")).groupBy(
        F.expr("block DIV width")
    )
    ranges = sorted(bins.agg(F.min("block"), F.max("block")).collect())
    return (
        " OR ".join(
            f"block >= {first} AND block <= {last}" for _, first, last in ranges
        )
        or "false"
    )
