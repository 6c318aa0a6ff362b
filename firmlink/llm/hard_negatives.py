"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Vectors are quantized to integers, so scores are exact. Candidates are clustered into blocks along a Hilbert curve. A
search first checks the blocks' zone maps against each anchor's score windows, and scores a block only for the anchors
where interval arithmetic cannot prune it. An initial probe of the most promising blocks tightens the windows, since no
row scoring below the probe's top k can be in the final top k. The result is identical to a brute-force search.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.llm.arrays import (
    build_struct_lists,
    sizes_to_offsets,
    expand_ranges,
    unpack_binary,
)
from firmlink.llm.vector_blocks import (
    ZONE_MAP_COLUMNS,
    VectorSpace,
    block_range_filter,
    score_bounds,
    write_blocks,
)
from firmlink.operators.ranking import top_per_group, with_position
from firmlink.scratch import store

_NO_LIMIT = 2**63 - 1
_ZONE_MAPS_PER_TASK = 4096


@dataclass(frozen=True)
class MiningConfig:
    """The number of `positives` per anchor and `negatives` per positive.

    A negative must score between `min_percent` and `max_percent` of its positive's score. Each vector component x is
    quantized to `floor(scale * x)`.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256


@dataclass(frozen=True)
class TilingConfig:
    """Task sizing for the search. These settings do not affect the result.

    A task scores at most `batch_anchors` anchors against a shelf: a group of `shelf_blocks` blocks of `block_rows` rows
    each. If the blocks span more than one shelf, each batch first probes `probe_blocks` of them.
    """

    block_rows: int = 256
    shelf_blocks: int = 128
    batch_anchors: int = 2048
    probe_blocks: int = 16


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Build training triplets for the anchor rows of `embeddings` (`vec_id`, integer `label`, `embedding`).

    Returns `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`, `positive_score` and
    `negative_score`. Rows are ranked by descending inner product with the anchor, with ties broken by the smaller id.
    Positives are the top-ranked other rows with the anchor's label. A positive with no negative in its score window
    produces no output row.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors, including
    empty ones, are zero-padded. Duplicate ids keep the row with the maximum (label, vector). Other columns are ignored,
    and empty input gives empty output. Raises ValueError if components are so large that a score could exceed 64 bits.
    """
    quantized, space = quantize_embeddings(embeddings, is_anchor, mining.scale)
    anchors = quantized.filter("is_anchor").withColumnRenamed("vec_id", "anchor_id")

    def search_top_k(
        windowed_anchors: DataFrame, sort_cols: Sequence[str], same_label: bool, k: int
    ) -> DataFrame:
        blocks = write_blocks(quantized, sort_cols, space, tiling.block_rows)
        return WindowSearch(space, tiling, same_label, k).run(
            assign_batches(windowed_anchors, sort_cols, tiling), blocks
        )

    unbounded_window = F.expr(
        f"array(named_struct('name', 0L, 'floor', -{_NO_LIMIT}L, 'ceiling', {_NO_LIMIT}L))"
    )
    nearest = search_top_k(
        anchors.withColumn("windows", unbounded_window),
        ["label", "curve"],
        True,
        mining.positives,
    )
    positives = store(
        nearest.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )
    )

    def bound_sql(percent: int) -> str:
        return f"greatest(least(CAST(positive_score AS decimal(19)) * {percent} * 0.01, {_NO_LIMIT}), -{_NO_LIMIT})"

    floor = f"bigint(ceil({bound_sql(mining.min_percent)}))"
    ceiling = f"bigint(floor({bound_sql(mining.max_percent)}))"
    window = F.expr(
        f"struct(positive_id AS name, {floor} AS floor, {ceiling} AS ceiling)"
    )
    windows = positives.groupBy("anchor_id").agg(
        F.collect_list(window).alias("windows")
    )
    negatives = search_top_k(
        anchors.join(windows.hint("merge"), "anchor_id"),
        ["curve"],
        False,
        mining.negatives,
    )
    triplets = negatives.withColumnRenamed("name", "positive_id").join(
        positives.hint("merge"), ["anchor_id", "positive_id"]
    )
    return triplets.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> tuple[DataFrame, VectorSpace]:
    """Materialize the valid, deduplicated rows and return them with their vector space.

    Each row gets a packed integer `vector` and its Hilbert index, `curve`.
    """
    typed_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid_df = typed_df.dropna().filter(
        "forall(embedding, x -> abs(x) < double('inf'))"
    )
    stats_exprs = (
        "max(size(embedding))",
        "min(array_min(embedding))",
        "max(array_max(embedding))",
    )
    dimensions, *bounds = valid_df.selectExpr(*stats_exprs).first()
    min_value, max_value = (
        int(np.clip(np.floor(scale * (bound or 0.0)), -_NO_LIMIT, _NO_LIMIT))
        for bound in bounds
    )
    space = VectorSpace(dimensions or 1, min(min_value, 0), max(max_value, 0))
    if space.score_limit >= _NO_LIMIT:
        raise ValueError(
            f"Components from {bounds[0]} to {bounds[1]} are too large for 64-bit scores at scale {scale}."
        )

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            embedding = batch["embedding"]
            vectors = np.zeros((len(batch), space.dimensions), np.int64)
            value_indices = expand_ranges(
                np.zeros(len(batch), np.int64), embedding.value_lengths().to_numpy()
            )
            vectors[value_indices] = np.floor(scale * embedding.flatten().to_numpy())
            batch = batch.drop_columns(["embedding"]).append_column(
                "vector", space.packed(vectors)
            )
            yield batch.append_column("curve", space.curve_places(vectors))

    deduplicated = valid_df.groupBy("vec_id").agg(
        F.expr("max(struct(label, embedding, is_anchor)) AS row")
    )
    schema = "vec_id long, label long, is_anchor boolean, vector binary, curve binary"
    return (
        store(
            deduplicated.select("vec_id", "row.*").mapInArrow(quantize_batches, schema)
        ),
        space,
    )


def assign_batches(
    anchors: DataFrame, sort_cols: Sequence[str], tiling: TilingConfig
) -> DataFrame:
    """Materialize anchors with a `batch` id. Nearby anchors share a batch, so they prune the same blocks."""
    numbered = with_position(anchors, [*sort_cols, "anchor_id"], "seat", after=-1)
    columns = ("anchor_id", "label", "vector", "windows")
    return store(
        numbered.selectExpr(f"seat DIV {tiling.batch_anchors} AS batch", *columns)
    )


@dataclass(frozen=True)
class WindowSearch:
    """Finds the top `count` rows in each score window of each anchor, with either the same or a different label."""

    space: VectorSpace
    tiling: TilingConfig
    same_label: bool
    count: int

    def run(self, anchors: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return the top rows (`vec_id`, `score`, `rank`) per `anchor_id` and window `name`."""
        if blocks.count() > self.tiling.shelf_blocks:
            anchors = self.narrowed(anchors, blocks)
        tile_keys = ["batch", "shelf"]
        num_partitions = settings.shuffle_partitions(blocks.sparkSession)
        read_plan = store(
            self.reads(anchors, blocks).withColumn(
                "shelf", F.expr(f"block DIV {self.tiling.shelf_blocks}")
            )
        )
        tile_blocks = blocks.filter(block_range_filter(read_plan)).join(
            read_plan.hint("merge"), "block"
        )
        tile_anchors = anchors.join(
            read_plan.select(*tile_keys).distinct().hint("merge"), "batch"
        ).toDF(*anchors.columns, "shelf")
        # Fix the partition count: tiles are small but compute-heavy, so Spark must not coalesce them.
        grouped = [
            df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (tile_anchors, tile_blocks)
        ]
        schema = "anchor_id long, name long, vec_id long, score long"
        candidates = (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(lambda batch, shelf: self._score(batch, shelf), schema)
        )
        return top_per_group(
            candidates, ["anchor_id", "name"], [F.desc("score"), "vec_id"], self.count
        )

    def narrowed(self, anchors: DataFrame, blocks: DataFrame) -> DataFrame:
        """Probe a few blocks and materialize the anchors with each full window's floor raised to its k-th best score.

        Without a floor, as in the search for positives, zone maps cannot prune any block containing the anchor's label.
        """
        probe_order = [F.desc("promise"), "block"]
        probe_plan = store(
            top_per_group(
                self.reads(anchors, blocks),
                ["batch"],
                probe_order,
                self.tiling.probe_blocks,
            )
        )
        probe_blocks = blocks.filter(block_range_filter(probe_plan)).join(
            probe_plan.hint("merge"), "block"
        )
        num_partitions = settings.shuffle_partitions(blocks.sparkSession)
        anchor_groups, block_groups = (
            df.repartition(num_partitions, "batch").groupBy("batch")
            for df in (anchors, probe_blocks)
        )
        narrowed_anchors = anchor_groups.cogroup(block_groups).applyInArrow(
            lambda batch, shelf: self._probe(batch, shelf), anchors.schema
        )
        return store(narrowed_anchors)

    def reads(self, anchors: DataFrame, blocks: DataFrame) -> DataFrame:
        """Use only the zone maps to list each `block` that a `batch` must read, and how many `anchors` need it.

        `promise` is the probe priority: the mean score of those anchors against the block's bounding box center.
        """
        num_pages = blocks.count() // _ZONE_MAPS_PER_TASK + 1
        max_batch_id = anchors.agg(F.max("batch")).first()[0] or 0
        tile_exprs = (
            f"explode(sequence(0L, {max_batch_id}L)) AS batch",
            f"pmod(xxhash64(block), {num_pages}) AS page",
        )
        zone_maps = blocks.selectExpr(*tile_exprs, "block", *ZONE_MAP_COLUMNS)
        replicated_anchors = anchors.withColumn(
            "page", F.expr(f"explode(sequence(0L, {num_pages - 1}L))")
        )
        cogrouped = replicated_anchors.groupBy("batch", "page").cogroup(
            zone_maps.groupBy("batch", "page")
        )
        schema = "batch long, block long, anchors long, promise double"
        return cogrouped.applyInArrow(
            lambda batch, page: self._choose(batch, page), schema
        )

    def _choose(self, batch: pa.Table, zone_maps: pa.Table) -> pa.Table:
        anchor_counts = np.zeros(len(zone_maps), np.int64)
        priorities = np.zeros(len(zone_maps))
        vectors = self.space.unpacked(batch["vector"].combine_chunks())
        centers = (
            sum(
                self.space.unpacked(zone_maps[name].combine_chunks())
                for name in ("low", "high")
            )
            / 2
        )
        for i, anchor_indices in enumerate(
            _Windows(self, batch).readers(zone_maps) if len(batch) else ()
        ):
            if len(anchor_indices):
                anchor_counts[i], priorities[i] = (
                    len(anchor_indices),
                    (vectors @ centers[i])[anchor_indices].mean(),
                )
        read_plan = pa.table(
            {
                "batch": zone_maps["batch"],
                "block": zone_maps["block"],
                "anchors": anchor_counts,
                "promise": priorities,
            }
        )
        return read_plan.take(np.flatnonzero(anchor_counts))

    def _probe(self, batch: pa.Table, shelf: pa.Table) -> pa.Table:
        col_idx = batch.column_names.index("windows")
        return batch.set_column(
            col_idx,
            batch.field(col_idx),
            self._filled(batch, shelf).as_narrowed().cast(batch[col_idx].type),
        )

    def _score(self, batch: pa.Table, shelf: pa.Table) -> pa.Table:
        return self._filled(batch, shelf).found()

    def _filled(self, batch: pa.Table, shelf: pa.Table) -> "_Windows":
        windows, shelf = _Windows(self, batch), shelf.sort_by("block")
        ids, labels, vectors = (
            shelf[name].combine_chunks() for name in ("ids", "labels", "vectors")
        )
        for i, anchor_indices in enumerate(windows.readers(shelf)):
            if len(anchor_indices):
                ids_and_labels = (
                    unpack_binary(column[i : i + 1])[0].view(np.int64)
                    for column in (ids, labels)
                )
                windows.offer(
                    anchor_indices,
                    *ids_and_labels,
                    self.space.unpacked(vectors[i : i + 1]),
                )
        return windows


class _Windows:
    """Running top-k rows per score window for a batch of anchors. A full window's floor is its k-th best score."""

    def __init__(self, search: WindowSearch, anchors: pa.Table):
        self._search = search
        self._ids = anchors["anchor_id"].to_numpy()
        self._labels = anchors["label"].to_numpy()
        self._vectors = search.space.unpacked(anchors["vector"].combine_chunks())
        windows = anchors["windows"].combine_chunks()
        self._owners = windows.value_parent_indices().to_numpy()
        self._per_anchor = windows.value_lengths().to_numpy()
        self._names, floors, self._ceilings = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        self._floors = floors.copy()
        self._last_ids = np.full(len(floors), _NO_LIMIT)
        self._best = np.empty((3, 0), np.int64)

    def readers(self, zone_maps: pa.Table) -> Iterator[np.ndarray]:
        """For each block, yield the indices of the anchors that cannot prune it given their current windows."""
        lows, highs = (
            self._search.space.unpacked(zone_maps[name].combine_chunks())
            for name in ("low", "high")
        )
        min_labels = zone_maps["first_label"].to_numpy()
        max_labels = zone_maps["last_label"].to_numpy()
        for start in range(0, len(zone_maps), self._search.tiling.shelf_blocks):
            chunk = slice(start, start + self._search.tiling.shelf_blocks)
            bounds = score_bounds(self._vectors, lows[chunk], highs[chunk])
            for min_scores, max_scores, min_label, max_label in zip(
                *bounds, min_labels[chunk], max_labels[chunk]
            ):
                if self._search.same_label:
                    label_matches = (min_label <= self._labels) & (
                        self._labels <= max_label
                    )
                else:
                    label_matches = (min_label != self._labels) | (
                        self._labels != max_label
                    )
                floors = np.maximum(min_scores[self._owners], self._floors)
                overlaps = floors <= np.minimum(
                    max_scores[self._owners], self._ceilings
                )
                yield np.flatnonzero(
                    label_matches
                    & (
                        np.bincount(
                            self._owners[overlaps], minlength=len(label_matches)
                        )
                        > 0
                    )
                )

    def offer(
        self,
        anchor_indices: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score a block's rows against the given anchors and merge them into each window's top k."""
        scores = (self._vectors[anchor_indices] @ vectors.T).astype(np.int64)
        label_matches = (
            self._labels[anchor_indices, None] == labels
        ) == self._search.same_label
        is_eligible = label_matches & (self._ids[anchor_indices, None] != ids)
        anchor_pos, windows = expand_ranges(
            np.searchsorted(self._owners, anchor_indices),
            self._per_anchor[anchor_indices],
        )
        scores = scores[anchor_pos]
        floors = self._floors[windows, None]
        meets_cutoff = (scores > floors) | (scores == floors) & (
            ids <= self._last_ids[windows, None]
        )
        window_pos, row_pos = np.nonzero(
            is_eligible[anchor_pos]
            & meets_cutoff
            & (scores <= self._ceilings[windows, None])
        )
        if not len(window_pos):
            return
        is_affected = np.isin(self._best[0], windows[window_pos], kind="table")
        candidates = np.hstack(
            [
                self._best[:, is_affected],
                [windows[window_pos], ids[row_pos], scores[window_pos, row_pos]],
            ]
        )
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        ranks = np.arange(1, candidates.shape[1] + 1) - np.searchsorted(
            candidates[0], candidates[0]
        )
        full_windows, kth_ids, kth_scores = candidates[:, ranks == self._search.count]
        self._floors[full_windows], self._last_ids[full_windows] = kth_scores, kth_ids
        self._best = np.hstack(
            [self._best[:, ~is_affected], candidates[:, ranks <= self._search.count]]
        )

    def as_narrowed(self) -> pa.Array:
        """Return each anchor's windows with their current floors."""
        return build_struct_lists(
            sizes_to_offsets(self._per_anchor),
            name=self._names,
            floor=self._floors,
            ceiling=self._ceilings,
        )

    def found(self) -> pa.Table:
        """Return the current top-k rows with their anchor id and window name."""
        windows, ids, scores = self._best
        anchor_ids = self._ids[self._owners[windows]]
        return pa.table(
            {
                "anchor_id": anchor_ids,
                "name": self._names[windows],
                "vec_id": ids,
                "score": scores,
            }
        )
