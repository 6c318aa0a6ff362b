"""A Merkle manifest of a dataset: one root hash for all rows, and an inclusion proof for each row (Merkle 1987).

The rows of each source form a tree, and the roots of those trees form a top-level tree. Only every few levels are
stored. To build proofs, each aligned subtree between two stored levels is recomputed from its stored nodes to get the
sibling digests. The upper part of a proof is shuffled once per subtree, so complete proofs are never shuffled.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.operators.ranking import with_position
from firmlink.operators.skew import lookup_join
from firmlink.scratch import measure, store
from firmlink.sources import files

_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<place: int, siblings: array<string>>>)"
_ROWS, _SOURCES = "rows", "sources"


@dataclass(frozen=True)
class TreeLayout:
    """The `fields` hashed into each leaf, and the shape of the trees.

    Every `fan_out` consecutive nodes share a parent. Only every `stride`-th level is stored, so tasks recompute
    subtrees of `fan_out ** stride` nodes. The stride does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 16
    stride: int = 2

    def __post_init__(self):
        if self.fan_out < 2 or self.stride < 1:
            raise ValueError(
                "A tree needs a fan-out of at least 2 and a stride of at least 1."
            )

    @property
    def subtree_nodes(self) -> int:
        """The maximum number of stored nodes under one node of the next stored level."""
        return self.fan_out**self.stride


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in `folder`. `heights` holds the highest stored level of the per-source and top-level trees."""

    spark: SparkSession
    folder: str
    layout: TreeLayout
    heights: dict[str, int]
    root: str | None

    def level(self, tier: str, level_number: int) -> DataFrame:
        """Read a stored level: each node's `tree`, `position` and `digest`, and the `width` of its tree at that level."""
        return self.spark.read.parquet(
            files.escape_glob(_level_folder(self.folder, tier, level_number))
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row. Each field is encoded as `<byte length>:<text>`, or as `-` if null."""
    values = (f"string(`{name}`)" for name in fields)
    encoded = (
        F.expr(f"coalesce(concat(string(octet_length({value})), ':', {value}), '-')")
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def write_manifest(
    documents: DataFrame, folder: str, layout: TreeLayout = TreeLayout()
) -> Manifest:
    """Write the manifest of `documents` to a new folder. Only digests are shuffled, never texts.

    Sources are sorted in byte order and their rows by `doc_id`, then digest, with nulls first, so the result does not
    depend on input order. Duplicate rows each get their own leaf, and skewed sources are supported. Null and empty
    text hash differently, texts are hashed in full, and columns outside `layout.fields` are not hashed. A source's
    only leaf is also its subroot, a single subroot is also the root, and an empty table has no root.
    """
    leaves = documents.select(
        F.struct("source").alias("owner"),
        "doc_id",
        leaf_digest(layout.fields).alias("digest"),
    )
    numbered = with_position(leaves, ["owner.source", "doc_id", "digest"], "number")
    sources = numbered.groupBy("owner").agg(
        F.min("number").alias("first"), F.count("*").alias("width")
    )
    trees = measure(with_position(sources, ["first"], "tree", after=-1), store)
    leaf_nodes = lookup_join(numbered, trees, ["owner"], "inner", spread_by=["number"])
    leaf_nodes = leaf_nodes.selectExpr(
        "tree",
        "width",
        "number - first AS position",
        "digest",
        "doc_id",
        "owner.source",
    )

    max_width = trees.frame.agg(F.max("width")).first()[0] or 0
    subroots, row_height = _write_levels(leaf_nodes, max_width, folder, _ROWS, layout)
    top_leaves = subroots.selectExpr(
        "0L AS tree", f"{trees.rows}L AS width", "tree AS position", "digest"
    )
    root_node, source_height = _write_levels(
        top_leaves, trees.rows, folder, _SOURCES, layout
    )
    summary = {
        "layout": asdict(layout),
        "heights": {_ROWS: row_height, _SOURCES: source_height},
        "root": root_node.first().digest if trees.rows else None,
    }
    files.write_file_atomically(
        documents.sparkSession, f"{folder}/manifest.json", json.dumps(summary)
    )
    return read_manifest(documents.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest. The summary file is written last, so a partially written manifest cannot be loaded."""
    summary = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    return Manifest(
        spark,
        folder,
        TreeLayout(**summary["layout"]),
        summary["heights"],
        summary["root"],
    )


def build_proofs(manifest: Manifest) -> DataFrame:
    """Return one row per leaf with its `doc_id`, `leaf`, `subroot`, `root` and inclusion `proof`.

    A proof has one step per level from leaf to root: the node's 0-based index under its parent (`place`) and its
    `siblings`.
    """
    return _assemble_proofs(
        manifest, manifest.level, manifest.level(_ROWS, 0), "doc_id"
    )


def build_proofs_for(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Like `build_proofs`, but only for the ids in `documents`. Only subtrees on their paths to the root are recomputed.

    Null is treated as an id, ids are deduplicated, and ids missing from the manifest produce no row. Other columns are
    ignored, and empty input returns no rows.
    """
    layout = manifest.layout
    id_key = F.struct(F.col("doc_id").cast("string").alias("id")).alias("identity")
    ids = measure(documents.select(id_key).distinct())
    leaves = manifest.level(_ROWS, 0).select("tree", "position", id_key)
    requested = store(
        lookup_join(leaves, ids, ["identity"], "left_semi", ["position"]).drop(
            "identity"
        )
    )

    def read_pruned_level(tier: str, level: int) -> DataFrame:
        tree, leaf = ("tree", "position") if tier == _ROWS else ("0L AS tree", "tree")
        ancestors = requested.selectExpr(
            tree, f"{leaf} DIV {layout.fan_out**level * layout.subtree_nodes} AS top"
        ).distinct()
        nodes = manifest.level(tier, level).withColumn(
            "top", F.expr(f"position DIV {layout.subtree_nodes}")
        )
        return lookup_join(
            nodes, ancestors, ["tree", "top"], "left_semi", ["position"]
        ).drop("top")

    proofs = _assemble_proofs(
        manifest, read_pruned_level, read_pruned_level(_ROWS, 0), "doc_id"
    )
    return lookup_join(
        proofs.select("*", id_key), ids, ["identity"], "left_semi", ["leaf", "proof"]
    ).drop("identity")


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return the `build_proofs` rows plus `folded_root`, recomputed from each id's current row, and a `verified` flag.

    A leaf is verified only if its id is present and every row with that id matches the original. If the id is missing,
    `folded_root` is null. Null is treated as an id. Use `find_unlisted_ids` to find ids that are not in the manifest.
    """
    digests = documents.select("doc_id", leaf_digest(manifest.layout.fields)).toDF(
        "present_id", "present"
    )
    current = digests.groupBy("present_id").agg(
        F.min("present").alias("least"), F.max("present").alias("greatest")
    )
    leaves = manifest.level(_ROWS, 0).join(
        current.hint("merge"), F.expr("doc_id <=> present_id"), "left"
    )
    leaves = leaves.withColumn("offered", F.expr("IF(least = digest, greatest, least)"))
    proofs = _assemble_proofs(manifest, manifest.level, leaves, "doc_id", "offered")
    folded = proofs.withColumn(
        "folded_root",
        F.when(F.isnotnull("offered"), fold(F.col("offered"), F.col("proof"))),
    )
    return folded.withColumn("verified", F.expr("folded_root <=> root")).drop("offered")


def find_unlisted_ids(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return the distinct ids in `documents` that are not in the manifest."""
    return documents.select("doc_id").subtract(
        manifest.level(_ROWS, 0).select("doc_id")
    )


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf digest and its proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.array_join(F.array_insert(step["siblings"], step["place"] + 1, node), ""),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def _level_folder(folder: str, tier: str, level: int) -> str:
    return f"{folder}/{tier}/level-{level}"


def _write_levels(
    nodes: DataFrame, max_width: int, folder: str, tier: str, layout: TreeLayout
) -> tuple[DataFrame, int]:
    """Write the leaves of a tier's trees and every `stride`-th level above them. Return the roots and their level."""
    level = 0
    while True:
        path = _level_folder(folder, tier, level)
        nodes.write.parquet(path)
        nodes = nodes.sparkSession.read.schema(nodes.schema).parquet(
            files.escape_glob(path)
        )
        if max_width <= layout.fan_out**level:
            return nodes, level
        parent_exprs = (
            "tree",
            f"(width - 1) DIV {layout.subtree_nodes} + 1 AS width",
            "position",
        )
        nodes = _build_subtrees(nodes, layout).selectExpr(
            *parent_exprs, f"level_{layout.stride}[0] AS digest"
        )
        level += layout.stride


def _build_subtrees(
    nodes: DataFrame, layout: TreeLayout, *extra_columns: str
) -> DataFrame:
    """Return one row per aligned subtree: the `position` of its root, its stored `nodes` and its digests per level.

    Once a tree is reduced to a single node, that node is its root and higher levels repeat it without rehashing.
    """
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("position", "digest", *extra_columns))
    ).alias("nodes")
    subtrees = nodes.groupBy(
        "tree", "width", F.expr(f"position DIV {layout.subtree_nodes} AS top")
    ).agg(sorted_nodes)
    subtrees = subtrees.selectExpr(
        "tree", "width", "top AS position", "nodes", "nodes.digest AS level_0"
    )
    fan_out = layout.fan_out
    for step in range(layout.stride):
        children = f"level_{step}"
        parent = f"sha2(array_join(slice({children}, first, {fan_out}), ''), 256)"
        parents = (
            f"transform(sequence(1, size({children}), {fan_out}), first -> {parent})"
        )
        subtrees = subtrees.withColumn(
            f"level_{step + 1}",
            F.expr(f"IF(width > {fan_out**step}, {parents}, {children})"),
        )
    return subtrees


def _assemble_proofs(
    manifest: Manifest,
    read_level: Callable[[str, int], DataFrame],
    leaves: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Build proofs top-down through the levels returned by `read_level`, keeping the `extra_columns` of the leaves."""
    layout = manifest.layout
    heights = manifest.heights
    paths = manifest.level(_SOURCES, heights[_SOURCES]).selectExpr(
        "tree", "position", f"{_EMPTY_PROOF_SQL} AS proof"
    )
    for level in reversed(range(0, heights[_SOURCES], layout.stride)):
        paths = _propagate_proofs(paths, read_level(_SOURCES, level), layout).drop(
            "digest"
        )
    subroots = manifest.level(_ROWS, heights[_ROWS]).selectExpr(
        "tree", "position", "digest AS subroot"
    )
    paths = subroots.join(
        paths.selectExpr("position AS tree", "proof").hint("merge"), "tree"
    )
    for level in reversed(range(layout.stride, heights[_ROWS], layout.stride)):
        paths = _propagate_proofs(paths, read_level(_ROWS, level), layout).drop(
            "digest"
        )
    root = F.lit(manifest.root).cast("string").alias("root")
    proofs = _propagate_proofs(paths, leaves, layout, *extra_columns)
    return proofs.select(
        *extra_columns, F.col("digest").alias("leaf"), "subroot", root, "proof"
    )


def _propagate_proofs(
    paths: DataFrame, nodes: DataFrame, layout: TreeLayout, *extra_columns: str
) -> DataFrame:
    """Extend the `proof` of each node in a stored level to its descendants in the stored level below."""
    fan_out, steps = layout.fan_out, []
    for step in range(layout.stride):
        node_index = f"int(member DIV {fan_out**step})"
        child_index = f"({node_index} % {fan_out})"
        left = f"slice(level_{step}, {node_index} - {child_index} + 1, {child_index})"
        right = f"slice(level_{step}, {node_index} + 2, {fan_out - 1} - {child_index})"
        proof_step = f"array(named_struct('place', {child_index}, 'siblings', concat({left}, {right})))"
        steps.append(f"IF(width > {fan_out**step}, {proof_step}, array())")
    # Build the proof steps before exploding the subtree, so its level arrays are not copied into every row.
    nodes_with_steps = f"transform(nodes, (node, member) -> named_struct('node', node, 'steps', concat({', '.join(steps)})))"
    subtrees = _build_subtrees(nodes, layout, *extra_columns).join(
        paths.hint("merge"), ["tree", "position"]
    )
    inherited_columns = paths.drop("position", "proof").columns
    exploded = subtrees.selectExpr(
        *inherited_columns, "proof", f"inline_outer({nodes_with_steps})"
    )
    return exploded.selectExpr(
        *inherited_columns, "node.*", "concat(steps, proof) AS proof"
    )
