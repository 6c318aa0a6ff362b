import hashlib
from itertools import batched, groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmlink.llm import merkle
from firmlink.scratch import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, generate_text, read_table_rows
from tests.work import recorded

FIELDS = merkle.TreeLayout().fields
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "Z": 16,
    "a": 17,
    "é": 3,
    "￿": 4,
    "\U0001f600": 9,
    "hot": 300,
}
ROWS = [
    (i * 7 % size - 3, source, "en", i, generate_text(i, 5))
    for source, size in SOURCE_SIZES.items()
    for i in range(size)
]
ROWS += [
    (500 + i, "odd", None, None, text)
    for i, text in enumerate([*EDGE_CASE_TEXTS, "-", "x" * 3_000_000])
]
ROWS += [(None, None, None, None, None), (None, "odd", "de", 1, "a"), ROWS[5], ROWS[5]]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(leaves, fan_out):
    """Build a full Merkle tree in memory and return its root and the proof steps for each leaf."""
    level = leaves
    proofs = [[] for _ in leaves]
    leaves_per_node = 1
    while len(level) > 1:
        groups = list(batched(level, fan_out))
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    position,
                    [
                        *groups[group_index][:position],
                        *groups[group_index][position + 1 :],
                    ],
                )
            )
        level = [sha256(*group) for group in groups]
        leaves_per_node = leaves_per_node * fan_out
    return level[0], proofs


def reference_proofs(rows, fan_out=16):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            plain_leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_tree(list(map(plain_leaf, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, source_proofs = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row[0], plain_leaf(row), subroot, root, leaf_proof + source_proof)
        for source_rows, (subroot, leaf_proofs), source_proof in zip(
            source_groups, trees, source_proofs
        )
        for row, leaf_proof in zip(source_rows, leaf_proofs)
    ]


def table(spark, rows):
    df = create_small_df(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in ("digest", "owner", "tree", "present", "root", "a.b")
        }
    )


def collect_proofs(manifest, documents_df=None):
    proofs_df = (
        merkle.build_proofs(manifest)
        if documents_df is None
        else merkle.build_proofs_for(manifest, documents_df)
    )
    return sort_rows(
        (*row[:4], list(map(tuple, row.proof))) for row in proofs_df.collect()
    )


@pytest.mark.parametrize(
    "session, fan_out, stride",
    [("spark", 16, 2), ("spark", 16, 1), ("spark", 2, 4), ("no_broadcast_spark", 3, 3)],
)
def test_proofs_match_reference_regardless_of_stored_levels(
    request, tmp_path, session, fan_out, stride
):
    documents_df = table(request.getfixturevalue(session), ROWS).repartition(3)
    manifest = merkle.write_manifest(
        documents_df, str(tmp_path), merkle.TreeLayout(FIELDS, fan_out, stride)
    )
    assert collect_proofs(manifest) == sort_rows(reference_proofs(ROWS, fan_out))
    stored_levels = sorted(
        int(folder.name.removeprefix("level-"))
        for folder in Path(tmp_path, "rows").glob("level-*")
    )
    assert (
        stored_levels == list(range(0, stored_levels[-1] + 1, stride))
        and fan_out ** stored_levels[-2] < 300 <= fan_out ** stored_levels[-1]
    )


def test_proofs_for_selected_ids_match_reference(no_broadcast_spark, tmp_path):
    documents_df = table(no_broadcast_spark, ROWS)
    doc_ids = [None, ROWS[5][0], 250, 250, 501, 99_999]
    manifest = merkle.write_manifest(
        documents_df, str(tmp_path), merkle.TreeLayout(FIELDS, fan_out=2, stride=3)
    )
    lookup_df = create_small_df(
        no_broadcast_spark,
        [(doc_id, 0) for doc_id in doc_ids],
        "doc_id int, identity int",
    )
    assert collect_proofs(manifest, lookup_df) == sort_rows(
        row for row in reference_proofs(ROWS, 2) if row[0] in doc_ids
    )
    assert collect_proofs(manifest, lookup_df.limit(0)) == []


def test_single_id_proof_shuffles_only_subtrees_on_its_path(spark, tmp_path):
    rows = [(doc_id, "hot", "en", 1, "Text") for doc_id in range(20_000)]
    manifest = merkle.write_manifest(table(spark, rows), f"{tmp_path}/manifest")
    with recorded(spark, tmp_path) as metrics:
        proofs = collect_proofs(manifest, table(spark, rows[12_345:12_346]))
    assert proofs == reference_proofs(rows)[12_345:12_346]
    assert metrics.rows_shuffled < 3 * manifest.layout.subtree_nodes


def test_reloaded_manifest_detects_changed_missing_duplicate_and_added_rows(
    spark, tmp_path
):
    rows = [(doc_id, "ab"[doc_id % 2], "en", 1, "Text") for doc_id in range(40)] + [
        (None, "a", "en", 0, "")
    ]
    merkle.write_manifest(table(spark, rows), str(tmp_path))
    changed_rows = [
        (0, "a", "en", 1, "text"),
        (1, "a", "en", 1, "Text"),
        (3, "b", "en", 1, None),
        (77, "a", "en", 1, ""),
    ]
    current_df = table(spark, [*changed_rows, *rows[3:], rows[9]])
    manifest = merkle.read_manifest(spark, str(tmp_path))
    result = merkle.verify_documents(manifest, current_df).collect()
    assert len(result) == len(rows)
    assert {
        row.doc_id: row.folded_root is None for row in result if not row.verified
    } == {0: 0, 1: 0, 2: 1, 3: 0}
    assert [
        row.doc_id for row in merkle.find_unlisted_ids(manifest, current_df).collect()
    ] == [77]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark, tmp_path):
    leaf = plain_leaf(ROWS[0])
    assert collect_proofs(
        merkle.write_manifest(table(spark, ROWS[:1]), f"{tmp_path}/one")
    ) == [(-3, leaf, leaf, leaf, [])]
    empty_manifest = merkle.write_manifest(table(spark, []), f"{tmp_path}/none")
    assert (
        empty_manifest.root is None
        and merkle.verify_documents(empty_manifest, table(spark, ROWS[:1])).collect()
        == []
    )


def test_full_table_manifest_matches_reference(spark, larger_sample_dir, tmp_path):
    manifest = merkle.write_manifest(
        spark.read.parquet(f"{larger_sample_dir}/documents.parquet"), str(tmp_path)
    )
    assert collect_proofs(manifest) == sort_rows(
        reference_proofs(read_table_rows(larger_sample_dir, "documents", *FIELDS))
    )
