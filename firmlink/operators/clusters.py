"""Cluster rows into companies, as the connected components of the graph of duplicate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators import deliverables
from firmlink.operators.best_match import classify_records
from firmlink.operators.copies import (
    duplicates_outside_crowds,
    group_copies,
    link_variants_of,
)
from firmlink.operators.counting import Counting
from firmlink.operators.graph import connected_components, resolve_chain_roots
from firmlink.operators.ranking import sort_rows
from firmlink.operators.record_order import RecordRanges, number_in_record_order
from firmlink.operators.skew import lookup_join
from firmlink.operators.staging import IS_MASTER, IS_RECORD, ROW_ORDER, as_records
from firmlink.operators.variants import (
    VARIANT_KEY,
    most_common_variants,
    link_variants,
    search_small_blocks,
)
from firmlink.rules import DEFAULT_RULE, MatchRule
from firmlink.schemas import LANDING_COLUMNS
from firmlink.scratch import materialize, store


def find_spanning_links(staged: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Return edges (`one`, `other`) between row ids that give the same connected components as all duplicate pairs.

    In a skewed block, a variant's records are linked to one hub row and its master rows to another, and only hubs
    are compared. Hubs that match the block's most common variant are already connected through it, so only the rest
    are compared with all hubs. Master rows are never compared with each other, so their hub is used only if a record
    matches it.
    """
    small_block_pairs, skewed = search_small_blocks(
        staged.filter(IS_RECORD), staged, rule
    )
    links = small_block_pairs.selectExpr(
        "record.row_id AS one", "target.row_id AS other"
    )
    if skewed is None:
        return links

    hub_key = [*VARIANT_KEY, "is_master"]
    members = skewed.targets.selectExpr(
        *VARIANT_KEY, f"{IS_MASTER} AS is_master", "row_id"
    )
    hubs = members.groupBy(*hub_key).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("members")
    )
    hubs = materialize(
        hubs.selectExpr("*", "variant.*", "struct(block, row_id) AS hub")
    )

    def link_to_all_hubs(source_hubs: DataFrame) -> DataFrame:
        pairs = link_variants(
            materialize(source_hubs),
            hubs,
            rule,
            "NOT (record.is_master AND target.is_master)",
        )
        return materialize(pairs.selectExpr("record.hub AS one", "target.hub AS other"))

    def get_endpoints(hub_links: DataFrame) -> DataFrame:
        return hub_links.selectExpr("explode(array(one, other)) AS hub").distinct()

    most_common_links = link_to_all_hubs(
        most_common_variants(hubs.filter("NOT is_master"))
    )
    hub_links = most_common_links.union(
        link_to_all_hubs(
            hubs.join(get_endpoints(most_common_links), "hub", "left_anti")
        )
    )
    linked_hubs = hubs.join(get_endpoints(hub_links), "hub", "left_semi").selectExpr(
        *hub_key, "row_id AS other"
    )
    member_links = lookup_join(members, linked_hubs, hub_key, "inner").selectExpr(
        "row_id AS one", "other"
    )
    return links.union(hub_links.select("one.row_id", "other.row_id")).union(
        member_links
    )


def with_clusters(staged: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Add `cluster_size` and `cluster_id`, the id of the cluster's first master row or, if none, its first record."""
    components = connected_components(
        find_spanning_links(staged, rule)
    ).withColumnRenamed("node", "row_id")
    linked = materialize(staged.select("row_id", *ROW_ORDER).join(components, "row_id"))
    clusters = linked.groupBy("leader").agg(
        F.min_by("row_id", F.struct(*ROW_ORDER)).alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    )
    membership = lookup_join(linked, clusters, ["leader"]).select(
        "row_id", "cluster_id", "cluster_size"
    )
    return staged.join(membership, "row_id", "left").withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", "row_id"),
            "cluster_size": F.expr("coalesce(cluster_size, 1)"),
        }
    )


def build_clustered_insert_set(
    staged: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Build one company for each cluster without a master row, using the cluster's first record."""
    sizes = (
        with_clusters(staged, rule)
        .filter(f"{IS_RECORD} AND row_id = cluster_id")
        .select(*ROW_ORDER, "cluster_size")
    )
    records = as_records(staged).select("record_key", *LANDING_COLUMNS)
    survivors = store(
        RecordRanges.of(records)
        .sort_with_least(records, sizes)
        .filter("cluster_size IS NOT NULL")
    )
    numbered = number_in_record_order(
        survivors, "company_id", after=deliverables.get_max_master_id(staged)
    )
    return deliverables.as_companies(numbered, "cluster_size")


def find_clusters_to_review(
    staged: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return the clusters that contain more than one company from the dimension, with cohesion metrics."""
    # The two rows of a pair are never both in the dimension, so connecting two companies requires a third row.
    members = store(with_clusters(staged, rule).filter("cluster_size > 2"))
    classified = classify_records(members, rule).unionByName(
        members.filter(IS_MASTER), allowMissingColumns=True
    )
    company_counts = classified.groupBy("cluster_id", "cluster_size").agg(
        F.expr(f"count_if({IS_MASTER}) AS master_rows"),
        F.expr(f"count_if({deliverables.IS_NEW}) AS new_records"),
        F.expr("count(DISTINCT name_match) AS distinct_names"),
    )
    groups = group_copies(members, (*rule.compared_columns, "cluster_id"))
    small_block_pairs, skewed = duplicates_outside_crowds(groups, rule)
    metric_columns = ("record.cluster_id", "pairs", "name_sim")
    pairs = small_block_pairs.select(*metric_columns)
    if skewed is not None:
        pairs = pairs.union(
            link_variants_of(skewed, Counting.of(rule), "cluster_id").select(
                *metric_columns
            )
        )
    cohesion = pairs.groupBy("cluster_id").agg(
        F.expr("sum(pairs) AS duplicate_pairs"),
        F.expr("min(name_sim) AS weakest_name_sim"),
    )
    return company_counts.filter("master_rows + new_records >= 2").join(
        cohesion, "cluster_id"
    )


def resolve_surviving_companies(
    staged: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Follow each record's chain of best matches to its root, returning `survivor_id`, `company_id` and `hops`."""
    classified = classify_records(staged, rule).select(
        "record_key", *ROW_ORDER, "status", "matched_id"
    )
    ordered = sort_rows(classified, ROW_ORDER)
    edges = ordered.filter("matched_id IS NOT NULL").selectExpr(
        "record_key AS node", "matched_id AS reached"
    )
    duplicates = resolve_chain_roots(edges).toDF("record_key", "survivor_id", "hops")
    imported = deliverables.assign_new_company_ids(
        ordered, deliverables.get_max_master_id(staged)
    )
    imported = imported.selectExpr(
        "record_key", "record_key AS survivor_id", "company_id", "0 AS hops"
    )
    resolved = lookup_join(
        duplicates,
        imported.select("survivor_id", "company_id"),
        ["survivor_id"],
        spread_by=["record_key"],
    )
    return imported.unionByName(
        resolved.withColumn(
            "company_id", F.expr("nvl(company_id, bigint(survivor_id))")
        )
    )
