"""Tests that compare connected components and chain roots with directly computed results."""

import random

from firmlink import settings
from firmlink.operators.graph import connected_components, resolve_chain_roots
from firmlink.scratch import estimate_size_bytes, create_small_df
from tests.helpers import collect_sorted_rows, create_session


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = [f"p{i}" for i in random.Random(1).sample(range(400), 400)]
    star = [f"s{i}" for i in range(300)]
    edges = [
        *zip(path, path[1:]),
        *((leaf, star[7]) for leaf in star),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("b", "a"),
    ]
    session = create_session(spark, {settings.GRAPH_REMAINDER: 60})
    components = {}
    for node, component_id in connected_components(
        create_small_df(session, edges, "one string, other string")
    ).collect():
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        ["a", "b", "c"],
        sorted(path),
        sorted(star),
    ]


def test_size_estimate_stays_bounded_after_many_iterations(spark):
    roots_df = resolve_chain_roots(
        spark.range(300).selectExpr("string(id + 1) AS node", "string(id) AS reached")
    )
    assert estimate_size_bytes(roots_df) < 10**6


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_small_df(spark, [], "one string, other string")
    ).isEmpty()


def test_resolves_chains_to_root_and_depth(spark):
    edges = [(str(i), str(i - 1)) for i in range(1, 70)] + [
        ("twig", "33"),
        ("alone", "end"),
    ]
    expected = [(str(i), "0", i) for i in range(1, 70)] + [
        ("twig", "0", 34),
        ("alone", "end", 1),
    ]
    roots_df = resolve_chain_roots(
        create_small_df(spark, edges, "node string, reached string")
    )
    assert collect_sorted_rows(roots_df) == sorted(expected, key=repr)
