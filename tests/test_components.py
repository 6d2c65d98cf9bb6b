import random
from collections import defaultdict

from lotledger.operators.components import (
    components_by_shared_tag,
    connected_components,
)
from tests import plain
from tests.support import frame


def group_by_component(components_df) -> set[frozenset]:
    groups = defaultdict(list)
    for node, component_id in components_df.collect():
        groups[component_id].append(node)
    assert all(
        component_id in nodes and len(set(nodes)) == len(nodes)
        for component_id, nodes in groups.items()
    )
    return set(map(frozenset, groups.values()))


def test_components_match_reference_for_random_star_and_path_graphs(spark, any_route):
    rng = random.Random(0)
    edges = [tuple(rng.sample(range(300), 2)) for _ in range(160)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [(node, node + 1) for node in range(2000, 2500)]
    components_df = connected_components(
        frame(spark, edges + edges[:9] + [(7000, 7000)], "a int, b int")
    )
    assert group_by_component(components_df) == plain.components(edges)


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(frame(spark, [], "a string, b string")).isEmpty()


def test_shared_tags_connect_nodes_transitively(spark):
    memberships = [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 2),
        ("d", 3),
        ("d", 3),
        ("e", 4),
        ("f", 4),
    ]
    components_df = components_by_shared_tag(
        frame(spark, memberships, "node string, tag int")
    )
    assert group_by_component(components_df) == {frozenset("abc"), frozenset("ef")}
