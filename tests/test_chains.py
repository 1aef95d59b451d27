"""Test graph operators against pure-Python references on deep, wide, dangling and cyclic input."""

import random
from collections import Counter

import pytest

from fallow.operators.address_chains import resolve_replacement_chains
from fallow.operators.chains import (
    _extend_segments,
    connected_components,
    follow_chains,
    subtree_totals,
)
from fallow.operators.lookup import BROADCAST_SETTING
from fallow.operators.retries import compute_attempt_numbers
from fallow.session import create_local_dataframe
from tests.support.one_by_one import simulate_attempts
from tests.support.tables import get_physical_plan, collect_unique_tuples

pytestmark = pytest.mark.side_by_side


def generate_pointer_graph(seed, size=300):
    """Generate a long chain, a star, a long cycle with a tail and random edges over shuffled IDs."""
    rng = random.Random(seed)
    ids = rng.sample(range(-size, size), size)
    successors = {node: rng.choice([*ids, *[None, 10**12] * 20]) for node in ids}
    successors |= dict(zip(ids[:130], [None, *ids]))
    successors |= dict.fromkeys(ids[130:170], ids[60])
    successors |= dict(zip(ids[170:220], [ids[205], *ids[170:]]))
    successors[ids[220]] = ids[220]
    return successors


def follow_chain(successors, node):
    path = []
    while node in successors and node not in path:
        path.append(node)
        node = successors[node]
    return path, (
        "complete" if node is None else "loop" if node in successors else "dangling"
    )


def expected_chains(successors):
    traversals = {node: follow_chain(successors, node) for node in successors}
    return {
        (node, state, *((None, None) if state == "loop" else (len(path) - 1, path[-1])))
        for node, (path, state) in traversals.items()
    }


def links(spark, successors):
    return create_local_dataframe(
        spark, list(successors.items()), "node bigint, next bigint"
    )


@pytest.mark.usefixtures("either_strategy")
def test_follow_chains(spark):
    successors = generate_pointer_graph(1)
    assert collect_unique_tuples(
        follow_chains(links(spark, successors))
    ) == expected_chains(successors)


@pytest.mark.parametrize("end", [None, -1])
@pytest.mark.parametrize("length", [1, 9, 10, 11, 12, 13, 100, 101, 144, 145])
def test_chain_ending_near_iteration_boundary_is_not_reported_as_cycle(
    spark, length, end
):
    successors = {
        0: end,
        **{node: node - 1 for node in range(1, length)},
        500: 501,
        501: 500,
    }
    assert collect_unique_tuples(
        follow_chains(links(spark, successors))
    ) == expected_chains(successors)


def test_follow_chains_handles_100k_node_chain(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS next"
    )
    assert follow_chains(chain_df).filter("hops = node AND last = 0").count() == 100_000


@pytest.mark.parametrize(("room_for_copies", "is_broadcast"), [(2, False), (9, True)])
def test_joins_in_one_iteration_share_broadcast_limit(
    spark, room_for_copies, is_broadcast
):
    n_nodes = 1000
    row_bytes = 40
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set(BROADCAST_SETTING, room_for_copies * n_nodes * row_bytes)
    extended_df, hops = _extend_segments(
        session.range(n_nodes).selectExpr("id AS node", "id + 1 AS next"), {}
    )
    assert ("BroadcastHashJoin" in get_physical_plan(extended_df)) == is_broadcast
    assert collect_unique_tuples(extended_df) == {
        (n, n + hops if n + hops <= n_nodes else None) for n in range(n_nodes)
    }


@pytest.mark.usefixtures("either_strategy")
def test_subtree_totals(spark):
    successors = generate_pointer_graph(2)
    expected = Counter()
    for node in successors:
        expected.update(dict.fromkeys(follow_chain(successors, node)[0], abs(node)))
    weighted_df = links(spark, successors).selectExpr("*", "abs(node) AS weight")
    assert collect_unique_tuples(subtree_totals(weighted_df, ["weight"])) == set(
        expected.items()
    )


@pytest.mark.usefixtures("either_strategy")
def test_connected_components(spark):
    edges = [(a, b) for a, b in generate_pointer_graph(3).items() if b is not None]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    labels = dict(
        collect_unique_tuples(
            connected_components(
                create_local_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
    )
    assert {node: labels.get(node, node) for node in components} == {
        node: min(component) for node, component in components.items()
    }


@pytest.mark.parametrize("owners_carried", [2, 64])
def test_distinct_owner_count_is_exact_for_any_tracked_owner_limit(
    spark, owners_carried
):
    successors = generate_pointer_graph(4)
    rng = random.Random(4)
    owner_by_node = {
        node: rng.choice([None, 1, 1, 1, *range(25)]) for node in successors
    }
    expected = set()
    for node in (node for node in successors if successors[node] is not None):
        path, state = follow_chain(successors, node)
        chain_stats = (
            path[-1],
            len(path) - 1,
            len({owner_by_node[path_node] for path_node in path} - {None}),
        )
        expected.add((node, state, *((None,) * 3 if state == "loop" else chain_stats)))
    rows = [(node, owner_by_node[node], successors[node]) for node in successors]
    addresses_df = create_local_dataframe(
        spark, rows, "id bigint, usr bigint, replaces bigint"
    )
    assert (
        collect_unique_tuples(resolve_replacement_chains(addresses_df, owners_carried))
        == expected
    )


def assert_attempts_match_reference(spark, dependencies):
    nodes_df = create_local_dataframe(
        spark, [(node,) for node in dependencies], "node bigint"
    )
    edges = [
        (node, blocker)
        for node, blockers in dependencies.items()
        for blocker in blockers
    ]
    edges_df = create_local_dataframe(
        spark, edges + edges[:20], "node bigint, blocker bigint"
    )
    assert dict(
        collect_unique_tuples(compute_attempt_numbers(nodes_df, edges_df))
    ) == simulate_attempts(dependencies)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_attempt_numbers_with_chains_branches_cycles_and_unknown_blockers(spark, seed):
    rng = random.Random(seed)
    dependencies = {node: {node - 1} - {-1} for node in range(150)}
    for node in range(150, 400):
        n_blockers = rng.choice([0, 1, 1, 2, 3])
        dependencies[node] = set(rng.sample(range(100, node + 25), n_blockers))
    assert_attempts_match_reference(spark, dependencies)


def test_attempt_numbers_on_layered_graph_with_high_degree_node(spark):
    layered_dependencies = {
        node: {node // 2 * 2 - 1, node // 2 * 2 - 2} - {-1, -2} for node in range(120)
    }
    assert_attempts_match_reference(
        spark,
        layered_dependencies
        | {500: set(range(0, 90, 7)), 501: {500, 3}, 502: {501, 502}},
    )
