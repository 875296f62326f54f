"""Test the graph operators against pure Python reference implementations."""

import random
from collections import Counter

import pytest

from tests.support import at, make_df, row_multiset
from vaultloom import CLIENT
from vaultloom.matching.relink import resolve_roots
from vaultloom.operators import graph
from vaultloom.session import create_literal_df


def shuffled_keys(count: int, seed: int) -> list[str]:
    return [
        f"{number:04}" for number in random.Random(seed).sample(range(count), count)
    ]


def expected_components(edges: list[tuple[str, str]]) -> dict[str, str]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_of_chains_stars_and_random_graphs(spark, monkeypatch):
    keys = shuffled_keys(1200, seed=1)
    rng = random.Random(2)
    sorted_keys = sorted(keys[300:600])
    edges = [
        *zip(keys[:299], keys[1:300], strict=True),
        *zip(sorted_keys, sorted_keys[1:], strict=False),
    ]
    edges += [(keys[600], key) for key in keys[600:800]] + [
        tuple(rng.choices(keys[800:], k=2)) for _ in range(300)
    ]

    materialize_calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, purpose: materialize_calls.append(purpose)
        or original_materialize(df, purpose),
    )
    components_df = graph.connected_components(
        create_literal_df(spark, edges, "one string, other string")
    )
    assert row_multiset(components_df) == Counter(
        (node, root)
        for node, root in expected_components(edges).items()
        if node != root
    )
    assert len(materialize_calls) < 15


def walk(masters: dict[str, str], member: str) -> tuple:
    path = [member]
    while (next_node := masters.get(path[-1], path[-1])) not in path:
        path.append(next_node)
    cycle_start = path.index(next_node)
    return member, min(path[cycle_start:]), cycle_start, len(path) - cycle_start > 1


def build_chain(keys: list[str], end: str) -> dict[str, str]:
    return dict(zip(keys, [*keys[1:], end], strict=True))


@pytest.mark.parametrize("shape", ["long", "ordered", "random"])
def test_resolves_roots_of_chains_and_cycles(spark, shape):
    keys = shuffled_keys(400, seed=3)
    rng = random.Random(4)
    masters = {
        "long": build_chain(keys[:150], "unlinked")
        | build_chain(keys[150:217], keys[150])
        | build_chain(keys[217:], keys[160]),
        "ordered": build_chain(sorted(keys)[:100], "0098")
        | build_chain(sorted(keys)[100:164], "0100"),
        "random": {key: rng.choice([key, *rng.choices(keys, k=30)]) for key in keys},
    }[shape]
    link_df = make_df(
        spark,
        CLIENT.same_as,
        [("run", at(0), master, member) for member, master in masters.items()],
    )
    assert row_multiset(resolve_roots(link_df)) == Counter(
        walk(masters, member) for member in masters
    )
