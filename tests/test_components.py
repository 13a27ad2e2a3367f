"""Connected components against a plain search of the same graph."""

import random

from grenzwerk.operators.components import connected_components


def _least_reachable(nodes, edges):
    near = {n: set() for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    label = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            n = stack.pop()
            if n not in label:
                label[n] = root
                stack += near[n]
    return label


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1040))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(500, n) for n in range(501, 520)] + [(7, 7), (3, 9), (9, 3)]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    nodes = {n for edge in edges for n in edge} | {1, 2}
    found = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"), spark.createDataFrame(edges, "src long, dst long")
    )
    assert {r.id: r.label for r in found.collect()} == _least_reachable(nodes, edges)


def test_components_without_links(spark):
    found = connected_components(spark.createDataFrame([(4,), (5,)], "id long"), spark.createDataFrame([], "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == [(4, 4), (5, 5)]
