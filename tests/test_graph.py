"""Connected components: chains, hubs, and agreement with a brute-force union."""

import random

from salesmart.operators.graph import bipartite_components, connected_components


def brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def test_random_graphs_hubs_and_chains(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1150)]
    hub = [(5000, i) for i in range(5001, 5200)]
    loose = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    pairs = [p if rng.random() < 0.5 else p[::-1] for p in chain + hub + loose]
    got = connected_components(spark.createDataFrame(pairs + [(None, 7), (9000, 9000)], "a long, b long"), "a", "b")
    want = {k: v for k, v in brute(pairs).items() if any(k in p and p[0] != p[1] for p in pairs)}
    rows = got.collect()
    assert len(rows) == len(want) and {r.node: r.component for r in rows} == want


def test_a_long_bipartite_chain_is_one_component(spark):
    pairs = [(f"{i:04}", f"n{i // 2}") for i in range(240)] + [(f"{i:04}", f"m{(i + 1) // 2}") for i in range(240)]
    rows = bipartite_components(spark.createDataFrame(pairs, "id string, name string"), "id", "name").collect()
    assert len(rows) == 240 and {r.label for r in rows} == {"0000"}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
