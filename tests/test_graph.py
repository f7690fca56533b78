"""Connected components must equal a union-find over the same edges."""

from __future__ import annotations

import random

from orderlens.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    ids = rng.sample(range(1, 10_000), 400)
    edges = []
    # A long chain over shuffled ids needs many label-propagation rounds.
    chain = ids[:150]
    edges += list(zip(chain, chain[1:]))
    # A star, a few small random groups, repeated and reversed edges, self-loops.
    hub = ids[150]
    edges += [(hub, n) for n in ids[151:220]]
    rest = ids[220:]
    edges += [(rng.choice(rest), rng.choice(rest)) for _ in range(120)]
    edges += [(b, a) for a, b in edges[:30]] + edges[:10] + [(ids[399], ids[399])]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def _ancestors(parents):
    out = set()
    for node in parents:
        seen, cur = set(), node
        while cur is not None and cur in parents and cur not in seen:
            seen.add(cur)
            out.add((node, cur))
            cur = parents[cur]
    return out


def test_ancestor_closure_matches_walking_up(spark):
    from orderlens.operators.graph import ancestor_closure

    # A chain 40 deep, a three-node cycle, a parent naming no node, and roots.
    parents = {i: (i - 1 if i > 1 else None) for i in range(1, 41)}
    parents.update({100: 101, 101: 102, 102: 100, 200: 999, 300: None, 301: 300})
    df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    got = {(r["node"], r["anc"]) for r in ancestor_closure(df).collect()}
    assert got == _ancestors(parents)


def test_the_edges_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(edge):
        seen.add(1)
        return edge

    edges = spark.sparkContext.parallelize([(1, 2), (2, 3), (5, 6)], 1).map(count)
    groups = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {tuple(r) for r in groups.collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)}
    assert seen.value == 3
