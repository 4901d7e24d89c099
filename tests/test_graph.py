"""PageRank and connected components against brute-force versions on small graphs."""

import numpy as np

from tests.compare import data_dir
from tripmart.operators.facts import valid_facts
from tripmart.plans.graph import (connected_components, flow_edges, flow_nodes, pagerank, zone_connected_components,
                                  zone_flow_rank)
from tripmart.sources.tables import TripTables


def brute_pagerank(nodes, edges, d=0.85, tol=1e-12):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        new = (1 - d) / n + d * (r @ share + dangling / n)
        if np.abs(new - r).max() <= tol:
            return {nodes[i]: new[i] for i in range(n)}
        r = new


def test_pagerank_with_dangling_nodes(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 5), (3, 3, 2), (3, 4, 1), (5, 1, 4)]
    nodes = [1, 2, 3, 4, 5, 6]
    n_df = spark.createDataFrame([(x,) for x in nodes], "id int")
    e_df = spark.createDataFrame(edges, "src int, dst int, w bigint")
    got = {r.id: r.r for r in pagerank(n_df, e_df).collect()}
    want = brute_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in nodes:
        assert abs(got[k] - want[k]) < 1e-9


def test_zone_flow_rank_matches_brute_force(spark):
    facts = valid_facts(TripTables(spark, data_dir("sf0.001")).bronze())
    nodes = sorted(r.id for r in flow_nodes(facts).collect())
    edges = [(r.src, r.dst, r.w) for r in flow_edges(facts).collect()]
    want = brute_pagerank(nodes, edges)
    got = zone_flow_rank(facts).collect()
    assert len(got) == len(nodes)
    for r in got:
        assert abs(r.score - want[r.location_id]) < 1e-8
    ranked = sorted(got, key=lambda r: -r.score)
    assert ranked[0].score_rank == 1


def union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_small_graph(spark):
    nodes = [1, 2, 3, 4, 5, 6, 7]
    edges = [(2, 1, 1), (3, 2, 1), (5, 4, 1), (6, 6, 1)]
    n_df = spark.createDataFrame([(x,) for x in nodes], "id int")
    e_df = spark.createDataFrame(edges, "src int, dst int, w bigint")
    got = {r.id: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == union_find(nodes, [(a, b) for a, b, _ in edges])


def test_zone_components_match_union_find(spark):
    facts = valid_facts(TripTables(spark, data_dir("sf0.001")).bronze())
    nodes = [r.id for r in flow_nodes(facts).collect()]
    pairs = [(r.src, r.dst) for r in flow_edges(facts).collect()]
    want = union_find(nodes, pairs)
    got = zone_connected_components(facts).collect()
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert {r.location_id: (r.component_id, r.component_size) for r in got} == \
           {n: (c, sizes[c]) for n, c in want.items()}


def test_long_chain_is_one_component(spark):
    nodes = spark.range(1, 1502)
    edges = nodes.where("id < 1501").selectExpr("(id * 7) % 1501 + 1 AS src", "((id + 1) * 7) % 1501 + 1 AS dst")
    got = connected_components(nodes, edges)
    assert got.count() == 1501
    assert [r.component for r in got.select("component").distinct().collect()] == [1]


def test_graph_jobs_on_empty_tables(spark):
    nodes = spark.createDataFrame([], "id int")
    edges = spark.createDataFrame([], "src int, dst int, w bigint")
    assert connected_components(nodes, edges).count() == 0
    assert pagerank(nodes, edges).count() == 0
