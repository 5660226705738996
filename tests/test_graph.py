"""Route-network jobs against brute-force versions on the collected (small) edge list."""

from collections import defaultdict, deque

import numpy as np
import pytest

from aerostat.operators import graph
from aerostat.sources import read_listing


@pytest.fixture(scope="module")
def edges(spark, sf001):
    listing = read_listing(spark, sf001)
    return listing, [(r.src, r.dst, r.weight) for r in graph.route_edges(listing).collect()]


def test_pagerank_matches_power_iteration(spark, edges):
    listing, e = edges
    nodes = sorted({a for a, _, _ in e} | {b for _, b, _ in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = defaultdict(float)
    for a, _, w in e:
        out_w[a] += w
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[v]] for v in nodes if out_w[v] == 0)
        new += 0.85 * dangling / n
        for a, b, w in e:
            new[idx[b]] += 0.85 * r[idx[a]] * w / out_w[a]
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    got = {row.airport_iata: row.rank_score for row in graph.airport_pagerank(listing).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], abs=1e-9)


def test_components_match_union_find(spark, edges):
    listing, e = edges
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in e:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.airport_iata: (r.component, r.component_size) for r in graph.airport_route_components(listing).collect()}
    assert got == want


def test_hops_match_bfs(spark, edges):
    listing, e = edges
    flights = defaultdict(set)
    for r in listing.where(
        "origin_airport_iata <> 'N/A' AND destination_airport_iata <> 'N/A' "
        "AND origin_airport_iata <> destination_airport_iata"
    ).select("origin_airport_iata", "flight_id").collect():
        flights[r.origin_airport_iata].add(r.flight_id)
    hub = sorted(flights, key=lambda a: (-len(flights[a]), a))[0]
    adj = defaultdict(set)
    for a, b, _ in e:
        adj[a].add(b)
    dist, todo = {hub: 0}, deque([hub])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    got = {r.airport_iata: r.hops for r in graph.hub_hop_distance(listing).collect()}
    assert got == dist
