"""Discovery filters and the trading-network search against a brute-force search."""

from __future__ import annotations

from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from wasteflow.operators import network as net


def bfs(edges, seeds):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    level = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in level:
                level[v] = level[u] + 1
                q.append(v)
    return level


def lines_of(spark, triples):
    return spark.createDataFrame(triples, "gen_site string, car_site string, rec_site string")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(*[st.sampled_from(["1", "2", "3", "4", "5", "6", " 7 ", ""])] * 3), min_size=1, max_size=12),
    st.sets(st.sampled_from(["1", "2", "3", "9"]), min_size=1, max_size=2),
)
def test_reach_equals_breadth_first_search(spark, triples, seeds):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    edges = net.site_edges(lines_of(spark, triples))
    pairs = {(r.src, r.dst) for r in edges.collect()}
    want_pairs = set()
    for t in triples:
        sites = {x.strip() for x in t if x.strip()}
        want_pairs |= {(a, b) for a in sites for b in sites if a != b}
    assert pairs == want_pairs
    got = {r.site: r.round for r in net.reach(edges, spark.createDataFrame([(s,) for s in seeds], "site string")).collect()}
    assert got == bfs(want_pairs, sorted(seeds))


def test_reach_stops_after_max_rounds(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    edges = net.site_edges(lines_of(spark, [("1", "2", ""), ("2", "3", ""), ("3", "4", "")]))
    got = {r.site: r.round for r in net.reach(edges, spark.createDataFrame([("1",)], "site string"), max_rounds=2).collect()}
    assert got == {"1": 0, "2": 1, "3": 2}
