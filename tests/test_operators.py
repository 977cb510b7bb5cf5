"""Graph, quantile and current-state operators against brute force."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from registry_lake.operators.current import current_release_rows, latest_per_key
from registry_lake.operators.graph import connected_components, reachable_roots
from registry_lake.operators.quantiles import lower_quantile


def random_edges(seed, nodes=60, edges=70):
    rng = random.Random(seed)
    names = [f"{i:03d}" for i in range(nodes)]
    return [(rng.choice(names), rng.choice(names)) for _ in range(edges)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    edges = random_edges(seed)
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
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_roots_match_breadth_first_search(spark, seed):
    edges = random_edges(seed, nodes=40, edges=45)
    owners = defaultdict(set)
    for a, b in edges:
        owners[a].add(b)
    has_owner = {a for a, b in edges if a != b}
    expected = {}
    for start in {a for a, _ in edges}:
        seen, queue = {}, deque([(o, 1) for o in owners[start]])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((o, d + 1) for o in owners[node])
        for node, d in seen.items():
            if node not in has_owner and node != start:
                expected[(start, node)] = d
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r["node"], r["root"]): r["depth"] for r in reachable_roots(df).collect()}
    assert got == expected


def test_lower_quantile_matches_sorting(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, rng.randint(-50, 50)])) for _ in range(500)]
    rows += [("hot", rng.randint(0, 1000)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int")
    for q in (0.5, 0.9, 0.01):
        got = {r["g"]: r["quantile"] for r in lower_quantile(df, ["g"], "v", q).collect()}
        expected = {}
        for g in {g for g, _ in rows}:
            vals = sorted(v for gg, v in rows if gg == g and v is not None)
            if vals:
                need = -(-len(vals) * q // 1)
                expected[g] = vals[int(need) - 1]
        assert got == expected


def test_latest_per_key_precedence(spark):
    import datetime as dt
    def t(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    rows = [
        ("k1", "old", "2024-01/A1.zip", t(1)),
        ("k1", "late-but-old", "2024-01/A2.zip", t(20)),
        ("k1", "new", "2024-02/A1.zip", t(2)),
        ("k2", "copy-b", "2024-02/B2.zip", t(3)),
        ("k2", "copy-a", "2024-02/B1.zip", t(3)),
        ("k3", None, "2024-02/B1.zip", t(3)),
    ]
    df = spark.createDataFrame(rows, "k string, v string, source_file string, landed_at timestamp")
    got = {r["k"]: (r["v"], r["release"]) for r in latest_per_key(df, ["k"]).collect()}
    assert got == {"k1": ("new", "2024-02"), "k2": ("copy-a", "2024-02"), "k3": (None, "2024-02")}


def test_components_of_long_shuffled_chains_settle_quickly(spark, monkeypatch):
    monkeypatch.setattr("registry_lake.operators.graph.MAX_ROUNDS", 19)
    ids = list(range(4096))
    random.Random(7).shuffle(ids)
    edges = [(a, b) for a, b in zip(ids, ids[1:]) if a != 17] + [(5000, 5000), (6001, 6000)]
    cut = ids.index(17)
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = {i: min(ids[:cut + 1]) for i in ids[:cut + 1]} | {i: min(ids[cut + 1:]) for i in ids[cut + 1:]}
    assert got == want | {5000: 5000, 6000: 6000, 6001: 6000}


def test_unfinished_components_raise(spark, monkeypatch):
    monkeypatch.setattr("registry_lake.operators.graph.MAX_ROUNDS", 1)
    df = spark.createDataFrame([(i, i + 1) for i in range(500)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(df)


def test_rows_without_a_release_neither_win_nor_vanish(spark):
    rows = [("a", "2024-03/E0.zip", "new"), ("a", "E0.csv", "undated"), ("b", "E1.csv", "only")]
    df = spark.createDataFrame(rows, "cnpj_basico string, source_file string, v string") \
        .withColumn("landed_at", F.lit("2024-04-01").cast("timestamp"))
    want = {("a", "new"), ("b", "only")}
    assert {(r.cnpj_basico, r.v) for r in latest_per_key(df, ["cnpj_basico"]).collect()} == want
    assert {(r.cnpj_basico, r.v) for r in current_release_rows(df).collect()} == want
