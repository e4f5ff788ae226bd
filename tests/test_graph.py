"""Graph jobs against brute force: union-find components, BFS distances, all-pairs Jaccard."""

from __future__ import annotations

from collections import defaultdict, deque
from itertools import combinations

import pytest

from tests.conftest import assert_same_as_sql, duck, sf_dir
from troupe.operators.closeness import mean_distances
from troupe.plans import graph


def _memberships(base):
    rows = duck(
        base,
        "SELECT DISTINCT work_id, person_id FROM (SELECT work_id, unnest(cast_ids) AS person_id FROM films "
        "UNION ALL SELECT work_id, unnest(cast_ids) FROM series) WHERE person_id IN (SELECT person_id FROM performers)",
    )
    by_work = defaultdict(set)
    for w, p in rows.itertuples(index=False):
        by_work[w].add(p)
    adj = defaultdict(set)
    for members in by_work.values():
        for a, b in combinations(sorted(members), 2):
            adj[a].add(b)
            adj[b].add(a)
    return adj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    base = sf_dir(scale)
    adj = _memberships(base)
    want = {}
    for start in sorted(adj):
        if start in want:
            continue
        seen, todo = {start}, [start]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        label = min(seen)
        for n in seen:
            want[n] = label
    got = {r.person_id: r.component for r in graph.costar_components(spark, base).collect()}
    assert got == want


def test_separation_matches_bfs(spark):
    base = sf_dir("sf0.01")
    adj = _memberships(base)
    source = max(adj, key=lambda p: len(adj[p]))
    dist = {source: 0}
    queue = deque([source])
    while queue:
        cur = queue.popleft()
        for n in adj[cur]:
            if n not in dist:
                dist[n] = dist[cur] + 1
                queue.append(n)
    got = {r.person_id: r.distance for r in graph.separation_from_person(spark, base, source).collect()}
    assert got == dist
    assert graph.separation_from_person(spark, base, "not-a-performer").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_casts_exact(spark, scale):
    base = sf_dir(scale)
    assert_same_as_sql(graph.similar_casts(spark, base), base, graph.SIMILAR_CASTS_SQL)


def test_similar_casts_invented_sets(spark, tmp_dir):
    films = [
        ("tt1", "A", None, ["a", "b", "c", "d"]),
        ("tt2", "B", None, ["a", "b", "c", "e"]),
        ("tt3", "C", None, ["a", "b", "x", "y", "z", "w"]),
        ("tt4", "D", None, ["a", "b"]),
        ("tt1", "A", None, ["a", "b", "c", "d"]),
        ("tt5", "E", None, None),
    ]
    spark.createDataFrame(films, "work_id string, name string, storyline string, cast_ids array<string>").write.parquet(
        f"{tmp_dir}/films.parquet"
    )
    spark.createDataFrame([("tt6", "F", ["c", "d", "a", "b", None])], "work_id string, name string, cast_ids array<string>").write.parquet(
        f"{tmp_dir}/series.parquet"
    )
    got = {(r.work_a, r.work_b): r.jaccard for r in graph.similar_casts(spark, tmp_dir).collect()}
    assert got == {("tt1", "tt2"): 0.6, ("tt1", "tt6"): 1.0, ("tt2", "tt6"): 0.6}


def test_long_chain_converges(spark, tmp_dir):
    from troupe.operators import graph as ops

    chain = spark.createDataFrame([(f"w{i}", f"p{i:02d}") for i in range(12)] + [(f"w{i}", f"p{i + 1:02d}") for i in range(12)],
                                  "work_id string, person_id string")
    comps = {r.person_id: r.component for r in ops.min_label_components(chain, "work_id", "person_id").collect()}
    assert set(comps.values()) == {"p00"} and len(comps) == 13
    dist = {r.person_id: r.distance for r in ops.bfs_distances(chain, "work_id", "person_id", "p00").collect()}
    assert dist == {f"p{i:02d}": i for i in range(13)}


def _distances(adj, source):
    found, queue = {source: 0}, deque([source])
    while queue:
        cur = queue.popleft()
        for n in adj[cur] - found.keys():
            found[n] = found[cur] + 1
            queue.append(n)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closeness_is_near_the_true_mean(spark, scale):
    adj = _memberships(sf_dir(scale))
    got = {r.person_id: r for r in graph.costar_closeness(spark, sf_dir(scale)).collect()}
    assert got.keys() == adj.keys()
    for person in sorted(adj)[::7]:
        found = _distances(adj, person)
        assert got[person].reached == len(found) - 1
        assert got[person].mean_distance == pytest.approx(sum(found.values()) / (len(found) - 1), rel=0.1)


def test_closeness_takes_more_pivots_where_distances_vary(spark):
    # A hub with 150 leaves and a tail of 12, and a pair apart from them.
    pairs = [("a", f"leaf{i:03d}") for i in range(150)] + [("a", "t00")] + [(f"t{i:02d}", f"t{i + 1:02d}") for i in range(11)] + [("x", "y")]
    rows = [(f"w{i}", p) for i, pair in enumerate(pairs) for p in pair]
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    got = mean_distances(spark.createDataFrame(rows, "work string, person string"), "work", "person", words=1).collect()
    assert len(got) == len(adj)
    for r in got:
        found = _distances(adj, r.person)
        assert r.reached == len(found) - 1
        assert r.mean_distance == pytest.approx(sum(found.values()) / r.reached, rel=0.1)


@pytest.mark.parametrize("threshold", [0.1, 0.2])
def test_similar_casts_lower_thresholds_match_all_pairs(spark, threshold):
    base = sf_dir("sf0.01")
    sql = graph.SIMILAR_CASTS_SQL.replace(">= 0.5", f">= {threshold}")
    got = graph.similar_casts(spark, base, threshold=threshold)
    assert got.count() > 0
    assert_same_as_sql(got, base, sql)
