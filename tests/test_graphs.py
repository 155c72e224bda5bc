"""Graph jobs compared with brute-force Python versions on the smallest tables."""

import collections

import numpy as np

from paddock.jobs import graphs


def current_results(spark, small):
    from paddock.operators.current import current_feed
    return current_feed(spark, small, "results").toPandas()


def test_teammate_components_match_union_find(spark, small):
    got = graphs.teammate_components(spark, small).toPandas()
    res = current_results(spark, small).dropna(subset=["driver_id", "constructor_id"])
    parent = {d: d for d in res.driver_id.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in res.groupby(["race_id", "constructor_id"]):
        ds = list(g.driver_id)
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {d: find(d) for d in parent}
    sizes = collections.Counter(roots.values())
    smallest = collections.defaultdict(lambda: float("inf"))
    for d, r in roots.items():
        smallest[r] = min(smallest[r], d)
    assert len(got) == len(parent)
    for r in got.itertuples():
        assert r.component == smallest[roots[r.driver_id]] and r.size == sizes[roots[r.driver_id]]


def test_beat_rank_matches_power_iteration(spark, small):
    got = graphs.driver_beat_rank(spark, small).toPandas()
    res = current_results(spark, small)
    res = res[res.driver_id.notna()].sort_values(["race_id", "driver_id", "position_order", "result_id"],
                                                  na_position="last")
    best = res.groupby(["race_id", "driver_id"], as_index=False).first()
    best = best[best.position_order.notna()]
    ids = sorted(best.driver_id.unique())
    ix = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for _, g in best.groupby("race_id"):
        for a, pa in zip(g.driver_id, g.position_order):
            for b, pb in zip(g.driver_id, g.position_order):
                if pa < pb:
                    w[ix[b], ix[a]] += 1
    out = w.sum(1)
    s = np.full(n, 1 / n)
    for _ in range(2000):
        nz = out > 0
        s2 = 0.15 / n + 0.85 * ((s[nz] / out[nz]) @ w[nz] + s[~nz].sum() / n)
        if np.abs(s2 - s).sum() < 1e-15:
            s = s2
            break
        s = s2
    assert abs(got.score.sum() - 1) < 1e-9
    for r in got.itertuples():
        assert abs(r.score - s[ix[r.driver_id]]) < 1e-8
        assert r.rank == 1 + int((got.score > r.score + 1e-15).sum())
