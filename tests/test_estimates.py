"""Reports whose values are estimates, samples or generated ids, checked
against exact answers computed by brute force over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from portlake.plans import reports
from portlake.plans.inputs import Inputs


def _current_rows(spark, sf_dir, *cols):
    return [tuple(r) for r in Inputs(spark, sf_dir).current.select(*cols).collect()]


def test_approx_distinct_travellers_within_bounds(spark, sf_small):
    exact = defaultdict(set)
    for port, adm in _current_rows(spark, sf_small, "i94port", "admnum"):
        exact[port]
        if adm is not None:
            exact[port].add(adm)
    got = {r.port_code: r.est_admissions
           for r in reports.approx_distinct_travellers_by_port(spark, sf_small).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - len(s)) / max(len(s), 1) for p, s in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_stay_quantiles_rank_error(spark, sf_small):
    stays = defaultdict(list)
    for visa, arr, dep in _current_rows(spark, sf_small, "i94visa", "arrdate", "depdate"):
        if arr is None or dep is None:
            continue
        s = int(dep) - int(arr)
        if s >= 0:
            stays[None if visa is None else int(visa)].append(s)
    got = reports.approx_stay_quantiles(spark, sf_small).collect()
    assert {r.visa_code for r in got} == set(stays)
    for r in got:
        values = sorted(stays[r.visa_code])
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.visa_code, p, v)


def test_approx_top_routes_thresholds(spark, sf_small):
    routes = Counter((int(res), port) for res, port in
                     _current_rows(spark, sf_small, "i94res", "i94port")
                     if res is not None and not math.isnan(res) and port is not None)
    n = sum(routes.values())
    got = {(r.country_code, r.port_code): r.est_arrivals
           for r in reports.approx_top_routes(spark, sf_small).collect()}
    for route, c in routes.items():
        if c >= 0.005 * n:
            assert route in got
        if c < 0.004 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - routes[route]) <= 0.001 * n


def test_stratified_sample_bounds(spark, sf_small):
    per_port = Counter(p for (p,) in _current_rows(spark, sf_small, "i94port"))
    sample = reports.stratified_sample_by_port(spark, sf_small).collect()
    ids = [r.cicid for r in sample]
    assert len(ids) == len(set(ids))
    kept = Counter(r.port_code for r in sample)
    f = 0.01
    for port, n in per_port.items():
        assert abs(kept[port] - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1, port
    current = {c for (c,) in _current_rows(spark, sf_small, "cicid")}
    assert set(ids) <= current


def test_record_linkage_matches_union_find(spark, sf_small):
    rows = (Inputs(spark, sf_small).arrivals.distinct()
            .select("cicid", "admnum", "insnum").collect())
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        parent.setdefault(r.cicid, r.cicid)
    for r in rows:
        keys = []
        if r.admnum is not None and not math.isnan(r.admnum):
            keys.append(("a", r.admnum))
        if r.insnum is not None:
            keys.append(("i", r.insnum))
        for k in keys:
            if k in owner:
                union(owner[k], r.cicid)
            else:
                owner[k] = r.cicid
    groups = defaultdict(set)
    for c in parent:
        groups[find(c)].add(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.cicid: (r.group_id, r.group_size)
           for r in reports.traveller_record_linkage(spark, sf_small).collect()}
    assert got == want


def test_fact_ids_unique_and_rows_distinct(spark, sf_small):
    fact = reports.fact_immigration(spark, sf_small)
    stats = fact.agg(F.count(F.lit(1)).alias("n"),
                     F.countDistinct("immigration_id").alias("ids")).first()
    distinct_raw = Inputs(spark, sf_small).arrivals.distinct().count()
    assert stats.n == stats.ids == distinct_raw


def test_demographic_ids_unique(spark, sf_small):
    dim = reports.dim_demographic(spark, sf_small)
    stats = dim.agg(F.count(F.lit(1)).alias("n"),
                    F.countDistinct("demographic_id").alias("ids")).first()
    assert stats.n == stats.ids == dim.drop("demographic_id").distinct().count()
