"""Approximate reports stay within their stated bounds of the exact answers."""

import math
import os
from collections import defaultdict

import pytest

import salesmart.queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_annexes_within_five_percent(spark, folder):
    fact = q.build_sales_fact(spark, folder)
    exact = defaultdict(set)
    for r in fact.select("period", "direction", "annex_id").collect():
        exact[(r.period, r.direction)].add(r.annex_id) if r.annex_id is not None else exact[(r.period, r.direction)]
    got = {(r.period, r.direction): r.approx_annexes for r in q.approx_distinct_annexes(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_price_quantiles_within_rank_bounds(spark, folder):
    fact = q.build_sales_fact(spark, folder).where("drawing IS NOT NULL AND net_price IS NOT NULL")
    values = defaultdict(list)
    for r in fact.select("drawing", "net_price").collect():
        values[r.drawing].append(float(r.net_price))
    for r in q.approx_net_price_quantiles(spark, folder).collect():
        v = sorted(values[r.drawing])
        n = len(v)
        assert r.n == n

        def at(i):
            return v[min(max(i, 1), n) - 1]
        assert at(math.ceil(0.49 * n)) <= r.p50 <= at(math.ceil(0.51 * n))
        assert at(math.ceil(0.89 * n)) <= r.p90 <= at(math.ceil(0.91 * n))


def test_heavy_hitters_cover_every_one_percent_drawing(spark, folder):
    fact = q.combined_fact(spark, folder).where("drawing IS NOT NULL AND shipped_qty > 0")
    units = defaultdict(int)
    for r in fact.select("drawing", "shipped_qty").collect():
        units[r.drawing] += r.shipped_qty
    total = sum(units.values())
    got = {r.drawing: r for r in q.heavy_hitter_drawings(spark, folder).collect()}
    assert {d for d, u in units.items() if u >= 0.01 * total} <= set(got)
    for d, r in got.items():
        assert units[d] >= 0.009 * total and abs(r.approx_units - units[d]) <= 0.001 * total
