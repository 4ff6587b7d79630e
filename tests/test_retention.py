"""Yearly customer retention against plain Python, on made-up sales and on the smallest tables."""

import datetime as dt
import os
from collections import defaultdict

import salesmart.queries as q
from salesmart.plans.retention import counterparty_retention
from tests.test_history import to_stage


def expected(links, sales):
    """``links``: (id, name) pairs seen together; ``sales``: (id or None, name or None, year, units)."""
    group = {}
    find = lambda n: n if group.setdefault(n, n) == n else find(group[n])
    for a, b in links:
        group[find(("id", a))] = find(("name", b))
    units = defaultdict(int)
    for a, b, year, n in sales:
        if a or b is not None:
            units[find(("id", a) if a else ("name", b)), year] += n or 0
    out = defaultdict(lambda: [0, 0, 0])
    for year in {y for (_, y), n in units.items() if n > 0}:
        for firm in {f for f, _ in units}:
            now, before = units.get((firm, year), 0), units.get((firm, year - 1), 0)
            earlier = any(f == firm and y < year and n > 0 for (f, y), n in units.items())
            status = ("kept" if before > 0 else "returned" if earlier else "new") if now > 0 else "lost" if before > 0 else None
            if status:
                for k, v in enumerate((1, now, before)):
                    out[year, status][k] += v
    return {(*k, *v) for k, v in out.items()}


def norm(name):
    return None if name is None else "".join(c for c in name.upper() if c.isalpha() or c.isdecimal())


def test_firms_are_followed_across_names_ids_and_feeds(spark):
    t = dt.datetime(2025, 1, 1)
    # Alpha sold before 2022, has two ids and a new name; Beta returns after a gap; a sale has no id, one has neither
    current = [(2022, 9, "1", "Alpha", "5"), (2023, 1, "1", "Alpha New", "2"), (2023, 2, "2", "ALPHA-new", "1"), (2024, 1, "3", "Beta", "4"),
               (2024, 1, " ", "gamma", "3"), (2024, 2, None, None, "9"), (2024, 3, "1", "Alpha", "-3"), (2024, 3, "4", None, "x")]
    old = [("alpha", 2021, 4), ("Beta", 2016, 7), ("Beta", 2017, -1), (None, 2020, 5), ("Delta", 2021, None)]
    stage = to_stage(spark, [(t, dt.date(y, m, 1), c, n, u) for y, m, c, n, u in current])
    legacy = spark.createDataFrame([(n, dt.date(y, 5, 1), u) for n, y, u in old], "counterparty string, period date, shipped_qty long")
    links = [(c, norm(n)) for _, _, c, n, _ in current if c and c.strip() and n]
    sales = [(c if c and c.strip() else None, norm(n), y, int(u) if u != "x" else None) for y, _, c, n, u in current] + [(None, norm(n), y, u) for n, y, u in old]
    assert {tuple(r) for r in counterparty_retention(stage, legacy).collect()} == expected(links, sales)


def test_retention_of_the_smallest_tables(spark, data_root):
    i = q.Inputs(spark, os.path.join(data_root, "sf0.001"))
    stage, fact = i.stage.select("counterparty_id", "counterparty").collect(), i.fact.where("period >= '2022-08-01'")
    sales = [(r.counterparty_source_id, None, r.period.year, r.shipped_qty) for r in fact.collect() if (r.counterparty_source_id or "").strip()]
    loose = i.stage.where("load_date >= '2022-08-01' and (counterparty_id is null or trim(counterparty_id) = '')")
    sales += [(None, norm(r.counterparty), r.period.year, r.shipped_qty) for r in
              q.facts.clean_stage(loose).select("counterparty", "period", "shipped_qty").collect()]
    sales += [(None, norm(r.counterparty), r.period.year, r.shipped_qty) for r in i.legacy_fact.where("period <= '2022-07-01'").collect()]
    links = [(r[0], norm(r[1])) for r in stage if (r[0] or "").strip() and r[1] is not None]
    assert {tuple(r) for r in q.counterparty_retention(spark, i.dir).collect()} == expected(links, sales)
