"""Set-based replays of daily runs against a day-by-day brute force on a small made-up log."""

import datetime as dt
import random
from collections import defaultdict

from salesmart.plans import history
from salesmart.schemas import STAGE_SCHEMA

START, END = dt.date(2022, 1, 1), dt.date(2022, 9, 30)


def made_up_log(seed=7):
    """Extract batches of made-up firms: re-extracts, renames, NULL names, same-day batches."""
    rng = random.Random(seed)
    rows = []
    months = [dt.date(2021, 11, 1)] + [dt.date(2022, m, 1) for m in range(1, 10)]
    for n, month in enumerate(months):
        # one to three extracts, the last ones possibly on the same day
        first_day = month + dt.timedelta(days=32 + rng.randint(0, 5))
        times = [dt.datetime.combine(first_day, dt.time(2, 0))]
        for _ in range(rng.randint(0, 2)):
            times.append(times[-1] + dt.timedelta(days=rng.choice([0, 3, 20]), hours=rng.randint(1, 5)))
        for t in times:
            for k in range(rng.randint(2, 6)):
                cid = rng.choice(["01", "02", "03", "04", None, " "])
                name = {"01": "Alpha", "02": "Beta", "03": "Gamma", "04": "Delta"}.get(cid, "Nobody")
                if cid == "02" and month >= dt.date(2022, 5, 1):
                    name = "Beta renamed"
                if rng.random() < 0.1:
                    name = None
                rows.append((t, month, cid, name, str(rng.randint(1, 9))))
    return rows


def to_stage(spark, rows):
    full = []
    for t, month, cid, name, qty in rows:
        r = {c: None for c in STAGE_SCHEMA.fieldNames()}
        r.update(extracted_at=t, load_date=month, counterparty_id=cid, counterparty=name, shipped_qty=qty,
                 country="РОССИЯ", country_code="643")
        full.append(tuple(r[c] for c in STAGE_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, STAGE_SCHEMA)


def visible(rows, day):
    """Per load month, the rows of its newest batch extracted before the end of ``day``."""
    cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    newest = {}
    for t, m, *_ in rows:
        if t < cutoff and (m not in newest or t > newest[m]):
            newest[m] = t
    return [r for r in rows if r[1] in newest and r[0] == newest[r[1]]]


def names_of(rows):
    per = defaultdict(dict)
    for _, m, cid, name, _ in rows:
        if cid is None or not cid.strip() or name is None:
            continue
        per[cid][m] = min(per[cid].get(m, name), name)
    return {cid: ms[max(ms)] for cid, ms in per.items()}


def window(day):
    hi = day.replace(day=1)
    y, mo = hi.year, hi.month - 5
    if mo < 1:
        y, mo = y - 1, mo + 12
    return dt.date(y, mo, 1), hi


def days():
    d = START
    while d <= END:
        yield d
        d += dt.timedelta(days=1)


def test_catch_up_equals_daily_loop(spark):
    rows = made_up_log()
    store = {}
    for d in days():
        seen = visible(rows, d)
        names = names_of(seen)
        lo, hi = window(d)
        months = {r[1] for r in rows if lo <= r[1] <= hi}
        for m in {mm for mm in months} | {mm for mm in store if lo <= mm <= hi}:
            store[m] = [(m, r[2], names.get(r[2]) if r[2] is not None else None, int(r[4]))
                        for r in seen if r[1] == m]
    want = sorted((x for v in store.values() for x in v), key=repr)
    got_df = history.catch_up_fact(to_stage(spark, rows), START, END)
    got = sorted(((r.period, r.counterparty_source_id, r.counterparty, r.shipped_qty) for r in got_df.collect()), key=repr)
    assert got == want


def test_restate_window_matches_one_day_of_loop(spark):
    rows = make = made_up_log()
    day = dt.date(2022, 6, 15)
    seen = visible(make, day)
    names = names_of(seen)
    lo, hi = window(day)
    want = sorted(((r[1], r[2], names.get(r[2]) if r[2] else None, int(r[4])) for r in seen if lo <= r[1] <= hi), key=repr)
    got_df = history.restate_fact_window(to_stage(spark, rows), day)
    got = sorted(((r.period, r.counterparty_source_id, r.counterparty, r.shipped_qty) for r in got_df.collect()), key=repr)
    assert got == want


def test_replay_dim_equals_daily_loop(spark):
    rows = made_up_log()
    members = {}
    for d in days():
        lo, hi = window(d)
        seen = [r for r in visible(rows, d) if lo <= r[1] <= hi]
        names = names_of(seen)
        for r in seen:
            cid = r[2]
            if cid is None or not cid.strip() or cid in members:
                continue
            members[cid] = (names.get(cid), d)
    got_df = history.replay_dim_counterparty(to_stage(spark, rows), START, END).collect()
    got = {r.source_id: (r.name, r.first_run) for r in got_df}
    assert got == members
    assert len({r.id for r in got_df}) == len(got_df)


def test_dimension_history_equals_daily_loop(spark):
    rows = made_up_log()
    members, later, places = {}, {}, {}
    for d in days():
        lo, hi = window(d)
        seen = [r for r in visible(rows, d) if lo <= r[1] <= hi]
        names, known = names_of(seen), set(members)
        for _, _, cid, name, _ in seen:
            places.setdefault("РОССИЯ", d)
            if cid is None or not cid.strip():
                continue
            if cid not in known:
                members[cid] = (names.get(cid), d, {*members.get(cid, (0, 0, set()))[2], name})
            elif name is not None and name not in members[cid][2]:
                later.setdefault((cid, name), d)
    want = {("counterparty", c, n, f, None, None) for c, (n, f, _) in members.items() if not any(k[0] == c for k in later)}
    want |= {("counterparty", c, *members[c][:2], n, d) for (c, n), d in later.items()} | {("country", "643", n, d, None, None) for n, d in places.items()}
    got = [tuple(r) for r in history.dimension_history(to_stage(spark, rows), START, END).collect()]
    assert set(got) == want and len(got) == len(want) and later
