"""Screens against hand-made cases and brute-force Python versions."""

import datetime as dt
import random
from paytide.operators import sketches, staging
from tests.helpers import raw_rows, ts


def _pay(i, user, t, amount=10.0, merchant="M"):
    return (f"t{i}", user, t, amount, "GBP", merchant, "Dining", "Visa")


def _brute_trailing(rows, window):
    out = {}
    for tid, user, t, amount in rows:
        members = [(a) for (_i, u, s, a) in rows if u == user and t - window < s <= t]
        vals = [round(a * 100) for a in members if a is not None]
        out[tid] = (round(sum(vals) / 100, 2) if vals else None, len(members))
    return out


def test_audit_sample_counts_and_reproducibility(spark):
    rows = [_pay(i, f"u{i % 7}", ts("2026-01-05 10:00:00") + dt.timedelta(minutes=i),
                 merchant="M") for i in range(300)]
    rows += [(f"s{i}", "u", ts("2026-02-05 10:00:00"), 1.0, "GBP", "M", None, "Visa") for i in range(5)]
    staged = staging.stage_transactions(raw_rows(spark, rows))
    sample = sketches.audit_sample(staged, per_stratum=20, seed=1)
    counts = {(r.merchant_category, r.transaction_month): r["count"]
              for r in sample.groupBy("merchant_category", "transaction_month").count().collect()}
    assert counts == {("Dining", dt.date(2026, 1, 1)): 20, (None, dt.date(2026, 2, 1)): 5}
    again = sketches.audit_sample(staged, per_stratum=20, seed=1)
    assert sorted(r.transaction_id for r in sample.collect()) == sorted(r.transaction_id for r in again.collect())


def test_sketch_bounds(spark, sf001):
    from pyspark.sql import functions as F

    from paytide.operators import reports
    from paytide.sources import tables
    raw = tables.raw_transactions(spark, sf001)
    approx = sketches.approx_distinct_users_merchant_quarter(raw)
    exact = reports.merchant_quarter_user_reach(raw)
    keys = ["merchant", "transaction_year", "transaction_quarter"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys][0]
                         & approx.transaction_year.eqNullSafe(exact.transaction_year)
                         & approx.transaction_quarter.eqNullSafe(exact.transaction_quarter), "full_outer")
    bad = joined.where(F.col("approx_users").isNull() | F.col("users").isNull()
                       | (F.abs(F.col("approx_users") - F.col("users")) > 0.05 * F.col("users")))
    assert bad.count() == 0
    users = raw.where("user_id is not null")
    n = users.count()
    hitters = {r.user_id: r.est_payments for r in sketches.heavy_hitter_users(raw).collect()}
    truth = {r.user_id: r["count"] for r in users.groupBy("user_id").count().collect()}
    assert all(u in hitters for u, c in truth.items() if c >= 0.01 * n)
    assert all(truth[u] >= 0.005 * n and abs(c - truth[u]) <= 0.005 * n for u, c in hitters.items())


def test_quantiles_within_rank_bound(spark, sf001):
    from collections import defaultdict

    from paytide.sources import tables
    staged = staging.stage_transactions(tables.raw_transactions(spark, sf001))
    approx = {(r.merchant_category, r.transaction_month): r for r in
              sketches.approx_amount_quantiles_category_month(staged).collect()}
    groups = defaultdict(list)
    for r in staged.where("amount is not null and transaction_date is not null").collect():
        groups[(r.merchant_category, r.transaction_date.replace(day=1))].append(r.amount)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.payments == n
        for q, got in ((0.5, row.amount_p50), (0.9, row.amount_p90), (0.99, row.amount_p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rk - n * q) <= 0.01 * n + 1 for rk in ranks), (key, q)


def _brute_chains(rows, lo=5, hi=30):
    """Union-find over every matching pair within each group of identical payments."""
    from collections import defaultdict
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        key = (r.user_id, r.amount, r.currency, r.merchant, r.merchant_category, r.card_type)
        if None in key or r.transaction_timestamp is None:
            continue
        groups[key].append(i)
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    linked = set()
    for members in groups.values():
        for a in members:
            for b in members:
                gap = (rows[b].transaction_timestamp - rows[a].transaction_timestamp).total_seconds()
                if lo <= gap <= hi:
                    parent[find(a)] = find(b)
                    linked.update((a, b))
    chains = defaultdict(list)
    for i in linked:
        chains[find(i)].append(rows[i])
    out = set()
    for members in chains.values():
        r0 = members[0]
        out.add((r0.user_id, r0.amount, min(m.transaction_timestamp for m in members),
                 max(m.transaction_timestamp for m in members), len(members),
                 round(sum(round(m.amount * 100) for m in members) / 100, 2)))
    return out
