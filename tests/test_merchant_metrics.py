"""Merchant-quarter metrics on hand-worked cases: ties, zero totals, skipped quarters."""

from paytide.operators import merchant_metrics, staging
from tests.helpers import raw_rows, ts

# (merchant, year, quarter, total, prev total, rank, prev rank, rank change, amount change, labels)
EXPECTED = [
    ("A", 2025, 4, 100, None, 1, None, None, None, "Insufficient Data", "Insufficient Data"),
    ("B", 2025, 4, 100, None, 1, None, None, None, "Insufficient Data", "Insufficient Data"),
    ("C", 2025, 4, 50, None, 3, None, None, None, "Insufficient Data", "Insufficient Data"),
    ("D", 2025, 4, 0, None, 4, None, None, None, "Insufficient Data", "Insufficient Data"),
    ("A", 2026, 1, 100, 100, 2, 1, -1, 0, "Rank Declined", "No Change"),
    ("C", 2026, 1, 200, 50, 1, 3, 2, 150, "Rank Improved", "Quarter Total Amount Increased"),
    ("D", 2026, 1, 30, 0, 3, 4, 1, None, "Rank Improved", "Insufficient Data"),
    ("A", 2026, 2, 60, 100, 2, 2, 0, -40, "No Change", "Quarter Total Amount Decreased"),
    ("B", 2026, 2, 80, 100, 1, 1, 0, -20, "No Change", "Quarter Total Amount Decreased"),
]


def _input(spark):
    rows = []
    for i, (m, y, q, total, *_rest) in enumerate(EXPECTED):
        stamp = ts(f"{y}-{3 * q - 1:02d}-10 09:00:00")
        if m == "D" and total == 0:
            rows.append((f"p{i}", "u", stamp, 50.0, "GBP", m, "Home", "Visa"))
            rows.append((f"r{i}", "u", stamp, -50.0, "GBP", m, "Home", "Visa"))
        else:
            rows.append((f"t{i}", "u", stamp, float(total), "GBP", m, "Home", "Visa"))
    return raw_rows(spark, rows)


def test_hand_worked_merchant_quarters(spark):
    out = merchant_metrics.merchant_quarterly_metrics(staging.stage_transactions(_input(spark)))
    got = {(r.merchant, r.transaction_year, r.transaction_quarter): r for r in out.collect()}
    assert len(got) == len(EXPECTED)
    for m, y, q, total, prev, rank, prank, rchange, achange, rlabel, alabel in EXPECTED:
        r = got[(m, y, q)]
        assert r.quarter_total_amount == total
        assert r.previous_qtr_total_amount == prev
        assert (r.current_qtr_merchant_rank, r.previous_qtr_merchant_rank, r.rank_change) == (rank, prank, rchange)
        assert r.amount_change == achange
        assert (r.rank_change__label, r.amount_change__label) == (rlabel, alabel)


def test_merchant_text_is_exact(spark):
    rows = raw_rows(spark, [
        ("a", "u", ts("2026-01-01 00:00:00"), 1.0, "GBP", "Tesco", "Groceries", "Visa"),
        ("b", "u", ts("2026-01-01 00:00:00"), 1.0, "GBP", "tesco", "Groceries", "Visa"),
        ("c", "u", ts("2026-01-01 00:00:00"), 1.0, "GBP", " Tesco", "Groceries", "Visa"),
    ])
    out = merchant_metrics.merchant_quarterly_metrics(staging.stage_transactions(rows))
    assert out.count() == 3
