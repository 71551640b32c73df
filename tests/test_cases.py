"""Compliance cases on hand-worked payments."""

import datetime as dt

from paytide.operators import cases
from tests.helpers import raw_rows, ts


def test_cases_count_each_payment_once(spark):
    base = ts("2026-03-01 12:00:00")

    def pay(name, user, seconds, amount):  # made-up payments
        return (name, user, base + dt.timedelta(seconds=seconds), amount, "GBP", "M", "Dining", "Visa")

    rows = [pay("a", "u", 0, 9500.0), pay("b", "u", 10, 9500.0), pay("c", "u", 90000, 12000.0), pay("d", "v", 0, 20.0),
            pay("e", None, 0, 6000.0)]
    found = {r.user_id: tuple(r)[1:] for r in cases.suspicious_activity_cases(raw_rows(spark, rows + rows[:3])).collect()}
    assert found == {"u": (3, 1, 1, 2, 1, 3, 31000.0, base, base + dt.timedelta(seconds=90000)),
                     None: (1, 0, 0, 0, 0, 1, 6000.0, base, base)}
