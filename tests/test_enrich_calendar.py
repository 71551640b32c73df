"""Row rules of the enriched table and the date dimension."""

import datetime as dt

from paytide.operators import calendar, enrich, staging
from tests.helpers import raw_rows, ts


def test_row_rules(spark):
    cases = [
        (8999.99, "Groceries", "2026-01-01", "Non Reportable: Below Threshold", False, 2025),
        (-9500.0, "Home", "2026-04-05", "Non Reportable: Below Threshold", False, 2025),
        (None, "Transport", "2026-04-06", "Non Reportable: Below Threshold", False, 2026),
        (9000.0, "Dining", "2026-05-01", "Potential Structuring", True, 2026),
        (9999.99, "groceries", "2019-12-31", "Potential Structuring", True, None),
        (10000.0, None, "2051-01-01", "Reportable: On or Above Threshold", True, None),
    ]
    rows = raw_rows(spark, [(f"t{i}", "u", ts(f"{d} 10:00:00"), a, "GBP", "M", c, "Visa")
                            for i, (a, c, d, *_r) in enumerate(cases)])
    out = {r.transaction_id: r for r in enrich.enrich_transactions(staging.stage_transactions(rows)).collect()}
    assert len(out) == len(cases)
    for i, (_a, _c, _d, status, disc, year) in enumerate(cases):
        r = out[f"t{i}"]
        assert (r.reportability_status, r.is_discretionary, r.uk_tax_year) == (status, disc, year)


def test_enrichment_keeps_row_count_and_has_no_join(spark, sf001):
    from paytide.sources import tables
    staged = staging.stage_transactions(tables.raw_transactions(spark, sf001))
    enriched = enrich.enrich_transactions(staged)
    assert enriched.count() == staged.count()
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_calendar_range_and_tax_year(spark):
    cal = calendar.dim_date(spark)
    assert cal.count() == 11322
    rows = {r.date_day: r for r in cal.where("date_day in ('2020-01-01', '2026-04-05', '2026-04-06', "
                                             "'2050-12-30')").collect()}
    assert rows[dt.date(2026, 4, 5)].uk_tax_year == 2025
    assert rows[dt.date(2026, 4, 6)].uk_tax_year == 2026
    assert dt.date(2050, 12, 30) in rows
    r = rows[dt.date(2026, 4, 6)]
    assert (r.day_of_week_iso, r.iso_week_start_date, r.quarter_start_date) == (1, dt.date(2026, 4, 6),
                                                                               dt.date(2026, 4, 1))


def test_calendar_join_equals_in_place_rule(spark, sf001):
    from paytide.sources import tables
    from tests.helpers import bag
    staged = staging.stage_transactions(tables.raw_transactions(spark, sf001))
    joined = enrich.join_calendar(spark, staged).select("transaction_id", "transaction_date", "uk_tax_year")
    in_place = enrich.enrich_transactions(staged).select("transaction_id", "transaction_date", "uk_tax_year")
    assert bag(joined) == bag(in_place)
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
