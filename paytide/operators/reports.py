"""Aggregate reports over staged or enriched payments.

Every report is a grouped aggregation with map-side partial aggregation, so
a hot user or merchant costs one combined row per task before the shuffle.
Money is summed as whole pennies (exact) and returned in pounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytide import config
from paytide.functions import dates, money
from paytide.operators import calendar


def _p() -> Column:
    """The payment amount in whole pennies."""
    return money.pennies("amount")



def _pounds(c: Column) -> Column:
    return money.to_pounds(c)


def _sum_pounds(c: Column | None = None) -> Column:
    """Sum of non-null penny values in pounds (null when there are none)."""
    return _pounds(F.sum(_p() if c is None else c))


def _sum_pounds_or_zero(c: Column) -> Column:
    return _pounds(F.coalesce(F.sum(c), F.lit(0)))


def _month() -> Column:
    return dates.month_start("transaction_date").alias("transaction_month")


def _users() -> Column:
    return F.count_distinct("user_id")


# ---------------------------------------------------------------- per user

def user_activity_span(raw: DataFrame) -> DataFrame:
    """Per non-null user: first and last payment time, payments, active months, lifetime spend."""
    ts = F.col("timestamp")
    return (raw.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min(ts).alias("first_timestamp"), F.max(ts).alias("last_timestamp"),
                 F.count(F.lit(1)).alias("payments"),
                 F.count_distinct(dates.month_start(dates.event_date(ts))).alias("active_months"),
                 _sum_pounds().alias("lifetime_total")))


def _user_active_months(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, month) of rows with non-null user and timestamp."""
    return (raw.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", dates.month_start(dates.event_date("timestamp")).alias("month"))
            .distinct())


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Users first active in a month, and how many of them are active each later month."""
    active = _user_active_months(raw)
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    counts = (cohort.groupBy("cohort_month", _months_between(F.col("month"), F.col("cohort_month"))
                             .alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


def user_idle_months(raw: DataFrame) -> DataFrame:
    """Months without payments strictly between a user's first and last active month."""
    active = _user_active_months(raw)
    nxt = F.lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    gaps = (active.select("user_id", "month", nxt.alias("next_month"))
            .where(F.col("next_month").isNotNull())
            .withColumn("idle_run", _months_between(F.col("next_month"), F.col("month")) - 1)
            .where(F.col("idle_run") > 0))
    months = F.sequence(F.add_months("month", 1), F.add_months("next_month", -1), F.expr("interval 1 month"))
    return gaps.select("user_id", F.explode(months).alias("idle_month"), F.col("idle_run").cast("int"))


def user_tax_year_totals(enriched: DataFrame) -> DataFrame:
    """Per user and tax year: spend, payments, discretionary spend and share."""
    disc = F.when(F.col("is_discretionary"), _p())
    total = F.sum(_p())
    disc_total = F.coalesce(F.sum(disc), F.lit(0))
    return (enriched.groupBy("user_id", "uk_tax_year")
            .agg(total.alias("t"), F.count(F.lit(1)).alias("payments"), disc_total.alias("d"))
            .select("user_id", "uk_tax_year", _pounds(F.col("t")).alias("total_amount"), "payments",
                    _pounds(F.col("d")).alias("discretionary_amount"),
                    money.share("d", "t").alias("discretionary_share")))


def user_category_month_spend(staged: DataFrame) -> DataFrame:
    """Per user, month and category as written: spend and payments."""
    return (staged.groupBy("user_id", _month(), "merchant_category")
            .agg(_sum_pounds().alias("total_amount"), F.count(F.lit(1)).alias("payments")))


def user_month_category_pivot(staged: DataFrame) -> DataFrame:
    """One row per user and month, spend per accepted category plus everything else."""
    cat = F.col("merchant_category")
    cols = [F.coalesce(F.sum(F.when(cat == c, _p())), F.lit(0)).alias(f"{c.lower()}_amount") for c in config.CATEGORIES]
    other = F.coalesce(F.sum(F.when(~F.coalesce(cat.isin(*config.CATEGORIES), F.lit(False)), _p())), F.lit(0))
    agg = staged.groupBy("user_id", _month()).agg(*cols, other.alias("other_amount"))
    names = [f"{c.lower()}_amount" for c in config.CATEGORIES] + ["other_amount"]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return agg.select("user_id", "transaction_month", *[_pounds(F.col(n)).alias(n) for n in names],
                      _pounds(total).alias("total_amount"))


def discretionary_share_monthly(enriched: DataFrame) -> DataFrame:
    """Per user and month: discretionary and essential spend and the discretionary share."""
    d = F.coalesce(F.sum(F.when(F.col("is_discretionary"), _p())), F.lit(0))
    e = F.coalesce(F.sum(F.when(~F.col("is_discretionary"), _p())), F.lit(0))
    agg = enriched.groupBy("user_id", _month()).agg(d.alias("d"), e.alias("e"))
    both = F.col("d") + F.col("e")
    return agg.select("user_id", "transaction_month", _pounds(F.col("d")).alias("discretionary_amount"),
                      _pounds(F.col("e")).alias("essential_amount"),
                      money.share("d", both).alias("share"))


def user_merchant_share(raw: DataFrame) -> DataFrame:
    """Per user and merchant: spend, payments, share of the user's spend and rank."""
    agg = (raw.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
           .groupBy("user_id", "merchant").agg(F.sum(_p()).alias("m"), F.count(F.lit(1)).alias("payments")))
    user_total = F.sum("m").over(Window.partitionBy("user_id"))
    rank = F.rank().over(Window.partitionBy("user_id").orderBy(F.col("m").desc()))
    return agg.select("user_id", "merchant", _pounds(F.col("m")).alias("merchant_amount"), "payments",
                      money.share("m", user_total).alias("share"),
                      rank.cast("int").alias("merchant_rank"))


# ---------------------------------------------------------------- per period

def merchant_category_quarter_totals(staged: DataFrame) -> DataFrame:
    """Per category and quarter: spend, payments, distinct users and rank among categories."""
    d = F.col("transaction_date")
    agg = (staged.groupBy("merchant_category", F.year(d).alias("transaction_year"),
                          F.quarter(d).alias("transaction_quarter"))
           .agg(F.sum(_p()).alias("t"), F.count(F.lit(1)).alias("payments"), _users().alias("users")))
    rank = F.rank().over(Window.partitionBy("transaction_year", "transaction_quarter")
                         .orderBy(F.col("t").desc_nulls_last()))
    return agg.select("merchant_category", F.col("transaction_year").cast("int"),
                      F.col("transaction_quarter").cast("int"), _pounds(F.col("t")).alias("total_amount"),
                      "payments", "users", rank.cast("int").alias("category_rank"))


def reportability_band_summary(enriched: DataFrame) -> DataFrame:
    """Per tax year and reportability band: payments, users and amount."""
    return (enriched.groupBy("uk_tax_year", "reportability_status")
            .agg(F.count(F.lit(1)).alias("payments"), _users().alias("users"), _sum_pounds().alias("total_amount")))


def daily_spend_calendar(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """Every calendar day between the first and last payment date, zero-activity days included."""
    inside = staged.where(dates.in_calendar("transaction_date"))
    daily = (inside.groupBy(F.col("transaction_date").alias("date_day"))
             .agg(F.count(F.lit(1)).alias("payments"), _users().alias("users"), F.sum(_p()).alias("t")))
    bounds = daily.agg(F.min("date_day"), F.max("date_day")).first()
    cal = calendar.dim_date(spark).select("date_day", "day_of_week_iso", "uk_tax_year")
    if bounds[0] is None:
        cal = cal.where(F.lit(False))
    else:
        cal = cal.where(F.col("date_day").between(F.lit(bounds[0]), F.lit(bounds[1])))
    out = cal.join(daily, "date_day", "left")
    return out.select("date_day", F.col("day_of_week_iso").cast("int"), F.col("uk_tax_year").cast("int"),
                      F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                      F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                      _pounds(F.coalesce("t", F.lit(0))).alias("total_amount"))


def weekly_spend_iso(staged: DataFrame) -> DataFrame:
    """Per ISO week (its Monday): payments, distinct users and spend."""
    return (staged.where(F.col("transaction_date").isNotNull())
            .groupBy(dates.iso_week_start("transaction_date").alias("iso_week_start"))
            .agg(F.count(F.lit(1)).alias("payments"), _users().alias("users"), _sum_pounds().alias("total_amount")))


def monthly_spend_summary(staged: DataFrame) -> DataFrame:
    """Per month: payments, active users, spend, mean payment and refunds."""
    neg = F.col("amount") < 0
    agg = (staged.groupBy(_month())
           .agg(F.count(F.lit(1)).alias("payments"), _users().alias("active_users"), F.sum(_p()).alias("t"),
                F.count(_p()).alias("n"), F.count_if(neg).alias("refund_payments"),
                F.coalesce(F.sum(F.when(neg, _p())), F.lit(0)).alias("r")))
    return agg.select("transaction_month", "payments", "active_users", _pounds(F.col("t")).alias("total_amount"),
                      F.when(F.col("n") > 0, F.col("t").cast("double") / (F.col("n") * 100).cast("double"))
                      .alias("mean_amount"),
                      F.col("refund_payments").cast("long"), _pounds(F.col("r")).alias("refund_amount"))


def card_type_mix_monthly(staged: DataFrame) -> DataFrame:
    """Per month and card type as written: payments, spend and share of the month's payments."""
    agg = staged.groupBy(_month(), "card_type").agg(F.count(F.lit(1)).alias("payments"), F.sum(_p()).alias("t"))
    month_rows = F.sum("payments").over(Window.partitionBy("transaction_month"))
    return agg.select("transaction_month", "card_type", "payments", _pounds(F.col("t")).alias("total_amount"),
                      (F.col("payments") / month_rows).alias("payment_share"))


def currency_mix_report(staged: DataFrame) -> DataFrame:
    """Per month and currency code as sent: payments, amount, and whether it is GBP."""
    return (staged.groupBy(_month(), "currency")
            .agg(F.count(F.lit(1)).alias("payments"), _sum_pounds().alias("total_amount"))
            .withColumn("is_gbp", F.coalesce(F.col("currency") == "GBP", F.lit(False))))


def refund_totals(staged: DataFrame) -> DataFrame:
    """Per merchant and month with refunds: refunds against purchases and the refund rate."""
    neg, pos = F.col("amount") < 0, F.col("amount") > 0
    agg = (staged.where(F.col("amount").isNotNull())
           .groupBy("merchant", _month())
           .agg(F.count_if(neg).alias("refund_payments"), F.coalesce(F.sum(F.when(neg, _p())), F.lit(0)).alias("r"),
                F.count_if(pos).alias("purchase_payments"), F.coalesce(F.sum(F.when(pos, _p())), F.lit(0)).alias("p"))
           .where(F.col("refund_payments") > 0))
    return agg.select("merchant", "transaction_month", F.col("refund_payments").cast("long"),
                      _pounds(F.col("r")).alias("refund_amount"), F.col("purchase_payments").cast("long"),
                      _pounds(F.col("p")).alias("purchase_amount"),
                      (F.col("refund_payments") / (F.col("refund_payments") + F.col("purchase_payments")))
                      .alias("refund_rate"))


def merchant_quarter_user_reach(raw: DataFrame) -> DataFrame:
    """Per merchant and quarter: distinct paying users and users new to the merchant."""
    d = dates.event_date("timestamp")
    visits = (raw.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("merchant", "user_id", F.year(d).alias("transaction_year"),
                      F.quarter(d).alias("transaction_quarter"))
              .distinct())
    first = F.min(F.struct("transaction_year", "transaction_quarter")).over(
        Window.partitionBy("merchant", "user_id"))
    flagged = visits.withColumn("is_new", (F.struct("transaction_year", "transaction_quarter") == first))
    return (flagged.groupBy("merchant", F.col("transaction_year").cast("int").alias("transaction_year"),
                            F.col("transaction_quarter").cast("int").alias("transaction_quarter"))
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("is_new").alias("new_users")))


def structuring_band_users(enriched: DataFrame) -> DataFrame:
    """Per user and tax year with a potential-structuring payment: band counts and totals."""
    status = F.col("reportability_status")
    band = status == config.STRUCTURING_LABEL
    return (enriched.groupBy("user_id", "uk_tax_year")
            .agg(F.count_if(band).alias("structuring_count"), F.sum(F.when(band, _p())).alias("t"),
                 F.count_if(status == config.REPORTABLE_LABEL).alias("reportable_count"))
            .where(F.col("structuring_count") > 0)
            .select("user_id", "uk_tax_year", F.col("structuring_count").cast("long"),
                    _pounds(F.col("t")).alias("structuring_total"), F.col("reportable_count").cast("long")))


def retry_rate_by_merchant(staged: DataFrame) -> DataFrame:
    """Per merchant and quarter: payments, rapid retries among them, and the retry rate."""
    from paytide.operators import screens

    d = F.col("transaction_date")
    dated = staged.where(d.isNotNull())
    retries = (screens.rapid_retry_screen(dated)
               .groupBy("merchant", F.year(dates.event_date("transaction_timestamp")).alias("transaction_year"),
                        F.quarter(dates.event_date("transaction_timestamp")).alias("transaction_quarter"))
               .agg(F.count(F.lit(1)).alias("retries"), F.sum(_p()).alias("rp")))
    totals = (dated.groupBy("merchant", F.year(d).alias("transaction_year"), F.quarter(d).alias("transaction_quarter"))
              .agg(F.count(F.lit(1)).alias("payments")))
    keys = ["merchant", "transaction_year", "transaction_quarter"]
    cond = [totals[k].eqNullSafe(retries[k]) for k in keys]
    out = totals.join(retries, cond, "left")
    return out.select(totals.merchant, totals.transaction_year.cast("int").alias("transaction_year"),
                      totals.transaction_quarter.cast("int").alias("transaction_quarter"), "payments",
                      F.coalesce("retries", F.lit(0)).cast("long").alias("retries"),
                      _pounds(F.coalesce("rp", F.lit(0))).alias("retry_amount"),
                      (F.coalesce("retries", F.lit(0)) / F.col("payments")).alias("retry_rate"))


# DuckDB SQL of the reports over a `raw_transactions` view, for tests. `_ENRICHED_SQL`
# stages and enriches the raw rows the same way the DataFrame code does.
_ENRICHED_SQL = """
WITH st AS (
  SELECT amount, card_type, currency, merchant, merchant_category, "timestamp" AS transaction_timestamp,
         CAST("timestamp" AS DATE) AS transaction_date, transaction_id, user_id,
         CAST(round(CAST(amount AS DECIMAL(24,6)), 2) * 100 AS BIGINT) AS p
  FROM raw_transactions
), en AS (
  SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
    CASE WHEN transaction_date >= DATE '2020-01-01' AND transaction_date < DATE '2050-12-31'
         THEN CAST(year(transaction_date) - CASE WHEN month(transaction_date) < 4
              OR (month(transaction_date) = 4 AND day(transaction_date) < 6) THEN 1 ELSE 0 END AS INTEGER) END
      AS uk_tax_year,
    CASE WHEN amount >= 10000 THEN 'Reportable: On or Above Threshold'
         WHEN amount >= 9000 THEN 'Potential Structuring' ELSE 'Non Reportable: Below Threshold' END
      AS reportability_status,
    CASE WHEN merchant_category IN ('Groceries', 'Home', 'Transport') THEN false ELSE true END AS is_discretionary
  FROM st
)
"""

USER_ACTIVITY_SPAN_SQL = _ENRICHED_SQL + """
SELECT user_id, MIN(transaction_timestamp) AS first_timestamp, MAX(transaction_timestamp) AS last_timestamp,
       COUNT(*) AS payments, COUNT(DISTINCT transaction_month) AS active_months,
       CAST(SUM(p) AS DOUBLE) / 100.0 AS lifetime_total
FROM en WHERE user_id IS NOT NULL GROUP BY user_id
"""

COHORT_RETENTION_SQL = _ENRICHED_SQL + """
, a AS (SELECT DISTINCT user_id, transaction_month AS m FROM en
        WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
c AS (SELECT user_id, MIN(m) AS cohort_month FROM a GROUP BY user_id),
g AS (SELECT cohort_month, CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS INTEGER)
             AS months_since, COUNT(*) AS active_users
      FROM a JOIN c USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, active_users,
       CAST(active_users AS DOUBLE) / cohort_size AS retention
FROM g JOIN s USING (cohort_month)
"""

USER_IDLE_MONTHS_SQL = _ENRICHED_SQL + """
, a AS (SELECT DISTINCT user_id, transaction_month AS m FROM en
        WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
n AS (SELECT user_id, m, LEAD(m) OVER (PARTITION BY user_id ORDER BY m) AS nm FROM a),
g AS (SELECT user_id, m, nm, CAST((year(nm) - year(m)) * 12 + month(nm) - month(m) - 1 AS INTEGER) AS idle_run
      FROM n WHERE nm IS NOT NULL)
SELECT user_id, CAST(gs AS DATE) AS idle_month, idle_run
FROM g, generate_series(m + INTERVAL 1 MONTH, nm - INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(gs)
WHERE idle_run > 0
"""

USER_TAX_YEAR_TOTALS_SQL = _ENRICHED_SQL + """
SELECT user_id, uk_tax_year, CAST(SUM(p) AS DOUBLE) / 100.0 AS total_amount, COUNT(*) AS payments,
       CAST(COALESCE(SUM(CASE WHEN is_discretionary THEN p END), 0) AS DOUBLE) / 100.0 AS discretionary_amount,
       CASE WHEN SUM(p) <> 0 THEN CAST(COALESCE(SUM(CASE WHEN is_discretionary THEN p END), 0) AS DOUBLE)
            / SUM(p) END AS discretionary_share
FROM en GROUP BY ALL
"""

USER_CATEGORY_MONTH_SPEND_SQL = _ENRICHED_SQL + """
SELECT user_id, transaction_month, merchant_category, CAST(SUM(p) AS DOUBLE) / 100.0 AS total_amount,
       COUNT(*) AS payments
FROM en GROUP BY ALL
"""

USER_MONTH_CATEGORY_PIVOT_SQL = _ENRICHED_SQL + """
, g AS (
  SELECT user_id, transaction_month,
    COALESCE(SUM(p) FILTER (WHERE merchant_category = 'Groceries'), 0) AS g,
    COALESCE(SUM(p) FILTER (WHERE merchant_category = 'Entertainment'), 0) AS e,
    COALESCE(SUM(p) FILTER (WHERE merchant_category = 'Transport'), 0) AS t,
    COALESCE(SUM(p) FILTER (WHERE merchant_category = 'Shopping'), 0) AS s,
    COALESCE(SUM(p) FILTER (WHERE merchant_category = 'Dining'), 0) AS d,
    COALESCE(SUM(p) FILTER (WHERE merchant_category = 'Home'), 0) AS h,
    COALESCE(SUM(p) FILTER (WHERE merchant_category IS NULL OR merchant_category NOT IN
      ('Groceries', 'Entertainment', 'Transport', 'Shopping', 'Dining', 'Home')), 0) AS o
  FROM en GROUP BY ALL)
SELECT user_id, transaction_month, g / 100.0 AS groceries_amount, e / 100.0 AS entertainment_amount,
       t / 100.0 AS transport_amount, s / 100.0 AS shopping_amount, d / 100.0 AS dining_amount,
       h / 100.0 AS home_amount, o / 100.0 AS other_amount, (g + e + t + s + d + h + o) / 100.0 AS total_amount
FROM g
"""

DISCRETIONARY_SHARE_MONTHLY_SQL = _ENRICHED_SQL + """
, g AS (SELECT user_id, transaction_month,
          COALESCE(SUM(p) FILTER (WHERE is_discretionary), 0) AS d,
          COALESCE(SUM(p) FILTER (WHERE NOT is_discretionary), 0) AS e
        FROM en GROUP BY ALL)
SELECT user_id, transaction_month, d / 100.0 AS discretionary_amount, e / 100.0 AS essential_amount,
       CASE WHEN d + e <> 0 THEN CAST(d AS DOUBLE) / (d + e) END AS share
FROM g
"""

MERCHANT_CATEGORY_QUARTER_TOTALS_SQL = _ENRICHED_SQL + """
, g AS (SELECT merchant_category, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
          CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter, SUM(p) AS t, COUNT(*) AS payments,
          COUNT(DISTINCT user_id) AS users
        FROM en GROUP BY ALL)
SELECT merchant_category, transaction_year, transaction_quarter, t / 100.0 AS total_amount, payments, users,
       CAST(RANK() OVER (PARTITION BY transaction_year, transaction_quarter ORDER BY t DESC NULLS LAST) AS INTEGER)
         AS category_rank
FROM g
"""

REPORTABILITY_BAND_SUMMARY_SQL = _ENRICHED_SQL + """
SELECT uk_tax_year, reportability_status, COUNT(*) AS payments, COUNT(DISTINCT user_id) AS users,
       SUM(p) / 100.0 AS total_amount
FROM en GROUP BY ALL
"""

WEEKLY_SPEND_ISO_SQL = _ENRICHED_SQL + """
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS iso_week_start, COUNT(*) AS payments,
       COUNT(DISTINCT user_id) AS users, SUM(p) / 100.0 AS total_amount
FROM en WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_SPEND_SUMMARY_SQL = _ENRICHED_SQL + """
SELECT transaction_month, COUNT(*) AS payments, COUNT(DISTINCT user_id) AS active_users,
       SUM(p) / 100.0 AS total_amount,
       CASE WHEN COUNT(p) > 0 THEN CAST(SUM(p) AS DOUBLE) / CAST(COUNT(p) * 100 AS DOUBLE) END AS mean_amount,
       COUNT(*) FILTER (WHERE amount < 0) AS refund_payments,
       COALESCE(SUM(p) FILTER (WHERE amount < 0), 0) / 100.0 AS refund_amount
FROM en GROUP BY ALL
"""

CARD_TYPE_MIX_MONTHLY_SQL = _ENRICHED_SQL + """
SELECT transaction_month, card_type, COUNT(*) AS payments, SUM(p) / 100.0 AS total_amount,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY transaction_month) AS payment_share
FROM en GROUP BY transaction_month, card_type
"""

CURRENCY_MIX_REPORT_SQL = _ENRICHED_SQL + """
SELECT transaction_month, currency, COUNT(*) AS payments, SUM(p) / 100.0 AS total_amount,
       COALESCE(currency = 'GBP', false) AS is_gbp
FROM en GROUP BY ALL
"""

REFUND_TOTALS_SQL = _ENRICHED_SQL + """
SELECT merchant, transaction_month, COUNT(*) FILTER (WHERE amount < 0) AS refund_payments,
       COALESCE(SUM(p) FILTER (WHERE amount < 0), 0) / 100.0 AS refund_amount,
       COUNT(*) FILTER (WHERE amount > 0) AS purchase_payments,
       COALESCE(SUM(p) FILTER (WHERE amount > 0), 0) / 100.0 AS purchase_amount,
       CAST(COUNT(*) FILTER (WHERE amount < 0) AS DOUBLE)
         / (COUNT(*) FILTER (WHERE amount < 0) + COUNT(*) FILTER (WHERE amount > 0)) AS refund_rate
FROM en WHERE amount IS NOT NULL GROUP BY ALL HAVING COUNT(*) FILTER (WHERE amount < 0) > 0
"""

USER_MERCHANT_SHARE_SQL = _ENRICHED_SQL + """
, g AS (SELECT user_id, merchant, SUM(p) AS m, COUNT(*) AS payments FROM en
        WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT user_id, merchant, m / 100.0 AS merchant_amount, payments,
       CASE WHEN SUM(m) OVER (PARTITION BY user_id) <> 0
            THEN CAST(m AS DOUBLE) / SUM(m) OVER (PARTITION BY user_id) END AS share,
       CAST(RANK() OVER (PARTITION BY user_id ORDER BY m DESC) AS INTEGER) AS merchant_rank
FROM g
"""

MERCHANT_QUARTER_USER_REACH_SQL = _ENRICHED_SQL + """
, v AS (SELECT DISTINCT merchant, user_id, CAST(year(transaction_date) AS INTEGER) AS y,
          CAST(quarter(transaction_date) AS INTEGER) AS q
        FROM en WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
f AS (SELECT merchant, user_id, MIN(y * 10 + q) AS first_yq FROM v GROUP BY ALL)
SELECT v.merchant, y AS transaction_year, q AS transaction_quarter, COUNT(*) AS users,
       COUNT(*) FILTER (WHERE y * 10 + q = first_yq) AS new_users
FROM v JOIN f ON v.merchant IS NOT DISTINCT FROM f.merchant AND v.user_id = f.user_id
GROUP BY ALL
"""

STRUCTURING_BAND_USERS_SQL = _ENRICHED_SQL + """
SELECT user_id, uk_tax_year,
       COUNT(*) FILTER (WHERE reportability_status = 'Potential Structuring') AS structuring_count,
       SUM(p) FILTER (WHERE reportability_status = 'Potential Structuring') / 100.0 AS structuring_total,
       COUNT(*) FILTER (WHERE reportability_status = 'Reportable: On or Above Threshold') AS reportable_count
FROM en GROUP BY ALL HAVING COUNT(*) FILTER (WHERE reportability_status = 'Potential Structuring') > 0
"""

DAILY_SPEND_CALENDAR_SQL = _ENRICHED_SQL + """
, inside AS (SELECT * FROM en WHERE transaction_date >= DATE '2020-01-01' AND transaction_date < DATE '2050-12-31'),
b AS (SELECT MIN(transaction_date) AS lo, MAX(transaction_date) AS hi FROM inside),
days AS (SELECT CAST(gs AS DATE) AS date_day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) t(gs)),
d AS (SELECT transaction_date AS date_day, COUNT(*) AS payments, COUNT(DISTINCT user_id) AS users, SUM(p) AS t
      FROM inside GROUP BY ALL)
SELECT date_day, CAST(isodow(date_day) AS INTEGER) AS day_of_week_iso,
       CAST(year(date_day) - CASE WHEN month(date_day) < 4 OR (month(date_day) = 4 AND day(date_day) < 6)
            THEN 1 ELSE 0 END AS INTEGER) AS uk_tax_year,
       COALESCE(payments, 0) AS payments, COALESCE(users, 0) AS users, COALESCE(t, 0) / 100.0 AS total_amount
FROM days LEFT JOIN d USING (date_day)
"""

STAGED_TRANSACTIONS_SQL = _ENRICHED_SQL + """
SELECT amount, card_type, currency, merchant, merchant_category, transaction_timestamp, transaction_date,
       transaction_id, user_id
FROM st
"""

ENRICHED_TRANSACTIONS_SQL = _ENRICHED_SQL + """
SELECT amount, card_type, currency, merchant, merchant_category, transaction_timestamp, transaction_date,
       uk_tax_year, transaction_id, user_id, reportability_status, is_discretionary
FROM en
"""

DIM_USERS_SQL = "SELECT DISTINCT user_id FROM raw_transactions"

HIGH_VALUE_SCREEN_SQL = _ENRICHED_SQL + """
SELECT amount, card_type, currency, merchant, merchant_category, transaction_timestamp, transaction_date,
       transaction_id, user_id
FROM st WHERE amount >= 5000
"""

RETRY_RATE_BY_MERCHANT_SQL = _ENRICHED_SQL + """
, r AS (SELECT *, row_number() OVER () AS rid FROM st WHERE transaction_date IS NOT NULL),
retried AS (
  SELECT DISTINCT b.rid FROM r b JOIN r a
    ON a.user_id = b.user_id AND a.amount = b.amount AND a.currency = b.currency AND a.merchant = b.merchant
   AND a.merchant_category = b.merchant_category AND a.card_type = b.card_type
   AND epoch(b.transaction_timestamp) - epoch(a.transaction_timestamp) BETWEEN 5 AND 30)
SELECT merchant, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter, COUNT(*) AS payments,
       COUNT(retried.rid) AS retries, COALESCE(SUM(p) FILTER (WHERE retried.rid IS NOT NULL), 0) / 100.0
         AS retry_amount,
       CAST(COUNT(retried.rid) AS DOUBLE) / COUNT(*) AS retry_rate
FROM r LEFT JOIN retried USING (rid) GROUP BY ALL
"""

LANDING_BATCH_SELECT_SQL = """
SELECT object_key, regexp_extract(object_key, '^(.*/)', 1) AS feed_folder,
       TRY_CAST(regexp_extract(regexp_extract(object_key, '([^/]*)$', 1), '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
         AS batch_date, size_bytes
FROM landing_objects
WHERE regexp_extract(object_key, '([^/]*)$', 1) LIKE '%transactions\\_%' ESCAPE '\\'
  AND regexp_extract(object_key, '([^/]*)$', 1) LIKE '%.csv'
"""
