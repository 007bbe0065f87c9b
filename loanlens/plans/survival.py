"""How long loans last before they default: product-limit survival curves from recorded payments.

A loan that still runs, or has ended well, tells that it lasted so long and no more; it counts as at risk
up to its last watched month and then leaves.  Each loan is boiled down to that month and
whether it defaulted in it.  A curve needs only how many loans left after each month, so loans are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import as_date
from loanlens.operators.relations import holders
from loanlens.plans.ledger import counted_payments, loans_with_term
from loanlens.sources.tables import BankTables


def _month_number(date: str) -> F.Column:
    return F.year(date) * 12 + F.month(date)


def watched_months(t: BankTables, transactions: DataFrame, as_of="1999-12-31", missed: int = 3) -> DataFrame:
    """``loan_id, account_id, term, months, defaulted`` of every current loan with a payment by ``as_of``.

    Months count from the first instalment's.  A loan defaults in the first month by whose end at least ``missed``
    due instalments are not covered in full, payments settling the oldest first.  ``months`` runs to that month, the last
    instalment or the last month that ended by ``as_of``, whichever comes first; loans not yet watched for a month are left out.
    """
    last = as_date(as_of)
    loans = loans_with_term(t).withColumn("granted", _month_number("date")).drop("date", "amount")
    paid = counted_payments(transactions, last).groupBy("loan_id", _month_number("date").alias("paid_in")).agg(
        F.sum("amount").cast("decimal(22,2)").alias("paid")
    )
    by_month = Window.partitionBy("loan_id").orderBy("month")
    # What is paid before the first month counts from it on; between two payments the sum stands still.
    steps = (
        loans.join(paid, "loan_id")
        .groupBy("loan_id", "account_id", "term", "payments", "granted", F.greatest(F.lit(1), F.col("paid_in") - F.col("granted")).alias("month"))
        .agg(F.sum("paid").alias("paid"))
        .withColumn("paid_so_far", F.sum("paid").over(by_month))
        .withColumn("next_month", F.lead("month").over(by_month))
        .withColumn("earlier", F.lag("month").over(by_month))
    )
    behind_from = F.greatest("month", F.expr("paid_so_far div payments") + missed)
    unpaid_start = F.when(F.col("earlier").isNull() & (F.col("month") > missed), F.lit(missed))
    default = F.least(unpaid_start, F.when(behind_from < F.coalesce("next_month", behind_from + 1), behind_from))
    ended = F.lit(last).cast("date")
    months_ended = F.year(F.date_add(ended, 1)) * 12 + F.month(F.date_add(ended, 1)) - 1 - F.col("granted")
    return (
        steps.groupBy("loan_id", "account_id", "term", "granted")
        .agg(F.min(default).alias("default_month"))
        .withColumn("months", F.least("default_month", "term", months_ended).cast("int"))
        .where("months >= 1")
        .select("loan_id", "account_id", "term", "months", F.coalesce(F.col("default_month") == F.col("months"), F.lit(False)).alias("defaulted"))
    )


def survival_curves(watched: DataFrame, groups: list[str]) -> DataFrame:
    """Product-limit curve of each group from rows of ``months, defaulted, loans``: one row per month with loans at risk.

    ``at_risk`` loans are watched in the month, ``defaults`` of them default in it, and ``survival`` is the product of
    1 - defaults / at_risk over the months so far.
    """
    leaving = watched.groupBy(*groups, "months").agg(
        F.sum("loans").alias("leaving"), F.sum(F.when(F.col("defaulted"), F.col("loans")).otherwise(0)).alias("defaults")
    )
    in_order = Window.partitionBy(*groups).orderBy("months")
    later = in_order.rowsBetween(0, Window.unboundedFollowing)
    kept = F.product((F.col("at_risk") - F.col("defaults")) / F.col("at_risk"))
    curve = leaving.withColumn("at_risk", F.sum("leaving").over(later)).select(
        *groups,
        "months",
        "at_risk",
        "defaults",
        kept.over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
        F.coalesce(kept.over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("survival_before"),
        F.coalesce(F.lag("months").over(in_order), F.lit(0)).alias("before"),
    )
    # In the months that no loan leaves after, as many are at risk as in the next listed one.
    months = curve.withColumn("month", F.explode(F.sequence(F.col("before") + 1, F.col("months"))))
    here = F.col("month") == F.col("months")
    return months.select(
        *groups,
        F.col("month").cast("int").alias("loan_month"),
        "at_risk",
        F.when(here, F.col("defaults")).otherwise(0).alias("defaults"),
        F.when(here, F.col("survival")).otherwise(F.col("survival_before")).alias("survival"),
    )


def time_to_default(t: BankTables, transactions: DataFrame, as_of="1999-12-31", missed: int = 3) -> DataFrame:
    """Survival curve of loans per region of the account's owner and term in months.

    A loan counts once per owner of its account who is a known client of a known district; a
    region that is missing is a group of its own.  Loans are counted per account first.
    """
    watched = watched_months(t, transactions, as_of, missed)
    per_account = watched.groupBy("account_id", "term", "months", "defaulted").agg(F.count(F.lit(1)).alias("loans"))
    owners = holders(t.disp, t.client, owners_only=True, client_cols=["district_id"])
    regions = t.district.select("district_id", F.col("A3").alias("region"))
    placed = per_account.join(owners, "account_id").join(regions, "district_id")
    return survival_curves(placed.withColumnRenamed("term", "term_months"), ["region", "term_months"])


TIME_TO_DEFAULT_SQL = """
WITH scheduled AS (
  SELECT loan_id, account_id, date, payments, CAST(round(CAST(amount AS DECIMAL(20,0)) / payments) AS INTEGER) AS term
  FROM (SELECT * FROM loan QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1)
  WHERE date IS NOT NULL AND amount > 0 AND payments > 0
), paid AS (
  SELECT DISTINCT trans_id, loan_id, date, amount FROM trans
  WHERE upper(type) = 'WITHDRAWAL' AND loan_id IS NOT NULL AND amount IS NOT NULL AND date <= DATE '1999-12-31'
), months AS (
  SELECT s.*, k, date_trunc('month', date) + to_months(CAST(k + 1 AS INTEGER)) AS month_over
  FROM scheduled s, LATERAL (SELECT unnest(range(1, term + 1)) AS k)
  WHERE loan_id IN (SELECT loan_id FROM paid)
), behind AS (
  SELECT m.loan_id, m.account_id, m.term, m.k,
         m.k - CAST(100 * coalesce(sum(p.amount), 0) AS HUGEINT) // CAST(100 * m.payments AS HUGEINT) >= 3 AS bad
  FROM months m LEFT JOIN paid p ON p.loan_id = m.loan_id AND p.date < m.month_over
  WHERE m.month_over <= DATE '2000-01-01'
  GROUP BY m.loan_id, m.account_id, m.term, m.k, m.payments
), watched AS (
  SELECT * FROM (SELECT *, coalesce(min(k) FILTER (WHERE bad) OVER (PARTITION BY loan_id), 1000) AS first_bad FROM behind)
  WHERE k <= first_bad
), counted AS (
  SELECT d.A3 AS region, w.term AS term_months, CAST(w.k AS INTEGER) AS loan_month, count(*) AS at_risk, count(*) FILTER (WHERE bad) AS defaults
  FROM watched w JOIN disp h ON h.account_id = w.account_id AND h.type = 'OWNER'
  JOIN bank_client c ON c.client_id = h.client_id JOIN district d ON d.district_id = c.district_id
  GROUP BY ALL
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY region, term_months ORDER BY loan_month) AS survival FROM counted
"""
