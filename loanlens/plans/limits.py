"""What a ceiling on loan amounts would have refused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import half_up_sql, ratio_half_up
from loanlens.operators.relations import status_in
from loanlens.plans.rates import term_months
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import KNOWN_STATUSES, NOT_REPAID_STATUSES
from loanlens.sources.tables import BankTables


def lending_limit_backtest(t: BankTables, step: int = 10_000) -> DataFrame:
    """Per term and limit: the repaid and not repaid loans above the limit, their principal, and the not-repaid rate of those kept.

    The limits tried are the amounts of the term's loans, rounded up to a multiple of ``step``.  Loans are summed
    per such multiple first, so the running sums read one row for each.
    """
    loans = newest_per_loan(t.loan, ["loan_id", "amount", "payments", "status"]).where(status_in(KNOWN_STATUSES))
    loans = loans.where("amount > 0 and payments > 0")
    limit = F.ceil(F.col("amount").cast("decimal(20,0)") / step).cast("long") * step
    bad = status_in(NOT_REPAID_STATUSES)
    sums = loans.groupBy(term_months().alias("term_months"), limit.alias("amount_limit")).agg(
        F.count_if(~bad).alias("repaid"),
        F.count_if(bad).alias("not_repaid"),
        F.sum(F.when(~bad, F.col("amount")).otherwise(0)).alias("good"),
        F.sum(F.when(bad, F.col("amount")).otherwise(0)).alias("lost"),
    )
    by_limit = Window.partitionBy("term_months").orderBy("amount_limit")
    above = by_limit.rowsBetween(1, Window.unboundedFollowing)
    kept = by_limit.rowsBetween(Window.unboundedPreceding, 0)
    names = {"repaid": "refused_repaid", "not_repaid": "refused_not_repaid", "good": "lost_principal", "lost": "saved_principal"}
    return sums.select(
        "term_months",
        "amount_limit",
        *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(name) for c, name in names.items()),
        ratio_half_up(F.sum("not_repaid").over(kept), F.sum(F.col("repaid") + F.col("not_repaid")).over(kept)).alias("kept_not_repaid_rate"),
    )


LENDING_LIMIT_BACKTEST_SQL = f"""
WITH loans AS (
  SELECT CAST(round(CAST(amount AS DECIMAL(20,0)) / payments) AS INTEGER) AS term, amount, status IN ('B', 'D') AS bad
  FROM (SELECT * FROM loan QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1)
  WHERE status IN ('A', 'B', 'C', 'D') AND amount > 0 AND payments > 0
), tried AS (SELECT DISTINCT term, (amount + 9999) // 10000 * 10000 AS cap FROM loans)
SELECT t.term AS term_months, t.cap AS amount_limit,
       CAST(count(*) FILTER (WHERE amount > cap AND NOT bad) AS BIGINT) AS refused_repaid,
       CAST(count(*) FILTER (WHERE amount > cap AND bad) AS BIGINT) AS refused_not_repaid,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > cap AND NOT bad), 0) AS BIGINT) AS lost_principal,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > cap AND bad), 0) AS BIGINT) AS saved_principal,
       {half_up_sql("count(*) FILTER (WHERE amount <= cap AND bad)", "count(*) FILTER (WHERE amount <= cap)", precision=38)} AS kept_not_repaid_rate
FROM tried t JOIN loans l USING (term) GROUP BY t.term, t.cap
"""
