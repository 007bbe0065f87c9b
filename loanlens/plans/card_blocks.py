"""Loans in debt while their borrower could still pay by card."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import add_years
from loanlens.operators.periods import merged_periods, overlapping
from loanlens.operators.relations import links
from loanlens.sources.tables import BankTables


def debt_periods(t: BankTables, status: str = "D") -> DataFrame:
    """``loan_id, account_id, from_day, to_day`` of each unbroken stretch of days that a loan closed with ``status``.

    A day's status is that of the newest row loaded by its end; the last stretch has no ``to_day``.  ``account_id`` is the
    loan's current one.
    """
    newest = F.max_by(F.struct("status", "account_id"), "loaded_at").alias("newest")
    days = t.loan.groupBy("loan_id", F.to_date("loaded_at").alias("day")).agg(newest)
    of_loan = Window.partitionBy("loan_id")
    in_order = of_loan.orderBy("day")
    marked = days.select(
        "loan_id",
        "day",
        F.max_by("newest.account_id", "day").over(of_loan).alias("account_id"),
        F.coalesce(F.col("newest.status") == status, F.lit(False)).alias("in_debt"),
    )
    changes = marked.withColumn("before", F.lag("in_debt", 1, False).over(in_order)).where("in_debt != before")
    return changes.withColumn("to_day", F.date_sub(F.lead("day").over(in_order), 1)).where("in_debt").select(
        "loan_id", "account_id", F.col("day").alias("from_day"), "to_day"
    )


def card_periods(t: BankTables, valid_years: int = 3) -> DataFrame:
    """``client_id, from_day, to_day`` of each unbroken stretch of days on which a client held at least one valid card."""
    held = t.card.where("issued is not null").join(t.disp.select("disp_id", "client_id"), "disp_id")
    valid = held.select("client_id", F.col("issued").alias("from_day"), add_years("issued", valid_years).alias("to_day"))
    return merged_periods(valid.distinct(), ["client_id"])


def debt_while_card_valid(t: BankTables, valid_years: int = 3) -> DataFrame:
    """Per client and loan: each unbroken run of days on which the loan was in debt and the client, an owner of its account, held a valid card."""
    cards = card_periods(t, valid_years)
    latest = cards.agg(F.max("to_day").alias("latest"))
    debts = debt_periods(t).join(F.broadcast(latest)).withColumn("to_day", F.coalesce("to_day", "latest")).drop("latest")
    owners = links(t.disp, owners_only=True).select("account_id", "client_id").distinct()
    return overlapping(debts.join(owners, "account_id"), cards, "client_id").select("client_id", "loan_id", "from_day", "to_day")


DEBT_WHILE_CARD_VALID_SQL = """
WITH closes AS (
  SELECT loan_id, CAST(loaded_at AS DATE) AS day, max_by(status, loaded_at) AS status FROM loan GROUP BY 1, 2
), spells AS (
  SELECT loan_id, day, coalesce(lead(day) OVER (PARTITION BY loan_id ORDER BY day), DATE '2004-01-01') AS until, status FROM closes
), debt_days AS (
  SELECT loan_id, CAST(unnest(generate_series(day, until - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM spells WHERE status = 'D'
), borrowers AS (
  SELECT DISTINCT l.loan_id, h.client_id FROM (SELECT loan_id, max_by(account_id, loaded_at) AS account_id FROM loan GROUP BY 1) l
  JOIN disp h ON h.account_id = l.account_id AND h.type = 'OWNER'
), held AS (
  SELECT DISTINCT h.client_id, c.issued, CAST(c.issued + INTERVAL 3 YEAR AS DATE) AS ends FROM card c JOIN disp h USING (disp_id)
), days AS (
  SELECT b.client_id, g.loan_id, g.d FROM debt_days g JOIN borrowers b USING (loan_id)
  WHERE EXISTS (FROM held k WHERE k.client_id = b.client_id AND g.d BETWEEN k.issued AND k.ends)
), runs AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY client_id, loan_id ORDER BY d) AS INTEGER) AS run FROM days
)
SELECT client_id, loan_id, min(d) AS from_day, max(d) AS to_day FROM runs GROUP BY client_id, loan_id, run
"""
