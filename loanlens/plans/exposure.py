"""Credit exposure per client: the principal of running loans on every account a client holds.

A loan counts in its current state (the newest row per loan number), and
only while it runs: status C (paying) or D (in debt).  A client's exposure
covers accounts held as owner and as second holder, since a second holder can
draw on the account too; the owned part is reported on its own.  A client
linked twice to one account counts that account once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.relations import status_in
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import OWNER
from loanlens.sources.tables import BankTables

RUNNING_STATUSES = ("C", "D")
IN_DEBT = "D"


def client_credit_exposure(t: BankTables) -> DataFrame:
    """One row per client holding at least one account with a running loan.

    Columns: ``client_id``, ``accounts`` (held accounts with running loans),
    ``running_loans``, ``total_exposure`` (their principal), ``owned_exposure``
    (the part on accounts the client owns), ``in_debt_exposure`` (principal of
    loans in debt) and ``monthly_instalments``.  NULL amounts or instalments
    add nothing.

    Both join sides are reduced before the join: loans to one row per account
    (the snapshot and the per-account sums are partial aggregates, so the
    pooled account's many rows collapse inside each task) and links to one
    row per (client, account).  The join then meets each account key only as
    often as it has holders.
    """
    current = newest_per_loan(t.loan, ["loan_id", "account_id", "amount", "payments", "status"])
    running = (
        current.where(status_in(RUNNING_STATUSES))
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("running_loans"),
            F.sum("amount").alias("running_amount"),
            F.sum(F.when(F.col("status") == IN_DEBT, F.col("amount"))).alias("in_debt_amount"),
            F.sum("payments").alias("instalments"),
        )
    )
    pairs = (
        t.disp.join(t.client.select("client_id"), "client_id")
        .groupBy("client_id", "account_id")
        .agg(F.max(F.col("type") == OWNER).alias("is_owner"))
    )
    per_client = pairs.join(running, "account_id").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("running_loans").alias("running_loans"),
        F.sum("running_amount").alias("total_exposure"),
        F.sum(F.when(F.col("is_owner"), F.col("running_amount"))).alias("owned_exposure"),
        F.sum("in_debt_amount").alias("in_debt_exposure"),
        F.sum("instalments").alias("monthly_instalments"),
    )

    def amount(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return per_client.select(
        "client_id",
        F.col("accounts").cast("long"),
        F.col("running_loans").cast("long"),
        amount("total_exposure"),
        amount("owned_exposure"),
        amount("in_debt_exposure"),
        F.coalesce(F.col("monthly_instalments"), F.lit(0)).cast("decimal(22,2)").alias("monthly_instalments"),
    )


CLIENT_CREDIT_EXPOSURE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT l.*, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) AS rn FROM loan l)
  WHERE rn = 1
), running AS (
  SELECT account_id, COUNT(*) AS running_loans, SUM(amount) AS running_amount,
         SUM(amount) FILTER (WHERE status = 'D') AS in_debt_amount, SUM(payments) AS instalments
  FROM cur WHERE status IN ('C', 'D') GROUP BY account_id
), pairs AS (
  SELECT d.client_id, d.account_id, bool_or(d.type = 'OWNER') AS is_owner
  FROM disp d JOIN bank_client c ON d.client_id = c.client_id
  GROUP BY d.client_id, d.account_id
)
SELECT p.client_id, CAST(COUNT(*) AS BIGINT) AS accounts, CAST(SUM(r.running_loans) AS BIGINT) AS running_loans,
       CAST(coalesce(SUM(r.running_amount), 0) AS BIGINT) AS total_exposure,
       CAST(coalesce(SUM(r.running_amount) FILTER (WHERE p.is_owner), 0) AS BIGINT) AS owned_exposure,
       CAST(coalesce(SUM(r.in_debt_amount), 0) AS BIGINT) AS in_debt_exposure,
       CAST(coalesce(SUM(r.instalments), 0) AS DECIMAL(22,2)) AS monthly_instalments
FROM pairs p JOIN running r ON p.account_id = r.account_id
GROUP BY p.client_id
"""
