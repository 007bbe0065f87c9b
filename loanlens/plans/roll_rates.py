"""How loans roll from one status to another, month by month, and where that leads in a year."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.relations import status_in
from loanlens.schema import KNOWN_STATUSES
from loanlens.sources.tables import BankTables


def monthly_moves(t: BankTables) -> DataFrame:
    """One row with ``moves``: for each status, how often loans moved from it to each status between two successive months.

    A loan has the status of its newest row by each month's end, from its first row's month to the latest month of the table.
    Months without a row are counted by subtraction, not listed.
    """
    rows = t.loan.where(status_in(KNOWN_STATUSES)).select(
        "loan_id", "status", "loaded_at", (F.year("loaded_at") * 12 + F.month("loaded_at")).alias("month")
    )
    by_month = rows.groupBy("loan_id", "month").agg(F.max_by("status", "loaded_at").alias("status"))
    in_order = Window.partitionBy("loan_id").orderBy("month")
    steps = by_month.select("month", "status", F.lead("month").over(in_order).alias("next_month"), F.lead("status").over(in_order).alias("next_status"))
    here = {s: F.col("status") == s for s in KNOWN_STATUSES}
    stays = {s: F.sum(F.when(here[s], F.col("next_month") - F.col("month") - 1)) for s in KNOWN_STATUSES}
    # A loan's last row holds to the end: (latest month) x (such loans) - (sum of their months).
    final = F.col("next_month").isNull()
    tails = {
        s: F.count_if(here[s] & final) * F.max("month") - F.coalesce(F.sum(F.when(here[s] & final, F.col("month"))), F.lit(0))
        for s in KNOWN_STATUSES
    }
    moved = {(a, b): F.count_if(here[a] & (F.col("next_status") == b)) for a, b in product(KNOWN_STATUSES, repeat=2)}
    for s in KNOWN_STATUSES:
        moved[s, s] += F.coalesce(stays[s], F.lit(0)) + F.coalesce(tails[s], F.lit(0))
    return steps.agg(F.array(*(F.array(*(moved[a, b] for b in KNOWN_STATUSES)) for a in KNOWN_STATUSES)).alias("moves"))


def _shares(row: Column, at: int) -> Column:
    """A status's moves as shares of all its moves; one that nothing moves from stays."""
    total = F.reduce(row, F.lit(0).cast("long"), lambda a, b: a + b)
    stays = F.array(*(F.lit(float(i == at)) for i in range(len(KNOWN_STATUSES))))
    return F.when(total == 0, stays).otherwise(F.transform(row, lambda n: n / total))


def loan_roll_rates(t: BankTables, months: int = 12) -> DataFrame:
    """For each pair of statuses: moves from one month to the next, their share, and the chance after ``months`` such months.

    Always sixteen rows.  Only rows of a known status count.
    """
    order = range(len(KNOWN_STATUSES))
    shares = monthly_moves(t).withColumn("shares", F.array(*(_shares(F.col("moves")[i], i) for i in order)))

    def next_month(chances: Column, _: Column) -> Column:
        return F.array(*(reduce(add, (chances[i] * F.col("shares")[i][j] for i in order)) for j in order))

    later = [
        F.reduce(F.sequence(F.lit(1), F.lit(months)), F.array(*(F.lit(float(i == at)) for i in order)), next_month) for at in order
    ]
    pairs = [
        F.struct(
            F.lit(a).alias("from_status"), F.lit(b).alias("to_status"), F.col("moves")[i][j].alias("moves"),
            F.col("shares")[i][j].alias("monthly_share"), F.col("later")[i][j].alias("share_after_year"),
        )
        for (i, a), (j, b) in product(enumerate(KNOWN_STATUSES), repeat=2)
    ]
    return shares.withColumn("later", F.array(*later)).select(F.inline(F.array(*pairs)))


LOAN_ROLL_RATES_SQL = """
WITH RECURSIVE known AS (
  SELECT loan_id, status, loaded_at, year(loaded_at) * 12 + month(loaded_at) AS m FROM loan WHERE status IN ('A', 'B', 'C', 'D')
), spans AS (
  SELECT loan_id, unnest(range(min(m), (SELECT max(m) FROM known) + 1)) AS m FROM known GROUP BY loan_id
), monthly AS (
  SELECT s.loan_id, s.m, max_by(k.status, k.loaded_at) AS status FROM spans s JOIN known k ON k.loan_id = s.loan_id AND k.m <= s.m GROUP BY 1, 2
), moved AS (
  SELECT a.status AS f, b.status AS t, count(*) AS n FROM monthly a JOIN monthly b ON a.loan_id = b.loan_id AND b.m = a.m + 1 GROUP BY 1, 2
), statuses AS (SELECT unnest(['A', 'B', 'C', 'D']) AS s
), pairs AS (
  SELECT x.s AS f, y.s AS t, coalesce(n, 0) AS n, sum(coalesce(n, 0)) OVER (PARTITION BY x.s) AS total
  FROM statuses x CROSS JOIN statuses y LEFT JOIN moved ON f = x.s AND t = y.s
), shares AS (
  SELECT f, t, n, CASE WHEN total = 0 THEN CAST(f = t AS DOUBLE) ELSE n / total END AS p FROM pairs
), powers AS (
  SELECT 1 AS k, f, t, p FROM shares
  UNION ALL
  SELECT DISTINCT a.k + 1, a.f, b.t, sum(a.p * b.p) OVER (PARTITION BY a.f, b.t) FROM powers a JOIN shares b ON b.f = a.t WHERE a.k < 12
)
SELECT s.f AS from_status, s.t AS to_status, CAST(s.n AS BIGINT) AS moves, s.p AS monthly_share, w.p AS share_after_year
FROM shares s JOIN powers w ON w.k = 12 AND w.f = s.f AND w.t = s.t
"""
