"""Credit risk: shares of loans not repaid by district, customer group, term and vintage,
plus approximate distribution summaries of the loan feed.

Only loans with a known status (exactly A, B, C or D) count; B and D are not
repaid.  Rates are exact fractions rounded half up to 4 decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import half_up_sql, mean_from_parts, ratio_half_up
from loanlens.operators.relations import holders, status_in
from loanlens.schema import KNOWN_STATUSES, NOT_REPAID_STATUSES
from loanlens.sources.tables import BankTables



def _bad() -> F.Column:
    return F.col("status").isin(*NOT_REPAID_STATUSES)


def _known(t: BankTables) -> DataFrame:
    return t.loan.where(status_in(KNOWN_STATUSES))


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("not_repaid_rate", ratio_half_up("not_repaid", "loans"))


def _owner_counts(t: BankTables, client_cols: list[str]) -> DataFrame:
    """Known-status loans and not-repaid loans per account, joined to the account's owners."""
    per_account = _known(t).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(_bad()).alias("not_repaid")
    )
    return per_account.join(holders(t.disp, t.client, owners_only=True, client_cols=client_cols), "account_id")


def repayment_rate_by_district(t: BankTables) -> DataFrame:
    """Share of loans not repaid per owner's home district."""
    per_district = (
        _owner_counts(t, ["district_id"])
        .groupBy("district_id")
        .agg(F.sum("loans").cast("long").alias("loans"), F.sum("not_repaid").cast("long").alias("not_repaid"))
    )
    named = per_district.join(t.district.select("district_id", F.col("A2").alias("district_name")), "district_id")
    return _rate(named).select("district_id", "district_name", "loans", "not_repaid", "not_repaid_rate")


_RATE_SQL = half_up_sql("COUNT(*) FILTER (WHERE l.status IN ('B', 'D'))", "COUNT(*)", 4, 38)


def district_risk_profile(t: BankTables) -> DataFrame:
    """Not-repaid rate per district set beside indicators derived from the bank's own tables.

    The district table carries only names, so the indicators come from the
    other extracts: clients living in the district, accounts kept at its
    branch, the share of women among clients of known gender, the clients'
    mean birth year, and the mean principal of the loans of its residents.
    Loans follow the owner's home district, as in the per-district rate.
    Every district appears, with zero counts and NULL means where it has no
    clients, accounts or loans.  Each side is reduced to one row per district
    before the joins, so the pooled account and the capital never reach a
    join as a hot key: the loan side is pre-aggregated per account (map-side
    partial aggregation) and then per district.  Per-account and per-district
    sums of BIGINT amounts and birth years stay far inside the BIGINT range;
    only the district totals of amounts widen to DECIMAL.
    """
    gender = F.upper("gender")
    residents = t.client.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(gender == "F").alias("_women"),
        F.count_if(gender.isin("F", "M")).alias("_known_gender"),
        F.sum(F.year("birth_date").cast("long")).alias("_birth_year_sum"),
        F.count("birth_date").alias("_births"),
    )
    branches = t.account.groupBy("district_id").agg(F.count(F.lit(1)).alias("accounts"))
    per_account = _known(t).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(_bad()).alias("not_repaid"),
        F.sum("amount").alias("_amount_sum"),
        F.count("amount").alias("_amounts"),
    )
    borrowers = (
        per_account.join(holders(t.disp, t.client, owners_only=True, client_cols=["district_id"]), "account_id")
        .groupBy("district_id")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("not_repaid").alias("not_repaid"),
            F.sum(F.col("_amount_sum").cast("decimal(38,0)")).alias("_amount_sum"),
            F.sum("_amounts").alias("_amounts"),
        )
    )
    named = t.district.select("district_id", F.col("A2").alias("district_name"), F.col("A3").alias("region"))
    joined = named.join(residents, "district_id", "left").join(branches, "district_id", "left").join(
        borrowers, "district_id", "left"
    )

    def count(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return joined.select(
        "district_id",
        "district_name",
        "region",
        count("clients"),
        count("accounts"),
        ratio_half_up("_women", "_known_gender").alias("female_share"),
        mean_from_parts(F.col("_birth_year_sum"), F.col("_births"), 2).alias("mean_birth_year"),
        count("loans"),
        count("not_repaid"),
        ratio_half_up("not_repaid", "loans").alias("not_repaid_rate"),
        mean_from_parts(F.col("_amount_sum"), F.col("_amounts"), 2).alias("mean_loan_amount"),
    )


DISTRICT_RISK_PROFILE_SQL = f"""
WITH residents AS (
  SELECT district_id, COUNT(*) AS clients, COUNT(*) FILTER (WHERE upper(gender) = 'F') AS women,
         COUNT(*) FILTER (WHERE upper(gender) IN ('F', 'M')) AS known_gender,
         SUM(EXTRACT(YEAR FROM birth_date)) AS birth_year_sum, COUNT(birth_date) AS births
  FROM bank_client GROUP BY district_id
), branches AS (
  SELECT district_id, COUNT(*) AS accounts FROM bank_account GROUP BY district_id
), borrowers AS (
  SELECT c.district_id, COUNT(*) AS loans, COUNT(*) FILTER (WHERE l.status IN ('B', 'D')) AS not_repaid,
         SUM(l.amount) AS amount_sum, COUNT(l.amount) AS amounts
  FROM loan l JOIN disp d ON l.account_id = d.account_id AND d.type = 'OWNER'
  JOIN bank_client c ON d.client_id = c.client_id
  WHERE l.status IN ('A', 'B', 'C', 'D')
  GROUP BY c.district_id
)
SELECT ds.district_id, ds.A2 AS district_name, ds.A3 AS region,
       CAST(coalesce(r.clients, 0) AS BIGINT) AS clients, CAST(coalesce(b.accounts, 0) AS BIGINT) AS accounts,
       {half_up_sql("r.women", "r.known_gender", 4, 38)} AS female_share,
       {half_up_sql("r.birth_year_sum", "r.births", 2, 22)} AS mean_birth_year,
       CAST(coalesce(l.loans, 0) AS BIGINT) AS loans, CAST(coalesce(l.not_repaid, 0) AS BIGINT) AS not_repaid,
       {half_up_sql("l.not_repaid", "l.loans", 4, 38)} AS not_repaid_rate,
       {half_up_sql("l.amount_sum", "l.amounts", 2, 22)} AS mean_loan_amount
FROM district ds
LEFT JOIN residents r ON ds.district_id = r.district_id
LEFT JOIN branches b ON ds.district_id = b.district_id
LEFT JOIN borrowers l ON ds.district_id = l.district_id
"""


def repayment_rate_by_group(t: BankTables) -> DataFrame:
    """Share of loans not repaid per owner gender and birth decade (1987 gives 1980)."""
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int").alias("birth_decade")
    per_group = (
        _owner_counts(t, ["gender", "birth_date"])
        .groupBy("gender", decade)
        .agg(F.sum("loans").cast("long").alias("loans"), F.sum("not_repaid").cast("long").alias("not_repaid"))
    )
    return _rate(per_group).select("gender", "birth_decade", "loans", "not_repaid", "not_repaid_rate")


def term_months() -> F.Column:
    """Loan term implied by amount and instalment, rounded to the nearest month."""
    return F.round(F.col("amount").cast("decimal(20,0)") / F.col("payments"), 0).cast("int")


def repayment_rate_by_term(t: BankTables) -> DataFrame:
    """Share of loans not repaid per loan term in months."""
    rows = _known(t).where(F.col("amount").isNotNull() & F.col("payments").isNotNull() & (F.col("payments") != 0))
    per_term = rows.groupBy(term_months().alias("term_months")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(_bad()).alias("not_repaid")
    )
    return _rate(per_term).select("term_months", "loans", "not_repaid", "not_repaid_rate")


REPAYMENT_RATE_BY_TERM_SQL = f"""
SELECT CAST(round(CAST(l.amount AS DECIMAL(20,0)) / l.payments) AS INTEGER) AS term_months,
       CAST(COUNT(*) AS BIGINT) AS loans,
       CAST(COUNT(*) FILTER (WHERE l.status IN ('B', 'D')) AS BIGINT) AS not_repaid, {_RATE_SQL} AS not_repaid_rate
FROM loan l
WHERE l.status IN ('A', 'B', 'C', 'D') AND l.amount IS NOT NULL AND l.payments IS NOT NULL AND l.payments <> 0
GROUP BY 1
"""


def repayment_rate_by_vintage(t: BankTables) -> DataFrame:
    """Share of loans not repaid per grant year and quarter."""
    per_vintage = (
        _known(t)
        .where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("loan_year"), F.quarter("date").alias("loan_quarter"))
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(_bad()).alias("not_repaid"))
    )
    return _rate(per_vintage).select("loan_year", "loan_quarter", "loans", "not_repaid", "not_repaid_rate")


REPAYMENT_RATE_BY_VINTAGE_SQL = f"""
SELECT CAST(EXTRACT(YEAR FROM l.date) AS INTEGER) AS loan_year, CAST(EXTRACT(QUARTER FROM l.date) AS INTEGER)
       AS loan_quarter, CAST(COUNT(*) AS BIGINT) AS loans,
       CAST(COUNT(*) FILTER (WHERE l.status IN ('B', 'D')) AS BIGINT) AS not_repaid, {_RATE_SQL} AS not_repaid_rate
FROM loan l WHERE l.status IN ('A', 'B', 'C', 'D') AND l.date IS NOT NULL
GROUP BY 1, 2
"""


def approx_loan_amount_quantiles(t: BankTables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of loan amounts per grant year.

    ``percentile_approx`` keeps a bounded summary per group and task, and
    returns amounts that occur in the data; rank error is about 1/accuracy.
    """
    rows = t.loan.where(F.col("date").isNotNull() & F.col("amount").isNotNull())
    q = rows.groupBy(F.year("date").alias("loan_year")).agg(
        F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(
        "loan_year",
        F.col("q")[0].cast("long").alias("p25"),
        F.col("q")[1].cast("long").alias("p50"),
        F.col("q")[2].cast("long").alias("p75"),
    )


def approx_heavy_accounts(t: BankTables, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all loan rows.

    Per-account row counts use map-side partial aggregation, so a task sends
    one (account, count) pair per account it saw; the row total comes from the
    same aggregated rows as a scalar subquery, so the plan reuses that shuffle.  The counts reported are exact, which is within any
    error an approximate sketch would be allowed.
    """
    counts = t.loan.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total).select(
        "account_id", F.col("est_rows").cast("long")
    )
