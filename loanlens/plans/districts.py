"""Repaid lending by the account owner's home district and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import ratio_half_up
from loanlens.operators.relations import holders, owned_repaid, repaid
from loanlens.schema import REPAID_STATUSES
from loanlens.sources.tables import BankTables


def _district_totals(t: BankTables, statuses: Sequence[str]) -> DataFrame:
    joined = owned_repaid(t.loan, t.disp, t.client, ["district_id"], statuses)
    per_district = joined.groupBy("district_id").agg(
        F.sum("rows").cast("long").alias("clients"),
        F.sum("amount_sum").cast("long").alias("loan_saldo"),
        F.sum("loans").cast("long").alias("loan_count"),
    )
    return per_district.join(t.district.select("district_id", F.col("A2").alias("district_name")), "district_id")


def district_loan_summary(t: BankTables, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Repaid loans per owner's home district: loan rows, amount and count, largest first.

    Grouped by district id (namesake districts stay apart) and labelled with
    the name.  ``clients`` counts joined loan rows, not distinct clients.
    Loans are summed per district before the 80-row district table joins,
    so the join moves one row per district.
    """
    return (
        _district_totals(t, statuses)
        .orderBy(F.desc("loan_count"), F.asc("district_id"))
        .select("district_name", "clients", "loan_saldo", "loan_count")
    )


def district_loan_share(t: BankTables, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Each district's repaid amount, the grand total, and its 0-to-1 share rounded half up.

    The total is a window over the per-district rows, whose number is bounded
    by the district table.  Rows sort on the rounded share, then district id.
    """
    totals = _district_totals(t, statuses).withColumn(
        "total_saldo", F.sum("loan_saldo").over(Window.partitionBy()).cast("long")
    )
    return (
        totals.withColumn("percentage_of_total", ratio_half_up("loan_saldo", "total_saldo"))
        .orderBy(F.desc("percentage_of_total"), F.asc("district_id"))
        .select(
            "district_name",
            F.col("clients").alias("clients_count"),
            "loan_saldo",
            "loan_count",
            "total_saldo",
            "percentage_of_total",
        )
    )


def region_loan_share(t: BankTables, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Repaid amount per owner region (A3 as stored) with its share of the repaid total."""
    joined = owned_repaid(t.loan, t.disp, t.client, ["district_id"], statuses)
    per_district = joined.groupBy("district_id").agg(
        F.sum("rows").alias("rows"), F.sum("amount_sum").alias("amount_sum")
    )
    per_region = (
        per_district.join(t.district.select("district_id", F.col("A3").alias("region")), "district_id")
        .groupBy("region")
        .agg(F.sum("rows").cast("long").alias("loan_count"), F.sum("amount_sum").cast("long").alias("loan_saldo"))
    )
    with_total = per_region.withColumn("total_saldo", F.sum("loan_saldo").over(Window.partitionBy()).cast("long"))
    return with_total.select(
        "region", "loan_count", "loan_saldo", "total_saldo", ratio_half_up("loan_saldo", "total_saldo").alias("share")
    )


def _borrowing_owners(t: BankTables, statuses: Sequence[str]) -> DataFrame:
    """Distinct (district, client) of owners with at least one repaid loan row."""
    accounts = repaid(t.loan, statuses).select("account_id").distinct()
    owners = holders(t.disp, t.client, owners_only=True, client_cols=["district_id"])
    return accounts.join(owners, "account_id").select("district_id", "client_id").distinct()


def district_distinct_borrowers(t: BankTables, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Distinct owners with at least one repaid loan, per home district."""
    per_district = _borrowing_owners(t, statuses).groupBy("district_id").agg(F.count(F.lit(1)).alias("borrowers"))
    return per_district.join(
        t.district.select("district_id", F.col("A2").alias("district_name")), "district_id"
    ).select("district_id", "district_name", "borrowers")


def approx_distinct_borrowers_by_district(
    t: BankTables, statuses: Sequence[str] = REPAID_STATUSES, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct repaying owners per district, from HyperLogLog sketches.

    Each task keeps one fixed-size sketch per district, so the shuffle is
    bounded by districts x tasks however many clients there are, and no
    distinct (district, client) set is ever built.
    """
    accounts = repaid(t.loan, statuses).select("account_id").distinct()
    owners = holders(t.disp, t.client, owners_only=True, client_cols=["district_id"])
    per_district = (
        accounts.join(owners, "account_id")
        .groupBy("district_id")
        .agg(F.approx_count_distinct("client_id", rsd).cast("long").alias("borrowers"))
    )
    return per_district.join(
        t.district.select("district_id", F.col("A2").alias("district_name")), "district_id"
    ).select("district_id", "district_name", "borrowers")
