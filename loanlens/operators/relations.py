"""Joins over the bank schema.

``disp`` is a bridge between clients and accounts: an account can have an
owner and a second holder, so joining loans to clients repeats a loan once per
link unless the links are restricted to owners.

Loans are the largest table, and one pooled account may hold a large share of
them.  The reports therefore aggregate loans per account (map-side partial
aggregation collapses a hot account inside each task) *before* joining to
holders; the join then moves one row per account instead of one per loan,
and no join key is hot.  Summing per-account partial results is exact for
counts and for sums of non-NULL values, including the NULL-when-empty rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.schema import OWNER, REPAID_STATUSES


def status_in(statuses: Sequence[str]) -> Column:
    """Exact, case-sensitive status membership; NULL status never matches."""
    if not statuses:
        return F.lit(False)
    return F.col("status").isin(*statuses)


def repaid(loan: DataFrame, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Loan rows whose status is in the repaid set (A and C by default)."""
    return loan.where(status_in(statuses))


def links(disp: DataFrame, owners_only: bool) -> DataFrame:
    """Client-to-account links; with ``owners_only`` just the rows typed exactly OWNER."""
    d = disp.where(F.col("type") == OWNER) if owners_only else disp
    return d.select("disp_id", "client_id", "account_id", "type")


def holders(disp: DataFrame, client: DataFrame, owners_only: bool, client_cols: Sequence[str] = ()) -> DataFrame:
    """Links joined to existing clients: ``account_id, client_id`` plus client columns.

    Links to clients missing from ``client`` drop out (inner join).
    """
    c = client.select("client_id", *client_cols)
    return links(disp, owners_only).select("account_id", "client_id").join(c, "client_id")


def per_account(loan: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Loan rows summed per account (and optional extra keys).

    Columns: ``account_id``, the keys, ``rows`` (loan rows), ``loans``
    (non-NULL loan_id), ``amounts`` (non-NULL amount), ``amount_sum``
    (NULL when no amount), ``payments_sum`` (NULL when no payment).
    """
    return loan.groupBy("account_id", *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("loan_id").alias("loans"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("amount_sum"),
        F.sum("payments").alias("payments_sum"),
    )


def without_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per combination of ``keys``, for tables in which rows equal in these are copies and copies are rare.

    Rows are dealt out by the keys before they are compared.  Comparing them
    where they are read would find hardly any copy, and each task would have to
    hold all rows of the files it reads.
    """
    return rows.repartition(*keys).dropDuplicates(list(keys))


def sum_parts() -> dict[str, Column]:
    """Aggregates that re-combine :func:`per_account` rows after a join."""
    return {
        "rows": F.sum("rows"),
        "loans": F.sum("loans"),
        "amounts": F.sum("amounts"),
        "amount_sum": F.sum("amount_sum"),
        "payments_sum": F.sum("payments_sum"),
    }


def owned_repaid(
    loan: DataFrame,
    disp: DataFrame,
    client: DataFrame,
    client_cols: Sequence[str] = (),
    statuses: Sequence[str] = REPAID_STATUSES,
    owners_only: bool = True,
    keys: Sequence[str | Column] = (),
) -> DataFrame:
    """Per-account repaid loan totals joined to the account's (owner) holders.

    One row per (account, holder link, keys): the shape of the row-level
    ``loan JOIN disp JOIN client`` before grouping, but pre-aggregated.
    """
    accounts = per_account(repaid(loan, statuses), keys)
    return accounts.join(holders(disp, client, owners_only, client_cols), "account_id")


def card_holders(card: DataFrame, disp: DataFrame, client: DataFrame, district: DataFrame) -> DataFrame:
    """Every card row joined to its link, the link's client and the client's district.

    Any holder type counts (second holders' cards included); rows failing a
    join drop out, repeated card rows stay repeated.  Columns: ``card_id,
    disp_id, issued, holder_type, client_id, district_id, A2, A3``.
    """
    d = disp.select("disp_id", "client_id", F.col("type").alias("holder_type"))
    c = client.select("client_id", "district_id")
    return (
        card.select("card_id", "disp_id", "issued")
        .join(d, "disp_id")
        .join(c, "client_id")
        .join(district.select("district_id", "A2", "A3"), "district_id")
    )
