"""Card expiry and card holdings by holder type and region.

Cards are joined to their link (any holder type: second holders' cards are
included), the link's client and the client's district; a card whose link,
client or district is missing drops out.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import add_years, as_date, issue_range_for_expiry
from loanlens.operators.relations import card_holders, repaid
from loanlens.schema import OWNER, REPAID_STATUSES
from loanlens.sources.tables import BankTables

EXPIRY_COLUMNS = ["client_id", "card_id", "expiration_date", "client_region"]


def _expiring(t: BankTables, valid_years: int, window: tuple[datetime.date, datetime.date] | None) -> DataFrame:
    card = t.card
    if window is not None:
        first, last = issue_range_for_expiry(window[0], window[1], valid_years)
        card = card.where(F.col("issued").between(first, last))
    rows = card_holders(card, t.disp, t.client, t.district).select(
        "client_id",
        "card_id",
        add_years("issued", valid_years).alias("expiration_date"),
        F.col("A3").alias("client_region"),
    )
    if window is not None:
        rows = rows.where(F.col("expiration_date").between(F.lit(window[0]), F.lit(window[1])))
    return rows


def card_expirations(t: BankTables, valid_years: int = 3) -> DataFrame:
    """Every card row with its holder, expiry date and the holder's region."""
    return _expiring(t, valid_years, None)


def card_renewals(t: BankTables, valid_years: int = 3) -> DataFrame:
    """Per card: the same client's next card, and how many days after this one's expiry it was issued.

    The next card is the first issued on a later day, under any link of the client and
    of any type; of several on that day the smallest number.  Repeated card rows
    count once, and cards without issue date or link drop out.  Latest cards
    come first in the window, so the row before a new day holds the next card of
    that whole day.
    """
    issued = t.card.where("issued is not null").select("card_id", "disp_id", "issued").dropDuplicates(["card_id"])
    rows = issued.join(t.disp.select("disp_id", "client_id"), "disp_id")
    latest_first = Window.partitionBy("client_id").orderBy(F.desc("issued"), F.desc("card_id"))
    above = F.lag(F.struct("card_id", "issued")).over(latest_first)
    return (
        rows.withColumn("above", above)
        .withColumn("next", F.when(F.col("above.issued") > F.col("issued"), F.col("above")))
        .withColumn("next", F.last("next", ignorenulls=True).over(latest_first))
        .withColumn("expiration_date", add_years("issued", valid_years))
        .select(
            "client_id",
            "card_id",
            "expiration_date",
            F.col("next.card_id").alias("next_card_id"),
            F.col("next.issued").alias("next_issued"),
            F.datediff("next.issued", "expiration_date").alias("gap_days"),
        )
    )


def cards_expiring_soon(
    t: BankTables, on: str | datetime.date = "2000-01-01", days: int = 7, valid_years: int = 3
) -> DataFrame:
    """Cards expiring within ``days`` on or after a date (looking forward)."""
    start = as_date(on)
    return _expiring(t, valid_years, (start, start + datetime.timedelta(days=days)))


def expiration_report(
    t: BankTables, input_date: str | datetime.date = "2000-05-18", days: int = 7, valid_years: int = 3
) -> DataFrame:
    """Cards that expired within ``days`` up to a date (looking back), stamped with the date."""
    end = as_date(input_date)
    return _expiring(t, valid_years, (end - datetime.timedelta(days=days), end)).withColumn(
        "generated_for_date", F.lit(end)
    )


def cards_by_region_year(t: BankTables) -> DataFrame:
    """Card rows per holder region and issue year, with the number of distinct holders."""
    rows = card_holders(t.card, t.disp, t.client, t.district)
    return rows.groupBy(F.col("A3").alias("region"), F.year("issued").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("cards"), F.count_distinct("client_id").alias("holders")
    )


def card_expiry_volume_by_month(t: BankTables, valid_years: int = 3) -> DataFrame:
    """Cards expiring per month and holder region, to plan renewals (NULL expiry left out)."""
    rows = card_expirations(t, valid_years).where(F.col("expiration_date").isNotNull())
    return rows.groupBy(
        F.year("expiration_date").alias("expiry_year"),
        F.month("expiration_date").alias("expiry_month"),
        F.col("client_region").alias("region"),
    ).agg(F.count(F.lit(1)).alias("cards"), F.count_distinct("card_id").alias("distinct_cards"))


def card_holder_type_counts(t: BankTables) -> DataFrame:
    """Card rows per holder type and region: how many go to second holders."""
    rows = card_holders(t.card, t.disp, t.client, t.district)
    return rows.groupBy(F.col("holder_type"), F.col("A3").alias("region")).agg(F.count(F.lit(1)).alias("cards"))


def borrowers_without_card(t: BankTables, statuses: Sequence[str] = REPAID_STATUSES) -> DataFrame:
    """Owners with repaid loans who hold no card under any of their links: a card-offer list.

    A loan row counts once per client even if the client has two owner links
    to the account.  Card holders are found with a semi-join, so no card row
    is carried past the first shuffle.
    """
    from loanlens.operators.relations import per_account

    owner_pairs = (
        t.disp.where(F.col("type") == OWNER)
        .select("client_id", "account_id")
        .join(t.client.select("client_id"), "client_id", "left_semi")
        .distinct()
    )
    per_client = (
        per_account(repaid(t.loan, statuses))
        .join(owner_pairs, "account_id")
        .groupBy("client_id")
        .agg(F.sum("rows").cast("long").alias("repaid_loans"), F.sum("amount_sum").cast("long").alias("repaid_sum"))
    )
    card_clients = t.disp.select("disp_id", "client_id").join(t.card.select("disp_id"), "disp_id", "left_semi")
    return per_client.join(card_clients.select("client_id"), "client_id", "left_anti")


BORROWERS_WITHOUT_CARD_SQL = """
WITH owners AS (
  SELECT DISTINCT d.client_id, d.account_id FROM disp d JOIN bank_client c ON c.client_id = d.client_id
  WHERE d.type = 'OWNER')
SELECT o.client_id, CAST(COUNT(*) AS BIGINT) AS repaid_loans, CAST(SUM(l.amount) AS BIGINT) AS repaid_sum
FROM owners o JOIN loan l ON l.account_id = o.account_id
WHERE l.status IN ('A', 'C')
  AND NOT EXISTS (SELECT 1 FROM disp d2 JOIN card k ON k.disp_id = d2.disp_id WHERE d2.client_id = o.client_id)
GROUP BY o.client_id
"""
