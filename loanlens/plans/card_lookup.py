"""Card table for quick look-ups by issue date or by district.

Both columns are cut into ranges that hold about as many cards each, and the numbers of a card's two ranges
are interleaved bit by bit.  Cards in that order lie close together in both columns, so the lowest and highest values that Parquet
keeps for each part of a file rule out most parts for a search on either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.sources.tables import BankTables
from loanlens.sources.versions import write_version

#: Each column is cut into 2 ** BITS ranges.
BITS = 6
CARDS_PER_FILE = 2_000_000


def cards_with_district(t: BankTables) -> DataFrame:
    """Every card once, with the home district of the client that its link names; NULL where that is not known."""
    cards = t.card.select("card_id", "disp_id", "type", "issued").dropDuplicates(["card_id"])
    holders = t.disp.select("disp_id", "client_id").join(t.client.select("client_id", "district_id"), "client_id")
    return cards.join(holders.drop("client_id"), "disp_id", "left").select("card_id", "disp_id", "type", "issued", "district_id")


def _range_number(rows: DataFrame, column: Column) -> Column:
    """Number of the range that a value lies in; NULL is in the first."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = sorted(set(rows.select(column.cast("double").alias("v")).approxQuantile("v", shares, 0.002)))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < column)) if cuts else F.lit(0)
    return F.when(column.isNull(), 0).otherwise(above)


def interleaved(left: Column, right: Column) -> Column:
    """The bits of two numbers by turns, the highest first."""
    bits = [
        F.shiftleft(F.shiftright(number, i).bitwiseAND(1), 2 * i + side) for i in range(BITS) for side, number in ((1, left), (0, right))
    ]
    return reduce(Column.bitwiseOR, bits)


def card_lookup_table(t: BankTables, path: str) -> DataFrame:
    """Write the cards as the next version of the table at ``path``, ordered by issue date and district together, and read it back."""
    cards = cards_with_district(t)
    files = max(1, -(-cards.count() // CARDS_PER_FILE))
    place = interleaved(_range_number(cards, F.unix_date("issued")), _range_number(cards, F.col("district_id")))
    placed = cards.withColumn("place", place).repartitionByRange(files, "place", "issued").sortWithinPartitions("place", "issued")
    return t.card.sparkSession.read.parquet(write_version(placed.drop("place"), path))


CARD_LOOKUP_TABLE_SQL = """
SELECT c.*, p.district_id FROM (SELECT DISTINCT * FROM card) c LEFT JOIN disp d USING (disp_id) LEFT JOIN bank_client p USING (client_id)
"""
