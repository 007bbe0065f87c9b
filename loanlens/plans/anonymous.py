"""Client extract for outside analysts in which nobody stands alone by age, gender and district.

Clients are counted per birth year, district and gender, and these counts are cut into ever smaller
groups until no cut leaves at least k clients on both sides.  Every round cuts all groups at once, and
works on the counts alone, so it stays small however many clients there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.relations import links, status_in
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import NOT_REPAID_STATUSES
from loanlens.session import checkpoint_root
from loanlens.sources.tables import BankTables

_TRAITS = ["birth_year", "district_id", "gender"]


def _most_even_cuts(cells: DataFrame, k: int) -> DataFrame:
    """``part, cut``: of each part the cut with the most even sides, for parts that can be cut at all.

    Birth years and districts are cut between two values, up to ``number`` on one
    side; a gender (``word``) is cut from all others.
    """
    numbers = [F.struct(F.lit(c).alias("trait"), F.col(c).cast("long").alias("number"), F.lit(None).cast("string").alias("word")) for c in _TRAITS[:2]]
    gender = F.struct(F.lit("gender").alias("trait"), F.lit(None).cast("long").alias("number"), F.col("gender").alias("word"))
    counts = (
        cells.select("part", "clients", F.inline(F.array(*numbers, gender)))
        .groupBy("part", "trait", "number", "word")
        .agg(F.sum("clients").alias("clients"))
    )
    trait = Window.partitionBy("part", "trait")
    so_far = trait.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    one_side = F.when(F.col("trait") == "gender", F.col("clients")).otherwise(F.sum("clients").over(so_far))
    sides = counts.select("*", one_side.alias("one"), F.sum("clients").over(trait).alias("all"))
    smaller = F.least("one", F.col("all") - F.col("one")).alias("smaller")
    return (
        sides.select("part", F.struct(smaller, "trait", "number", "word").alias("cut"))
        .where(F.col("cut.smaller") >= k)
        .groupBy("part")
        .agg(F.max("cut").alias("cut"))
    )


def anonymous_groups(clients: DataFrame, k: int) -> DataFrame:
    """``part`` for every combination of birth year, district and gender among the clients; none if they are fewer than ``k``."""
    checkpoint_root(clients.sparkSession)
    cells = clients.groupBy(*_TRAITS).agg(F.count(F.lit(1)).alias("clients")).withColumn("part", F.lit("")).checkpoint()
    if (cells.agg(F.sum("clients")).first()[0] or 0) < k:
        return cells.limit(0)
    first_side = (
        F.when(F.col("cut.trait") == "gender", F.col("gender") == F.col("cut.word"))
        .when(F.col("cut.trait") == "birth_year", F.col("birth_year") <= F.col("cut.number"))
        .otherwise(F.col("district_id") <= F.col("cut.number"))
    )
    side = F.when(F.col("cut").isNull(), "").when(first_side, "a").otherwise("b")
    while True:
        after = cells.join(_most_even_cuts(cells, k), "part", "left").select(
            *_TRAITS, "clients", F.concat("part", side).alias("part"), F.col("cut").isNotNull().alias("was_cut")
        )
        after = after.checkpoint()
        if after.where("was_cut").isEmpty():
            return cells
        cells = after.drop("was_cut")


def loans_per_owner(t: BankTables) -> DataFrame:
    """``client_id, loans, not_repaid`` over the current loans of the accounts that a client owns, each loan once."""
    loans = newest_per_loan(t.loan, ["loan_id", "account_id", "status"])
    accounts = loans.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(status_in(NOT_REPAID_STATUSES)).alias("not_repaid")
    )
    owned = links(t.disp, owners_only=True).select("client_id", "account_id").distinct()
    return owned.join(accounts, "account_id").groupBy("client_id").agg(
        F.sum("loans").alias("loans"), F.sum("not_repaid").alias("not_repaid")
    )


def anonymous_client_extract(t: BankTables, k: int = 10) -> DataFrame:
    """One row per client without its id: the range of its group and its loans.

    At least ``k`` rows share every combination of ranges and gender.  The gender is
    left out where the group holds several.  Clients without birth date, gender or
    district are left out, and so are all if there are fewer than ``k``.
    """
    clients = t.client.select(
        "client_id", F.year("birth_date").alias("birth_year"), "district_id", F.upper("gender").alias("gender")
    ).dropna()
    cells = anonymous_groups(clients, k)
    ranges = cells.groupBy("part").agg(
        F.min("birth_year").alias("birth_year_from"),
        F.max("birth_year").alias("birth_year_to"),
        F.when(F.min("gender") == F.max("gender"), F.min("gender")).alias("shared_gender"),
        F.min("district_id").alias("district_from"),
        F.max("district_id").alias("district_to"),
    )
    return (
        clients.join(cells.join(ranges, "part"), _TRAITS)
        .join(loans_per_owner(t), "client_id", "left")
        .select(
            "birth_year_from",
            "birth_year_to",
            F.col("shared_gender").alias("gender"),
            "district_from",
            "district_to",
            F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
            F.coalesce("not_repaid", F.lit(0)).cast("long").alias("not_repaid"),
        )
    )
