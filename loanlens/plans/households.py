"""Clients linked through shared accounts: households, and how tightly their circles are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.components import component_labels
from loanlens.operators.cores import core_numbers
from loanlens.sources.tables import BankTables


def shared_account_households(t: BankTables) -> DataFrame:
    """One row per client in disp with its household (smallest client id in it) and household size.

    Every disp row counts, whatever its type and whether or not the client
    exists.  Sizes are counted per household and joined back; a very large
    household is one row on the size side, which adaptive execution
    broadcasts or splits around.
    """
    labels = component_labels(t.disp, "client_id", "account_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "component").select(
        "client_id", F.col("component").alias("household_id"), F.col("household_size").cast("long")
    )


def co_holder_cores(t: BankTables) -> DataFrame:
    """Per client in disp: how many others share an account with it, and the core number of its circle.

    A client with core number k belongs to a set of clients where everyone shares accounts with at
    least k others of the set.  Numbers far above those of ordinary households point to rings.
    """
    return core_numbers(t.disp, "client_id", "account_id").withColumnRenamed("partners", "co_holders")
