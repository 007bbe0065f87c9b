"""Lending over trailing periods, answered from one small stored summary per day.

A summary holds the day's number of loan rows, a sketch of its borrowers (HyperLogLog) and one of its
amounts (KLL).  Sketches of any days merge into that of all of them, so a period is answered without the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.sources.tables import BankTables
from loanlens.sources.versions import write_version

#: Size of the amount sketch; its median is then within 1 % of the middle rank almost surely.
_AMOUNTS_K = 400


def store_daily_summaries(t: BankTables, path: str) -> DataFrame:
    """Write ``date, loans, borrowers, amounts`` for each grant date as the next version at ``path`` and read it back.

    Every loan row with a date counts, repeats included.
    """
    days = t.loan.where("date is not null").groupBy("date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.hll_sketch_agg("account_id").alias("borrowers"),
        F.kll_sketch_agg_bigint("amount", F.lit(_AMOUNTS_K)).alias("amounts"),
        F.count("amount").alias("known_amounts"),
    )
    return t.loan.sparkSession.read.parquet(write_version(days, path))


def over_periods(days: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, loans, borrowers, median_amount`` from rows of daily summaries, each row counted in the period it names."""
    merged = days.groupBy(*keys).agg(
        F.sum("loans").alias("loans"),
        F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers"),
        F.kll_merge_agg_bigint("amounts").alias("amounts"),
        F.sum("known_amounts").alias("known"),
    )
    median = F.when(F.col("known") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)))
    return merged.select(*keys, "loans", "borrowers", median.alias("median_amount"))


def trailing_year_lending(t: BankTables, path: str, months: int = 12) -> DataFrame:
    """Per month with loans: loans, distinct borrowers and the median amount of the ``months`` months that end with it.

    ``borrowers`` and ``median_amount`` are estimates; the loans are read once, to store the summaries.
    """
    days = store_daily_summaries(t, path)
    with_loans = days.select(F.last_day("date").alias("month_end")).distinct()
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.last_day(F.add_months(F.trunc("date", "month"), n)))
    periods = days.withColumn("month_end", F.explode(ends)).join(with_loans, "month_end", "left_semi")
    return over_periods(periods, ["month_end"])
