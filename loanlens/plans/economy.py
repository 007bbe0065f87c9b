"""How far a district's economy explains how well its loans are repaid."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.relations import holders, status_in
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import KNOWN_STATUSES, NOT_REPAID_STATUSES
from loanlens.sources.tables import BankTables
from loanlens.sources.versions import write_version

INDICATORS = ("population", "unemployment", "average_salary")


def district_years(t: BankTables) -> DataFrame:
    """``district_id, loan_year, loans, not_repaid_rate`` of current loans by the owner's district and the year of the grant.

    A loan counts once per owner of its account who is a known client of a known district.  Loans are counted per account first.
    """
    loans = newest_per_loan(t.loan, ["loan_id", "account_id", "date", "status"]).where("date is not null")
    accounts = loans.where(status_in(KNOWN_STATUSES)).groupBy("account_id", F.year("date").alias("loan_year")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(status_in(NOT_REPAID_STATUSES)).alias("not_repaid")
    )
    owners = holders(t.disp, t.client, owners_only=True, client_cols=["district_id"])
    sums = accounts.join(owners, "account_id").groupBy("district_id", "loan_year").agg(
        F.sum("loans").alias("loans"), F.sum("not_repaid").alias("not_repaid")
    )
    known = sums.join(t.district.select("district_id"), "district_id", "left_semi")
    return known.select("district_id", "loan_year", "loans", (F.col("not_repaid") / F.col("loans")).alias("not_repaid_rate"))


def repayment_vs_economy(t: BankTables, economy: DataFrame, path: str) -> DataFrame:
    """Not-repaid rate per district and year beside the rate that the district's indicators let expect.

    The expected rate is a constant plus a multiple of each indicator, fitted by least squares over all
    rows with every indicator, each weighted by its loans; the others have none.  The constant and the multiples are written
    to ``path`` as ``term, value``.  ``economy`` has one row per district and year, exact repeats aside.
    """
    indicators = economy.select("district_id", F.col("year").cast("int").alias("loan_year"), *(F.col(c).cast("double") for c in INDICATORS))
    rows = district_years(t).join(indicators.distinct(), ["district_id", "loan_year"], "left").persist()
    complete = rows.dropna(subset=list(INDICATORS))
    expected, terms = F.lit(None).cast("double"), []
    if not complete.isEmpty():
        vectors = VectorAssembler(inputCols=list(INDICATORS), outputCol="indicators").transform(complete)
        fit = LinearRegression(featuresCol="indicators", labelCol="not_repaid_rate", weightCol="loans", solver="normal").fit(vectors)
        terms = [("constant", float(fit.intercept)), *zip(INDICATORS, map(float, fit.coefficients))]
        expected = reduce(add, (F.col(c) * value for c, value in terms[1:]), F.lit(terms[0][1]))
    write_version(t.loan.sparkSession.createDataFrame(terms, "term string, value double"), path)
    return rows.select("district_id", "loan_year", "loans", "not_repaid_rate", expected.alias("expected_rate"))
