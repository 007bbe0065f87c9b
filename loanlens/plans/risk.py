"""Credit-risk modelling: repayment risk scores, factor importance and client segments.

Examples are the current state of each loan (newest row per loan number)
with a known status; the label is 1 for a loan not repaid (B or D).
Features come from the loan itself, its account, and the account's owners
aggregated per account, so a loan with two owners is still one example.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.relations import status_in
from loanlens.plans.rates import term_months
from loanlens.operators.skew import heavy_keys, spread_left_join
from loanlens.plans.snapshots import newest_per_loan
from loanlens.schema import KNOWN_STATUSES, NOT_REPAID_STATUSES, OWNER
from loanlens.sources.tables import BankTables

NUMERIC_FEATURES = ["log_amount", "log_payments", "term", "grant_year", "owners", "owner_age", "female_owners"]
CATEGORICAL_FEATURES = ["frequency", "region"]


def owner_profile(t: BankTables) -> DataFrame:
    """Per account: number of known owners, their mean birth year, share of women and a home region."""
    owners = (
        t.disp.where(F.col("type") == OWNER)
        .select("account_id", "client_id")
        .join(t.client.select("client_id", "gender", "birth_date", "district_id"), "client_id")
        .join(t.district.select("district_id", F.trim(F.col("A3")).alias("region")), "district_id", "left")
    )
    return owners.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("owners"),
        F.avg(F.year("birth_date")).alias("owner_birth_year"),
        F.avg((F.upper("gender") == "F").cast("double")).alias("female_owners"),
        F.min("region").alias("region"),
    )


def loan_examples(t: BankTables) -> DataFrame:
    """Current loans with a known status, their label and model features.

    What is known of an account is put together first, so the loans are joined
    once, and an account with a large share of them is split over many tasks.
    """
    current = newest_per_loan(t.loan, ["loan_id", "account_id", "date", "amount", "payments", "status"]).where(
        status_in(KNOWN_STATUSES)
    )
    accounts = t.account.select("account_id", "frequency").join(owner_profile(t), "account_id", "full")
    examples = spread_left_join(current, accounts, "account_id", "loan_id", heavy_keys(t.loan, "account_id"))
    valid_payment = F.col("payments").isNotNull() & (F.col("payments") > 0) & (F.col("amount") > 0)
    return examples.select(
        "loan_id",
        F.col("status").isin(*NOT_REPAID_STATUSES).cast("double").alias("label"),
        F.log1p(F.greatest(F.col("amount"), F.lit(0)).cast("double")).alias("log_amount"),
        F.log1p(F.greatest(F.col("payments"), F.lit(0)).cast("double")).alias("log_payments"),
        F.when(valid_payment, term_months()).cast("double").alias("term"),
        F.year("date").cast("double").alias("grant_year"),
        F.coalesce("owners", F.lit(0)).cast("double").alias("owners"),
        (F.year("date") - F.col("owner_birth_year")).cast("double").alias("owner_age"),
        F.col("female_owners").cast("double").alias("female_owners"),
        F.coalesce("frequency", F.lit("unknown")).alias("frequency"),
        F.coalesce("region", F.lit("unknown")).alias("region"),
    )


def held_out(loan_id: F.Column) -> F.Column:
    """Loans kept out of training for scoring: loan numbers divisible by 5."""
    return F.pmod(loan_id, F.lit(5)) == 0


def _impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    return df.fillna({c: float(v if v is not None else 0.0) for c, v in medians.items()})


def fit_risk_model(train: DataFrame) -> tuple[PipelineModel, dict[str, float]]:
    """Fit a scaled logistic regression on the training examples; returns the model and imputation values."""
    medians = dict(zip(NUMERIC_FEATURES, train.approxQuantile(NUMERIC_FEATURES, [0.5], 0.01)))
    medians = {c: (v[0] if v else 0.0) for c, v in medians.items()}
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                      outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_oh" for c in CATEGORICAL_FEATURES],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(_impute(train, medians))
    return model, medians


def score(model: PipelineModel, medians: dict[str, float], examples: DataFrame) -> DataFrame:
    """``loan_id, risk_score``: the model's probability that the loan is not repaid."""
    scored = model.transform(_impute(examples, medians))
    return scored.select("loan_id", vector_to_array("probability")[1].alias("risk_score"))


def repayment_risk_model(t: BankTables, model_path: str | None = None) -> DataFrame:
    """Train on loans not held out, save the fitted model, and score the held-out loans.

    The training set is checkpointed so the model's many passes read
    materialised rows instead of recomputing the snapshot and joins.
    """
    from loanlens.sources.report_table import materialise

    examples = materialise(loan_examples(t))
    model, medians = fit_risk_model(examples.where(~held_out(F.col("loan_id"))))
    if model_path:
        model.write().overwrite().save(model_path)
    return score(model, medians, examples.where(held_out(F.col("loan_id"))))


def factor_values(t: BankTables) -> DataFrame:
    """Each example's value of every candidate factor, as (loan_id, label, factor, value) rows."""
    ex = loan_examples(t)
    banded = ex.select(
        "loan_id",
        "label",
        F.create_map(
            F.lit("amount_band"), F.floor(F.col("log_amount") * 2).cast("string"),
            F.lit("instalment_band"), F.floor(F.col("log_payments") * 2).cast("string"),
            F.lit("term_months"), F.col("term").cast("int").cast("string"),
            F.lit("grant_year"), F.col("grant_year").cast("int").cast("string"),
            F.lit("owner_count"), F.col("owners").cast("int").cast("string"),
            F.lit("owner_age_band"), (F.floor(F.col("owner_age") / 10) * 10).cast("int").cast("string"),
            F.lit("owner_gender_mix"), F.col("female_owners").cast("string"),
            F.lit("statement_frequency"), F.col("frequency"),
            F.lit("owner_region"), F.col("region"),
        ).alias("factors"),
    )
    return banded.select("loan_id", "label", F.explode("factors").alias("factor", "value")).fillna(
        {"value": "missing"}
    )


def repayment_factor_importance(t: BankTables, smoothing: float = 0.5) -> DataFrame:
    """Rank loan and owner attributes by their information value for non-repayment.

    For each factor, values are grouped and counted (map-side, so the shuffle
    carries one row per factor value and task); information value is
    sum over values of (bad share - good share) * ln(bad share / good share),
    with ``smoothing`` added to every count.  Higher means the attribute
    separates repaid from unpaid loans more strongly.
    """
    counts = factor_values(t).groupBy("factor", "value").agg(
        F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")
    )
    totals = counts.groupBy("factor").agg(
        F.sum(F.col("bad") + smoothing).alias("bad_total"),
        F.sum(F.col("good") + smoothing).alias("good_total"),
        F.count(F.lit(1)).alias("levels"),
    )
    pb = (F.col("bad") + smoothing) / F.col("bad_total")
    pg = (F.col("good") + smoothing) / F.col("good_total")
    iv = (
        counts.join(totals, "factor")
        .groupBy("factor")
        .agg(F.sum((pb - pg) * F.log(pb / pg)).alias("information_value"), F.first("levels").alias("levels"))
    )
    return iv.select(
        "factor",
        F.col("levels").cast("long"),
        F.round("information_value", 6).alias("information_value"),
        F.rank().over(Window.orderBy(F.desc("information_value")))
        .cast("int")
        .alias("importance_rank"),
    )


def client_segments(t: BankTables, as_of_year: int = 2021) -> DataFrame:
    """One row per client with an offer segment built from age, gender, home region and borrowing.

    Borrowing behaviour is taken from the current version of each loan on the accounts the client owns:
    ``none`` (no loans), ``good`` (only repaid or running-and-paying loans),
    ``watch`` (a running loan in debt) or ``bad`` (a finished loan not repaid).
    The segment is the combination of the four labels.
    """
    owned = t.disp.where(F.col("type") == OWNER).select("client_id", "account_id").distinct()
    current = newest_per_loan(t.loan, ["loan_id", "account_id", "status", "amount"])
    loans = current.where(status_in(KNOWN_STATUSES)).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("status") == "B").alias("finished_bad"),
        F.count_if(F.col("status") == "D").alias("running_bad"),
        F.sum("amount").alias("amount"),
    )
    behaviour = owned.join(loans, "account_id").groupBy("client_id").agg(
        F.sum("loans").alias("loans"),
        F.sum("finished_bad").alias("finished_bad"),
        F.sum("running_bad").alias("running_bad"),
        F.sum("amount").alias("borrowed"),
    )
    region = t.district.select("district_id", F.trim(F.col("A3")).alias("region"))
    age = F.lit(as_of_year) - F.year("birth_date")
    age_band = (
        F.when(F.col("birth_date").isNull(), "unknown")
        .when(age < 30, "under_30")
        .when(age < 45, "30_44")
        .when(age < 60, "45_59")
        .otherwise("60_plus")
    )
    tier = (
        F.when(F.coalesce("loans", F.lit(0)) == 0, "none")
        .when(F.col("finished_bad") > 0, "bad")
        .when(F.col("running_bad") > 0, "watch")
        .otherwise("good")
    )
    gender = F.coalesce(F.upper(F.trim("gender")), F.lit("unknown"))
    out = (
        t.client.join(region, "district_id", "left")
        .join(behaviour, "client_id", "left")
        .select(
            "client_id",
            age_band.alias("age_band"),
            gender.alias("gender"),
            F.coalesce("region", F.lit("unknown")).alias("region"),
            tier.alias("borrower_tier"),
            F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
            F.coalesce("borrowed", F.lit(0)).cast("long").alias("borrowed"),
        )
    )
    return out.withColumn("segment", F.concat_ws("|", "age_band", "gender", "region", "borrower_tier"))
