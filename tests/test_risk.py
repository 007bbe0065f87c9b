"""Risk model quality on held-out loans, and the factor and segment reports against pandas."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loanlens.plans import risk
from loanlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def sf001(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"))


def test_model_scores_only_held_out_loans_with_good_auc(spark, sf001, tmp_path):
    scored = risk.repayment_risk_model(sf001, str(tmp_path / "model"))
    examples = risk.loan_examples(sf001).select("loan_id", "label")
    joined = scored.join(examples, "loan_id")
    assert scored.where(F.pmod("loan_id", F.lit(5)) != 0).count() == 0
    assert scored.count() == examples.where(F.pmod("loan_id", F.lit(5)) == 0).count()
    assert joined.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(joined)
    assert auc >= 0.70
    assert os.path.isdir(str(tmp_path / "model" / "stages"))


def test_factor_importance_matches_a_direct_computation(sf001):
    values = risk.factor_values(sf001).toPandas()
    want = {}
    for factor, g in values.groupby("factor"):
        c = g.groupby("value").label.agg(["sum", "count"])
        bad = c["sum"] + 0.5
        good = c["count"] - c["sum"] + 0.5
        pb, pg = bad / bad.sum(), good / good.sum()
        want[factor] = float(((pb - pg) * np.log(pb / pg)).sum())
    got = {r["factor"]: r["information_value"] for r in risk.repayment_factor_importance(sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], abs_tol=2e-6)
    top = risk.repayment_factor_importance(sf001).orderBy("importance_rank").first()["factor"]
    assert top == max(want, key=want.get)


def test_segments_match_a_direct_computation(sf001, data_root):
    src = os.path.join(data_root, "sf0.01")
    client = pd.read_parquet(f"{src}/bank_client.parquet")
    disp = pd.read_parquet(f"{src}/disp.parquet")
    loan = pd.read_parquet(f"{src}/loan.parquet")
    owned = disp[disp.type == "OWNER"][["client_id", "account_id"]].drop_duplicates()
    loan = loan.sort_values("loaded_at").drop_duplicates("loan_id", keep="last")
    known = loan[loan.status.isin(["A", "B", "C", "D"])]
    per_client = owned.merge(known, on="account_id").groupby("client_id").status.agg(list)

    def tier(statuses):
        if not isinstance(statuses, list) or not statuses:
            return "none"
        if "B" in statuses:
            return "bad"
        if "D" in statuses:
            return "watch"
        return "good"

    want = {cid: tier(per_client.get(cid)) for cid in client.client_id}
    got = {r["client_id"]: r["borrower_tier"] for r in risk.client_segments(sf001).collect()}
    assert got == want
