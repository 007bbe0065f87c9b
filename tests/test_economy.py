"""Expected repayment rates against numpy's least squares."""

import os

import numpy as np

from loanlens import jobs
from loanlens.plans import economy
from loanlens.schema import DISTRICT_ECONOMY
from loanlens.sources.tables import load_tables
from loanlens.sources.versions import read_version

from .conftest import duck_for, duck_rows, rows_of
from .tables import tables

RATES_BY_DISTRICT_AND_YEAR = """
WITH owned AS (SELECT account_id, district_id FROM disp SEMI JOIN (FROM bank_client) USING (client_id), bank_client c
               WHERE c.client_id = disp.client_id AND type = 'OWNER' AND district_id IN (SELECT district_id FROM district))
SELECT district_id, CAST(year(date) AS INTEGER), count(*), avg(CAST(status IN ('B', 'D') AS INTEGER))
FROM (SELECT * FROM loan QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1) JOIN owned USING (account_id)
WHERE status IN ('A', 'B', 'C', 'D') AND date IS NOT NULL GROUP BY 1, 2
"""


def test_expected_rates_are_the_weighted_least_squares(spark, data_root, tmp_path):
    source, path = os.path.join(data_root, "sf0.01"), str(tmp_path / "fit")
    stored = spark.read.parquet(f"{source}/district_economy.parquet")
    got = economy.repayment_vs_economy(load_tables(spark, source), stored, path)
    assert rows_of(got.drop("expected_rate")) == duck_rows(duck_for(source), RATES_BY_DISTRICT_AND_YEAR)
    known = {(r.district_id, r.year): r for r in stored.collect()}
    values, weights, rates, found = [], [], [], []
    for row in got.collect():
        year = known.get((row.district_id, row.loan_year))
        indicators = [year and year[c] for c in economy.INDICATORS]
        assert (row.expected_rate is None) == (None in indicators)
        if None not in indicators:
            values.append([1.0, *map(float, indicators)])
            weights.append(row.loans**0.5)
            rates.append(row.not_repaid_rate)
            found.append(row.expected_rate)
    x, w = np.array(values), np.array(weights)
    scale = x.max(axis=0)
    best = np.linalg.lstsq(x / scale * w[:, None], np.array(rates) * w, rcond=None)[0] / scale
    assert np.allclose(found, x @ best, atol=1e-8)
    terms = {r.term: r.value for r in read_version(spark, path, "term string, value double").collect()}
    assert np.allclose([terms[t] for t in ("constant", *economy.INDICATORS)], best, rtol=1e-5)


def test_without_indicators_nothing_is_expected(spark, data_root, tmp_path):
    bank = load_tables(spark, os.path.join(data_root, "sf0.001"))
    nothing = spark.createDataFrame([], DISTRICT_ECONOMY)
    got = economy.repayment_vs_economy(bank, nothing, str(tmp_path / "fit"))
    assert got.count() > 0 and got.where("expected_rate is not null").count() == 0
    assert economy.repayment_vs_economy(tables(spark), nothing, str(tmp_path / "none")).count() == 0


def test_the_job_returns_its_columns(spark, data_root):
    got = jobs.repayment_vs_district_economy(spark, os.path.join(data_root, "odd"))
    assert got.dtypes == [
        ("district_id", "bigint"), ("loan_year", "int"), ("loans", "bigint"), ("not_repaid_rate", "double"), ("expected_rate", "double")
    ]
