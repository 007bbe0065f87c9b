"""Typed reads, CSV round trips, report history, resumable backfill, merges and quarantine."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.operators.relations import per_account, repaid
from loanlens.plans import expiry_tables, exports, quality, snapshots
from loanlens.plans.cards import expiration_report
from loanlens.schema import LOAN
from loanlens.sources import report_table
from loanlens.sources.csv_export import export_csv, read_csv
from loanlens.sources.tables import BankTables, SchemaMismatch, load_tables, read_table

from .tables import D, loan, tables


def test_schema_mismatch_names_the_table(spark, tmp_path):
    path = str(tmp_path / "loan.parquet")
    spark.createDataFrame([(1, "x")], "loan_id BIGINT, status STRING").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="table loan: missing column account_id"):
        read_table(spark, path, "loan")
    bad = str(tmp_path / "district.parquet")
    spark.createDataFrame([("1", "a", "b")], "district_id STRING, A2 STRING, A3 STRING").write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="table district: column district_id is string"):
        read_table(spark, bad, "district")


def test_narrow_ids_are_widened(spark, tmp_path):
    path = str(tmp_path / "district.parquet")
    spark.createDataFrame([(1, "a", "b")], "district_id INT, A2 STRING, A3 STRING").write.parquet(path)
    assert read_table(spark, path, "district").schema["district_id"].dataType.simpleString() == "bigint"


def test_csv_round_trip_keeps_nulls_quotes_and_commas(spark, tmp_path):
    # Made-up names with a comma, quotes and a line break, to exercise CSV quoting.
    df = spark.createDataFrame(
        [
            (1, 'Nove "Mesto", sever', Decimal("1.5000"), None, D(2000, 1, 1)),
            (None, "line\nbreak", None, "x", None),
            (3, "", Decimal("0.0000"), "NULL-free", D(1999, 2, 28)),
        ],
        "id BIGINT, name STRING, mean DECIMAL(22,4), note STRING, day DATE",
    )
    path = export_csv(df, str(tmp_path / "out"))
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith("id,name,mean,note,day") and "NULL" in text and "1.5000" in text
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_history_replaces_only_the_called_date(spark, data_root, tmp_path):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    out = expiry_tables.expiration_report_history(
        spark, t, str(tmp_path / "h"), dates=("2000-05-18", "2000-07-26", "2000-05-18", "2000-05-18")
    )
    want = expiration_report(t, "2000-05-18").unionByName(expiration_report(t, "2000-07-26"))
    assert sorted(out.collect()) == sorted(want.collect())


def test_a_failed_call_keeps_the_rows_of_its_date(spark, tmp_path):
    first, other = D(2000, 5, 18), D(2000, 7, 26)
    rows = spark.createDataFrame(
        [(1, 10, first, " north "), (2, 20, first, None)],
        "client_id BIGINT, card_id BIGINT, expiration_date DATE, client_region STRING",
    )
    report_table.create_history_table(spark, "history_of_calls", str(tmp_path / "h"))
    for date in (first, other):
        report_table.replace_report_date(rows, "history_of_calls", date)
    broken = rows.withColumn("client_region", F.when(F.col("card_id") == 20, F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        report_table.replace_report_date(broken, "history_of_calls", first)
    counts = lambda: {r[0]: r[1] for r in spark.table("history_of_calls").groupBy("generated_for_date").count().collect()}
    assert counts() == {first: 2, other: 2}
    report_table.replace_report_date(rows.where("card_id = 10"), "history_of_calls", first)
    assert counts() == {first: 1, other: 2}
    report_table.replace_report_date(rows.where("card_id = 0"), "history_of_calls", first)
    assert counts() == {other: 2}


def test_backfill_resumes_without_gaps_or_repeats(spark, data_root, tmp_path):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    location = str(tmp_path / "b")
    kwargs = dict(start="2000-01-01", end="2000-03-31", chunk_days=20)
    first = kwargs | {"end": "2000-02-09", "chunk_days": 30}
    partial = expiry_tables.expiration_report_backfill(spark, t, location, **first)
    assert partial.agg(F.max("generated_for_date")).first()[0] <= D(2000, 2, 9)
    resumed = expiry_tables.expiration_report_backfill(spark, t, location, **kwargs)
    once = expiry_tables.expiration_report_backfill(spark, t, str(tmp_path / "c"), **kwargs)
    assert sorted(resumed.collect()) == sorted(once.collect())
    by_date = {}
    d = D(2000, 1, 1)
    while d <= D(2000, 3, 31):
        by_date[d] = expiration_report(t, d).count()
        d += datetime.timedelta(days=1)
    counts = {r[0]: r[1] for r in resumed.groupBy("generated_for_date").count().collect()}
    assert {k: v for k, v in by_date.items() if v} == counts


def test_upsert_inserts_replaces_and_ignores_older(spark, tmp_path):
    t0, t1, t2 = (datetime.datetime(1997, 1, 1), datetime.datetime(1998, 6, 1), datetime.datetime(1999, 1, 1))
    rows = [
        loan(1, 10, 100, "C", loaded_at=t0),
        loan(1, 10, 100, "A", loaded_at=t2),
        loan(2, 11, 50, "D", loaded_at=t1),
        loan(2, 11, 50, "D", loaded_at=t1),
        loan(3, 12, 70, "C", loaded_at=t0),
    ]
    t = tables(spark, loans=rows)
    path = str(tmp_path / "current")
    got = snapshots.loan_status_upsert(t, path)
    assert sorted((r["loan_id"], r["status"]) for r in got.collect()) == [(1, "A"), (2, "D"), (3, "C")]
    older = spark.createDataFrame([loan(1, 10, 100, "B", loaded_at=t1)], LOAN)
    again = snapshots.merge_loans(spark, path, older)
    assert sorted((r["loan_id"], r["status"]) for r in again.collect()) == [(1, "A"), (2, "D"), (3, "C")]


def test_quarantine_reasons_and_clean_table(spark, tmp_path):
    rows = [
        loan(1, 10, 100, "A", payments=10),
        loan(1, 10, 100, "A", payments=10),
        loan(2, 10, 100, "A", date=None, payments=None),
        loan(3, 10, None, "A", payments=10),
        loan(4, 10, 0, "A", payments=10),
        loan(5, 10, 100, "A", payments=None),
        loan(6, 10, 100, "a", payments=10),
        loan(7, 10, 100, None, payments=10),
        loan(8, 99, 100, "B", payments=10),
    ]
    t = tables(spark, loans=rows, accounts=[(10, 1, "MONTHLY", D(1993, 1, 1))])
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    out = quality.loan_quarantine(t, clean, bad)
    reasons = sorted((r["loan_id"], r["reason"]) for r in out.collect())
    assert reasons == [
        (2, "missing_date"),
        (3, "missing_amount"),
        (4, "bad_amount"),
        (5, "missing_payments"),
        (6, "bad_status"),
        (7, "bad_status"),
        (8, "unknown_account"),
    ]
    assert spark.read.parquet(clean).count() == 1


def test_loans_of_a_pooled_account_are_not_gathered_to_check_them(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.createDataFrame([loan(n, 10, 100, payments=10) for n in range(400)], LOAN).repartition(4)
        t = BankTables.of(loan=rows, account=tables(spark, accounts=[(10, 1, "MONTHLY", D(1993, 1, 1))]).account)
        sizes = [r["count"] for r in quality.classify_loans(t).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 400 and len(sizes) == 4 and max(sizes) < 200


@pytest.mark.parametrize("few", [0, 2])
def test_unknown_accounts_few_or_many(spark, few):
    rows = [loan(n, account, 100, payments=10) for n, account in enumerate([10, 98, 99, 98, 10])]
    t = tables(spark, loans=rows, accounts=[(10, 1, "MONTHLY", D(1993, 1, 1)), (11, 1, "MONTHLY", D(1993, 1, 1))])
    got = sorted((r["loan_id"], r["reason"]) for r in quality.classify_loans(t, few).collect())
    assert got == [(0, None), (1, "unknown_account"), (2, "unknown_account"), (3, "unknown_account"), (4, None)]


def test_portfolio_table_replaces_earlier_version(spark, data_root, tmp_path):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    path = str(tmp_path / "portfolio")
    first = exports.client_portfolio_table(t, path).count()
    second = exports.client_portfolio_table(t, path).count()
    assert first == second == t.client.count()


def test_load_bank_tables_writes_every_row(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    out = {r["table_name"]: r["row_count"] for r in exports.load_bank_tables(spark, source, str(tmp_path / "t")).collect()}
    t = load_tables(spark, source)
    assert out["loan"] == t.loan.count() and out["card"] == t.card.count() and len(out) == 6


def test_exports_sum_the_loans_per_account_once(spark, tmp_path, monkeypatch):
    loans = [loan(1, 5, 9000, payments="10"), loan(1, 5, 9000, payments="10"), loan(2, 5, None), loan(3, None, 10), loan(4, 6, 10, None), loan(5, 7, 20)]
    bank = tables(
        spark,
        loans=loans,
        disp=[(1, 10, 5, "OWNER"), (2, 11, 5, "DISPONENT"), (3, 12, 7, "OWNER"), (4, 13, 6, None)],
        clients=[(10, "F", D(1970, 1, 1), 1), (11, "M", None, 1), (12, None, D(1980, 1, 1), None)],
    )
    want = {name: report.count() for name, report in exports.published_reports(bank).items()}
    kept, write_csv = set(), exports.export_csv

    def noted(report, path):
        if "InMemoryTableScan" in report._jdf.queryExecution().executedPlan().toString():
            kept.add(path.rsplit("/", 1)[-1])
        return write_csv(report, path)

    monkeypatch.setattr(exports, "export_csv", noted)
    got = exports.report_csv_exports(bank, str(tmp_path / "reports"))
    assert {r.report: r.row_count for r in got.collect()} == want
    assert want["account_loan_ranking"] == 3 and want["client_balances"] == 1
    assert kept == {"account_loan_ranking", "gender_age_profile", "district_loan_summary", "district_loan_share", "client_balances"}
    assert not per_account(repaid(bank.loan)).storageLevel.useDisk  # given back
