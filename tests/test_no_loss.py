"""Nothing is lost: late files, writers that die, padded text, and loans that change status."""

import datetime

import pytest

from loanlens.plans import  risk, screening, snapshots
from loanlens.plans.cards import card_expirations
from loanlens.schema import LOAN
from loanlens.session import is_single_machine
from loanlens.sources import parts
from loanlens.sources.csv_export import export_csv, read_csv
from loanlens.streaming import loan_feed

from .tables import D, loan, tables


def at(day):
    return datetime.datetime(2000, 1, day)


def test_a_file_arriving_out_of_order_loses_no_row(spark, tmp_path):
    landing, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for loan_id, day in ((1, 10), (2, 25), (3, 1), (2, 25)):
        spark.createDataFrame([loan(loan_id, 1, 5, loaded_at=at(day))], LOAN).coalesce(1).write.mode("append").parquet(landing)
    feed = loan_feed.read_feed(spark, landing, files_per_batch=1)
    loan_feed.start_loan_dedup(feed, out, str(tmp_path / "ck")).awaitTermination()
    assert sorted(r.loan_id for r in loan_feed.read_results(spark, out, LOAN).collect()) == [1, 2, 3]


def test_a_version_left_half_written_is_not_read(spark, tmp_path):
    path = str(tmp_path / "current")
    snapshots.merge_loans(spark, path, spark.createDataFrame([loan(1, 1, 5), loan(2, 1, 6)], LOAN))
    (tmp_path / "current" / "version-2").mkdir()
    assert snapshots.read_current_loans(spark, path).count() == 2
    merged = snapshots.merge_loans(spark, path, spark.createDataFrame([loan(3, 1, 7)], LOAN))
    assert sorted(r.loan_id for r in merged.collect()) == [1, 2, 3]
    again = snapshots.merge_loans(spark, path, spark.createDataFrame([loan(3, 1, 7)], LOAN))
    assert sorted(merged.collect()) == sorted(again.collect())


def test_a_small_batch_writes_only_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "current")
    first = snapshots.merge_loans(spark, path, spark.createDataFrame([loan(n, 1, n) for n in range(200)], LOAN))
    files = set(first.inputFiles())
    batch = spark.createDataFrame([loan(7, 1, 99, loaded_at=datetime.datetime(2001, 1, 1))], LOAN)
    second = snapshots.merge_loans(spark, path, batch)
    assert files < set(second.inputFiles())
    added = [f for f in second.inputFiles() if f not in files]
    assert spark.read.parquet(*added).count() == 1
    assert {r.loan_id: r.amount for r in second.collect()} == {n: n for n in range(200)} | {7: 99}


def test_many_batches_are_merged_and_old_folders_can_go(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGE_AFTER", 2)
    path = str(tmp_path / "current")
    for n in range(4):
        batch = [loan(1, 1, n, loaded_at=datetime.datetime(2001, 1, 1 + n)), loan(2 + n, 1, 5)]
        table = snapshots.merge_loans(spark, path, spark.createDataFrame(batch, LOAN))
    assert {r.loan_id: r.amount for r in table.collect()} == {1: 3, 2: 5, 3: 5, 4: 5, 5: 5}
    unused = parts.unused_folders(spark, path)
    assert len(unused) == 3 + 3
    for folder in unused:
        assert not any(folder in f for f in table.inputFiles())


def test_a_replayed_batch_is_not_added_to_the_district_totals_again(spark, tmp_path):
    landing, out, ck = (str(tmp_path / name) for name in ("feed", "out", "ck"))
    for loan_id in (1, 2):
        spark.createDataFrame([loan(loan_id, 30, 5)], LOAN).coalesce(1).write.mode("append").parquet(landing)
    bank = tables(spark, disp=DISP, clients=CLIENTS, districts=DISTRICTS)

    def run():
        feed = loan_feed.read_feed(spark, landing, files_per_batch=1)
        loan_feed.start_repaid_by_district(feed, bank, out, ck).awaitTermination()
        return [tuple(r)[:4] for r in loan_feed.read_totals(spark, out, loan_feed.DISTRICT_TOTALS).collect()]

    assert run() == [(1, "North", 2, 10)]
    for name in ("1", ".1.crc"):  # as if the job had died before it noted the last batch as done
        (tmp_path / "ck" / "commits" / name).unlink()
    assert run() == [(1, "North", 2, 10)]


def test_a_replayed_batch_is_not_added_to_the_monthly_totals_again(spark, tmp_path):
    landing, out, ck = (str(tmp_path / name) for name in ("feed", "out", "ck"))
    for loan_id in (1, 2):
        spark.createDataFrame([loan(loan_id, 1, 5)], LOAN).coalesce(1).write.mode("append").parquet(landing)

    def run():
        feed = loan_feed.read_feed(spark, landing, files_per_batch=1)
        loan_feed.start_monthly_totals_with_lateness(feed, out, ck).awaitTermination()
        return [tuple(r) for r in loan_feed.read_totals(spark, out, "loan_year int, loan_month int, loan_count long, loan_sum long").collect()]

    assert run() == [(1995, 1, 2, 10)]
    for name in ("1", ".1.crc"):  # as if the job had died before it noted the last batch as done
        (tmp_path / "ck" / "commits" / name).unlink()
    assert run() == [(1995, 1, 2, 10)]
    with pytest.raises(ValueError, match="another checkpoint"):
        loan_feed.start_monthly_totals_with_lateness(loan_feed.read_feed(spark, landing), out, str(tmp_path / "new"))


def test_csv_keeps_spaces_around_text(spark, tmp_path):
    rows = [(" lead",), ("trail ",), ("  both  ",), (None,), ("a, \"b\"\n c",)]
    path = export_csv(spark.createDataFrame(rows, "region string"), str(tmp_path / "csv"))
    assert sorted(map(str, read_csv(spark, path, "region string").collect())) == sorted(f"Row(region={r[0]!r})" for r in rows)


@pytest.mark.parametrize("master,single", [("local", True), ("local[8]", True), ("local-cluster[2,1,1024]", False), ("yarn", False)])
def test_only_a_single_machine_may_use_its_own_folder(master, single):
    assert is_single_machine(master) == single


#: Two owners and a second holder, each with known loans and cards.
DISTRICTS = [(1, "North", "Hills"), (2, "South", "Plains ")]
CLIENTS = [(10, "F", D(1970, 1, 1), 1), (11, "M", D(1980, 1, 1), 2), (12, "M", D(1991, 1, 1), 2)]
DISP = [(20, 10, 30, "OWNER"), (21, 11, 31, "OWNER"), (22, 12, 31, "DISPONENT")]
LOANS = [
    loan(1, 30, 100, "D", loaded_at=at(1)), loan(1, 30, 100, "C", loaded_at=at(2)),
    loan(2, 31, 300, "A"), loan(3, 31, 50, "B"),
]


@pytest.fixture
def bank(spark):
    cards = [(40, 20, "gold", D(1998, 2, 28)), (41, 22, "junior", D(1999, 5, 1))]
    return tables(spark, loans=LOANS, disp=DISP, clients=CLIENTS, districts=DISTRICTS, cards=cards)


def test_a_loan_back_in_order_is_no_longer_watched(bank):
    got = {r.client_id: (r.borrower_tier, r.loans, r.borrowed) for r in risk.client_segments(bank).collect()}
    assert got == {10: ("good", 1, 100), 11: ("bad", 2, 350), 12: ("none", 0, 0)}


def test_known_card_expiries(bank):
    got = sorted((r.client_id, r.card_id, r.expiration_date, r.client_region) for r in card_expirations(bank).collect())
    assert got == [(10, 40, D(2001, 2, 28), "Hills"), (12, 41, D(2002, 5, 1), "Plains ")]


def test_clients_born_after(bank):
    assert [r.client_id for r in screening.clients_born_after(bank).collect()] == [12]
