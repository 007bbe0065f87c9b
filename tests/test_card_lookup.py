"""How much of the card table a search has to read."""

import datetime
import glob
import os

import pyarrow.parquet as pq

from loanlens.plans import card_lookup
from loanlens.sources.tables import load_tables

from .tables import tables


def read_share(path, column, low, high):
    """Share of the files whose lowest and highest values leave room for a value from low to high."""
    files = glob.glob(f"{path}/version-1/*.parquet")
    stats = [pq.ParquetFile(f).metadata for f in files]
    at = stats[0].schema.to_arrow_schema().names.index(column)
    columns = [s.row_group(0).column(at).statistics for s in stats]
    return sum(c.has_min_max and c.min <= high and c.max >= low for c in columns) / len(files)


def test_a_search_on_either_column_skips_most_files(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(card_lookup, "CARDS_PER_FILE", 150)
    bank = load_tables(spark, os.path.join(data_root, "sf0.01"))
    table = card_lookup.card_lookup_table(bank, str(tmp_path / "cards"))
    assert len(table.inputFiles()) > 40
    for year in range(1994, 2000):
        day = datetime.date(year, 5, 1)
        assert read_share(str(tmp_path / "cards"), "issued", day, day + datetime.timedelta(6)) < 0.35
    districts = [r.district_id for r in bank.district.select("district_id").collect()]
    shares = [read_share(str(tmp_path / "cards"), "district_id", d, d) for d in districts]
    assert sum(shares) / len(shares) < 0.25


def test_no_cards(spark, tmp_path):
    assert card_lookup.card_lookup_table(tables(spark), str(tmp_path / "cards")).count() == 0
