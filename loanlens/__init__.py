"""Retail-bank loan and card analytics on Spark.

The library reads six raw bank extracts (district, bank_account, bank_client,
disp, loan and card), and builds reports, data-quality checks, refreshable
report tables and streaming jobs from them.  Every report is a function from
DataFrames to a DataFrame; every runnable job in :mod:`loanlens.jobs` takes a
SparkSession and the folder that holds the tables.
"""

from loanlens.sources.tables import BankTables, load_tables

__all__ = ["BankTables", "load_tables"]
