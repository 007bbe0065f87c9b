"""Typed reads of the six raw bank tables.

Each table is read with its declared schema (never an inferred one).  Before
the read, the stored schema is compared with the declared one: a missing
column, or a stored type that cannot be widened to the declared type without
loss, stops the job with an error that names the table.  Only the Parquet
footer is read for that check, so it costs no scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.schema import TABLE_SCHEMAS

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def _widens(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every stored value reads exactly as the declared type."""
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (
                stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale
            )
        if type(stored) in _INTEGRAL_WIDTH:
            digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INTEGRAL_WIDTH[type(stored)]]
            return digits <= declared.precision - declared.scale
    if isinstance(declared, T.TimestampNTZType) and isinstance(stored, T.DateType):
        return True
    if isinstance(declared, T.StringType) and isinstance(stored, (T.StringType, T.VarcharType, T.CharType)):
        return True
    return False


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` naming the table if ``stored`` cannot be read as ``declared``."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _widens(fields[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table as its declared schema, rows unchanged.

    The projection is a plain select of casts (identity casts vanish), so
    filters and column pruning still reach the Parquet scan.
    """
    declared = schema or TABLE_SCHEMAS[name]
    raw = spark.read.parquet(path)
    check_schema(name, raw.schema, declared)
    stored = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in declared.fields:
        col = F.col(field.name)
        if stored[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return raw.select(*cols)


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


class BankTables:
    """The six bank tables as typed DataFrames.

    A table is opened (its schema checked) the first time a report asks for
    it, and every table is a lazy scan, so a report only touches the tables
    and columns it uses.  ``readers`` maps each attribute to a function that
    returns the typed DataFrame.
    """

    ATTRIBUTES = {
        "district": "district",
        "account": "bank_account",
        "client": "bank_client",
        "disp": "disp",
        "loan": "loan",
        "card": "card",
    }

    def __init__(self, readers: dict[str, Callable[[], DataFrame]]):
        self._readers = readers
        self._frames: dict[str, DataFrame] = {}

    def _get(self, attribute: str) -> DataFrame:
        if attribute not in self._frames:
            self._frames[attribute] = self._readers[attribute]()
        return self._frames[attribute]

    @classmethod
    def of(cls, **frames: DataFrame) -> "BankTables":
        """Wrap DataFrames already in hand (for example built in a test)."""
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    @property
    def district(self) -> DataFrame:
        return self._get("district")

    @property
    def account(self) -> DataFrame:
        return self._get("account")

    @property
    def client(self) -> DataFrame:
        return self._get("client")

    @property
    def disp(self) -> DataFrame:
        return self._get("disp")

    @property
    def loan(self) -> DataFrame:
        return self._get("loan")

    @property
    def card(self) -> DataFrame:
        return self._get("card")


def load_tables(spark: SparkSession, source: str) -> BankTables:
    """The six tables stored as ``<source>/<name>.parquet``, each opened when first used."""
    return BankTables(
        {
            attribute: (lambda name=name: read_table(spark, table_path(source, name), name))
            for attribute, name in BankTables.ATTRIBUTES.items()
        }
    )


def tables_from_catalog(spark: SparkSession, database: str) -> BankTables:
    """Read the six tables from a catalog namespace, checked against their schemas."""

    def read(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        check_schema(name, df.schema, TABLE_SCHEMAS[name])
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields]
        )

    return BankTables(
        {attribute: (lambda name=name: read(name)) for attribute, name in BankTables.ATTRIBUTES.items()}
    )
