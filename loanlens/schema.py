"""Declared schemas of the raw bank tables.

Ids are 64-bit integers, amounts are whole units, instalments carry two
decimals, and ``loaded_at`` is a timestamp without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

DISTRICT = T.StructType(
    [
        T.StructField("district_id", T.LongType()),
        T.StructField("A2", T.StringType()),
        T.StructField("A3", T.StringType()),
    ]
)

BANK_ACCOUNT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("district_id", T.LongType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("opened", T.DateType()),
    ]
)

BANK_CLIENT = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("district_id", T.LongType()),
    ]
)

DISP = T.StructType(
    [
        T.StructField("disp_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

LOAN = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.LongType()),
        T.StructField("payments", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CARD = T.StructType(
    [
        T.StructField("card_id", T.LongType()),
        T.StructField("disp_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("issued", T.DateType()),
    ]
)

# Account transactions; read by the ledger reports only.
TRANS = T.StructType(
    [
        T.StructField("trans_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("loan_id", T.LongType()),
    ]
)

# Yearly indicators per district; read by the comparison with repayment only.
DISTRICT_ECONOMY = T.StructType(
    [
        T.StructField("district_id", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("population", T.LongType()),
        T.StructField("unemployment", T.DecimalType(5, 2)),
        T.StructField("average_salary", T.LongType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "district": DISTRICT,
    "bank_account": BANK_ACCOUNT,
    "bank_client": BANK_CLIENT,
    "disp": DISP,
    "loan": LOAN,
    "card": CARD,
}

# Loan status codes: A finished and repaid, B finished and not repaid,
# C running and paying, D running and in debt.
REPAID_STATUSES = ("A", "C")
NOT_REPAID_STATUSES = ("B", "D")
KNOWN_STATUSES = ("A", "B", "C", "D")

# Holder type of the account owner in disp; the other type is DISPONENT.
OWNER = "OWNER"
