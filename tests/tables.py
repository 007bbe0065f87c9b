"""Small hand-built bank tables for tests."""

import datetime
from decimal import Decimal

from loanlens.schema import BANK_ACCOUNT, BANK_CLIENT, CARD, DISP, DISTRICT, LOAN
from loanlens.sources.tables import BankTables

D = datetime.date
T0 = datetime.datetime(2000, 1, 1, 12, 0, 0)


def loan(loan_id, account_id, amount, status="A", date=D(1995, 1, 15), payments=None, loaded_at=T0):
    pay = Decimal(payments).quantize(Decimal("0.01")) if payments is not None else None
    return (loan_id, account_id, date, amount, pay, status, loaded_at)


def tables(spark, loans=(), disp=(), clients=(), districts=(), accounts=(), cards=()):
    """BankTables over the given rows; missing tables are empty."""
    return BankTables.of(
        district=spark.createDataFrame(list(districts), DISTRICT),
        account=spark.createDataFrame(list(accounts), BANK_ACCOUNT),
        client=spark.createDataFrame(list(clients), BANK_CLIENT),
        disp=spark.createDataFrame(list(disp), DISP),
        loan=spark.createDataFrame(list(loans), LOAN),
        card=spark.createDataFrame(list(cards), CARD),
    )
