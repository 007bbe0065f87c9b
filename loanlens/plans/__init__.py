"""The reports: each takes :class:`loanlens.BankTables` and returns a DataFrame."""
