"""Small hand-made documents with every oddity the operators promise to handle."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

LONG_LINE = "the quick brown fox jumps over the lazy dog near the river bank today"

#: (doc_id, text): made up for the tests.
TEXTS = [
    (1, f"{LONG_LINE}\nfirst tail"),
    (2, f"  {LONG_LINE.upper()}\t\nsecond tail\n"),
    (3, f"third head\n{LONG_LINE}\n{LONG_LINE} "),
    (3, f"third head\n{LONG_LINE}\n{LONG_LINE} "),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "Élan ÉLAN élan"),
    (8, f"{LONG_LINE}\nfirst  tail"),
    (9, f"{LONG_LINE}  first tail"),
    (None, f"{LONG_LINE}\nno id"),
    (10, "word " * 30_000),
    (11, "x" * 50_000),
    (12, "one two three"),
    (12, "another text under a repeated id"),
]


def documents(spark: SparkSession, texts=TEXTS, extra: str = "") -> DataFrame:
    """The documents table; ``extra`` adds string columns of the given comma-separated names."""
    rows = [(i, t, "en" if n % 3 else None, f"s{n % 2}" if n % 5 else None, None) for n, (i, t) in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    for name in filter(None, extra.split(",")):
        df = df.selectExpr("*", f"'given' as `{name}`")
    return df
