"""Streaming jobs over the loan and card feeds.

Files arriving in a landing folder are read as a stream with the declared
schema.  Every job keeps its progress (and, for aggregations, its state) in a
checkpoint folder, so a stopped or failed query restarts where it left off:
the Parquet file sink commits each micro-batch exactly once, and the
``foreachBatch`` sinks below are idempotent (re-running a batch rewrites the
same result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.dates import add_years
from loanlens.operators.relations import card_holders, holders, repaid
from loanlens.plans.snapshots import LOAN_COLUMNS, upsert_loans
from loanlens.schema import LOAN
from loanlens.sources.tables import BankTables
from loanlens.sources.versions import newest_version, path_exists, read_version, write_version

DISTRICT_TOTALS = "district_id BIGINT, district_name STRING, loan_count BIGINT, loan_saldo BIGINT, batch BIGINT"
LATE_TOTALS = "loan_year INT, loan_month INT, loan_count BIGINT, loan_sum BIGINT, batch BIGINT"


def read_feed(spark: SparkSession, landing: str, schema=LOAN, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``landing``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "0 seconds")


def start_loan_dedup(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Deliver each distinct loan row once to the Parquet folder ``output``.

    Rows equal in (loan_id, loaded_at) are copies.  By default every key is
    remembered, so a row is delivered however late its file arrives.  A feed
    known to be in order may set ``lateness``: keys older than that are then forgotten,
    which bounds the state, and **rows older than that are dropped**.
    """
    if lateness is None:
        deduped = stream.dropDuplicates(["loan_id", "loaded_at"])
    else:  # a watermark needs a time-zone-aware timestamp
        deduped = (
            stream.withColumn("_event_time", F.col("loaded_at").cast("timestamp"))
            .withWatermark("_event_time", lateness)
            .dropDuplicates(["loan_id", "loaded_at", "_event_time"])
        )
    writer = (
        deduped.select(*LOAN_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _trigger(writer, available_now, interval).start()


def _check_owner(spark: SparkSession, results: str, checkpoint: str) -> None:
    """Totals that note their last batch only make sense with the checkpoint that numbers the batches."""
    if newest_version(spark, results) and not path_exists(spark, checkpoint):
        raise ValueError(f"{results} holds the totals of another checkpoint")


def _replace_results(path: str):
    """A foreachBatch sink that makes each batch's complete result the results table's next version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, path)

    return write


def start_monthly_totals(stream: DataFrame, results: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running loan count and amount per grant month; late rows included, nothing dropped.

    The state holds one row per month, so the complete result is small and
    each batch writes it as the results' next version.
    """
    totals = stream.groupBy(F.year("date").alias("loan_year"), F.month("date").alias("loan_month")).agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("amount").alias("loan_sum")
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_results(results))
    )
    return _trigger(writer, available_now, None).start()


def owner_districts(t: BankTables) -> DataFrame:
    """Static lookup: one row per (account, owner link) with the owner's home district and its name."""
    owners = holders(t.disp, t.client, owners_only=True, client_cols=["district_id"])
    return owners.join(t.district.select("district_id", F.col("A2").alias("district_name")), "district_id").select(
        "account_id", "district_id", "district_name"
    )


def start_repaid_by_district(
    stream: DataFrame, t: BankTables, results: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Repaid loan count and amount per owner's home district, maintained as loans stream in.

    Each batch is summed per account, so an account with a large share of the feed is one row when it meets
    its owners' districts, and only the batch's own accounts are joined.  The sums are added to the district
    totals, which also note the batch: one that is replayed after a restart is not added twice.

    The results belong to one checkpoint; starting a new one on them is an error.
    """
    _check_owner(stream.sparkSession, results, checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        before = read_version(batch.sparkSession, results, DISTRICT_TOTALS)
        known = before.agg(F.max("batch").alias("batch")).first()["batch"]
        if known is not None and known >= batch_id:
            return
        accounts = repaid(batch).groupBy("account_id").agg(F.count(F.lit(1)).alias("loan_count"), F.sum("amount").alias("loan_saldo"))
        sums = accounts.join(owner_districts(t), "account_id").drop("account_id")
        totals = before.drop("batch").unionByName(sums).groupBy("district_id", "district_name").agg(
            F.sum("loan_count").alias("loan_count"), F.sum("loan_saldo").alias("loan_saldo")
        )
        write_version(totals.withColumn("batch", F.lit(batch_id).cast("long")), results)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _trigger(writer, available_now, None).start()


def start_current_status(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a current-loan table at ``target`` up to date: the newest row per loan wins.

    Each batch is added beside the stored rows; a stored row
    is replaced only by a greater ``loaded_at``, so replaying a batch after a
    restart changes nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_loans(batch.sparkSession, target, batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, available_now, None).start()


def start_card_expirations(
    stream: DataFrame, t: BankTables, output: str, checkpoint: str, valid_years: int = 3, available_now: bool = True
) -> StreamingQuery:
    """Expiry rows for newly issued cards, enriched from the static holder tables, appended to ``output``."""
    rows = card_holders(stream, t.disp, t.client, t.district).select(
        "client_id",
        "card_id",
        add_years("issued", valid_years).alias("expiration_date"),
        F.col("A3").alias("client_region"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _trigger(writer, available_now, None).start()


def start_monthly_totals_with_lateness(
    stream: DataFrame, results: str, checkpoint: str, lateness: str = "62 days", available_now: bool = True
) -> StreamingQuery:
    """Monthly loan totals with a lateness bound on the grant date; rows arriving too late are dropped.

    A row is too late when the newest grant month of the batches before is more
    than ``lateness`` ahead of its own month.  Spark's built-in watermark may
    still count such rows, so each batch is summed per month and then added to the small results
    table, which also notes the batch: one that is replayed after a restart is
    not added twice.  Rows without a grant date are left out.

    The results belong to one checkpoint; starting a new one on them is an error.
    """
    _check_owner(stream.sparkSession, results, checkpoint)
    keys = ["loan_year", "loan_month"]

    def add(batch: DataFrame, batch_id: int) -> None:
        before = read_version(batch.sparkSession, results, LATE_TOTALS)
        month = F.make_date("loan_year", "loan_month", F.lit(1))
        known = before.agg(F.max("batch").alias("batch"), F.max(month).alias("month")).first()
        if known["batch"] is not None and known["batch"] >= batch_id:
            return
        rows = batch.where("date is not null")
        if known["month"]:
            oldest = F.lit(known["month"]).cast("timestamp") - F.expr(f"interval {lateness}")
            rows = rows.where(F.trunc("date", "month").cast("timestamp") >= oldest)
        sums = rows.groupBy(F.year("date").alias("loan_year"), F.month("date").alias("loan_month")).agg(
            F.count(F.lit(1)).alias("loan_count"), F.sum("amount").alias("loan_sum")
        )
        totals = before.drop("batch").unionByName(sums).groupBy(*keys).agg(
            F.sum("loan_count").alias("loan_count"), F.sum("loan_sum").alias("loan_sum")
        )
        write_version(totals.withColumn("batch", F.lit(batch_id).cast("long")), results)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _trigger(writer, available_now, None).start()


def read_results(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an output folder that one of the jobs above appends to."""
    return spark.read.schema(schema).parquet(path)


def read_totals(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the latest totals that one of the jobs above keeps up to date."""
    return read_version(spark, path, schema)
