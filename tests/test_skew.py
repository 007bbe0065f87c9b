from pyspark.sql import functions as F

from loanlens.operators.skew import heavy_keys, spread_left_join

from .conftest import rows_of


def test_heavy_keys_are_split_and_no_row_is_lost_or_repeated(spark):
    rows = spark.range(5000).select(F.col("id").alias("row"), F.when(F.col("id") % 3 > 0, F.lit(7)).when(F.col("id") > 9, F.col("id")).alias("key"))
    lookup = spark.createDataFrame([(7, "hot"), (12, "rare"), (1, "unused"), (None, "none")], "key long, name string")
    heavy = heavy_keys(rows, "key")
    assert [r.key for r in heavy.collect()] == [7]
    got = spread_left_join(rows, lookup, "key", "row", heavy)
    assert got.columns == ["key", "row", "name"]
    assert rows_of(got) == rows_of(rows.join(lookup, "key", "left").select(got.columns))


def test_rows_of_one_heavy_key_land_in_many_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(8000).select(F.col("id").alias("row"), F.lit(7).alias("key"))
        lookup = spark.createDataFrame([(7, "hot")], "key int, name string")
        got = spread_left_join(rows, lookup, "key", "row", heavy_keys(rows, "key"))
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 8000 and len(sizes) == 4 and max(sizes) < 4000
