"""Streaming jobs over a folder into which transaction files keep arriving.

Both jobs read the folder with the file source (each new file is processed
once, progress is recorded in the checkpoint), drop re-delivered copies with
streaming de-duplication on ``trans_id`` (rows equal in trans_id are copies of
one another), and join the account-grain tables as static data. Neither uses
a watermark: a late row, older than anything seen before, is still counted.
The price is that the de-duplication state keeps every transaction id; it is
kept in the RocksDB state store, on local disk of the executors and in the
checkpoint, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankstar.functions.dates import parse_date_key
from bankstar.operators import star
from bankstar.plans.sql_common import pd as _pd, with_ctes as _with
from bankstar.sources.schemas import declared_schema

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trans_stream(spark: SparkSession, trans_dir: str, files_per_trigger: int | None) -> DataFrame:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(declared_schema("trans"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(trans_dir).select(*star.TRANS_COLUMNS)
    return stream.dropDuplicates(["trans_id"])


def start_fact_stream(spark: SparkSession, trans_dir: str, bridge: DataFrame, output: str,
                      checkpoint: str, files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Enrich arriving transactions like the fact table and append them to ``output``.

    ``bridge`` is the account bridge as a static table (store it first so that
    each micro-batch reads it instead of recomputing it). The parquet sink
    appends one set of files per micro-batch and, with the checkpoint, writes
    each batch exactly once across restarts.
    """
    facts = (_trans_stream(spark, trans_dir, files_per_trigger)
             .join(bridge, "account_id")
             .select(*star.TRANS_COLUMNS, *star.BRIDGE_COLUMNS))
    writer = (facts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def district_profile(account: DataFrame, district: DataFrame) -> DataFrame:
    """Accounts whose district is known, with the district name (A2)."""
    names = district.select(F.col("A1").alias("district_id"), F.col("A2").alias("district_name"))
    return account.select("account_id", "district_id").join(names, "district_id").select(
        "account_id", "district_name")


def start_district_month_stream(spark: SparkSession, trans_dir: str, accounts: DataFrame,
                                output: str, checkpoint: str,
                                files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Maintain turnover and transaction count per (district name, year, month).

    ``accounts`` is :func:`district_profile`. The aggregate state holds one row
    per district and month; each micro-batch emits the full, small result and
    replaces the stored table with it, so a repeated batch writes the same
    table again.
    """
    rows = (_trans_stream(spark, trans_dir, files_per_trigger)
            .join(accounts, "account_id")
            .withColumn("day", parse_date_key("date"))
            .where(F.col("day").isNotNull()))
    agg = (rows.groupBy("district_name", F.year("day").alias("year"),
                        F.month("day").alias("month"))
           .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("turnover"),
                F.count(F.lit(1)).alias("n_trans")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# --- reference SQL (DuckDB, over the source tables as views) ----------------

TRANS_STREAM_FACTS_SQL = _with("SELECT * FROM fact_trans")
TRANS_STREAM_DISTRICT_MONTH_SQL = _with(f"""
SELECT d.A2 AS district_name, CAST(year({_pd('t.date')}) AS INTEGER) AS year,
       CAST(month({_pd('t.date')}) AS INTEGER) AS month,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38,2)) AS turnover, count(*) AS n_trans
FROM dtrans t JOIN account a ON a.account_id = t.account_id JOIN district d ON d.A1 = a.district_id
WHERE {_pd('t.date')} IS NOT NULL GROUP BY 1, 2, 3""")
