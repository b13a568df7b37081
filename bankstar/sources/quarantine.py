"""Loading of CSV deliveries that hold broken records.

A record with fewer or more fields than its file's header would shift or lose values. Such
records are set aside with their raw text; all others are loaded with their declared types.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.sources.bank import to_declared
from bankstar.sources.folder import csv_tables

RAW = "_raw_record"
QUARANTINE = "table_name string, row_id long, n_fields int, raw_text string, file_name string"
COUNTS = "table_name string, file_name string, n_loaded long, n_broken long"


def field_count(record: Column | str, sep: str = ";") -> Column:
    """Fields of a raw CSV record; separators within quotes don't count."""
    open_text = F.regexp_replace(record, '"[^"]*"', "")  # a doubled quote closes and opens again
    return (F.length(open_text) - F.length(F.replace(open_text, F.lit(sep), F.lit(""))) + 1).cast("int")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a CSV file, or folder of such files, as text columns, with ``file_name`` and
    ``RAW``, the raw text of a record with too few or too many fields and null in others."""
    options = dict(sep=";", header=True, quote='"', escape='"', multiLine=True)
    columns = spark.read.options(**options).csv(path).columns
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in [*columns, RAW])
    rows = spark.read.options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW).schema(schema).csv(path)
    return rows.withColumn("file_name", F.col("_metadata.file_name"))


def load_with_quarantine(spark: SparkSession, folder: str, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Loads every CSV table of ``folder``; returns the broken records and the counts per file.

    Below ``output_dir``: ``tables/<name>`` with the sound records in their declared types,
    ``quarantine`` (QUARANTINE) with the broken ones, and ``counts`` (COUNTS). ``row_id`` is the
    first field, null if that is no whole number. Fields are separated by ';' and matched to
    columns by the header; empty fields are fields, and become null. Quoted fields may hold
    separators and line breaks, so one file is read by one task: deliver a large table as a
    folder ``<name>.csv`` of many files.
    """
    broken, counts = [], []
    for name, path in csv_tables(spark, folder).items():
        rows = read_records(spark, path).persist(StorageLevel.DISK_ONLY)  # parsed once, used three times
        sound = rows.where(F.col(RAW).isNull()).drop(RAW, "file_name")
        to_declared(sound, name).write.mode("overwrite").parquet(f"{output_dir}/tables/{name}")
        first = F.col(f"`{rows.columns[0]}`")
        rows.where(F.col(RAW).isNotNull()).select(
            F.lit(name).alias("table_name"), first.try_cast("long").alias("row_id"),
            field_count(RAW).alias("n_fields"), F.col(RAW).alias("raw_text"), "file_name") \
            .write.mode("overwrite").parquet(f"{output_dir}/quarantine/{name}")
        rows.groupBy("file_name").agg(F.count_if(F.col(RAW).isNull()).alias("n_loaded"),
                                      F.count_if(F.col(RAW).isNotNull()).alias("n_broken")) \
            .select(F.lit(name).alias("table_name"), "file_name", "n_loaded", "n_broken") \
            .write.mode("overwrite").parquet(f"{output_dir}/counts/{name}")
        rows.unpersist()
        broken.append(spark.read.schema(QUARANTINE).parquet(f"{output_dir}/quarantine/{name}"))
        counts.append(spark.read.schema(COUNTS).parquet(f"{output_dir}/counts/{name}"))
    return (reduce(DataFrame.unionByName, broken, spark.createDataFrame([], QUARANTINE)),
            reduce(DataFrame.unionByName, counts, spark.createDataFrame([], COUNTS)))
