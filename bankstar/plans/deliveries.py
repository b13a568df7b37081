"""Keep a table current from deliveries of dated CSV files, reading only new or changed ones.

Below the table's folder, ``data/<delivery>`` holds the rows loaded from a delivery, one folder
for each file, and ``ledger/<number>`` the state after it: which files make up the table, with
their checksums and places. A ledger entry is written last and counts once it is complete. So
readers see the old table whole until then, also if a run stops, and a run started again
writes the same rows to the same place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.operators.joins import tasks_needed
from bankstar.plans.versions import complete_entries
from bankstar.sources.bank import to_declared
from bankstar.sources.folder import csv_tables

LEDGER = "file_name string, checksum string, n_rows long, place string"
REPORT = "file_name string, state string, rows_read long"


def ledger(spark: SparkSession, table: str) -> dict[str, tuple[str, int, str]]:
    """Checksum, rows and place of every file that makes up the published table."""
    numbers = complete_entries(spark, f"{table}/ledger")
    rows = spark.read.schema(LEDGER).parquet(f"{table}/ledger/{numbers[-1]}").collect() if numbers else []
    return {r["file_name"]: (r["checksum"], r["n_rows"], r["place"]) for r in rows}


def checksums(spark: SparkSession, files: dict[str, str]) -> dict[str, str]:
    """A checksum of each file's lines, whatever their order, so that it is computed in parallel."""
    if not files:
        return {}
    parts = [spark.read.text(path).select(F.lit(name).alias("name"), F.xxhash64("value").alias("h"), F.crc32(
        F.encode("value", "utf-8")).alias("c")) for name, path in files.items()]
    rows = reduce(DataFrame.union, parts).groupBy("name").agg(F.concat_ws(
        "-", F.count("*"), F.sum(F.col("h").cast("decimal(38,0)")), F.sum("c"))).collect()
    return dict(map(tuple, rows))


def _switch(spark: SparkSession, table: str, files: dict[str, tuple[str, int, str]]) -> None:
    """Makes ``files`` the published table."""
    entry = spark.createDataFrame([(file, *rest) for file, rest in files.items()], LEDGER)
    number = max([0, *complete_entries(spark, f"{table}/ledger")]) + 1
    entry.coalesce(1).write.mode("overwrite").parquet(f"{table}/ledger/{number}")


def load_delivery(spark: SparkSession, folder: str, table: str, name: str, delivery: str) -> DataFrame:
    """Takes the CSV files of ``folder`` into the table stored below ``table``.

    Files are told apart by name. One with the checksum of its last version is not loaded again, a
    changed one replaces its former rows. ``name`` is the source table whose declared types the
    columns take. Returns REPORT: each file's state ('new', 'same' or 'changed') and rows read.
    """
    files = csv_tables(spark, folder)
    known, sums = ledger(spark, table), checksums(spark, files)
    current, report = dict(known), []
    for file, path in files.items():
        if file in known and known[file][0] == sums.get(file, ""):
            report.append((f"{file}.csv", "same", 0))
            continue
        place = f"data/{delivery}/{file}"
        rows = to_declared(spark.read.options(sep=";", header=True, quote='"', escape='"').csv(path), name)
        rows.write.mode("overwrite").parquet(f"{table}/{place}")
        n_rows = spark.read.schema(rows.schema).parquet(f"{table}/{place}").count()
        report.append((f"{file}.csv", "changed" if file in known else "new", n_rows))
        current[file] = (sums.get(file, ""), n_rows, place)
    if current != known:
        _switch(spark, table, current)
    return spark.createDataFrame(report, REPORT)


def published(spark: SparkSession, table: str) -> DataFrame | None:
    """The distinct rows of the published table; None before the first delivery."""
    places = [f"{table}/{place}" for _, _, place in ledger(spark, table).values()]
    if not places:
        return None
    rows = spark.read.parquet(*places)
    n = tasks_needed(rows)  # with fewer rows in each task, these don't have to be spilled
    return (rows.repartition(n, *rows.columns) if n else rows).dropDuplicates()
