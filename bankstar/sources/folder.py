"""Loading of whatever tables a folder of CSV files holds."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUFFIX = ".csv"
NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
PROFILE = "table_name string, pos int, column_name string, n_rows long, n_filled long, kind string"


def csv_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every CSV file, or folder of CSV parts, directly in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = {f.getPath().getName(): f.getPath().toString() for f in files}
    return {name[:-len(SUFFIX)]: found[name] for name in sorted(found) if name.endswith(SUFFIX)}


def load_folder(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Every table of a folder by its name, and the error of each file that can't be read.

    Files are separated by ';' and start with a header; all columns are text. Quoted
    fields may hold separators, doubled quotes and line breaks, so one file is read by one
    task: deliver a large table as a folder ``<name>.csv`` of many files.
    """
    tables, unreadable = {}, {}
    reader = spark.read.options(sep=";", header=True, quote='"', escape='"', multiLine=True)
    for name, path in csv_tables(spark, folder).items():
        try:
            tables[name] = reader.csv(path)
        except (PySparkException, Py4JJavaError) as error:
            unreadable[name] = str(error)
    return tables, unreadable


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """Per column of a table of text: its place, rows, filled fields, and 'number' or 'text'."""
    plain = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    counts = [F.count("*").alias("n")]
    for c in plain.columns:
        filled = F.length(c) > 0
        counts += [F.count_if(filled).alias(f"{c}_filled"),
                   F.count_if(filled & ~F.col(c).rlike(NUMERAL)).alias(f"{c}_text")]
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("pos"),
                     F.lit(column).alias("column_name"), F.col("n").alias("n_rows"),
                     F.col(f"c{i}_filled").alias("n_filled"),
                     F.when(F.col(f"c{i}_text") > 0, "text").otherwise("number").alias("kind"))
            for i, column in enumerate(table.columns)]
    return plain.agg(*counts).select(F.inline(F.array(*rows)))


def folder_profile(spark: SparkSession, folder: str, errors_path: str | None = None) -> DataFrame:
    """What each column of each readable table in ``folder`` holds; see ``column_profile``.

    Each table becomes a temporary view of its name. Files that can't be read are written to
    ``errors_path`` (table_name, error); without one, they raise an error after the others are
    loaded.
    """
    tables, unreadable = load_folder(spark, folder)
    for name, table in tables.items():
        table.createOrReplaceTempView(f"`{name}`")
    if errors_path:
        spark.createDataFrame(list(unreadable.items()), "table_name string, error string").write.mode(
            "overwrite").parquet(errors_path)
    elif unreadable:
        raise ValueError(f"unreadable: {unreadable}")
    profiles = [column_profile(name, table) for name, table in tables.items() if table.columns]
    return reduce(DataFrame.unionByName, profiles, spark.createDataFrame([], PROFILE))
