"""Readers for a folder of bank source tables.

A folder holds one dataset per table, either ``<name>.parquet`` (file or
folder) or a ``;``-separated ``<name>.csv`` with a header row. Columns are
matched by header name and cast to the declared type; a value that cannot take
its type (such as '?' in a numeric column) becomes null. Columns that are not
declared pass through unchanged after the declared ones.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankstar.sources.schemas import DECLARED, REQUIRED, SOURCE_TABLES


class MissingSourceError(ValueError):
    """A source table or one of its required columns is absent."""


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def locate_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str] | None:
    """(format, path) of table ``name`` in ``folder``, or None when absent."""
    base = folder.rstrip("/")
    for fmt, suffix in (("parquet", ".parquet"), ("csv", ".csv")):
        path = f"{base}/{name}{suffix}"
        if _fs_exists(spark, path):
            return fmt, path
    return None


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as stored: parquet with its own types, CSV as text columns."""
    found = locate_table(spark, folder, name)
    if found is None:
        raise MissingSourceError(f"source table '{name}' not found in {folder}")
    fmt, path = found
    if fmt == "parquet":
        return spark.read.parquet(path)
    return (spark.read.option("sep", ";").option("header", "true")
            .option("inferSchema", "false").option("mode", "PERMISSIVE").csv(path))


# What counts as a number in a text column; 'NaN', 'inf' or '12d' do not.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _typed(col_name: str, stored: T.DataType, declared: T.DataType) -> Column:
    """Cast one stored column to its declared type; failures become null."""
    c = F.col(f"`{col_name}`")
    if stored == declared:
        return c
    if isinstance(stored, T.StringType):
        c = F.trim(c)
        if isinstance(declared, T.NumericType):
            c = F.when(c.rlike(NUMBER), c)
    return c.try_cast(declared)


def typed_columns(stored: DataFrame, table: str) -> list[tuple[str, Column, bool]]:
    """(name, typed column, needs conversion) for every column, declared ones first."""
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    out = []
    for name, dtype in DECLARED.get(table, []):
        if name in stored_types:
            src = stored_types[name]
            out.append((name, _typed(name, src, dtype).alias(name), src != dtype))
    declared_names = {n for n, _ in DECLARED.get(table, [])}
    for f in stored.schema.fields:
        if f.name not in declared_names:
            out.append((f.name, F.col(f"`{f.name}`"), False))
    return out


def to_declared(stored: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns of a stored table to their declared types."""
    return stored.select(*[c for _, c, _ in typed_columns(stored, table)])


def read_table(spark: SparkSession, folder: str, name: str,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one source table with declared types.

    ``columns`` restricts the result to the named columns (and checks that
    they exist); otherwise every stored column is returned.
    """
    stored = read_stored(spark, folder, name)
    present = set(stored.columns)
    wanted = columns if columns is not None else REQUIRED.get(name, ())
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingSourceError(
            f"source table '{name}' in {folder} lacks column(s): {', '.join(missing)}")
    typed = to_declared(stored, name)
    return typed.select(*columns) if columns is not None else typed


class BankSource:
    """The source tables of one folder, read lazily with declared types.

    ``require`` checks up front that tables and their required columns exist,
    so a job fails before it writes anything and names what is missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def require(self, *names: str) -> "BankSource":
        problems = []
        for name in names:
            try:
                self.table(name)
            except MissingSourceError as exc:
                problems.append(str(exc))
        if problems:
            raise MissingSourceError("; ".join(problems))
        return self

    @cached_property
    def available(self) -> tuple[str, ...]:
        return tuple(n for n in SOURCE_TABLES
                     if locate_table(self.spark, self.folder, n) is not None)
