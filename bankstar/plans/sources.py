"""Source jobs: typed loading, profiling and preview of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bankstar.session import fresh_work_path
from bankstar.sources.bank import locate_table, read_stored, typed_columns
from bankstar.sources.schemas import SOURCE_TABLES

LOAD_SCHEMA = ("table_name string, rows_read long, rows_loaded long, rows_repeated long, "
               "bad_values long")


def source_load(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Read each source table with declared types, drop identical copies, store it.

    Columns are matched by name and extra columns pass through. For each table
    one row reports the stored rows, the rows kept after removing identical
    copies, the copies removed and the cells that could not take their
    declared type (and became null). A missing or unreadable table is reported
    with zero rows and does not stop the others. Typed tables are written to
    ``output_dir/<table>``, replacing earlier output.
    """
    out = output_dir.rstrip("/") if output_dir else fresh_work_path(spark, "source_load")
    report = []
    for name in tables:
        if locate_table(spark, source_dir, name) is None:
            report.append((name, 0, 0, 0, 0))
            continue
        try:
            stored = read_stored(spark, source_dir, name)
            cols = typed_columns(stored, name)
            stats = stored.select(*[F.col(f"`{n}`") for n in stored.columns],
                                  *[c.alias(f"_typed_{i}") for i, (_, c, conv) in enumerate(cols)
                                    if conv])
            conv_names = [n for n, _, conv in cols if conv]
            bad = [F.count(F.when(F.col(f"`{n}`").isNotNull()
                                  & F.col(f"_typed_{i}").isNull(), 1))
                   for i, (n, _, conv) in enumerate(cols) if conv]
            row = stats.agg(F.count(F.lit(1)).alias("n"), *bad).first()
        except Exception:
            # An unreadable table is reported with zero rows; the others still load.
            report.append((name, 0, 0, 0, 0))
            continue
        n_bad = sum(row[i] for i in range(1, len(conv_names) + 1))
        path = f"{out}/{name}"
        loaded = stored.dropDuplicates().select(*[c for _, c, _ in cols])
        loaded.write.mode("overwrite").parquet(path)
        n_loaded = spark.read.schema(loaded.schema).parquet(path).count()
        report.append((name, row[0], n_loaded, row[0] - n_loaded, n_bad))
    return spark.createDataFrame(report, LOAD_SCHEMA)


def table_profile(spark: SparkSession, source_dir: str,
                  tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Row count, column count and stored column names of every source table."""
    parts = None
    for name in tables:
        if locate_table(spark, source_dir, name) is None:
            continue
        stored = read_stored(spark, source_dir, name)
        part = stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(stored.columns)).alias("n_columns"),
            F.array(*[F.lit(c) for c in stored.columns]).alias("columns"))
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        return spark.createDataFrame(
            [], "table_name string, n_rows long, n_columns int, columns array<string>")
    return parts


def table_preview(spark: SparkSession, source_dir: str, n: int = 5,
                  tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """The ``n`` stored rows with the smallest first-column values of each table.

    A distributed top-k per table; each shown row becomes a JSON object with
    the stored column names as keys (nulls kept).
    """
    parts = None
    for name in tables:
        if locate_table(spark, source_dir, name) is None:
            continue
        stored = read_stored(spark, source_dir, name)
        first = stored.columns[0]
        top = stored.orderBy(F.col(f"`{first}`").asc_nulls_last()).limit(n)
        part = top.select(
            F.lit(name).alias("table_name"),
            F.row_number().over(Window.orderBy(F.col(f"`{first}`").asc_nulls_last()))
            .cast("int").alias("pos"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in stored.columns]),
                      {"ignoreNullFields": "false"}).alias("row_json"))
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        return spark.createDataFrame([], "table_name string, pos int, row_json string")
    return parts


# --- reference SQL (DuckDB, over the source tables as views) ----------------

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns, "
    f"(SELECT list(column_name) FROM (DESCRIBE {t})) AS columns"
    for t in SOURCE_TABLES)

_CONVERTED = {"district": ("A12", "A15")}
SOURCE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_loaded, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS rows_repeated, "
    + ("(SELECT count(*) FILTER (WHERE A12 IS NOT NULL AND try_cast(trim(A12) AS DOUBLE) IS NULL)"
       " + count(*) FILTER (WHERE A15 IS NOT NULL AND try_cast(trim(A15) AS INTEGER) IS NULL)"
       " FROM district)" if t == "district" else "0")
    + " AS bad_values"
    for t in SOURCE_TABLES)
