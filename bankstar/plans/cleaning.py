"""Cleaning of the raw bank tables: one spelling per category, faulty rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.functions.dates import parse_date_key
from bankstar.operators.joins import hot_keys, salted_join
from bankstar.plans.sql_common import pd as _pd
from bankstar.session import checkpoint_root, fresh_work_path
from bankstar.sources import BankSource

# Columns that hold a category, whose spelling may vary between deliveries.
CATEGORIES = {"account": ["frequency"], "card": ["type"], "standing_order": ["k_symbol"], "trans": ["k_symbol"]}
# What each table's rows refer to: the column, the table that must know it, and the reason given if not.
REFERENCES = {
    "account": [], "client": [],
    "disp": [("account_id", "account", "account"), ("client_id", "client", "client")],
    "card": [("disp_id", "disp", "disposition")],
    "loan": [("account_id", "account", "account")],
    "standing_order": [("account_id", "account", "account")],
    "trans": [("account_id", "account", "account")],
}
DATED = ("loan", "trans")


def one_spelling(text: Column) -> Column:
    """Lower case without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"^\s+|\s+\z", "")), F.lit(""))


def with_reasons(rows: DataFrame, name: str, clean: dict[str, DataFrame]) -> DataFrame:
    """The distinct ``rows`` with ``reasons``, the list of what is wrong with each.

    Copies are dropped where the first reference is looked up, so that rows are shuffled once for both.
    """
    columns, faults = rows.columns, []
    if not REFERENCES[name]:
        rows = rows.distinct()
    for column, target, reason in REFERENCES[name]:
        known = clean[target].select(column).distinct().withColumn(f"_known_{column}", F.lit(True))
        rows = salted_join(rows, known, column, "left", hot=hot_keys(rows.select(column), column),
                           id_column=None if faults else columns)
        faults.append(F.when(F.col(f"_known_{column}").isNull(), F.lit(reason)))
    if name in DATED:
        faults.append(F.when(parse_date_key("date").isNull(), F.lit("date")))
    reasons = F.array_compact(F.array(*faults)) if faults else F.array().cast("array<string>")
    return rows.select(*columns, reasons.alias("reasons"))


def source_clean(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes clean copies of the bank's tables and returns why rows were rejected.

    Identical rows count once, categories get one spelling. A row that refers to an
    unknown account, client or disposition, or whose date is no real day, goes to
    quarantine with all its columns and its ``reasons``. The clean tables, at
    ``output_dir/clean/<table>.parquet``, can be cleaned again without any change; the
    quarantine is ``output_dir/rejected/<table>.parquet``. Earlier output is replaced.
    The result has one row per rejected row and reason: table_name, row_id, reason.
    """
    checkpoint_root(spark)
    out = output_dir.rstrip("/") if output_dir else fresh_work_path(spark, "source_clean")
    checks = fresh_work_path(spark, "source_clean_checks")
    source = BankSource(spark, source_dir).require(*REFERENCES)
    clean: dict[str, DataFrame] = {}
    reports = []
    for name in REFERENCES:
        rows = source.table(name)
        rows = rows.withColumns({c: one_spelling(F.col(c)) for c in CATEGORIES.get(name, [])})
        # Stored in columns, which takes a fraction of the space of a checkpoint's rows.
        with_reasons(rows, name, clean).write.parquet(f"{checks}/{name}")
        checked = spark.read.parquet(f"{checks}/{name}")
        paths = {kind: f"{out}/{kind}/{name}.parquet" for kind in ("clean", "rejected")}
        faultless = F.size("reasons") == 0
        checked.where(faultless).drop("reasons").write.mode("overwrite").parquet(paths["clean"])
        checked.where(~faultless).write.mode("overwrite").parquet(paths["rejected"])
        clean[name] = spark.read.schema(rows.schema).parquet(paths["clean"])
        rejected = spark.read.schema(checked.schema).parquet(paths["rejected"])
        reports.append(rejected.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_id"),
                                       F.explode("reasons").alias("reason")))
    return reduce(DataFrame.unionByName, reports)


def _unknown(table: str, row_id: str, column: str, target: str, reason: str) -> str:
    return (f"SELECT '{table}' AS table_name, {row_id} AS row_id, '{reason}' AS reason "
            f"FROM (SELECT DISTINCT * FROM {table}) x "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target} y WHERE y.{column} = x.{column})")


def _undated(table: str, row_id: str) -> str:
    return (f"SELECT '{table}', {row_id}, 'date' FROM (SELECT DISTINCT * FROM {table}) "
            f"WHERE {_pd('date')} IS NULL")


SOURCE_CLEAN_SQL = """
WITH good_disp AS (SELECT * FROM disp d
                   WHERE EXISTS (SELECT 1 FROM account a WHERE a.account_id = d.account_id)
                   AND EXISTS (SELECT 1 FROM client c WHERE c.client_id = d.client_id))
""" + "\nUNION ALL ".join([
    _unknown("disp", "disp_id", "account_id", "account", "account"),
    _unknown("disp", "disp_id", "client_id", "client", "client"),
    _unknown("card", "card_id", "disp_id", "good_disp", "disposition"),
    _unknown("loan", "loan_id", "account_id", "account", "account"),
    _unknown("standing_order", "order_id", "account_id", "account", "account"),
    _unknown("trans", "trans_id", "account_id", "account", "account"),
    _undated("loan", "loan_id"), _undated("trans", "trans_id")])
