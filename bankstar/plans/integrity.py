"""Key coverage of the star: for each fact and dimension, how many fact rows
carry a null key and how many a key the dimension lacks.

Fact rows are never joined one by one: the distinct source rows are counted
per (account, date key), weighted by the bridge rows that repeat them, and
only those counts are checked against the dimension keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.operators.joins import tasks_needed
from bankstar.plans.context import StarInputs
from bankstar.plans.sql_common import with_ctes as _with

DIMENSIONS = (("dim_date", "date"), ("dim_district", "district_id"), ("dim_client", "client_id"),
              ("dim_card", "card_id"), ("dim_account", "account_id"))


def _weighted_keys(rows: DataFrame, bridge: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (bridge row, date key) with the number of fact rows it stands for.

    Many rows are dealt by account to ``tasks`` partitions, which count and join them.
    """
    if tasks:
        rows = rows.select("account_id", "date").repartition(tasks, "account_id")
    per_day = rows.groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("w"))
    return per_day.join(bridge, "account_id")


def _coverage(fact_name: str, keyed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    parts = None
    for dim_name, key in DIMENSIONS:
        dim_keys = dims[dim_name].select(F.col(key).alias("_k")).distinct().withColumn(
            "_hit", F.lit(True))
        if dim_name == "dim_date":
            dim_keys = F.broadcast(dim_keys)  # under 100 years of days
        per_key = keyed.groupBy(F.col(key).alias("_k")).agg(F.sum("w").alias("w"))
        part = (per_key.join(dim_keys, "_k", "left")
                .agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("n_rows"),
                     F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("w"))), F.lit(0))
                     .cast("long").alias("n_null"),
                     F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(),
                                             F.col("w"))), F.lit(0)).cast("long")
                     .alias("n_orphan"))
                .select(F.lit(fact_name).alias("fact"), F.lit(dim_name).alias("dimension"),
                        "n_rows", "n_null", "n_orphan"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def star_integrity_of(ctx: StarInputs) -> DataFrame:
    dims = {"dim_date": ctx.dim_date, "dim_district": ctx.dim_district,
            "dim_client": ctx.dim_client, "dim_card": ctx.dim_card,
            "dim_account": ctx.dim_account}
    trans = _weighted_keys(ctx.distinct_trans, ctx.bridge, tasks_needed(ctx.source.trans)).cache()
    loans = _weighted_keys(ctx.distinct_loan, ctx.bridge)
    return _coverage("fact_trans", trans, dims).unionByName(_coverage("fact_loan", loans, dims))


def star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, null keys and orphan keys for the ten fact-to-dimension links."""
    return star_integrity_of(StarInputs(spark, source_dir))


STAR_INTEGRITY_SQL = _with(" UNION ALL ".join(
    f"""SELECT '{fact}' AS fact, '{dim}' AS dimension, count(*) AS n_rows,
           count(*) FILTER (WHERE f.{key} IS NULL) AS n_null,
           count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN
                            (SELECT {key} FROM {src} WHERE {key} IS NOT NULL)) AS n_orphan
        FROM {fact} f"""
    for fact in ("fact_trans", "fact_loan")
    for dim, key, src in (("dim_date", "date", "dim_date"), ("dim_district", "district_id", "ddistrict"),
                          ("dim_client", "client_id", "client"), ("dim_card", "card_id", "dcard"),
                          ("dim_account", "account_id", "account"))))
