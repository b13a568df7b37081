"""Different active clients in every cell of the turnover cube, kept current by deliveries.

A distinct count cannot be added up, so each cell keeps a sketch of its clients. Sketches of
different deliveries, or of different cells, merge into that of all their clients. Each
delivery's sketches are stored in a folder of their own; taking a delivery in again replaces
them, and earlier transactions are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.operators import star
from bankstar.plans.context import StarInputs
from bankstar.plans.reports import cube_accounts
from bankstar.session import fresh_work_path

CELL = ["year", "region", "frequency", "has_loan"]
# 2^14 registers: a standard error of 0.8%, at most 16 KB for each cell.
SKETCH_SIZE = 14


def add_delivery(trans: DataFrame, accounts: DataFrame, state: str, delivery: str) -> None:
    """Stores the sketches of one delivery of trans rows below the folder ``state``.

    ``accounts`` is the result of :func:`cube_accounts`. Rows are reduced to one for each
    account and year before they are joined.
    """
    active = star.with_valid_day(trans.select("account_id", "date")).select("account_id", "year").distinct()
    (active.join(accounts, "account_id").groupBy(*CELL)
     .agg(F.hll_sketch_agg("client_id", F.lit(SKETCH_SIZE)).alias("clients"))
     .write.mode("overwrite").parquet(f"{state}/delivery={delivery}"))


def clients_cube(spark: SparkSession, state: str) -> DataFrame:
    """Estimated number of different clients for every cell and subtotal of all deliveries."""
    cells = spark.read.parquet(state).drop("delivery")
    return cells.cube(*CELL).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"))


def active_clients_cube(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """The cube over all transactions of a folder, taken in as one delivery."""
    ctx = StarInputs(spark, source_dir)
    state = state or fresh_work_path(spark, "active_clients")
    add_delivery(ctx.source.trans, cube_accounts(ctx), state, "all")
    return clients_cube(spark, state)
