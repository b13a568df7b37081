"""What was known about an account when its loan was decided, and the risk of running loans."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstar.operators import star
from bankstar.plans.context import StarInputs
from bankstar.plans.sql_common import pd as _pd
from bankstar.session import checkpoint_root

MEASURES = ["n_trans", "credits", "debits", "avg_balance", "min_balance", "last_balance"]
TERMS = ["amount", "duration", "payments"]


def behaviour_before(trans: DataFrame, days: DataFrame) -> DataFrame:
    """What each account had done before each of ``days`` (account_id, day).

    Transactions are reduced to one row per account and day first, so the running
    window over an account is never longer than the calendar, however busy it is.
    """
    is_credit = F.coalesce(F.col("type") == "credit", F.lit(False))
    last = F.max(F.when(F.col("balance").isNotNull(), F.struct("trans_id", "balance")))["balance"]
    daily = star.with_valid_day(trans).groupBy("account_id", "day").agg(
        F.count("*").alias("n"), F.sum(F.when(is_credit, F.col("amount"))).alias("credit"),
        F.sum(F.when(~is_credit, F.col("amount"))).alias("debit"), F.sum("balance").alias("total"),
        F.count("balance").alias("balances"), F.min("balance").alias("least"), last.alias("last"))
    before = (Window.partitionBy("account_id").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (days.select("account_id", "day").distinct().join(daily, ["account_id", "day"], "full")
            .select("account_id", "day", F.sum("n").over(before).alias("n_trans"),
                    F.sum("credit").over(before).alias("credits"),
                    F.sum("debit").over(before).alias("debits"),
                    (F.sum("total").over(before).cast("double")
                     / F.nullif(F.sum("balances").over(before), F.lit(0))).alias("avg_balance"),
                    F.min("least").over(before).alias("min_balance"),
                    F.last("last", ignorenulls=True).over(before).alias("last_balance")))


def decided_loans(ctx: StarInputs) -> DataFrame:
    """Every loan granted on a real day, with its terms, status and history."""
    loans = star.with_valid_day(ctx.distinct_loan)
    rows = loans.join(behaviour_before(ctx.distinct_trans, loans), ["account_id", "day"], "left")
    nothing = F.lit(0)
    return (rows.withColumn("n_trans", F.coalesce("n_trans", nothing))
            .withColumn("credits", F.coalesce("credits", nothing).cast("decimal(38,2)"))
            .withColumn("debits", F.coalesce("debits", nothing).cast("decimal(38,2)"))
            .select("loan_id", "status", *TERMS, *MEASURES))


def loan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan: bookings, credits, debits and balances of its account before the grant day.

    Loans without earlier transactions have zero sums and null balances.
    """
    return decided_loans(StarInputs(spark, source_dir)).select("loan_id", *MEASURES)


def running_loan_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk that each running loan (status C or D) ends unpaid.

    A logistic regression learns from finished loans, paid (A) or not (B), by their terms
    and history. The risk is null where finished loans of either kind are missing.
    """
    checkpoint_root(spark)
    names = [*TERMS, *MEASURES]
    rows = decided_loans(StarInputs(spark, source_dir)).select(
        "loan_id", "status", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names]).checkpoint()
    finished = rows.where(F.col("status").isin("A", "B")).withColumn(
        "label", (F.col("status") == "B").cast("double"))
    running = rows.where(F.col("status").isin("C", "D"))
    spread = finished.agg(
        F.count("*").alias("n"), F.countDistinct("label").alias("kinds"),
        *[f(c).alias(f"{k}_{c}") for c in names
          for k, f in (("mean", F.avg), ("dev", F.stddev_pop), ("min", F.min), ("max", F.max))]).first()
    if spread["kinds"] < 2:
        return running.select("loan_id", "status", F.lit(None).cast("double").alias("risk"))

    def scaled(df: DataFrame) -> DataFrame:
        varies = {c: spread[f"max_{c}"] > spread[f"min_{c}"] for c in names}
        return VectorAssembler(inputCols=names, outputCol="features").transform(df.withColumns(
            {c: (F.col(c) - spread[f"mean_{c}"]) / (spread[f"dev_{c}"] if varies[c] else 1.0) for c in names}))

    # The penalty of half the squared weights counts once for all rows; MLlib averages over them.
    model = LogisticRegression(family="binomial", regParam=1 / spread["n"], standardization=False,
                               maxIter=10_000, tol=1e-12).fit(scaled(finished))
    return model.transform(scaled(running)).select(
        "loan_id", "status", vector_to_array("probability")[1].alias("risk"))


LOAN_HISTORY_SQL = f"""
WITH l AS (SELECT loan_id, account_id, {_pd('date')} AS day FROM (SELECT DISTINCT * FROM loan)
           WHERE {_pd('date')} IS NOT NULL),
t AS (SELECT *, {_pd('date')} AS day FROM (SELECT DISTINCT * FROM trans) WHERE {_pd('date')} IS NOT NULL)
SELECT l.loan_id, count(t.trans_id) AS n_trans,
       CAST(coalesce(sum(CASE WHEN t.type = 'credit' THEN t.amount END), 0) AS DECIMAL(38,2)) AS credits,
       CAST(coalesce(sum(CASE WHEN t.type = 'credit' THEN NULL ELSE t.amount END), 0) AS DECIMAL(38,2)) AS debits,
       CAST(sum(t.balance) AS DOUBLE) / count(t.balance) AS avg_balance, min(t.balance) AS min_balance,
       arg_max(t.balance, (t.day, t.trans_id)) FILTER (WHERE t.balance IS NOT NULL) AS last_balance
FROM l LEFT JOIN t ON t.account_id = l.account_id AND t.day < l.day
GROUP BY l.loan_id"""
