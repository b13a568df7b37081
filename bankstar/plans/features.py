"""Client-level feature tables: the inputs of the mining tasks.

Per-client statistics are computed from per-account partial aggregates of the
distinct source rows, weighted by how often the fact tables repeat each row
(once per card of the first holder). This gives the same numbers as grouping
the fact rows directly, without joining every transaction to the client table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.functions.clients import client_age as age_expr
from bankstar.functions.loans import status_score as score_expr
from bankstar.operators import star
from bankstar.operators.joins import hot_keys, salted_join
from bankstar.plans.context import FeatureInputs
from bankstar.plans.sql_common import age as _age, score as _score, with_ctes as _with
from bankstar.sources import read_table

MONEY_SUM = "decimal(38,2)"


def client_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's age in 2025 from the first two digits of the birth number."""
    client = read_table(spark, source_dir, "client", ("client_id", "birth_number"))
    return client.select("client_id", age_expr("birth_number").alias("age"))


def status_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinal repayment code of each distinct loan."""
    loans = star.distinct_rows(read_table(spark, source_dir, "loan").select(*star.LOAN_COLUMNS),
                               "loan_id")
    return loans.select("loan_id", "status", score_expr("status").alias("status_score"))


# --- row-level feature inputs ------------------------------------------------

def loan_features_of(ctx: FeatureInputs) -> DataFrame:
    hot = hot_keys(ctx.source.loan.select("account_id"), "account_id")
    joined = salted_join(ctx.distinct_loan, ctx.enriched_bridge, "account_id", hot=hot,
                         salt_columns=star.LOAN_COLUMNS)
    return joined.select("loan_id", "card_id", "client_id", "amount", "duration", "payments",
                         "status", "client_age", F.col("district_id").alias("loan_district"),
                         "account_date")


def loan_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan facts with the borrower's age and the account's opening key."""
    return loan_features_of(FeatureInputs(spark, source_dir))


def trans_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction facts joined to client, account, district and calendar."""
    ctx = FeatureInputs(spark, source_dir)
    hot = hot_keys(ctx.source.trans.select("account_id"), "account_id")
    rows = star.with_valid_day(ctx.source.trans.select(*star.TRANS_COLUMNS))
    bridge = ctx.enriched_bridge.join(ctx.dim_district, "district_id")
    joined = salted_join(rows, bridge, "account_id", hot=hot, salt_columns=["trans_id"], id_column="trans_id")
    return joined.select(
        "trans_id", "card_id", "client_id", "account_id", "amount", "balance",
        F.col("date").alias("trans_date"), F.col("day").alias("date_full"), "year",
        "account_date", "frequency", F.col("district_id").alias("trans_district"),
        F.col("district_id").alias("account_district"), "district_name", "region", "client_age")


# --- per-client statistics -----------------------------------------------------

def _trans_per_account(ctx: FeatureInputs) -> DataFrame:
    return ctx.distinct_trans.groupBy("account_id").agg(
        F.count("amount").alias("n_amount"), F.sum("amount").alias("s_amount"),
        F.count("balance").alias("n_balance"), F.sum("balance").alias("s_balance"))


def client_trans_stats_of(ctx: FeatureInputs) -> DataFrame:
    m = F.col("fact_rows")
    per_client = (_trans_per_account(ctx).join(ctx.profile, "account_id")
                  .groupBy("client_id")
                  .agg(F.sum(F.col("n_amount") * m).alias("n_amount"),
                       F.sum(F.col("s_amount") * m).alias("s_amount"),
                       F.sum(F.col("n_balance") * m).alias("n_balance"),
                       F.sum(F.col("s_balance") * m).alias("s_balance")))
    return per_client.select(
        "client_id", F.col("n_amount").cast("long").alias("total_transactions"),
        (F.col("s_amount").cast("double") / F.col("n_amount")).alias("avg_transaction_amount"),
        (F.col("s_balance").cast("double") / F.col("n_balance")).alias("avg_balance"))


def client_trans_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-client count of amounts, mean amount and mean balance over fact rows."""
    return client_trans_stats_of(FeatureInputs(spark, source_dir))


def _loans_per_account(ctx: FeatureInputs) -> DataFrame:
    return ctx.distinct_loan.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("amount").alias("s_amount"),
        F.sum(score_expr("status")).alias("s_score"),
        F.count(score_expr("status")).alias("n_score"))


def client_loan_stats_of(ctx: FeatureInputs) -> DataFrame:
    m = F.col("fact_rows")
    per_client = (_loans_per_account(ctx).join(ctx.profile, "account_id")
                  .groupBy("client_id")
                  .agg(F.sum(F.col("n_loans") * m).alias("n"),
                       F.sum(F.col("s_amount") * m).alias("s")))
    return per_client.select("client_id", F.lit(1).alias("has_loan"),
                             (F.col("s").cast("double") / F.col("n")).alias("avg_loan_amount"))


def client_loan_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-client loan flag and mean loan amount over fact rows."""
    return client_loan_stats_of(FeatureInputs(spark, source_dir))


def client_loan_status_of(ctx: FeatureInputs) -> DataFrame:
    m = F.col("fact_rows")
    per_client = (_loans_per_account(ctx).join(ctx.profile, "account_id")
                  .groupBy("client_id")
                  .agg(F.sum(F.col("s_score") * m).alias("s"),
                       F.sum(F.col("n_score") * m).alias("n")))
    return per_client.select("client_id", F.lit(1).alias("has_loan"),
                             (F.col("s").cast("double") / F.col("n")).alias("loan_status"))


def client_loan_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-client mean repayment score over the client's fact loans."""
    return client_loan_status_of(FeatureInputs(spark, source_dir))


def client_cards_of(ctx: FeatureInputs) -> DataFrame:
    """Distinct (client, card) pairs of bridge rows whose account has a fact row."""
    active = (ctx.distinct_trans.select("account_id")
              .unionByName(ctx.distinct_loan.select("account_id")).distinct())
    return (ctx.bridge.join(active, "account_id", "left_semi")
            .where(F.col("client_id").isNotNull() & F.col("card_id").isNotNull())
            .select("client_id", "card_id").distinct())


def client_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct client and card pairs seen in either fact table."""
    return client_cards_of(FeatureInputs(spark, source_dir))


def client_card_flag_of(ctx: FeatureInputs) -> DataFrame:
    return (client_cards_of(ctx).select("client_id").distinct()
            .withColumn("has_card", F.lit(1)))


def client_card_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """has_card = 1 for clients holding a card on some fact row."""
    return client_card_flag_of(FeatureInputs(spark, source_dir))


def client_features_of(ctx: FeatureInputs) -> DataFrame:
    clients = ctx.client_ages
    out = (clients.join(client_trans_stats_of(ctx), "client_id", "left")
           .join(client_loan_stats_of(ctx), "client_id", "left")
           .join(client_card_flag_of(ctx), "client_id", "left"))
    return out.select(
        "client_id", "age",
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce("avg_transaction_amount", F.lit(0.0)).alias("avg_transaction_amount"),
        F.coalesce("avg_balance", F.lit(0.0)).alias("avg_balance"),
        F.coalesce("has_loan", F.lit(0)).cast("int").alias("has_loan"),
        F.coalesce("avg_loan_amount", F.lit(0.0)).alias("avg_loan_amount"),
        F.coalesce("has_card", F.lit(0)).cast("int").alias("has_card"))


def client_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One feature row for every client; missing activity is 0."""
    return client_features_of(FeatureInputs(spark, source_dir))


def reliability_features_of(ctx: FeatureInputs) -> DataFrame:
    out = (ctx.source.client.select("client_id")
           .join(client_trans_stats_of(ctx), "client_id", "left")
           .join(client_loan_status_of(ctx), "client_id", "left"))
    return out.select(
        "client_id",
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce("avg_balance", F.lit(0.0)).alias("avg_balance"),
        F.coalesce("loan_status", F.lit(0.0)).alias("loan_status"))


def reliability_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client's transaction count, mean balance and mean loan score."""
    return reliability_features_of(FeatureInputs(spark, source_dir))


def client_year_activity_of(ctx: FeatureInputs) -> DataFrame:
    """Per client and year over the enriched transactions.

    Each account's rows of a year are reduced to sums, counts and their first
    and last (day, trans_id); frequency, district and age are account or
    client attributes, so the client's first and last values follow from
    those per-account extremes.
    """
    order = F.struct(F.col("day").alias("d"), F.col("trans_id").alias("t"))
    per_account = (star.with_valid_day(ctx.distinct_trans)
                   .groupBy("account_id", "year")
                   .agg(F.sum("amount").alias("s_amount"), F.count(F.lit(1)).alias("n"),
                        F.sum("balance").alias("s_balance"), F.count("balance").alias("n_balance"),
                        F.min(order).alias("first"), F.max(order).alias("last")))
    m = F.col("fact_rows")

    def ordered(pos: str, value: str):
        return F.when(F.col(value).isNotNull(),
                      F.struct(F.col(f"{pos}.d").alias("d"), F.col(f"{pos}.t").alias("t"),
                               F.col(value).alias("v")))

    grouped = (per_account.join(ctx.enriched_profile, "account_id")
               .groupBy("client_id", "year")
               .agg(F.sum(F.col("s_amount") * m).alias("s_amount"),
                    F.sum(F.col("n") * m).alias("n"),
                    F.sum(F.col("s_balance") * m).alias("s_balance"),
                    F.sum(F.col("n_balance") * m).alias("n_balance"),
                    F.max(ordered("last", "frequency")).alias("freq"),
                    F.min(ordered("first", "district_name")).alias("dist"),
                    F.min(ordered("first", "client_age")).alias("age")))
    return grouped.select(
        "client_id", "year",
        F.coalesce(F.col("s_amount"), F.lit(0)).cast(MONEY_SUM).alias("trans_amount"),
        F.col("n").cast("long").alias("trans_count"),
        (F.col("s_balance").cast("double") / F.col("n_balance")).alias("balance"),
        F.col("freq.v").alias("frequency"), F.col("dist.v").alias("district_name"),
        F.col("age.v").cast("int").alias("client_age"))


def client_year_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client and year: turnover, count, mean balance, frequency, district, age."""
    return client_year_activity_of(FeatureInputs(spark, source_dir))


# --- reference SQL (DuckDB, over the source tables as views) ----------------

CLIENT_AGE_SQL = f"SELECT client_id, CAST({_age('birth_number')} AS INTEGER) AS age FROM client"
STATUS_SCORE_SQL = _with(f"SELECT loan_id, status, {_score('status')} AS status_score FROM dloan")
LOAN_FEATURES_SQL = _with("""
SELECT f.loan_id, f.card_id, f.client_id, f.amount, f.duration, f.payments, f.status,
       ca.age AS client_age, f.district_id AS loan_district, a.date AS account_date
FROM fact_loan f JOIN client_age ca ON ca.client_id = f.client_id
JOIN account a ON a.account_id = f.account_id""")
TRANS_ENRICHED_SQL = _with("SELECT * FROM trans_enriched")
CLIENT_TRANS_STATS_SQL = _with("SELECT * FROM client_trans_stats")
CLIENT_LOAN_STATS_SQL = _with("SELECT * FROM client_loan_stats")
CLIENT_CARDS_SQL = _with("SELECT * FROM client_cards")
CLIENT_CARD_FLAG_SQL = _with("SELECT * FROM client_card_flag")
CLIENT_FEATURES_SQL = _with("SELECT * FROM client_features")
CLIENT_LOAN_STATUS_SQL = _with("SELECT * FROM client_loan_status")
RELIABILITY_FEATURES_SQL = _with("""
SELECT c.client_id, coalesce(t.total_transactions, 0) AS total_transactions,
       coalesce(t.avg_balance, 0) AS avg_balance, coalesce(s.loan_status, 0) AS loan_status
FROM client c LEFT JOIN client_trans_stats t ON t.client_id = c.client_id
LEFT JOIN client_loan_status s ON s.client_id = c.client_id""")
CLIENT_YEAR_ACTIVITY_SQL = _with("SELECT * FROM client_year_activity")
