"""Views over time: loan repayment by region, card issues, and monthly balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstar.functions.dates import issue_day
from bankstar.operators import star
from bankstar.plans.context import StarInputs
from bankstar.plans.sql_common import pd as _pd, with_ctes as _with


def loan_status_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans in each repayment status, by the account's region and grant year.

    Each loan counts once, however many cards its account's holder has.
    """
    ctx = StarInputs(spark, source_dir)
    counts = (star.with_valid_day(ctx.distinct_loan).join(ctx.districted_profile, "account_id")
              .groupBy("region", "year", "status").agg(F.count("*").alias("n_loans")))
    total = F.sum("n_loans").over(Window.partitionBy("region", "year"))
    return counts.withColumn("share", F.col("n_loans") / total)


def card_issue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards issued per card type and year; cards without a real issue day are left out."""
    card = star.distinct_rows(StarInputs(spark, source_dir).source.card)
    return (card.withColumn("year", F.year(issue_day("issued"))).where(F.col("year").isNotNull())
            .groupBy(F.col("type").alias("card_type"), "year").agg(F.count("*").alias("n_cards")))


def account_month_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly opening and closing balance of every account, from its first transaction on.

    Quiet months carry the balance forward. ``unexplained`` is the part of a month's
    change that its bookings do not explain. Transactions are reduced to one row per
    account and month first, so the window stays as short as the calendar; each of these
    rows then gives the quiet months up to the next one.
    """
    ctx = StarInputs(spark, source_dir)
    known = ctx.source.account.select("account_id").distinct()
    month = F.trunc("day", "month")
    trans = star.with_valid_day(ctx.distinct_trans.join(known, "account_id", "left_semi"))
    is_credit = F.coalesce(F.col("type") == "credit", F.lit(False))
    last = F.max(F.when(F.col("balance").isNotNull(), F.struct("day", "trans_id", "balance")))["balance"]
    months = trans.groupBy("account_id", month.alias("start")).agg(
        F.sum(F.when(is_credit, F.col("amount"))).alias("credits"),
        F.sum(F.when(~is_credit, F.col("amount"))).alias("debits"),
        last.alias("balance"), F.count("*").alias("n_trans"))
    # Copies of a transaction don't change the latest month, so this needs no shuffle of them.
    end = star.with_valid_day(ctx.source.trans.select("account_id", "date").join(known, "account_id", "left_semi")).agg(
        F.max(month).alias("end"))
    by_month = Window.partitionBy("account_id").orderBy("start")
    booked = (months.withColumn("closing_balance", F.last("balance", ignorenulls=True).over(by_month))
              .withColumn("before", F.lag("closing_balance").over(by_month))
              .withColumn("next", F.lead("start").over(by_month))
              .crossJoin(F.broadcast(end)))  # ``end`` is one row
    until = F.coalesce(F.add_months("next", -1), "end")
    rows = booked.withColumn("month", F.explode(F.sequence("start", until, F.expr("interval 1 month"))))
    quiet, money = F.col("month") > F.col("start"), "decimal(38,2)"

    def of_month(column: str) -> Column:
        return F.when(quiet, 0).otherwise(F.coalesce(column, F.lit(0)))

    rows = rows.select(
        "account_id", "month", F.when(quiet, F.col("closing_balance")).otherwise(F.col("before")).alias("opening_balance"),
        of_month("credits").cast(money).alias("credits"), of_month("debits").cast(money).alias("debits"),
        "closing_balance", of_month("n_trans").alias("n_trans"))
    change = F.col("closing_balance") - F.col("opening_balance")
    return rows.select(
        "account_id", F.year("month").alias("year"), F.month("month").alias("month"), "opening_balance",
        "credits", "debits", "closing_balance", "n_trans",
        (change - F.col("credits") + F.col("debits")).cast(money).alias("unexplained"))


LOAN_STATUS_BY_REGION_SQL = _with(f"""
, held AS (SELECT DISTINCT account_id, district_id FROM bridge),
loans AS (
  SELECT d.A3 AS region, CAST(year({_pd('l.date')}) AS INTEGER) AS year, l.status
  FROM (SELECT DISTINCT * FROM loan) l JOIN held b ON b.account_id = l.account_id
  JOIN district d ON d.A1 = b.district_id WHERE {_pd('l.date')} IS NOT NULL)
SELECT region, year, status, count(*) AS n_loans,
       count(*) / sum(count(*)) OVER (PARTITION BY region, year) AS share
FROM loans GROUP BY region, year, status""")

CARD_ISSUE_BY_YEAR_SQL = f"""
SELECT type AS card_type, CAST(year({_pd('key')}) AS INTEGER) AS year, count(*) AS n_cards
FROM (SELECT type, TRY_CAST(substr(issued, 1, 6) AS INTEGER) AS key
      FROM (SELECT DISTINCT * FROM card) WHERE regexp_matches(issued, '^[0-9]{{6}}'))
WHERE {_pd('key')} IS NOT NULL GROUP BY 1, 2"""

ACCOUNT_MONTH_SNAPSHOT_SQL = f"""
WITH t AS (
  SELECT *, {_pd('date')} AS day, date_trunc('month', {_pd('date')}) AS start FROM (SELECT DISTINCT * FROM trans)
  WHERE {_pd('date')} IS NOT NULL AND account_id IN (SELECT account_id FROM account)),
every AS (
  SELECT account_id, unnest(generate_series(min(start), (SELECT max(start) FROM t), INTERVAL 1 MONTH)) AS start
  FROM t GROUP BY account_id),
months AS (
  SELECT account_id, start, count(*) AS n, sum(CASE WHEN type = 'credit' THEN amount END) AS credits,
         sum(CASE WHEN type = 'credit' THEN NULL ELSE amount END) AS debits,
         arg_max(balance, (day, trans_id)) FILTER (WHERE balance IS NOT NULL) AS balance
  FROM t GROUP BY ALL),
carried AS (
  SELECT e.account_id, e.start, coalesce(n, 0) AS n_trans, coalesce(credits, 0) AS credits,
         coalesce(debits, 0) AS debits,
         last_value(balance IGNORE NULLS) OVER (PARTITION BY e.account_id ORDER BY e.start) AS closing
  FROM every e LEFT JOIN months m ON m.account_id = e.account_id AND m.start = e.start),
both_ends AS (
  SELECT *, lag(closing) OVER (PARTITION BY account_id ORDER BY start) AS opening FROM carried)
SELECT account_id, CAST(year(start) AS INTEGER) AS year, CAST(month(start) AS INTEGER) AS month,
       opening AS opening_balance, CAST(credits AS DECIMAL(38,2)) AS credits,
       CAST(debits AS DECIMAL(38,2)) AS debits, closing AS closing_balance, n_trans,
       CAST(closing - opening - credits + debits AS DECIMAL(38,2)) AS unexplained
FROM both_ends"""
