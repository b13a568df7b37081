"""Views of single payments: the card held on the day, what standing orders explain, and
amounts out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstar.functions.dates import issue_day
from bankstar.operators import star
from bankstar.operators.joins import hot_keys, salted_join
from bankstar.plans.context import StarInputs
from bankstar.plans.sql_common import pd as _pd, with_ctes as _with

MONEY_SUM = "decimal(38,2)"
HISTORY_DAYS = 365
LEAST_HISTORY = 10
TIMES_LARGER = 2


def trans_card_held(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction with the card that the account's first holder held on its day.

    A card is held from its issue day until the next one is issued; of several issued on
    one day, the one with the largest id counts. The few cards of a holder travel as one
    array in the account's row, so a transaction meets one row and is never repeated.
    """
    ctx = StarInputs(spark, source_dir)
    cards = (ctx.dim_card.withColumn("issue_day", issue_day("issued")).where("issue_day is not null")
             .groupBy("disp_id").agg(F.array_sort(F.collect_list(F.struct("issue_day", "card_id", "type"))).alias("cards")))
    holders = ctx.profile.select("account_id", "disp_id").join(cards, "disp_id", "left").select("account_id", "cards")
    trans = star.with_valid_day(ctx.distinct_trans.select("trans_id", "account_id", "date", "amount"))
    joined = salted_join(trans, holders, "account_id", hot=hot_keys(ctx.source.trans, "account_id"),
                         salt_columns=["trans_id"])
    held = F.try_element_at(F.filter("cards", lambda card: card["issue_day"] <= F.col("day")), F.lit(-1))
    return joined.withColumn("held", held).select(
        "trans_id", "account_id", "day", "amount", "held.card_id", F.col("held.type").alias("card_type"))


def standing_order_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: its debits, and the part that its standing orders explain.

    Debits are transactions other than credits, and transfers through the clearing house.
    Orders carry no dates and count in every month: of what went to a partner, at most
    the sum of the orders to that partner is explained. Debits are summed per partner and
    month before anything is joined.
    """
    ctx = StarInputs(spark, source_dir)
    trans = ctx.distinct_trans.where(~F.col("type").eqNullSafe("credit")).select(
        "account_id", "date", "bank", "account", "amount")
    transfer = star.distinct_rows(ctx.table("transfer"), "transfer_id").select(
        "account_id", F.col("booked").alias("date"), F.col("bank_to").alias("bank"),
        F.col("account_to").cast("string").alias("account"), "amount")
    partner = ["account_id", "bank", "account"]
    paid = star.with_valid_day(trans.unionByName(transfer)).groupBy(*partner, "year", "month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("paid"))
    ordered = ctx.table("standing_order").groupBy(
        "account_id", F.col("bank_to").alias("bank"), F.col("account_to").cast("string").alias("account")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("ordered"))
    known = ctx.dim_account.select("account_id").distinct()
    explained = F.when(F.col("ordered").isNotNull(), F.least("paid", "ordered"))
    months = paid.join(known, "account_id", "left_semi").join(ordered, partner, "left").groupBy(
        "account_id", "year", "month").agg(F.sum("paid").cast(MONEY_SUM).alias("debits"),
                                           F.coalesce(F.sum(explained), F.lit(0)).cast(MONEY_SUM).alias("explained"))
    return months.withColumn("coverage", F.when(
        F.col("debits") != 0, F.col("explained").cast("double") / F.col("debits").cast("double")))


def unusual_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions of more than twice the largest amount that the account had moved in the year
    before by transactions of the same type, at least ten of them.

    Accounts that the account table lacks are searched too. The year before is read from
    one row per account, type and day, so the window of a busy account is as short as the
    calendar; only days with an unusual amount are then joined to their transactions.
    """
    trans = star.with_valid_day(StarInputs(spark, source_dir).distinct_trans.where("amount is not null")).select(
        "trans_id", "account_id", "day", "type", "amount")
    before = Window.partitionBy("account_id", "type").orderBy(F.unix_date("day")).rangeBetween(-HISTORY_DAYS, -1)
    days = (trans.groupBy("account_id", "type", "day").agg(F.count("*").alias("n"), F.max("amount").alias("largest"))
            .withColumn("n_history", F.sum("n").over(before)).withColumn("largest_before", F.max("largest").over(before))
            .where((F.col("n_history") >= LEAST_HISTORY) & (F.col("largest") > TIMES_LARGER * F.col("largest_before"))))
    found = trans.join(days.select("account_id", "type", "day", "n_history", "largest_before"), ["account_id", "type", "day"])
    return found.where(F.col("amount") > TIMES_LARGER * F.col("largest_before")).select(
        "trans_id", "account_id", "day", "type", "amount", "n_history", "largest_before")


# --- reference SQL (DuckDB, over the source tables as views) ----------------

TRANS_CARD_HELD_SQL = _with(f"""
, cards AS (SELECT disp_id, card_id, type, {_pd('key')} AS issue_day FROM (
    SELECT *, TRY_CAST(substr(issued, 1, 6) AS INTEGER) AS key FROM dcard WHERE regexp_matches(issued, '^[0-9]{{6}}')))
SELECT t.trans_id, t.account_id, {_pd('t.date')} AS day, t.amount, c.card_id, c.type AS card_type
FROM dtrans t JOIN (SELECT DISTINCT account_id, disp_id FROM bridge) b ON b.account_id = t.account_id
LEFT JOIN cards c ON c.disp_id = b.disp_id AND c.issue_day <= {_pd('t.date')}
WHERE {_pd('t.date')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.trans_id ORDER BY c.issue_day DESC NULLS LAST, c.card_id DESC NULLS LAST) = 1""")

STANDING_ORDER_COVERAGE_SQL = f"""
WITH debits AS (
  SELECT account_id, {_pd('date')} AS day, bank, account, amount
  FROM (SELECT DISTINCT * FROM trans) WHERE type IS DISTINCT FROM 'credit'
  UNION ALL
  SELECT account_id, {_pd('booked')}, bank_to, CAST(account_to AS VARCHAR), amount FROM (SELECT DISTINCT * FROM transfer)),
paid AS (
  SELECT account_id, year(day) AS year, month(day) AS month, bank, account, coalesce(sum(amount), 0) AS paid
  FROM debits WHERE day IS NOT NULL AND account_id IN (SELECT account_id FROM account) GROUP BY ALL),
orders AS (
  SELECT account_id, bank_to, CAST(account_to AS VARCHAR) AS account_to, coalesce(sum(amount), 0) AS ordered
  FROM standing_order GROUP BY ALL),
months AS (
  SELECT p.account_id, year, month, sum(paid) AS debits,
         coalesce(sum(CASE WHEN ordered IS NOT NULL THEN least(paid, ordered) END), 0) AS explained
  FROM paid p LEFT JOIN orders o ON o.account_id = p.account_id AND o.bank_to = p.bank AND o.account_to = p.account
  GROUP BY ALL)
SELECT account_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(debits AS DECIMAL(38,2)) AS debits,
       CAST(explained AS DECIMAL(38,2)) AS explained,
       CASE WHEN debits <> 0 THEN CAST(explained AS DOUBLE) / CAST(debits AS DOUBLE) END AS coverage
FROM months"""

UNUSUAL_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT *, {_pd('date')} AS day FROM (SELECT DISTINCT * FROM trans)
           WHERE amount IS NOT NULL AND {_pd('date')} IS NOT NULL),
seen AS (SELECT *, count(*) OVER before AS n_history, max(amount) OVER before AS largest_before FROM t
         WINDOW before AS (PARTITION BY account_id, type ORDER BY day
                           RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT trans_id, account_id, day, type, amount, n_history, largest_before
FROM seen WHERE n_history >= {LEAST_HISTORY} AND amount > {TIMES_LARGER} * largest_before"""
