"""Star schema: calendar, district, client, card, account and loan dimensions,
the account bridge, and the transaction and loan facts.

Each fact row carries its account's district, the account's first holder
(the disposition with the lowest ``disp_id``) and that holder's card; a holder
with n cards repeats the fact n times, once per card, and a holder without a
card keeps the row with ``card_id`` null. Identical re-delivered source rows
count once. Accounts without any disposition and facts on unknown accounts are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstar.functions.dates import date_parts, format_date_key, parse_date_key
from bankstar.operators.joins import hot_keys, salted_join, tasks_needed

TRANS_COLUMNS = ["trans_id", "account_id", "date", "type", "operation", "amount", "balance",
                 "k_symbol", "bank", "account"]
LOAN_COLUMNS = ["loan_id", "account_id", "date", "amount", "duration", "payments", "status"]
BRIDGE_COLUMNS = ["district_id", "client_id", "disp_id", "card_id"]


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Drop identical re-delivered rows.

    With ``key``, rows are compared on that id only: in the bank's deliveries
    two rows with the same transaction, loan or card id are copies of one
    another, and hashing one long is far cheaper than hashing whole rows (it
    also lets the scan skip columns nobody reads). Without it, rows equal in
    every column are one row. Either way rows are
    aggregated partially before the shuffle, so many copies of one row collapse
    there. Tables too large for the session's number of partitions are first
    dealt by ``key`` to more of them, so that no task has to hold more rows the
    larger the table is.
    """
    if not key:
        return df.dropDuplicates()
    n = tasks_needed(df)
    return (df.repartition(n, key) if n else df).dropDuplicates([key])


def dim_district(district: DataFrame) -> DataFrame:
    """id, district name (A2, 77 names) and region (A3, 8 regions), as stored."""
    return district.select(F.col("A1").cast("int").alias("district_id"),
                           F.col("A2").alias("district_name"), F.col("A3").alias("region"))


def dim_client(client: DataFrame) -> DataFrame:
    return client.select("client_id", "birth_number")


def dim_card(card: DataFrame) -> DataFrame:
    """Every distinct card row: card_id, disp_id, type and issue stamp as stored."""
    return distinct_rows(card.select("card_id", "disp_id", "type", "issued"), "card_id")


def dim_account(account: DataFrame) -> DataFrame:
    return account.select("account_id", "district_id", "frequency", "date")


def dim_loan(loan: DataFrame) -> DataFrame:
    """Every distinct loan row with its grant day decoded (null if no real day)."""
    return distinct_rows(loan.select(*LOAN_COLUMNS), "loan_id").withColumn(
        "day", parse_date_key("date"))


def date_bounds(*date_keys: DataFrame) -> DataFrame:
    """One row: earliest and latest valid day over the ``date`` column of each input."""
    days = None
    for df in date_keys:
        part = df.select(parse_date_key("date").alias("day"))
        days = part if days is None else days.unionByName(part)
    return days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def dim_date(bounds: DataFrame) -> DataFrame:
    """Every day from first_day to last_day, with packed key and calendar parts.

    Null bounds give no rows. The packed key does not sort by time across
    2000; order by ``date_full``.
    """
    days = bounds.select(F.explode(F.sequence("first_day", "last_day",
                                              F.expr("INTERVAL 1 DAY"))).alias("date_full"))
    return days.select(format_date_key("date_full").alias("date"), "date_full",
                       *date_parts("date_full"))


def first_holder(disp: DataFrame) -> DataFrame:
    """The disposition with the lowest disp_id of each account, whatever its type.

    An aggregate (minimum of a struct led by disp_id), not a window: it is
    partially aggregated before the shuffle, so an account with many
    dispositions cannot overload one task.
    """
    first = (disp.groupBy("account_id")
             .agg(F.min(F.struct("disp_id", "client_id", "type")).alias("h")))
    return first.select("account_id", "h.disp_id", "h.client_id", "h.type")


def account_bridge(account: DataFrame, disp: DataFrame, card: DataFrame) -> DataFrame:
    """One row per (account, card of its first holder); card_id null without a card.

    Accounts without a disposition drop; dispositions of unknown accounts add
    nothing; cards of other holders are ignored.
    """
    holders = first_holder(disp).select("account_id", "client_id", "disp_id")
    cards = dim_card(card).select("card_id", "disp_id")
    return (account.select("account_id", "district_id")
            .join(holders, "account_id")
            .join(cards, "disp_id", "left")
            .select("account_id", "district_id", "client_id", "disp_id", "card_id"))


def _fact(rows: DataFrame, columns: list[str], key: str, bridge: DataFrame) -> DataFrame:
    hot = hot_keys(rows.select("account_id"), "account_id")
    joined = salted_join(rows.select(*columns), bridge, "account_id", "inner", hot=hot,
                         salt_columns=[key], id_column=key)
    return joined.select(*columns, *BRIDGE_COLUMNS)


def fact_trans(trans: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each distinct transaction once per card of its account's first holder."""
    return _fact(trans, TRANS_COLUMNS, "trans_id", bridge)


def fact_loan(loan: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each distinct loan once per card of its account's first holder."""
    return _fact(loan, LOAN_COLUMNS, "loan_id", bridge)


def with_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose date key is a calendar day, with the day's attributes.

    The calendar is bounded (under 100 years of days) and broadcast, so the
    fact side is not shuffled.
    """
    cal = calendar.select("date", "date_full", "year", "quarter", "month", "day")
    return fact.join(F.broadcast(cal), "date").select(*fact.columns, "date_full", "year",
                                                      "quarter", "month", "day")


def with_valid_day(df: DataFrame, key: str = "date") -> DataFrame:
    """Rows whose packed key decodes to a day, with ``day``, ``year`` and ``month``.

    The same rows as a join with the calendar, computed in place.
    """
    day = parse_date_key(key)
    return (df.withColumn("_day", day).where(F.col("_day").isNotNull())
            .withColumn("year", F.year("_day")).withColumn("month", F.month("_day"))
            .withColumnRenamed("_day", "day"))
