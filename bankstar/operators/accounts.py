"""Account-grain tables that let reports aggregate before they join.

A fact row is a (transaction, card of the first holder) pair, so a transaction
counts ``fact_rows`` times, the number of bridge rows of its account. Reports
that only need sums and counts per account therefore aggregate the distinct
source rows per account first (a partial aggregate that no hot account can
skew) and join the much smaller result to these account tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_profile(bridge: DataFrame) -> DataFrame:
    """One row per bridged account: district, first holder and fact multiplicity."""
    return (bridge.groupBy("account_id", "district_id", "client_id", "disp_id")
            .agg(F.count(F.lit(1)).alias("fact_rows")))


def card_type_weights(bridge: DataFrame, cards: DataFrame) -> DataFrame:
    """Per (account, card type): how many times one transaction of the account
    is counted when fact rows are matched to every card of the holder.

    A holder with n cards gives n fact rows, each matched to the n cards, so
    a type held k times weighs n * k.
    """
    return (bridge.select("account_id", "disp_id")
            .join(cards.select("disp_id", F.col("type").alias("card_type")), "disp_id")
            .groupBy("account_id", "card_type").agg(F.count(F.lit(1)).alias("weight")))
