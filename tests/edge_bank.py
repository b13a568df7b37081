"""A tiny made-up bank that exercises the awkward cases.

All rows are invented for the tests: a joint account (10) whose second holder
has a card, a holder with two cards (account 20), an impossible date
(980230), an account in an unknown district (40), a transaction on an unknown
account (99), a re-delivered transaction (3) and loans in different years.
"""

from __future__ import annotations

from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import SparkSession

from bankstar.sources.schemas import declared_schema

DISTRICT = [(1, "Alpha", "North"), (2, "Beta", "North"), (3, "Gamma", "South")]
ACCOUNT = [(10, 1, "monthly", 961230), (20, 2, "weekly", 970101), (30, 3, "monthly", 970615),
           (40, 9, "monthly", 970701)]
CLIENT = [(1, 706213, 1), (2, 450204, 1), (3, 200101, 2), (4, 50101, 3), (5, None, 9)]
DISP = [(100, 1, 10, "OWNER"), (101, 2, 10, "DISPONENT"), (200, 3, 20, "OWNER"),
        (300, 4, 30, "OWNER"), (400, 5, 40, "OWNER")]
CARD = [(1, 100, "gold", "970101 00:00:00"), (2, 101, "junior", "970101 00:00:00"),
        (3, 200, "classic", "970101 00:00:00"), (4, 200, "gold", "970101 00:00:00")]
TRANS = [(1, 10, 970105, "credit", None, D("100"), D("100")),
         (2, 10, 980105, "debit", None, D("50"), D("150")),
         (3, 20, 970301, "credit", None, D("10"), D("10")),
         (3, 20, 970301, "credit", None, D("10"), D("10")),
         (4, 30, 980230, "credit", None, D("7"), D("7")),
         (5, 40, 980301, "credit", None, D("5"), D("5")),
         (6, 99, 980302, "credit", None, D("1"), D("1"))]
LOAN = [(1, 10, 970201, D("1200"), 12, D("100"), "A"),
        (2, 20, 980201, D("4800"), 24, D("200"), "D"),
        (3, 30, 980301, D("3600"), 36, D("100"), "C")]


def _district_rows():
    return [(a1, a2, a3, 1000, 1, 1, 1, 1, 1, 50.0, 9000, "1.5" if a1 != 3 else "?", 2.0, 100,
             "1000" if a1 != 3 else "?", 1100) for a1, a2, a3 in DISTRICT]


def write_edge_bank(spark: SparkSession, folder: str, fmt: str = "parquet") -> str:
    """Write the edge bank's eight tables as parquet or ';' CSV; returns the folder."""
    from pyspark.sql import types as T

    district_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in ("A12", "A15") else f.dataType)
        for f in declared_schema("district").fields])
    tables = {
        "district": (_district_rows(), district_schema),
        "account": (ACCOUNT, declared_schema("account")),
        "client": (CLIENT, declared_schema("client")),
        "disp": (DISP, declared_schema("disp")),
        "card": (CARD, declared_schema("card")),
        "loan": (LOAN, declared_schema("loan")),
        "standing_order": ([(1, 10, "AB", 12345678, D("10"), "household")],
                           declared_schema("standing_order")),
        "trans": ([r + (None, None, None) for r in TRANS], declared_schema("trans")),
    }
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema).coalesce(1)
        if fmt == "parquet":
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        else:
            df.write.mode("overwrite").option("sep", ";").option("header", "true").csv(
                f"{folder}/{name}.csv")
    return folder
