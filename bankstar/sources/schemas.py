"""Declared column types of the eight raw bank tables.

Columns are matched by name, never by position. The district table delivers
unemployment 1995 (A12) and crimes 1995 (A15) as text with '?' for unknown;
their declared types are double and integer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight source tables, in the order reports list them.
SOURCE_TABLES = ("district", "account", "client", "disp", "card", "loan",
                 "standing_order", "trans")

_I, _L, _D, _S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
_MONEY = T.DecimalType(18, 2)

DECLARED: dict[str, list[tuple[str, T.DataType]]] = {
    "district": [("A1", _I), ("A2", _S), ("A3", _S), ("A4", _I), ("A5", _I), ("A6", _I),
                 ("A7", _I), ("A8", _I), ("A9", _I), ("A10", _D), ("A11", _I), ("A12", _D),
                 ("A13", _D), ("A14", _I), ("A15", _I), ("A16", _I)],
    "account": [("account_id", _L), ("district_id", _I), ("frequency", _S), ("date", _I)],
    "client": [("client_id", _L), ("birth_number", _L), ("district_id", _I)],
    "disp": [("disp_id", _L), ("client_id", _L), ("account_id", _L), ("type", _S)],
    "card": [("card_id", _L), ("disp_id", _L), ("type", _S), ("issued", _S)],
    "loan": [("loan_id", _L), ("account_id", _L), ("date", _I), ("amount", _MONEY),
             ("duration", _I), ("payments", _MONEY), ("status", _S)],
    "standing_order": [("order_id", _L), ("account_id", _L), ("bank_to", _S),
                       ("account_to", _L), ("amount", _MONEY), ("k_symbol", _S)],
    "trans": [("trans_id", _L), ("account_id", _L), ("date", _I), ("type", _S),
              ("operation", _S), ("amount", _MONEY), ("balance", _MONEY), ("k_symbol", _S),
              ("bank", _S), ("account", _S)],
    # Transfers under standing orders and others; delivered apart from the eight tables.
    "transfer": [("transfer_id", _L), ("account_id", _L), ("booked", _I), ("bank_to", _S),
                 ("account_to", _L), ("amount", _MONEY), ("k_symbol", _S)],
}

# Columns the star schema and the mining tasks read from each table; a source
# that lacks one of them cannot be used.
REQUIRED: dict[str, tuple[str, ...]] = {
    "district": ("A1", "A2", "A3"),
    "account": ("account_id", "district_id", "frequency", "date"),
    "client": ("client_id", "birth_number"),
    "disp": ("disp_id", "client_id", "account_id"),
    "card": ("card_id", "disp_id", "type", "issued"),
    "loan": ("loan_id", "account_id", "date", "amount", "duration", "payments", "status"),
    "standing_order": ("order_id", "account_id"),
    "trans": ("trans_id", "account_id", "date", "type", "operation", "amount", "balance",
              "k_symbol", "bank", "account"),
}


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in DECLARED[table]])
