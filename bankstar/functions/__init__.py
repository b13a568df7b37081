"""Column expressions used across the star schema, reports and features.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from bankstar.functions.dates import (date_parts, format_date_key, parse_date_key,
                                      parse_date_key_sql)
from bankstar.functions.clients import client_age

__all__ = ["date_parts", "format_date_key", "parse_date_key_sql",
           "client_age"]
