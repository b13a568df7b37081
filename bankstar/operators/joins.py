"""Joins of a large fact stream to a keyed table, safe against hot keys.

One account may carry a large share of all transactions. A plain shuffle join
on ``account_id`` would send all of that account's rows to one task. Here the
keys of the large side that hold more than ``spark.bankstar.hotKeyRows`` rows,
and more than one in ``MOST_HOT_KEYS`` of all rows, are found first (a
column-pruned, partially aggregated count); their rows are
spread over several salt values and the matching rows of the keyed side are
copied once per salt, so every task receives a bounded share. Keys below the
threshold join as usual, and adaptive execution still chooses broadcast or
sort-merge from the measured sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankstar.session import hot_key_rows

SALT = "_bankstar_salt"
SALTS = "_bankstar_salts"
MOST_HOT_KEYS = 10_000
# Rows that one task sorts or groups in memory; larger tables are dealt to more tasks.
ROWS_PER_TASK = 1_000_000


def tasks_needed(df: DataFrame) -> int | None:
    """Into how many partitions the rows of ``df`` have to go; None if the session's number will do."""
    n = math.ceil(df.count() / ROWS_PER_TASK)
    return n if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys``, into more partitions the more rows it has."""
    n = tasks_needed(df)
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def hot_keys(df: DataFrame, key: str, threshold: int | None = None) -> DataFrame | None:
    """Keys of ``df`` holding at least ``threshold`` rows, with their salt count.

    Unless a threshold is given, it grows with ``df``, so that at most
    ``MOST_HOT_KEYS`` keys are collected and later broadcast. Returns None when no
    key is hot.
    """
    spark = df.sparkSession
    limit = threshold or max(hot_key_rows(spark), math.ceil(df.count() / MOST_HOT_KEYS))
    rows = (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= limit).collect())
    if not rows:
        return None
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type, False),
                           T.StructField(SALTS, T.IntegerType(), False)])
    data = [(r[key], max(2, math.ceil(r["count"] / limit))) for r in rows]
    return spark.createDataFrame(data, schema)


def salted_join(big: DataFrame, keyed: DataFrame, key: str, how: str = "inner",
                hot: DataFrame | None = None, salt_columns: list[str] | None = None,
                id_column: str | list[str] | None = None) -> DataFrame:
    """``big.join(keyed, key, how)`` with hot keys of ``big`` spread over salts.

    ``hot`` is the result of :func:`hot_keys` (None joins plainly). The salt of
    a row is a hash of ``salt_columns`` (default: all columns of ``big``), so a
    re-run task assigns the same salts. ``how`` is 'inner' or 'left'.

    With ``id_column``, rows of ``big`` with the same id (or the same values in a list of
    columns) are copies of one another and count once. They are dropped in the partitions
    that the join needs, so that ``big`` is shuffled once for both.
    """
    ids = [id_column] if isinstance(id_column, str) else id_column
    if hot is None:
        if ids:
            big = dealt(big, key).dropDuplicates(list(dict.fromkeys([key, *ids])))
        return big.join(keyed, key, how)
    cols = salt_columns or big.columns
    hot_b = F.broadcast(hot)  # bounded: see hot_keys
    big_s = (big.join(hot_b, key, "left")
             .withColumn(SALT, F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(
                 F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col(SALTS)).cast("int")))
             .drop(SALTS))
    if ids:
        big_s = dealt(big_s, key, SALT).dropDuplicates(list(dict.fromkeys([key, SALT, *ids])))
    keyed_s = (keyed.join(hot_b, key, "left")
               .withColumn(SALT, F.explode(F.sequence(
                   F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)))
               .drop(SALTS))
    return big_s.join(keyed_s, [key, SALT], how).drop(SALT)
