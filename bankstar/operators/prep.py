"""Preparation for model fitting: splits, scaling, label codes and guards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Bits of the row hash that pick a bucket; the boundary bucket of each class is
# the only part ranked row by row.
_BUCKET_SHIFT = 52


def test_quotas(class_counts: dict, test_fraction_tenths: int = 3) -> dict:
    """Test rows per class: T = ceil(fraction * N) split by largest remainders.

    Class c gets floor(T * n_c / N); the classes with the largest fractional
    parts get one more each until T is reached, ties by class value ascending.
    A class of one row keeps it in training. Exact integer arithmetic.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = -(-test_fraction_tenths * n // 10)
    quotas = {c: t * k // n for c, k in class_counts.items()}
    for c, k in class_counts.items():
        if k <= 1:
            quotas[c] = 0
    rest = t - sum(quotas.values())
    order = sorted((c for c, k in class_counts.items() if k > 1 and quotas[c] < k),
                   key=lambda c: (-(t * class_counts[c] % n), c))
    for c in order:
        if rest <= 0:
            break
        quotas[c] += 1
        rest -= 1
    return quotas


def stratified_split(df: DataFrame, label: str, keys: list[str], test_fraction_tenths: int = 3,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each class's share of test rows.

    The rows of a class are ordered by a seeded hash of their keys, so the
    choice depends only on the rows, not on their order or partitioning. The
    per-class counts are exact. Instead of ranking every row of a class in one
    window (one task per class), rows are counted per (class, hash bucket):
    buckets wholly inside the quota are test, buckets wholly beyond it train,
    and only each class's single boundary bucket is ranked row by row.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    rows = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    quotas = test_quotas(counts, test_fraction_tenths)
    spark = df.sparkSession
    label_type = df.schema[label].dataType
    quota_df = spark.createDataFrame(
        [(c, q) for c, q in quotas.items()],
        f"`{label}` {label_type.simpleString()}, _q long")
    buckets = (rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
               .join(quota_df, label)
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   Window.partitionBy(label).orderBy("_b")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(label, "_b", "_q", "_n", "_before"))
    tagged = rows.join(buckets, [label, "_b"])
    whole = tagged.where((F.col("_before") + F.col("_n") <= F.col("_q"))
                         | (F.col("_before") >= F.col("_q")))
    whole = whole.withColumn(split_col, F.when(F.col("_before") < F.col("_q"), "test")
                             .otherwise("train"))
    edge = tagged.where((F.col("_before") < F.col("_q"))
                        & (F.col("_before") + F.col("_n") > F.col("_q")))
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *keys))
    edge = edge.withColumn(split_col, F.when(F.col("_before") + rank <= F.col("_q"), "test")
                           .otherwise("train"))
    return whole.unionByName(edge).drop("_h", "_b", "_q", "_n", "_before")


def standard_scale_fit(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature over ``train``.

    A fixed number of values (two per feature) comes back to the driver.
    """
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def standard_scale_apply(df: DataFrame, stats: dict[str, tuple[float, float]],
                         suffix: str = "_z") -> DataFrame:
    """f_z = (x - mean) / sd, or x - mean when sd is 0."""
    out = df
    for f, (mean, sd) in stats.items():
        x = F.col(f).cast("double") - F.lit(mean if mean is not None else 0.0)
        out = out.withColumn(f + suffix, x / F.lit(sd) if sd else x)
    return out


def label_codes(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """0-based position of each row's value among the sorted distinct non-null values.

    Strings compare by Unicode code point (Spark's binary order), so upper
    case sorts first. Null gets a null code. Ranking runs over the distinct
    values only.
    """
    values = (df.where(F.col(column).isNotNull()).select(column).distinct()
              .withColumn(code_col, (F.dense_rank().over(Window.orderBy(column)) - 1).cast("int")))
    return df.join(values, column, "left")


def temporal_split(activity: DataFrame, holdout_year: int = 1998) -> DataFrame:
    """'past' rows before the hold-out year, 'present' rows of it, and a 'future'
    copy of the present rows relabelled to the following year.

    One pass: each hold-out row is exploded into its present and future copy.
    """
    year = F.col("year")
    parts = F.when(year < holdout_year, F.array(F.lit("past"))).otherwise(
        F.array(F.lit("present"), F.lit("future")))
    rows = activity.where(year <= holdout_year).withColumn("part", F.explode(parts))
    return rows.withColumn("year", F.when(F.col("part") == "future",
                                          F.lit(holdout_year + 1)).otherwise(year).cast("int"))


def no_nulls(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
