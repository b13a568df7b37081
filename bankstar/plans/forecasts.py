"""Forecasts of clients' yearly turnover that only ever look back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.operators import metrics, models, prep
from bankstar.plans.context import FeatureInputs
from bankstar.plans.features import client_year_activity_of
from bankstar.plans.mining import HOLDOUT_YEAR, encoded_activity
from bankstar.session import checkpoint_root, fresh_work_path

FEATURES = ["trans_amount", "trans_count", "balance", "client_age", "frequency_encoded", "district_encoded"]
LEAST_TRAINING = 30
FOREST_DEPTH = 10

MISS = 0.1  # share of clients whose turnover may lie outside the range
SIZE_CLASSES = 8
LEAST_IN_CLASS = 50


def year_pairs(ctx: FeatureInputs) -> DataFrame:
    """client_id, year and its turnover (target), with the features of the year before."""
    coded = encoded_activity(ctx)
    target = coded.select("client_id", "year", F.col("trans_amount").cast("double").alias("target"))
    before = coded.select("client_id", (F.col("year") + 1).alias("year"),
                          *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return target.join(before, ["client_id", "year"]).where(prep.no_nulls([*FEATURES, "target"]))


def turnover_backtest(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      max_depth: int = FOREST_DEPTH) -> DataFrame:
    """R^2 of three forecasts of each year's turnover, made from the year before.

    The year before itself is the naive forecast; least squares and a forest of 100 trees, at
    most ``max_depth`` deep, learn from all earlier pairs of years. A year counts if it has at
    least ``LEAST_TRAINING`` such pairs. The forecasts are stored below ``output_dir``, one
    folder for each year, by client_id and year.
    """
    checkpoint_root(spark)
    pairs = year_pairs(FeatureInputs(spark, source_dir)).checkpoint(eager=True)
    sizes = pairs.groupBy("year").count().orderBy("year").collect()  # one row for each year
    out = (output_dir or fresh_work_path(spark, "turnover_backtest")).rstrip("/")
    rows, n_train = [], 0
    for year, n_test in sizes:
        if n_train >= LEAST_TRAINING:
            train, path = pairs.where(F.col("year") < year), f"{out}/year={year}"
            coefficients = models.least_squares(train, FEATURES, "target")
            forest = models.forest_regressor(train, FEATURES, "target", ["client_id", "year"],
                                             models.ForestSize(max_depth))
            tested = models.predict_regressor(forest, pairs.where(F.col("year") == year), FEATURES).select(
                "client_id", "target", F.col("trans_amount").alias("persistence"),
                models.linear_predict(coefficients, FEATURES).alias("linear"), F.col("prediction").alias("forest"))
            tested.write.mode("overwrite").parquet(path)
            stored = spark.read.schema(tested.schema).parquet(path)
            scores = [metrics.scalar(metrics.r2(stored, "target", name), "r2") for name in ("persistence", "linear", "forest")]
            rows.append((year, n_train, n_test, *scores))
        n_train += n_test
    return spark.createDataFrame(rows, "holdout_year int, n_train long, n_test long, persistence_r2 double, "
                                       "linear_r2 double, forest_r2 double")


def _size_class(amount: Column, cuts: list[float]) -> Column:
    return sum((F.when(amount > cut, 1).otherwise(0) for cut in cuts), F.lit(0))


def turnover_interval(spark: SparkSession, source_dir: str, last_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Each client's turnover expected for the year after ``last_year``, and a range that should
    hold the true one nine times out of ten.

    The forecast is the turnover of ``last_year`` times the usual growth. Growth and the
    ends of the range are quantiles of what happened from the year before to ``last_year``, among
    clients of the same size who were new or not alike (a client's first year is seldom a
    whole one). Classes of fewer than ``LEAST_IN_CLASS`` clients take the quantiles of all.
    Nothing after ``last_year`` is read.
    """
    checkpoint_root(spark)
    amount = F.coalesce(F.col("trans_amount").cast("double"), F.lit(0.0))
    years = client_year_activity_of(FeatureInputs(spark, source_dir)).where(F.col("year") <= last_year).groupBy("client_id").agg(
        *[F.max(F.when(F.col("year") == last_year - back, amount)).alias(f"t{back}") for back in (0, 1, 2)]).checkpoint(eager=True)
    known = years.where("t0 is not null and t1 is not null")
    cuts = known.agg(F.percentile_approx("t1", [i / SIZE_CLASSES for i in range(1, SIZE_CLASSES)], 10_000)).first()[0] or []
    # On a log scale growth is a difference, also from nothing.
    growth = F.percentile_approx(F.log1p("t0") - F.log1p("t1"), [MISS / 2, 0.5, 1 - MISS / 2], 10_000)
    past = known.groupBy(_size_class(F.col("t1"), cuts).alias("size"), F.col("t2").isNull().alias("new")).agg(
        growth.alias("q"), F.count("*").alias("n")).where(F.col("n") >= LEAST_IN_CLASS)
    every = known.agg(growth.alias("all")).withColumn("all", F.coalesce("all", F.array(*[F.lit(0.0)] * 3)))
    now = years.where("t0 is not null").select("client_id", "t0", _size_class(F.col("t0"), cuts).alias("size"),
                                               F.col("t1").isNull().alias("new"))
    found = now.join(F.broadcast(past), ["size", "new"], "left").crossJoin(F.broadcast(every))  # few rows, and one row
    q = F.coalesce("q", "all")
    value = [F.greatest(F.expm1(F.log1p("t0") + q[i]), F.lit(0.0)) for i in range(3)]
    return found.select("client_id", F.lit(last_year + 1).alias("year"), value[1].alias("forecast"),
                        value[0].alias("low"), value[2].alias("high"))
