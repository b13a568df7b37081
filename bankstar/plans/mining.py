"""The mining tasks: loan status, segmentation, forecast and reliability.

Each task reads the sources, builds its feature table, checks that training is
possible (``training_guard``), fits two models and scores them on held-out
rows. Tasks are independent of each other. Feature tables are checkpointed to
the shared folder before fitting, so iterative fits re-read a short lineage
and survive the loss of an executor.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bankstar.functions.dates import parse_date_key
from bankstar.operators import clustering, metrics, models, prep, silhouette
from bankstar.plans import features as feat
from bankstar.plans.context import FeatureInputs
from bankstar.plans.sql_common import pd as _pd, with_ctes as _with
from bankstar.session import checkpoint_root, fresh_work_path
from bankstar.sources import read_table

LOAN_FEATURES = ["amount", "duration", "payments", "client_age", "loan_district", "account_date"]
LOAN_KEYS = ["loan_id", "card_id"]
SEGMENT_FEATURES = ["age", "total_transactions", "avg_transaction_amount", "avg_balance",
                    "has_loan", "avg_loan_amount", "has_card"]
FORECAST_FEATURES = ["trans_count", "balance", "client_age", "frequency_encoded",
                     "district_encoded"]
RELIABILITY_FEATURES = ["total_transactions", "avg_balance"]
HOLDOUT_YEAR = 1998


def _round4(x) -> float:
    return 0.0 if x is None else float(np.rint(float(x) * 1e4) / 1e4)


def _saved(df: DataFrame) -> DataFrame:
    """Checkpoint a table to the shared folder, so that it is computed once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _stable(df: DataFrame) -> DataFrame:
    """Checkpoint a feature table to the shared folder and cache it for fitting."""
    return _saved(df).cache()


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir.rstrip("/") if output_dir else fresh_work_path(spark, name)


# --- loan-status inputs ------------------------------------------------------

def loan_rows(ctx: FeatureInputs) -> DataFrame:
    """loan_features rows with no null feature or label."""
    return feat.loan_features_of(ctx).where(prep.no_nulls(LOAN_FEATURES + ["status"]))


def split_loans(ctx: FeatureInputs) -> DataFrame:
    return prep.stratified_split(_saved(loan_rows(ctx)), "status", LOAN_KEYS)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """70/30 train-test split of the loan rows, stratified by status, seed 42."""
    return split_loans(FeatureInputs(spark, source_dir)).select(*LOAN_KEYS, "status", "split")


def scale_loans(split: DataFrame) -> DataFrame:
    stats = prep.standard_scale_fit(split.where(F.col("split") == "train"), LOAN_FEATURES)
    return prep.standard_scale_apply(split, stats)


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six loan features standardised with training-row statistics."""
    scaled = scale_loans(_stable(split_loans(FeatureInputs(spark, source_dir))))
    return scaled.select(*LOAN_KEYS, "split", *[f + "_z" for f in LOAN_FEATURES])


# --- forecast inputs ---------------------------------------------------------

def encoded_activity(ctx: FeatureInputs) -> DataFrame:
    """Client-year activity with frequency and district codes.

    The activity is checkpointed first: the two code tables and the rows
    themselves all read it.
    """
    checkpoint_root(ctx.spark)
    activity = feat.client_year_activity_of(ctx).checkpoint(eager=True)
    coded = prep.label_codes(activity, "frequency", "frequency_encoded")
    return prep.label_codes(coded, "district_name", "district_encoded")


def label_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted-order integer codes of frequency and district name per client-year."""
    return encoded_activity(FeatureInputs(spark, source_dir)).select(
        "client_id", "year", "frequency", "frequency_encoded", "district_name",
        "district_encoded")


def temporal_split(spark: SparkSession, source_dir: str,
                   holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Client-year activity split into past, present and a next-year copy."""
    activity = feat.client_year_activity(spark, source_dir)
    return prep.temporal_split(activity, holdout_year)


def forecast_rows(ctx: FeatureInputs, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    parts = prep.temporal_split(encoded_activity(ctx), holdout_year)
    return parts.where(prep.no_nulls(FORECAST_FEATURES + ["trans_amount"]))


# --- guard -------------------------------------------------------------------

def _guard_rows(ctx: FeatureInputs, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    loans = loan_rows(ctx).agg(F.lit("loan_status").alias("task"),
                               F.count(F.lit(1)).alias("n_rows"),
                               F.countDistinct("status").alias("n_classes"))
    seg = feat.client_features_of(ctx).agg(F.lit("segmentation").alias("task"),
                                           F.count(F.lit(1)).alias("n_rows"),
                                           F.lit(None).cast("long").alias("n_classes"))
    fc = (forecast_rows(ctx, holdout_year).where(F.col("part").isin("past", "present"))
          .agg(F.lit("forecast").alias("task"), F.count(F.lit(1)).alias("n_rows"),
               F.lit(None).cast("long").alias("n_classes"),
               F.sum(F.when(F.col("part") == "past", 1).otherwise(0)).alias("n_past"),
               F.sum(F.when(F.col("part") == "present", 1).otherwise(0)).alias("n_present")))
    rel = feat.reliability_features_of(ctx).agg(F.lit("reliability").alias("task"),
                                                F.count(F.lit(1)).alias("n_rows"),
                                                F.countDistinct("loan_status").alias("n_classes"))
    labelled = (loans.unionByName(seg).unionByName(rel)
                .withColumn("runnable", (F.col("n_rows") > 0)
                            & (F.col("n_classes").isNull() | (F.col("n_classes") >= 2))))
    fc = fc.withColumn("runnable", (F.coalesce("n_past", F.lit(0)) > 0)
                       & (F.coalesce("n_present", F.lit(0)) > 0)).drop("n_past", "n_present")
    return labelled.unionByName(fc).select("task", F.col("n_rows").cast("long"),
                                           F.col("n_classes").cast("long"), "runnable")


def training_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task: training rows, classes and whether the task can run."""
    return _guard_rows(FeatureInputs(spark, source_dir))


# --- loan status -------------------------------------------------------------

def _loan_models(ctx: FeatureInputs):
    split = _stable(split_loans(ctx))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    n_train = train.count()
    classes = train.select("status").distinct().count()
    return split, train, test, n_train, classes


def _lr_predictions(split: DataFrame, n_train: int) -> DataFrame:
    scaled = scale_loans(split)
    zs = [f + "_z" for f in LOAN_FEATURES]
    train = scaled.where(F.col("split") == "train")
    test = scaled.where(F.col("split") == "test")
    pred = models.logistic_regression(train, test, zs, "status", LOAN_KEYS, n_train)
    return pred.select(*LOAN_KEYS, "status", "prediction")


def _rf_loan_predictions(train: DataFrame, test: DataFrame,
                         forest: models.ForestSize = models.ForestSize()) -> DataFrame:
    pred = models.forest_classifier(train, test, LOAN_FEATURES, "status", LOAN_KEYS, forest)
    return pred.select(*LOAN_KEYS, "status", "prediction")


def logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-row predictions of the scaled multinomial logistic regression."""
    split, train, test, n_train, classes = _loan_models(FeatureInputs(spark, source_dir))
    if n_train == 0 or classes < 1:
        return spark.createDataFrame([], "loan_id long, card_id long, status string, "
                                         "prediction string")
    return _lr_predictions(split, n_train)


def forest_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-row predictions of the 100-tree random forest on unscaled loan features."""
    split, train, test, n_train, classes = _loan_models(FeatureInputs(spark, source_dir))
    if n_train == 0:
        return spark.createDataFrame([], "loan_id long, card_id long, status string, "
                                         "prediction string")
    return _rf_loan_predictions(train, test)


def _class_scores(pred: DataFrame, truth: str, f1_kind: str) -> tuple[float, float]:
    pairs = pred.select(F.col(truth).alias("truth"), "prediction")
    acc = metrics.scalar(metrics.accuracy(pairs), "accuracy")
    f1 = metrics.scalar(getattr(metrics, f1_kind)(pairs), f1_kind)
    return _round4(acc), _round4(f1)


def loan_status_task(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     forest: models.ForestSize = models.ForestSize()) -> DataFrame:
    """Logistic regression versus random forest on loan status; test predictions stored."""
    schema = "model string, accuracy double, f1_macro double"
    ctx = FeatureInputs(spark, source_dir)
    split, train, test, n_train, classes = _loan_models(ctx)
    total = split.count()
    all_classes = split.select("status").distinct().count()
    if total == 0 or all_classes < 2:
        return spark.createDataFrame([("no_data", 0.0, 0.0)], schema)
    out = _out(spark, output_dir, "loan_status_task")
    rows = []
    for name, pred in (("logistic_regression", _lr_predictions(split, n_train)),
                       ("random_forest", _rf_loan_predictions(train, test, forest))):
        pred = pred.checkpoint(eager=True)
        pred.write.mode("overwrite").parquet(f"{out}/predictions/{name}")
        rows.append((name, *_class_scores(pred, "status", "f1_macro")))
    split.unpersist()
    return spark.createDataFrame(rows, schema)


# --- segmentation ------------------------------------------------------------

def _segment_points(ctx: FeatureInputs) -> DataFrame:
    return _stable(feat.client_features_of(ctx))


def kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three centroid clusters of all clients over the seven unscaled features."""
    points = _segment_points(FeatureInputs(spark, source_dir))
    if points.limit(3).count() < 3:
        return points.select("client_id", F.lit(0).alias("cluster"))
    return clustering.kmeans(points, "client_id", SEGMENT_FEATURES)


def hierarchical_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three clusters of all clients by Ward linkage over the seven unscaled features."""
    points = _segment_points(FeatureInputs(spark, source_dir))
    return clustering.ward(points, "client_id", SEGMENT_FEATURES)


def _silhouette_values(labelled: DataFrame, names: list[str], sampled: bool) -> list[float | None]:
    """The silhouette of each labelling, a column of ``labelled``."""
    if not sampled:
        return list(silhouette.silhouettes_exact(labelled, "client_id", names, SEGMENT_FEATURES).first())
    return [silhouette.silhouette_sampled(labelled, "client_id", name, SEGMENT_FEATURES).first()["silhouette"]
            for name in names]


def segmentation_task(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None, sampled: bool = False) -> DataFrame:
    """k-means versus Ward on all clients, scored by silhouette; labels stored.

    The silhouette is exact, which takes time quadratic in the clients; with
    ``sampled`` it is the linear estimate from seeded anchor points.
    """
    schema = "model string, clusters int, silhouette double"
    points = _segment_points(FeatureInputs(spark, source_dir))
    n = points.count()
    if n == 0:
        return spark.createDataFrame([("no_data", 0, 0.0)], schema)
    out = _out(spark, output_dir, "segmentation_task")
    clusters, labelled = {}, points
    for name, fit in (("kmeans", clustering.kmeans), ("ward", clustering.ward)):
        if name == "kmeans" and points.select(*SEGMENT_FEATURES).distinct().limit(3).count() < 3:
            labels = points.select("client_id", F.lit(0).alias("cluster"))
        else:
            labels = fit(points, "client_id", SEGMENT_FEATURES)
        labels = labels.checkpoint(eager=True)
        labels.write.mode("overwrite").parquet(f"{out}/labels/{name}")
        clusters[name] = labels.agg(F.countDistinct("cluster")).first()[0]
        labelled = labelled.join(labels.withColumnRenamed("cluster", name), "client_id")
    scores = _silhouette_values(labelled, list(clusters), sampled)
    points.unpersist()
    return spark.createDataFrame([(name, k, _round4(score)) for (name, k), score in zip(clusters.items(), scores)],
                                 schema)


# --- forecast ----------------------------------------------------------------

def _forecast_inputs(ctx: FeatureInputs, holdout_year: int):
    rows = _stable(forecast_rows(ctx, holdout_year))
    past = rows.where(F.col("part") == "past")
    present = rows.where(F.col("part") == "present")
    future = rows.where(F.col("part") == "future")
    return rows, past, present, future


def linear_regression(spark: SparkSession, source_dir: str,
                      holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Intercept and coefficients of the least-squares turnover fit on past years."""
    _, past, _, _ = _forecast_inputs(FeatureInputs(spark, source_dir), holdout_year)
    coefs = models.least_squares(past, FORECAST_FEATURES, "trans_amount")
    data = [] if coefs is None else [(t, coefs[t]) for t in ["intercept", *FORECAST_FEATURES]]
    return spark.createDataFrame(data, "term string, coefficient double")


def forest_regressor(spark: SparkSession, source_dir: str,
                     holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Hold-out-year predictions of the 100-tree regression forest."""
    _, past, present, _ = _forecast_inputs(FeatureInputs(spark, source_dir), holdout_year)
    schema = "client_id long, year int, trans_amount double, prediction double"
    if past.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    model = models.forest_regressor(past, FORECAST_FEATURES, "trans_amount",
                                    ["client_id", "year"])
    pred = models.predict_regressor(model, present, FORECAST_FEATURES)
    return pred.select("client_id", "year", F.col("trans_amount").cast("double"), "prediction")


_FUTURE_COLUMNS = ["client_id", "year", "lr_trans_amount", "rf_trans_amount"]


def _scored(rows: DataFrame, coefs, forest) -> DataFrame:
    """Rows with the least-squares and the forest prediction of each."""
    lr = rows.withColumn("lr_trans_amount", models.linear_predict(coefs, FORECAST_FEATURES))
    both = models.predict_regressor(forest, lr, FORECAST_FEATURES)
    return both.withColumnRenamed("prediction", "rf_trans_amount")


def _future_predictions(future: DataFrame, coefs, forest) -> DataFrame:
    return _scored(future, coefs, forest).select(*_FUTURE_COLUMNS)


def forecast_task(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  holdout_year: int = HOLDOUT_YEAR,
                  forest: models.ForestSize = models.ForestSize()) -> DataFrame:
    """Least squares versus regression forest, r2 on the hold-out year."""
    schema = "model string, r2 double"
    ctx = FeatureInputs(spark, source_dir)
    rows, past, present, future = _forecast_inputs(ctx, holdout_year)
    if past.limit(1).count() == 0 or present.limit(1).count() == 0:
        return spark.createDataFrame([("no_data", 0.0)], schema)
    coefs = models.least_squares(past, FORECAST_FEATURES, "trans_amount")
    fitted = models.forest_regressor(past, FORECAST_FEATURES, "trans_amount",
                                     ["client_id", "year"], forest)
    out = _out(spark, output_dir, "forecast_task")
    # Both models score the present and the future rows in one pass: the
    # trees are grown once, and the scores are stored.
    scored = _scored(rows.where(F.col("part") != "past"), coefs, fitted).checkpoint(eager=True)
    tested = scored.where(F.col("part") == "present")
    scores = []
    for name, col in (("linear_regression", "lr_trans_amount"),
                      ("random_forest", "rf_trans_amount")):
        pred = tested.select("client_id", "year", F.col("trans_amount").cast("double"),
                             F.col(col).alias("prediction"))
        pred.write.mode("overwrite").parquet(f"{out}/predictions/{name}")
        stored = spark.read.parquet(f"{out}/predictions/{name}")
        value = metrics.scalar(metrics.r2(stored.select(F.col("trans_amount").alias("truth"),
                                                        "prediction")), "r2")
        scores.append((name, _round4(value)))
    scored.where(F.col("part") == "future").select(*_FUTURE_COLUMNS).write.mode(
        "overwrite").parquet(f"{out}/next_year_forecast")
    rows.unpersist()
    return spark.createDataFrame(scores, schema)


def next_year_forecast(spark: SparkSession, source_dir: str, holdout_year: int = HOLDOUT_YEAR,
                       output_dir: str | None = None,
                       forest: models.ForestSize = models.ForestSize()) -> DataFrame:
    """Both forecast models applied to the next-year copies of the hold-out rows.

    The predictions are stored below ``output_dir`` and returned as read back.
    """
    ctx = FeatureInputs(spark, source_dir)
    rows, past, present, future = _forecast_inputs(ctx, holdout_year)
    schema = "client_id long, year int, lr_trans_amount double, rf_trans_amount double"
    if past.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    coefs = models.least_squares(past, FORECAST_FEATURES, "trans_amount")
    fitted = models.forest_regressor(past, FORECAST_FEATURES, "trans_amount",
                                     ["client_id", "year"], forest)
    path = f"{_out(spark, output_dir, 'next_year_forecast')}/predictions"
    predictions = _future_predictions(future, coefs, fitted)
    predictions.write.mode("overwrite").parquet(path)
    return spark.read.schema(predictions.schema).parquet(path)


def turnover_persistence(spark: SparkSession, source_dir: str,
                         holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """R^2 of the naive forecast "a client's hold-out-year turnover equals the
    year before's", over clients active in both years: the baseline that the
    forecast models have to beat.

    One aggregation: the two years of client-year activity are grouped by
    client (no self-join), then reduced to the R^2 sums.
    """
    activity = feat.client_year_activity_of(FeatureInputs(spark, source_dir))
    year = F.col("year")
    amount = F.col("trans_amount").cast("double")
    pairs = (activity.where(year.isin(holdout_year - 1, holdout_year))
             .groupBy("client_id")
             .agg(F.sum(F.when(year == holdout_year, amount)).alias("truth"),
                  F.sum(F.when(year == holdout_year - 1, amount)).alias("prediction"))
             .where(F.col("truth").isNotNull() & F.col("prediction").isNotNull()))
    return pairs.agg(*metrics.r2_sums()).select(
        F.lit(holdout_year).cast("int").alias("holdout_year"),
        F.col("n").alias("n_clients"), metrics.r2_from_sums().alias("r2"))


# --- reliability -------------------------------------------------------------

def _reliability_split(ctx: FeatureInputs) -> DataFrame:
    rows = _saved(feat.reliability_features_of(ctx))
    return _stable(prep.stratified_split(rows, "loan_status", ["client_id"]))


def _svc_predictions(split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train")
    stats = prep.standard_scale_fit(train, RELIABILITY_FEATURES)
    scaled = prep.standard_scale_apply(split, stats)
    zs = [f + "_z" for f in RELIABILITY_FEATURES]
    tr = scaled.where(F.col("split") == "train")
    te = scaled.where(F.col("split") == "test")
    pred = models.linear_svc(tr, te, zs, "loan_status", ["client_id"])
    return pred.select("client_id", "loan_status", F.col("prediction").cast("double"))


def linear_svc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-row predictions of one-vs-rest linear SVMs on clients' mean loan score."""
    split = _reliability_split(FeatureInputs(spark, source_dir))
    if split.where(F.col("split") == "train").select("loan_status").distinct().count() < 2:
        return split.where(F.col("split") == "test").select(
            "client_id", "loan_status", F.col("loan_status").alias("prediction"))
    return _svc_predictions(split)


def reliability_task(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     forest: models.ForestSize = models.ForestSize()) -> DataFrame:
    """Linear SVM versus random forest on clients' mean repayment score."""
    schema = "model string, accuracy double, f1_weighted double"
    split = _reliability_split(FeatureInputs(spark, source_dir))
    n = split.count()
    classes = split.select("loan_status").distinct().count()
    train_classes = split.where(F.col("split") == "train").select("loan_status").distinct().count()
    if n == 0 or classes < 2 or train_classes < 2:
        return spark.createDataFrame([("no_data", 0.0, 0.0)], schema)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    out = _out(spark, output_dir, "reliability_task")
    rf = models.forest_classifier(train, test, RELIABILITY_FEATURES, "loan_status",
                                  ["client_id"], forest).select(
        "client_id", "loan_status", F.col("prediction").cast("double"))
    rows = []
    for name, pred in (("linear_svm", _svc_predictions(split)), ("random_forest", rf)):
        pred = pred.checkpoint(eager=True)
        pred.write.mode("overwrite").parquet(f"{out}/predictions/{name}")
        rows.append((name, *_class_scores(pred, "loan_status", "f1_weighted")))
    split.unpersist()
    return spark.createDataFrame(rows, schema)


# --- the whole mining program -------------------------------------------------

_METRICS = {
    "loan_status": ("loan_status_task", ["accuracy", "f1_macro"]),
    "segmentation": ("segmentation_task", ["clusters", "silhouette"]),
    "forecast": ("forecast_task", ["r2"]),
    "reliability": ("reliability_task", ["accuracy", "f1_weighted"]),
}


def mining_run(spark: SparkSession, source_dir: str, output_dir: str | None = None,
               forest: models.ForestSize = models.ForestSize()) -> DataFrame:
    """Run the four tasks and gather one scoreboard (task, model, metric, value).

    The scoreboard, each task's test predictions and the next-year forecast
    are stored under ``output_dir``. The tasks run side by side: each has many short
    jobs, which alone leave most of a cluster idle.
    """
    out = _out(spark, output_dir, "mining_run")
    tasks = {"loan_status": loan_status_task, "segmentation": segmentation_task,
             "forecast": forecast_task, "reliability": reliability_task}

    def run(task: str) -> list[Row]:
        size = {} if task == "segmentation" else {"forest": forest}
        return tasks[task](spark, source_dir, output_dir=f"{out}/{task}", **size).collect()

    with ThreadPoolExecutor(len(tasks)) as pool:
        results = pool.map(inheritable_thread_target(spark)(run), tasks)
        rows = [(task, r["model"], metric, float(r[metric])) for task, scores in zip(tasks, results)
                for r in scores for metric in _METRICS[task][1]]
    board = spark.createDataFrame(rows, "task string, model string, metric string, value double")
    board.write.mode("overwrite").parquet(f"{out}/scoreboard")
    return spark.read.parquet(f"{out}/scoreboard")


# --- metric demonstrations on stand-in predictions ---------------------------

# A loan whose grant month plus duration falls within 2001 has ended.
LAST_MONTH_INDEX = 2001 * 12 + 12


def loan_end_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """(truth, prediction) per distinct loan on a real day: 'A' if ended, else 'C'."""
    loans = read_table(spark, source_dir, "loan").select(
        "loan_id", "account_id", "date", "amount", "duration", "payments", "status").distinct()
    day = parse_date_key("date")
    ended = F.year(day) * 12 + F.month(day) + F.col("duration") <= LAST_MONTH_INDEX
    return loans.where(day.isNotNull()).select(
        F.col("status").alias("truth"), F.when(ended, "A").otherwise("C").alias("prediction"))


def accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the loan-end rule against the stored status."""
    return metrics.accuracy(loan_end_pairs(spark, source_dir))


def f1_macro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Macro F1 of the loan-end rule against the stored status."""
    return metrics.f1_macro(loan_end_pairs(spark, source_dir))


def f1_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support-weighted F1 of the loan-end rule against the stored status."""
    return metrics.f1_weighted(loan_end_pairs(spark, source_dir))


def region_points(ctx: FeatureInputs) -> DataFrame:
    """client_features points labelled by the region of the client's home district."""
    regions = (ctx.source.client.select("client_id", "district_id")
               .join(ctx.source.district.select(F.col("A1").alias("district_id"), F.col("A3").alias("region")),
                     "district_id"))
    return feat.client_features_of(ctx).join(regions.select("client_id", "region"), "client_id")


def silhouette_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact Euclidean silhouette of clients grouped by home region."""
    pts = region_points(FeatureInputs(spark, source_dir))
    return silhouette.silhouette_exact(pts, "client_id", "region", SEGMENT_FEATURES)


def silhouette_sampled_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchor estimate (2,000 seeded anchors) of the same silhouette."""
    pts = region_points(FeatureInputs(spark, source_dir))
    return silhouette.silhouette_sampled(pts, "client_id", "region", SEGMENT_FEATURES)


def cluster_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct home regions among clients with a known district."""
    client = read_table(spark, source_dir, "client", ("client_id", "district_id"))
    district = read_table(spark, source_dir, "district", ("A1", "A3"))
    labelled = client.join(district, client.district_id == district.A1)
    return labelled.agg(F.countDistinct("A3").alias("clusters"),
                        F.count(F.lit(1)).alias("n_points"))


# --- reference SQL (DuckDB, over the source tables as views) ----------------

_PAIRS = f"""
, pairs AS (
  SELECT status AS truth,
         CASE WHEN year({_pd('date')}) * 12 + month({_pd('date')}) + duration <= {LAST_MONTH_INDEX}
              THEN 'A' ELSE 'C' END AS prediction
  FROM dloan WHERE {_pd('date')} IS NOT NULL),
classes AS (SELECT truth AS c FROM pairs UNION SELECT prediction FROM pairs),
per_class AS (
  SELECT c, (SELECT count(*) FROM pairs WHERE truth = c) AS n_true,
         (SELECT count(*) FROM pairs WHERE prediction = c) AS n_pred,
         (SELECT count(*) FROM pairs WHERE truth = c AND prediction = c) AS tp FROM classes),
f1s AS (SELECT c, n_true, CASE WHEN n_true + n_pred = 0 THEN 0.0
                               ELSE 2.0 * tp / (n_true + n_pred) END AS f1 FROM per_class)
"""
ACCURACY_SQL = _with(_PAIRS + """
SELECT count(*) AS n_pairs, avg(CASE WHEN truth = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pairs""")
F1_MACRO_SQL = _with(_PAIRS + "SELECT avg(f1) AS f1_macro FROM f1s")
F1_WEIGHTED_SQL = _with(_PAIRS + "SELECT sum(f1 * n_true) / sum(n_true) AS f1_weighted FROM f1s")

_POINTS = """
, pts AS (
  SELECT f.client_id AS id, r.label, CAST(f.age AS DOUBLE) AS x1,
         CAST(f.total_transactions AS DOUBLE) AS x2, f.avg_transaction_amount AS x3,
         f.avg_balance AS x4, CAST(f.has_loan AS DOUBLE) AS x5, f.avg_loan_amount AS x6,
         CAST(f.has_card AS DOUBLE) AS x7
  FROM client_features f JOIN region_labels r ON r.client_id = f.client_id),
per AS (
  SELECT p.id, p.label AS own, q.label AS other, avg(sqrt((p.x1 - q.x1) ^ 2 + (p.x2 - q.x2) ^ 2
         + (p.x3 - q.x3) ^ 2 + (p.x4 - q.x4) ^ 2 + (p.x5 - q.x5) ^ 2 + (p.x6 - q.x6) ^ 2
         + (p.x7 - q.x7) ^ 2)) AS m
  FROM pts p JOIN pts q ON p.id <> q.id GROUP BY p.id, p.label, q.label),
ab AS (SELECT p.id, max(CASE WHEN own = other THEN m END) AS a,
              min(CASE WHEN own <> other THEN m END) AS b
       FROM pts p LEFT JOIN per ON per.id = p.id GROUP BY p.id),
s AS (SELECT id, CASE WHEN a IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                      ELSE (b - a) / greatest(a, b) END AS s FROM ab)
"""
SILHOUETTE_SQL = _with(_POINTS + """
SELECT CASE WHEN (SELECT count(DISTINCT label) FROM pts) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM s""")
SILHOUETTE_SAMPLED_SMALL_SQL = _with(_POINTS + """
SELECT CASE WHEN (SELECT count(DISTINCT label) FROM pts) < 2 THEN NULL ELSE avg(s) END AS silhouette,
       count(*) AS n_anchors FROM s""")
CLUSTER_COUNT_SQL = _with("""
SELECT count(DISTINCT label) AS clusters, count(*) AS n_points FROM region_labels""")
LABEL_ENCODE_SQL = _with("""
, fc AS (SELECT frequency, CAST(row_number() OVER (ORDER BY frequency) - 1 AS INTEGER) AS code
         FROM (SELECT DISTINCT frequency FROM client_year_activity WHERE frequency IS NOT NULL)),
dc AS (SELECT district_name, CAST(row_number() OVER (ORDER BY district_name) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT district_name FROM client_year_activity WHERE district_name IS NOT NULL))
SELECT a.client_id, a.year, a.frequency, fc.code AS frequency_encoded, a.district_name,
       dc.code AS district_encoded
FROM client_year_activity a LEFT JOIN fc ON fc.frequency = a.frequency
LEFT JOIN dc ON dc.district_name = a.district_name""")
TEMPORAL_SPLIT_SQL = _with(f"""
SELECT *, 'past' AS part FROM client_year_activity WHERE year < {HOLDOUT_YEAR}
UNION ALL SELECT *, 'present' FROM client_year_activity WHERE year = {HOLDOUT_YEAR}
UNION ALL SELECT client_id, CAST({HOLDOUT_YEAR + 1} AS INTEGER), trans_amount, trans_count, balance,
       frequency, district_name, client_age, 'future' FROM client_year_activity
WHERE year = {HOLDOUT_YEAR}""")
TRAINING_GUARD_SQL = _with(f"""
, lf AS (SELECT f.amount, f.duration, f.payments, ca.age AS client_age, f.district_id, a.date, f.status
         FROM fact_loan f JOIN client_age ca ON ca.client_id = f.client_id
         JOIN account a ON a.account_id = f.account_id),
lrows AS (SELECT * FROM lf WHERE amount IS NOT NULL AND duration IS NOT NULL AND payments IS NOT NULL
          AND client_age IS NOT NULL AND district_id IS NOT NULL AND date IS NOT NULL
          AND status IS NOT NULL),
frows AS (SELECT year FROM client_year_activity WHERE year <= {HOLDOUT_YEAR}
          AND trans_count IS NOT NULL AND balance IS NOT NULL AND client_age IS NOT NULL
          AND frequency IS NOT NULL AND district_name IS NOT NULL),
rel AS (SELECT c.client_id, coalesce(s.loan_status, 0) AS loan_status
        FROM client c LEFT JOIN client_loan_status s ON s.client_id = c.client_id),
g AS (
  SELECT 'loan_status' AS task, (SELECT count(*) FROM lrows) AS n_rows,
         (SELECT count(DISTINCT status) FROM lrows) AS n_classes, NULL AS ok
  UNION ALL SELECT 'segmentation', (SELECT count(*) FROM client), NULL, NULL
  UNION ALL SELECT 'forecast', (SELECT count(*) FROM frows), NULL,
         (SELECT count(*) FILTER (WHERE year < {HOLDOUT_YEAR}) > 0
                 AND count(*) FILTER (WHERE year = {HOLDOUT_YEAR}) > 0 FROM frows)
  UNION ALL SELECT 'reliability', (SELECT count(*) FROM rel),
         (SELECT count(DISTINCT loan_status) FROM rel), NULL)
SELECT task, n_rows, CAST(n_classes AS BIGINT) AS n_classes,
       CASE WHEN task = 'forecast' THEN ok
            ELSE n_rows > 0 AND (n_classes IS NULL OR n_classes >= 2) END AS runnable
FROM g""")

TURNOVER_PERSISTENCE_SQL = _with(f"""
, pairs AS (
  SELECT client_id,
         sum(CASE WHEN year = {HOLDOUT_YEAR} THEN CAST(trans_amount AS DOUBLE) END) AS truth,
         sum(CASE WHEN year = {HOLDOUT_YEAR - 1} THEN CAST(trans_amount AS DOUBLE) END) AS prediction
  FROM client_year_activity WHERE year IN ({HOLDOUT_YEAR - 1}, {HOLDOUT_YEAR})
  GROUP BY client_id),
kept AS (SELECT * FROM pairs WHERE truth IS NOT NULL AND prediction IS NOT NULL),
sums AS (SELECT sum((truth - prediction) * (truth - prediction)) AS sse,
                var_pop(truth) * count(truth) AS sst, count(truth) AS n FROM kept)
SELECT CAST({HOLDOUT_YEAR} AS INTEGER) AS holdout_year, n AS n_clients,
       CASE WHEN n = 0 THEN NULL
            WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM sums
""")
