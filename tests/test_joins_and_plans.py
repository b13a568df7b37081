"""Salted joins equal plain joins, and the physical plans stay JVM-side."""

from __future__ import annotations

from pyspark.sql import functions as F

from bankstar.operators import joins
from bankstar.operators.joins import hot_keys, salted_join
from bankstar.operators.star import distinct_rows
from bankstar.plans import cleaning, integrity


def test_salted_join_equals_plain_join(spark):
    big = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"))
    keyed = spark.createDataFrame([(k, f"name{k}") for k in range(0, 50, 2)] + [(7, "hot")],
                                  "k long, name string")
    hot = hot_keys(big, "k", threshold=300)
    assert hot is not None and {r.k for r in hot.collect()} == {7}
    for how in ("inner", "left"):
        want = sorted(big.join(keyed, "k", how).collect())
        got = sorted(salted_join(big, keyed, "k", how, hot=hot).select(*big.columns, "name")
                     .collect())
        assert got == sorted(r for r in want)


def test_copies_are_dropped_in_the_join_partitions(spark):
    ids = spark.range(2000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).alias("k"))
    keyed = spark.createDataFrame([(k, f"name{k}") for k in range(0, 50, 2)] + [(7, "hot")], "k long, name string")
    hot = hot_keys(ids, "k", threshold=300)
    want = sorted(ids.join(keyed, "k").select("id", "k", "name").collect())
    for salts in (None, hot):
        got = salted_join(ids.union(ids), keyed.hint("merge"), "k", hot=salts, salt_columns=["id"], id_column="id")
        assert sorted(got.select("id", "k", "name").collect()) == want
        assert _plan(got).split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 2  # one for each side


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_joins_take_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    big = spark.range(10 * tasks).selectExpr("id", "id % 97 AS k")
    keyed = spark.range(97).selectExpr("id AS k", "id * 2 AS twice").hint("broadcast")
    got = salted_join(big.union(big.limit(0)), keyed, "k", id_column="id")
    assert got.rdd.getNumPartitions() == tasks
    assert got.count() == got.where("twice = 2 * k").count() == 10 * tasks


def test_copies_in_large_tables_are_dropped_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    rows = spark.range(5 * tasks).selectExpr("id", "cast(id AS string) AS name")
    got = distinct_rows(rows.union(rows), "id")
    assert got.rdd.getNumPartitions() == tasks
    assert got.count() == 5 * tasks


def test_cleaning_drops_copies_where_it_looks_up_references(spark):
    accounts = spark.createDataFrame([(1,), (2,)], "account_id long")
    loans = [(1, 1, 930101), (1, 1, 930101), (1, 1, 930102), (2, 9, 930101), (2, 9, 930101), (3, 2, 931301)]
    rows = spark.createDataFrame(loans, "loan_id long, account_id long, date int")
    got = cleaning.with_reasons(rows, "loan", {"account": accounts}).collect()
    assert sorted((r.loan_id, r.date, r.reasons) for r in got) == [
        (1, 930101, []), (1, 930102, []), (2, 930101, ["account"]), (3, 931301, ["date"])]


def test_key_counts_of_many_rows_stay_in_the_tasks_given(spark):
    rows = spark.createDataFrame([(k % 5, 930101 + k % 3) for k in range(60)], "account_id long, date int")
    bridge = spark.createDataFrame([(k, k + 10) for k in range(5)], "account_id long, card_id long").hint("broadcast")
    got = integrity._weighted_keys(rows, bridge, 7)
    assert got.rdd.getNumPartitions() == 7
    assert sorted((r.card_id, r.date, r.w) for r in got.collect()) == [
        (k, date, 4) for k in range(10, 15) for date in (930101, 930102, 930103)]
