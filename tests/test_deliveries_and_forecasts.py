"""Broken CSV records, incremental loads, active clients and forecasts that look back only."""

from __future__ import annotations

import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankstar.operators import joins
from bankstar.plans import deliveries, forecasts, history
from bankstar.plans.context import FeatureInputs, StarInputs
from bankstar.plans.features import client_year_activity
from bankstar.sources.quarantine import load_with_quarantine
from tests.conftest import table_dir


def fresh(scratch_dir: str) -> Path:
    folder = Path(f"{scratch_dir}/{uuid.uuid4().hex[:8]}")
    folder.mkdir()
    return folder


def test_broken_records_are_set_aside(spark, scratch_dir):
    folder = fresh(scratch_dir)
    # Made-up deliveries with missing and surplus fields, quotes and line breaks.
    (folder / "disp.csv").write_text('disp_id;client_id;account_id;type\n1;2;3;OWNER\n4;5;6\n7;8;9;OWNER;x\n'
                                     '10;;;"a;b"\n11;12;"13;1";"say ""no""\nnow";\n;;;\nx\n')
    (folder / "card.csv").mkdir()
    (folder / "card.csv" / "a.csv").write_text("card_id;disp_id;type;issued\n1;2;gold;980101 00:00:00\n")
    (folder / "card.csv" / "b.csv").write_text("card_id;disp_id;type;issued\n3;4;gold\n")
    broken, counts = load_with_quarantine(spark, str(folder), f"{folder}/out")
    assert {tuple(r)[:4] for r in broken.collect()} == {
        ("disp", 4, 3, "4;5;6"), ("disp", 7, 5, "7;8;9;OWNER;x"), ("disp", None, 1, "x"),
        ("disp", 11, 5, '11;12;"13;1";"say ""no""\nnow";'), ("card", 3, 3, "3;4;gold")}
    assert {tuple(r) for r in counts.collect()} == {
        ("disp", "disp.csv", 3, 4), ("card", "a.csv", 1, 0), ("card", "b.csv", 0, 1)}
    loaded = spark.read.parquet(f"{folder}/out/tables/disp")
    assert {tuple(r) for r in loaded.collect()} == {(1, 2, 3, "OWNER"), (10, None, None, "a;b"), (None,) * 4}


def test_stopped_load_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    folder, table = fresh(scratch_dir), f"{scratch_dir}/{uuid.uuid4().hex[:8]}"
    header = "disp_id;client_id;account_id;type\n"
    (folder / "one.csv").write_text(header + "1;2;3;OWNER\n1;2;3;OWNER\n")
    (folder / "two.csv").write_text(header + "4;5;6;OWNER\n")

    def load(delivery):
        report = deliveries.load_delivery(spark, str(folder), table, "disp", delivery).collect()
        return {tuple(r) for r in report}, {r["disp_id"] for r in deliveries.published(spark, table).collect()}

    assert deliveries.published(spark, table) is None
    assert load("a") == ({("one.csv", "new", 2), ("two.csv", "new", 1)}, {1, 4})
    (folder / "two.csv").write_text(header + "7;5;6;OWNER\n")
    (folder / "three.csv").write_text(header + "8;5;6;OWNER\n")
    with monkeypatch.context() as stopped:
        stopped.setattr(deliveries, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load("b")
    assert {r["disp_id"] for r in deliveries.published(spark, table).collect()} == {1, 4}
    assert load("b") == ({("one.csv", "same", 0), ("two.csv", "changed", 1), ("three.csv", "new", 1)}, {1, 7, 8})
    assert load("b")[0] == {("one.csv", "same", 0), ("two.csv", "same", 0), ("three.csv", "same", 0)}


def test_large_tables_lose_copies_in_more_tasks(spark, scratch_dir, monkeypatch):
    folder, table = fresh(scratch_dir), f"{scratch_dir}/{uuid.uuid4().hex[:8]}"
    (folder / "one.csv").write_text("disp_id;client_id;account_id;type\n" + "".join(
        f"{i % 60};2;3;OWNER\n" for i in range(120)))
    deliveries.load_delivery(spark, str(folder), table, "disp", "a")
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    rows = deliveries.published(spark, table)
    assert rows.rdd.getNumPartitions() == 12 and rows.count() == 60


def test_monthly_balances_drop_copies_once(spark):
    plan = history.account_month_snapshot(spark, table_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Aggregate [trans_id") == 1


def test_backtest_scores(spark, scratch_dir):
    tables, out = table_dir("sf0.01"), f"{scratch_dir}/{uuid.uuid4().hex[:8]}"
    rows = {r["holdout_year"]: r for r in forecasts.turnover_backtest(spark, tables, out, max_depth=3).collect()}
    pairs = forecasts.year_pairs(FeatureInputs(spark, tables)).toPandas()
    year = 1998
    train, test = pairs[pairs["year"] < year], pairs[pairs["year"] == year]

    def r2(forecast):
        return 1 - ((test["target"] - forecast) ** 2).sum() / ((test["target"] - test["target"].mean()) ** 2).sum()

    def features(part):
        return np.column_stack([np.ones(len(part)), part[forecasts.FEATURES]])

    solved = np.linalg.lstsq(features(train), train["target"], rcond=None)[0]
    assert (rows[year]["n_train"], rows[year]["n_test"]) == (len(train), len(test))
    assert rows[year]["persistence_r2"] == pytest.approx(r2(test["trans_amount"]))
    assert rows[year]["linear_r2"] == pytest.approx(r2(features(test) @ solved), rel=1e-6)
    stored = spark.read.parquet(out).where(F.col("year") == year).toPandas()
    assert len(stored) == len(test) and rows[year]["forest_r2"] <= 1


def test_nine_in_ten_clients_stay_in_their_range(spark):
    tables = table_dir("sf0.1")
    found = forecasts.turnover_interval(spark, tables).toPandas().set_index("client_id")
    later = client_year_activity(spark, tables).where("year = 1999").select(
        "client_id", F.col("trans_amount").cast("double").alias("real")).toPandas().set_index("client_id")["real"]
    both = found.join(later, how="inner")
    assert len(both) > 1000 and ((found["low"] <= found["forecast"]) & (found["forecast"] <= found["high"])).all()
    assert 0.85 <= ((both["low"] <= both["real"]) & (both["real"] <= both["high"])).mean() <= 0.95
    assert (both["high"] - both["low"]).median() < both["real"].quantile(0.95) - both["real"].quantile(0.05)
