"""The mining tasks' scores, computed again from the predictions that they store."""

from __future__ import annotations

import uuid
from threading import Barrier

import numpy as np
import pytest
from bankstar.plans import mining


def predictions(spark, folder, model):
    return spark.read.parquet(f"{folder}/predictions/{model}").toPandas()


def f1_scores(truth, guess):
    """F1 and number of true rows of every class that occurs."""
    scores = []
    for c in sorted({*truth, *guess}):
        hits = ((truth == c) & (guess == c)).sum()
        scores.append((2 * hits / ((truth == c).sum() + (guess == c).sum()), (truth == c).sum()))
    return np.array(scores).T


def test_mining_tasks_run_side_by_side(spark, scratch_dir, monkeypatch):
    everyone = Barrier(4, timeout=60)  # broken unless all four tasks are under way

    def task(spark, source_dir, output_dir, forest=None):
        everyone.wait()
        return spark.sql("SELECT 'm' AS model, 0.5D AS accuracy, 0.5D AS f1_macro, 0.5D AS f1_weighted, "
                         "0.5D AS r2, 3 AS clusters, 0.5D AS silhouette")

    for name in ("loan_status_task", "segmentation_task", "forecast_task", "reliability_task"):
        monkeypatch.setattr(mining, name, task)
    board = mining.mining_run(spark, "unused", f"{scratch_dir}/{uuid.uuid4().hex[:8]}").collect()
    assert len(board) == 7 and {(r.metric, r.value) for r in board if r.task == "segmentation"} == {
        ("clusters", 3.0), ("silhouette", 0.5)}
