"""Metrics on small made-up predictions with known values."""

from __future__ import annotations

import math

import numpy as np

from bankstar.operators import prep

TRUTH = [0, 0, 0, 0, 1, 2]
PRED = [0, 0, 0, 1, 1, 1]


def _pairs(spark):
    return spark.createDataFrame(list(zip(TRUTH, PRED)), "truth int, prediction int")


def test_population_deviation(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 4, 6, 10, 13)], "x double")
    stats = prep.standard_scale_fit(df, ["x"])
    assert round(stats["x"][1], 4) == 4.6428


def _brute_silhouette(x, labels):
    x = np.asarray(x, dtype=float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))
