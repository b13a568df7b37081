"""Stratified split, scaling and label codes on made-up rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bankstar.operators import prep


def test_quotas_largest_remainder():
    # N = 20, T = 6: shares 6*10/20 = 3, 6*7/20 = 2.1, 6*2/20 = 0.6, one-row class stays.
    assert prep.test_quotas({"A": 10, "B": 7, "C": 2, "D": 1}) == {"A": 3, "B": 2, "C": 1, "D": 0}
    # T = ceil(0.3 * 10) = 3 exactly, no floating-point overshoot.
    assert sum(prep.test_quotas({"A": 5, "B": 5}).values()) == 3
    assert prep.test_quotas({"A": 5, "B": 5}) == {"A": 2, "B": 1}


def _rows(spark):
    data = [(i, i % 3, "A" if i % 10 < 6 else ("B" if i % 10 < 9 else "C")) for i in range(1000)]
    data.append((5000, 0, "Z"))  # a class of one row
    return spark.createDataFrame(data, "loan_id long, card_id long, status string")


def test_stratified_split_counts_and_stability(spark):
    df = _rows(spark)
    split = prep.stratified_split(df, "status", ["loan_id", "card_id"]).collect()
    assert len(split) == df.count()
    assert len({(r.loan_id, r.card_id) for r in split}) == len(split)
    counts = Counter(r.status for r in df.collect())
    want = prep.test_quotas(dict(counts))
    got = Counter(r.status for r in split if r.split == "test")
    assert {c: got.get(c, 0) for c in counts} == want
    assert want["Z"] == 0
    again = prep.stratified_split(df.repartition(7).orderBy(F.rand(1)), "status",
                                  ["loan_id", "card_id"]).collect()
    assert {(r.loan_id, r.split) for r in split} == {(r.loan_id, r.split) for r in again}


def test_scaling_uses_training_rows_only(spark):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (100.0, "test"), (5.0, "train")],
                               "x double, split string")
    stats = prep.standard_scale_fit(df.where("split = 'train'"), ["x"])
    out = {r.x: r.x_z for r in prep.standard_scale_apply(df, stats).collect()}
    assert abs(out[3.0]) < 1e-12 and abs(out[100.0] - (97 / (8 / 3) ** 0.5)) < 1e-9
    const = prep.standard_scale_apply(df, {"x": (2.0, 0.0)})
    assert {r.x_z for r in const.collect()} == {-1.0, 1.0, 98.0, 3.0}


def test_label_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame([("monthly",), ("Monthly",), ("weekly",), (None,), ("monthly",)],
                               "f string")
    out = [(r.f, r.code) for r in prep.label_codes(df, "f", "code").collect()]
    assert sorted(out, key=lambda t: (t[0] is None, t[0] or "")) == [
        ("Monthly", 0), ("monthly", 1), ("monthly", 1), ("weekly", 2), (None, None)]


def test_temporal_split(spark):
    df = spark.createDataFrame([(1, 1997), (1, 1998), (2, 1998), (2, 1999)],
                               "client_id long, year int")
    parts = sorted((r.client_id, r.year, r.part) for r in prep.temporal_split(df, 1998).collect())
    assert parts == [(1, 1997, "past"), (1, 1998, "present"), (1, 1999, "future"),
                     (2, 1998, "present"), (2, 1999, "future")]


def test_temporal_split_matches_definition_on_odd_rows(spark):
    # Made-up rows: a null year, a repeated row, a year past the hold-out.
    rows = [(1, 1996, 5.0), (1, 1996, 5.0), (1, None, 2.0), (2, 1998, 7.0),
            (3, 2000, 1.0), (3, 1998, None), (4, 1997, 3.0)]
    df = spark.createDataFrame(rows, "client_id long, year int, v double")
    got = sorted(tuple(r) for r in prep.temporal_split(df, 1998)
                 .select("client_id", "year", "v", "part").collect())
    want = []
    for c, y, v in rows:
        if y is None or y > 1998:
            continue
        if y < 1998:
            want.append((c, y, v, "past"))
        else:
            want += [(c, 1998, v, "present"), (c, 1999, v, "future")]
    assert got == sorted(want, key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0.0, t[3]))
