"""Folders of unknown tables, cleaning, and the risk of running loans."""

from __future__ import annotations

import math
import uuid
from pathlib import Path

import numpy as np
import pytest

from bankstar.plans import cleaning, loan_risk
from bankstar.sources.folder import folder_profile, load_folder
from tests.compare import assert_same_rows
from tests.conftest import duck_for, table_dir
from tests.edge_bank import write_edge_bank


def test_every_table_of_a_folder_is_found(spark, scratch_dir):
    folder = Path(f"{scratch_dir}/folder_{uuid.uuid4().hex[:6]}")
    folder.mkdir()
    # Made-up tables with quotes, line breaks and almost-numbers.
    (folder / "rates.csv").write_text('day;rate;note\n1;-1.5e3;"a;b"\n2;;"say ""hi""\nnow"\n2;7;\n')
    (folder / "odd name.csv").write_text("a;b;c\n12d; 7;?\n1;8;\n")
    (folder / "other.CSV").write_text("x\n1\n")
    first = {tuple(r) for r in folder_profile(spark, str(folder)).collect()}
    assert first == {("rates", 1, "day", 3, 3, "number"), ("rates", 2, "rate", 3, 2, "number"),
                     ("rates", 3, "note", 3, 2, "text"), ("odd name", 1, "a", 2, 2, "text"),
                     ("odd name", 2, "b", 2, 2, "text"), ("odd name", 3, "c", 2, 1, "text")}
    (folder / "more.csv").write_text("x\n5\n")
    assert {tuple(r) for r in folder_profile(spark, str(folder)).collect()} - first == {
        ("more", 1, "x", 1, 1, "number")}
    tables, unreadable = load_folder(spark, str(folder))
    assert [r["note"] for r in tables["rates"].collect()][:2] == ["a;b", 'say "hi"\nnow'] and not unreadable


def test_unreadable_files_are_reported(spark, scratch_dir):
    folder = Path(f"{scratch_dir}/folder_{uuid.uuid4().hex[:6]}")
    folder.mkdir()
    (folder / "odd name.csv").write_text("a;b\n1;2\n")
    (folder / "broken.csv.gz").write_text("not gzip")
    (folder / "broken.csv").mkdir()
    (folder / "broken.csv" / "part.gz").write_text("not gzip")  # made up: a damaged delivery
    errors = f"{scratch_dir}/errors_{uuid.uuid4().hex[:6]}"
    assert folder_profile(spark, str(folder), errors).count() == 2
    assert [r["table_name"] for r in spark.read.parquet(errors).collect()] == ["broken"]
    assert spark.table("`odd name`").count() == 1
    with pytest.raises(ValueError, match="broken"):
        folder_profile(spark, str(folder))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rejected_rows_match_sql(spark, tables):
    folder = table_dir(tables)
    assert_same_rows(cleaning.source_clean(spark, folder), duck_for(folder), cleaning.SOURCE_CLEAN_SQL)


def test_cleaning_twice_changes_nothing(spark, scratch_dir):
    bank = write_edge_bank(spark, f"{scratch_dir}/dirty_{uuid.uuid4().hex[:6]}")
    once, twice = (f"{scratch_dir}/clean_{uuid.uuid4().hex[:6]}" for _ in range(2))
    rejected = {tuple(r) for r in cleaning.source_clean(spark, bank, once).collect()}
    assert rejected == {("trans", 4, "date"), ("trans", 6, "account")}
    assert spark.read.parquet(f"{once}/rejected/trans.parquet").count() == 2
    assert cleaning.source_clean(spark, f"{once}/clean", twice).count() == 0
    for name in cleaning.REFERENCES:
        a, b = (spark.read.parquet(f"{x}/clean/{name}.parquet") for x in (once, twice))
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_loan_history_matches_sql(spark, tables):
    folder = table_dir(tables)
    assert_same_rows(loan_risk.loan_history(spark, folder), duck_for(folder), loan_risk.LOAN_HISTORY_SQL)


def test_risk_comes_from_the_penalised_optimum(spark):
    folder = table_dir("sf0.01")
    got = {r["loan_id"]: r["risk"] for r in loan_risk.running_loan_risk(spark, folder).collect()}
    rows = loan_risk.decided_loans(loan_risk.StarInputs(spark, folder)).collect()
    names = [*loan_risk.TERMS, *loan_risk.MEASURES]
    x = np.array([[float(r[c] or 0) for c in names] for r in rows])
    status = np.array([r["status"] for r in rows])
    done = np.isin(status, ["A", "B"])
    dev = x[done].std(0)
    x = np.column_stack([(x - x[done].mean(0)) / np.where(dev > 0, dev, 1), np.ones(len(x))])
    y, w, penalty = status[done] == "B", np.zeros(x.shape[1]), np.diag([1.0] * len(names) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[done] @ w))
        hessian = (x[done] * (p * (1 - p))[:, None]).T @ x[done] + penalty
        w -= np.linalg.solve(hessian, x[done].T @ (p - y) + penalty @ w)
    want = {r["loan_id"]: p for r, p in zip(rows, 1 / (1 + np.exp(-x @ w))) if r["status"] in ("C", "D")}
    assert got.keys() == want.keys() and want
    assert all(math.isclose(got[k], want[k], abs_tol=1e-5) for k in want)
