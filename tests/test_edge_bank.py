"""The star schema and the yearly reports on the made-up edge bank,
against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bankstar.plans import features
from tests.edge_bank import write_edge_bank


@pytest.fixture(scope="module")
def bank(spark, scratch_dir):
    return write_edge_bank(spark, f"{scratch_dir}/edge_parquet")


def _grid(df, label, value):
    return {(r[label], r["year"]): float(r[value]) for r in df.collect()}


def test_client_features_cover_every_client(spark, bank):
    rows = {r.client_id: r for r in features.client_features(spark, bank).collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert rows[2].total_transactions == 0 and rows[2].has_card == 0
    assert rows[3].has_card == 1 and rows[3].total_transactions == 2
    assert rows[1].age == 55 and rows[5].age == 0
