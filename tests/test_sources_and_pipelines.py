"""Typed loading from parquet and ';' CSV, and restartable stored outputs."""

from __future__ import annotations

import os
import uuid

import pytest

from bankstar.operators import star as star_ops
from bankstar.plans import  sources
from bankstar.streaming import trans_stream
from tests.edge_bank import write_edge_bank


@pytest.fixture(scope="module")
def banks(spark, scratch_dir):
    return (write_edge_bank(spark, f"{scratch_dir}/edge_pq_{uuid.uuid4().hex[:6]}"),
            write_edge_bank(spark, f"{scratch_dir}/edge_csv_{uuid.uuid4().hex[:6]}", fmt="csv"))


def test_source_load_reports_copies_bad_values_and_missing_tables(spark, banks, scratch_dir):
    out = f"{scratch_dir}/load_{uuid.uuid4().hex[:6]}"
    report = {r.table_name: r for r in sources.source_load(
        spark, banks[0], out, tables=("district", "trans", "order")).collect()}
    assert (report["trans"].rows_read, report["trans"].rows_loaded,
            report["trans"].rows_repeated) == (7, 6, 1)
    assert report["district"].bad_values == 2
    assert (report["order"].rows_read, report["order"].rows_loaded) == (0, 0)
    assert spark.read.parquet(f"{out}/trans").count() == 6


def test_fact_stream_restart_resumes_without_loss(spark, banks, scratch_dir):
    from bankstar.plans.context import StarInputs
    ctx = StarInputs(spark, banks[0])
    work = f"{scratch_dir}/stream_{uuid.uuid4().hex[:6]}"
    ctx.bridge.write.parquet(f"{work}/bridge")
    bridge = spark.read.parquet(f"{work}/bridge")
    trans = ctx.source.trans.select(*star_ops.TRANS_COLUMNS)
    trans.where("trans_id >= 3").coalesce(1).write.mode("append").parquet(f"{work}/in")
    q = trans_stream.start_fact_stream(spark, f"{work}/in", bridge, f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    # Late and repeated rows arrive after a restart.
    trans.where("trans_id <= 3").coalesce(1).write.mode("append").parquet(f"{work}/in")
    q = trans_stream.start_fact_stream(spark, f"{work}/in", bridge, f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    got = sorted(spark.read.parquet(f"{work}/out").collect())
    assert got == sorted(ctx.fact_trans.collect())


def test_district_month_stream_equals_batch(spark, banks, scratch_dir):
    from bankstar.sources import read_table
    bank = banks[0]
    work = f"{scratch_dir}/stream_dm_{uuid.uuid4().hex[:6]}"
    trans = read_table(spark, bank, "trans").select(*star_ops.TRANS_COLUMNS)
    for cond in ("trans_id > 2", "trans_id <= 2", "trans_id = 3"):
        trans.where(cond).coalesce(1).write.mode("append").parquet(f"{work}/in")
    accounts = trans_stream.district_profile(read_table(spark, bank, "account"),
                                             read_table(spark, bank, "district"))
    q = trans_stream.start_district_month_stream(spark, f"{work}/in", accounts, f"{work}/out",
                                                 f"{work}/ck", files_per_trigger=1)
    q.awaitTermination()
    got = sorted((r.district_name, r.year, r.month, float(r.turnover), r.n_trans)
                 for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [("Alpha", 1997, 1, 100.0, 1), ("Alpha", 1998, 1, 50.0, 1),
                   ("Beta", 1997, 3, 10.0, 1)]


def test_only_numbers_become_numbers(spark, scratch_dir):
    from bankstar.sources.bank import to_declared
    texts = ["1.5", " 2 ", "-3e2", ".5", "12d", "1f", "NaN", "inf", "?", "", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "A1 int, A12 string")
    got = {r["A1"]: r["A12"] for r in to_declared(table, "district").collect()}
    assert [got[i] for i in range(len(texts))] == [1.5, 2.0, -300.0, 0.5] + [None] * 7
