"""Stages that store tables: exports and published tables read back equal what was computed."""

from __future__ import annotations

import os

from shelfwise.plans import jobs
from shelfwise.plans import queries as Q


def test_kpi_export_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    overall = {r.metric: r for r in jobs.export_kpi_tables(spark, sf001, out).collect()}
    back = spark.read.option("header", True).csv(os.path.join(out, "kpi", "overall_kpis"))
    read = {r.metric: r for r in back.collect()}
    assert set(read) == set(overall)
    assert all(read[m].value == (overall[m].value or None) for m in overall)
    assert read["Synthetic Revenue"].value.count(".") == 1
    assert len(read["Stockout Rate"].value.split(".")[1]) == 8
    products = spark.read.option("header", True).csv(os.path.join(out, "kpi", "product_kpis"))
    assert products.count() == Q.product_kpis(spark, sf001).count()


def test_published_tables_read_back(spark, sf001, tmp_path):
    out = str(tmp_path / "publish")
    got = {r.table_name: (r.row_count, r.column_count)
           for r in jobs.publish_tables(spark, sf001, out).collect()}
    assert got["inventory"] == (Q.clean_inventory(spark, sf001).count(), 16)
    assert got["sales"] == (Q.load_order_lines(spark, sf001).count(), 10)
    assert spark.sql("SELECT count(*) AS n FROM inventory").first().n == got["inventory"][0]
    diff = jobs.dataset_diff(spark, sf001, str(tmp_path / "diff"))
    assert diff.count() == 0


def test_full_refresh_stops_at_first_failed_stage(spark, tmp_path):
    # A copy of the smallest data set without its order lines: loading sales must fail.
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    data = tmp_path / "data"
    for name in ("stores", "suppliers", "products", "inventory_ledger"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            str(data / f"{name}.parquet"))
    got = [(r.stage, r.status, r.rows_written)
           for r in jobs.full_refresh(spark, str(data), str(tmp_path / "out")).collect()]
    assert [s for s, _, _ in got] == jobs.STAGES
    assert [st for _, st, _ in got] == ["ok", "ok", "failed"] + ["skipped"] * 5
    assert got[0][2] == spark.read.parquet(os.path.join(src, "inventory_ledger.parquet")).count()
    assert all(n is None for _, st, n in got if st != "ok")
