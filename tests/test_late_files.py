"""Loads from files that change or arrive late. Every row is made up for the tests."""

import csv

import pytest
from pyspark.sql import functions as F

from orderhouse import __main__ as command
from orderhouse import schemas as S
from orderhouse.plans.runner import WarehouseRunner

from landing_rows import BATCH1, BATCH2, HEADERS, as_text, make_landing

TABLES = [S.DIM_CUSTOMER, S.FACT_ORDER, S.FACT_ORDER_ITEM, S.FINAL_ORDERS]


def tables(runner):
    return {t.name: as_text(runner.table(t)) for t in TABLES}


@pytest.fixture(scope="module")
def in_order(spark, tmp_path_factory):
    runner = WarehouseRunner(spark, str(tmp_path_factory.mktemp("order")), make_landing(spark, [BATCH1, BATCH2]))
    runner.run_all()
    return tables(runner)


def test_an_export_completed_late_takes_its_place(spark, tmp_path, in_order):
    partial = {f: rows for f, rows in BATCH1.items() if f != S.ORDERS}
    first = WarehouseRunner(spark, str(tmp_path), make_landing(spark, [partial, {**BATCH2, S.CUSTOMERS: BATCH1[S.CUSTOMERS]}]))
    assert [r.outcome for r in first.run_all()] == ["skipped", "applied"]
    late = WarehouseRunner(spark, str(tmp_path), make_landing(spark, [BATCH1, BATCH2]))
    late.run_all()
    assert [r.outcome for r in late.run_log()] == ["applied", "applied"]
    assert tables(late) == in_order


def test_staging_tables_hold_the_newest_run_after_a_correction(spark, tmp_path):
    wrong = {**BATCH1, S.ORDERS: [(*BATCH1[S.ORDERS][0][:1], "c9", *BATCH1[S.ORDERS][0][2:])]}
    assert WarehouseRunner(spark, str(tmp_path), make_landing(spark, [wrong])).run_all()[0].first_failure == "fact_order: unknown_customer (1)"
    landing = make_landing(spark, [BATCH1])
    landing.manifest = landing.manifest.withColumn("landed_at", F.expr("landed_at + INTERVAL 1 DAY"))
    corrected = WarehouseRunner(spark, str(tmp_path), landing)
    corrected.run_all()
    assert as_text(corrected.table(S.STG_ORDERS).select("order_id", "customer_id")) == {"o1|c1", "o2|c1", "o3|c2"}


def test_finished_exports_are_not_staged_again(spark, tmp_path, in_order):
    WarehouseRunner(spark, str(tmp_path), make_landing(spark, [BATCH1])).run_all()
    second = WarehouseRunner(spark, str(tmp_path), make_landing(spark, [BATCH1, BATCH2]))
    second.run_all()
    assert [e.export_id for e in second.staging.exports] == [2]
    assert second.log[-1].final_orders_rows == len(in_order["final_orders"])
    assert tables(second) == in_order
    third = WarehouseRunner(spark, str(tmp_path), make_landing(spark, [BATCH1, BATCH2]))
    assert third.run_all() == [] and third.staging is None


def test_a_staging_failure_names_file_and_rule(spark, tmp_path):
    bad = {**BATCH1, S.CUSTOMERS: BATCH1[S.CUSTOMERS] + BATCH1[S.CUSTOMERS][:1]}
    runner = WarehouseRunner(spark, str(tmp_path), make_landing(spark, [bad]))
    record = runner.run_all()[0]
    assert record.outcome == "staging_failed" and record.first_failure.startswith(S.CUSTOMERS)
    assert spark.read.parquet(f"{tmp_path}/quarantine/*").count() == 2


def test_the_command_names_what_failed(spark, tmp_path, monkeypatch):
    bad = {**BATCH1, S.CUSTOMERS: [(None, *BATCH1[S.CUSTOMERS][0][1:])]}
    monkeypatch.setattr(command, "read_landing", lambda *_: make_landing(spark, [bad]))
    with pytest.raises(SystemExit, match=r"export 1: customers_data.csv: null_key \(1\)"):
        command.main(["refresh", "unused", str(tmp_path)])


def write_csv(root, date, batch, headers=HEADERS):
    (root / date).mkdir(parents=True)
    for feed, rows in batch.items():
        with open(root / date / feed, "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([headers[feed].split(","), *rows])


def test_the_command_fails_on_a_broken_mart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "read_landing", lambda *_: make_landing(spark, [{**BATCH1, S.ITEMS: [(*BATCH1[S.ITEMS][0][:5], "-9.00", "1.00")]}]))
    with pytest.raises(SystemExit, match="order_revenue"):
        command.main(["refresh", "unused", str(tmp_path)])
