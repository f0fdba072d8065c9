"""The stored, export-by-export runner ends in the same warehouse as the closed-form replay."""

import pytest

from orderhouse import schemas as S
from orderhouse.plans.replay import replay
from orderhouse.plans.runner import StopRequested, WarehouseRunner, run_report_frame
from orderhouse.plans import history as H
from orderhouse.sources.feeds import read_landing

from landing_rows import BATCH1, BATCH2, make_landing

TABLES = [S.DIM_CUSTOMER, S.FACT_ORDER, S.FACT_ORDER_ITEM, S.FINAL_ORDERS]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landing(spark, small):
    return read_landing(spark, small)


@pytest.fixture(scope="module")
def expected(landing):
    return replay(landing)


@pytest.fixture(scope="module")
def full_run(spark, landing, expected, tmp_path_factory):
    runner = WarehouseRunner(spark, str(tmp_path_factory.mktemp("full")), landing, staging=expected.staging)
    runner.run_all()
    return runner


def test_full_run_equals_replay(full_run, expected):
    tables = expected.tables()
    for spec in TABLES:
        assert same(full_run.table(spec), tables[spec.name]), spec.name


def test_run_log_equals_closed_form_report(spark, full_run, expected):
    assert same(run_report_frame(spark, full_run.run_log()), H.run_report(expected))


@pytest.mark.parametrize("step", ["staging", "dim_customer", "fact_order_item", "validate"])
def test_restart_after_stop_equals_replay(spark, landing, expected, tmp_path, step):
    ids = [e.export_id for e in expected.staging.exports if e.staging_ok]
    stop = (ids[len(ids) // 2], step)
    first = WarehouseRunner(spark, str(tmp_path), landing, staging=expected.staging)
    with pytest.raises(StopRequested):
        first.run_all(stop_at=stop)
    assert stop[0] not in first.completed()
    second = WarehouseRunner(spark, str(tmp_path), landing, staging=expected.staging)
    second.run_all()
    assert same(second.table(S.FINAL_ORDERS), expected.final_orders)


def test_interrupted_write_is_invisible(spark, full_run):
    before = full_run.table(S.FACT_ORDER).count()
    path = full_run.store._next_path("fact_order", "full")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert full_run.table(S.FACT_ORDER).count() == before


def test_the_first_load_fills_whole_tables_and_notes_the_mart_rows(full_run):
    for spec in TABLES:
        assert full_run.store.versions(spec.name)[1].kind == "full", spec.name
    assert full_run.store.row_count(S.FINAL_ORDERS) == full_run.table(S.FINAL_ORDERS).count()


def test_a_run_writes_only_mart_rows_that_change_without_exchanging_stored_orders(spark, tmp_path):
    # Customers and orders are made up for the test.
    runner = WarehouseRunner(spark, str(tmp_path), make_landing(spark, [BATCH1, BATCH2]))
    runner.run_all()
    store = runner.store
    versions = store.versions("final_orders")
    noted = store.records("_mart")["current"]
    assert noted == {t.name: store.newest_version(t) for t in (S.DIM_CUSTOMER, S.FACT_ORDER, S.FINAL_ORDERS)}
    newest, before = store._scan(S.FINAL_ORDERS, versions[-1:]), store.read(S.FINAL_ORDERS, upto=versions[-2].number)
    assert newest.count() > 0 and newest.select(*S.FINAL_ORDERS.columns).intersect(before).count() == 0
    assert same(store.read_in_place(S.FACT_ORDER, 100), store.read(S.FACT_ORDER))
    plan = store.read_in_place(S.FACT_ORDER, 100)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
