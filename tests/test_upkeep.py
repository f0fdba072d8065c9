"""Deletes, key changes and withdrawals on a stored warehouse. Every row is made up for the tests."""

import pytest

from orderhouse import schemas as S
from orderhouse.plans.replay import replay
from orderhouse.plans.runner import WarehouseRunner

from landing_rows import BATCH1, BATCH2, as_text, make_landing

TABLES = [S.DIM_CUSTOMER, S.FACT_ORDER, S.FACT_ORDER_ITEM, S.FINAL_ORDERS]


def tables(runner):
    return {t.name: as_text(runner.table(t)) for t in TABLES}


@pytest.fixture
def loaded(spark, tmp_path):
    runner = WarehouseRunner(spark, str(tmp_path), make_landing(spark, [BATCH1, BATCH2]))
    runner.run_all()
    return runner


def test_withdrawn_exports_never_were(spark, loaded):
    loaded.withdraw([1])
    alone = replay(loaded.landing)
    assert alone.staging.export_ids() == [2] and alone.applied_ids == []
    assert tables(loaded) == {name: as_text(df) for name, df in alone.tables().items()}
    assert [r.outcome for r in loaded.run_log()] == ["fact_order_failed"]
    again = WarehouseRunner(spark, loaded.store.root, make_landing(spark, [BATCH1, BATCH2]))
    assert again.run_all() == [] and tables(again) == tables(loaded)
