"""Two hand-made exports through the replay and the stored runner, against expected rows."""

import pytest

from landing_rows import BATCH1, BATCH2, as_text, make_landing
from orderhouse.plans.replay import replay
from orderhouse.plans.runner import WarehouseRunner
from orderhouse import schemas as S

FIRST = {
    "dim_customer": {
        "c1|u1|São Paulo|SP|2024-01-05|2024-02-01|2|100.30",
        "c2|u1|Rio, Centro|RJ|2024-02-29|2024-02-29|1|0.00",
        "c3|u3||MG|NULL|NULL|0|0.00",
    },
    "fact_order": {
        "o1|c1|2024-01-05|delivered|2|0.30|0.30|2024-01-10",
        "o2|c1|2024-02-01|canceled|1|100.00|100.00|NULL",
        "o3|c2|2024-02-29|created|0|0.00|0.00|NULL",
    },
    "fact_order_item": {"o1|1|p1|s1|0.10", "o1|2|p1|s1|0.20", "o2|1|p2|s2|100.00"},
    "final_orders": {
        "o1|2024-01-05|delivered|2|0.30|0.30|2024-01-10|c1|u1|São Paulo|SP|2024-01-05|2024-02-01|2|100.30",
        "o2|2024-02-01|canceled|1|100.00|100.00|NULL|c1|u1|São Paulo|SP|2024-01-05|2024-02-01|2|100.30",
        "o3|2024-02-29|created|0|0.00|0.00|NULL|c2|u1|Rio, Centro|RJ|2024-02-29|2024-02-29|1|0.00",
    },
}

SECOND = {
    "dim_customer": {
        "c1|u1|Campinas|SP|2024-02-01|2024-02-01|1|0.00",
        "c2|u1|Rio, Centro|RJ|2024-02-29|2024-02-29|1|0.00",
        "c3|u3||MG|NULL|NULL|0|0.00",
    },
    "fact_order": {
        "o1|c1|2024-01-05|delivered|2|0.30|0.30|2024-01-10",
        "o2|c1|2024-02-01|delivered|0|0.00|0.00|2024-02-09",
        "o3|c2|2024-02-29|created|0|0.00|0.00|NULL",
        "o4|c3|2024-03-01|created|1|50.00|50.00|NULL",
    },
    "fact_order_item": {
        "o1|1|p1|s1|0.10",
        "o1|2|p1|s1|0.20",
        "o1|3|p4|s1|9.00",
        "o2|1|p2|s2|100.00",
        "o4|1|p2|s2|50.00",
    },
    "final_orders": {
        "o1|2024-01-05|delivered|2|0.30|0.30|2024-01-10|c1|u1|Campinas|SP|2024-02-01|2024-02-01|1|0.00",
        "o2|2024-02-01|delivered|0|0.00|0.00|2024-02-09|c1|u1|Campinas|SP|2024-02-01|2024-02-01|1|0.00",
        "o3|2024-02-29|created|0|0.00|0.00|NULL|c2|u1|Rio, Centro|RJ|2024-02-29|2024-02-29|1|0.00",
        "o4|2024-03-01|created|1|50.00|50.00|NULL|c3|u3||MG|NULL|NULL|0|0.00",
    },
}

TABLES = [S.DIM_CUSTOMER, S.FACT_ORDER, S.FACT_ORDER_ITEM, S.FINAL_ORDERS]


@pytest.mark.parametrize("batches,expected", [([BATCH1], FIRST), ([BATCH1, BATCH2], SECOND)])
def test_replay_matches_expected_rows(spark, batches, expected):
    r = replay(make_landing(spark, batches))
    for name, df in r.tables().items():
        assert as_text(df) == expected[name], name


@pytest.mark.parametrize("batches,expected", [([BATCH1], FIRST), ([BATCH1, BATCH2], SECOND)])
def test_runner_matches_expected_rows(spark, tmp_path, batches, expected):
    runner = WarehouseRunner(spark, str(tmp_path / "wh"), make_landing(spark, batches))
    runner.run_all()
    for spec in TABLES:
        assert as_text(runner.table(spec)) == expected[spec.name], spec.name
    first = runner.log[0]
    assert first.orphan_items == 1 and first.validation_passed
    assert runner.store.exists("stg_customers")


def test_staged_zip_prefixes(spark):
    from orderhouse.operators.staging import build_staging

    st = build_staging(make_landing(spark, [BATCH1]))
    zips = {r[0]: r[1] for r in st.staged("customers_data.csv").select("customer_id", "customer_zip_code_prefix").collect()}
    assert zips == {"c1": 1310, "c2": None, "c3": None}


def test_rerun_changes_nothing(spark, tmp_path):
    runner = WarehouseRunner(spark, str(tmp_path / "wh"), make_landing(spark, [BATCH1, BATCH2]))
    for k in runner.export_ids():
        runner.run_export(k)
        versions = {s.name: len(runner.store.versions(s.name)) for s in S.WAREHOUSE_TABLES}
        rec = runner.run_export(k)
        assert all(c[0] == 0 and c[1] == 0 for c in rec.changes.values())
        assert versions == {s.name: len(runner.store.versions(s.name)) for s in S.WAREHOUSE_TABLES}
    assert as_text(runner.table(S.FINAL_ORDERS)) == SECOND["final_orders"]
