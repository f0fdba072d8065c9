"""Every job with a DuckDB statement returns the same multiset of rows at the smallest size."""

import pyarrow.parquet as pq
import pytest

from compare import LANDED_TABLES, diff, duck
from landing_rows import BATCH1, BATCH2, as_text, make_landing
from orderhouse import jobs
from orderhouse.oracle import oracle_queries

# These load a stored warehouse export by export, so they run on a landing of two small exports.
STORED = ["warehouse_refresh", "rerun_idempotent", "resume_after_stop", "incremental_refresh", "retention_purge", "merge_person_accounts"]


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


@pytest.fixture(scope="module")
def two_exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    landing = make_landing(spark, [BATCH1, BATCH2])
    for table, rows in zip(LANDED_TABLES, (landing.manifest, landing.customers, landing.orders, landing.items)):
        pq.write_table(rows.toArrow(), folder / f"{table}.parquet")
    return str(folder)


def differences(spark, folder, con, name):
    only_spark, only_duck = diff(getattr(jobs, name)(spark, folder), con, oracle_queries()[name])
    return list(only_spark)[:3], list(only_duck)[:3]


@pytest.mark.parametrize("name", sorted(set(oracle_queries()) - set(STORED)))
def test_job_matches_statement(spark, small, con, name):
    assert differences(spark, small, con, name) == ([], [])


def test_first_load_stops_after_the_first_export(spark, two_exports):
    assert {r.order_id for r in jobs.first_load(spark, two_exports).collect()} == {"o1", "o2", "o3"}


def test_withdrawing_the_last_export_leaves_the_first_load(spark, two_exports):
    left = jobs.withdraw_exports(spark, two_exports, (2,))
    assert as_text(left) == as_text(jobs.first_load(spark, two_exports))


def test_changes_of_each_upsert(spark, two_exports):
    changes = {(r.export_id, r.table_name): (r.inserted, r.updated, r.unchanged) for r in jobs.upsert_change_counts(spark, two_exports).collect()}
    assert changes == {
        (1, "dim_customer"): (3, 0, 0), (1, "fact_order"): (3, 0, 0), (1, "fact_order_item"): (3, 0, 0), (1, "final_orders"): (3, 0, 0),
        (2, "dim_customer"): (0, 1, 0), (2, "fact_order"): (1, 1, 0), (2, "fact_order_item"): (2, 0, 0), (2, "final_orders"): (1, 2, 1),
    }
