"""Physical plans stay on the JVM, push work to the scan and never build cross products."""

from pyspark.sql import functions as F

from orderhouse import jobs
from orderhouse.operators import warehouse as W
from orderhouse.operators.staging import judged_rows, written
from orderhouse.schemas import DIM_CUSTOMER, FACT_ORDER, FEEDS
from orderhouse.sources.feeds import read_landing
from orderhouse.sources.tables import TableStore

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_builders_have_no_python_udf_or_cross_product(spark, small):
    for job in [jobs.refresh_fact_order, jobs.replayed_final_orders, jobs.top_products_monthly, jobs.run_report]:
        plan = plan_of(job(spark, small))
        for bad in BANNED:
            assert bad not in plan, (job.__name__, bad)


def test_no_single_partition_exchange(spark, small):
    for job in [jobs.refresh_dim_customer, jobs.customer_attribute_history, jobs.seller_revenue]:
        assert "SinglePartition" not in plan_of(job(spark, small)), job.__name__


def test_feed_scan_prunes_columns(spark, small):
    plan = plan_of(jobs.zip_prefix_parse(spark, small))
    assert "ReadSchema: struct<customer_zip_code_prefix:string>" in plan


def test_judging_leaves_the_rows_in_place(spark, small):
    landing = read_landing(spark, small)
    for feed in FEEDS:
        assert "hashpartitioning" not in plan_of(judged_rows(landing, feed)), feed


def test_a_small_upsert_leaves_the_stored_rows_in_place(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = {f.name: F.lit(None).cast(f.dataType) for f in DIM_CUSTOMER.schema.fields}
    store.write(DIM_CUSTOMER, spark.range(1000).withColumns({**empty, "customer_id": F.col("id").cast("string")}))
    few = spark.createDataFrame([("7",), ("x",)], "customer_id string")
    found = store.matching(DIM_CUSTOMER, few, few=True)
    assert [r.customer_id for r in found.collect()] == ["7"]
    plan = plan_of(found)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "InMemory" not in plan.replace("InMemoryFileIndex", "")


def test_the_latest_rows_are_sorted_after_their_exchange_and_without_unused_columns(spark, tmp_path):
    # Orders are made up for the test.
    rows = spark.createDataFrame([(1, "a", "new", 5), (2, "a", None, 7), (1, "b", "new", 9)], "export_id long, order_id string, order_status string, revenue long")
    rows.write.parquet(f"{tmp_path}/orders")
    latest = W.latest_by_key(spark.read.parquet(f"{tmp_path}/orders"), ["order_id"])
    assert {tuple(r) for r in latest.collect()} == {("a", None, 7), ("b", "new", 9)}
    plan = plan_of(latest.select("revenue"))
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert "order_status" not in plan


def test_judged_rows_are_stored_without_a_sort(spark, tmp_path):
    rows = spark.range(100).repartition(1).selectExpr("id % 3 AS export_id", "id").sortWithinPartitions("id")
    stored = written(rows, f"{tmp_path}/judged")
    assert [r["id"] for r in stored.collect()] == list(range(100))


def test_a_stored_table_is_merged_from_the_columns_asked_for(spark, tmp_path):
    # Orders are made up for the test.
    store = TableStore(spark, str(tmp_path))
    empty = {f.name: F.lit(None).cast(f.dataType) for f in FACT_ORDER.schema.fields}
    for ids, status, kind in ((range(3), "new", "full"), (range(1, 2), None, "delta"), (range(2, 4), "sent", "delta")):
        rows = spark.range(ids.start, ids.stop).withColumns({**empty, "order_id": F.col("id").cast("string"), "order_status": F.lit(status).cast("string")})
        store.write(FACT_ORDER, rows, kind)
    merged = store._newest(FACT_ORDER, store._scan(FACT_ORDER, store._live(FACT_ORDER))).select("order_id", "order_status")
    plan = plan_of(merged)
    assert "customer_id" not in plan and plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert {tuple(r) for r in merged.collect()} == {("0", "new"), ("1", None), ("2", "sent"), ("3", "sent")}
