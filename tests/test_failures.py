"""Edge and failure cases: each is one change to the first hand-made export."""

import copy

import pytest

from landing_rows import BATCH1, as_text, make_landing
from orderhouse.operators import quality as Q
from orderhouse.operators.staging import broken_rules, build_staging, staging_violations
from orderhouse.plans.replay import replay
from orderhouse.schemas import CUSTOMERS, ITEMS, ORDERS


def changed(feed, index, position, value):
    batch = copy.deepcopy(BATCH1)
    row = list(batch[feed][index])
    row[position] = value
    batch[feed][index] = tuple(row)
    return batch


def rules_of(spark, batch, headers=None):
    st = build_staging(make_landing(spark, [batch], headers))
    return {(r["feed"], r["rule"]) for r in staging_violations(st).collect()}, st


@pytest.mark.parametrize(
    "batch,rule",
    [
        (changed(CUSTOMERS, 0, 2, "null"), (CUSTOMERS, "bad_integer")),
        (changed(CUSTOMERS, 0, 2, "abc"), (CUSTOMERS, "bad_integer")),
        (changed(ITEMS, 0, 5, ""), (ITEMS, "bad_number")),
        (changed(ITEMS, 0, 5, "12,50"), (ITEMS, "bad_number")),
        (changed(ITEMS, 0, 1, "1.0"), (ITEMS, "bad_integer")),
        (changed(ORDERS, 0, 3, ""), (ORDERS, "bad_timestamp")),
        (changed(ORDERS, 0, 3, "2024-02-30 00:00:00"), (ORDERS, "bad_timestamp")),
        (changed(ORDERS, 0, 4, "NULL"), (ORDERS, "bad_timestamp")),
        (changed(CUSTOMERS, 0, 4, "São Paulo!!"), (CUSTOMERS, "too_long")),
        (changed(ITEMS, 0, 5, "100000000"), (ITEMS, "out_of_range")),
        (changed(ITEMS, 1, 1, "01"), (ITEMS, "duplicate_key")),
    ],
)
def test_rule_breaks_fail_the_run(spark, batch, rule):
    rules, st = rules_of(spark, batch)
    assert rule in rules
    assert not st.exports[0].staging_ok


@pytest.mark.parametrize("feed", [CUSTOMERS, ITEMS])
def test_one_row_without_its_key_fails_the_file(spark, feed):
    _, st = rules_of(spark, changed(feed, 0, 0, None))
    assert not st.exports[0].staging_ok and broken_rules(st, 1) == f"{feed}: null_key (1)"


def test_repeated_line_fails(spark):
    batch = copy.deepcopy(BATCH1)
    batch[ITEMS].append(batch[ITEMS][0])
    rules, _ = rules_of(spark, batch)
    assert (ITEMS, "duplicate_key") in rules


def test_missing_and_reordered_columns(spark):
    reordered = {(1, CUSTOMERS): "customer_city,customer_id,customer_state,customer_zip_code_prefix,customer_unique_id"}
    r = replay(make_landing(spark, [BATCH1], reordered))
    assert as_text(r.dim_customer.select("customer_id", "city")) == {"c1|São Paulo", "c2|Rio, Centro", "c3|"}
    no_price = {(1, ITEMS): "order_id,order_item_id,product_id,seller_id,shipping_limit_date,freight_value"}
    rules, st = rules_of(spark, BATCH1, no_price)
    assert (ITEMS, "missing_column") in rules and not st.exports[0].staging_ok


def test_missing_feed_skips_export(spark):
    batch = {CUSTOMERS: BATCH1[CUSTOMERS], ITEMS: BATCH1[ITEMS]}
    st = build_staging(make_landing(spark, [batch]))
    assert not st.exports[0].proceed
    assert st.staged(CUSTOMERS).count() == 0


def test_unknown_customer_stops_the_run_after_the_dimension(spark):
    batch = changed(ORDERS, 2, 1, "c9")
    r = replay(make_landing(spark, [batch]))
    assert r.applied_ids == [] and r.run_ids == [1]
    assert r.dim_customer.count() == 3 and r.fact_order.count() == 0
    blank = changed(ORDERS, 2, 1, "")
    assert replay(make_landing(spark, [blank])).applied_ids == []


def test_negative_revenue_fails_validation(spark):
    r = replay(make_landing(spark, [changed(ITEMS, 2, 5, "-100.00")]))
    assert Q.first_failure(r.final_orders) == "order_revenue_non_negative"
    with pytest.raises(Q.QualityError):
        Q.validate_or_raise(r.final_orders)
    ok = replay(make_landing(spark, [changed(ITEMS, 0, 5, "-0.10")]))
    assert Q.first_failure(ok.final_orders) is None
    assert as_text(ok.fact_order.where("order_id = 'o1'").select("order_revenue")) == {"0.10"}


def test_header_only_orders_leave_customers_without_metrics(spark):
    batch = copy.deepcopy(BATCH1)
    batch[ORDERS] = []
    r = replay(make_landing(spark, [batch]))
    assert as_text(r.dim_customer.select("customer_id", "total_orders", "total_revenue")) == {
        "c1|0|0.00",
        "c2|0|0.00",
        "c3|0|0.00",
    }
    assert Q.first_failure(r.final_orders) == "not_empty"


def test_header_only_items_give_zero_totals(spark):
    batch = copy.deepcopy(BATCH1)
    batch[ITEMS] = []
    r = replay(make_landing(spark, [batch]))
    assert as_text(r.fact_order.select("order_id", "num_items", "order_revenue")) == {
        "o1|0|0.00",
        "o2|0|0.00",
        "o3|0|0.00",
    }
    assert Q.first_failure(r.final_orders) is None


def test_mart_checks_in_order(spark):
    mart = spark.createDataFrame(
        [(None, "c1", 1, 5), ("o2", None, -1, -3)],
        "order_id string, customer_id string, num_items int, order_revenue int",
    )
    rows = {r["rule"]: (r["violations"], r["first_failure"]) for r in Q.validate_mart(mart).collect()}
    assert rows["order_id_not_null"] == (1, True)
    assert rows["customer_id_not_null"] == (1, False)
    assert rows["not_empty"] == (0, False)
