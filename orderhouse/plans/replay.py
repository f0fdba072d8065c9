"""The warehouse that replaying every landed export leaves, as one Spark plan.

Running the exports one after another (``orderhouse.plans.runner``)
rewrites each table once per export. Because every step of a run is an
upsert that never removes keys, the final state has a closed form that
needs no sequential loop:

* an export **runs** when its three files landed and all three stage;
* a customer is in the dimension after run ``k`` once a run ``<= k``
  staged it, so an order of run ``k`` is an **orphan order** when its
  customer was first staged by a later run (or never); any orphan order
  stops that run after its dimension upsert;
* an export whose run passes that check is **applied**; an order is
  stored from the first applied run that staged it, and a line of
  applied run ``k`` is kept when its order was stored by a run ``<= k``;
* each table holds, per key, the row of the last run that upserted it,
  and the order mart is the stored order facts joined to the dimension
  as the last applied run left it.

Every step is keyed by ``(export_id, key)`` or by the key alone, with
partial aggregation, so all exports are processed in parallel and a
large first export costs no more than its share of tasks. Tables that
hold one row per export are tiny; adaptive execution broadcasts them at
run time from their measured size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators import warehouse as W
from orderhouse.operators.staging import Staging, build_staging
from orderhouse.schemas import CUSTOMERS, DIM_CUSTOMER, FACT_ORDER, FACT_ORDER_ITEM, ITEMS, ORDERS
from orderhouse.sources.feeds import Landing

BATCH = W.BATCH


@dataclass
class Replay:
    """Per-export submissions and final tables of a replay of every export.

    ``run_ids`` are the exports whose three files stage (their runs
    upsert the dimension); ``applied_ids`` those whose runs also pass the
    customer key check. Both have one entry per export.
    """

    staging: Staging
    run_ids: list[int]
    applied_ids: list[int]
    staged_customers: DataFrame
    staged_orders: DataFrame
    staged_items: DataFrame
    dim_rows: DataFrame
    fact_rows: DataFrame
    orphan_orders: DataFrame
    kept_items: DataFrame
    orphan_items: DataFrame

    @property
    def status(self) -> DataFrame:
        """Per-export status with ``applied``: the run passed the customer key check."""
        return self.staging.export_status().withColumn(
            "applied", F.col(BATCH).isin(self.applied_ids)
        )

    @property
    def applied_facts(self) -> DataFrame:
        """Order fact rows of the applied runs."""
        return self.fact_rows.where(F.col(BATCH).isin(self.applied_ids))

    @property
    def dim_customer(self) -> DataFrame:
        """Dimension after the last run: each customer's last submitted row."""
        return W.align(W.latest_by_key(self.dim_rows, ["customer_id"]), DIM_CUSTOMER)

    @property
    def fact_order(self) -> DataFrame:
        """Order fact after the last run: each order's row from its last applied run."""
        return W.align(W.latest_by_key(self.applied_facts, ["order_id"]), FACT_ORDER)

    @property
    def fact_order_item(self) -> DataFrame:
        """Line fact after the last run: each line's row from its last loading run."""
        return W.align(
            W.latest_by_key(W.item_fact_rows(self.kept_items), ["order_id", "order_item_id"]),
            FACT_ORDER_ITEM,
        )

    def dim_as_of_last_applied(self) -> DataFrame:
        """The dimension as the last applied run left it (later stopped runs excluded)."""
        last = max(self.applied_ids, default=None)
        rows = self.dim_rows.where(F.col(BATCH) <= F.lit(last)) if last is not None else self.dim_rows.limit(0)
        return W.align(W.latest_by_key(rows, ["customer_id"]), DIM_CUSTOMER)

    @property
    def final_orders(self) -> DataFrame:
        """Order mart after the last run: stored facts joined to the dimension of that run."""
        return W.mart_rows(self.fact_order, self.dim_as_of_last_applied())

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "fact_order": self.fact_order,
            "fact_order_item": self.fact_order_item,
            "final_orders": self.final_orders,
        }


def replay(landing: Landing, staging: Staging | None = None) -> Replay:
    """Closed-form replay of every landed export, in export order, into an empty warehouse.

    One small job finds the runs that stop at the customer key check (one
    row per such export reaches the driver); everything else stays lazy.
    """
    staging = staging or build_staging(landing)
    run_ids = staging.export_ids(require_all_files=True)

    customers = staging.staged(CUSTOMERS, require_all_files=True)
    orders = staging.staged(ORDERS, require_all_files=True)
    items = staging.staged(ITEMS, require_all_files=True)

    dim_rows = W.fact_dim_align(W.dim_customer_rows(customers, orders, items))
    fact_rows = W.fact_align(W.fact_order_rows(orders, items))

    # Foreign key: a non-null customer id must already be in the dimension.
    dim_first = W.first_batch(customers, ["customer_id"], "_dim_first")
    orphan_orders = (
        orders.select(BATCH, "order_id", "customer_id")
        .join(dim_first, "customer_id", "left")
        .where(
            F.col("customer_id").isNotNull()
            & (F.col("_dim_first").isNull() | (F.col("_dim_first") > F.col(BATCH)))
        )
        .select(BATCH, "order_id", "customer_id")
    )
    stopped = {r[BATCH] for r in orphan_orders.select(BATCH).distinct().collect()}
    applied_ids = [k for k in run_ids if k not in stopped]

    applied_facts = fact_rows.where(F.col(BATCH).isin(applied_ids))
    fact_first = W.first_batch(applied_facts, ["order_id"], "_fact_first")
    applied_items = items.where(F.col(BATCH).isin(applied_ids))
    kept, orphans = W.split_by_parent(applied_items, fact_first, "_fact_first")

    return Replay(
        staging=staging,
        run_ids=run_ids,
        applied_ids=applied_ids,
        staged_customers=customers,
        staged_orders=orders,
        staged_items=items,
        dim_rows=dim_rows,
        fact_rows=fact_rows,
        orphan_orders=orphan_orders,
        kept_items=kept,
        orphan_items=orphans,
    )
