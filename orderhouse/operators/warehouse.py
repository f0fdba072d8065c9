"""Transforms that build the dimension, the facts and the mart from staged rows.

Every function takes staged DataFrames that carry an ``export_id``
column and groups by it, so one call handles one export or all of them
at once. Aggregation always runs before a join (item totals are rolled
up per order before they meet the orders), and all grouping is keyed by
``(export_id, key)`` with partial aggregation, so neither a large export
nor a hot key ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.parsing import fill_zero, to_date
from orderhouse.schemas import DIM_CUSTOMER, FACT_ORDER, FACT_ORDER_ITEM, FINAL_ORDERS, TableSpec

BATCH = "export_id"


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per export and order id: line rows and the exact price sum of staged lines."""
    return items.groupBy(BATCH, "order_id").agg(
        F.count(F.lit(1)).cast("int").alias("num_items"),
        F.sum("price").cast("decimal(12,2)").alias("items_subtotal"),
    )


def fact_order_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order fact rows each export submits: its orders with that export's line totals.

    Orders without lines get 0 and 0.00; revenue is the item subtotal
    (freight is never added) and every status counts.
    """
    totals = order_item_totals(items)
    joined = orders.join(totals, [BATCH, "order_id"], "left")
    return joined.select(
        BATCH,
        "order_id",
        "customer_id",
        to_date(F.col("order_purchase_timestamp")).alias("order_date"),
        "order_status",
        fill_zero(F.col("num_items"), "int").alias("num_items"),
        fill_zero(F.col("items_subtotal"), "decimal(12,2)").alias("items_subtotal"),
        fill_zero(F.col("items_subtotal"), "decimal(12,2)").alias("order_revenue"),
        to_date(F.col("order_delivered_customer_date")).alias("delivered_date"),
    )


def dim_customer_rows(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customer dimension rows each export submits, with order metrics from that export alone.

    Per customer: earliest and latest purchase date, number of orders and
    the sum of those orders' line prices. A staged order id is unique in
    its export (the file would fail otherwise), so counting ids is an
    exact distinct count without a distinct aggregation. Customers
    without orders get NULL dates, 0 and 0.00; the zip is dropped.
    """
    # The same per-order totals as the order fact, so one plan computes them once.
    revenue = order_item_totals(items).select(BATCH, "order_id", F.col("items_subtotal").alias("order_revenue"))
    per_order = orders.select(
        BATCH,
        "order_id",
        "customer_id",
        to_date(F.col("order_purchase_timestamp")).alias("order_date"),
    ).join(revenue, [BATCH, "order_id"], "left")
    metrics = per_order.groupBy(BATCH, "customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").alias("total_orders"),
        F.sum(F.coalesce(F.col("order_revenue"), F.lit(0))).alias("total_revenue"),
    )
    joined = customers.join(metrics, [BATCH, "customer_id"], "left")
    return joined.select(
        BATCH,
        "customer_id",
        "customer_unique_id",
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        "first_order_date",
        "last_order_date",
        fill_zero(F.col("total_orders"), "int").alias("total_orders"),
        fill_zero(F.col("total_revenue"), "decimal(12,2)").alias("total_revenue"),
    )


def item_fact_rows(items: DataFrame) -> DataFrame:
    """Line fact columns of staged lines: freight and shipping limit are not carried."""
    return items.select(BATCH, *FACT_ORDER_ITEM.columns)


def mart_rows(fact: DataFrame, dim: DataFrame, how: str = "left") -> DataFrame:
    """Order mart rows: each order fact with its customer's dimension row.

    By the left join an order keeps its row when its customer is unknown.
    City and state take their ``customer_`` names back.
    """
    d = dim.select(
        "customer_id",
        "customer_unique_id",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_revenue",
    )
    return align(fact.join(d, "customer_id", how), FINAL_ORDERS)


def align(df: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Reorder to the table's columns and drop extras; fail naming missing columns.

    ``keep`` lists extra leading columns to carry (such as ``export_id``).
    """
    keep = keep or []
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(
            f"cannot build {spec.name} without {', '.join(missing)}: add them to the given rows, which have {', '.join(df.columns)}"
        )
    return df.select(
        *keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    )


def latest_by_key(df: DataFrame, key: list[str], order_col: str = BATCH, keep_order_as: str | None = None) -> DataFrame:
    """The row of each key with the highest ``order_col``: the result of upserting in that order.

    No key may have two rows with the same ``order_col``. Rows are exchanged by
    key before they are sorted, so what a task sorts is its share of the keys,
    however many rows a file holds; and columns that nobody asks for are never read.
    """
    newest = [(F.max(c) if c == order_col else F.max_by(c, order_col)).alias(c) for c in df.columns if c not in key]
    out = df.repartition(*key).groupBy(*key).agg(*newest)
    if keep_order_as:
        out = out.withColumnRenamed(order_col, keep_order_as)
    else:
        out = out.drop(order_col)
    return out


def first_batch(df: DataFrame, key: list[str], name: str) -> DataFrame:
    """Per key, the earliest export that holds it."""
    return df.groupBy(*key).agg(F.min(BATCH).alias(name))


def split_by_parent(items: DataFrame, parent_first: DataFrame, first_col: str) -> tuple[DataFrame, DataFrame]:
    """Split staged lines into those whose order was stored by their run and the orphans.

    ``parent_first`` holds, per order id, the first run that stored the
    order; a line of run ``k`` has a parent when that run is ``<= k``.
    """
    joined = items.join(parent_first, "order_id", "left")
    has_parent: Column = F.col(first_col).isNotNull() & (F.col(first_col) <= F.col(BATCH))
    kept = joined.where(has_parent).drop(first_col)
    orphans = joined.where(~has_parent).drop(first_col)
    return kept, orphans


def fact_dim_align(dim_rows: DataFrame) -> DataFrame:
    return align(dim_rows, DIM_CUSTOMER, [BATCH])


def fact_align(fact_rows: DataFrame) -> DataFrame:
    return align(fact_rows, FACT_ORDER, [BATCH])
