"""Feed and warehouse table specifications.

Everything that names a column, a width or a key lives here, so the
operators can stay generic: they take keys, widths and schemas as
arguments and the retail tables below are one use of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Landed feed file names, one per feed in every export.
CUSTOMERS = "customers_data.csv"
ORDERS = "orders_data.csv"
ITEMS = "order_items_data.csv"
FEEDS = (CUSTOMERS, ORDERS, ITEMS)

# Required columns of each feed, in required order.
REQUIRED_COLUMNS = {
    CUSTOMERS: [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    ORDERS: [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    ITEMS: [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ],
}

# Raw-text key columns of each feed file.
FEED_KEYS = {
    CUSTOMERS: ["customer_id"],
    ORDERS: ["order_id"],
    ITEMS: ["order_id", "order_item_id"],
}

# Width limits in Unicode code points for bounded text columns.
MAX_CHARS = {
    "customer_id": 50,
    "customer_unique_id": 50,
    "order_id": 50,
    "order_status": 50,
    "product_id": 50,
    "seller_id": 50,
    "customer_city": 255,
    "customer_state": 10,
    "city": 255,
    "state": 10,
}

# Optional order timestamps: blank gives NULL.
OPTIONAL_ORDER_TIMESTAMPS = [
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ORDER_TIMESTAMPS = ["order_purchase_timestamp", *OPTIONAL_ORDER_TIMESTAMPS]

# Staging rule names, as reported by the violation and quarantine reports.
RULES = (
    "missing_column",
    "duplicate_key",
    "bad_integer",
    "bad_number",
    "out_of_range",
    "bad_timestamp",
    "too_long",
)
# These fail a file as well, but the violation and quarantine reports leave them out.
LOAD_RULES = (*RULES, "null_key", "undecodable")

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: ordered schema and primary key."""

    name: str
    schema: T.StructType
    key: list[str]
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, D, TS = T.StringType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

STG_CUSTOMERS = TableSpec(
    "stg_customers",
    _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    ["customer_id"],
)

STG_ORDERS = TableSpec(
    "stg_orders",
    _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    ["order_id"],
)

STG_ORDER_ITEMS = TableSpec(
    "stg_order_items",
    _struct(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    ["order_id", "order_item_id"],
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("city", S),
        ("state", S),
        ("first_order_date", D),
        ("last_order_date", D),
        ("total_orders", I),
        ("total_revenue", TOTAL),
    ),
    ["customer_id"],
)

FACT_ORDER = TableSpec(
    "fact_order",
    _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_date", D),
        ("order_status", S),
        ("num_items", I),
        ("items_subtotal", TOTAL),
        ("order_revenue", TOTAL),
        ("delivered_date", D),
    ),
    ["order_id"],
    {"customer_id": "dim_customer"},
)

FACT_ORDER_ITEM = TableSpec(
    "fact_order_item",
    _struct(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("price", MONEY),
    ),
    ["order_id", "order_item_id"],
    {"order_id": "fact_order"},
)

FINAL_ORDERS = TableSpec(
    "final_orders",
    _struct(
        ("order_id", S),
        ("order_date", D),
        ("order_status", S),
        ("num_items", I),
        ("items_subtotal", TOTAL),
        ("order_revenue", TOTAL),
        ("delivered_date", D),
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_city", S),
        ("customer_state", S),
        ("first_order_date", D),
        ("last_order_date", D),
        ("total_orders", I),
        ("total_revenue", TOTAL),
    ),
    ["order_id"],
)

STAGING_TABLES = {CUSTOMERS: STG_CUSTOMERS, ORDERS: STG_ORDERS, ITEMS: STG_ORDER_ITEMS}
WAREHOUSE_TABLES = [
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_ORDER_ITEMS,
    DIM_CUSTOMER,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    FINAL_ORDERS,
]
TABLES = {t.name: t for t in WAREHOUSE_TABLES}
