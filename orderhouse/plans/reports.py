"""Reports over the stored warehouse tables.

Each report takes the tables it reads as DataFrames, so it runs the same
on tables read from storage and on the lazily replayed warehouse.
Sums of money stay in decimal; customer totals repeated on mart rows
are never summed. Aggregations are keyed on the report's grouping with
partial aggregation; distinct counts go through Spark's two-level
distinct aggregation, which spreads a hot group over the distinct keys.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.parsing import month_start
from orderhouse.session import fresh_folder


def daily_revenue(final_orders: DataFrame) -> DataFrame:
    """Per order date: orders, lines and revenue."""
    return final_orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("num_items").cast("bigint")).alias("items"),
        F.sum("order_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def daily_status_counts(final_orders: DataFrame) -> DataFrame:
    """Orders per purchase date and verbatim status."""
    return final_orders.groupBy("order_date", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def monthly_active_customers(final_orders: DataFrame) -> DataFrame:
    """Distinct ordering accounts and persons per purchase month."""
    return (
        final_orders.withColumn("month", month_start(F.col("order_date")))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("customer_unique_id").alias("active_persons"),
        )
    )


def revenue_by_state(final_orders: DataFrame) -> DataFrame:
    """Orders, accounts and revenue per verbatim customer state (NULL is its own group)."""
    return final_orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def seller_revenue(fact_order_item: DataFrame) -> DataFrame:
    """Lines, orders and price total per seller."""
    return fact_order_item.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )


def dated_lines(fact_order_item: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Stored lines dated by their order's stored purchase date (lines without a stored order are dropped)."""
    return fact_order_item.join(
        fact_order.select("order_id", "order_date"), "order_id", "inner"
    ).withColumn("month", month_start(F.col("order_date")))


def top_products_monthly(fact_order_item: DataFrame, fact_order: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue in each purchase month.

    Ties go to the smaller product id. Spark plans ``row_number() <= k``
    with a partial group limit before the shuffle, so each month's
    window sees at most ``k`` rows per input partition.
    """
    per_product = (
        dated_lines(fact_order_item, fact_order)
        .where(F.col("month").isNotNull())
        .groupBy("month", "product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "month",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        "lines",
    )


def _seconds_between(later, earlier):
    """Seconds from ``earlier`` to ``later`` for wall-clock timestamps, independent of any time zone."""
    diff = later - earlier
    return F.extract(F.lit("DAY"), diff) * 86400 + F.extract(F.lit("HOUR"), diff) * 3600 + F.extract(
        F.lit("MINUTE"), diff
    ) * 60 + F.extract(F.lit("SECOND"), diff)


def delivery_delay_monthly(order_state: DataFrame) -> DataFrame:
    """Per purchase month of each order's latest staged row: delivered orders, mean days, late deliveries."""
    delivered = F.col("order_delivered_customer_date")
    purchase = F.col("order_purchase_timestamp")
    days = _seconds_between(delivered, purchase) / F.lit(86400.0)
    return (
        order_state.withColumn("month", month_start(purchase.cast("date")))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(delivered).alias("delivered"),
            F.avg(F.when(delivered.isNotNull(), days)).cast("double").alias("mean_days"),
            F.count_if(delivered.isNotNull() & (delivered > F.col("order_estimated_delivery_date"))).alias(
                "late"
            ),
        )
    )


def order_lifecycle_lags(order_state: DataFrame) -> DataFrame:
    """Per purchase month: mean hours to approval, days approval-to-carrier and carrier-to-customer."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    customer = F.col("order_delivered_customer_date")
    return (
        order_state.withColumn("month", month_start(purchase.cast("date")))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(_seconds_between(approved, purchase) / F.lit(3600.0)).cast("double").alias("approval_hours"),
            F.avg(_seconds_between(carrier, approved) / F.lit(86400.0)).cast("double").alias("carrier_days"),
            F.avg(_seconds_between(customer, carrier) / F.lit(86400.0)).cast("double").alias("customer_days"),
        )
    )


def average_order_value_monthly(final_orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, revenue and mean order value (zero-revenue orders count)."""
    agg = (
        final_orders.withColumn("month", month_start(F.col("order_date")))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )
    return agg.withColumn("mean_order_value", (F.col("revenue").cast("double") / F.col("orders")))


def basket_size_histogram(fact_order: DataFrame) -> DataFrame:
    """Number of stored orders per line count (zero-line orders included)."""
    return fact_order.groupBy("num_items").agg(F.count(F.lit(1)).alias("orders"))


def person_rollup(fact_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Stored orders and revenue per person across all of that person's accounts."""
    persons = fact_order.join(dim_customer.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    return persons.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_revenue").cast("decimal(22,2)").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _first_months(fact_order: DataFrame) -> DataFrame:
    return (
        fact_order.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            month_start(F.min("order_date")).alias("first_month"),
            # order_id is the fact's key, so counting rows counts distinct orders
            F.count(F.lit(1)).alias("_orders"),
        )
    )


def customer_cohorts(fact_order: DataFrame) -> DataFrame:
    """Accounts active in each month, by the month of their first stored order."""
    first = _first_months(fact_order).select("customer_id", F.col("first_month").alias("cohort_month"))
    active = (
        fact_order.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start(F.col("order_date")).alias("month"))
        .distinct()
        .join(first, "customer_id", "inner")
    )
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    return (
        active.withColumn("month_offset", offset)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def repeat_customers(fact_order: DataFrame) -> DataFrame:
    """Per first-order month: accounts and the share with two or more stored orders."""
    first = _first_months(fact_order)
    return (
        first.groupBy("first_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_orders") >= 2).alias("repeaters"),
        )
        .withColumn("repeat_share", F.col("repeaters") / F.col("customers"))
    )


def customers_by_city(dim_customer: DataFrame) -> DataFrame:
    """Stored customers per verbatim (state, city)."""
    return dim_customer.groupBy("state", "city").agg(F.count(F.lit(1)).alias("customers"))


def cancellation_rate_monthly(fact_order: DataFrame) -> DataFrame:
    """Per purchase month: stored orders and the share whose trimmed, lower-cased status is canceled."""
    canceled = F.lower(F.trim(F.col("order_status"))) == F.lit("canceled")
    return (
        fact_order.withColumn("month", month_start(F.col("order_date")))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(canceled).alias("canceled"))
        .withColumn("cancel_share", F.col("canceled") / F.col("orders"))
    )


def customer_lifetime_revenue(dim_customer: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Per stored customer: lifetime orders and revenue from the facts beside the dimension's figures."""
    lifetime = fact_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = dim_customer.select(
        "customer_id",
        F.col("total_orders").alias("dim_total_orders"),
        F.col("total_revenue").alias("dim_total_revenue"),
    ).join(lifetime, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        "first_order_date",
        "last_order_date",
        "dim_total_orders",
        "dim_total_revenue",
    )


def fact_consistency_check(fact_order: DataFrame, fact_order_item: DataFrame) -> DataFrame:
    """Stored orders whose line count or subtotal disagrees with their stored lines."""
    lines = fact_order_item.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("item_price_sum")
    )
    joined = fact_order.select("order_id", "num_items", "items_subtotal").join(lines, "order_id", "left")
    rows = F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("item_price_sum"), F.lit(0)).cast("decimal(20,2)")
    return joined.select(
        "order_id",
        F.col("num_items").alias("fact_num_items"),
        rows.alias("item_rows"),
        F.col("items_subtotal").alias("fact_subtotal"),
        total.alias("item_price_sum"),
    ).where(
        ~F.col("fact_num_items").cast("bigint").eqNullSafe(F.col("item_rows"))
        | ~F.col("fact_subtotal").eqNullSafe(F.col("item_price_sum"))
    )


def customers_without_orders(dim_customer: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Stored customers that no stored order names."""
    return dim_customer.join(fact_order.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", "customer_unique_id", "city", "state"
    )


def orders_without_items(fact_order: DataFrame, fact_order_item: DataFrame) -> DataFrame:
    """Stored orders that have no stored line."""
    return fact_order.join(fact_order_item.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "order_status", "num_items"
    )


def negative_price_items(fact_order_item: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Stored lines with a negative price beside their order's stored revenue."""
    neg = fact_order_item.where(F.col("price") < 0)
    joined = neg.join(fact_order.select("order_id", "order_revenue"), "order_id", "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "price",
        "order_revenue",
        (F.col("order_revenue") < 0).alias("order_negative"),
    )


def shared_person_accounts(dim_customer: DataFrame) -> DataFrame:
    """Persons holding two or more stored accounts, with the sorted account ids."""
    return (
        dim_customer.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("accounts") >= 2)
    )


def approx_daily_distinct_persons(final_orders: DataFrame, precision: int = 14) -> DataFrame:
    """Per order date: exact orders and an estimate of distinct persons.

    The sketch counts small groups exactly and large ones to within about
    1% at a ``precision`` of 14 bits.
    """
    return final_orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", precision)).cast("double").alias("persons_estimate"),
    )


def approx_order_value_quantiles(final_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per purchase month: median, 90th and 99th percentile of order revenue from a quantile sketch.

    ``percentile_approx`` merges per-partition sketches, so the rank error
    stays below ``n / accuracy`` however the month's rows are spread.
    """
    q = F.percentile_approx(F.col("order_revenue"), [0.5, 0.9, 0.99], accuracy)
    agg = (
        final_orders.withColumn("month", month_start(F.col("order_date")))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    )
    return agg.select(
        "month",
        "orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_sellers(fact_order_item: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of stored lines, with their line counts.

    A per-seller count with map-side partial aggregation is exact and
    as cheap as any sketch on Spark: the shuffle carries one row per
    seller and partition, so the hot seller costs nothing extra. The
    threshold is applied against the total line count from the same pass.
    """
    per_seller = fact_order_item.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"))
    total = fact_order_item.agg(F.count(F.lit(1))).scalar()
    return per_seller.select(
        "seller_id",
        F.col("lines").cast("double").alias("lines_estimate"),
        (F.col("lines") / total).cast("double").alias("share_estimate"),
    ).where(F.col("share_estimate") >= F.lit(min_share))


def approx_monthly_distinct_products(fact_order_item: DataFrame, fact_order: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact line count and a HyperLogLog++ estimate of distinct products."""
    return (
        dated_lines(fact_order_item, fact_order)
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("product_id", rsd).cast("double").alias("products_estimate"),
        )
    )


def state_revenue_monthly(final_orders: DataFrame) -> DataFrame:
    """Per verbatim customer state and purchase month: orders, accounts and revenue from the mart."""
    return (
        final_orders.withColumn("month", month_start(F.col("order_date")))
        .groupBy("customer_state", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("order_revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )


def seller_orphan_lines(orphan_items: DataFrame, kept_items: DataFrame) -> DataFrame:
    """Per seller: staged lines dropped for lack of a stored order, beside lines loaded.

    Shows which sellers send lines for orders that never arrive. Both
    counts are partial aggregations keyed by seller, so the hot
    marketplace seller costs one row per partition.
    """
    dropped = orphan_items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orphan_lines"), F.sum("price").cast("decimal(20,2)").alias("orphan_value")
    )
    loaded = kept_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("loaded_lines"))
    joined = dropped.join(loaded, "seller_id", "left")
    return joined.select(
        "seller_id",
        "orphan_lines",
        "orphan_value",
        F.coalesce(F.col("loaded_lines"), F.lit(0)).alias("loaded_lines"),
        (F.col("orphan_lines") / (F.col("orphan_lines") + F.coalesce(F.col("loaded_lines"), F.lit(0)))).alias(
            "orphan_share"
        ),
    )


def freight_monthly(line_state: DataFrame, order_state: DataFrame) -> DataFrame:
    """Per purchase month: lines, price and freight of the latest staged lines; month NULL holds those without an order."""
    months = order_state.select("order_id", month_start(F.col("order_purchase_timestamp").cast("date")).alias("month"))
    totals = line_state.join(months, "order_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("price_total"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight_total"),
    )
    share = F.try_divide(F.col("freight_total").cast("double"), F.col("price_total").cast("double"))
    return totals.withColumn("freight_share", share)


def seller_late_shipments(line_state: DataFrame, order_state: DataFrame) -> DataFrame:
    """Per seller: latest staged lines, those handed to the carrier, and those handed over after their own limit."""
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    days = _seconds_between(carrier, limit) / F.lit(86400.0)
    return (
        line_state.join(order_state.select("order_id", "order_delivered_carrier_date"), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(carrier).alias("shipped"),
            F.count_if(carrier > limit).alias("late"),
            F.avg(F.when(carrier > limit, days)).cast("double").alias("mean_days_late"),
        )
        .select("seller_id", "lines", "shipped", "late", F.try_divide("late", "shipped").alias("late_share"), "mean_days_late")
    )


def products_bought_together(fact_order_item: DataFrame) -> DataFrame:
    """Every pair of products that share an order: orders with both, with each, and the lift over chance.

    Pairs are formed inside an order's basket, after repeated products are
    removed, so their number follows basket sizes and not how often a
    product sells.
    """
    total = fact_order_item.agg(F.count_distinct("order_id")).scalar()
    baskets = fact_order_item.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def _score(persons: DataFrame, value: str) -> Column:
    """1 to 5 by the share of persons with a smaller ``value``, equal values alike.

    A score rises where a fifth, two fifths, ... of all persons are worse, so
    four values decide it. They are found from counts per value: a running
    sum over whole units, then one inside each unit, whose few cents values
    fit any task.
    """
    counts = persons.groupBy(F.col(value).alias("value"), F.floor(value).alias("unit")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    units = counts.groupBy("unit").agg(F.sum("n").alias("n"))
    units = units.select("unit", F.coalesce(F.sum("n").over(before.orderBy("unit")), F.lit(0)).alias("below"))
    inside = F.coalesce(F.sum("n").over(before.partitionBy("unit").orderBy("value")), F.lit(0))
    worse = counts.select("value", "unit", "n", inside.alias("inside")).join(units, "unit").withColumn("worse", F.col("below") + F.col("inside"))
    total = persons.agg(F.count(F.lit(1))).scalar()
    steps = worse.agg(F.array(*[F.min(F.when(F.col("worse") * 5 >= total * k, F.col("value"))) for k in range(1, 5)])).scalar()
    return sum((F.coalesce((F.col(value) >= steps[k]).cast("int"), F.lit(0)) for k in range(4)), F.lit(1))


def person_rfm_scores(fact_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recency, orders and revenue of every ordering person, each scored from 1 to 5 (best)."""
    latest = fact_order.agg(F.max("order_date")).scalar()
    persons = (
        person_rollup(fact_order, dim_customer)
        .where("customer_unique_id IS NOT NULL")
        .select("customer_unique_id", F.datediff(latest, "last_order_date").alias("recency_days"), "orders", "revenue")
        .withColumn("freshness", -F.col("recency_days"))
    )
    # Written once, since every score reads all persons twice.
    path = f"{fresh_folder(persons.sparkSession, 'person-scores')}/persons"
    persons.write.parquet(path)
    persons = persons.sparkSession.read.schema(persons.schema).parquet(path)
    return persons.select(
        "customer_unique_id", "recency_days", "orders", "revenue",
        _score(persons, "freshness").alias("r_score"),
        _score(persons, "orders").alias("f_score"),
        _score(persons, "revenue").alias("m_score"),
    )


def _clean_spelling(texts: pd.Series) -> pd.Series:
    """Accents composed, outer white space dropped, inner runs of it one space; blank gives NULL."""
    return texts.map(lambda t: " ".join(unicodedata.normalize("NFC", t).split()) or None, na_action="ignore")


def city_spelling_merge(dim_customer: DataFrame, fact_order: DataFrame) -> DataFrame:
    """One row per city however it is spelled, with its customers, orders and revenue.

    Composing accents has no SQL function, so Python cleans the distinct
    spellings, after customers have been counted per spelling.
    """
    clean = F.pandas_udf(_clean_spelling, "string")
    sales = fact_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").alias("revenue"))
    sums = [F.sum(c).alias(c) for c in ("customers", "orders", "revenue")]
    stored = dim_customer.select("customer_id", "city", "state").join(sales, "customer_id", "left")
    stored = stored.withColumn("customers", F.lit(1)).groupBy("city", "state").agg(*sums)
    cleaned = stored.withColumn("clean", clean("city")).withColumn("state", F.upper(clean("state")))
    spelled = cleaned.groupBy("state", "clean").agg(*sums, F.collect_set("city").alias("cities"))
    merged = spelled.groupBy("state", F.upper("clean").alias("_city")).agg(
        F.min_by("clean", F.struct(-F.col("customers"), "clean")).alias("city"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("cities")))).alias("spellings"),
        *sums,
    )
    return merged.select(
        "state", "city", "spellings", "customers",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
