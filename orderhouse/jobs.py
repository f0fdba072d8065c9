"""Entry points: one function per job or report, each taking ``(spark, folder)``.

``folder`` holds the landed exports as Parquet tables: ``feed_manifest``
(one row per landed file with its header line) and the text rows of the
three feeds, ``customer_feed``, ``order_feed`` and ``order_item_feed``.
Each function returns a DataFrame; jobs that store tables write them
under the session's checkpoint folder and return what they stored.

Reports "on the warehouse" read the warehouse that replaying every
landed export leaves. They use the closed-form replay of
``orderhouse.plans.replay``, which computes that warehouse in one
parallel plan; ``warehouse_refresh`` and its variants run the
export-by-export job of ``orderhouse.plans.runner`` that stores every
table, and the tests check that both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import quality as Q
from orderhouse.operators import staging as S
from orderhouse.operators import warehouse as W
from orderhouse.plans import history as H
from orderhouse.plans import reports as R
from orderhouse.plans.replay import Replay, replay
from orderhouse.plans.upkeep import merge_person_accounts as _merge_person_accounts
from orderhouse.plans.upkeep import purge
from orderhouse.schemas import CUSTOMERS, FINAL_ORDERS, ITEMS, ORDERS
from orderhouse.sources.feeds import Landing, feed_set_check as _feed_set_check
from orderhouse.sources.feeds import header_alignment as _header_alignment
from orderhouse.sources.feeds import read_landing


def _landing(spark: SparkSession, folder: str) -> Landing:
    return read_landing(spark, folder)


# Staged snapshots and replay plans per landing, kept for the life of a
# session. A landing is identified by its folder and the size and
# modification time of each landed table, so new or changed files are
# staged again; jobs that run on the same landing share one staging pass,
# as downstream jobs share a staging table.
_STAGED: dict = {}


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    parts = []
    for name in ("feed_manifest", "customer_feed", "order_feed", "order_item_feed"):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        for st in fs.listStatus(path):
            parts.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (id(spark), folder, tuple(sorted(parts)))


def _staged(spark: SparkSession, folder: str) -> tuple[Landing, S.Staging]:
    key = _fingerprint(spark, folder)
    if key not in _STAGED:
        landing = _landing(spark, folder)
        _STAGED.clear()
        _STAGED[key] = (landing, S.build_staging(landing), {})
    landing, staging, _ = _STAGED[key]
    return landing, staging


def _replayed(spark: SparkSession, folder: str) -> Replay:
    landing, staging = _staged(spark, folder)
    plans = _STAGED[_fingerprint(spark, folder)][2]
    if "replay" not in plans:
        plans["replay"] = replay(landing, staging)
    return plans["replay"]


# ------------------------------------------------------------- landing and staging


def feed_set_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: missing required files and whether its run may proceed."""
    return _feed_set_check(_landing(spark, folder).manifest)


def header_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: required columns missing, extra columns, reordering, usability."""
    return _header_alignment(_landing(spark, folder).manifest)


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers of every passing customers file of a runnable export."""
    return _staged(spark, folder)[1].staged(CUSTOMERS)


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders of every passing orders file of a runnable export."""
    return _staged(spark, folder)[1].staged(ORDERS)


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines of every passing items file of a runnable export."""
    return _staged(spark, folder)[1].staged(ITEMS)


def staging_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and staging rule, the number of rows breaking it."""
    return S.staging_violations(_staged(spark, folder)[1])


def staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw feed row that breaks a staging rule, with the rules it breaks."""
    return S.quarantine(_staged(spark, folder)[1])


def zip_prefix_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Class and value of every distinct zip-prefix text."""
    return H.zip_prefix_parse(_landing(spark, folder).customers)


def order_timestamp_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Class and value of every distinct order timestamp text."""
    return H.order_timestamp_parse(_landing(spark, folder).orders)


def item_value_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed value of every distinct line number, price and freight text."""
    return H.item_value_parse(_landing(spark, folder).items)


def width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value and over-width rows per landed file and bounded column."""
    return H.width_check(_landing(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key texts on more than one row of a landed file."""
    return H.duplicate_keys(_landing(spark, folder))


def export_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: raw row counts and staged money totals."""
    landing, staging = _staged(spark, folder)
    return H.export_control_totals(landing, staging)


def order_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and order: staged line count and price sum."""
    return H.order_item_totals(_staged(spark, folder)[1])


def order_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged row of every order over all exports."""
    return H.order_state_upsert(stage_orders(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each staged order per export beside its previous one."""
    return H.order_status_history(stage_orders(spark, folder))


def late_arrival_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders first staged after the first export landing after their purchase."""
    landing, staging = _staged(spark, folder)
    return H.late_arrival_orders(landing.manifest, staging.staged(ORDERS))


def delivery_delay_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month of the latest order rows: deliveries, mean days, late ones."""
    return R.delivery_delay_monthly(order_state_upsert(spark, folder))


def order_lifecycle_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month of the latest order rows: mean approval, carrier and customer lags."""
    return R.order_lifecycle_lags(order_state_upsert(spark, folder))


def line_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged row of every order line over all exports."""
    return W.latest_by_key(stage_order_items(spark, folder), ["order_id", "order_item_id"])


def freight_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Staged freight against price per purchase month."""
    return R.freight_monthly(line_state_upsert(spark, folder), order_state_upsert(spark, folder))


def seller_late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the lines that reached the carrier after their shipping limit."""
    return R.seller_late_shipments(line_state_upsert(spark, folder), order_state_upsert(spark, folder))


# ------------------------------------------------------------- per-run submissions


def dim_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension rows each export's run submits."""
    return _replayed(spark, folder).dim_rows


def fact_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact rows each export's run submits."""
    return _replayed(spark, folder).fact_rows


def fact_order_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines each applied run loads because their order is stored."""
    r = _replayed(spark, folder)
    return r.kept_items.select("export_id", "order_id", "order_item_id", "product_id", "seller_id", "price")


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines each applied run drops because no stored order matches."""
    r = _replayed(spark, folder)
    return r.orphan_items.select("export_id", "order_id", "order_item_id", "product_id", "seller_id", "price")


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose customer is not in the dimension when the fact is loaded."""
    return _replayed(spark, folder).orphan_orders


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per export: outcome, rows submitted per table, orphans, validation."""
    return H.run_report(_replayed(spark, folder))


def customer_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customer attributes over the runs that upserted the dimension."""
    return H.customer_attribute_history(_replayed(spark, folder))


def late_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines first loaded by a later run than their order."""
    return H.late_item_report(_replayed(spark, folder))


def mart_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each order's mart row over the applied runs."""
    return H.mart_history(_replayed(spark, folder))


def orphan_lines_by_export_and_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and seller: lines dropped for lack of a stored order, and those whose order came later."""
    return H.orphan_lines_by_export_and_seller(_replayed(spark, folder))


def held_back_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue in exports that were skipped or failed, and whether they were stored after all."""
    return H.held_back_orders(_landing(spark, folder), _replayed(spark, folder))


def load_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: the file or table, the rule and the rows that stopped or marred its load."""
    return H.load_failure_report(_landing(spark, folder), _replayed(spark, folder))


# ------------------------------------------------------------- warehouse tables


def refresh_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension after replaying every export."""
    return _replayed(spark, folder).dim_customer


def refresh_fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact after replaying every export."""
    return _replayed(spark, folder).fact_order


def refresh_fact_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact after replaying every export."""
    return _replayed(spark, folder).fact_order_item


def replayed_final_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order mart after replaying every export, from the closed-form replay."""
    return _replayed(spark, folder).final_orders


def validate_final_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The five mart checks on the final order mart, in order."""
    return Q.validate_mart(_replayed(spark, folder).final_orders)


# ------------------------------------------------------------- reports


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _replayed(spark, folder).tables()


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_revenue(_tables(spark, folder)["final_orders"])


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_status_counts(_tables(spark, folder)["final_orders"])


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_active_customers(_tables(spark, folder)["final_orders"])


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_state(_tables(spark, folder)["final_orders"])


def average_order_value_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.average_order_value_monthly(_tables(spark, folder)["final_orders"])


def approx_daily_distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_daily_distinct_persons(_tables(spark, folder)["final_orders"])


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_order_value_quantiles(_tables(spark, folder)["final_orders"])


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.seller_revenue(_tables(spark, folder)["fact_order_item"])


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_top_sellers(_tables(spark, folder)["fact_order_item"])


def top_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.top_products_monthly(t["fact_order_item"], t["fact_order"])


def approx_monthly_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.approx_monthly_distinct_products(t["fact_order_item"], t["fact_order"])


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.basket_size_histogram(_tables(spark, folder)["fact_order"])


def person_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.person_rollup(t["fact_order"], t["dim_customer"])


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_cohorts(_tables(spark, folder)["fact_order"])


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return R.repeat_customers(_tables(spark, folder)["fact_order"])


def customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return R.customers_by_city(_tables(spark, folder)["dim_customer"])


def cancellation_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.cancellation_rate_monthly(_tables(spark, folder)["fact_order"])


def customer_lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.customer_lifetime_revenue(t["dim_customer"], t["fact_order"])


def fact_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.fact_consistency_check(t["fact_order"], t["fact_order_item"])


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.customers_without_orders(t["dim_customer"], t["fact_order"])


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.orders_without_items(t["fact_order"], t["fact_order_item"])


def negative_price_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.negative_price_items(t["fact_order_item"], t["fact_order"])


def shared_person_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return R.shared_person_accounts(_tables(spark, folder)["dim_customer"])


def state_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.state_revenue_monthly(_tables(spark, folder)["final_orders"])


def seller_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    r = _replayed(spark, folder)
    return R.seller_orphan_lines(r.orphan_items, r.kept_items)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products sold in one order, with how much more often than by chance."""
    return R.products_bought_together(_tables(spark, folder)["fact_order_item"])


def person_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordering person scored from 1 to 5 on recency, orders and revenue."""
    t = _tables(spark, folder)
    return R.person_rfm_scores(t["fact_order"], t["dim_customer"])


def city_spelling_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored city spellings merged into one row per city, with its customers, orders and revenue."""
    t = _tables(spark, folder)
    return R.city_spelling_merge(t["dim_customer"], t["fact_order"])


# ------------------------------------------------------------- stored warehouse jobs


def _runner(spark: SparkSession, folder: str, purpose: str):
    from orderhouse.plans.runner import WarehouseRunner
    from orderhouse.session import fresh_folder

    landing, staging = _staged(spark, folder)
    return WarehouseRunner(spark, fresh_folder(spark, purpose), landing, staging=staging)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run every landed export in order into a fresh stored warehouse; return its order mart."""
    runner = _runner(spark, folder, "warehouse")
    runner.run_all()
    return runner.table(FINAL_ORDERS)


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the first export (the initial full dump) into an empty warehouse; return its mart."""
    runner = _runner(spark, folder, "first-load")
    runner.run_all(only=runner.export_ids()[:1])
    return runner.table(FINAL_ORDERS)


def rerun_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Run every export twice in a row; the repeat must change nothing. Returns the mart."""
    runner = _runner(spark, folder, "rerun")
    runner.run_all(repeat=2)
    repeats = [r for r in runner.log[1::2] if any(c[0] + c[1] for c in r.changes.values())]
    if repeats:
        raise RuntimeError(f"a repeated run changed the warehouse: exports {[r.export_id for r in repeats]}")
    return runner.table(FINAL_ORDERS)


def resume_after_stop(spark: SparkSession, folder: str, stop_at: tuple[int, str] | None = None) -> DataFrame:
    """Stop the replay inside a run, restart from the recorded progress; return the mart.

    By default the replay stops after the fact upsert of the middle export.
    """
    from orderhouse.plans.runner import StopRequested, WarehouseRunner

    runner = _runner(spark, folder, "resume")
    ids = runner.export_ids()
    stop_at = stop_at or (ids[len(ids) // 2], "fact_order")
    try:
        runner.run_all(stop_at=stop_at)
    except StopRequested:
        pass
    restarted = WarehouseRunner(spark, runner.store.root, runner.landing, staging=runner.staging)
    restarted.run_all()
    return restarted.table(FINAL_ORDERS)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every export writing only inserted or changed keys per upsert; return the mart."""
    runner = _runner(spark, folder, "incremental")
    runner.run_all()
    return runner.table(FINAL_ORDERS)


def withdraw_exports(spark: SparkSession, folder: str, export_ids: tuple[int, ...] = (3, 7)) -> DataFrame:
    """Load every export, then take some out again as if they had never landed; return the mart."""
    runner = _runner(spark, folder, "withdrawal")
    runner.run_all()
    runner.withdraw(list(export_ids))
    return runner.table(FINAL_ORDERS)


def retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Load every export, then delete expired orders and long inactive customers; return the mart."""
    runner = _runner(spark, folder, "purge")
    runner.run_all()
    purge(runner.store)
    return runner.table(FINAL_ORDERS)


def merge_person_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load every export, then merge each person's accounts into one; return the mart."""
    runner = _runner(spark, folder, "merged-accounts")
    runner.run_all()
    _merge_person_accounts(runner.store)
    return runner.table(FINAL_ORDERS)


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and warehouse table: keys each non-empty upsert inserted, changed or left as they were."""
    from orderhouse.plans.runner import change_counts_frame

    runner = _runner(spark, folder, "changes")
    runner.run_all()
    return change_counts_frame(spark, runner.run_log())


def warehouse_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven warehouse tables when absent and describe them as stored."""
    from orderhouse.schemas import MAX_CHARS, WAREHOUSE_TABLES

    runner = _runner(spark, folder, "schema")
    runner.create_tables()
    rows = []
    for spec in WAREHOUSE_TABLES:
        stored = runner.table(spec).schema
        for pos, f in enumerate(stored.fields, start=1):
            width = MAX_CHARS.get(f.name, 50) if f.dataType.simpleString() == "string" else None
            rows.append((spec.name, pos, f.name, f.dataType.simpleString(), width, f.name in spec.key))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, max_chars int, primary_key boolean"
    )
