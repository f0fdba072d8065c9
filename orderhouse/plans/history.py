"""Feed audits and run-history views of a replay.

Audits read the raw feeds or the staged snapshots of every export.
History views follow keys across exports with windows partitioned by
the key (order, customer or line), never by export, so the large first
export spreads over all tasks. Lists with one entry per export (landing
times, applied runs) are passed as scalar subqueries: Spark computes
them once and ships the small array to every task, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import parsing as P
from orderhouse.operators import warehouse as W
from orderhouse.operators.quality import MART_RULES
from orderhouse.operators.staging import Staging, violations_of
from orderhouse.plans.replay import Replay
from orderhouse.schemas import (
    CUSTOMERS,
    FEED_KEYS,
    FEEDS,
    FINAL_ORDERS,
    ITEMS,
    LOAD_RULES,
    MAX_CHARS,
    ORDER_TIMESTAMPS,
    ORDERS,
    REQUIRED_COLUMNS,
)
from orderhouse.sources.feeds import Landing, bound_rows, feed_files, feed_set_check

BATCH = W.BATCH

# Bounded text columns of each feed, checked for width.
BOUNDED = {
    feed: [c for c in REQUIRED_COLUMNS[feed] if c in MAX_CHARS] for feed in FEEDS
}


# ---------------------------------------------------------------- feed audits


def zip_prefix_parse(customer_feed: DataFrame) -> DataFrame:
    """Every distinct zip-prefix text with its class and integer value."""
    texts = customer_feed.select(F.col("customer_zip_code_prefix").alias("zip_text")).where(
        F.col("zip_text").isNotNull()
    ).distinct()
    status = P.zip_status("zip_text")
    return texts.select(
        "zip_text",
        F.when(status == F.lit("integer"), P.parse_int("zip_text")).alias("zip_prefix"),
        status.alias("status"),
    )


def order_timestamp_parse(order_feed: DataFrame) -> DataFrame:
    """Every distinct text of the five order timestamps: blank, valid or invalid, with its value."""
    texts = (
        order_feed.select(F.explode(F.array(*[F.col(c) for c in ORDER_TIMESTAMPS])).alias("ts_text"))
        .where(F.col("ts_text").isNotNull())
        .distinct()
    )
    ts = P.parse_timestamp("ts_text")
    status = (
        F.when(F.col("ts_text") == F.lit(""), F.lit("blank"))
        .when(ts.isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return texts.select("ts_text", ts.alias("ts"), status.alias("status"))


def item_value_parse(order_item_feed: DataFrame) -> DataFrame:
    """Every distinct line number, price and freight text, parsed where valid."""
    cols = ["order_item_id", "price", "freight_value"]
    texts = (
        order_item_feed.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value_text")) for c in cols])
            ).alias("v")
        )
        .select("v.*")
        .where(F.col("value_text").isNotNull())
        .distinct()
    )
    parsed = F.when(
        F.col("column_name") == F.lit("order_item_id"), P.parse_int("value_text").cast("decimal(12,2)")
    ).otherwise(P.parse_money("value_text").cast("decimal(12,2)"))
    return texts.select("column_name", "value_text", parsed.alias("parsed"), parsed.isNotNull().alias("valid"))


def width_check(landing: Landing) -> DataFrame:
    """Longest value and over-width count per landed file and bounded column in its header."""
    out = None
    for feed in FEEDS:
        cols = BOUNDED[feed]
        rows = bound_rows(landing, feed)
        stats = rows.groupBy(BATCH).agg(
            *[F.max(P.code_points(F.col(c))).alias(f"max_{c}") for c in cols],
            *[F.count_if(P.code_points(F.col(c)) > MAX_CHARS[c]).alias(f"over_{c}") for c in cols],
        )
        files = feed_files(landing.manifest, feed).select(BATCH, "feed", *[f"has_{c}" for c in cols])
        joined = files.join(stats, BATCH, "left")
        per_col = joined.select(
            BATCH,
            "feed",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(MAX_CHARS[c]).cast("int").alias("limit"),
                            F.col(f"max_{c}").cast("int").alias("max_chars"),
                            F.coalesce(F.col(f"over_{c}"), F.lit(0)).cast("bigint").alias("over_limit"),
                            F.col(f"has_{c}").alias("present"),
                        )
                        for c in cols
                    ]
                )
            ).alias("w"),
        ).select(BATCH, "feed", "w.*")
        per_col = per_col.where("present").drop("present")
        out = per_col if out is None else out.unionByName(per_col)
    return out


def _key_text(feed: str) -> Column:
    if feed == ITEMS:
        return F.concat(F.col("order_id"), F.lit("/"), F.col("order_item_id"))
    return F.col(FEED_KEYS[feed][0])


def duplicate_keys(landing: Landing) -> DataFrame:
    """Per landed file, raw key texts on more than one row, and whether those rows are exact copies."""
    out = None
    for feed in FEEDS:
        key_present = " AND ".join(f"has_{k}" for k in FEED_KEYS[feed])
        rows = bound_rows(landing, feed).where(key_present)
        cols = REQUIRED_COLUMNS[feed]
        dups = (
            rows.select(BATCH, _key_text(feed).alias("key_text"), F.struct(*cols).alias("_row"))
            .where(F.col("key_text").isNotNull())
            .groupBy(BATCH, "key_text")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_row").alias("_variants"))
            .where(F.col("copies") > 1)
            .select(
                BATCH,
                F.lit(feed).alias("feed"),
                "key_text",
                "copies",
                (F.col("_variants") == 1).alias("exact_copies"),
            )
        )
        out = dups if out is None else out.unionByName(dups)
    return out


def export_control_totals(landing: Landing, staging: Staging) -> DataFrame:
    """Per export: raw row counts of each feed and staged money totals (NULL when items do not stage)."""
    exports = landing.manifest.select(BATCH).distinct()
    out = exports
    for feed, name in [(CUSTOMERS, "customer_rows"), (ORDERS, "order_rows"), (ITEMS, "item_rows")]:
        counts = landing.feed(feed).groupBy(BATCH).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, BATCH, "left")
    staged_items = staging.staged(ITEMS)
    money = staged_items.groupBy(BATCH).agg(
        F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight")
    )
    status = exports.select(BATCH, F.col(BATCH).isin(staging.export_ids(ITEMS)).alias("_stages"))
    out = out.join(money, BATCH, "left").join(status, BATCH, "left")
    zero = F.lit(0).cast("decimal(20,2)")
    return out.select(
        F.col(BATCH).cast("bigint").alias(BATCH),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["customer_rows", "order_rows", "item_rows"]],
        F.when(F.col("_stages"), F.coalesce(F.col("_price").cast("decimal(20,2)"), zero)).alias("price_total"),
        F.when(F.col("_stages"), F.coalesce(F.col("_freight").cast("decimal(20,2)"), zero)).alias("freight_total"),
    )


def order_item_totals(staging: Staging) -> DataFrame:
    """Per export whose items file stages and order id: line count and exact price sum."""
    return W.order_item_totals(staging.staged(ITEMS))


# ---------------------------------------------------------------- order history


def order_state_upsert(staged_orders: DataFrame) -> DataFrame:
    """Latest staged row of every order, as upserting every export's orders in order leaves it."""
    latest = W.latest_by_key(staged_orders, ["order_id"], keep_order_as="last_export_id")
    cols = [c for c in staged_orders.columns if c != BATCH]
    return latest.select(*cols, F.col("last_export_id").cast("bigint"))


def order_status_history(staged_orders: DataFrame) -> DataFrame:
    """Status of each staged order in each export, beside its previous staged status."""
    w = Window.partitionBy("order_id").orderBy(BATCH)
    prev = F.lag("order_status").over(w)
    return staged_orders.select(
        "order_id", BATCH, "order_status", prev.alias("previous_status")
    ).withColumn(
        "changed",
        F.col("previous_status").isNull() | ~F.col("previous_status").eqNullSafe(F.col("order_status")),
    )


def export_calendar(manifest: DataFrame) -> list[tuple[int, object]]:
    """``(export_id, landing time)`` of every export, its landing time being its earliest file.

    One row per export, read from the manifest: run metadata small
    enough to hand to every task as a literal.
    """
    rows = manifest.groupBy(BATCH).agg(F.min("landed_at").alias("landed_at")).collect()
    return sorted((r[BATCH], r["landed_at"]) for r in rows)


def late_arrival_orders(manifest: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Staged orders first staged later than the first export landing after their purchase."""
    calendar = F.array(
        *[
            F.struct(F.lit(landed).cast("timestamp_ntz").alias("landed_at"), F.lit(eid).cast("bigint").alias(BATCH))
            for eid, landed in export_calendar(manifest)
        ]
    )
    first = staged_orders.groupBy("order_id").agg(
        F.min(BATCH).alias("first_export"),
        F.min_by("order_purchase_timestamp", F.col(BATCH)).alias("order_purchase_timestamp"),
    )
    ts = F.col("order_purchase_timestamp")
    after = F.filter(calendar, lambda x: x["landed_at"] > ts)
    expected = F.array_min(F.transform(after, lambda x: x[BATCH]))
    return (
        first.withColumn("expected_export", expected.cast("bigint"))
        .where(F.col("first_export") > F.col("expected_export"))
        .select(
            "order_id",
            "order_purchase_timestamp",
            "expected_export",
            F.col("first_export").cast("bigint"),
            (F.col("first_export") - F.col("expected_export")).cast("int").alias("exports_late"),
        )
    )


# ---------------------------------------------------------------- run history


def customer_attribute_history(replay: Replay) -> DataFrame:
    """Type-2 history of each customer's attributes over the runs that upserted the dimension."""
    staged = replay.staged_customers
    attrs = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    w = Window.partitionBy("customer_id").orderBy(BATCH)
    prev = F.lag(F.struct(*attrs)).over(w)
    starts = staged.select("customer_id", BATCH, *attrs, prev.alias("_prev")).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*attrs))
    )
    nxt = F.lead(BATCH).over(Window.partitionBy("customer_id").orderBy(BATCH))
    return starts.select(
        "customer_id",
        F.col(BATCH).cast("bigint").alias("valid_from_export"),
        nxt.cast("bigint").alias("valid_to_export"),
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("int").alias("zip_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    ).withColumn("is_current", F.col("valid_to_export").isNull())


def late_item_report(replay: Replay) -> DataFrame:
    """Stored lines first loaded by a later run than the one that first stored their order."""
    item_first = W.first_batch(replay.kept_items, ["order_id", "order_item_id"], "item_first_export")
    applied_facts = replay.applied_facts
    order_first = W.first_batch(applied_facts, ["order_id"], "order_first_export")
    return (
        item_first.join(order_first, "order_id", "inner")
        .where(F.col("item_first_export") > F.col("order_first_export"))
        .select(
            "order_id",
            "order_item_id",
            F.col("order_first_export").cast("bigint"),
            F.col("item_first_export").cast("bigint"),
        )
    )


def _applied_runs(replay: Replay) -> Column:
    """The applied run ids as a literal array for every task."""
    return F.array(*[F.lit(k).cast("bigint") for k in replay.applied_ids]).cast("array<bigint>")


def fact_versions(replay: Replay) -> DataFrame:
    """Each order fact version with the applied runs it is current for: ``[export_id, next_export)``."""
    applied_facts = replay.applied_facts
    w = Window.partitionBy("order_id").orderBy(BATCH)
    return applied_facts.withColumn("_next", F.lead(BATCH).over(w))


def run_outcomes(replay: Replay) -> dict[int, str]:
    """How each export's run ended: skipped, staging_failed, fact_order_failed or applied."""
    return {
        e.export_id: "skipped" if not e.proceed
        else "staging_failed" if not e.staging_ok
        else "applied" if e.export_id in replay.applied_ids
        else "fact_order_failed"
        for e in replay.staging.exports
    }


def _outcome(replay: Replay) -> Column:
    """A row's outcome by its export, from a literal list with one entry per export."""
    pairs = [F.lit(x) for k, outcome in run_outcomes(replay).items() for x in (k, outcome)]
    return F.create_map(*pairs)[F.col(BATCH)] if pairs else F.lit(None).cast("string")


def run_report(replay: Replay) -> DataFrame:
    """One line per export: skipped, staging_failed, fact_order_failed or applied, with row counts."""
    status = replay.status
    dim_n = replay.dim_rows.groupBy(BATCH).agg(F.count(F.lit(1)).alias("_dim"))
    fact_n = replay.fact_rows.groupBy(BATCH).agg(F.count(F.lit(1)).alias("_fact"))
    kept_n = replay.kept_items.groupBy(BATCH).agg(F.count(F.lit(1)).alias("_kept"))
    orphan_n = replay.orphan_items.groupBy(BATCH).agg(F.count(F.lit(1)).alias("_orph"))

    # Orders stored after each applied run: orders counted at their first applied run, summed up to it.
    versions = fact_versions(replay)
    new_per_run = (
        versions.groupBy("order_id").agg(F.min(BATCH).alias(BATCH)).groupBy(BATCH).agg(F.count(F.lit(1)).alias("_new"))
    )
    runs = _applied_runs(replay)
    # Mart violations at each applied run: fact versions current at that run that break a rule.
    bad = versions.where(
        F.col("order_id").isNull() | F.col("customer_id").isNull() | (F.col("num_items") < 0) | (F.col("order_revenue") < 0)
    )
    bad_runs = bad.select(
        F.explode(
            F.filter(runs, lambda k: (k >= F.col(BATCH)) & (F.col("_next").isNull() | (k < F.col("_next"))))
        ).alias(BATCH)
    ).groupBy(BATCH).agg(F.count(F.lit(1)).alias("_bad"))

    stored = _stored_after_each_run(new_per_run, runs)

    j = (
        status.join(dim_n, BATCH, "left")
        .join(fact_n, BATCH, "left")
        .join(kept_n, BATCH, "left")
        .join(orphan_n, BATCH, "left")
        .join(stored, BATCH, "left")
        .join(bad_runs, BATCH, "left")
    )
    is_applied = F.col("applied")
    reached_dim = F.col("staging_ok")

    def n(c: str, reached: Column) -> Column:
        return F.when(reached, F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    stored_n = F.coalesce(F.col("_stored"), F.lit(0))
    passed = (stored_n > 0) & (F.coalesce(F.col("_bad"), F.lit(0)) == 0)
    return j.select(
        F.col(BATCH).cast("bigint").alias(BATCH),
        _outcome(replay).alias("outcome"),
        n("_dim", reached_dim).alias("dim_rows"),
        n("_fact", reached_dim).alias("fact_order_rows"),
        n("_kept", is_applied).alias("fact_order_item_rows"),
        n("_orph", is_applied).alias("orphan_items"),
        n("_stored", is_applied).alias("final_orders_rows"),
        F.when(is_applied, passed).alias("validation_passed"),
    )


def _stored_after_each_run(new_per_run: DataFrame, runs: Column) -> DataFrame:
    """Per applied run: orders stored after it, the running sum of first-stored orders."""
    spread = new_per_run.select(
        "_new", F.explode(F.filter(runs, lambda k: k >= F.col(BATCH))).alias("_run")
    )
    return spread.groupBy(F.col("_run").alias(BATCH)).agg(F.sum("_new").cast("bigint").alias("_stored"))


def mart_history(replay: Replay) -> DataFrame:
    """Type-2 history of each order's mart row over the applied runs.

    A mart row changes when its order fact or its customer's dimension row
    does. Both have versions current for a range of applied runs, so the mart
    rows are the overlaps of an order's fact versions with the dimension
    versions of their customer. A dimension upsert of a run that then stopped
    shows from the next applied run on.
    """
    per_customer = Window.partitionBy("customer_id").orderBy(BATCH)
    shown = F.array_min(F.filter(_applied_runs(replay), lambda k: k >= F.col(BATCH)))
    dim = (
        replay.dim_rows.withColumn("_shown", shown)
        .where("_shown IS NOT NULL")
        .withColumn("_hidden", F.lead("_shown").over(per_customer))
        .where("_hidden IS NULL OR _hidden > _shown")
        .select(
            F.col("customer_id").alias("_customer"), "_shown", "_hidden",
            "customer_unique_id", F.col("city").alias("customer_city"), F.col("state").alias("customer_state"),
            "first_order_date", "last_order_date", "total_orders", "total_revenue",
        )
    )
    overlap = (
        (F.col("customer_id") == F.col("_customer"))
        & (F.col("_next").isNull() | (F.col("_shown") < F.col("_next")))
        & (F.col("_hidden").isNull() | (F.col("_hidden") > F.col(BATCH)))
    )
    rows = fact_versions(replay).join(dim, overlap, "left").withColumn("valid_from_export", F.greatest(BATCH, "_shown"))
    per_order = Window.partitionBy("order_id").orderBy("valid_from_export")
    mart = F.struct(*[c for c in FINAL_ORDERS.columns if c != "order_id"])
    changes = (
        W.align(rows, FINAL_ORDERS, ["valid_from_export"])
        .withColumn("_before", F.lag(mart).over(per_order))
        .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(mart))
        .withColumn("valid_to_export", F.lead("valid_from_export").over(per_order))
    )
    current = F.col("valid_to_export").isNull().alias("is_current")
    return changes.select("order_id", "valid_from_export", "valid_to_export", current, *[c for c in FINAL_ORDERS.columns if c != "order_id"])


def orphan_lines_by_export_and_seller(replay: Replay) -> DataFrame:
    """Per applied export and seller with orphan lines: staged and orphan lines, and those whose order came later."""
    stored = W.first_batch(replay.applied_facts, ["order_id"], "_stored")
    lines = replay.staged_items.where(F.col(BATCH).isin(replay.applied_ids)).join(stored, "order_id", "left")
    ahead = F.coalesce(F.col("_stored") > F.col(BATCH), F.lit(False))
    orphan = F.col("_stored").isNull() | ahead
    return (
        lines.groupBy(BATCH, "seller_id")
        .agg(
            F.count(F.lit(1)).alias("staged_lines"),
            F.count_if(orphan).alias("orphan_lines"),
            F.count_if(ahead).alias("ahead_lines"),
            F.sum(F.when(orphan, F.col("price"))).cast("decimal(20,2)").alias("orphan_price"),
        )
        .where("orphan_lines > 0")
    )


def held_back_orders(landing: Landing, replay: Replay) -> DataFrame:
    """Orders and revenue in exports that were not applied, read leniently, and whether a run stored them after all.

    One bad row fails a whole file, so here every row counts: a bad purchase
    time reads as NULL and a bad price as 0.00.
    """
    held = F.col(BATCH).isin([k for k, outcome in run_outcomes(replay).items() if outcome != "applied"])
    orders = bound_rows(landing, ORDERS).where(held).select(
        BATCH, "order_id",
        P.to_date(P.parse_timestamp("order_purchase_timestamp")).alias("order_date"),
        F.lit(0).alias("line"), F.lit(0).cast("decimal(10,2)").alias("price"),
    )
    lines = bound_rows(landing, ITEMS).where(held).select(BATCH, *REQUIRED_COLUMNS[ITEMS]).distinct().select(
        BATCH, "order_id", F.lit(None).cast("date").alias("order_date"), F.lit(1).alias("line"), P.lenient_price("price").alias("price")
    )
    found = orders.unionByName(lines).where("order_id IS NOT NULL").groupBy(BATCH, "order_id").agg(
        F.min("order_date").alias("order_date"), F.sum("line").alias("lines"), F.sum("price").cast("decimal(22,2)").alias("revenue")
    )
    stored = replay.applied_facts.select("order_id", F.lit(True).alias("_stored")).distinct()
    return found.join(stored, "order_id", "left").select(
        BATCH, "order_id", _outcome(replay).alias("outcome"), "order_date", "lines", "revenue", F.coalesce("_stored", F.lit(False)).alias("stored")
    )


def load_failure_report(landing: Landing, replay: Replay) -> DataFrame:
    """What stopped or marred each export's load: step, file or table, rule and rows at fault.

    An export without a required file has one row per missing file. The mart
    is judged as each applied run left it, by its first failing check.
    """

    def problem(step: str, subject: str | Column, rule: str | Column, rows: str) -> list[Column]:
        subject, rule = (F.lit(x) if isinstance(x, str) else x for x in (subject, rule))
        return [F.col(BATCH).cast("bigint").alias(BATCH), F.lit(step).alias("step"), subject.alias("subject"), rule.alias("rule"), F.expr(rows).cast("bigint").alias("bad_rows")]

    missing = feed_set_check(landing.manifest).select(BATCH, F.explode("missing").alias("file"))
    found = missing.select(*problem("feed_check", F.col("file"), "missing_file", "NULL"))
    ready = F.col(BATCH).isin([k for k, outcome in run_outcomes(replay).items() if outcome != "skipped"])
    broken = violations_of(replay.staging.verdicts, LOAD_RULES).where(ready)
    found = found.unionByName(broken.select(*problem("staging", F.col("feed"), F.col("rule"), "violating_rows")))
    unknown = replay.orphan_orders.groupBy(BATCH).count()
    found = found.unionByName(unknown.select(*problem("fact_order", "fact_order", "unknown_customer", "count")))

    breaks = {
        "order_id_not_null": "order_id IS NULL",
        "customer_id_not_null": "customer_id IS NULL",
        "num_items_non_negative": "num_items < 0",
        "order_revenue_non_negative": "order_revenue < 0",
    }
    rules = F.array_compact(F.array(*[F.when(F.expr(breaks[rule]), F.struct(F.lit(n).alias("n"), F.lit(rule).alias("rule"))) for n, rule in MART_RULES if rule in breaks]))
    current = F.filter(_applied_runs(replay), lambda k: (k >= F.col(BATCH)) & (F.col("_next").isNull() | (k < F.col("_next"))))
    bad = fact_versions(replay).select(rules.alias("rules"), current.alias("runs")).where("size(rules) > 0")
    bad = bad.select(F.explode("runs").alias(BATCH), "rules").select(BATCH, F.explode("rules").alias("r")).groupBy(BATCH, "r").count()
    # Applied runs before any order was stored leave an empty mart.
    runs = landing.manifest.select(BATCH).distinct().where(F.col(BATCH).isin(replay.applied_ids))
    first_stored = replay.applied_facts.agg(F.min(BATCH)).scalar()
    empty = runs.where(first_stored.isNull() | (F.col(BATCH) < first_stored))
    empty = empty.select(BATCH, F.struct(F.lit(1).alias("n"), F.lit("not_empty").alias("rule")).alias("r"), F.lit(1).cast("bigint").alias("count"))
    first = bad.unionByName(empty).groupBy(BATCH).agg(F.min(F.struct("r.n", "r.rule", "count")).alias("f"))
    return found.unionByName(first.select(*problem("validation", "final_orders", F.col("f.rule"), "f.count")))
