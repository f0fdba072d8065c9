"""Staging: type each landed feed file and judge it against the staging rules.

A file either stages whole or not at all. The rules of a file are
judged per row (``judge_*``), then rolled up per file with a partial
aggregation, so files of every export are judged in one parallel pass
and no file is ever gathered into one task. Rules:

* ``missing_column``: a required column is absent from the header; the
  absent column's own rules are not judged.
* ``duplicate_key``: the file's key occurs on more than one row.
* ``bad_integer``: a zip prefix or line number that is not an integer numeral.
* ``bad_number``: a price or freight text that is not a decimal numeral.
* ``out_of_range``: a numeral too large for its column.
* ``bad_timestamp``: a timestamp text that is malformed or not a real date and time.
* ``too_long``: text longer than its column allows, in code points.
* ``null_key``: a customer or line whose ``customer_id`` or ``order_id`` the file leaves out.
* ``undecodable``: lines of a text file that are not UTF-8.

A value the file leaves out (NULL) is judged like a blank field, the
way a short CSV row reads: a blank zip or optional timestamp is
allowed, a blank line number, price or required timestamp is not.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import parsing as P
from orderhouse.schemas import (
    CUSTOMERS,
    FEEDS,
    ITEMS,
    LOAD_RULES,
    MAX_CHARS,
    OPTIONAL_ORDER_TIMESTAMPS,
    ORDERS,
    REQUIRED_COLUMNS,
    RULES,
    STAGING_TABLES,
)
from orderhouse.session import fresh_folder
from orderhouse.sources.feeds import Landing, bound_rows, feed_files, feed_set_check
from orderhouse.sources.tables import write_parquet

FILE_RULES = ("missing_column", "undecodable")
ROW_RULES = [r for r in LOAD_RULES if r not in FILE_RULES]

q = P.col_sql


def _has(c: str) -> str:
    return q(f"has_{c}")


def _any(conds: list[str]) -> str:
    return "(" + " OR ".join(conds) + ")" if conds else "false"


def _too_long(cols: list[str]) -> str:
    return _any([f"({_has(c)} AND coalesce(length({q(c)}) > {MAX_CHARS[c]}, false))" for c in cols])


def _judge(rows: DataFrame, parsed: dict[str, str], rules: dict[str, str], key: list[str], key_judged: str) -> DataFrame:
    """Add parsed ``_<column>`` values, one flag per row rule, and the duplicate-key flag.

    Each stage is a single ``selectExpr``, so Spark receives the whole
    rule set in one call and compiles it into one code-generated stage.
    """
    typed = rows.selectExpr("*", *[f"{sql} AS {q(name)}" for name, sql in parsed.items()])
    flags = {r: rules.get(r, "false") for r in ROW_RULES if r != "duplicate_key"}
    flagged = typed.selectExpr(
        "*", *[f"{sql} AS {r}" for r, sql in flags.items()], f"{key_judged} AS _key_judged"
    )
    return _mark_duplicates(flagged, key)


def _mark_duplicates(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``duplicate_key``: the row's key occurs more than once in its file.

    Few keys repeat, so these are found first and stored. Spark then knows how
    many there are, and where they fit in memory the rows stay where they lie.
    Only hashes of the keys are exchanged to find them; rows that share a hash
    are then compared by their keys. NULL keys group together, as they do in
    SQL ``GROUP BY``; rows whose key is not judged (a key column is absent, or
    the line number does not parse) never count.
    """
    area = fresh_folder(rows.sparkSession, "repeated-keys")
    keys = rows.where("_key_judged").select("export_id", *key, F.xxhash64("export_id", *key).alias("_hash"))
    hashes = _stored(keys.groupBy("_hash").count().where("count > 1").select("_hash"), f"{area}/hashes")
    counts = keys.join(hashes, "_hash", "left_semi").groupBy("export_id", *key).count().where("count > 1")
    repeated = _stored(
        counts.selectExpr("export_id AS _d_export", *[f"{q(k)} AS {q('_d' + k)}" for k in key], "true AS _dup"), f"{area}/keys"
    )
    cond = (F.col("export_id") == F.col("_d_export")) & F.col("_key_judged")
    for k in key:
        cond = cond & F.col(k).eqNullSafe(F.col("_d" + k))
    joined = rows.join(repeated, cond, "left")
    return joined.drop("_d_export", *["_d" + k for k in key]).withColumn(
        "duplicate_key", F.coalesce(F.col("_dup"), F.lit(False))
    ).drop("_dup")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and read them back with the same schema."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def judge_customers(rows: DataFrame) -> DataFrame:
    """Typed customer rows with one boolean per row rule."""
    zip_text = q("customer_zip_code_prefix")
    zip_judged = f"({_has('customer_zip_code_prefix')} AND NOT ({zip_text} IS NULL OR {P.zip_sentinel_sql(zip_text)}))"
    return _judge(
        rows,
        {"_customer_zip_code_prefix": P.parse_zip_prefix_sql(zip_text)},
        {
            "bad_integer": f"({zip_judged} AND NOT {P.integer_numeral_sql(zip_text)})",
            "out_of_range": f"({zip_judged} AND {P.integer_numeral_sql(zip_text)} AND _customer_zip_code_prefix IS NULL)",
            "too_long": _too_long(["customer_id", "customer_unique_id", "customer_city", "customer_state"]),
            "null_key": f"({_has('customer_id')} AND customer_id IS NULL)",
        },
        ["customer_id"],
        _has("customer_id"),
    )


def judge_orders(rows: DataFrame) -> DataFrame:
    """Typed order rows with one boolean per row rule."""
    stamps = ["order_purchase_timestamp", *OPTIONAL_ORDER_TIMESTAMPS]
    bad_ts = [f"({_has('order_purchase_timestamp')} AND _order_purchase_timestamp IS NULL)"]
    bad_ts += [
        f"({_has(c)} AND NOT {P.blank_sql(q(c))} AND {q('_' + c)} IS NULL)" for c in OPTIONAL_ORDER_TIMESTAMPS
    ]
    return _judge(
        rows,
        {f"_{c}": P.parse_timestamp_sql(q(c)) for c in stamps},
        {
            "bad_timestamp": _any(bad_ts),
            "too_long": _too_long(["order_id", "customer_id", "order_status"]),
        },
        ["order_id"],
        _has("order_id"),
    )


def judge_items(rows: DataFrame) -> DataFrame:
    """Typed order-line rows with one boolean per row rule.

    The duplicate key is the parsed ``(order_id, order_item_id)``, so
    ``1`` and ``01`` are the same line.
    """
    item = q("order_item_id")
    money = ["price", "freight_value"]
    return _judge(
        rows,
        {
            "_order_item_id": P.parse_int_sql(item),
            "_price": P.parse_money_sql(q("price")),
            "_freight_value": P.parse_money_sql(q("freight_value")),
            "_shipping_limit_date": P.parse_timestamp_sql(q("shipping_limit_date")),
        },
        {
            "bad_integer": f"({_has('order_item_id')} AND NOT {P.integer_numeral_sql(item)})",
            "out_of_range": _any(
                [f"({_has('order_item_id')} AND {P.integer_numeral_sql(item)} AND _order_item_id IS NULL)"]
                + [f"({_has(c)} AND {P.decimal_numeral_sql(q(c))} AND {q('_' + c)} IS NULL)" for c in money]
            ),
            "bad_number": _any([f"({_has(c)} AND NOT {P.decimal_numeral_sql(q(c))})" for c in money]),
            "bad_timestamp": f"({_has('shipping_limit_date')} AND _shipping_limit_date IS NULL)",
            "too_long": _too_long(["order_id", "product_id", "seller_id"]),
            "null_key": f"({_has('order_id')} AND order_id IS NULL)",
        },
        ["order_id", "_order_item_id"],
        f"({_has('order_id')} AND _order_item_id IS NOT NULL)",
    )


JUDGES = {CUSTOMERS: judge_customers, ORDERS: judge_orders, ITEMS: judge_items}


def judged_rows(landing: Landing, feed: str) -> DataFrame:
    """Every landed row of one feed with its typed values and rule flags.

    A typed column's text is kept only in rows that break a rule, where it
    tells what is wrong.
    """
    rows = JUDGES[feed](bound_rows(landing, feed))
    broken = F.expr(_any(["missing_count > 0", *ROW_RULES]))
    texts = [F.when(broken, F.col(c)).alias(c) if f"_{c}" in rows.columns else F.col(c) for c in REQUIRED_COLUMNS[feed]]
    typed = [f"_{c}" for c in REQUIRED_COLUMNS[feed] if f"_{c}" in rows.columns]
    return rows.select("export_id", *texts, *typed, *ROW_RULES, "missing_count")


def row_rules(rules: tuple[str, ...] = RULES) -> Column:
    """Sorted names of the rules a judged row breaks, ``missing_column`` included."""
    names = [F.when(F.col("missing_count") > 0, F.lit("missing_column"))]
    names += [F.when(F.col(r), F.lit(r)) for r in rules if r in ROW_RULES]
    return F.array_sort(F.array_compact(F.array(*names)))


def file_verdicts(landing: Landing, feed: str, judged: DataFrame | None = None) -> DataFrame:
    """One row per landed file of a feed: rule counts and whether the file stages.

    Files with no data rows still get a row (from the manifest), so a
    header-only file passes unless its header lacks a column.
    """
    judged = judged if judged is not None else judged_rows(landing, feed)
    counts = judged.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(r)).alias(r) for r in ROW_RULES],
    )
    files = feed_files(landing.manifest, feed).select("export_id", "feed", "missing_count", "undecodable_lines")
    out = files.join(counts, "export_id", "left").select(
        "export_id",
        "feed",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.col("missing_count").cast("bigint").alias("missing_column"),
        F.col("undecodable_lines").cast("bigint").alias("undecodable"),
        *[F.coalesce(F.col(r), F.lit(0)).alias(r) for r in ROW_RULES],
    )
    ok = F.lit(True)
    for r in LOAD_RULES:
        ok = ok & (F.col(r) == 0)
    return out.withColumn("passes", ok)


@dataclass(frozen=True)
class ExportStatus:
    """Whether one export may run and how each of its files fared in staging."""

    export_id: int
    proceed: bool
    customers_ok: bool | None
    orders_ok: bool | None
    items_ok: bool | None

    def file_ok(self, feed: str) -> bool:
        return bool(getattr(self, _ok_name(feed)))

    @property
    def staging_ok(self) -> bool:
        return self.proceed and all(self.file_ok(f) for f in FEEDS)


STATUS_SCHEMA = (
    "export_id bigint, proceed boolean, customers_ok boolean, orders_ok boolean, "
    "items_ok boolean, staging_ok boolean"
)


@dataclass
class Staging:
    """Judged rows of every landed file, per-file verdicts and per-export status.

    Verdicts and status hold one row per landed file or export; they are
    collected once, so later steps select exports with a literal id list
    instead of joining status tables back into every plan.
    """

    landing: Landing
    judged: dict[str, DataFrame]
    verdicts: DataFrame
    exports: list[ExportStatus]
    file_rows: dict[tuple[int, str], int]

    def only_exports(self, export_ids: Iterable[int]) -> Staging:
        """The same staged rows as if only these exports had landed."""
        ids = list(export_ids)
        exports = [e for e in self.exports if e.export_id in ids]
        return replace(self, landing=self.landing.only_exports(ids), verdicts=self.verdicts.where(F.col("export_id").isin(ids)), exports=exports)

    def without_exports(self, export_ids: Iterable[int]) -> Staging:
        """The same staged rows as if these exports had not landed."""
        return self.only_exports({e.export_id for e in self.exports} - set(export_ids)) if export_ids else self

    def export_status(self) -> DataFrame:
        """Per export in the manifest: whether it may run, each file's verdict and ``staging_ok``."""
        rows = [
            (e.export_id, e.proceed, e.customers_ok, e.orders_ok, e.items_ok, e.staging_ok)
            for e in self.exports
        ]
        spark = self.verdicts.sparkSession
        return spark.createDataFrame(rows, STATUS_SCHEMA)

    def export_ids(self, feed: str | None = None, require_all_files: bool = False) -> list[int]:
        """Exports whose ``feed`` file stages (or, with ``require_all_files``, whose run stages)."""
        if require_all_files or feed is None:
            return [e.export_id for e in self.exports if e.staging_ok]
        return [e.export_id for e in self.exports if e.proceed and e.file_ok(feed)]

    def staged(self, feed: str, require_all_files: bool = False) -> DataFrame:
        """Typed staging rows of the passing files of ``feed``.

        Only exports whose three feeds landed count. With
        ``require_all_files`` the export's three files must all pass, as
        for a warehouse run; otherwise files are judged independently.
        """
        ids = self.export_ids(feed, require_all_files)
        rows = self.judged[feed].where(F.col("export_id").isin(ids))
        return typed_projection(rows, feed)


def _ok_name(feed: str) -> str:
    return {CUSTOMERS: "customers_ok", ORDERS: "orders_ok", ITEMS: "items_ok"}[feed]


def typed_projection(judged: DataFrame, feed: str) -> DataFrame:
    """Project judged rows onto the staging table's typed columns, with ``export_id``."""
    spec = STAGING_TABLES[feed]
    cols = []
    for f in spec.schema.fields:
        raw = f"_{f.name}"
        src = F.col(raw) if raw in judged.columns else F.col(f.name)
        cols.append(src.cast(f.dataType).alias(f.name))
    return judged.select(F.col("export_id").cast("bigint").alias("export_id"), *cols)


def build_staging(landing: Landing, materialize: bool = True) -> Staging:
    """Judge every landed file of every feed.

    With ``materialize`` the judged rows are written once as a Parquet
    staging area under the session's shared checkpoint folder. The rule
    counts of each file (one small row per file reaches the driver) and all
    later steps read only the columns and exports they need from there,
    instead of judging the feeds again, and a lost executor never sends them
    back to the raw feeds.
    """
    spark = landing.manifest.sparkSession
    area = fresh_folder(spark, "staging") if materialize else None

    def judge(feed: str) -> DataFrame:
        rows = judged_rows(landing, feed)
        return written(rows, f"{area}/{feed.split('.')[0]}") if area else rows

    # A landed text file is read by one task, so the feeds are judged side by side.
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        judged = dict(zip(FEEDS, pool.map(judge, FEEDS)))
    verdicts = None
    for f in FEEDS:
        v = file_verdicts(landing, f, judged[f])
        verdicts = v if verdicts is None else verdicts.unionByName(v)
    verdict_rows = verdicts.collect()
    verdicts = spark.createDataFrame(verdict_rows, verdicts.schema)
    passes = {(r["export_id"], r["feed"]): r["passes"] for r in verdict_rows}
    exports = [
        ExportStatus(
            r["export_id"],
            r["proceed"],
            passes.get((r["export_id"], CUSTOMERS)),
            passes.get((r["export_id"], ORDERS)),
            passes.get((r["export_id"], ITEMS)),
        )
        for r in feed_set_check(landing.manifest).collect()
    ]
    file_rows = {(r["export_id"], r["feed"]): r["rows"] for r in verdict_rows}
    return Staging(landing, judged, verdicts, sorted(exports, key=lambda e: e.export_id), file_rows)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write judged rows as Parquet, in the order they landed, and read them back with the same schema.

    A landed file's rows mostly lie together, so a filter on ``export_id``
    skips the pages of other exports by their statistics. Sorting by export
    would do so for mixed rows too, but the many columns of a large file do
    not fit in a task's memory and would go to disk once more.
    """
    return _stored(df, path)


def staging_violations(staging: Staging) -> DataFrame:
    """Per landed file and rule, the number of rows breaking it (files of skipped exports too).

    ``missing_column`` counts the required columns absent from the
    header; every other rule counts rows, each row once per rule.
    """
    return violations_of(staging.verdicts)


def violations_of(v: DataFrame, rules: tuple[str, ...] = RULES) -> DataFrame:
    """Per-file verdicts stacked into one row per (file, rule) with violations."""
    stacked = v.select(
        "export_id",
        "feed",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violating_rows"))
                    for r in rules
                ]
            )
        ).alias("v"),
    ).select("export_id", "feed", "v.rule", "v.violating_rows")
    return stacked.where(F.col("violating_rows") > 0)


def quarantine(staging: Staging, rules: tuple[str, ...] = RULES) -> DataFrame:
    """Every raw row that breaks a staging rule, with its fields and the rules it breaks.

    ``fields`` holds the row's values in the feed's required column order
    (NULL for a column absent from the header); ``rules`` is sorted and
    without repeats. Repeated raw rows give repeated output rows.
    """
    out = None
    for feed in FEEDS:
        j = staging.judged[feed]
        cols = REQUIRED_COLUMNS[feed]
        rows = j.select(
            F.col("export_id").cast("bigint").alias("export_id"),
            F.lit(feed).alias("feed"),
            F.array(*[F.col(c).cast("string") for c in cols]).alias("fields"),
            row_rules(rules).alias("rules"),
        ).where(F.size("rules") > 0)
        out = rows if out is None else out.unionByName(rows)
    return out


def rejected_rows(staging: Staging, export_id: int) -> DataFrame:
    """The rows for which an export's files do not stage, with the rules they break."""
    return quarantine(staging, LOAD_RULES).where(F.col("export_id") == F.lit(export_id))


def broken_rules(staging: Staging, export_id: int) -> str | None:
    """Each file of an export with the rules it breaks and how many rows do, or None."""
    bad = (
        violations_of(staging.verdicts, LOAD_RULES)
        .where(F.col("export_id") == F.lit(export_id))
        .orderBy("feed", "rule")
        .collect()
    )
    return "; ".join(f"{r['feed']}: {r['rule']} ({r['violating_rows']})" for r in bad) or None
