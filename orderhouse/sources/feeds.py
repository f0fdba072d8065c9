"""The landed exports: a manifest of files and the text rows of each feed.

A ``Landing`` is what the pipeline consumes. It holds the file manifest
(one row per landed file with its header line) and one all-text
DataFrame per feed, every row tagged with the ``export_id`` of the file
it came from. It can be built from feed tables already unpacked to
Parquet (``read_landing``) or from real CSV files
(``orderhouse.sources.csv_files.read_csv_landing``).

Fields bind by the header names the manifest records for each file, so
a column absent from a file's header reads as NULL whatever the row
holds, and columns can come in any order.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.schemas import CUSTOMERS, FEEDS, ITEMS, ORDERS, REQUIRED_COLUMNS

FEED_TABLES = {
    CUSTOMERS: "customer_feed",
    ORDERS: "order_feed",
    ITEMS: "order_item_feed",
}


@dataclass
class Landing:
    """Landed files of every export: the manifest and the three feeds' text rows."""

    manifest: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    def feed(self, name: str) -> DataFrame:
        return {CUSTOMERS: self.customers, ORDERS: self.orders, ITEMS: self.items}[name]

    def only_exports(self, export_ids: list[int]) -> Landing:
        """The same landing restricted to some exports (used by per-run jobs)."""
        return self._where(F.col("export_id").isin(export_ids))

    def without_exports(self, export_ids: Iterable[int]) -> Landing:
        """The same landing without some exports."""
        return self._where(~F.col("export_id").isin(list(export_ids))) if export_ids else self

    def _where(self, keep: Column) -> Landing:
        return Landing(
            self.manifest.where(keep),
            self.customers.where(keep),
            self.orders.where(keep),
            self.items.where(keep),
        )


MANIFEST_SCHEMA = "file_path string, export_id bigint, feed string, landed_at timestamp_ntz, header string"


def feed_schema(feed: str) -> str:
    """All-text schema of a feed table: ``export_id`` and the required columns."""
    return ", ".join(["export_id bigint", *[f"{c} string" for c in REQUIRED_COLUMNS[feed]]])


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read ``feed_manifest`` and the three feed tables stored as Parquet under ``folder``.

    Schemas are given, not inferred: every feed field is text, and a
    file with other column types fails the read instead of drifting.
    """

    def table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")

    return Landing(
        manifest=table("feed_manifest", MANIFEST_SCHEMA),
        customers=table(FEED_TABLES[CUSTOMERS], feed_schema(CUSTOMERS)),
        orders=table(FEED_TABLES[ORDERS], feed_schema(ORDERS)),
        items=table(FEED_TABLES[ITEMS], feed_schema(ITEMS)),
    )


def header_names(manifest_header: Column) -> Column:
    """A file's header line split at commas into its column names."""
    return F.split(manifest_header, ",", -1)


def required_array(feed: str) -> Column:
    return F.array(*[F.lit(c) for c in REQUIRED_COLUMNS[feed]])


def feed_files(manifest: DataFrame, feed: str) -> DataFrame:
    """Manifest rows of one feed with the header split into names and one presence flag per column."""
    cols = REQUIRED_COLUMNS[feed]
    names = "split(header, ',', -1)"
    missing = " + ".join(f"CASE WHEN array_contains({names}, '{c}') THEN 0 ELSE 1 END" for c in cols)
    return manifest.where(F.col("feed") == F.lit(feed)).selectExpr(
        "export_id",
        "feed",
        "file_path",
        f"{names} AS header_names",
        *[f"array_contains({names}, '{c}') AS has_{c}" for c in cols],
        f"({missing}) AS missing_count",
        # Only landings read from text files can hold bytes that are not text.
        "undecodable_lines" if "undecodable_lines" in manifest.columns else "0L AS undecodable_lines",
    )


def bound_rows(landing: Landing, feed: str) -> DataFrame:
    """Rows of one feed bound to their file's header.

    Each row carries ``export_id``, the required columns (NULL where the
    file's header lacks the column), a ``has_<column>`` flag per required
    column and the file's ``missing_count``. The manifest side has one row
    per landed file, so the planner broadcasts it from its file
    statistics; rows whose export has no manifest entry for this feed are
    not part of any landed file and are left out.
    """
    files = feed_files(landing.manifest, feed).drop("feed", "file_path", "header_names", "undecodable_lines")
    cols = REQUIRED_COLUMNS[feed]
    rows = landing.feed(feed).select("export_id", *cols)
    return rows.join(files, "export_id", "inner").selectExpr(
        "export_id",
        *[f"CASE WHEN has_{c} THEN {c} END AS {c}" for c in cols],
        *[f"has_{c}" for c in cols],
        "missing_count",
    )


def feed_set_check(manifest: DataFrame) -> DataFrame:
    """Per export: required feed files that did not land, sorted, and whether the run may proceed.

    A file holding only its header still counts as present. An export
    with a missing feed loads nothing, not even its present files.
    """
    required = F.array(*[F.lit(f) for f in sorted(FEEDS)])
    per_export = manifest.groupBy("export_id").agg(F.collect_set("feed").alias("landed"))
    missing = F.filter(required, lambda f: ~F.array_contains(F.col("landed"), f))
    return per_export.select(
        "export_id",
        F.array_sort(missing).alias("missing"),
        (F.size(missing) == 0).alias("proceed"),
    )


def header_alignment(manifest: DataFrame) -> DataFrame:
    """Compare each landed file's header with its feed's required columns.

    ``missing_columns`` keeps required order, ``extra_columns`` header
    order; ``reordered`` says whether the present required names come in
    another relative order than required.
    """
    hdr = header_names(F.col("header"))
    req = F.coalesce(
        *[F.when(F.col("feed") == F.lit(f), required_array(f)) for f in FEEDS],
        F.array().cast("array<string>"),
    )
    missing = F.filter(req, lambda c: ~F.array_contains(hdr, c))
    extra = F.filter(hdr, lambda c: ~F.array_contains(req, c))
    present_in_header_order = F.filter(hdr, lambda c: F.array_contains(req, c))
    present_in_required_order = F.filter(req, lambda c: F.array_contains(hdr, c))
    return manifest.select(
        "file_path",
        "export_id",
        "feed",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (present_in_header_order != present_in_required_order).alias("reordered"),
        (F.size(missing) == 0).alias("usable"),
    )
