"""Small hand-made landings for tests. Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderhouse.schemas import CUSTOMERS, ITEMS, ORDERS, REQUIRED_COLUMNS
from orderhouse.sources.feeds import MANIFEST_SCHEMA, Landing, feed_schema

HEADERS = {f: ",".join(REQUIRED_COLUMNS[f]) for f in REQUIRED_COLUMNS}

# Batch 1: zip sentinels, a comma in a city, a blank city, a shared person,
# a customer without orders, an order without lines, a canceled order, a
# repeated product and an orphan line.
BATCH1 = {
    CUSTOMERS: [
        ("c1", "u1", "01310", "São Paulo", "SP"),
        ("c2", "u1", "NULL", "Rio, Centro", "RJ"),
        ("c3", "u3", "", "", "MG"),
    ],
    ORDERS: [
        ("o1", "c1", "delivered", "2024-01-05 23:59:59", "2024-01-06 08:00:00", "2024-01-07 09:00:00", "2024-01-10 14:30:00", "2024-01-15 00:00:00"),
        ("o2", "c1", "canceled", "2024-02-01 00:00:00", "", "", "", ""),
        ("o3", "c2", "created", "2024-02-29 12:00:00", "", "", "", "2024-03-10 00:00:00"),
    ],
    ITEMS: [
        ("o1", "1", "p1", "s1", "2024-01-08 00:00:00", "0.10", "5.00"),
        ("o1", "2", "p1", "s1", "2024-01-08 00:00:00", "0.20", "5.00"),
        ("o2", "1", "p2", "s2", "2024-02-03 00:00:00", "100.00", "12.50"),
        ("o9", "1", "p3", "s2", "2024-02-03 00:00:00", "7.00", "1.00"),
    ],
}

# Batch 2: a partial export on top of batch 1.
BATCH2 = {
    CUSTOMERS: [("c1", "u1", "13010", "Campinas", "SP")],
    ORDERS: [
        ("o2", "c1", "delivered", "2024-02-01 00:00:00", "", "", "2024-02-09 10:00:00", ""),
        ("o4", "c3", "created", "2024-03-01 09:00:00", "", "", "", ""),
    ],
    ITEMS: [
        ("o1", "3", "p4", "s1", "2024-03-02 00:00:00", "9.00", "1.00"),
        ("o4", "1", "p2", "s2", "2024-03-04 00:00:00", "50.00", "4.00"),
    ],
}


def make_landing(spark, batches: list[dict], headers: dict | None = None) -> Landing:
    """A landing with one export per batch; a feed missing from a batch dict did not land."""
    manifest, rows = [], {f: [] for f in REQUIRED_COLUMNS}
    for export_id, batch in enumerate(batches, start=1):
        for feed, feed_rows in batch.items():
            header = (headers or {}).get((export_id, feed), HEADERS[feed])
            manifest.append(
                (f"landing/2024-{export_id:02d}-01/{feed}", export_id, feed, dt.datetime(2024, export_id, 1, 3), header)
            )
            rows[feed] += [(export_id, *r) for r in feed_rows]
    return Landing(
        spark.createDataFrame(manifest, MANIFEST_SCHEMA),
        spark.createDataFrame(rows[CUSTOMERS], feed_schema(CUSTOMERS)),
        spark.createDataFrame(rows[ORDERS], feed_schema(ORDERS)),
        spark.createDataFrame(rows[ITEMS], feed_schema(ITEMS)),
    )


def as_text(df) -> set[str]:
    """Rows as ``a|b|c`` with NULL spelled out, as the expected tables are written."""
    out = set()
    for r in df.collect():
        out.add("|".join("NULL" if v is None else str(v) for v in r))
    return out
