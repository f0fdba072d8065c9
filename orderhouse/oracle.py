"""DuckDB statements that state some query results independently of Spark.

Each ``orderhouse/sql/<name>.sql`` file computes, over the landed tables
registered as views under their own names (``feed_manifest``,
``customer_feed``, ``order_feed``, ``order_item_feed``), what the job of
the same name returns. ``_warehouse.sql`` holds the staging rules and
the replayed warehouse as shared common table expressions; a query file
includes it where it writes ``{{warehouse}}``. ``{{ts:<expr>}}`` expands
to the timestamp rule for one text expression. The tests run both
sides and compare them as multisets of rows.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"


def timestamp_sql(x: str) -> str:
    """DuckDB form of the timestamp rule: shape, real calendar date and time, no zone."""

    def part(start: int) -> str:
        return f"(CASE WHEN length({x}) > 10 THEN try_cast(substr({x}, {start}, 2) AS INTEGER) ELSE 0 END)"

    h, m, s = part(12), part(15), part(18)
    return (
        f"(CASE WHEN coalesce(regexp_full_match({x}, '{TIMESTAMP_PATTERN}'), false)"
        f" AND substr({x}, 1, 4) <> '0000' AND {h} <= 23 AND {m} <= 59 AND {s} <= 59"
        f" THEN CAST(try_cast(substr({x}, 1, 10) AS DATE) AS TIMESTAMP)"
        f" + to_hours({h}) + to_minutes({m}) + to_seconds({s}) END)"
    )


def expand(text: str) -> str:
    """Expand the ``{{warehouse}}`` and ``{{ts:...}}`` placeholders of a statement."""
    if "{{warehouse}}" in text:
        text = text.replace("{{warehouse}}", (SQL_DIR / "_warehouse.sql").read_text())
    return re.sub(r"\{\{ts:([^}]+)\}\}", lambda m: timestamp_sql(m.group(1)), text)


def oracle_queries() -> dict[str, str]:
    """Query name to runnable DuckDB SQL, for every statement in the sql folder."""
    return {
        p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")
    }
