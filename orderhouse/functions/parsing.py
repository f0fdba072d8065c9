"""Column functions that type raw feed text.

Staging is strict: a value either matches its textual form exactly or
the file fails, so each parser comes in two halves, a predicate that
says whether the text is well formed and a converter that gives the
typed value (NULL when it is not). Lenient reads use the converters alone:
a bad timestamp is NULL, and ``lenient_price`` turns a bad price into zero.

Each rule is written once as Spark SQL expression text (the ``*_sql``
builders, which take the SQL of the input expression), so a whole set
of rules goes to Spark in one ``selectExpr`` call; the same rules are
offered as ``Column`` functions of a column name. Everything runs
inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes anchored with \A and \z so that a trailing line break
# cannot slip past the end anchor.
INTEGER_NUMERAL = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMERAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Texts that mean "no zip prefix" in the customers feed.
ZIP_NULL_SENTINELS = ("", "NULL")


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col_sql(name: str) -> str:
    """SQL reference to a column by name."""
    return "`" + name.replace("`", "``") + "`"


# ------------------------------------------------------------------ SQL builders


def blank_sql(x: str) -> str:
    """A field that is empty or absent, the two ways a CSV row leaves a value out."""
    return f"({x} IS NULL OR {x} = '')"


def integer_numeral_sql(x: str) -> str:
    """Optional sign followed by ASCII digits; NULL text is not a numeral."""
    return f"coalesce({x} RLIKE {sql_string(INTEGER_NUMERAL)}, false)"


def decimal_numeral_sql(x: str) -> str:
    """Optional minus, digits, optionally a point and more digits."""
    return f"coalesce({x} RLIKE {sql_string(DECIMAL_NUMERAL)}, false)"


def parse_int_sql(x: str) -> str:
    """32-bit integer value of an integer numeral, NULL otherwise (also on overflow)."""
    return f"(CASE WHEN {integer_numeral_sql(x)} THEN try_cast({x} AS INT) END)"


def parse_money_sql(x: str) -> str:
    """Decimal numeral rounded half-up to cents; NULL if malformed or wider than decimal(10,2)."""
    return f"(CASE WHEN {decimal_numeral_sql(x)} THEN try_cast({x} AS DECIMAL(10,2)) END)"


def parse_timestamp_sql(x: str) -> str:
    """Wall-clock ``timestamp_ntz`` of a well-formed timestamp text, NULL otherwise.

    A valid text is ``YYYY-MM-DD``, optionally followed by a space or
    ``T`` and ``HH:MM:SS``, naming a real calendar date and time. One
    anchored regex checks the shape, and the cast rejects impossible dates
    and times. Nothing passes through a zoned timestamp, so no session time
    zone or daylight-saving gap can shift the value. Years start at 1 and
    seconds stop at 59.
    """
    return (
        f"(CASE WHEN coalesce({x} RLIKE {sql_string(TIMESTAMP_TEXT)}, false) AND substr({x}, 1, 4) <> '0000'"
        f" THEN try_cast({x} AS TIMESTAMP_NTZ) END)"
    )


def zip_sentinel_sql(x: str) -> str:
    """The zip text says "no prefix": exactly ``""`` or ``NULL``."""
    return f"({x} IN ({', '.join(sql_string(s) for s in ZIP_NULL_SENTINELS)}))"


def zip_status_sql(x: str) -> str:
    """``null_sentinel``, ``integer`` or ``invalid`` for a zip-prefix text (NULL for NULL)."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {zip_sentinel_sql(x)} THEN 'null_sentinel'"
        f" WHEN {integer_numeral_sql(x)} THEN 'integer' ELSE 'invalid' END)"
    )


def parse_zip_prefix_sql(x: str) -> str:
    """Integer zip prefix (leading zeros dropped); sentinels and malformed text give NULL."""
    return f"(CASE WHEN NOT {zip_sentinel_sql(x)} THEN {parse_int_sql(x)} END)"


# ------------------------------------------------------------------ Column functions


def is_integer_numeral(name: str) -> Column:
    return F.expr(integer_numeral_sql(col_sql(name)))


def is_decimal_numeral(name: str) -> Column:
    return F.expr(decimal_numeral_sql(col_sql(name)))


def parse_int(name: str) -> Column:
    return F.expr(parse_int_sql(col_sql(name)))


def parse_money(name: str) -> Column:
    return F.expr(parse_money_sql(col_sql(name)))


def parse_timestamp(name: str) -> Column:
    return F.expr(parse_timestamp_sql(col_sql(name)))


def zip_status(name: str) -> Column:
    return F.expr(zip_status_sql(col_sql(name)))


def parse_zip_prefix(name: str) -> Column:
    return F.expr(parse_zip_prefix_sql(col_sql(name)))


def lenient_price(name: str) -> Column:
    """The price staging reads; one that it rejects, or none, becomes 0.00."""
    return F.coalesce(parse_money(name), F.lit(0).cast("decimal(10,2)"))


def to_date(c: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return c.cast("date")


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date, kept as a date."""
    return F.trunc(c, "month")


def fill_zero(c: Column, data_type: str) -> Column:
    """A metric that a left join left NULL becomes zero of its own type."""
    return F.coalesce(c, F.lit(0)).cast(data_type)


def code_points(c: Column) -> Column:
    """Length in Unicode code points (decomposed accents count separately)."""
    return F.length(c)
