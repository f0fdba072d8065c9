"""Text rules against plain Python versions of the same rules, on made-up odd texts."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderhouse.functions import parsing as P

ODD = [
    "", "NULL", "null", "0", "-0", "+7", "01310", "12 345", "1234-5", "abc", "1.0", "12,50", "n/a", "40", "12.5",
    "-0.005", "0.125", "99999999.994", "99999999.995", "2147483647", "2147483648", "7\n", " 7", "٣",
    "2024-02-29", "2023-02-29 00:00:00", "2024-01-01T05:06:07", "2024-01-01 24:00:00", "2024-01-01 23:59:60",
    "2024-13-01", "0000-01-01", "2024-1-01", "2023-11-31", "2024-01-01 1:00:00", "2024-01-01 10:00:00 ",
]


def py_int(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_money(t):
    if t is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) <= decimal.Decimal("99999999.99") else None


def py_ts(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?", t):
        return None
    try:
        if len(t) == 10:
            return dt.datetime.strptime(t, "%Y-%m-%d")
        return dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def check(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", P.parse_int("t"), P.parse_money("t"), P.parse_timestamp("t")).collect()
    for t, i, m, ts in rows:
        assert i == py_int(t), t
        assert m == py_money(t), t
        assert ts == py_ts(t), t


def test_odd_texts(spark):
    check(spark, ODD + [None])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-+.:T ,", max_size=20), min_size=1, max_size=30))
def test_generated_texts(spark, texts):
    check(spark, texts)


def test_zip_classes(spark):
    df = spark.createDataFrame([(t,) for t in ["", "NULL", "null", "01310", "-5", "abc"]], "t string")
    got = {r[0]: (r[1], r[2]) for r in df.select("t", P.zip_status("t"), P.parse_zip_prefix("t")).collect()}
    assert got == {
        "": ("null_sentinel", None),
        "NULL": ("null_sentinel", None),
        "null": ("invalid", None),
        "01310": ("integer", 1310),
        "-5": ("integer", -5),
        "abc": ("invalid", None),
    }


def test_length_counts_code_points(spark):
    decomposed = "Sa\u0303o"  # made up for the test: an accent written as a combining mark
    n = spark.createDataFrame([(decomposed,)], "t string").select(P.code_points(F.col("t"))).first()[0]
    assert n == 4
