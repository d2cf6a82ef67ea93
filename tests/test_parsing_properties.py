"""Generated text through the parsers, checked against plain Python rules.

All input is generated for the tests.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_count, parse_decimal, parse_int, parse_iso_date

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?")

numbers = st.from_regex(r"-?[0-9]{1,12}(\.[0-9]{1,6})?", fullmatch=True)
junk = st.text(alphabet="0123456789.-$, naE+ T:/", max_size=12)
dates = st.builds(lambda d, t, sep: d.isoformat() + (sep + t if t else ""),
                  st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)),
                  st.sampled_from(["", "12:00:00", "23:59:59"]), st.sampled_from([" ", "T"]))
bad_days = st.from_regex(r"20[0-9]{2}-(0[1-9]|1[0-2])-(29|30|31)", fullmatch=True)


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


def _py_decimal(v):
    if v is None or not NUMBER.fullmatch(v):
        return None
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _py_count(v):
    if v is None or not NUMBER.fullmatch(v):
        return 0
    return int(Decimal(v))


def _py_int(v):
    if v is None or not re.fullmatch(r"-?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2 ** 31) <= n < 2 ** 31 else None


def _py_date(v):
    if v is None or not ISO.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v[:10])
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(numbers, junk, st.none()), min_size=1, max_size=60))
def test_numbers(spark, values):
    assert _spark_values(spark, values, parse_decimal) == [_py_decimal(v) for v in values]
    assert _spark_values(spark, values, parse_count) == [_py_count(v) for v in values]
    assert _spark_values(spark, values, parse_int) == [_py_int(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(dates, bad_days, junk, st.none()), min_size=1, max_size=60))
def test_dates(spark, values):
    assert _spark_values(spark, values, parse_iso_date) == [_py_date(v) for v in values]
