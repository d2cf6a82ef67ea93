"""Text parsing and display formats, including malformed input (made up for the tests)."""

from decimal import Decimal as D
import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions.formatting import count_text, money_text, rating_text
from shopflow.functions.parsing import (json_number_text, parse_count, parse_decimal, parse_int,
                                        parse_iso_date, parse_order_date, utc_date)


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_decimal(spark):
    got = _col(spark, ["12", "-3.5", "1.005", "12.7", "n/a", "$12.50", "1,299.00", "", None, "1e3", " 4", "4."],
               parse_decimal)
    assert got == [D("12.00"), D("-3.50"), D("1.01"), D("12.70"), None, None, None, None, None, None, None, None]


def test_parse_count(spark):
    got = _col(spark, ["12.7", "-12.7", "many", None, "7", "0.2"], parse_count)
    assert got == [12, -12, 0, 0, 7, 0]


def test_parse_int(spark):
    got = _col(spark, ["2", "-1", "0", "2.5", "two", "1e3", None, "", "2147483648", "007"], parse_int)
    assert got == [2, -1, 0, None, None, None, None, None, None, 7]


def test_parse_iso_date(spark):
    got = _col(spark, ["2024-02-29", "2023-02-29", "2024-02-30", "2024-01-05 09:15:46", "2024-01-05T16:57:22",
                       "04/01/2024", "", None, "2024-1-5"], parse_iso_date)
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 1, 5), dt.date(2024, 1, 5),
                   None, None, None, None]


def test_parse_order_date_with_explicit_format(spark):
    got = _col(spark, ["04/01/2024", "31/02/2024", "2024-01-04"], lambda c: parse_order_date(c, "dd/MM/yyyy"))
    assert got == [dt.date(2024, 1, 4), None, None]


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-01-02 03:00:00 UTC' AS t")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_number_text(spark):
    got = _col(spark, ["1.23456785E7", "4.0", "abc", "1.5E-4", None], json_number_text)
    assert got == ["12345678.5", "4.0", "abc", "0.00015", None]


def test_display_formats(spark):
    df = spark.createDataFrame([(D("1324.46"), 1234, D("4.5")), (D("-5"), 0, D("0"))],
                               "m decimal(31,2), c bigint, r decimal(3,2)")
    got = df.select(money_text("m"), count_text("c"), rating_text("r")).collect()
    assert [tuple(r) for r in got] == [("$1,324.46", "1,234", "4.50"), ("$-5.00", "0", "0.00")]
