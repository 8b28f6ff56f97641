"""Column expressions on hand-made values, including odd ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterledger.functions import (
    sum_kwh,
    applied_discount_pct,
    installation_key,
    month_label,
    parse_kwh,
    semester_label,
    tax_digits,
    unit_price,
)

KEYS = [
    ("111#42", "42"), ("#42", "42"), ("42", "42"), ("1#2#3", "23"), ("111#", ""), ("", ""),
    (None, None), ("x" * 120, "x" * 99), ("a#" + "x" * 120, "x" * 99), (" 1# 42 ", " 42 "),
    ("12345678901#100000042", "100000042"),
]


def test_installation_key(spark):
    df = spark.createDataFrame(KEYS, "k STRING, want STRING")
    got = df.select(installation_key("k").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


KWH = [
    ("1.234,56", 1234), ("1.234.567", 1234567), ("999", 999), ("12.5", 125), ("-1.234,9", -1234),
    (" 12 ", 12), ("1,2,3", 1), ("1,abc", 1), ("0,99", 0), (",5", 0), ("", 0), (" ", 0), (None, 0),
    ("-", 0), ("+", 0), ("+7", 7), ("007", 7), ("abc", None), ("N/D", None), ("#VALOR!", None),
    ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("1 2", None), ("\t5", None),
]


def test_parse_kwh(spark):
    df = spark.createDataFrame(KWH, "t STRING, want BIGINT")
    got = df.select("t", parse_kwh("t").alias("got"), "want").collect()
    bad = [r for r in got if r.got != r.want]
    assert not bad, bad


@pytest.mark.parametrize("fee,kwh,tariff,price,discount", [
    ("800.00", 1000, "0.9500", "0.80", "15.79"),
    ("1000.00", 1200, "0.9500", "0.83", "12.28"),
    ("201.00", 200, "0.9500", "1.01", "0.00"),
    ("800.00", 1000, "0.0000", "0.80", "0.00"),
    ("800.00", 1000, None, "0.80", None),
    ("800.00", 0, "0.9500", None, None),
    (None, 1000, "0.0000", None, "0.00"),
    ("800.00", None, "0.9500", None, None),
])
def test_price_and_discount(spark, fee, kwh, tariff, price, discount):
    row = (Decimal(fee) if fee else None, kwh, Decimal(tariff) if tariff else None)
    df = spark.createDataFrame([row], "fee DECIMAL(15,2), kwh INT, tariff DECIMAL(10,4)")
    got = df.select(unit_price("fee", "kwh").alias("p"),
                    applied_discount_pct("fee", "kwh", "tariff").alias("d")).first()
    assert got.p == (Decimal(price) if price else None)
    assert got.d == (Decimal(discount) if discount else None)


def test_strict_mode_fails_on_bad_input(spark):
    ok = spark.createDataFrame([("1.234,56",), (None,), (",5",)], "t STRING")
    assert [r.v for r in ok.select(parse_kwh("t", strict=True).alias("v")).collect()] == [1234, 0, 0]
    bad = spark.createDataFrame([("N/D",)], "t STRING")
    with pytest.raises(PySparkException):
        bad.select(parse_kwh("t", strict=True)).collect()
    zero = spark.createDataFrame([(Decimal("800.00"), 0)], "fee DECIMAL(15,2), kwh INT")
    assert zero.select(unit_price("fee", "kwh").alias("p")).first().p is None
    with pytest.raises(PySparkException):
        zero.select(unit_price("fee", "kwh", strict=True)).collect()


def test_labels_and_tax_digits(spark):
    df = spark.createDataFrame([("2023-03-01", "123.456.789-01"), ("2024-07-15", None)],
                               "d STRING, t STRING").withColumn("d", F.to_date("d"))
    rows = df.select(semester_label("d").alias("s"), month_label("d").alias("m"),
                     tax_digits("t").alias("x")).collect()
    assert [tuple(r) for r in rows] == [("Semestre_1_2023", "2023-03", "12345678901"),
                                        ("Semestre_2_2024", "2024-07", None)]


def test_a_newline_after_digits_is_no_number(spark):
    row = spark.sql("SELECT '12\\n' AS a, '-\\n' AS b").select(parse_kwh("a").alias("a"), parse_kwh("b").alias("b")).first()
    assert tuple(row) == (None, None)


def test_readings_near_the_limit_add_up_without_an_error(spark):
    top = 2**63 - 1
    rows = spark.createDataFrame([(top,), (top,), (-top,), (None,)], "kwh long")
    assert rows.agg(sum_kwh("kwh")).first()[0] == top
    assert rows.where("kwh > 0").agg(sum_kwh("kwh")).first()[0] is None
