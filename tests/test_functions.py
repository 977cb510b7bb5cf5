"""Scalar parsers and decoders on hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from registry_lake.functions import (
    BRANCH_TYPE,
    COMPANY_SIZE,
    PARTNER_AGE_BAND,
    PARTNER_TYPE,
    REGISTRATION_STATUS,
    YES_NO,
    compose_registry_key,
    decode_flag,
    decode_int_code,
    normalise_text,
    parse_compact_date,
    parse_compact_date_lenient,
    parse_decimal_comma,
    parse_utc_minutes,
    read_int,
    release_of,
    utc_date,
    with_check_digits,
    zero_pad,
)


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("20240229", dt.date(2024, 2, 29)),
    ("12000101", dt.date(1200, 1, 1)),
    (None, None), ("0", None), ("00000000", None), ("00000101", None), ("202301", None),
    ("20230230", None), ("20231301", None), (" 20240101", None),
    ("2023011", None), ("20230101x", None), ("202301011", None),
])
def test_compact_date_strict(spark, text, expected):
    assert one(spark, parse_compact_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("20240229", dt.date(2024, 2, 29)),
    ("2023011", dt.date(2023, 1, 1)),
    ("20230101x", dt.date(2023, 1, 1)),
    ("202301011", dt.date(2023, 1, 11)),
    ("00000101", None), ("0", None), ("20230230", None),
])
def test_compact_date_lenient(spark, text, expected):
    assert one(spark, parse_compact_date_lenient, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1500,25", Decimal("1500.25")), ("000000001000,00", Decimal("1000.00")),
    ("-3,10", Decimal("-3.10")), ("1,005", Decimal("1.01")),
    ("1.500,25", None), ("abc", None), (None, None), ("NaN", None), (" 5,00", None),
])
def test_decimal_comma(spark, text, expected):
    assert one(spark, parse_decimal_comma, text) == expected


def test_decimal_comma_double(spark):
    assert one(spark, lambda c: parse_decimal_comma(c, "double"), "1,005") == 1.005


@pytest.mark.parametrize("text,expected", [("2", 2), ("02", 2), (" 02 ", 2), ("+2", 2), ("2.0", None),
                                           ("x", None), ("", None), (None, None)])
def test_read_int(spark, text, expected):
    assert one(spark, read_int, text) == expected


@pytest.mark.parametrize("mapping", [COMPANY_SIZE, BRANCH_TYPE, REGISTRATION_STATUS, PARTNER_TYPE,
                                     PARTNER_AGE_BAND])
def test_every_code_decodes_padded_and_unpadded(spark, mapping):
    for code, label in mapping.items():
        assert one(spark, lambda c: decode_int_code(c, mapping), str(code)) == label
        assert one(spark, lambda c: decode_int_code(c, mapping), f"0{code}") == label
    assert one(spark, lambda c: decode_int_code(c, mapping), "97") is None
    assert one(spark, lambda c: decode_int_code(c, mapping), None) is None


@pytest.mark.parametrize("flag,with_default,without", [
    ("S", "Sim", "Sim"), ("N", "Nao", "Nao"), ("s", "Outros", None), (" ", "Outros", None),
    (None, "Outros", None), ("X", "Outros", None),
])
def test_flags(spark, flag, with_default, without):
    assert one(spark, lambda c: decode_flag(c, YES_NO, "Outros"), flag) == with_default
    assert one(spark, lambda c: decode_flag(c, YES_NO), flag) == without


def test_zero_pad_cuts_long_values(spark):
    assert one(spark, lambda c: zero_pad(c, 4), "12345") == "1234"
    assert one(spark, lambda c: zero_pad(c, 4), "1") == "0001"


def test_registry_key(spark):
    df = spark.createDataFrame([("00000123", "1", "5"), ("00000123", None, "5")], "b string, o string, d string")
    got = [r[0] for r in df.select(compose_registry_key("b", "o", "d")).collect()]
    assert got == ["00000123000105", None]
    compat = df.select(compose_registry_key(F.col("b").cast("int"), "o", "d")).first()[0]
    assert compat == "123000105"


@pytest.mark.parametrize("base,branch,expected", [
    ("11222333", "0001", "81"),  # a published example number, 11.222.333/0001-81
    ("00000000", "0001", "91"),
    ("1122233", "0001", None),
    ("11222333", "01", None),
])
def test_check_digits(spark, base, branch, expected):
    df = spark.createDataFrame([(base, branch)], "b string, o string")
    assert with_check_digits(df, "b", "o", "d").first()["d"] == expected


def test_check_digits_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(f"{rng.randrange(10**8):08d}", f"{rng.randrange(1, 10**4):04d}") for _ in range(200)]

    def expected(b, o):
        digits = [int(x) for x in b + o]
        out = []
        for weights in ((5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2), (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)):
            rest = sum(d * w for d, w in zip(digits, weights)) % 11
            digit = 0 if rest < 2 else 11 - rest
            out.append(digit)
            digits.append(digit)
        return f"{out[0]}{out[1]}"

    df = with_check_digits(spark.createDataFrame(rows, "b string, o string"), "b", "o", "d")
    for r in df.collect():
        assert r["d"] == expected(r["b"], r["o"])


def test_release_and_utc_date(spark):
    df = spark.createDataFrame([("2024-03/Estabelecimentos7.zip",)], "f string")
    assert df.select(release_of("f")).first()[0] == "2024-03"
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)


@pytest.mark.parametrize("text,expected", [
    ("2024-12-16 10:17  ", dt.datetime(2024, 12, 16, 10, 17)),
    ("  2024-12-16 10:17", dt.datetime(2024, 12, 16, 10, 17)),
    ("ontem", None), ("2024-13-45 99:99", None),
])
def test_listing_time(spark, text, expected):
    assert one(spark, parse_utc_minutes, text) == expected


def test_normalise_text(spark):
    assert one(spark, normalise_text, "  Praça   da  Sé ") == "PRACA DA SE"
    assert one(spark, lambda c: normalise_text(c, remove_accents=False), " joão  da silva") == "JOÃO DA SILVA"
