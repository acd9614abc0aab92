"""Column helpers: tokens, trimming, title case, strict parsing, rounding and priority."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paymart.functions import (
    amount_share_half_up,
    average_half_up,
    count_share_half_up,
    na_to_null,
    normalize_category,
    parse_date,
    parse_premium,
    parse_transaction_id,
    payment_priority,
    round_amount,
)
from paymart.operators import sql_text
from paymart.operators.cleaning import coerce_numeric, null_negative
from paymart.schema import NA_TOKENS


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_na_tokens_become_null_and_other_text_is_kept(spark):
    kept = [" NA", "na", "NONE", "N/a ", "0", "-"]
    df = _one_column(spark, NA_TOKENS + kept + [None])
    out = [r[0] for r in df.select(na_to_null("v")).collect()]
    assert out == [None] * len(NA_TOKENS) + kept + [None]


def test_title_case_by_letter_runs(spark):
    cases = {
        "saint-jean": "Saint-Jean",
        "o'neil": "O'Neil",
        "a1b c": "A1B C",
        "québec": "Québec",
        "\tfoo ": "Foo",
        " MONTHLY ": "Monthly",
        "bRITISH   columbia": "British   Columbia",
        "   ": "",
        "": "",
        None: None,
    }
    df = _one_column(spark, list(cases))
    out = [r[0] for r in df.select(normalize_category("v")).collect()]
    assert out == list(cases.values())


def test_title_case_is_idempotent_and_case_blind(spark):
    values = ["nova scotia", "NOVA SCOTIA", "Nova Scotia", "nOvA-sCoTiA", "qUÉBEC", "x2y"]
    df = _one_column(spark, values)
    once = df.select(normalize_category("v").alias("v"))
    twice = once.select(normalize_category("v").alias("v"))
    upper = df.select(normalize_category(F.upper("v")).alias("v"))
    assert once.collect() == twice.collect() == upper.collect()


def test_dates_parse_only_listed_layouts(spark):
    cases = {
        "2031-05-06": dt.date(2031, 5, 6),
        "2031-05-06T00:00:00.000000000": dt.date(2031, 5, 6),
        "2031-05-06T23:59:59.999999999": dt.date(2031, 5, 6),
        "2024-02-29": dt.date(2024, 2, 29),
        "2025-02-29": None,
        "2031-02-30": None,
        "2026-99-99": None,
        "2031-05": None,
        "2031": None,
        "2031-05-06 junk": None,
        " 2031-05-06": None,
        "06/05/2031": None,
        "2031-05-06 00:00:00": None,
        "2031-05-06T24:00:00.000000000": None,
        "2031-05-06T00:00:00.000000": None,
        "not-a-date": None,
        "NA": None,
        None: None,
    }
    df = _one_column(spark, list(cases))
    out = [r[0] for r in df.select(parse_date(na_to_null("v"))).collect()]
    assert out == list(cases.values())


def test_premiums_parse_round_half_up_and_drop_negatives(spark):
    cases = {
        "1e3": Decimal("1000.00"),
        " 12.5 ": Decimal("12.50"),
        "1.005": Decimal("1.01"),
        "2200.005": Decimal("2200.01"),
        "0": Decimal("0.00"),
        "0.00": Decimal("0.00"),
        "+5": Decimal("5.00"),
        "1E-2": Decimal("0.01"),
        "5.": Decimal("5.00"),
        ".5": Decimal("0.50"),
        "-0": Decimal("0.00"),
        "-.0": Decimal("0.00"),
        "-0.001": None,
        "-.001": None,
        " -4e-9": None,
        "-3.00": None,
        ".": None,
        "-": None,
        "1,000": None,
        "$5": None,
        "inf": None,
        "NaN": None,
        "abc": None,
        "TBD": None,
        "": None,
        None: None,
        "1e30": None,
    }
    df = _one_column(spark, list(cases))
    out = [r[0] for r in df.select(parse_premium(na_to_null("v"))).collect()]
    assert out == list(cases.values())
    steps = coerce_numeric(null_negative(df.select(na_to_null("v").alias("v")), "v"), "v")
    assert [r[0] for r in steps.collect()] == out


def test_premium_sql_reads_the_same_amounts(spark):
    texts = ["1e3", " 12.5 ", "1.005", "5.", ".5", "-0.001", "1,000", "$5", "-3.00", "-0.0", "-0", "+.25", ".", "-", "1e30", "x"]
    found = [r[0] for r in _one_column(spark, texts).select(parse_premium(na_to_null("v"))).collect()]
    values = ", ".join(f"({i}, '{text}')" for i, text in enumerate(texts))
    rows = duckdb.sql(f"SELECT {sql_text.parse_premium('v')} FROM (VALUES {values}) t(i, v) ORDER BY i").fetchall()
    assert [r[0] for r in rows] == found


def test_transaction_ids_trim_and_parse(spark):
    cases = {
        "42": 42,
        " 42": 42,
        "042": 42,
        "42\t": 42,
        "+42": 42,
        "-7": -7,
        "4 2": None,
        "42.0": None,
        "x42": None,
        "99999999999999999999": None,
        "NULL": None,
        "": None,
        None: None,
    }
    df = _one_column(spark, list(cases))
    out = [r[0] for r in df.select(parse_transaction_id(na_to_null("v"))).collect()]
    assert out == list(cases.values())


def test_priority_rule_over_every_status_pair(spark):
    pay = ["Overdue", "Pending", "Paid", "Refunded", "overdue", None]
    pol = ["Lapsed", "Active", "Pending", "lapsed", None]
    rows = [(a, b) for a in pay for b in pol]
    df = spark.createDataFrame(rows, "pay string, pol string")
    got = {(r[0], r[1]): r[2] for r in df.select("pay", "pol", payment_priority("pay", "pol")).collect()}
    for a, b in rows:
        if a == "Overdue" and b == "Lapsed":
            want = "HIGH"
        elif a in ("Overdue", "Pending"):
            want = "MEDIUM"
        else:
            want = "LOW"
        assert got[(a, b)] == want, (a, b)


def _half_up(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_sum_of_decimals_rounds_exactly(spark):
    df = spark.createDataFrame([(Decimal("0.15"),), (Decimal("0.30"),)], "v decimal(18,2)")
    assert df.agg(round_amount(F.sum("v"))).first()[0] == 0.5


@settings(max_examples=60, deadline=None)
@given(
    cents=st.integers(min_value=-10**14, max_value=10**14),
    count=st.integers(min_value=1, max_value=10**9),
    part=st.integers(min_value=0, max_value=10**9),
)
def test_rounded_ratios_match_exact_decimal_arithmetic(spark, cents, count, part):
    total = Decimal(cents) / 100
    whole = max(count, part)
    row = spark.createDataFrame(
        [(total, count, part, whole)], "total decimal(28,2), n long, part long, whole long"
    ).select(
        average_half_up(F.col("total"), F.col("n")),
        count_share_half_up(F.col("part"), F.col("whole")),
        count_share_half_up(F.col("part"), F.col("whole"), 2),
        amount_share_half_up(F.col("total"), F.lit(Decimal("12345.67")).cast("decimal(28,2)"), 2),
    ).first()
    assert row[0] == _half_up(total / count, 1)
    assert row[1] == _half_up(Decimal(100 * part) / whole, 1)
    assert row[2] == _half_up(Decimal(100 * part) / whole, 2)
    assert row[3] == _half_up(100 * total / Decimal("12345.67"), 2)


def test_ratio_with_zero_denominator_is_null(spark):
    row = spark.createDataFrame([(5, 0)], "k long, n long").select(
        count_share_half_up(F.col("k"), F.col("n")),
        average_half_up(F.lit(Decimal("1.00")).cast("decimal(28,2)"), F.col("n")),
    ).first()
    assert row[0] is None and row[1] is None


def test_strip_removes_every_unicode_white_space_character(spark):
    from paymart.functions.text import UNICODE_WHITE_SPACE, strip_unicode

    values = [f"{ch}a b{ch}" for ch in UNICODE_WHITE_SPACE] + ["\u200ba\u200b", " \u3000x\t\n"]
    df = _one_column(spark, values)
    out = [r[0] for r in df.select(strip_unicode("v")).collect()]
    assert out == ["a b"] * len(UNICODE_WHITE_SPACE) + ["\u200ba\u200b", "x"]
    assert all(ch.isspace() for ch in UNICODE_WHITE_SPACE)
