"""Column functions: null tokens, date spellings, amounts, rounding and rule folds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashloom.functions import clean_text, half_up_units, parse_amount, parse_txn_date, whole_percent
from cashloom.functions.rules import apply_overrides, first_income_rule, is_internal_transfer


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "text, want",
    [
        ("2026-04-23", dt.datetime(2026, 4, 23)),
        ("2026-4-3", dt.datetime(2026, 4, 3)),
        ("2025-2-27 12:59:54", dt.datetime(2025, 2, 27, 12, 59, 54)),
        ("2025-03-09 02:30:00", dt.datetime(2025, 3, 9, 2, 30)),
        ("1/5/2026", dt.datetime(2026, 1, 5)),
        ("13/01/2026", dt.datetime(2026, 1, 13)),
        ("6/24/25", dt.datetime(2025, 6, 24)),
        ("2025/8/21", dt.datetime(2025, 8, 21)),
        ("Sep 16, 2026", dt.datetime(2026, 9, 16)),
        ("September 16, 2026", dt.datetime(2026, 9, 16)),
        ("  2025-12-18  ", dt.datetime(2025, 12, 18)),
        ("\u00a01/5/2026\n", dt.datetime(2026, 1, 5)),
        ("2/29/2025", None),
        ("2025/8/32", None),
        ("2026-02-30", None),
        ("soon", None),
        ("NA", None),
        ("", None),
        ("   ", None),
        (None, None),
    ],
)
def test_date_spellings(spark, text, want):
    assert one(spark, parse_txn_date, text) == want


def test_date_text_is_cleaned_once_for_all_spellings(spark):
    parsed = parse_txn_date(F.col("id").cast("string")).alias("parsed")
    plan = spark.range(1).select(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1


def test_strict_dates_fail_on_bad_text_only(spark):
    def strict(c):
        return parse_txn_date(c, strict=True)

    assert one(spark, strict, "1/5/2026") == dt.datetime(2026, 1, 5)
    assert one(spark, strict, "NA") is None
    with pytest.raises(Exception, match="unparseable Date"):
        one(spark, strict, "2026-02-30")


def test_dates_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, parse_txn_date, "2025-03-09 02:30:00") == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text, want",
    [
        ("+3", Decimal("3.00")),
        ("1e2", Decimal("100.00")),
        ("-185.845", Decimal("-185.85")),
        ("185.845", Decimal("185.85")),
        (" -48.64 ", Decimal("-48.64")),
        ("-13", Decimal("-13.00")),
        ("$5", None),
        ("1,200.00", None),
        ("(5.00)", None),
        ("inf", None),
        ("NaN", None),
        ("-", None),
        ("", None),
        ("1e400", None),
    ],
)
def test_amounts(spark, text, want):
    assert one(spark, parse_amount, text) == want


@pytest.mark.parametrize("text", ["NA", "N/A", "null", "NULL", "None", "nan", "NaN", ""])
def test_null_tokens(spark, text):
    assert one(spark, clean_text, text) is None


def test_text_is_kept_exactly(spark):
    assert one(spark, clean_text, " Bramblecart  ") == " Bramblecart  "
    assert one(spark, clean_text, " NA") == " NA"


@pytest.mark.parametrize(
    "value, want", [("-20.50", "-20.00"), ("-2.50", "-2.00"), ("12.75", "13.00"), ("2.49", "2.00"), ("0.50", "1.00")]
)
def test_half_up_units(spark, value, want):
    got = one(spark, lambda c: half_up_units(c.cast("decimal(18,2)")), value)
    assert got == Decimal(want)


@pytest.mark.parametrize(
    "part, whole, want",
    [("50.00", "100.00", 50), ("1.00", "3.00", 33), ("2.00", "3.00", 67), ("0.125", "1.00", 13), ("-5.00", "10.00", -50),
     ("-0.05", "1.00", -5), ("10.00", "-20.00", -50), ("100.00", "100.00", 100)],
)
def test_whole_percent_is_exact(spark, part, whole, want):
    df = spark.createDataFrame([(part, whole)], "p string, w string")
    got = df.select(whole_percent(F.col("p").cast("decimal(18,3)"), F.col("w").cast("decimal(18,2)")).alias("r")).collect()[0].r
    assert got == want


RULE = "struct<priority:int,rule_id:bigint,merchants:array<string>,from_category:string,to_category:string>"


def fold(spark, rules, merchant, category):
    df = spark.createDataFrame([(rules, merchant, category)], f"rules array<{RULE}>, m string, c string")
    return df.select(apply_overrides(F.col("rules"), F.col("m"), F.col("c")).alias("r")).collect()[0].r


def test_overrides_chain_in_order(spark):
    a_to_b = (1, 1, ["M"], "A", "B")
    b_to_c = (2, 2, ["M"], "B", "C")
    assert fold(spark, [a_to_b, b_to_c], "M", "A") == "C"
    assert fold(spark, [(1, 2, ["M"], "B", "C"), (2, 1, ["M"], "A", "B")], "M", "A") == "B"
    assert fold(spark, [a_to_b], None, "A") == "A"
    assert fold(spark, [a_to_b], "M", None) is None
    assert fold(spark, [], "M", "A") == "A"


def test_transfer_flag_is_two_valued(spark):
    df = spark.createDataFrame(
        [
            ("Credit Card Payment", "ORBIT Card", None),
            ("Credit Card Payment", "Orbit", None),
            ("Transfer", None, "to savings"),
            ("Transfer", None, None),
            (None, None, None),
        ],
        "c string, m string, s string",
    )
    flag = is_internal_transfer(
        F.col("c"),
        F.col("m"),
        F.col("s"),
        F.array().cast("array<string>"),
        F.array(F.lit("orbit")),
        F.array(F.lit("Vault")),
        F.array(F.lit("SAVINGS")),
    )
    assert [r.f for r in df.select(flag.alias("f")).collect()] == [True, True, True, False, False]


def test_keywords_are_not_case_folded(spark):
    df = spark.createDataFrame([("Credit Card Payment", "orbit card")], "c string, m string")
    flag = is_internal_transfer(
        F.col("c"), F.col("m"), F.lit(None).cast("string"), F.array().cast("array<string>"),
        F.array(F.lit("Orbit")), F.array().cast("array<string>"), F.array().cast("array<string>"),
    )
    assert df.select(flag.alias("f")).collect()[0].f is False


INCOME = (
    "struct<priority:int,rule_id:bigint,statement_contains:array<string>,merchant_contains:string,"
    "merchant_exact:string,label:string>"
)


def test_first_matching_income_rule_wins(spark):
    rules = [(1, 11, ["1111"], None, None, "A"), (2, 12, None, "First Bank", None, "B"), (3, 13, None, None, "X", "C")]
    df = spark.createDataFrame(
        [(rules, "PAYROLL 1111", "First Bank Payroll"), (rules, "DEPOSIT", "First Bank Payroll"),
         (rules, None, "X"), (rules, "payroll 1111".upper(), None), (rules, None, "first bank")],
        f"rules array<{INCOME}>, s string, m string",
    )
    got = [r.r for r in df.select(first_income_rule(F.col("rules"), F.col("s"), F.col("m"))["label"].alias("r")).collect()]
    assert got == ["A", "B", "C", "A", None]
