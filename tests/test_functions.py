"""Edge case tests for the text and money column expressions."""

import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from earnmark import Month, Settings
from earnmark.functions import money, text


def apply(spark, function, values, data_type="string"):
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    return [
        row[0] for row in df.select(function(F.col("value").cast(data_type))).collect()
    ]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            text.listed_id,
            {
                "3": 3,
                " 03 ": 3,
                "+3": 3,
                "3.7": 3,
                "3.": 3,
                "-3.9": -3,
                "0" * 30 + "3": 3,
            },
            ["", ".5", "3x", "#3", "3e2", "3\n", "\t3", "٣", "9" * 19],
        ),
        (
            text.exact_order_id,
            {"12": 12, "0": 0, "-12": -12},
            ["", " 12", "12 ", "012", "+12", "12.0", "12x", "9" * 19],
        ),
        (
            text.leading_order_id,
            {
                "12": 12,
                " 012": 12,
                "+12": 12,
                "12x": 12,
                "12-R": 12,
                "12.9": 12,
                "12 3": 12,
            },
            ["", "INV-12", "-12", "+ 12", "\t12", "١٢", "9" * 19],
        ),
        (
            text.fee_amount,
            {
                "45": 45,
                " +4.5 ": Decimal("4.5"),
                "-0.07": Decimal("-0.07"),
                "9" * 12: 10**12 - 1,
            },
            ["", "waived", "$45", "1,200", "4.", ".5", "4.567", "45\n", "9" * 13],
        ),
    ],
)
def test_id_and_fee_parsers_accept_only_valid_formats(
    spark, function, readable, unreadable
):
    cases = {**readable, **dict.fromkeys([*unreadable, None])}
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_fee_amount_accepts_binary_input(spark):
    assert apply(spark, text.fee_amount, ["30.5"], "binary") == [Decimal("30.50")]


def test_null_amount_is_neither_payment_nor_refund(spark):
    assert apply(spark, money.payment_part, [5, -5, None], "int") == [5, 0, None]
    assert apply(spark, money.refund_part, [5, -5, None], "int") == [0, -5, None]


def test_round_money_rounds_half_to_even(spark):
    amounts = ["0.005", "0.015", "-0.025", "0.0250000000000001"]
    expected = [Decimal(a).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for a in amounts]
    assert apply(spark, money.round_money, amounts, money.COMMISSION_TYPE) == expected


def test_share_calculation_preserves_decimal_precision(spark):
    amounts = [
        Decimal(random.Random(n).randrange(-(10**14), 10**14)) / 100 for n in range(100)
    ]
    rate = Decimal("1.234567")
    commission_rate = Decimal("0.0437")
    percent = Decimal("133.37")

    def calculate_share(amount):
        commission = money.calculate_commission(
            money.convert_to_usd(amount, F.lit(rate)), commission_rate
        )
        return money.percent_of(commission, F.lit(percent).cast(money.CENTS_TYPE))

    with localcontext(prec=50):
        expected = [
            amount * rate * commission_rate * percent / 100 for amount in amounts
        ]
    assert (
        apply(spark, calculate_share, map(str, amounts), money.CENTS_TYPE) == expected
    )


@pytest.mark.parametrize("rate", [Decimal(0), Decimal(-1), Decimal("1.0000001"), 1.18])
def test_rejects_non_positive_or_inexact_rates(rate):
    with pytest.raises(ValueError, match="eur rate"):
        Settings(rates={"eur": rate})


def test_month_shift_crosses_year_boundary():
    assert Month.parse("2025-12").shifted(1) == Month(2026, 1)
    assert str(Month(2026, 1).shifted(-1).end) == "2026-01-01"
