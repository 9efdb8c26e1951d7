"""Exact money arithmetic against Python's Decimal."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.money import rounded_mean, rounded_mean_decimal, to_money, with_tax


def _half_up(x: Decimal, places: int = 2) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=12), min_size=1, max_size=6))
def test_rounded_mean_of_integers(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(rounded_mean(F.sum("v"), F.count("v"), 2).alias("m")).collect()}
    for g, vals in enumerate(groups):
        want = _half_up(Decimal(sum(vals)) / Decimal(len(vals)))
        assert Decimal(repr(got[g])) == want, (vals, got[g], want)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=15))
def test_rounded_mean_of_cents(spark, cents):
    df = spark.createDataFrame([(Decimal(c) / 100,) for c in cents], "a decimal(12,2)")
    got = df.agg(rounded_mean_decimal(F.sum("a"), F.count("a"), 2).alias("m")).first()["m"]
    assert got == _half_up(Decimal(sum(cents)) / 100 / len(cents))


def test_tax_is_rounded_per_row_on_the_decimal_amount(spark):
    # made-up amounts where a binary double would round the other way
    amounts = [16.50, 2.675, 0.0, 999.99, 1.005, 0.01]
    df = spark.createDataFrame([(a,) for a in amounts] + [(float("nan"),), (None,)], "amount double")
    got = [r[0] for r in df.select(with_tax("amount")).collect()]
    # the amount is first taken to cents (half up), then taxed and rounded again
    want = [float(_half_up(_half_up(Decimal(repr(a))) * Decimal("1.23"))) for a in amounts] + [None, None]
    assert got == want
    assert got[0] == 20.30
    assert [str(r[0]) for r in df.select(to_money("amount")).collect()][:2] == ["16.50", "2.68"]
