"""Cleaning expressions on the edge cases of price, date and money text."""

import pytest
from pyspark.sql import functions as F

from marginkit.functions import cleaning


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_is_read_at_face_value(spark):
    values = ["20%", "5%%", " 6 %", "1e2%", "-3%", "10.5", "0.13e2", " 12.50 %"]
    assert _apply(spark, values, cleaning.clean_price) == [20.0, 5.0, 6.0, 100.0, -3.0, 10.5, 13.0, 12.5]


def test_unparseable_price_is_null(spark):
    values = ["abc", "", "1,200", "5% ", "5d", "n/a", None, "5%\n"]
    assert _apply(spark, values, cleaning.clean_price) == [None] * len(values)


def test_day_month_year_dates(spark):
    good = ["1/2/2017", "01/02/2017", " 1/2/2017", "\t1/2/2017"]
    assert {str(d) for d in _apply(spark, good, cleaning.parse_day_month_year)} == {"2017-02-01"}
    bad = ["29/2/2017", "12/13/2017", "2017-02-01", "1/2/2017 10:00", "", "1/2/17", "1/2/2017 ", None, "1/2/12345"]
    assert _apply(spark, bad, cleaning.parse_day_month_year) == [None] * len(bad)
    assert [str(d) for d in _apply(spark, ["1/1/1500", "1/1/9999"], cleaning.parse_day_month_year)] == [
        "1500-01-01",
        "9999-01-01",
    ]


@pytest.mark.parametrize(
    "value,expected", [(1.005, 1.01), (0.125, 0.13), (-0.125, -0.13), (0.285, 0.29), (2.675, 2.68), (None, None)]
)
def test_rounding_is_half_away_from_zero_on_shortest_text(spark, value, expected):
    assert _apply(spark, [value], cleaning.round_cents, "double") == [expected]


def test_nan_profit_becomes_null_and_does_not_poison_sums(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "p double")
    total = df.select(cleaning.nan_to_null("p").alias("p")).agg(cleaning.exact_sum("p")).first()[0]
    assert float(total) == 1.0


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2020-01-01 23:30:00 UTC' AS ts")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(cleaning.utc_day("ts")).first()[0]) == "2020-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
