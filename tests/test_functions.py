"""Column functions: strict parsing, labels and rates."""

from pyspark.sql import functions as F

from ordermart.functions.labels import delay_range, seller_tier, sentiment_bucket
from ordermart.functions.metrics import rounded_percent, rounded_rate
from ordermart.functions.parsing import parse_double, parse_first_timestamp, parse_int, parse_timestamp


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps_must_match_exactly(spark):
    values = [
        "2018-01-02 03:04:05",
        "2018-01-02",
        "2018-02-30 00:00:00",
        "",
        "2018-01-02T03:04:05",
        " 2018-01-02 03:04:05",
        "2018-01-02 03:04:05.5",
        "2018-1-02 03:04:05",
        "02/01/2018 03:04:05",
        None,
    ]
    got = _one_col(spark, values, parse_timestamp)
    assert got[0] is not None and got[0].isoformat() == "2018-01-02T03:04:05"
    assert got[1:] == [None] * (len(values) - 1)


def test_integers_truncate_toward_zero(spark):
    got = _one_col(spark, ["40", "40.0", "2.7", "-2.7", "abc", "", " 4", "1e3", "99999999999", None], parse_int)
    assert got == [40, 40, 2, -2, None, None, None, None, None, None]


def test_decimals_accept_plain_text_only(spark):
    got = _one_col(spark, ["58", "129.9", "0", "-3.5", "12,90", "N/A", "", "1.", ".5", None], parse_double)
    assert got == [58.0, 129.9, 0.0, -3.5, None, None, None, None, None, None]


def test_sentiment_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [0, 2, 3, 4, 6, None]], "v int")
    got = [r[0] for r in df.select(sentiment_bucket("v")).collect()]
    assert got == [None, "negative", "neutral", "positive", None, None]


def test_delay_ranges(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 3, 4, 7, 8, None]], "v int")
    got = [r[0] for r in df.select(delay_range("v")).collect()]
    assert got == [
        "Early",
        "On time",
        "1 to 3 days",
        "1 to 3 days",
        "4 to 7 days",
        "4 to 7 days",
        "More than 7 days",
        None,
    ]


def test_seller_tiers_first_match_wins(spark):
    pairs = [(4.5, 0.9), (4.49, 0.9), (3.5, 0.7), (3.49, 1.0), (5.0, 0.69), (None, 0.95), (None, 0.5)]
    df = spark.createDataFrame(pairs, "s double, r double")
    got = [r[0] for r in df.select(seller_tier("s", "r")).collect()]
    assert got == ["top", "regular", "regular", "at risk", "at risk", "regular", "at risk"]


def test_rates_round_half_up_and_divide_before_scaling(spark):
    df = spark.createDataFrame([(23, 40), (23, 160), (1, 0), (2, 3)], "a long, b long")
    got = df.select(rounded_rate("a", "b"), rounded_percent("a", "b")).collect()
    assert [tuple(r) for r in got] == [(0.58, 57.5), (0.14, 14.37), (None, None), (0.67, 66.67)]


def test_first_fitting_layout_wins(spark):
    got = _one_col(
        spark,
        ["2018-01-02 03:04:05", "02/01/2018 03:04", "2018-01-02"],
        lambda c: parse_first_timestamp(c, ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")),
    )
    assert [g.isoformat() if g else None for g in got] == ["2018-01-02T03:04:05", "2018-01-02T03:04:00", None]
